"""Pure-Python reference implementations of the corpus operators, sharing no code with them."""

import re
from collections import Counter, defaultdict
from itertools import combinations


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def whitespace_tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalised_tokens(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def ngrams(words, n):
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def windows(words, n):
    """Return the n-grams, or one shorter window for non-empty input of fewer than `n` words."""
    return ngrams(words, min(n, len(words))) if words else []


def contamination(texts, items, width=10):
    """Yield each text's word count, contaminated word count and sorted matching item ids."""
    ids_by_window = defaultdict(set)
    for item_id, text in items:
        for window in windows(normalised_tokens(text), width):
            ids_by_window[window].add(item_id)
    widths = {len(window) for window in ids_by_window}
    for text in texts:
        words, matched_indices, matched_ids = normalised_tokens(text), set(), set()
        for n in widths:
            for i, window in enumerate(ngrams(words, n)):
                if window in ids_by_window:
                    matched_indices.update(range(i, i + n))
                    matched_ids |= ids_by_window[window]
        yield len(words), len(matched_indices), sorted(
            str(item) for item in matched_ids - {None}
        )


def repetition_metrics(text):
    words = whitespace_tokens(text)
    lines = [line for line in (text or "").split("\n") if whitespace_tokens(line)]
    duplicate_lines = [lines[i] for i in _duplicate_indices(lines)]
    counts = Counter(ngrams(words, 5))
    repeat_starts = [
        i for i, window in enumerate(ngrams(words, 5)) if counts[window] > 1
    ]
    metrics = {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": len(
            {i + offset for i in repeat_starts for offset in range(5)}
        ),
        "dup_line_chars": sum(
            len(word) for line in duplicate_lines for word in whitespace_tokens(line)
        ),
    }
    for n in range(2, 11):
        covered = {
            i + offset
            for i in _duplicate_indices(ngrams(words, n))
            for offset in range(n)
        }
        metrics[f"dup_{n}gram_chars"] = sum(len(words[i]) for i in covered)
    metrics["base_failed"] = len(words) < 10 or 100 * metrics[
        "n_repeat_words"
    ] > 20 * len(words)
    return metrics


def shingles(text, n):
    return frozenset(windows(whitespace_tokens(ascii_lower(text)), n))


def near_duplicates(docs, n, threshold_pct=80):
    """Return (id, shingle count, component id, is kept) rows using all-pairs Jaccard similarity."""
    sets = {doc_id: shingles(text, n) for doc_id, text in docs}

    def is_similar(a, b):
        size_ok = 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b), 1)
        return size_ok and (100 + threshold_pct) * len(a & b) >= threshold_pct * (
            len(a) + len(b)
        )

    labels = components(
        (a, b) for a, b in combinations(sets, 2) if is_similar(sets[a], sets[b])
    )
    return [(i, len(sets[i]), labels.get(i, i), labels.get(i, i) == i) for i in sets]


def components(edges):
    """Map each node to the smallest id in its connected component."""
    groups = {}
    for a, b in edges:
        if b not in groups.get(a, ()):
            merged = groups.get(a, {a}) | groups.get(b, {b})
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def padded_size(histogram, boundaries):
    return sum(
        n * min(b for b in boundaries if b >= length) for length, n in histogram.items()
    )


def min_padded_size(histogram, n_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(shorter_lengths, min(n_buckets - 1, len(shorter_lengths)))
    return min(
        padded_size(histogram, [*boundaries, max_length]) for boundaries in candidates
    )


def _duplicate_indices(values):
    first_index = {}
    return [
        i for i, value in enumerate(values) if first_index.setdefault(value, i) != i
    ]
