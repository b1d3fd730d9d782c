"""Repetition metrics and quality filters for text."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgemill.functions.text import unique_column_name
from pledgemill.llm.expressions import with_struct_fields
from pledgemill.llm.texts import (
    NOT_LINE_FEED,
    NOT_SPACE,
    Spans,
    Texts,
    build_byte_classes,
    extend_rolling_hashes,
)
from pledgemill.llm.workers import make_text_udf

REPEAT_WINDOW_SIZE = 5

# Maximum fraction of a text's word characters allowed in duplicate word n-grams, keyed by n. The
# thresholds for 5 to 10 come from Rae et al. (2021). Long prose naturally repeats many short
# phrases, so the thresholds for smaller n only catch extreme repetition.
NGRAM_LIMITS = {
    2: 0.95,
    3: 0.70,
    4: 0.50,
    5: 0.15,
    6: 0.14,
    7: 0.13,
    8: 0.12,
    9: 0.11,
    10: 0.10,
}

_SYMBOL_BYTE_CLASSES = build_byte_classes(lambda byte: byte in b"#*$%&|<>")
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "dup_line_chars",
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition filter. A value exactly at a threshold passes."""

    min_words: int = 10
    max_repeat_percent: int = 20
    line_limit: float = 0.20
    ngram_limits: Mapping[int, float] = field(default_factory=NGRAM_LIMITS.copy)

    def __post_init__(self):
        if min(self.ngram_limits, default=2) < 2:
            raise ValueError("An n-gram has at least two words.")


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics and rule results for each full `text`, in one pass with no shuffle.

    Words are case-sensitive and delimited by ASCII whitespace.

    - `n_words`, `word_chars` (code points in words), `n_symbols` (any of `#*$%&|<>`).
    - `n_dup_lines`, `dup_line_chars`: non-blank lines that duplicate an earlier line, and
      their word characters.
    - `n_repeat_words`: words in repeated five-word windows, including the first occurrence.
    - `dup_<n>gram_chars`: word characters in n-grams that duplicate an earlier one.
    - `base_failed`: the text has too few words or too many repeated words.
    - `failed_rule`: the first failed rule, or null; `kept`: true if all rules pass.

    Null or empty text has zero counts and fails the minimum word count. Rows are evaluated
    independently, including duplicates, and only `text` is read. Empty input yields empty output.
    """
    return with_struct_fields(docs, _build_repetition_column(docs, rules))


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_repetition`, with their columns unchanged."""
    passed_col = unique_column_name("_kept", docs)
    return (
        docs.withColumn(passed_col, _build_repetition_column(docs, rules).kept)
        .filter(passed_col)
        .drop(passed_col)
    )


def _build_repetition_column(docs: DataFrame, rules: RepetitionRules):
    names = [
        *_COUNT_COLUMNS,
        *[f"dup_{n}gram_chars" for n in sorted(rules.ngram_limits)],
    ]
    schema = "".join(f"{name} bigint, " for name in names)
    schema += "base_failed boolean, failed_rule string, kept boolean"
    return make_text_udf(
        docs.sparkSession, partial(_evaluate_batch, rules, names), schema
    )(F.col("text"))


def _evaluate_batch(rules: RepetitionRules, names: Sequence[str], texts: Texts) -> dict:
    metrics = _compute_repetition_metrics(
        texts, {REPEAT_WINDOW_SIZE, *rules.ngram_limits}
    )
    n_words = metrics["n_words"]
    n_chars = np.maximum(metrics["word_chars"], 1)
    violations = {
        "few_words": n_words < rules.min_words,
        "repeated_words": 100 * metrics["n_repeat_words"]
        > rules.max_repeat_percent * n_words,
        "duplicate_lines": metrics["dup_line_chars"] / n_chars > rules.line_limit,
    }
    for n, limit in sorted(rules.ngram_limits.items()):
        violations[f"duplicate_{n}grams"] = (
            metrics[f"dup_{n}gram_chars"] / n_chars > limit
        )
    violation_matrix = np.array(list(violations.values()))
    passed = ~violation_matrix.any(axis=0)
    return {name: metrics[name] for name in names} | {
        "base_failed": violations["few_words"] | violations["repeated_words"],
        "failed_rule": np.ma.array(
            np.array(list(violations))[violation_matrix.argmax(axis=0)], mask=passed
        ),
        "kept": passed,
    }


def _compute_repetition_metrics(
    texts: Texts, ngram_sizes: set[int]
) -> dict[str, np.ndarray]:
    words = texts.runs(NOT_SPACE)
    lines = texts.runs(NOT_LINE_FEED)
    symbols = texts.runs(_SYMBOL_BYTE_CLASSES)
    word_lengths = texts.code_points(words.starts, words.ends)
    char_prefix_sums = np.append(0, np.cumsum(word_lengths))
    line_word_starts, line_word_ends = (
        words.starts.searchsorted(offsets) for offsets in (lines.starts, lines.ends)
    )
    line_chars = char_prefix_sums[line_word_ends] - char_prefix_sums[line_word_starts]
    is_dup_line = _find_duplicates(_salt_hashes_by_text(lines, lines.hashes()))[1] & (
        line_chars > 0
    )
    metrics = {
        "n_words": words.counts,
        "word_chars": np.diff(char_prefix_sums[words.firsts]),
        "n_symbols": symbols.totals(symbols.ends - symbols.starts),
        "n_dup_lines": lines.totals(is_dup_line),
        "dup_line_chars": lines.totals(line_chars * is_dup_line),
    }

    # An n-gram can only repeat if its first n - 1 words do, so each pass prunes the candidates.
    hashes = words.hashes()
    positions = np.arange(len(words))
    ngram_hashes = _salt_hashes_by_text(words, hashes)
    for n in range(2, max(ngram_sizes) + 1):
        in_bounds = words.remaining[positions] >= n
        positions = positions[in_bounds]
        ngram_hashes = extend_rolling_hashes(
            ngram_hashes[in_bounds], hashes[positions + n - 1]
        )
        is_repeated, seen_before = _find_duplicates(ngram_hashes)
        metrics[f"dup_{n}gram_chars"] = _compute_ngram_coverage(
            words, positions[seen_before], n, char_prefix_sums
        )
        positions = positions[is_repeated]
        ngram_hashes = ngram_hashes[is_repeated]
        if n == REPEAT_WINDOW_SIZE:
            metrics["n_repeat_words"] = _compute_ngram_coverage(
                words, positions, n, np.arange(len(words) + 1)
            )
    return metrics


def _salt_hashes_by_text(spans: Spans, hashes: np.ndarray) -> np.ndarray:
    """Salt span hashes with the text index, so identical spans match only within a text."""
    return extend_rolling_hashes(spans.owners.astype(np.uint64), hashes)


def _find_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks of duplicate values: one including first occurrences, one excluding them."""
    order = np.argsort(values)
    ties = np.flatnonzero(np.diff(values[order]) == 0)
    is_repeated = np.zeros(len(values), bool)
    is_repeated[order[ties]] = is_repeated[order[ties + 1]] = True
    positions = np.flatnonzero(is_repeated)
    seen_before = is_repeated.copy()
    seen_before[positions[np.unique(values[positions], return_index=True)[1]]] = False
    return is_repeated, seen_before


def _compute_ngram_coverage(
    words: Spans, starts: np.ndarray, n: int, weight_prefix_sums: np.ndarray
) -> np.ndarray:
    """Sum the weights of words in the n-grams at `starts` per text, counting overlaps once."""
    ends = np.minimum(starts + n, np.append(starts[1:], len(words)))
    cumulative_coverage = np.append(
        0, np.cumsum(weight_prefix_sums[ends] - weight_prefix_sums[starts])
    )
    return np.diff(cumulative_coverage[starts.searchsorted(words.firsts)])
