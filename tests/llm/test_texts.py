"""Check the array-backed text representation against regular expressions."""

import pyarrow as pa
from hypothesis import given, strategies

from pledgemill.llm import texts as module
from pledgemill.llm.pieces import PieceCache
from pledgemill.llm.texts import NOT_SPACE, Texts, iter_chunk_slices
from tests.llm import brute_force
from tests.llm.corpus import fast_settings, text_lists_strategy


@fast_settings
@given(
    text_lists_strategy(
        "a", "\x00", "é", "\N{GAME DIE}", "abcdefgh", "x" * 31, " ", "\n"
    )
)
def test_words_lengths_and_hashes_match_whitespace_tokenization(texts):
    sliced = pa.array(["before", *texts, "after"], pa.string())[1:-1]
    words = Texts.of(sliced).runs(NOT_SPACE)
    words_by_text = [brute_force.whitespace_tokens(text) for text in texts]
    expected = [word for text_words in words_by_text for word in text_words]

    assert [word.decode() for word in words.contents().to_pylist()] == expected
    assert words.counts.tolist() == [*map(len, words_by_text)]
    assert words.texts.code_points(words.starts, words.ends).tolist() == [
        *map(len, expected)
    ]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_chunks_cover_all_rows_with_bounded_size(monkeypatch):
    monkeypatch.setattr(module, "CHUNK_BYTES", 10)
    texts = ["abc", None, "x" * 35, "", "abcd", "abcd", "abcd", "abcd"]
    chunks = [texts[row_slice] for row_slice in iter_chunk_slices(pa.array(texts))]
    assert sum(chunks, []) == texts
    assert all(sum(len(text or "") for text in chunk[:-1]) < 10 for chunk in chunks)


@fast_settings
@given(
    strategies.lists(text_lists_strategy("a", "b", "\x00", "x" * 10, " "), max_size=4)
)
def test_undersized_cache_matches_uncached_results(batches):
    def compute(piece):
        return piece.replace(b"x", b"").replace(b"a", b"aaaaaa")

    cache = PieceCache(compute, slots=5)
    for texts in batches * 2:
        words = Texts.of(pa.array(texts, pa.string())).runs(NOT_SPACE)
        assert list(cache.apply(words)) == [*map(compute, words.contents().to_pylist())]


def test_cached_word_is_computed_once():
    computed = []
    cache = PieceCache(lambda piece: computed.append(piece) or piece)
    for text in ("a b a", "b c"):
        cache.apply(Texts.of(pa.array([text])).runs(NOT_SPACE))
    assert computed == [b"a", b"b", b"c"]
