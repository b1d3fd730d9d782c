"""Check token counts against the unigram decoders of the tokenizers and sentencepiece libraries."""

from pathlib import Path

import pytest
from hypothesis import given, strategies
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, normalizers

from pledgemill.llm import queries
from pledgemill.llm.tables import SENTENCEPIECE_MODEL_FILE, resolve_tokenizer_path
from pledgemill.llm.token_counts import Lattice, count_tokens
from tests.llm.corpus import (
    make_documents_df,
    documents,
    edge_case_rows,
    prose,
    fast_settings,
    with_colliding_columns,
)
from tests.support.frames import assert_same_rows, collect_dicts, read_table_rows

# Appending this protobuf field to a serialized SentencePiece model sets its type to unigram.
UNIGRAM_TRAINER_SPEC = b"\x12\x02\x18\x01"

short_pieces = strategies.text("abé", min_size=1, max_size=4)
piece_scores = strategies.integers(-4, -1).map(float)
tied_vocabularies = strategies.dictionaries(short_pieces, piece_scores, min_size=1)


@pytest.fixture(scope="module")
def model_file(tokenizers_folder):
    return resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizers_folder)


@pytest.fixture(scope="module")
def full_viterbi(model_file):
    model = SentencePieceProcessor(model_file=model_file)
    pieces = [(model.id_to_piece(i), model.get_score(i)) for i in range(len(model))]
    tokenizer = Tokenizer(models.Unigram(pieces, model.unk_id(), byte_fallback=True))
    metaspace_normalizers = [normalizers.Prepend("▁"), normalizers.Replace(" ", "▁")]
    tokenizer.normalizer = normalizers.Sequence(metaspace_normalizers)
    return lambda texts: map(
        len, tokenizer.encode_batch_fast([text or "" for text in texts])
    )


@fast_settings
@given(tied_vocabularies, strategies.text("abéz", max_size=30), strategies.booleans())
def test_counts_match_tokenizer_for_ties_and_unknown_characters(
    scores, text, byte_fallback
):
    reserved_tokens = [
        ("<unk>", 0.0),
        *[(f"<0x{value:02X}>", 0.0) for value in range(256)],
    ]
    tokenizer = models.Unigram([*reserved_tokens, *scores.items()], 0, byte_fallback)
    assert Lattice(scores, byte_fallback).count(text) == len(tokenizer.tokenize(text))


def test_tie_break_prefers_longer_last_piece_over_fewer_pieces():
    scores = {"a": -1.0, "b": -1.0, "cd": -1.0, "abc": -2.0, "d": -1.0}
    assert Lattice(scores, byte_fallback=False).count("abcd") == 3


def test_handles_edge_cases_and_column_collisions(spark, model_file, full_viterbi):
    rows = [*edge_case_rows(), (60, "  two   spaces ▁ and a mark▁")]
    counts_df = count_tokens(
        with_colliding_columns(make_documents_df(spark, rows)), model_file
    )
    doc_ids, texts = zip(*rows)
    assert_same_rows(
        counts_df.select("doc_id", "n_tokens"), zip(doc_ids, full_viterbi(texts))
    )


def test_counts_match_sentencepiece(spark, model_file):
    unigram = SentencePieceProcessor(
        model_proto=Path(model_file).read_bytes() + UNIGRAM_TRAINER_SPEC
    )
    texts = [prose(n, n) for n in range(200)]
    result_rows = collect_dicts(count_tokens(documents(spark, texts), model_file))
    assert [row["n_tokens"] for row in result_rows] == [
        *map(len, unigram.encode(texts))
    ]


def test_query_on_sample_documents(spark, medium_tables, full_viterbi):
    rows = read_table_rows(medium_tables, "documents")
    expected = zip(
        [row["doc_id"] for row in rows], full_viterbi(row["text"] for row in rows)
    )
    assert_same_rows(queries.unigram_token_counts(spark, medium_tables), expected)


def test_handles_empty_input(spark, model_file):
    assert collect_dicts(count_tokens(documents(spark, []), model_file)) == []
