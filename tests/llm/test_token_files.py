import zlib
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from tokenizers import Tokenizer

from pledgemill.errors import MissingInputError, SettingsError
from pledgemill.llm import queries
from pledgemill.llm.encoding import Encoder
from pledgemill.llm.tables import BYTE_BPE_FILE, resolve_tokenizer_path
from pledgemill.llm.texts import Texts
from pledgemill.llm.token_files import open_part, read_token_files, write_token_files
from tests.llm.corpus import (
    make_documents_df,
    documents,
    edge_case_rows,
    prose,
    fast_settings,
    text_lists_strategy,
    with_colliding_columns,
)
from tests.support.frames import (
    assert_same_rows,
    collect_dicts,
    read_table_rows,
    collect_tuples,
)

BOUNDARY_CASES = text_lists_strategy(
    *(
        "the",
        "s",
        "t",
        "re",
        "é",
        "×",
        "ж",
        "漢",
        "7",
        "²",
        "'",
        ".",
        ",",
        "<",
        "|",
        "\x00",
        "\x1c",
    ),
    *(
        " ",
        " ",
        "\n",
        "\t",
        "\r",
        "\x85",
        "\xa0",
        "\u2003",
        "\u3000",
        "<|endoftext|>",
        "\u0301",
    ),
)

library = cache(Tokenizer.from_file)
encoder = cache(Encoder)


def encode_whole_texts(tokenizer_path, texts):
    encodings = library(tokenizer_path).encode_batch_fast(
        [t or "" for t in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize("name", [BYTE_BPE_FILE, "word_bpe_49k.json"])
@fast_settings
@given(texts=BOUNDARY_CASES)
def test_token_ids_match_whole_text_encoding(tokenizers_folder, name, texts):
    tokenizer_path = resolve_tokenizer_path(name, tokenizers_folder)
    token_ids, lengths = encoder(tokenizer_path).encode(
        Texts.of(pa.array(texts, pa.string()))
    )
    expected = encode_whole_texts(tokenizer_path, texts)
    assert (token_ids.tolist(), lengths.tolist()) == (
        sum(expected, []),
        [*map(len, expected)],
    )


def test_edge_case_rows_round_trip_across_part_files(
    spark, byte_bpe, tmp_path, many_tasks
):
    rows = edge_case_rows() + [(1000 - n, prose(n, n)) for n in range(100)]
    folder = str(tmp_path / "100% of the [tokens]")
    write_token_files(
        with_colliding_columns(make_documents_df(spark, rows)),
        folder,
        byte_bpe,
        end_id=50256,
    )
    result_rows = sorted(
        collect_tuples(read_token_files(spark, folder)), key=lambda row: row[1]
    )
    doc_ids, offsets, lengths, token_ids = zip(*result_rows)

    assert list(doc_ids) == [None, None, *sorted(i for i, _ in rows if i is not None)]
    assert list(offsets) == [0, *accumulate(lengths)][:-1] and lengths == tuple(
        map(len, token_ids)
    )
    assert {doc_tokens[-1] for doc_tokens in token_ids} == {50256}
    decoded = library(byte_bpe).decode_batch(
        [doc_tokens[:-1] for doc_tokens in token_ids]
    )
    assert_same_rows(
        zip(doc_ids, decoded), [(doc_id, text or "") for doc_id, text in rows]
    )


def test_files_are_flat_arrays_and_reads_follow_manifest(spark, byte_bpe, tmp_path):
    write_token_files(documents(spark, ["Hello world", None]), tmp_path, byte_bpe)
    [part] = collect_dicts(spark.read.parquet(str(tmp_path / "manifest")))
    tokens_path = tmp_path / "parts" / f"{part['name']}.tokens"
    assert np.memmap(tokens_path, "<u2", "r").tolist() == [15496, 995, 0, 0]
    _, offsets, doc_ids = open_part(str(tmp_path), part["name"], part["dtype"])
    assert (offsets.dtype, offsets.tolist(), doc_ids.tolist()) == (
        "<u8",
        [0, 3, 4],
        [0, 1],
    )

    (tmp_path / "parts" / "000000-lost-attempt.tokens").write_bytes(b"\x01")
    assert read_token_files(spark, tmp_path).count() == 2
    with pytest.raises(SettingsError, match="already holds"):
        write_token_files(documents(spark, ["again"]), tmp_path, byte_bpe)
    tokens_path.write_bytes(b"\x01\x00")
    with pytest.raises(Exception, match="not as long as"):
        read_token_files(spark, tmp_path).collect()


def test_large_vocabulary_uses_32_bit_ids(spark, byte_bpe, tmp_path):
    tokenizer_json = (
        library(byte_bpe).to_str().replace('"Hello":15496', '"Hello":70000')
    )
    (tmp_path / "wide.json").write_text(tokenizer_json, encoding="utf-8")
    write_token_files(
        documents(spark, ["Hello world"]), tmp_path, tmp_path / "wide.json"
    )
    assert collect_tuples(read_token_files(spark, tmp_path)) == [
        (0, 0, 3, [70000, 995, 0])
    ]


def test_raises_on_missing_files_and_handles_empty_input(spark, byte_bpe, tmp_path):
    with pytest.raises(MissingInputError, match="Token files"):
        read_token_files(spark, tmp_path)
    write_token_files(documents(spark, []), tmp_path, byte_bpe)
    assert collect_dicts(read_token_files(spark, tmp_path)) == []


def test_query_on_sample_documents(spark, byte_bpe, medium_tables, many_tasks):
    rows = sorted(
        (row["doc_id"], row["text"])
        for row in read_table_rows(medium_tables, "documents")
    )
    doc_ids, texts = zip(*rows)
    token_ids = [
        np.array([*doc_tokens, 0], "<u4")
        for doc_tokens in encode_whole_texts(byte_bpe, texts)
    ]
    expected = zip(
        doc_ids,
        [0, *accumulate(map(len, token_ids))],
        map(len, token_ids),
        map(zlib.crc32, token_ids),
    )
    assert_same_rows(queries.token_id_files(spark, medium_tables), expected)
