"""End-to-end pipeline tests on the sample corpus with injected test cases."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from pledgemill.sources.scratch import stage
from tests.llm import brute_force
from tests.support.frames import collect_dicts, read_table_rows
from tests.support.sabotage import losing_executors


def write_tables(folder, schema_folder, **rows_by_table):
    for name, rows in rows_by_table.items():
        table = pa.Table.from_pylist(
            rows, pq.read_schema(f"{schema_folder}/{name}.parquet")
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def test_each_stage_drops_expected_documents_despite_executor_loss(
    spark, medium_tables, byte_bpe, tmp_path, monkeypatch
):
    tables = {
        n: read_table_rows(medium_tables, n)
        for n in ("documents", "labels", "benchmark")
    }
    docs, benchmark_items = tables["documents"], [
        tuple(row.values()) for row in tables["benchmark"]
    ]
    quality_by_id = {row["doc_id"]: row["quality"] for row in tables["labels"]}
    high_quality_docs = [
        row
        for row in docs
        if quality_by_id.get(row["doc_id"]) and len(row["text"]) > 2000
    ]
    first_text = high_quality_docs[0]["text"]
    second_text = high_quality_docs[1]["text"]
    # Synthetic texts, each paired with the stage that should drop it.
    injected_cases = [
        ("quality_rules", None),
        ("quality_rules", f"{first_text}\n{first_text}"),
        ("quality_classifier", second_text.replace(" ", "### ")),
        ("near_dedup", first_text),
        ("near_dedup", f"{second_text} The end."),
        (
            "decontamination",
            f"{first_text[:900]} {benchmark_items[0][1]} {second_text[:900]}",
        ),
    ]
    docs += [
        {**high_quality_docs[0], "doc_id": 10**6 + n, "text": text}
        for n, (_, text) in enumerate(injected_cases)
    ]

    outputs = {"documents": docs}

    def stage_spy(df, name):
        outputs[name] = collect_dicts(staged_df := stage(df, name))
        return staged_df

    monkeypatch.setattr(corpus_pipeline, "stage", stage_spy)
    with losing_executors(spark, every_seconds=1.5, times=16):
        corpus_pipeline.run(spark, write_tables(tmp_path, medium_tables, **tables))

    *doc_outputs, batches = outputs.values()
    assert all(
        row in before
        for before, after in zip(doc_outputs, doc_outputs[1:])
        for row in after
    )
    ids_by_stage = {
        name: {row["doc_id"] for row in rows} for name, rows in outputs.items()
    }
    for n, (expected_stage, _) in enumerate(injected_cases):
        assert (
            next(name for name in ids_by_stage if 10**6 + n not in ids_by_stage[name])
            == expected_stage
        )

    labeled_ids = quality_by_id.keys() & ids_by_stage["quality_rules"]
    assert sum(
        quality_by_id[i] == (i in ids_by_stage["quality_classifier"])
        for i in labeled_ids
    ) > 0.97 * len(labeled_ids)
    selected_rows = [
        (row["doc_id"], row["text"]) for row in outputs["quality_classifier"]
    ]
    assert ids_by_stage["near_dedup"] == {
        row[2] for row in brute_force.near_duplicates(selected_rows, 5)
    }
    deduplicated_rows = outputs["near_dedup"]
    hits = brute_force.contamination(
        [row["text"] for row in deduplicated_rows], benchmark_items
    )
    clean_ids = {
        row["doc_id"]
        for row, (_, n_hit, _) in zip(deduplicated_rows, hits)
        if not n_hit
    }
    assert (
        ids_by_stage["decontamination"]
        == clean_ids
        == {row["doc_id"] for row in batches}
    )


def test_handles_empty_inputs(spark, small_tables, byte_bpe, tmp_path):
    folder = write_tables(tmp_path, small_tables, documents=[], labels=[], benchmark=[])
    assert collect_dicts(corpus_pipeline.run(spark, folder)) == []
