"""Build training batches from raw documents: filter, resample, deduplicate, decontaminate, pack.

Each stage consumes the output of the previous one. `sf_dir` is the directory containing the
`documents`, `labels` and `benchmark` tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from pledgemill.llm.decontamination import drop_contaminated
from pledgemill.llm.importance import fit_to_labels, filter_resampled
from pledgemill.llm.near_duplicates import drop_near_duplicates
from pledgemill.llm.packing import pack_documents
from pledgemill.llm.repetition import drop_repetitive
from pledgemill.llm.tables import (
    BYTE_BPE_FILE,
    read_corpus_table,
    resolve_tokenizer_path,
)
from pledgemill.session import build_session
from pledgemill.sources.scratch import stage


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repetitive."""
    return drop_repetitive(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Importance-resample towards documents labelled good, sampling at the positive label rate."""
    model, sample_fraction = fit_to_labels(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return filter_resampled(docs, model, sample_fraction)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% five-word shingle overlap)."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into sequences and assign each a position in a training batch."""
    return pack_documents(docs, resolve_tokenizer_path(BYTE_BPE_FILE))


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), stage_name)
    return docs


def main() -> None:
    """Run the pipeline on the folder named on the command line, and save the batch plan."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("tables", help="folder of <table>.parquet")
    parser.add_argument("output", help="new folder for the batch plan")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
