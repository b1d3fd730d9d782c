"""Read corpus tables from a data directory and locate the tokenizer files used by the queries."""

import os

from pyspark.sql import DataFrame, SparkSession

from pledgemill.errors import SettingsError
from pledgemill.sources import storage
from pledgemill.sources.tables import table_location

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of the `documents`, `labels`, `benchmark` or `pages` table."""
    return spark.read.parquet(storage.literal_glob(table_location(folder, name)))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise SettingsError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(folder, name)
