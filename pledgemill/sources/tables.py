"""Readers for the Parquet tables in a data folder, each stored as `<name>.parquet`.

Schemas are explicit, so opening a table does not trigger a Spark job.
"""

from pyspark.sql import DataFrame, SparkSession

from pledgemill import schema
from pledgemill.operators.alignment import align_exports
from pledgemill.sources import storage

TABLE_SCHEMAS = {
    "export_2016": schema.EXPORTS[2016],
    "export_2018": schema.EXPORTS[2018],
    "export_files": schema.PACKED_FILES,
    "campaigns": schema.CAMPAIGNS,
    "model_scores": schema.MODEL_SCORES,
    "column_notes": schema.COLUMN_NOTES,
}


def table_location(folder: str, name: str) -> str:
    """Return the path of a table in the data folder."""
    return storage.join_path(folder, f"{name}.parquet")


def export_locations(folder: str) -> dict[int, str]:
    """Return the paths of the raw export tables, keyed by snapshot year."""
    return {year: table_location(folder, f"export_{year}") for year in schema.EXPORTS}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from the data folder."""
    return storage.read_parquet(
        spark, TABLE_SCHEMAS[name], table_location(folder, name)
    )


def read_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Read the cleaned campaigns used by reports and models."""
    return read_table(spark, folder, "campaigns")


def read_export_tables(spark: SparkSession, folder: str) -> dict[int, DataFrame]:
    """Read the raw exports, keyed by snapshot year."""
    return {
        year: read_table(spark, folder, f"export_{year}") for year in schema.EXPORTS
    }


def read_aligned_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Union the raw exports and backfill their dollar columns, ready for cleaning."""
    return align_exports(read_export_tables(spark, folder))
