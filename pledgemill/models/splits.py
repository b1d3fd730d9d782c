"""Deterministic train/test splits.

Rows are assigned by a hash of the seed and their id. Unlike `randomSplit`, the result is stable
across row orders, partitionings and task retries. All versions of a campaign share a hash, which
prevents leakage between the train and test sets. Rows with a null id are hashed by content.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgemill.functions.text import column
from pledgemill.operators.joins import lookup_join
from pledgemill.operators.ranking import values_at_ranks
from pledgemill.sources.scratch import checkpoint

TEST_SHARE = 0.25
SEED = 42


def train_test_split(
    rows: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add `split`: `test` with probability `test_share`, otherwise `train`. Needs no shuffle."""
    _validate_test_share(test_share)
    uniform = _lot(rows, seed) / 2.0**64 + 0.5
    return rows.withColumn("split", _split_name(uniform < test_share))


def stratified_split(
    rows: DataFrame,
    stratum: str = "target",
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add `split`, assigning exactly `test_share` of each stratum, rounded up, to `test`.

    The rows with the lowest hashes are held out. Only the threshold hash has to be found, so the
    strata are neither sorted nor shuffled. An exact split requires one row per id.
    """
    _validate_test_share(test_share)
    fraction = F.lit(Decimal(str(test_share)))
    hashed = rows.withColumn("_lot", _lot(rows, seed))
    thresholds = values_at_ranks(
        hashed, [stratum], "_lot", {"_limit": lambda n: F.ceil(n * fraction) - 1}
    )
    return (
        lookup_join(hashed, checkpoint(thresholds.drop("n")), [stratum])
        .withColumn("split", _split_name(F.col("_lot") <= F.col("_limit")))
        .drop("_lot", "_limit")
    )


def train_rows(split_df: DataFrame) -> DataFrame:
    """Return the training set."""
    return split_df.filter(F.col("split") == "train")


def held_out_rows(split_df: DataFrame) -> DataFrame:
    """Return the test set."""
    return split_df.filter(F.col("split") == "test")


def _lot(rows: DataFrame, seed: int) -> Column:
    content = F.when(F.col("id").isNull(), F.struct(*map(column, rows.columns)))
    return F.xxhash64(F.lit(seed).cast("bigint"), F.col("id"), content)


def _split_name(is_test: Column) -> Column:
    return F.when(is_test, "test").otherwise("train")


def _validate_test_share(test_share: float) -> None:
    if not 0 < test_share < 1:
        raise ValueError(f"The test share must lie between 0 and 1, not {test_share}.")
