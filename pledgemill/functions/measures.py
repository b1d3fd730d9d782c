"""Predicates and aggregates shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SUCCESSFUL = "successful"
FAILED = "failed"
FINISHED_STATES = (SUCCESSFUL, FAILED)


def is_successful() -> Column:
    """Return whether `state` is exactly `successful`. A null state yields false."""
    return F.col("state").eqNullSafe(SUCCESSFUL)


def success_rate() -> Column:
    """Compute the fraction of successful rows in a group, or null if there are no rows."""
    return F.try_divide(F.count_if(is_successful()), F.count("*"))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def correlation(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation of two non-null columns, or null if either is constant.

    Spark's built-in `corr` raises a division error on a constant column.
    """
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def whole_digits(value: Column) -> Column:
    """Count the digits in a number's integer part: 0 below 1, 3 for 999.5, 4 for 1000."""
    exponent = F.floor(F.log10(value))
    # Just below a power of ten, floating-point error can round log10 up to the next integer.
    digits = F.when(value < F.pow(F.lit(10.0), exponent), exponent).otherwise(
        exponent + 1
    )
    return F.when(value < 1, 0).otherwise(digits).cast("int")
