"""Number formatting for reports. Uses half-even rounding and preserves nulls."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_text(share: Column) -> Column:
    """Format a fraction as a percentage, e.g. 0.375 as `37.50%`."""
    percent = (F.bround(share, 4) * 100).cast("decimal(20, 2)")
    return F.concat(percent.cast("string"), F.lit("%"))


def dollar_text(amount: Column) -> Column:
    """Format an amount in whole dollars, e.g. 12345.4 as `$12,345`."""
    return F.concat(F.lit("$"), F.format_number(amount, 0))
