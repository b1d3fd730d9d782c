"""Column expressions for timestamps without a time zone (`timestamp_ntz`).

`date_format`, `date_trunc` and `unix_micros` convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel value that exports use for an unknown launch date.
UNKNOWN_LAUNCH_DAY = "1970-01-01"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def epoch_seconds(time: Column) -> Column:
    """Return seconds since the Unix epoch as an exact decimal, treating every day as 24 hours."""
    return (time - F.expr(_EPOCH)).cast("decimal(18, 6)")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, rounding down to the second."""
    return F.expr(_EPOCH) + F.floor(seconds).cast("bigint") * F.expr(
        "INTERVAL 1 SECOND"
    )


def time_text(time: Column) -> Column:
    """Format as `yyyy-MM-dd HH:mm:ss`, truncating fractional seconds and preserving nulls."""
    return F.substring_index(time.cast("string"), ".", 1)


def week_start(time: Column) -> Column:
    """Return the Monday on or before the timestamp."""
    return F.trunc(time.cast("date"), "week")


def month_start(time: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(time.cast("date"), "month")


def duration_days(launched: Column, deadline: Column) -> Column:
    """Count calendar days from launch to deadline; null if negative or the launch is unknown."""
    launch_date = launched.cast("date")
    days = F.datediff(deadline.cast("date"), launch_date)
    return F.when(
        (days >= 0) & (launch_date != F.lit(UNKNOWN_LAUNCH_DAY).cast("date")), days
    )
