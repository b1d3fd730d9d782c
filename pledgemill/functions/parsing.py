"""Strict parsers for raw strings. Invalid values become null.

Spark's casts alone are too lenient: they read `12d` and `NaN` as numbers and `1000` as a year.
Each cast is therefore guarded by a format check.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)
ID_PATTERN = r"\A[0-9]++\z"


def parse_number(text: Column) -> Column:
    """Parse a finite double, allowing a sign, decimal point, exponent and surrounding spaces."""
    # Fast path: a string that starts with 1-9 and ends in a digit casts only if it is a decimal.
    # This lets nearly all values skip the regex, which costs several times as much as the cast.
    can_skip_regex = (
        (text >= "1") & (text < ":") & F.substring(text, -1, 1).between("0", "9")
    )
    number = text.try_cast("double")
    is_finite = F.abs(number) <= sys.float_info.max
    return F.when((can_skip_regex | text.rlike(NUMBER_PATTERN)) & is_finite, number)


def parse_time(text: Column) -> Column:
    """Parse `yyyy-MM-dd` (midnight) or `yyyy-MM-dd HH:mm:ss` as a `timestamp_ntz`."""
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_id(text: Column) -> Column:
    """Parse a digits-only string as a 64-bit integer, returning null on overflow."""
    return F.when(text.rlike(ID_PATTERN), text.try_cast("bigint"))
