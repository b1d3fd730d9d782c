"""Tests for column expressions on hand-picked values."""

import math
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from pledgemill.functions import display, measures, parsing, text, times
from tests.support import awkward, plain_python
from tests.support.frames import create_df, settings, collect_tuples


def apply(spark, column_fn, dtype, values):
    df = create_df(spark, f"value {dtype}", [(value,) for value in values])
    return [
        result for (result,) in collect_tuples(df.select(column_fn(F.col("value"))))
    ]


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_sql_mode(request, spark):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_parse_number_accepts_only_finite_decimals(spark, either_sql_mode):
    inputs = [
        *awkward.NUMERIC_STRINGS,
        *awkward.EDGE_CASE_NUMERIC_STRINGS,
        "1e",
        "e5",
        "+",
        "1 2",
        "7f",
        "1" * 400,
    ]
    rng = random.Random(0)
    inputs += [
        "".join(rng.choices("00199.+-eEdfxXp _\t", k=rng.randint(1, 6)))
        for _ in range(9000)
    ]
    inputs += ["0x1p3", "0X1P3", "1e400", "9" * 309]
    expected = [plain_python.number(value) for value in inputs]
    assert apply(spark, parsing.parse_number, "string", inputs) == expected


def test_parse_time_accepts_only_valid_timestamps_in_supported_formats(
    spark, either_sql_mode
):
    inputs = [
        *awkward.TIMESTAMP_STRINGS,
        *awkward.EDGE_CASE_TIMESTAMP_STRINGS,
        "9999-12-31 23:59:59",
        "1582-10-10",
    ]
    expected = [plain_python.parse_timestamp(value) for value in inputs]
    assert apply(spark, parsing.parse_time, "string", inputs) == expected


def test_parse_id_accepts_only_64_bit_integers(spark, either_sql_mode):
    inputs = ["007", "9223372036854775807", "9223372036854775808", "1.0", "x", None]
    assert apply(spark, parsing.parse_id, "string", inputs) == [
        7,
        2**63 - 1,
        *[None] * 4,
    ]


def test_normalize_label_lowercases_and_trims_whitespace(spark):
    labels = [" \tA b\r\n", "\N{NO-BREAK SPACE}X", "", None]
    assert apply(spark, text.normalize_label, "string", labels) == [
        "a b",
        "x",
        "",
        None,
    ]


def test_header_column_names_are_normalized(spark):
    headers = [["ID_ ", " usd pledged", "", "Unnamed: 0"], ["ID", "ID_"]]
    assert apply(spark, text.header_column_names, "array<string>", headers) == [
        ["id", "usd_pledged", None, None],
        ["id", "id_"],
    ]


def test_timestamp_functions_ignore_dst_gap(spark):
    gap_timestamps = [datetime(2015, 3, 8, 2, 30, 0, 999_999), None]

    def round_trip_epoch_seconds(timestamp_col):
        return times.from_epoch_seconds(times.epoch_seconds(timestamp_col))

    assert apply(spark, times.time_text, "timestamp_ntz", gap_timestamps) == [
        "2015-03-08 02:30:00",
        None,
    ]
    assert apply(spark, times.week_start, "timestamp_ntz", gap_timestamps) == [
        date(2015, 3, 2),
        None,
    ]
    assert apply(spark, round_trip_epoch_seconds, "timestamp_ntz", gap_timestamps)[
        0
    ] == datetime(2015, 3, 8, 2, 30)


def test_integer_digit_count_at_power_of_ten_boundaries(spark):
    values = [
        -3.0,
        0.0,
        0.99,
        1.0,
        999.5,
        math.nextafter(1000, 0),
        1000.0,
        1e15 - 1,
        1e22,
        None,
    ]
    expected = [0, 0, 0, 1, 3, 3, 4, 15, 23, None]
    assert apply(spark, measures.whole_digits, "double", values) == expected


def test_formatting_uses_half_even_rounding(spark):
    ratios = [0.375, 1 / 32, 3 / 32, 7501 / 20000, 0.0, 1.0, None]
    expected_percentages = [
        "37.50%",
        "3.12%",
        "9.38%",
        "37.50%",
        "0.00%",
        "100.00%",
        None,
    ]
    assert apply(spark, display.percent_text, "double", ratios) == expected_percentages
    amounts = [0.5, 1.5, 1234566.5, None]
    assert apply(spark, display.dollar_text, "double", amounts) == [
        "$0",
        "$2",
        "$1,234,566",
        None,
    ]
