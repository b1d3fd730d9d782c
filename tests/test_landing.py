"""Tests for reading landing files, checked against Python's csv module. All data is synthetic."""

import random

import pytest
from pledgemill.sources import exports
from tests.support import awkward, plain_python
from tests.support.frames import assert_same_rows, settings

LANDING_FILES = awkward.generate_landing_files(random.Random(1))
EXPORT_FILENAME = "campaigns-201801.csv"


def with_spark_conf(spark, overrides, func):
    def wrapper(*args):
        with settings(spark, overrides):
            return func(*args)

    return wrapper


def get_expected_raw_rows(files):
    return [row.values() for row in plain_python.parse_raw_records(files)]


@pytest.mark.parametrize(
    "title, latin_1, expected",
    [(b"\xc3\xa9", False, "é"), (b"\xe9", False, "é"), (b"\xc3\xa9", True, "Ã©")],
)
def test_reads_and_decodes_single_file_with_any_name(
    spark, tmp_path, title, latin_1, expected
):
    awkward.write_files(
        tmp_path, {"june.csv": b"ID ,Name\n1," + title, "july.csv": b"id\n2"}
    )
    result_df = exports.read_snapshot_csv(spark, tmp_path / "june.csv", 2020, latin_1)
    assert_same_rows(result_df, [(2020, 1, expected)])
