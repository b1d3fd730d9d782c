"""Helpers for creating DataFrames and comparing their rows."""

import math
import uuid
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pledgemill.sources.tables import TABLE_SCHEMAS


def create_arrow_table(schema, rows):
    """Create an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, schema, rows):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_tuples(df):
    return [tuple(row.values()) for row in collect_dicts(df)]


def read_table_rows(folder, table_name):
    return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()


def assert_same_rows(actual, expected, abs_tol=1e-12):
    """Assert that rows match in any order, comparing floats with `rel_tol=1e-9` and `abs_tol`."""
    actual, expected = (
        sorted(
            collect_tuples(rows) if hasattr(rows, "toArrow") else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        matches = [
            _is_close(a, b, abs_tol)
            for a, b in zip(actual_row, expected_row, strict=True)
        ]
        assert all(matches), f"{actual_row} != {expected_row}"


def assert_matches_sql(df, sql, folder):
    """Assert that `df` has the same columns and rows as a DuckDB query over the tables in `folder`."""
    connection = duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        path = Path(folder) / f"{table_name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{files}')"
            )
    expected = connection.sql(sql)
    assert df.columns == list(expected.columns)
    assert_same_rows(df, expected.fetchall())


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_rows_read(spark, action):
    """Run `action` and return the number of rows its tasks read from files, checkpoints and caches."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    scala_sc = sc._jsc.sc()
    tracker = sc.statusTracker()
    scala_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        scala_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


@contextmanager
def settings(spark, changes):
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _sort_key(row):
    exact_keys = [repr(value) for value in row if not isinstance(value, float)]
    float_keys = [
        (value is None, value or 0.0)
        for value in row
        if isinstance(value, float | None)
    ]
    return exact_keys, float_keys


def _is_close(a, b, abs_tol):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=abs_tol)
    return a == b and type(a) is type(b)
