"""Check queries that have a SQL equivalent against DuckDB."""

import duckdb
import pytest

from pledgemill.llm import queries, queries_sql
from tests.support.frames import assert_same_rows


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
        (queries.repetition_coverage, queries_sql.BASE_REPETITION_MEASURES),
        (queries.url_verdicts, queries_sql.LONGEST_SITE_RULE),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_matches_duckdb_on_sample_tables(spark, medium_tables, query, sql):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "pages"):
        connection.read_parquet(f"{medium_tables}/{name}.parquet").create_view(name)
    expected = connection.sql(sql)
    assert_same_rows(
        query(spark, medium_tables).select(expected.columns), expected.fetchall()
    )
