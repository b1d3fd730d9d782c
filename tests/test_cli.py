"""End-to-end tests that chain CLI commands into typical user workflows."""

from datetime import datetime

import pytest

from pledgemill.cli import main, named_queries
from pledgemill.sources.scratch import generate_unique_name
from tests.support import awkward

# Synthetic export that can be written under a user-defined filename.
EXPORT_CSV = b"""id,main_category,state,country,currency,goal
1,Games,successful,US,USD,10
2,Games,failed,GB,USD,30
3,Art,failed,US,USD,50
"""


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


def test_csv_to_report_end_to_end(spark, run, tmp_path):
    landing_dir = awkward.write_files(tmp_path / "in", {"spring.csv": EXPORT_CSV})
    csv_path = tmp_path / "campaigns_cleaned.csv"
    table_name = generate_unique_name("projects")

    assert "spring.csv" in run("check-files", landing_dir)
    run(
        "clean",
        landing_dir,
        tmp_path,
        "--export",
        "spring.csv=2021",
        "--country",
        "any",
    )
    run("store", csv_path, "--table", table_name, "--folder", tmp_path)
    report = run("report", "--table", table_name, "--folder", tmp_path)
    assert "50.00%" in report and "$20" in report
    sql = f"SELECT sum(goal) FROM {table_name} WHERE goal > :least AND state = :state"
    param_args = ["--param=least=9.5", "--param=state=failed"]
    assert "80.0" in run(
        "sql", sql, "--table", table_name, "--folder", tmp_path, *param_args
    )

    namespace = generate_unique_name("warehouse")
    run("publish", csv_path, namespace)
    spark.sql(f"DROP TABLE {namespace}.projects")
    assert "$20" in run("report", "--namespace", namespace)


def test_upserted_campaigns_can_be_queried(run, tmp_path):
    landing_dir = awkward.write_files(
        tmp_path / "in", {"campaigns-201801.csv": EXPORT_CSV}
    )
    run("upsert", landing_dir, tmp_path / "store")
    table_arg = f"--table={generate_unique_name('projects')}"
    assert "$10" in run("report", table_arg, "--store", tmp_path / "store")
    assert "Syntax error" in run(
        "sql", "SELEC 1", table_arg, "--store", tmp_path / "store", status=1
    )
    assert "No campaigns" in run("report", table_arg, "--store", tmp_path, status=1)


def test_sql_result_is_saved_and_displayed_without_truncation(spark, run, tmp_path):
    landing_dir = awkward.write_files(
        tmp_path / "in", {"campaigns-201801.csv": EXPORT_CSV}
    )
    run("upsert", landing_dir, tmp_path / "store")
    source_args = [
        "--store",
        tmp_path / "store",
        "--table",
        generate_unique_name("projects"),
    ]
    sql_args = [
        "sql",
        "SELECT id, repeat('x', 99) AS long FROM range(500)",
        *source_args,
    ]
    assert "x" * 99 in run(*sql_args)
    for file_format in ("csv", "parquet"):
        output_path = tmp_path / f"answer.{file_format}"
        run(*sql_args, "--output", output_path)
        saved_df = spark.read.load(str(output_path), file_format, header=True)
        assert saved_df.filter("length(long) = 99").count() == 500
        assert "exists" in run(*sql_args, "--output", output_path, status=1)


def test_invalid_input_prints_error_message_instead_of_traceback(run, tmp_path):
    assert "Cleaned CSV not found" in run(
        "explore", tmp_path / "none.csv", tmp_path, status=1
    )
    assert "outcome_counts" in run("query", "no_such_query", tmp_path, status=1)


def test_queries_run_by_name_and_have_docstrings(run, small_tables):
    assert "successful" in run("query", "outcome_counts", small_tables)
    assert all(query.__doc__ for query in named_queries().values())


def test_stream_resumes_from_checkpoint(run, tmp_path):
    campaign = {
        "launched": datetime(2017, 5, 3),
        "state": "failed",
        "usd_pledged_real": 111.0,
    }
    for part_index, expected_total in enumerate(["111.0", "222.0"]):
        awkward.write_part(tmp_path, "campaigns", part_index, [campaign])
        assert expected_total in run(
            "stream", "stream_weekly_launches", tmp_path, tmp_path / "job"
        )
    assert len(list((tmp_path / "job" / "weeks").glob("*_batch_*"))) == 2
