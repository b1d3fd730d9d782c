"""End-to-end tests for the batch jobs: outputs, input validation, and reruns after a crash."""

import csv
import json
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pledgemill import schema
from pledgemill.errors import (
    MalformedCsvError,
    InconsistentTablesError,
    MissingInputError,
    SettingsError,
)
from pledgemill.models.classifiers import ForestSettings
from pledgemill.operators.alignment import align_exports
from pledgemill.operators.auditing import (
    cleaning_notes,
    export_totals,
    snapshot_summary,
)
from pledgemill.operators.cleaning import clean
from pledgemill.operators.profiling import null_counts
from pledgemill.plans import documents, store, workflow
from pledgemill.plans.clean import CleaningSettings, run_cleaning, run_quarantine
from pledgemill.plans.explore import run_exploration
from pledgemill.plans.sql_report import run_sql_report
from pledgemill.plans.study import run_study
from pledgemill.plans.upsert import CampaignStore, MergeReport
from pledgemill.queries import jobs, profiling_sql, success_sql
from pledgemill.sources import catalog, storage
from pledgemill.sources.cleaned_csv import read_cleaned_csv, write_cleaned_csv
from pledgemill.sources.scratch import generate_unique_name
from pledgemill.sources.tables import read_campaigns, read_export_tables
from pledgemill.sources.warehouse import WarehouseTable
from tests.support import awkward, plain_python
from tests.support.frames import (
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    create_df,
    read_table_rows,
    collect_tuples,
)

# Synthetic exports. Campaign 1 is in both, 2 is duplicated, and 3 is out of scope in the newer one.
TWO_EXPORTS = {
    "old/campaigns-201612.csv": b"""ID ,main category,state,country,currency,goal,usd pledged
1,Art,failed,US,USD,1000,10
2,Games,successful,us,usd,500,600
2,Games,successful,us,usd,500,600
3,Games,failed,US,USD,200,
4,Games,failed,GB,USD,200,1
""",
    "new/campaigns-201801.csv": b"""ID,main_category,state,country,currency,goal,usd_goal_real
1,Art,successful,US,USD,1000,1000
3,Games,canceled,US,USD,200,200
5,Art,failed,US,USD,700,
""",
}
TWO_EXPORTS_RANKING = [(1, "Art", 1, 1.0), (2, "Games", 2, 0.5)]


class SimulatedCrash(Exception):
    """Simulates a crash of the Spark application."""


def stop(*args, **kwargs):
    raise SimulatedCrash


def read_json(directory, name):
    return json.loads((Path(directory) / name).read_text())


def read_csv_rows(directory):
    rows = []
    for part_file in sorted(Path(directory).glob("part-*")):
        with part_file.open(newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


@pytest.fixture
def landing(tmp_path):
    return awkward.write_files(tmp_path / "landing", TWO_EXPORTS)


@pytest.fixture(scope="module")
def cleaned_csv(spark, small_tables, tmp_path_factory):
    return write_cleaned_csv(
        read_campaigns(spark, small_tables), tmp_path_factory.mktemp("csv")
    )


class TestCleaning:
    def test_cleans_edge_case_files_from_landing_directory(self, spark, tmp_path):
        files = awkward.generate_landing_files(random.Random(5))
        cleaned_df = run_cleaning(
            spark, awkward.write_files(tmp_path / "in", files), tmp_path / "out"
        )
        assert cleaned_df.schema == schema.CAMPAIGNS
        assert_same_rows(
            cleaned_df, [row.values() for row in plain_python.cleaned(files)]
        )

    def test_queries_match_reference_on_sample_files(self, spark, medium_tables):
        files = {
            row["path"]: row["content"]
            for row in read_table_rows(medium_tables, "export_files")
        }
        expected = plain_python.cleaned(files)
        for query in (jobs.etl_clean_exports, jobs.clean_any_layout):
            assert_same_rows(
                query(spark, medium_tables), [row.values() for row in expected]
            )

        totals = Counter(row["main_category"] for row in expected)
        successes = Counter(
            row["main_category"] for row in expected if row["state"] == "successful"
        )
        top_categories = sorted(
            totals, key=lambda c: (-successes[c] / totals[c], c is None, c)
        )[:5]
        assert_same_rows(
            jobs.exports_to_category_ranking(spark, medium_tables),
            [
                (rank, c, totals[c], successes[c] / totals[c])
                for rank, c in enumerate(top_categories, start=1)
            ],
        )

    def test_any_layout_keeps_unknown_columns_and_skips_rules_for_missing_columns(
        self, spark, tmp_path
    ):
        files = {
            "campaigns-201612.csv": b"ID,Path,state,a.b `c`\n1,x,failed,v\n2,y,live,\n3,z,failed,",
            "campaigns-201801.csv": b"state,id,Editor-Pick,backers\nsuccessful,1,yes,1e1\n",
        }
        landing = awkward.write_files(tmp_path / "in", files)
        cleaned_df = run_cleaning(
            spark, landing, tmp_path / "out", CleaningSettings(any_layout=True)
        )
        unknown_columns = ["path", "a.b_`c`", "editor-pick"]
        assert cleaned_df.columns == [
            "id",
            "state",
            "backers",
            "snapshot_year",
            *unknown_columns,
        ]
        assert_same_rows(
            cleaned_df,
            [
                (1, "successful", 10.0, 2018, None, None, "yes"),
                (3, "failed", None, 2016, "z", None, None),
            ],
        )

    def test_any_layout_keeps_columns_named_like_internal_columns(
        self, spark, tmp_path
    ):
        columns = [
            "_place",
            "_copies",
            "_salt",
            "_right_0",
            "digest",
            "copies",
            "in_scope",
        ]
        files = {
            "campaigns-201801.csv": awkward.to_csv_bytes(
                ["id", *columns], [[1, *columns]] * 2
            )
        }
        landing = awkward.write_files(tmp_path / "in", files)
        cleaned_df = run_cleaning(
            spark, landing, tmp_path / "out", CleaningSettings(any_layout=True)
        )
        assert collect_dicts(cleaned_df) == [
            {"id": 1, "snapshot_year": 2018, **dict(zip(columns, columns))}
        ]

    @pytest.mark.parametrize("source", ["mirror", "home_market", "press_list"])
    def test_any_layout_cleans_sample_sources(
        self, spark, small_tables, tmp_path, source
    ):
        file_rows = read_table_rows(small_tables, "layout_files")
        files = {
            row["path"]: row["content"] for row in file_rows if row["source"] == source
        }
        landing = awkward.write_files(tmp_path / "in", files)
        cleaned_df = run_cleaning(
            spark, landing, tmp_path / "out", CleaningSettings(any_layout=True)
        )

        exports = {
            path: content
            for path, content in files.items()
            if plain_python.get_snapshot_year(path)
        }
        columns = {row[3] for row in plain_python.build_header_map(exports)} - {None}
        assert (
            columns
            <= set(cleaned_df.columns)
            <= columns | {"snapshot_year", *schema.DOLLAR_COLUMNS}
        )
        rules = {
            "state": lambda state: state in ("successful", "failed"),
            "country": lambda code: (code or "").upper() == "US",
            "currency": lambda code: (code or "").upper() == "USD",
            "usd_goal_real": lambda goal: (goal or 0) > 0,
        }
        in_scope_ids = {
            (row["id"],)
            for row in plain_python.parse_raw_records(files)
            if all(
                predicate(row[name])
                for name, predicate in rules.items()
                if name in columns
            )
        }
        assert_same_rows(cleaned_df.select("id"), in_scope_ids)

    def test_any_layout_without_id_drops_only_exact_duplicates(self, spark, tmp_path):
        landing = awkward.write_files(
            tmp_path / "in", {"campaigns-201801.csv": b"town\na\nb\na\n"}
        )
        cleaned_df = run_cleaning(
            spark, landing, tmp_path / "out", CleaningSettings(any_layout=True)
        )
        assert_same_rows(cleaned_df, [(2018, "a"), (2018, "b")])

    def test_skips_snapshot_comparison_when_no_rows_in_scope(self, spark, tmp_path):
        files = {"campaigns-201801.csv": b"id,state\n1,live\n"}
        cleaned_df = run_cleaning(
            spark, awkward.write_files(tmp_path / "in", files), tmp_path
        )
        assert cleaned_df.schema == schema.CAMPAIGNS and cleaned_df.isEmpty()
        assert not (tmp_path / "snapshot_comparison.json").exists()
        assert (
            read_json(tmp_path, "data_dictionary.json")["columns"]["id"]["non_null"]
            == 0
        )

    def test_snapshot_comparison_matches_summary_and_is_not_overwritten(
        self, spark, small_tables, tmp_path
    ):
        summary_df = snapshot_summary(
            align_exports(read_export_tables(spark, small_tables))
        )
        documents.write_snapshot_comparison(
            spark, tmp_path, documents.collect_metrics_by_year(summary_df)
        )
        saved_metrics = read_json(tmp_path, "snapshot_comparison.json")[
            "by_snapshot_year"
        ]
        assert_same_rows(
            summary_df,
            [(int(year), *row.values()) for year, row in saved_metrics.items()],
        )

        with pytest.raises(SettingsError, match="earlier run"):
            documents.write_snapshot_comparison(spark, tmp_path, {})
        files = {"campaigns-201801.csv": b"id,state\n1,live\n"}
        with pytest.raises(SettingsError, match="earlier run"):
            run_cleaning(spark, awkward.write_files(tmp_path / "in", files), tmp_path)
        assert (
            read_json(tmp_path, "snapshot_comparison.json")["by_snapshot_year"]
            == saved_metrics
        )
        assert not (tmp_path / "campaigns_cleaned.csv").exists()

    def test_quarantine_keeps_raw_columns_and_overwrites_on_rerun(
        self, spark, tmp_path
    ):
        row = {
            "id": 1,
            "state": "failed",
            "country": "US",
            "currency": "USD",
            "goal": "1,000",
        }
        exports = {2016: create_df(spark, schema.EXPORTS[2016], [row])}
        run_quarantine(exports, tmp_path)
        [rejected_row] = collect_dicts(run_quarantine(exports, tmp_path))
        audit_fields = {"snapshot_year": 2016, "reason": "goal", "bad_value": "1,000"}
        assert rejected_row == dict.fromkeys(schema.BASIC_COLUMNS) | row | audit_fields


class TestCleanedCsv:
    def test_round_trips_arbitrary_text(self, spark, tmp_path):
        rng = random.Random(11)
        symbols = [
            *'""",,\\\n\n\r\t #x',
            "\r\n",
            *"\x00\x85\N{BYTE ORDER MARK}\N{GAME DIE}",
        ]
        texts = [
            "".join(rng.choices(symbols, k=rng.randint(1, 6))) for _ in range(6000)
        ]
        rows = [*zip(texts[::2], texts[1::2]), ("long" * 100_000, None), (None, None)]
        input_df = create_df(spark, "name string, category string", rows)
        result_df = read_cleaned_csv(spark, write_cleaned_csv(input_df, tmp_path))
        assert_same_rows(result_df, rows)
        assert result_df.count() == len(rows)
        for index, name in enumerate(input_df.columns):
            assert_same_rows(result_df.select(name), [(row[index],) for row in rows])

    def test_reads_single_file_written_by_another_tool(self, spark, tmp_path):
        (tmp_path / "one.csv").write_bytes(
            b'id,deadline,name\n1,2015-10-09,"a\nb"\n2,,\n'
        )
        result_df = read_cleaned_csv(spark, tmp_path / "one.csv").selectExpr(
            "string(deadline)", "name"
        )
        assert_same_rows(result_df, [("2015-10-09 00:00:00", "a\nb"), (None, None)])

    @pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    def test_reads_crlf_line_endings(self, spark, tmp_path, quoting):
        rows = [(1, "a\r\nb\rc\nd\r", 5.0), (2, "plain", 0.5)]
        columns = ["id", "name", "usd_pledged_real"]
        (tmp_path / "one.csv").write_bytes(
            awkward.to_csv_bytes(columns, rows, "utf-8", "\r\n", quoting)
        )
        result_df = read_cleaned_csv(spark, tmp_path / "one.csv")
        assert result_df.columns == columns
        assert_same_rows(result_df, rows)

    @pytest.mark.parametrize(
        "files", [{}, {"part-0.csv": b"id\n1\n", "_temporary/part-1": b"id"}]
    )
    def test_rejects_incomplete_csv_output(self, spark, tmp_path, files):
        awkward.write_files(tmp_path, files)
        with pytest.raises(MissingInputError, match="unfinished"):
            read_cleaned_csv(spark, tmp_path)


class TestStoring:
    def test_sanitises_column_names_and_returns_row_count(self, spark, tmp_path):
        input_df = create_df(
            spark, "id bigint, `Editor-Pick` string, `a b` string", [(1, "x", "y")]
        )
        table = generate_unique_name("projects")
        assert (
            store.store_campaigns(spark, write_cleaned_csv(input_df, tmp_path), table)
            == 1
        )
        assert collect_tuples(spark.sql(f"SELECT Editor_Pick, a_b FROM {table}")) == [
            ("x", "y")
        ]

    def test_missing_csv_leaves_table_unchanged(self, spark, cleaned_csv, tmp_path):
        table = generate_unique_name("projects")
        n_rows = store.store_campaigns(spark, cleaned_csv, table)
        with pytest.raises(MissingInputError, match="Cleaned CSV not found"):
            store.store_campaigns(spark, tmp_path / "nowhere.csv", table)
        assert spark.table(table).count() == n_rows

    @pytest.mark.parametrize("folder", [None, "it's 100% here"])
    def test_failed_or_interrupted_load_leaves_table_unchanged(
        self, spark, tmp_path, monkeypatch, folder
    ):
        table, folder = generate_unique_name("projects"), folder and tmp_path / folder
        files = {
            "old": b"id,goal\n1,5\n",
            "new": b"id,goal\n2,6\n",
            "bad": b"id,goal\n3,abc\n",
        }
        awkward.write_files(tmp_path, files | {"wider": b"id,goal,name\n4,7,x\n"})

        def load(name):
            store.store_campaigns(spark, tmp_path / name, table, folder)
            return collect_tuples(spark.table(table))

        assert load("old") == [(1, 5.0)]
        with pytest.raises(MalformedCsvError, match="cannot be read"):
            load("bad")
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(storage, "touch", stop)
            load("new")
        assert collect_tuples(spark.table(table)) == [(1, 5.0)]
        assert [*map(load, ["new", "wider", "old"])] == [
            [(2, 6.0)],
            [(4, 7.0, "x")],
            [(1, 5.0)],
        ]

    def test_external_table_can_be_reregistered_after_drop(
        self, spark, cleaned_csv, tmp_path
    ):
        table = generate_unique_name("projects")
        for _ in range(2):
            n_rows = store.store_campaigns(spark, cleaned_csv, table, tmp_path)
            spark.sql(f"DROP TABLE {table}")
        catalog.register_table(spark, table, tmp_path)
        assert spark.table(table).count() == n_rows

    def test_rejects_table_name_registered_at_another_location(
        self, spark, cleaned_csv, tmp_path
    ):
        table = generate_unique_name("projects")
        for folder in ("a", "b"):
            store.store_campaigns(spark, cleaned_csv, table, tmp_path / folder)
        with pytest.raises(SettingsError, match="is taken"):
            catalog.register_table(spark, table, tmp_path / "a")


class TestPublishing:
    def test_missing_csv_or_table_name_creates_no_namespace(
        self, spark, cleaned_csv, tmp_path
    ):
        namespace = generate_unique_name("warehouse")
        with pytest.raises(MissingInputError):
            store.publish_campaigns(spark, tmp_path / "nowhere.csv", namespace)
        with pytest.raises(SettingsError):
            store.publish_campaigns(spark, cleaned_csv, namespace, table="")
        assert not spark.catalog.databaseExists(namespace)

    def test_publish_is_idempotent_per_load_id_and_returns_ranking(
        self, spark, cleaned_csv, small_tables
    ):
        namespace = generate_unique_name("warehouse")
        for _ in range(2):
            publish_result = store.publish_campaigns(
                spark, cleaned_csv, namespace, load_id="january"
            )
        schema_ddl = "place int, main_category string, n bigint, success_rate double"
        ranking_df = create_df(spark, schema_ddl, publish_result.top_categories)
        assert_matches_sql(ranking_df, success_sql.TOP_CATEGORIES, small_tables)

    def test_interrupted_append_adds_no_rows(self, spark, monkeypatch):
        table = WarehouseTable(spark, catalog.create_scratch_namespace(spark), "t")
        table.append(spark.range(10), "first")
        failing_df = spark.range(100).withColumn(
            "id", F.expr("if(id < 99, id, raise_error('lost'))")
        )
        with pytest.raises(Exception, match="lost"):
            table.append(failing_df, "second")
        for patch_target, attr_name in ((storage, "touch"), (table, "_register")):
            with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
                patch.setattr(patch_target, attr_name, stop)
                table.append(spark.range(100), "second")
            assert spark.table(table.full_name).count() == 10

        table.append(spark.range(100), "second")
        assert spark.table(table.full_name).count() == 110

    def test_loads_and_schema_persist_after_drop_table(self, spark, tmp_path):
        table = WarehouseTable(
            spark, generate_unique_name("warehouse"), "t", tmp_path / "it's 100% here"
        )
        table.append(spark.range(10), "first")
        spark.sql(f"DROP TABLE {table.full_name}")
        with pytest.raises(SettingsError, match="extra"):
            table.append(spark.range(1).withColumn("extra", F.lit(1)), "second")
        assert not table.append(spark.range(10), "first")
        assert table.append(spark.range(5), "second")
        assert (table.read().count(), table.read("second").count()) == (15, 5)


class TestSqlReport:
    COLUMNS = "main_category string, state string, usd_goal_real double"

    def test_missing_table_error_includes_table_name(self, spark):
        with pytest.raises(MissingInputError, match="nowhere.projects"):
            run_sql_report(spark, "nowhere.projects")

    def test_only_last_query_requires_snapshot_year(self, spark):
        rows = [("Games", "successful", 12344.0), ("Games", "failed", 12345.0)]
        with catalog.temporary_view(create_df(spark, self.COLUMNS, rows)) as table:
            report_df = run_sql_report(spark, table)
        assert_same_rows(
            report_df,
            [
                ("count_by_category", 1, "Games", 2, None, None),
                ("top_success_rate", 1, "Games", None, 0.5, "50.00%"),
                ("games_goal", 1, "Games", 2, 12344.5, "$12,344"),
            ],
        )

    def test_bound_parameters_prevent_sql_injection(self, spark):
        payload = "x' OR '1' = '1"
        rows = [(payload, "failed", 1.0), ("Games", "failed", 2.0)]
        sql = (
            "SELECT usd_goal_real FROM IDENTIFIER(:table) WHERE main_category = :wanted"
        )
        with catalog.temporary_view(create_df(spark, self.COLUMNS, rows)) as table:
            assert collect_tuples(
                catalog.sql_over_table(spark, table, sql, {"wanted": payload})
            ) == [(1.0,)]
            with pytest.raises(SettingsError, match=":table"):
                catalog.sql_over_table(spark, table, sql, {"table": "mine"})


class TestExploration:
    def test_sections_match_sql_and_overwrite_previous_output(
        self, spark, cleaned_csv, small_tables, tmp_path
    ):
        text_only_csv = write_cleaned_csv(
            create_df(spark, "name string", [("only text",)]), tmp_path
        )
        assert run_exploration(spark, text_only_csv, tmp_path).count() == 1
        run_exploration(spark, cleaned_csv, tmp_path)

        sections = {
            "numeric_summary": profiling_sql.NUMERIC_SUMMARY,
            "text_summary": profiling_sql.TEXT_SUMMARY,
            "histograms": profiling_sql.CLIPPED_HISTOGRAMS,
            "outcome_counts": success_sql.OUTCOME_COUNTS,
            "success_by_category": success_sql.SUCCESS_RATE_BY_CATEGORY,
        }
        reader = spark.read.options(
            header=True, inferSchema=True, multiLine=True, escape='"'
        )
        for name, sql in sections.items():
            assert_matches_sql(
                reader.csv(str(tmp_path / f"{name}.csv")), sql, small_tables
            )
        time_columns = ["mean_time", "min_time", "p25", "p50", "p75", "max_time"]
        schema_ddl = "column_name string, n bigint" + "".join(
            f", {c} timestamp_ntz" for c in time_columns
        )
        time_summary_df = spark.read.csv(
            str(tmp_path / "time_summary.csv"), schema_ddl, header=True
        )
        assert_matches_sql(time_summary_df, profiling_sql.TIME_SUMMARY, small_tables)
        counts = [
            int(row["n"]) for row in read_csv_rows(tmp_path / "outcome_counts.csv")
        ]
        assert counts == sorted(counts, reverse=True)
        assert len(read_csv_rows(tmp_path / "overview.csv")) == 16


class TestUpsert:
    @staticmethod
    def delivery(spark):
        valid_row = {
            "state": "failed",
            "country": "US",
            "currency": "USD",
            "goal": "5",
            "name": "new",
        }
        rows = [{**valid_row, "id": campaign_id} for campaign_id in (1, 2, 4, None)]
        export_df = create_df(
            spark, schema.EXPORTS[2016], [*rows, {"id": 3, "state": "canceled"}]
        )
        return align_exports({2016: export_df})

    def test_merge_reports_counts_and_is_idempotent_and_atomic(
        self, spark, tmp_path, monkeypatch
    ):
        initial_rows = [
            (1, "an old", "Dice", 2016),
            (2, "an old", None, 2018),
            (3, "an old", None, 2016),
        ]
        schema_ddl = "id bigint, name string, category string, snapshot_year bigint"
        CampaignStore(spark, tmp_path).load(create_df(spark, schema_ddl, initial_rows))

        def read_store():
            df = CampaignStore(spark, tmp_path).read()
            return df.select("id", "name", "category", "snapshot_year")

        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(storage, "touch", stop)
            CampaignStore(spark, tmp_path).merge(self.delivery(spark))
        assert_same_rows(read_store(), initial_rows)

        expected_rows = [
            (1, "new", None, 2016),
            *initial_rows[1:],
            (4, "new", None, 2016),
        ]
        for expected_report in (MergeReport(1, 1, 1, 1), MergeReport(0, 2, 1, 1)):
            assert (
                CampaignStore(spark, tmp_path).merge(self.delivery(spark))
                == expected_report
            )
            assert_same_rows(read_store(), expected_rows)


class TestWorkflow:
    def test_resumes_from_failed_stage_after_each_crash(
        self, spark, landing, tmp_path, monkeypatch
    ):
        table = generate_unique_name("projects")
        warehouse = generate_unique_name("warehouse")

        def run():
            return workflow.run_workflow(
                spark, landing, tmp_path / "run", table, warehouse
            )

        def fail_if_rerun(*args, **kwargs):
            pytest.fail("A finished stage ran again.")

        stages = [
            "run_cleaning",
            "store_campaigns",
            "publish_campaigns",
            "top_categories",
        ]
        for completed_stage, failing_stage in zip(stages, stages[1:]):
            with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
                patch.setattr(workflow, failing_stage, stop)
                run()
            monkeypatch.setattr(workflow, completed_stage, fail_if_rerun)

        assert_same_rows(run(), TWO_EXPORTS_RANKING)
        assert spark.table(f"{warehouse}.projects").count() == 3

        spark.sql(
            f"INSERT INTO {table} (id, main_category, state) VALUES (9, 'Art', 'failed')"
        )
        with pytest.raises(InconsistentTablesError):
            run()


class TestStudy:
    def test_report_metrics_match_cleaned_rows(self, spark, medium_tables):
        files = {
            row["path"]: row["content"]
            for row in read_table_rows(medium_tables, "export_files")
        }
        rows = plain_python.cleaned(files)
        totals = Counter(
            row["main_category"] for row in rows if row["main_category"] is not None
        )
        successes = Counter(
            row["main_category"] for row in rows if row["state"] == "successful"
        )
        expected = {
            "shape": {"rows": len(rows), "columns": 16},
            "outcome": Counter(row["state"] for row in rows),
            "missing": Counter(
                name for row in rows for name in row if row[name] is None
            ),
            "success_rate": {
                category: successes[category] / n for category, n in totals.items()
            },
        }
        actual = {}
        metrics_df = jobs.exports_to_results_report(spark, medium_tables)
        for section, subject, data_value, model_value in collect_tuples(metrics_df):
            assert (
                (data_value is None) != (model_value is None) == (section in expected)
            )
            actual.setdefault(section, {})[subject] = (
                model_value if data_value is None else data_value
            )
        assert {section: actual[section] for section in expected} == expected

        n_complete_rows = sum(
            None not in (row["backers"], row["main_category"]) for row in rows
        )
        baseline = actual["logistic_regression"]
        forest = actual["random_forest"]
        assert actual["split"]["train"] + actual["split"]["test"] == n_complete_rows
        assert (
            set(baseline)
            == set(forest)
            == {"accuracy", "precision", "recall", "f1", "roc_auc"}
        )
        gain = 100 * (forest["accuracy"] - baseline["accuracy"])
        assert actual["gain"] == {"accuracy": pytest.approx(gain)}
        assert sum(actual["importance"].values()) == pytest.approx(1)
        assert max(actual["importance"], key=actual["importance"].get) == "backers"

    def test_writes_all_outputs_and_overwrites_report(
        self, spark, small_tables, tmp_path
    ):
        (tmp_path / "results.md").write_text("An earlier report.")
        table = generate_unique_name("projects")
        landing = f"{small_tables}/export_files.parquet"
        metrics_df = run_study(
            spark, landing, tmp_path, table, forest=ForestSettings(trees=3)
        )
        report = (tmp_path / "results.md").read_text()
        assert (
            report.startswith("# Results") and report.count("| `") == metrics_df.count()
        )
        assert f"| `rows` | {spark.table(table).count():,} |" in report
        expected_outputs = [
            "data_dictionary.json",
            "report/histograms.csv",
            "report/feature_importance.csv",
        ]
        assert all((tmp_path / name).exists() for name in expected_outputs)
