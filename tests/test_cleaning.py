"""Tests for the cleaning rules, using handwritten rows, and for their physical plans."""

from collections import Counter
from itertools import product

import pytest

from pledgemill.errors import MalformedExportError, MissingInputError
from pledgemill.operators import auditing, columns
from pledgemill.operators.alignment import align_exports
from pledgemill.operators.cleaning import (
    clean,
    drop_exact_duplicates,
    keep_latest_per_id,
)
from pledgemill.operators.scope import Scope
from pledgemill.queries import cleaning, snapshots, success
from tests.support.frames import (
    assert_same_rows,
    get_executed_plan,
    create_df,
    collect_tuples,
)

OLD_EXPORT_SCHEMA = "id bigint, state string, country string, currency string, goal string, usd_pledged string"
NEW_EXPORT_SCHEMA = (
    f"{OLD_EXPORT_SCHEMA}, usd_goal_real string, usd_pledged_real string"
)


@pytest.fixture(scope="module")
def raw(spark):
    rows_2016 = [
        (1, "failed", "US", "USD", "1000", "10"),
        (2, "successful", "us", "usd", "500", "600"),
        (2, "successful", "us", "usd", "500", "600"),
        (3, "Successful", "US", "USD", "100", "200"),
        (4, "failed", "GB", "USD", "100", "1"),
        (5, "failed", "US", "EUR", "100", "1"),
        (6, "failed", "US", "USD", "abc", "1"),
        (7, "failed", "US", "USD", "0", "1"),
        (8, "failed", "US", "USD", "300", None),
        (9, "successful", "US", "USD", "200", "250"),
    ]
    rows_2018 = [
        (1, "successful", "US", "USD", "1000", "1200", "1000", "1200"),
        (9, "canceled", "US", "USD", "200", "250", "200", "250"),
        (10, "failed", "US", "USD", "700", "5", None, "5"),
        (11, "failed", "US", "USD", "900", "40", "900", None),
        (12, "successful", "US", "USD", "50", "75", "50", "75"),
    ]
    return align_exports(
        {
            2016: create_df(spark, OLD_EXPORT_SCHEMA, rows_2016),
            2018: create_df(spark, NEW_EXPORT_SCHEMA, rows_2018),
        }
    )


def test_clean_keeps_latest_in_scope_row_per_id(raw):
    assert_same_rows(
        clean(raw).select(
            "id", "snapshot_year", "country", "usd_goal_real", "usd_pledged_real"
        ),
        [
            (1, 2018, "US", 1000.0, 1200.0),
            (2, 2016, "us", 500.0, 600.0),
            (8, 2016, "US", 300.0, 0.0),
            (9, 2016, "US", 200.0, 250.0),
            (11, 2018, "US", 900.0, 0.0),
            (12, 2018, "US", 50.0, 75.0),
        ],
    )


def deduplicate_with_counts(rows):
    return [(*row, count) for row, count in Counter(rows).items()]


def test_duplicate_counts_use_binary_equality(spark):
    # Synthetic values with embedded separator characters and deliberately invalid UTF-8.
    strings = [
        "",
        " ",
        "a",
        "A",
        "\x00",
        "\x1e",
        "\x1f",
        "a\x1f",
        "\x1fa",
        "\xe9",
        "e\u0301",
    ]
    values = [None, b"\xc3", b"\xa9", *[text.encode() for text in strings]]
    rows = list(product([None, 1], values, values, values))
    rows += rows[::3] + rows[::7]
    binary_df = create_df(spark, "id bigint, a binary, b binary, c binary", rows)
    string_df = binary_df.selectExpr("id", "string(a) a", "string(b) b", "string(c) c")
    deduplicated_df = drop_exact_duplicates(string_df, "copies")
    actual_df = deduplicated_df.selectExpr(
        "id", "binary(a)", "binary(b)", "binary(c)", "copies"
    )
    assert_same_rows(actual_df, deduplicate_with_counts(rows))


@pytest.mark.parametrize(
    "rows", [[], [("a", 1, None, "", 0.5)] * 2 + [("a", 1, "", None, 0.5)]]
)
def test_deduplication_preserves_column_names_types_and_order(spark, rows):
    df = create_df(
        spark,
        "_joined string, _apart int, `a.b` string, _copies string, x double",
        rows,
    )
    deduplicated_df = drop_exact_duplicates(df, "n.rows")
    assert deduplicated_df.dtypes == [*df.dtypes, ("n.rows", "bigint")]
    assert_same_rows(deduplicated_df, deduplicate_with_counts(rows))


def test_deduplication_respects_column_collation(spark):
    rows = [("x", "y", "z", "US"), ("x", "y", "z", "us")]
    df = create_df(spark, "a string, b string, c string, country string", rows)
    collated_df = df.selectExpr("a", "b", "c", "country COLLATE UTF8_LCASE AS country")
    assert collect_tuples(
        drop_exact_duplicates(collated_df, "copies").select("copies")
    ) == [(2,)]


def test_export_totals_are_computed_before_deduplicating_by_id(raw):
    assert_same_rows(
        auditing.export_totals(raw), [(2016, 1, 4, 0.5), (2018, 0, 3, 2 / 3)]
    )


@pytest.mark.parametrize(
    "scope, gained",
    [
        (Scope(states=None), {3}),
        (Scope(country=None), {4}),
        (Scope(positive_goal=False), {6, 7, 10}),
        (Scope(currency=None, positive_goal=False), {5, 6, 7, 10}),
    ],
)
def test_each_scope_filter_can_be_disabled(raw, scope, gained):
    assert {row["id"] for row in clean(raw, scope).collect()} == {
        1,
        2,
        8,
        9,
        11,
        12,
    } | gained


def test_usd_column_is_backfilled_only_when_all_null(spark):
    rows = [
        (1, "failed", "US", "USD", "5", "6", None, None),
        (2, "failed", "US", "EUR", "7", "8", None, "not a number"),
    ]
    aligned_df = align_exports({2018: create_df(spark, NEW_EXPORT_SCHEMA, rows)})
    usd_df = aligned_df.select("id", "usd_goal_real", "usd_pledged_real")
    assert_same_rows(usd_df, [(1, "5", None), (2, None, "not a number")])


def test_aligns_exports_with_raw_column_names_and_inferred_types(spark):
    inferred_schema = (
        "`Unnamed: 0` int, `ID_ ` int, `Main Category` string, Goal double, _c4 string"
    )
    old_df = create_df(
        spark,
        inferred_schema,
        [(0, 1, "Art", 1e7, None), (1, 2, "Art", float("nan"), None)],
    )
    new_df = create_df(spark, "id string, goal string", [("3", "12d")])
    assert_same_rows(
        clean(align_exports({2016: old_df, 2018: new_df})),
        [(1, "Art", 1e7, 2016), (2, "Art", None, 2016), (3, None, None, 2018)],
    )


def test_rejects_column_name_collisions(spark):
    with pytest.raises(MalformedExportError, match="a_b"):
        columns.normalize_column_names(create_df(spark, "`A b` int, a_b int", []))
    with pytest.raises(MalformedExportError, match="a_b"):
        columns.sanitize_identifiers(create_df(spark, "`A-b` int, `a b` int", []))


def test_align_exports_requires_at_least_one_export():
    with pytest.raises(MissingInputError):
        align_exports({})


def test_latest_per_id_breaks_ties_ascending_with_nulls_last(spark):
    rows = [
        *[(1, name, 2018) for name in (None, "b", "B")],
        (1, "A", 2016),
        *[(None, name, 2016) for name in ("\U0001f3b2", "\N{FULLWIDTH TILDE}")],
    ]
    versions_df = create_df(spark, "id bigint, name string, snapshot_year bigint", rows)
    expected = [(1, "B", 2018), (None, "\N{FULLWIDTH TILDE}", 2016)]
    assert_same_rows(keep_latest_per_id(versions_df), expected)


def test_null_pledge_is_treated_as_zero_when_breaking_ties(spark):
    rows = [
        (1, "failed", "US", "USD", "9", "4", "9", pledged) for pledged in ("4", None)
    ]
    cleaned_df = clean(align_exports({2018: create_df(spark, NEW_EXPORT_SCHEMA, rows)}))
    assert collect_tuples(cleaned_df.select("usd_pledged_real")) == [(0.0,)]


def test_report_values_are_formatted(spark):
    report_df = create_df(spark, "rate double, goal double", [(0.678, 12345.6)])
    formatted_df = columns.format_report_values(report_df, ["rate"], ["goal"])
    assert collect_tuples(formatted_df) == [("67.80%", "$12,346")]


def test_duplicate_ids_are_reported_as_violations(spark, small_tables):
    history_df = cleaning.clean_campaign_history(spark, small_tables).filter(
        "id IS NOT NULL"
    )
    ids = [row["id"] for row in history_df.collect()]
    duplicate_ids = [campaign_id for campaign_id in ids if ids.count(campaign_id) > 1]
    violations = collect_tuples(auditing.rule_violations(history_df))
    assert ("repeated_id", len(duplicate_ids), min(duplicate_ids)) in violations


def test_cleaning_applies_partial_window_group_limit_before_single_shuffle(
    spark, small_tables
):
    plan = get_executed_plan(cleaning.clean_campaigns(spark, small_tables))
    assert plan.count("Exchange") == 1
    map_side_plan = plan.split("Exchange")[1]
    assert "WindowGroupLimit" in map_side_plan and "Partial" in map_side_plan


def test_export_diff_scans_and_shuffles_each_export_once(
    spark, small_tables, no_broadcast
):
    plan = get_executed_plan(snapshots.export_changes(spark, small_tables))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (2, 2)


def test_category_ranking_prunes_scan_to_two_columns(spark, small_tables):
    plan = get_executed_plan(success.top_categories_by_success(spark, small_tables))
    assert "ReadSchema: struct<main_category:string,state:string>" in plan
    assert "TakeOrderedAndProject" in plan
