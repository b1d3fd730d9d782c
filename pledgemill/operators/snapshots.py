"""Comparisons between two snapshots. Per-snapshot output columns are suffixed with the year."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pledgemill.functions.measures import is_successful
from pledgemill.functions.text import column, normalize_label
from pledgemill.operators.cleaning import clean, drop_exact_duplicates
from pledgemill.operators.joins import lookup_join
from pledgemill.operators.ranking import running_totals
from pledgemill.operators.scope import (
    DEFAULT_SCOPE,
    Scope,
    first_failed_rule_index,
    rule_name,
)
from pledgemill.sources.scratch import checkpoint

TRACKED_COLUMNS = (
    "name",
    "category",
    "main_category",
    "state",
    "backers",
    "usd_goal_real",
    "usd_pledged_real",
)
KNOWN_STATES = ("successful", "failed", "canceled", "live", "suspended")


def clean_export(raw: DataFrame, year: int, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Clean a single snapshot in isolation, dropping rows with a null ID."""
    return clean(raw.filter(_is_snapshot_year(year) & F.col("id").isNotNull()), scope)


def diff_exports(
    raw: DataFrame,
    old_year: int,
    new_year: int,
    scope: Scope = DEFAULT_SCOPE,
    tracked_columns: Sequence[str] = TRACKED_COLUMNS,
) -> DataFrame:
    """Return the campaigns that entered scope, left it, or changed in a tracked column.

    Cleaning leaves both sides partitioned by `id`, so the join needs no additional shuffle.
    """
    old_df, new_df = (
        clean_export(raw, year, scope).select(
            "id",
            F.struct(*tracked_columns).alias(side),
            F.col("usd_pledged_real").alias(f"pledged_{year}"),
        )
        for side, year in (("old", old_year), ("new", new_year))
    )
    before, after = F.col("old"), F.col("new")
    changed_columns = [
        F.when(~before[name].eqNullSafe(after[name]), name) for name in tracked_columns
    ]
    change_type = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "dropped")
        .otherwise("changed")
    )
    return (
        old_df.join(new_df, "id", "full")
        .filter(~before.eqNullSafe(after))
        .select(
            "id",
            change_type.alias("change"),
            F.when(change_type == "changed", F.concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
            f"pledged_{old_year}",
            f"pledged_{new_year}",
        )
    )


def count_state_transitions(raw: DataFrame, old_year: int, new_year: int) -> DataFrame:
    """Count campaigns by state transition between two snapshots, across all countries.

    A campaign is `absent` if it has no rows in a snapshot, and `conflicting` if its rows in that
    snapshot have different states.
    """
    labels = F.lit(["other", *KNOWN_STATES])
    code = F.array_position(F.lit(list(KNOWN_STATES)), normalize_label(F.col("state")))
    encoded = raw.filter(F.col("id").isNotNull()).withColumn(
        "code", F.coalesce(code, F.lit(0))
    )

    def resolve_state(year: int) -> Column:
        codes = F.when(_is_snapshot_year(year), F.col("code").cast("int"))
        return (
            F.when(F.count(codes) == 0, "absent")
            .when(F.min(codes) < F.max(codes), "conflicting")
            .otherwise(F.get(labels, F.min(codes)))
            .alias(f"state_{year}")
        )

    transitions = (
        encoded.groupBy("id")
        .agg(resolve_state(old_year), resolve_state(new_year))
        .groupBy(f"state_{old_year}", f"state_{new_year}")
        .agg(F.count("*").alias("n"))
    )
    old_state_window = Window.partitionBy(f"state_{old_year}")
    return transitions.withColumn(
        "share", F.col("n") / F.sum("n").over(old_state_window)
    )


def find_stale_records(
    raw: DataFrame, old_year: int, new_year: int, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find campaigns whose old record is retained, with the reason it was not superseded."""
    rules = scope.rules(raw)
    is_newer = _is_snapshot_year(new_year)
    in_scope = F.col("_failure").isNull()
    per_id = (
        raw.withColumn("_failure", first_failed_rule_index(rules))
        .filter(
            F.col("id").isNotNull()
            & (is_newer | (_is_snapshot_year(old_year) & in_scope))
        )
        .groupBy("id")
        .agg(
            F.max(F.when(in_scope, F.col("snapshot_year"))).alias("kept_from"),
            F.min("_failure").alias("failure"),
            F.count_if(is_newer).alias("later_rows"),
            F.min(F.when(is_newer, F.col("state"))).alias("later_state"),
        )
    )
    reason = F.coalesce(rule_name(rules, F.col("failure")), F.lit("absent"))
    return per_id.filter(F.col("kept_from") == old_year).select(
        "id", reason.alias("reason"), "later_rows", "later_state"
    )


def find_conflicting_ids(raw: DataFrame) -> DataFrame:
    """Find IDs with conflicting records within a snapshot, and list the columns that differ.

    Expects the output of `union_snapshots` before alignment, since a backfilled column would repeat
    the differences in its source column. IDs are counted first, so full rows are compared only for
    the few duplicate IDs.
    """
    keys = ["snapshot_year", "id"]
    value_columns = [name for name in raw.columns if name not in keys]
    rows_with_id = raw.filter(F.col("id").isNotNull())
    duplicate_keys = checkpoint(
        rows_with_id.groupBy(*keys).count().filter("count > 1").select(*keys)
    )

    def flag_conflict(name: str) -> Column:
        value = column(name)
        is_partly_null = F.count(value).between(1, F.count("*") - 1)
        return F.when(is_partly_null | (F.min(value) < F.max(value)), name)

    return (
        drop_exact_duplicates(
            lookup_join(rows_with_id, duplicate_keys, keys, "semi"), "_copies"
        )
        .groupBy(*keys)
        .agg(
            F.sum("_copies").alias("n_rows"),
            F.count("*").alias("n_versions"),
            F.concat_ws(",", *[flag_conflict(name) for name in value_columns]).alias(
                "differing_columns"
            ),
        )
        .filter(F.col("n_versions") > 1)
    )


def drift_by_category(
    raw: DataFrame, old_year: int, new_year: int, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute each main category's campaign count and success rate per snapshot, plus goal drift.

    `goal_distance` is the exact two-sample Kolmogorov-Smirnov statistic of the USD goals.
    """
    years = (old_year, new_year)
    snapshots = raw.filter(
        F.col("main_category").isNotNull() & F.col("snapshot_year").isin(*years)
    )
    goal_col = "usd_goal_real"
    conditions = {f"n_{year}": _is_snapshot_year(year) for year in years}
    conditions |= {
        f"won_{year}": _is_snapshot_year(year) & is_successful() for year in years
    }
    per_goal = checkpoint(
        clean(snapshots, scope, keep_history=True)
        .groupBy("main_category", goal_col)
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ]
        )
    )
    totals = running_totals(
        per_goal, ["main_category"], goal_col, {n: F.sum(n) for n in conditions}
    )

    def compute_ecdf(year: int) -> Column:
        return F.try_divide(
            F.col(f"n_{year}_below") + F.col(f"n_{year}"), f"n_{year}_total"
        )

    return totals.groupBy("main_category").agg(
        *[F.sum(f"n_{year}").alias(f"n_{year}") for year in years],
        *[
            F.try_divide(F.sum(f"won_{year}"), F.sum(f"n_{year}")).alias(
                f"success_rate_{year}"
            )
            for year in years
        ],
        F.max(F.abs(compute_ecdf(old_year) - compute_ecdf(new_year))).alias(
            "goal_distance"
        ),
    )


def _is_snapshot_year(year: int) -> Column:
    return F.col("snapshot_year") == year
