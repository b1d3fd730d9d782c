"""Data quality audits that report which rows and values cleaning drops, and why."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgemill import schema
from pledgemill.functions.measures import (
    FAILED,
    FINISHED_STATES,
    SUCCESSFUL,
    is_successful,
)
from pledgemill.functions.parsing import parse_number, parse_time
from pledgemill.operators.alignment import as_raw_export, backfill_dollars
from pledgemill.operators.cleaning import drop_exact_duplicates, row_digest
from pledgemill.operators.columns import normalize_state
from pledgemill.operators.reshaping import constant_table, explode_rows, union_by_name
from pledgemill.operators.scope import (
    DEFAULT_SCOPE,
    Scope,
    first_failed_rule_index,
    rule_name,
)


def duplicate_count(raw: DataFrame) -> DataFrame:
    """Return a single row with the number of exact duplicates, excluding first occurrences."""
    n_duplicates = F.coalesce(F.sum(F.col("copies") - 1), F.lit(0))
    return _count_rows_by_digest(raw).agg(n_duplicates.alias("duplicates_removed"))


def export_totals(raw: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Compute each export's duplicate count, and its distinct in-scope count and success rate."""
    in_scope = scope.includes(raw)
    is_success = in_scope & is_successful() if "state" in raw.columns else F.lit(False)
    year = F.col("snapshot_year")
    return (
        _count_rows_by_digest(
            raw, snapshot_year=year, in_scope=in_scope, is_success=is_success
        )
        .groupBy("snapshot_year")
        .agg(
            F.sum(F.col("copies") - 1).alias("duplicates_removed"),
            F.count_if("in_scope").alias("rows_after_filters"),
            F.try_divide(F.count_if("is_success"), F.count_if("in_scope")).alias(
                "success_rate"
            ),
        )
    )


def snapshot_summary(raw: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Return each export's distinct in-scope count and success rate, before deduplicating by id."""
    return export_totals(scope.filter(raw), scope).drop("duplicates_removed")


def cleaning_notes(totals: DataFrame, null_counts: DataFrame) -> DataFrame:
    """Build the audit report for a cleaning run, with one row per section and subject.

    Combines the `export_totals` of the raw rows with the `null_counts` of the cleaned rows.
    """
    year = F.col("snapshot_year").cast("string")
    per_export = totals.select(
        explode_rows(
            [
                _build_audit_row(
                    "duplicates_removed", "all", F.col("duplicates_removed")
                ),
                _build_audit_row(
                    "snapshot_summary",
                    year,
                    F.col("rows_after_filters"),
                    F.col("success_rate"),
                ),
            ]
        )
    )
    zero_duplicates = constant_table(
        totals.sparkSession, [_build_audit_row("duplicates_removed", "all", 0)]
    )
    summary = (
        union_by_name([per_export, zero_duplicates])
        .groupBy("section", "subject", "success_rate")
        .agg(F.sum("n").alias("n"))
        .filter((F.col("section") == "duplicates_removed") | (F.col("n") > 0))
    )
    missing = null_counts.select(
        explode_rows(
            [
                _build_audit_row(
                    "missing_after_clean", F.col("column_name"), F.col("missing")
                )
            ]
        )
    )
    return union_by_name([summary, missing]).select(
        "section", "subject", "n", "success_rate"
    )


def filter_funnel(
    raw: DataFrame, years: Iterable[int], scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count the input, dropped and output rows for each export and cleaning step."""
    rules = scope.rules(raw)
    n_passed = F.coalesce(first_failed_rule_index(rules), F.lit(len(rules)))
    after_rules = _count_rows_by_digest(
        raw, snapshot_year=F.col("snapshot_year"), passed=n_passed
    ).select(
        "snapshot_year",
        F.col("copies").alias("delivered"),
        F.lit(1).alias("duplicate"),
        *[
            (F.col("passed") > i).cast("int").alias(rule.name)
            for i, rule in enumerate(rules)
        ],
    )
    latest_per_id = (
        scope.filter(raw)
        .groupBy("id")
        .agg(F.max("snapshot_year").alias("snapshot_year"))
        .select("snapshot_year", F.lit(1).alias("latest"))
    )
    all_years = constant_table(
        raw.sparkSession, [{"snapshot_year": year} for year in years]
    )

    steps = ["delivered", "duplicate", *[rule.name for rule in rules], "latest"]
    step_counts = (
        union_by_name([after_rules, latest_per_id, all_years])
        .groupBy("snapshot_year")
        .agg(*[F.coalesce(F.sum(step), F.lit(0)).alias(step) for step in steps])
    )
    return step_counts.select(
        "snapshot_year",
        explode_rows(
            {
                "step": step_number,
                "rule": step,
                "rows_in": F.col(prev_step),
                "rows_dropped": F.col(prev_step) - F.col(step),
                "rows_out": F.col(step),
            }
            for step_number, (prev_step, step) in enumerate(
                zip(steps, steps[1:]), start=1
            )
        ),
    )


def rejected_rows(
    exports: Mapping[int, DataFrame], scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the out-of-scope rows with their original values and the first rule each fails.

    `reason` is the rule name and `bad_value` is the raw string that failed it.
    """

    def select_rejected(export: DataFrame) -> DataFrame:
        aligned = backfill_dollars(export.withColumn("_delivered", F.struct("*")))
        rules = scope.rules(aligned)
        failed_rule_index = F.col("_failure")
        checked_values = F.array(*[rule.column for rule in rules]).cast("array<string>")
        return (
            aligned.withColumn("_failure", first_failed_rule_index(rules))
            .filter(failed_rule_index.isNotNull())
            .select(
                "_delivered.*",
                rule_name(rules, failed_rule_index).alias("reason"),
                F.get(checked_values, failed_rule_index).alias("bad_value"),
            )
        )

    raw = [as_raw_export(exports[year], year) for year in sorted(exports)]
    # A column present only in other exports must fail its rule here, as it does in cleaning.
    schema_df = union_by_name(raw).limit(0)
    return union_by_name(
        select_rejected(union_by_name([schema_df, export])) for export in raw
    )


def parse_failures(exports: Mapping[int, DataFrame]) -> DataFrame:
    """Count null, parsed and unparseable values per export and numeric or timestamp column.

    `top_failure` is the most frequent string that could not be parsed.
    """
    parsers = dict.fromkeys(schema.TIME_COLUMNS, parse_time)
    parsers |= dict.fromkeys(schema.AMOUNT_COLUMNS, parse_number)

    def count_parse_results(export: DataFrame, year: int) -> DataFrame:
        names = [name for name in parsers if name in export.columns]
        parse_results = explode_rows(
            {
                "column_name": name,
                "is_null": F.col(name).isNull(),
                "failure": F.when(parsers[name](F.col(name)).isNull(), F.col(name)),
            }
            for name in names
        )
        all_columns = constant_table(
            export.sparkSession, [{"column_name": n} for n in names]
        )
        counts = (
            export.select(parse_results)
            .groupBy("column_name", "is_null", "failure")
            .count()
        )
        return union_by_name([counts, all_columns]).withColumn(
            "snapshot_year", F.lit(year).cast("bigint")
        )

    def sum_counts(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    failed = F.col("failure").isNotNull()
    most_frequent_first = F.when(failed, F.struct(-F.col("count"), "failure"))
    return (
        union_by_name(
            count_parse_results(as_raw_export(export, year), year)
            for year, export in exports.items()
        )
        .groupBy("snapshot_year", "column_name")
        .agg(
            sum_counts(F.col("is_null")).alias("n_null"),
            sum_counts(~F.col("is_null") & ~failed).alias("n_parsed"),
            sum_counts(failed).alias("n_failed"),
            F.min_by("failure", most_frequent_first).alias("top_failure"),
        )
    )


def state_spellings(raw: DataFrame) -> DataFrame:
    """Count rows and spelling variants per export and normalised state.

    `n_lost` counts finished rows that cleaning drops because of a non-canonical spelling.
    """
    counts = (
        raw.filter(F.col("state").isNotNull()).groupBy("snapshot_year", "state").count()
    )
    spellings = normalize_state(counts.withColumn("spelling", F.col("state")))
    is_dropped = F.col("state").isin(*FINISHED_STATES) & (
        F.col("state") != F.col("spelling")
    )
    return spellings.groupBy("snapshot_year", "state").agg(
        F.sum("count").alias("n"),
        F.count("*").alias("n_spellings"),
        F.sum(F.when(is_dropped, F.col("count")).otherwise(0)).alias("n_lost"),
    )


def rule_violations(campaigns: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Validate a cleaned table, returning each rule's violation count and smallest violating id."""
    state = F.col("state")
    launched = F.col("launched")
    deadline = F.col("deadline")
    funded = F.col("usd_pledged_real") >= F.col("usd_goal_real")
    row_rules = {
        "out_of_scope": ~scope.includes(campaigns).eqNullSafe(True),
        "missing_time": launched.isNull() | deadline.isNull(),
        "ends_before_start": deadline.cast("date") < launched.cast("date"),
        "outcome_mismatch": ((state == SUCCESSFUL) & ~funded)
        | ((state == FAILED) & funded),
        "money_without_backers": (F.col("usd_pledged_real") > 0)
        & (F.col("backers") == 0),
    }
    rule_aggs = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.count_if(is_violated).alias("violations"),
            F.min(F.when(is_violated, F.col("id"))).alias("first_id"),
        )
        for rule, is_violated in row_rules.items()
    ]
    row_violations = campaigns.agg(F.array(*rule_aggs).alias("findings")).select(
        F.inline("findings")
    )
    duplicate_ids = campaigns.groupBy("id").count().filter(F.col("count") > 1)
    id_violations = duplicate_ids.agg(
        F.lit("repeated_id").alias("rule"),
        F.coalesce(F.sum("count"), F.lit(0)).alias("violations"),
        F.min("id").alias("first_id"),
    )
    return id_violations.unionByName(row_violations)


def _build_audit_row(
    section: str,
    subject: Column | str,
    n: Column | int,
    success_rate: Column | None = None,
) -> dict[str, object]:
    rate = F.lit(success_rate).cast("double")
    return {"section": section, "subject": subject, "n": n, "success_rate": rate}


def _count_rows_by_digest(raw: DataFrame, **extra_columns: Column) -> DataFrame:
    """Count the `copies` of each distinct row, shuffling only its digest and `extra_columns`."""
    projected = raw.select(
        row_digest().alias("digest"),
        *[expr.alias(name) for name, expr in extra_columns.items()],
    )
    return drop_exact_duplicates(projected, "copies")
