"""Binary classification metrics over `target`, `prediction` and `probability`; 1 is positive.

Multiple models or segments can be evaluated at once, grouped by the columns in `by`.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pledgemill.functions.measures import ratio_or_zero
from pledgemill.operators.joins import lookup_join
from pledgemill.operators.ranking import running_totals
from pledgemill.operators.sketches import sample_quantile_points
from pledgemill.sources.scratch import checkpoint

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")


def has_prediction() -> Column:
    """Return whether the target and prediction are each 0 or 1."""
    return F.col("target").isin(0, 1) & F.col("prediction").isin(0, 1)


def has_probability() -> Column:
    """Return whether the target is 0 or 1 and the probability is not null."""
    return F.col("target").isin(0, 1) & F.col("probability").isNotNull()


def confusion_counts() -> dict[str, Column]:
    """Return aggregate expressions for the four confusion matrix counts."""
    actual = F.col("target") == 1
    predicted = F.col("prediction") == 1
    cells = (
        actual & predicted,
        ~actual & predicted,
        actual & ~predicted,
        ~actual & ~predicted,
    )
    return {
        name: F.count_if(cell).alias(name)
        for name, cell in zip(CONFUSION_COLUMNS, cells)
    }


def with_classification_metrics(counts: DataFrame) -> DataFrame:
    """Add `n`, accuracy, precision, recall and F1 to confusion counts. 0 / 0 is treated as 0."""
    tp, fp, fn, tn = map(F.col, CONFUSION_COLUMNS)
    return counts.withColumns(
        {
            "n": tp + fp + fn + tn,
            "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
            "precision": ratio_or_zero(tp, tp + fp),
            "recall": ratio_or_zero(tp, tp + fn),
            "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        }
    )


def classification_metrics(
    scores: DataFrame, by: Sequence[str] = ("model",)
) -> DataFrame:
    """Compute confusion counts, accuracy, and positive-class precision, recall and F1."""
    counts = (
        scores.filter(has_prediction()).groupBy(*by).agg(*confusion_counts().values())
    )
    return with_classification_metrics(counts).select(
        *by, "n", *CONFUSION_COLUMNS, "accuracy", "precision", "recall", "f1"
    )


def roc_auc(scores: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """Compute the exact ROC AUC, with half credit for ties. It is null if a class is absent."""
    return _aggregate_auc(scores.filter(has_probability()), by, {})


def evaluate(scores: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """Compute `classification_metrics` and `roc_auc` over the rows that are valid for both."""
    valid_scores = scores.filter(has_prediction() & has_probability())
    return with_classification_metrics(
        _aggregate_auc(valid_scores, by, confusion_counts())
    )


def metrics_by_category(scores: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Evaluate each model per main category. Unmatched campaigns fall under the null category."""
    by = ["model", "main_category"]
    valid_scores = scores.filter(has_prediction() & has_probability())
    categories = campaigns.filter(F.col("id").isNotNull()).select("id", "main_category")
    joined = lookup_join(valid_scores, categories, ["id"])
    df = checkpoint(joined.select(*by, "target", "prediction", "probability"))
    return evaluate(df, by).select(
        *by, "n", "accuracy", "precision", "recall", "f1", "roc_auc"
    )


def threshold_sweep(scores: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """Compute metrics at each threshold from 0% to 100% and flag the one with the best F1.

    A row is predicted positive if its probability is strictly above the threshold. Rows are binned
    once by the number of thresholds they exceed, so the sweep sums at most 102 bins per group.
    """
    probability = F.col("probability")
    nearest_pct = F.least(
        F.greatest(F.rint(probability * 100), F.lit(0.0)), F.lit(100.0)
    )
    bin_index = (
        (nearest_pct + (probability > nearest_pct / 100).cast("int"))
        .cast("int")
        .alias("cleared")
    )
    histograms = (
        scores.filter(has_probability())
        .groupBy(*by, bin_index)
        .agg(*_class_counts().values())
        .groupBy(*by)
        .agg(
            F.collect_list(F.struct("cleared", "n_positive", "n_negative")).alias(
                "cells"
            )
        )
        .withColumn("threshold_pct", F.explode(F.sequence(F.lit(0), F.lit(100))))
    )

    def sum_bins(count_field: str, predicted: bool) -> Column:
        bins = F.filter(
            "cells", lambda x: (x["cleared"] > F.col("threshold_pct")) == predicted
        )
        return F.aggregate(
            bins, F.lit(0).cast("bigint"), lambda acc, x: acc + x[count_field]
        )

    counts = histograms.withColumns(
        {
            "tp": sum_bins("n_positive", True),
            "fp": sum_bins("n_negative", True),
            "fn": sum_bins("n_positive", False),
            "tn": sum_bins("n_negative", False),
        }
    )
    rank = F.row_number().over(
        Window.partitionBy(*by).orderBy(F.desc("f1"), "threshold_pct")
    )
    return with_classification_metrics(counts).select(
        *by,
        "threshold_pct",
        *CONFUSION_COLUMNS,
        "precision",
        "recall",
        "f1",
        (rank == 1).alias("is_best"),
    )


def paired_comparison(scores: DataFrame) -> DataFrame:
    """Compare each pair of models on the campaigns both scored, using their latest predictions.

    Campaigns are first counted by their pattern of correct and incorrect models. Model pairs are
    then generated from those few patterns rather than once per campaign.
    """
    latest = F.max(F.struct("scored_at", "prediction", "target"))
    patterns = (
        scores.filter(has_prediction())
        .groupBy("id", "model")
        .agg((latest["prediction"] == latest["target"]).alias("is_right"))
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_list(F.struct("model", "is_right"))).alias("pattern")
        )
        .groupBy("pattern")
        .count()
    )
    later_models = F.slice("pattern", F.col("position") + 2, F.array_size("pattern"))
    pairs = patterns.select("*", F.posexplode("pattern").alias("position", "a")).select(
        "count", "a", F.explode(later_models).alias("b")
    )

    def count_campaigns(a_is_correct: bool, b_is_correct: bool) -> Column:
        matches = (F.col("a.is_right") == a_is_correct) & (
            F.col("b.is_right") == b_is_correct
        )
        return F.sum(F.when(matches, F.col("count")).otherwise(0))

    return (
        pairs.groupBy(
            F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b")
        )
        .agg(
            F.sum("count").alias("n"),
            count_campaigns(True, True).alias("both_right"),
            count_campaigns(True, False).alias("only_a_right"),
            count_campaigns(False, True).alias("only_b_right"),
            count_campaigns(False, False).alias("both_wrong"),
        )
        .withColumn(
            "accuracy_gain",
            (F.col("only_b_right") - F.col("only_a_right")) / F.col("n"),
        )
    )


def approx_roc_auc(
    scores: DataFrame, by: Sequence[str] = ("model",), max_error: float = 0.002
) -> DataFrame:
    """Estimate ROC AUC within `max_error`, with guaranteed bounds and without shuffling scores.

    Scores are binned at quantiles of each group's positives. Each boundary value gets its own
    bin, so ties on it are counted exactly. Only pairs in the same bin between two boundaries have
    an unknown order, and no such bin holds more than 2 * `max_error` of the positives.
    """
    search_depth = math.ceil(math.log2(1 / max_error))
    n_bins = 2**search_depth
    probability = F.col("probability")
    valid_scores = scores.filter(has_probability()).select(*by, "target", "probability")

    quantile_levels = F.expr(
        f"array({', '.join(f'{i / n_bins}D' for i in range(1, n_bins))})"
    )
    points = sample_quantile_points(
        valid_scores.filter(F.col("target") == 1), by, "probability", 0.5 / n_bins
    )
    boundaries = F.percentile(probability, quantile_levels, F.col("weight"))
    binned = lookup_join(
        valid_scores, checkpoint(points.groupBy(*by).agg(boundaries.alias("cuts"))), by
    )

    bin_index = F.col("cuts_below")
    binned = binned.withColumn("cuts_below", F.lit(0))
    for step in (2**power for power in reversed(range(search_depth))):
        above_boundary = F.get("cuts", bin_index + (step - 1)) < probability
        binned = binned.withColumn(
            "cuts_below", F.when(above_boundary, bin_index + step).otherwise(bin_index)
        )
    on_boundary = F.get("cuts", bin_index).eqNullSafe(probability).alias("on_cut")
    bins = binned.groupBy(*by, bin_index, on_boundary).agg(*_class_counts().values())

    positives = F.col("n_positive").cast("double")
    negatives = F.col("n_negative")
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy(*by).orderBy(bin_index, "on_cut"))
        - negatives
    )

    def compute_auc(within_bin_credit: float) -> Column:
        credit = F.when(F.col("on_cut"), 0.5).otherwise(within_bin_credit)
        u_statistic = F.sum(positives * (F.col("lower_negatives") + credit * negatives))
        return F.try_divide(u_statistic, F.sum(positives) * F.sum(negatives))

    return (
        bins.withColumn("lower_negatives", negatives_below)
        .groupBy(*by)
        .agg(
            F.sum(F.col("n_positive") + negatives).alias("n"),
            compute_auc(0.5).alias("auc_estimate"),
            compute_auc(0.0).alias("auc_low"),
            compute_auc(1.0).alias("auc_high"),
        )
    )


def _class_counts() -> dict[str, Column]:
    return {
        name: F.count_if(F.col("target") == target).alias(name)
        for name, target in (("n_positive", 1), ("n_negative", 0))
    }


def _aggregate_auc(
    scores: DataFrame, by: Sequence[str], extra_counts: dict[str, Column]
) -> DataFrame:
    """Compute class counts, `extra_counts` and ROC AUC (normalised Mann-Whitney U) per group."""
    counts = {**_class_counts(), **extra_counts}
    positives = F.col("n_positive").cast("double")
    u_statistic = F.sum(
        positives * (F.col("n_negative_below") + F.col("n_negative") / 2)
    )
    return (
        running_totals(scores, by, "probability", counts)
        .groupBy(*by)
        .agg(
            *[F.sum(name).alias(name) for name in counts],
            F.try_divide(u_statistic, F.sum(positives) * F.sum("n_negative")).alias(
                "roc_auc"
            ),
        )
    )
