"""DuckDB reference SQL for the exact evaluation queries."""

CONFUSION_COUNTS = """
    count(*) AS n,
    count(*) FILTER (target = 1 AND prediction = 1) AS tp,
    count(*) FILTER (target = 0 AND prediction = 1) AS fp,
    count(*) FILTER (target = 1 AND prediction = 0) AS fn,
    count(*) FILTER (target = 0 AND prediction = 0) AS tn
"""

POSITIVE_CLASS_METRICS = """
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
"""

QUALITY_METRICS = f"(tp + tn) / n AS accuracy, {POSITIVE_CLASS_METRICS}"

HAS_PREDICTION = "target IN (0, 1) AND prediction IN (0, 1)"
_HAS_PROBABILITY = "target IN (0, 1) AND probability IS NOT NULL"

# ROC AUC via the Mann-Whitney U statistic: the positive-class rank sum, with tied ranks averaged.
_AUC_EXPR = """
    (sum(target * mean_rank) - sum(target) * (sum(target) + 1) / 2)
    / nullif(sum(target) * sum(1 - target), 0)
"""


def _mean_rank_sql(partition_by: str) -> str:
    window = f"(PARTITION BY {partition_by} ORDER BY probability)"
    return f"(rank() OVER {window} + count(*) OVER {window}) / 2 AS mean_rank"


CLASSIFICATION_METRICS = f"""
SELECT *, {QUALITY_METRICS}
FROM (SELECT model, {CONFUSION_COUNTS} FROM model_scores WHERE {HAS_PREDICTION} GROUP BY ALL)
"""

ROC_AUC = f"""
SELECT model, count(*) FILTER (target = 1) AS n_positive,
       count(*) FILTER (target = 0) AS n_negative, {_AUC_EXPR} AS roc_auc
FROM (SELECT *, {_mean_rank_sql("model")} FROM model_scores WHERE {_HAS_PROBABILITY})
GROUP BY model
"""

THRESHOLD_SWEEP = f"""
WITH tried AS (
    SELECT model, target, probability, unnest(range(101))::INT AS threshold_pct
    FROM model_scores
    WHERE {_HAS_PROBABILITY}
), counted AS (
    SELECT model, threshold_pct, {CONFUSION_COUNTS}
    FROM (SELECT *, (probability > threshold_pct::DOUBLE / 100::DOUBLE)::INT AS prediction
          FROM tried)
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY model ORDER BY f1 DESC, threshold_pct) = 1 AS is_best
FROM (SELECT * EXCLUDE (n), {POSITIVE_CLASS_METRICS} FROM counted)
"""

METRICS_BY_CATEGORY = f"""
WITH placed AS (
    SELECT model, main_category, target, prediction, {_mean_rank_sql("model, main_category")}
    FROM model_scores LEFT JOIN campaigns USING (id)
    WHERE {HAS_PREDICTION} AND probability IS NOT NULL
)
SELECT model, main_category, n, {QUALITY_METRICS}, roc_auc
FROM (SELECT model, main_category, {CONFUSION_COUNTS}, {_AUC_EXPR} AS roc_auc
      FROM placed GROUP BY model, main_category)
"""

PAIRED_COMPARISON = f"""
WITH latest AS (
    SELECT id, model, prediction = target AS is_right
    FROM model_scores
    WHERE {HAS_PREDICTION}
    QUALIFY row_number() OVER (
        PARTITION BY id, model ORDER BY scored_at DESC, prediction DESC, target DESC) = 1
)
SELECT a.model AS model_a, b.model AS model_b, count(*) AS n,
       count(*) FILTER (a.is_right AND b.is_right) AS both_right,
       count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a_right,
       count(*) FILTER (NOT a.is_right AND b.is_right) AS only_b_right,
       count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS both_wrong,
       avg(b.is_right::INT - a.is_right::INT) AS accuracy_gain
FROM latest a JOIN latest b ON a.id = b.id AND a.model < b.model
GROUP BY ALL
"""
