"""Tests that results are unchanged when shuffle outputs and cached blocks are lost mid-job."""

import pytest

from pledgemill.models.classifiers import ForestSettings, fit_forest
from pledgemill.models.features import labelled_rows
from pledgemill.queries import (
    evaluation,
    evaluation_sql,
    jobs,
    jobs_sql,
    prediction,
    prediction_sql,
    streams,
    streams_sql,
    success,
    success_sql,
)
from pledgemill.sources.tables import read_campaigns
from tests.support.frames import assert_matches_sql, collect_tuples
from tests.support.sabotage import losing_executors


@pytest.mark.parametrize(
    "query, sql",
    [
        (success.goal_standing_in_category, success_sql.GOAL_PERCENTILE_RANK),
        (success.goal_vs_pledged, success_sql.GOAL_VS_PLEDGED),
        (evaluation.metrics_by_category, evaluation_sql.METRICS_BY_CATEGORY),
        (prediction.model_features, prediction_sql.MODEL_FEATURES),
        (jobs.upsert_campaigns, jobs_sql.CAMPAIGNS_AFTER_UPSERT),
        (streams.stream_snapshot_comparison, streams_sql.SNAPSHOT_TOTALS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_queries_match_sql_under_executor_loss(
    spark, awkward_tables, no_broadcast, query, sql
):
    with losing_executors(spark):
        assert_matches_sql(query(spark, awkward_tables), sql, awkward_tables)


def test_forest_is_deterministic_under_executor_loss(spark, awkward_tables):
    labelled_df = labelled_rows(read_campaigns(spark, awkward_tables))

    def fit_and_score():
        return sorted(
            collect_tuples(
                fit_forest(labelled_df, settings=ForestSettings(trees=5)).score(
                    labelled_df
                )
            )
        )

    baseline_scores = fit_and_score()
    with losing_executors(spark, every_seconds=0.7):
        assert fit_and_score() == baseline_scores
