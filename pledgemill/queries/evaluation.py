"""Queries that evaluate models from their logged campaign scores."""

from pyspark.sql import DataFrame, SparkSession

from pledgemill.models import evaluation
from pledgemill.sources.tables import read_campaigns, read_table


def classification_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's confusion matrix counts, accuracy, precision, recall and F1."""
    return evaluation.classification_metrics(_read_scores(spark, sf_dir))


def roc_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC."""
    return evaluation.roc_auc(_read_scores(spark, sf_dir))


def approx_roc_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC to within 0.002, with guaranteed bounds."""
    return evaluation.approx_roc_auc(_read_scores(spark, sf_dir))


def threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's precision and recall per threshold, flagging the one with the best F1."""
    return evaluation.threshold_sweep(_read_scores(spark, sf_dir))


def metrics_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's evaluation metrics per main category."""
    return evaluation.metrics_by_category(
        _read_scores(spark, sf_dir), read_campaigns(spark, sf_dir)
    )


def paired_model_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the accuracy of each pair of models on the campaigns that both scored."""
    return evaluation.paired_comparison(_read_scores(spark, sf_dir))


def _read_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "model_scores")
