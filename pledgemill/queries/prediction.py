"""Queries that prepare features, train the classifiers and score campaigns."""

from pyspark.sql import DataFrame, SparkSession

from pledgemill.models import features, splits
from pledgemill.models.classifiers import fit_forest, fit_logistic
from pledgemill.models.features import CATEGORY_CODE_COLUMN, PRELAUNCH_FEATURES, Scaling
from pledgemill.models.splits import train_rows
from pledgemill.plans import predict
from pledgemill.queries.cleaning import clean_campaigns
from pledgemill.queries.snapshots import NEWER, OLDER
from pledgemill.sources.catalog import create_scratch_namespace
from pledgemill.sources.scratch import create_scratch_folder
from pledgemill.sources.tables import read_aligned_exports, read_campaigns


def model_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the goal, backers, category code and label for campaigns with no missing features."""
    labelled = _read_labelled_rows(spark, sf_dir)
    encoded = features.label_encode(labelled, _codes(labelled))
    return encoded.select(
        "id",
        "usd_goal_real",
        "backers",
        "main_category",
        CATEGORY_CODE_COLUMN,
        "target",
    )


def train_test_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reproducibly assign about 25% of campaigns with no missing features to the test set."""
    return _read_train_test_split(spark, sf_dir).select("id", "target", "split")


def stratified_train_test_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reproducibly assign exactly 25% of each class to the test set."""
    return splits.stratified_split(_read_labelled_rows(spark, sf_dir)).select(
        "id", "target", "split"
    )


def standard_scale_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Standardise the three features for all rows using training set statistics."""
    split = _read_train_test_split(spark, sf_dir)
    encoded = features.label_encode(split, _codes(split))
    aliases = {
        "usd_goal_real": "goal_z",
        "backers": "backers_z",
        CATEGORY_CODE_COLUMN: "category_z",
    }
    scaler = Scaling.fit(train_rows(encoded), list(aliases))
    scaled_columns = [
        scaler.standardised(name).alias(alias) for name, alias in aliases.items()
    ]
    return encoded.select("id", "split", *scaled_columns)


def logistic_baseline_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict success probabilities for the test set with the logistic regression baseline."""
    split = _read_train_test_split(spark, sf_dir)
    return fit_logistic(train_rows(split), codes=_codes(split)).score_held_out(split)


def class_weighted_logistic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the baseline with balanced class weights and score the test set."""
    split = _read_train_test_split(spark, sf_dir)
    return fit_logistic(
        train_rows(split), codes=_codes(split), balanced=True
    ).score_held_out(split)


def one_hot_logistic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the baseline with one-hot encoded main categories and score the test set."""
    split = _read_train_test_split(spark, sf_dir)
    return fit_logistic(train_rows(split), one_hot=True).score_held_out(split)


def logistic_coefficients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return standardised log-odds coefficients, fitted on all campaigns with no missing features."""
    return fit_logistic(_read_labelled_rows(spark, sf_dir)).coefficients(spark)


def prelaunch_success_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the test set using only features known at launch: goal, category and planned duration."""
    campaigns = features.with_prelaunch_features(read_campaigns(spark, sf_dir))
    split = splits.train_test_split(
        features.labelled_rows(campaigns, PRELAUNCH_FEATURES)
    )
    return fit_logistic(
        train_rows(split), PRELAUNCH_FEATURES, one_hot=True
    ).score_held_out(split)


def random_forest_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict success probabilities for the test set with the random forest."""
    split = _read_train_test_split(spark, sf_dir)
    return fit_forest(train_rows(split), codes=_codes(split)).score_held_out(split)


def forest_feature_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the random forest and return its feature importances."""
    split = _read_train_test_split(spark, sf_dir)
    return fit_forest(train_rows(split), codes=_codes(split)).feature_importances(spark)


def compare_success_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the baseline and the random forest on the same test set."""
    campaigns = read_campaigns(spark, sf_dir)
    return predict.run_model_comparison(
        campaigns, create_scratch_folder(spark, "report")
    )


def backtest_on_later_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train both models on the older export and evaluate them on campaigns that finished later."""
    return predict.run_backtest(read_aligned_exports(spark, sf_dir), OLDER, NEWER)


def score_export_with_saved_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a random forest on the stored campaigns, save it and score the exports' new campaigns."""
    campaigns = read_campaigns(spark, sf_dir)
    model_folder = create_scratch_folder(spark, "model")
    predict.train_and_save_forest(campaigns, model_folder)
    table = f"{create_scratch_namespace(spark)}.scores"
    return predict.run_batch_scoring(
        clean_campaigns(spark, sf_dir), model_folder, table, campaigns
    )


def _read_labelled_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return features.labelled_rows(read_campaigns(spark, sf_dir))


def _read_train_test_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    return splits.train_test_split(_read_labelled_rows(spark, sf_dir))


def _codes(rows: DataFrame) -> DataFrame:
    return features.category_codes(rows, "main_category")
