"""Prediction jobs: model comparison, backtesting on a later export, and batch scoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgemill.models.classifiers import (
    DEFAULT_FOREST,
    ForestSettings,
    count_outcomes,
    fit_forest,
    fit_logistic,
)
from pledgemill.models.evaluation import CONFUSION_COLUMNS, evaluate
from pledgemill.models.features import (
    HINDSIGHT_FEATURES,
    Features,
    category_codes,
    labelled_rows,
    with_target,
)
from pledgemill.models.splits import held_out_rows, train_rows, train_test_split
from pledgemill.models.success_model import SuccessModel
from pledgemill.operators.reshaping import union_by_name
from pledgemill.operators.snapshots import clean_export
from pledgemill.session import run_concurrently
from pledgemill.sources import catalog
from pledgemill.sources.cleaned_csv import write_csv
from pledgemill.sources.scratch import checkpoint

BASELINE_MODEL_NAME = "logistic_regression"
FOREST_MODEL_NAME = "random_forest"

FEATURE_IMPORTANCE_CSV = "feature_importance.csv"


def run_model_comparison(
    campaigns: DataFrame, report_folder: str, forest: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Train both models on the same split and return their metrics on the test set.

    Features missing from the input are skipped. The metrics and the random forest's feature
    importances are also written to `report_folder`.
    """
    features = HINDSIGHT_FEATURES.available_in(campaigns)
    split = checkpoint(train_test_split(labelled_rows(campaigns, features)))
    models, metrics = _train_and_evaluate(
        train_rows(split), held_out_rows(split), features, forest
    )
    comparison = checkpoint(
        metrics.withColumn("n_rows", F.col("n_train") + F.col("n_test")).select(
            *("model", "n_rows", "n_train", "n_test", *CONFUSION_COLUMNS),
            *("accuracy", "precision", "recall", "f1", "roc_auc"),
        )
    )
    importances = models[FOREST_MODEL_NAME].feature_importances(campaigns.sparkSession)
    write_csv(importances, report_folder, FEATURE_IMPORTANCE_CSV)
    write_csv(comparison, report_folder, "model_comparison.csv")
    return comparison


def run_backtest(
    raw: DataFrame,
    train_year: int,
    test_year: int,
    forest: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Train both models on an earlier export and test on campaigns finished only in a later one."""
    train = checkpoint(labelled_rows(clean_export(raw, train_year)))
    test = checkpoint(
        labelled_rows(clean_export(raw, test_year)).join(train, "id", "anti")
    )
    _, metrics = _train_and_evaluate(train, test, HINDSIGHT_FEATURES, forest)
    return metrics.withColumnRenamed("n_positive", "n_successful").select(
        "model", "n_train", "n_test", "n_successful", "accuracy", "roc_auc"
    )


def train_and_save_forest(
    campaigns: DataFrame, model_folder: str, forest: ForestSettings = DEFAULT_FOREST
) -> None:
    """Train the random forest on all complete campaigns and save it with its category codes."""
    fit_forest(labelled_rows(campaigns), settings=forest).save(
        campaigns.sparkSession, model_folder
    )


def run_batch_scoring(
    campaigns: DataFrame,
    model_folder: str,
    table: str,
    excluded: DataFrame | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Score cleaned campaigns with a saved model, overwrite `table` with the scores and return it.

    Campaigns with a null id or an id in `excluded` (e.g. the training set) are skipped. The
    table's files are written to `folder`, or to the catalog's default location if omitted.
    """
    spark = campaigns.sparkSession
    model = SuccessModel.load(spark, model_folder)
    to_score = with_target(campaigns.filter(F.col("id").isNotNull()))
    if excluded is not None:
        to_score = to_score.join(excluded.select("id"), "id", "anti")
    scores = model.score(to_score.select("id", "target", *model.features.columns))
    catalog.replace_table(scores.drop(*model.features.columns), table, folder)
    return spark.table(table)


def _train_and_evaluate(
    train: DataFrame, test: DataFrame, features: Features, forest: ForestSettings
) -> tuple[dict[str, SuccessModel], DataFrame]:
    """Fit both models on `train` and evaluate on `test`. Only category encoding uses both sets."""
    codes = (
        category_codes(union_by_name([train, test]), features.category)
        if features.category
        else None
    )
    class_counts = count_outcomes(train)
    baseline_model, forest_model = run_concurrently(
        train.sparkSession,
        [
            lambda: fit_logistic(train, features, codes, outcomes=class_counts),
            lambda: fit_forest(train, features, codes, forest, class_counts),
        ],
    )
    models = {BASELINE_MODEL_NAME: baseline_model, FOREST_MODEL_NAME: forest_model}
    scores = union_by_name(
        model.score(test).select(
            F.lit(name).alias("model"), "target", "prediction", "probability"
        )
        for name, model in models.items()
    )
    split_sizes = {
        "n_train": F.lit(sum(class_counts)).cast("bigint"),
        "n_test": F.col("n"),
    }
    return models, evaluate(checkpoint(scores)).withColumns(split_sizes)
