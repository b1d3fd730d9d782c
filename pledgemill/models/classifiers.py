"""Train the logistic regression baseline and the random forest with MLlib."""

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgemill.errors import TrainingDataError
from pledgemill.models.features import (
    CATEGORY_CODE_COLUMN,
    HINDSIGHT_FEATURES,
    Features,
    Scaling,
    category_codes,
    input_column,
    label_encode,
    with_model_inputs,
)
from pledgemill.models.splits import SEED
from pledgemill.models.success_model import CLASS_PROBABILITIES_COLUMN, SuccessModel
from pledgemill.operators.joins import Lookup
from pledgemill.session import run_concurrently
from pledgemill.sources.scratch import checkpoint

MAX_ITERATIONS = 1000
TOLERANCE = 1e-12
NUM_SUBFORESTS = 5
ROWS_PER_FOREST_TASK = 200_000
FOREST_TASKS_PER_CORE = 4

_MLLIB_COLUMNS = {
    "featuresCol": "_vector",
    "labelCol": "target",
    "rawPredictionCol": "_margins",
    "probabilityCol": CLASS_PROBABILITIES_COLUMN,
    "predictionCol": "_class",
}
# Saves MLlib an extra pass over the data to infer the number of classes.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters, all independent of the dataset size."""

    trees: int = 100
    max_depth: int = 12
    max_bins: int = 128
    min_leaf_rows: int = 1
    seed: int = SEED


DEFAULT_FOREST = ForestSettings()


class Outcomes(NamedTuple):
    """Counts of failed and successful campaigns in the training set."""

    failures: int
    successes: int


def count_outcomes(train: DataFrame, weight: Column | int = 1) -> Outcomes:
    """Count failures and successes in `train`, raising `TrainingDataError` if either is absent."""
    totals = [F.sum(F.when(F.col("target") == target, weight)) for target in (0, 1)]
    failures, successes = (total or 0 for total in train.agg(*totals).first())
    if not failures or not successes:
        raise TrainingDataError(
            f"Training needs both outcomes, but has {successes} successes and {failures} failures."
        )
    return Outcomes(failures, successes)


def fit_logistic(
    train: DataFrame,
    features: Features = HINDSIGHT_FEATURES,
    codes: Lookup | None = None,
    balanced: bool = False,
    one_hot: bool = False,
    outcomes: Outcomes | None = None,
) -> SuccessModel:
    """Fit an L2-regularised logistic regression on standardised features.

    The objective is the summed log loss plus half the sum of squared coefficients.

    `codes` defaults to the categories in `train`. With `one_hot`, the category code is replaced by
    an unscaled one-hot encoding. With `balanced`, both classes get the same total weight.

    Goals are mostly round numbers and backers are counts, so duplicate rows are common. They are
    first aggregated into weighted rows, which leaves the loss unchanged and speeds up every
    iteration. This is the only pass over `train`. `outcomes` is computed if not provided.
    """
    weight = F.col("_weight")
    grouped = train.groupBy(*features.columns, "target")
    weighted_df = checkpoint(grouped.agg(F.count("*").alias("_weight")))
    failures, successes = outcomes or count_outcomes(weighted_df, weight)
    n_rows = failures + successes
    codes = _resolve_category_codes(weighted_df, features, codes)
    weighted_df = label_encode(weighted_df, codes)

    one_hot = one_hot and codes is not None
    if one_hot:
        scaling = Scaling.fit_weighted(weighted_df, features.numeric, weight)
        # Unknown codes map to the last category, which is dropped, so they encode as all zeros.
        one_hot_encoder = OneHotEncoder(
            inputCol=input_column(CATEGORY_CODE_COLUMN), outputCol="_indicators"
        )
        encoders = [one_hot_encoder.setHandleInvalid("keep")]
    else:
        scaling, encoders = (
            Scaling.fit_weighted(weighted_df, features.encoded_columns, weight),
            [],
        )
    input_cols = [
        *map(input_column, scaling.means),
        *[encoder.getOutputCol() for encoder in encoders],
    ]

    inputs_df = with_model_inputs(weighted_df, features, scaling)
    if balanced:
        class_size = F.when(F.col("target") == 1, successes).otherwise(failures)
        inputs_df = inputs_df.withColumn("_weight", weight * (n_rows / 2 / class_size))
    # MLlib averages the loss, so a penalty of 1 / n on the mean is a penalty of 1 on the sum.
    classifier = LogisticRegression(
        **_MLLIB_COLUMNS,
        weightCol="_weight",
        regParam=1 / n_rows,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    assembler = VectorAssembler(inputCols=input_cols, outputCol="_vector")
    pipeline_model = Pipeline(stages=[*encoders, assembler, classifier]).fit(inputs_df)
    return SuccessModel(features, codes, scaling, pipeline_model)


def fit_forest(
    train: DataFrame,
    features: Features = HINDSIGHT_FEATURES,
    codes: Lookup | None = None,
    settings: ForestSettings = DEFAULT_FOREST,
    outcomes: Outcomes | None = None,
) -> SuccessModel:
    """Fit a random forest on unscaled features, using Gini impurity and bootstrapping all rows.

    MLlib draws bootstrap samples per partition. Rows are partitioned and sorted by id and values,
    so the same data and seed give the same forest on any cluster and after any retry.
    `outcomes` is computed if not provided.

    Each task shuffles a histogram for every node being split, however few rows it holds. Partitions
    are therefore kept few and large, and the independent trees are trained as concurrent
    subforests. Each subforest caches its own copy of the data while training, so concurrency is
    limited to what keeps the cores busy. Training order does not affect the trees.
    """
    n_rows = sum(outcomes or count_outcomes(train))
    codes = _resolve_category_codes(train, features, codes)
    input_cols = [input_column(name) for name in features.encoded_columns]
    key_cols = [*{"id"}.intersection(train.columns), *input_cols, "target"]
    n_partitions = math.ceil(n_rows / ROWS_PER_FOREST_TASK)
    inputs_df = with_model_inputs(
        label_encode(train, codes), features, Scaling()
    ).select(*key_cols)
    partitioned_df = inputs_df.repartition(
        n_partitions, *key_cols
    ).sortWithinPartitions(*key_cols)
    assembler = VectorAssembler(inputCols=input_cols, outputCol="_vector")
    examples_df = checkpoint(
        assembler.transform(partitioned_df).select("_vector", "target")
    )
    examples_df = examples_df.withMetadata("target", _BINARY_LABEL_METADATA)

    subforests = [
        _build_subforest(settings, index)
        for index in range(min(NUM_SUBFORESTS, settings.trees))
    ]
    spark = train.sparkSession
    max_concurrency = math.ceil(
        FOREST_TASKS_PER_CORE * spark.sparkContext.defaultParallelism / n_partitions
    )
    models = run_concurrently(
        spark,
        [partial(subforest.fit, examples_df) for subforest in subforests],
        max_concurrency,
    )
    return SuccessModel(features, codes, Scaling(), PipelineModel([assembler, *models]))


def _build_subforest(settings: ForestSettings, number: int) -> RandomForestClassifier:
    """Build one subforest. Seeds are spaced far apart as MLlib adds the partition index to them."""
    return RandomForestClassifier(
        featuresCol="_vector",
        labelCol="target",
        probabilityCol=f"{CLASS_PROBABILITIES_COLUMN}_{number}",
        rawPredictionCol="",
        predictionCol=f"_class_{number}",
        numTrees=len(range(number, settings.trees, NUM_SUBFORESTS)),
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        minInstancesPerNode=settings.min_leaf_rows,
        impurity="gini",
        bootstrap=True,
        cacheNodeIds=True,
        seed=settings.seed + (number << 32),
    )


def _resolve_category_codes(
    train: DataFrame, features: Features, codes: Lookup | None
) -> Lookup | None:
    if features.category is None:
        return None
    return category_codes(train, features.category) if codes is None else codes
