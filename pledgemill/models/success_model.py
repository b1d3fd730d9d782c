"""Scoring, interpretation and persistence for a trained campaign success model."""

from dataclasses import asdict, dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    ProbabilisticClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.feature import OneHotEncoderModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgemill.errors import MissingInputError
from pledgemill.models.features import (
    CATEGORY_CODE_COLUMN,
    Features,
    Scaling,
    label_encode,
    with_model_inputs,
)
from pledgemill.operators.joins import Lookup
from pledgemill.operators.reshaping import constant_table
from pledgemill.sources import storage
from pledgemill.sources.scratch import generate_unique_name

# Classifier output column holding the vector of failure and success probabilities.
CLASS_PROBABILITIES_COLUMN = "_chances"

_COMPLETED_VERSIONS_DIR = "_saved"


@dataclass(frozen=True)
class SuccessModel:
    """A fitted classifier with the category codes and scaling needed to score campaigns."""

    features: Features
    codes: Lookup | None
    scaling: Scaling
    stages: PipelineModel

    def score(self, campaigns: DataFrame) -> DataFrame:
        """Add `status`, the `probability` of success, and `prediction` (1 if probability > 0.5).

        The last two are null where `status` is `missing_feature` or `unknown_category` rather
        than `scored`. A model with one-hot encoding also scores unknown categories.

        For random forests, batch input is sorted by feature within each partition. Adjacent rows
        then follow the same tree branches, which improves CPU cache locality.
        """
        df = label_encode(campaigns, self.codes)
        if self._is_forest and not df.isStreaming:
            df = df.sortWithinPartitions(*reversed(self.features.encoded_columns))
        is_missing = F.array(*[F.col(name).isNull() for name in self.features.columns])
        status = F.when(F.array_contains(is_missing, True), "missing_feature")
        if self.codes is not None and not self._has_indicators:
            status = status.when(
                F.col(CATEGORY_CODE_COLUMN).isNull(), "unknown_category"
            )
        df = df.withColumn("status", status.otherwise("scored"))

        classifiers = self._voters
        weighted_sum = sum(
            weight * vector_to_array(F.col(clf.getProbabilityCol()))[1]
            for clf, weight in classifiers
        )
        probability = weighted_sum / sum(weight for _, weight in classifiers)
        return (
            self.stages.transform(with_model_inputs(df, self.features, self.scaling))
            .withColumn("probability", F.when(F.col("status") == "scored", probability))
            .withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
            .select(*campaigns.columns, "status", "probability", "prediction")
        )

    def score_held_out(self, split_df: DataFrame) -> DataFrame:
        """Return each row's id, target and split, plus probability and prediction for test rows."""
        is_test = F.col("split") == "test"
        scores = [
            F.when(is_test, F.col(c)).alias(c) for c in ("probability", "prediction")
        ]
        return self.score(split_df).select("id", "target", "split", *scores)

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return a logistic model's intercept and weights, with each feature's mean and scale."""
        if self._has_indicators:
            raise ValueError(
                "Coefficients are listed for models with a numeric category code."
            )
        model = self.stages.stages[-1]
        terms = zip(
            self.features.columns, self.features.encoded_columns, model.coefficients
        )
        rows = [
            (term, float(weight), self.scaling.means[name], self.scaling.scales[name])
            for term, name, weight in terms
        ]
        rows.append(("intercept", model.intercept, None, None))
        names = ("term", "coefficient", "feature_mean", "feature_scale")
        return constant_table(spark, [dict(zip(names, row)) for row in rows])

    def feature_importances(self, spark: SparkSession) -> DataFrame:
        """Return a forest's normalised impurity-based feature importances, largest first."""
        totals = sum(
            n_trees * forest.featureImportances.toArray()
            for forest, n_trees in self._voters
        )
        importances = zip(self.features.columns, totals / (totals.sum() or 1))
        ranked = sorted(importances, key=lambda pair: (-pair[1], pair[0]))
        return constant_table(
            spark,
            [
                {"feature": name, "importance": float(importance), "place": rank}
                for rank, (name, importance) in enumerate(ranked, start=1)
            ],
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save a new version in `model_dir`. The previous one stays active until this completes."""
        version = generate_unique_name(
            f"{len(list_saved_versions(spark, model_dir)):06d}"
        )
        version_dir = storage.join_path(model_dir, version)
        self.stages.save(storage.join_path(version_dir, "classifier"))
        if self.codes is not None:
            self.codes.table.write.parquet(
                storage.join_path(version_dir, "category_codes")
            )
        metadata = {**asdict(self.features), "scaling": asdict(self.scaling)}
        storage.write_json(
            spark, storage.join_path(version_dir, "inputs.json"), metadata
        )
        storage.touch(
            spark, storage.join_path(model_dir, _COMPLETED_VERSIONS_DIR, version)
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "SuccessModel":
        """Load the latest version saved in `model_dir`."""
        versions = list_saved_versions(spark, model_dir)
        if not versions:
            raise MissingInputError(
                f"Saved model not found: {model_dir}. Train and save one first."
            )
        version_dir = storage.join_path(model_dir, versions[-1])
        metadata = storage.read_json(
            spark, storage.join_path(version_dir, "inputs.json")
        )
        features = Features(tuple(metadata["numeric"]), metadata["category"])
        codes = None
        if features.category:
            table = spark.read.parquet(storage.join_path(version_dir, "category_codes"))
            codes = Lookup(table, [features.category])
        stages = PipelineModel.load(storage.join_path(version_dir, "classifier"))
        return cls(features, codes, Scaling(**metadata["scaling"]), stages)

    @property
    def _voters(self) -> list[tuple[ProbabilisticClassificationModel, int]]:
        """The classifiers and their weights: 1 for a logistic model, tree count for a forest."""
        return [
            (stage, getattr(stage, "getNumTrees", 1))
            for stage in self.stages.stages
            if isinstance(stage, ProbabilisticClassificationModel)
        ]

    @property
    def _is_forest(self) -> bool:
        return isinstance(self.stages.stages[-1], RandomForestClassificationModel)

    @property
    def _has_indicators(self) -> bool:
        return isinstance(self.stages.stages[0], OneHotEncoderModel)


def list_saved_versions(spark: SparkSession, model_dir: str) -> list[str]:
    """List the fully saved versions of a model, oldest first."""
    return storage.list_names(
        spark, storage.join_path(model_dir, _COMPLETED_VERSIONS_DIR)
    )
