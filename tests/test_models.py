"""Tests for splits, scaling and both classifiers, using NumPy references and held-out campaigns."""

import math
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from pledgemill.errors import MissingInputError, TrainingDataError
from pledgemill.models import splits
from pledgemill.models.classifiers import ForestSettings, fit_forest, fit_logistic
from pledgemill.models.features import (
    Features,
    Scaling,
    labelled_rows,
    with_prelaunch_features,
)
from pledgemill.models.success_model import SuccessModel
from pledgemill.operators.snapshots import clean_export
from pledgemill.plans.predict import run_model_comparison
from pledgemill.queries import cleaning, prediction
from pledgemill.sources import storage
from pledgemill.sources.tables import read_aligned_exports, read_campaigns
from tests.support import awkward
from tests.support.frames import (
    assert_same_rows,
    collect_dicts,
    create_df,
    settings,
    read_table_rows,
    collect_tuples,
)
from tests.support.plain_python import (
    compute_auc,
    predict_probabilities,
    fit_logistic_regression,
)

FEATURES = ["usd_goal_real", "backers", "main_category"]
CAMPAIGN_SCHEMA = (
    "id bigint, usd_goal_real double, backers double, main_category string"
)
SMALL_FOREST_SETTINGS = ForestSettings(trees=5, max_depth=4)


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def get_complete_campaigns(tables, required_columns=FEATURES):
    pdf = (
        pd.DataFrame(read_table_rows(tables, "campaigns"))
        .dropna(subset=required_columns)
        .set_index("id")
    )
    return encode_categories(pdf.assign(won=(pdf["state"] == "successful").astype(int)))


def encode_categories(pdf):
    labels = sorted(set(pdf["main_category"]))
    return pdf.assign(code=pdf["main_category"].map(labels.index))


def join_with_input(result, tables, required_columns=FEATURES):
    """Join the result to its input rows on id, asserting that both have exactly the same ids."""
    input_pdf = get_complete_campaigns(tables, required_columns)
    result = result.toPandas().set_index("id")
    assert sorted(result.index) == sorted(input_pdf.index)
    joined_pdf = input_pdf.join(result)
    assert (
        "target" not in joined_pdf or (joined_pdf["target"] == joined_pdf["won"]).all()
    )
    assert_holdout_fraction(joined_pdf)
    return joined_pdf


def assert_holdout_fraction(pdf):
    assert abs((pdf["split"] == "test").sum() - len(pdf) / 4) <= 2 * math.sqrt(len(pdf))


def split_train_test(pdf):
    train = pdf[pdf["split"] == "train"]
    test = pdf[pdf["split"] == "test"]
    if "probability" in pdf:
        assert train[["probability", "prediction"]].isna().all(axis=None)
        assert test["probability"].between(0, 1).all()
        assert (test["prediction"] == (test["probability"] > 0.5)).all()
    return train, test


def standardised(pdf, train, columns=("usd_goal_real", "backers", "code")):
    columns = list(columns)
    return (
        (pdf[columns] - train[columns].mean()) / train[columns].std(ddof=0)
    ).to_numpy()


class TestSplits:
    @pytest.mark.parametrize(
        "query", [prediction.train_test_split, prediction.stratified_train_test_split]
    )
    def test_split_is_unbiased_across_subgroups(self, spark, medium_tables, query):
        pdf = join_with_input(query(spark, medium_tables), medium_tables)
        id_buckets = pd.qcut(pdf.index, 8).codes
        for group_key in ("won", "main_category", pdf["launched"].dt.year, id_buckets):
            for _, group in pdf.groupby(group_key):
                assert_holdout_fraction(group)

    def test_each_stratum_has_exact_holdout_size(self, spark, tables):
        pdf = join_with_input(
            prediction.stratified_train_test_split(spark, tables), tables
        )
        for _, stratum in pdf.groupby("won"):
            assert (stratum["split"] == "test").sum() == math.ceil(len(stratum) / 4)

    @pytest.mark.parametrize(
        "split", [splits.train_test_split, splits.stratified_split]
    )
    def test_split_depends_on_seed_not_partitioning(self, spark, split):
        df = spark.range(401).withColumn("target", (F.col("id") == 0).cast("int"))
        baseline_split = sorted(collect_tuples(split(df)))
        assert (
            sorted(
                collect_tuples(split(df.repartition(5).sortWithinPartitions(-df.id)))
            )
            == baseline_split
        )
        assert sorted(collect_tuples(split(df, seed=1))) != baseline_split

    def test_null_id_rows_are_assigned_independently(self, spark):
        df = spark.range(3000).selectExpr(
            "if(id % 3 > 0, id, NULL) AS id", "id AS v", "1 AS k"
        )
        assert splits.held_out_rows(splits.stratified_split(df, "k")).count() == 750
        null_id_df = splits.train_test_split(df).where("id IS NULL")
        assert_holdout_fraction(null_id_df.toPandas())


class TestScaling:
    def test_uses_training_set_statistics(self, spark, tables):
        pdf = join_with_input(prediction.standard_scale_features(spark, tables), tables)
        expected = standardised(pdf, split_train_test(pdf)[0])
        assert np.allclose(
            pdf[["goal_z", "backers_z", "category_z"]], expected, rtol=0, atol=1e-9
        )

    @pytest.mark.parametrize("tasks", [1, 3, 7, 8])
    def test_constant_column_is_only_centred(self, spark, tasks):
        constant_df = spark.range(1000, numPartitions=tasks).select(
            F.lit(0.1).alias("v")
        )
        scaled_df = constant_df.select(
            Scaling.fit(constant_df, ["v"]).standardised("v")
        )
        assert_same_rows(scaled_df, [(0.0,)] * 1000)


class TestLogistic:
    def test_coefficients_match_reference(self, spark, tables):
        pdf = get_complete_campaigns(tables)
        result_pdf = (
            prediction.logistic_coefficients(spark, tables).toPandas().set_index("term")
        )
        reference_coefs = fit_logistic_regression(
            standardised(pdf, pdf), pdf["won"].to_numpy()
        )
        actual_coefs = result_pdf["coefficient"][["intercept", *FEATURES]]
        assert np.allclose(actual_coefs, reference_coefs, rtol=1e-5, atol=1e-6)
        features_pdf = pdf[["usd_goal_real", "backers", "code"]]
        assert np.allclose(result_pdf["feature_mean"][FEATURES], features_pdf.mean())
        assert np.allclose(
            result_pdf["feature_scale"][FEATURES], features_pdf.std(ddof=0)
        )

    @pytest.mark.parametrize(
        "query",
        [prediction.logistic_baseline_scores, prediction.class_weighted_logistic],
    )
    def test_scores_match_reference(self, spark, tables, query):
        train, test = split_train_test(join_with_input(query(spark, tables), tables))
        targets, weights = train["won"].to_numpy(), None
        if query is prediction.class_weighted_logistic:
            weights = len(targets) / (2 * np.bincount(targets)[targets])
        reference_coefs = fit_logistic_regression(
            standardised(train, train), targets, weights
        )
        expected = predict_probabilities(reference_coefs, standardised(test, train))
        assert np.allclose(test["probability"], expected, atol=1e-4)

    def test_one_hot_scores_match_reference(self, spark, tables):
        pdf = join_with_input(prediction.one_hot_logistic(spark, tables), tables)
        train, test = split_train_test(pdf)

        def build_features(split_pdf):
            indicators = [
                split_pdf["main_category"] == c for c in set(train["main_category"])
            ]
            return np.column_stack(
                [standardised(split_pdf, train, FEATURES[:2]), *indicators]
            )

        reference_coefs = fit_logistic_regression(
            build_features(train), train["won"].to_numpy()
        )
        assert np.allclose(
            test["probability"],
            predict_probabilities(reference_coefs, build_features(test)),
            atol=1e-4,
        )

    @pytest.mark.parametrize("categories", ["ab", "a"])
    def test_unseen_category_is_encoded_as_all_zeros(self, spark, categories):
        labels = [categories[n % len(categories)] for n in range(40)]
        targets = np.array([int(n % 4 == 0) for n in range(40)])
        rows = [(n, 1.0, 1.0, labels[n], int(targets[n])) for n in range(40)]
        model = fit_logistic(
            create_df(spark, f"{CAMPAIGN_SCHEMA}, target int", rows), one_hot=True
        )
        [scored_row] = collect_dicts(
            model.score(create_df(spark, CAMPAIGN_SCHEMA, [(99, 1.0, 1.0, "new")]))
        )
        indicators = np.array(
            [[label == c for c in categories] for label in labels], dtype=float
        )
        expected = predict_probabilities(
            fit_logistic_regression(indicators, targets), np.zeros(len(categories))
        )
        assert scored_row["probability"] == pytest.approx(expected, abs=1e-5)

    def test_prelaunch_model_meets_auc_and_calibration_thresholds(
        self, spark, medium_tables
    ):
        required_columns = ["usd_goal_real", "main_category", "launched", "deadline"]
        scores_df = prediction.prelaunch_success_model(spark, medium_tables)
        _, test = split_train_test(
            join_with_input(scores_df, medium_tables, required_columns)
        )
        assert compute_auc(test["won"], test["probability"]) >= 0.6
        assert abs(test["probability"].mean() - test["won"].mean()) <= 0.07

    def test_duration_feature_is_strictly_increasing(self, spark):
        start = datetime(2015, 3, 1)
        placeholder = datetime(1970, 1, 1)
        rows = [(start, start + timedelta(days), 1.0) for days in (-9, -1, 0, 100, 400)]
        schema_ddl = (
            "launched timestamp_ntz, deadline timestamp_ntz, usd_goal_real double"
        )
        campaigns_df = create_df(spark, schema_ddl, [*rows, (placeholder, start, 1.0)])
        features_pdf = with_prelaunch_features(campaigns_df).toPandas()
        assert (np.diff(features_pdf["log_days"]) > 0).all()
        assert list(features_pdf["launch_unknown"]) == [0, 0, 0, 0, 0, 1]

    def test_prelaunch_model_has_no_post_launch_leakage(
        self, spark, awkward_tables, tmp_path
    ):
        masked_values = {"backers": None, "pledged": None, "usd_pledged_real": 0.0}
        rows = [
            row | masked_values for row in read_table_rows(awkward_tables, "campaigns")
        ]
        masked_tables = awkward.write_tables(tmp_path, {"campaigns": rows})
        original_pdf, masked_pdf = (
            prediction.prelaunch_success_model(spark, tables_dir)
            .toPandas()
            .sort_values("id")
            for tables_dir in (awkward_tables, masked_tables)
        )
        assert list(original_pdf["id"]) == list(masked_pdf["id"])
        assert np.allclose(
            original_pdf["probability"], masked_pdf["probability"], equal_nan=True
        )


class TestForest:
    def test_holdout_metrics_meet_thresholds(self, spark, medium_tables):
        scores_df = prediction.random_forest_scores(spark, medium_tables)
        _, test = split_train_test(join_with_input(scores_df, medium_tables))
        assert compute_auc(test["won"], test["probability"]) >= 0.92
        assert (test["prediction"] == test["won"]).mean() >= 0.84
        assert (test.groupby(FEATURES)["probability"].nunique() == 1).all()

    def test_feature_importance_ranks_backers_first_and_category_last(
        self, spark, medium_tables
    ):
        ranking = collect_tuples(
            prediction.forest_feature_importance(spark, medium_tables)
        )
        names, importances, ranks = zip(*ranking)
        assert names == ("backers", "usd_goal_real", "main_category") and ranks == (
            1,
            2,
            3,
        )
        assert sum(importances) == pytest.approx(1) and 0 <= importances[2] < 0.2

    def test_separates_low_cardinality_values_in_large_dataset(self, spark):
        df = spark.range(400_000).selectExpr(
            "double(id % 4) AS v", "int((id DIV 4 % 20 = 0) = (id % 2 = 1)) AS target"
        )
        model = fit_forest(df, Features(("v",)), settings=SMALL_FOREST_SETTINGS)
        scores_df = model.score(df.select("v").distinct()).select("v", "probability")
        assert_same_rows(
            scores_df, [(0.0, 0.95), (1.0, 0.05), (2.0, 0.95), (3.0, 0.05)], 0.01
        )

    @pytest.mark.parametrize("n_rows", [10_000, 1_000_000])
    def test_learns_rare_category_regardless_of_dataset_size(self, spark, n_rows):
        df = spark.range(n_rows).selectExpr(
            "id",
            "double(1000 * (1 + id % 7)) AS usd_goal_real",
            "double(id % 11) AS backers",
            "if(id < 300, 'c2 niche', concat('c', id % 5)) AS main_category",
            "int(id < 300 OR pmod(xxhash64(id), 10) = 0) AS target",
        )
        model = fit_forest(df, settings=ForestSettings(trees=16))
        rare_category_df = model.score(df.where("id < 300"))
        assert rare_category_df.agg(F.avg("probability")).first()[0] > 0.9

    def test_separates_rare_value_from_adjacent_frequent_value(self, spark):
        df = spark.range(8000).selectExpr(
            "id",
            "if(id < 100, 0D, 500D) AS v",
            "int(id < 100 OR id % 10 = 0) AS target",
        )
        model = fit_forest(df, Features(("v",)), settings=SMALL_FOREST_SETTINGS)
        scores_df = model.score(df.select("v").distinct()).select("v", "probability")
        assert_same_rows(scores_df, [(0.0, 1.0), (500.0, 0.1)], 0.01)

    def test_trees_are_distinct_and_equally_weighted_across_uneven_subforests(
        self, spark
    ):
        df = spark.range(300).selectExpr(
            "id",
            "double(id % 7) AS a",
            "double(id % 11) AS b",
            "int(xxhash64(id) > 0) AS target",
        )
        model = fit_forest(
            df, Features(("a", "b")), settings=ForestSettings(7, max_depth=2)
        )
        trees = [
            tree for subforest in model.stages.stages[1:] for tree in subforest.trees
        ]
        tree_importances = np.array(
            [tree.featureImportances.toArray() for tree in trees]
        )
        assert len(trees) == len(np.unique(tree_importances, axis=0)) == 7

        tree_probabilities = [
            tree.predictProbability(Vectors.dense(3, 3))[1] for tree in trees
        ]
        scored_row = model.score(df.where("id = 3")).first()
        assert scored_row["probability"] == pytest.approx(np.mean(tree_probabilities))
        importances = dict(
            collect_tuples(model.feature_importances(spark).drop("place"))
        )
        assert [importances["a"], importances["b"]] == pytest.approx(
            tree_importances.mean(axis=0)
        )

    def test_forest_is_independent_of_partitioning(self, spark, awkward_tables):
        df = labelled_rows(read_campaigns(spark, awkward_tables))
        first_model = fit_forest(df, settings=SMALL_FOREST_SETTINGS)
        with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
            second_model = fit_forest(df.repartition(5), settings=SMALL_FOREST_SETTINGS)
        assert sorted(collect_tuples(first_model.score(df))) == sorted(
            collect_tuples(second_model.score(df))
        )

    def test_subforests_train_sequentially_when_one_saturates_cores(
        self, spark, monkeypatch
    ):
        df = spark.range(700_000).selectExpr(
            "id", "double(id % 7) AS v", "int(xxhash64(id) % 7 > id % 7 - 3) AS target"
        )
        original_fit = RandomForestClassifier.fit
        concurrency_deltas = []

        def spy_fit(estimator, train_df):
            concurrency_deltas.append(1)
            fitted_model = original_fit(estimator, train_df)
            concurrency_deltas.append(-1)
            return fitted_model

        def fit_with_cores(n_cores):
            concurrency_deltas.clear()
            monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
            model = fit_forest(
                df, Features(("v",)), settings=ForestSettings(3, max_depth=1)
            )
            return np.cumsum(concurrency_deltas).max(), sorted(
                collect_tuples(model.score(df.where("id < 7")))
            )

        monkeypatch.setattr(RandomForestClassifier, "fit", spy_fit)
        (serial_peak, serial_scores), (parallel_peak, parallel_scores) = fit_with_cores(
            1
        ), fit_with_cores(64)
        assert (serial_peak, parallel_peak) == (1, 3)
        assert serial_scores == parallel_scores

    def test_scoring_sorts_by_features_within_partitions_without_shuffle(self, spark):
        df = spark.range(60, numPartitions=2).selectExpr(
            "double(id % 3) AS v", "int(id % 3 = 0) AS target"
        )
        model = fit_forest(
            df, Features(("v",)), settings=ForestSettings(1, max_depth=1)
        )
        expected_per_partition = [(0.0, 1)] * 10 + [(1.0, 0)] * 10 + [(2.0, 0)] * 10
        assert (
            collect_tuples(model.score(df).select("v", "prediction"))
            == expected_per_partition * 2
        )


@pytest.mark.parametrize("fit", [fit_logistic, fit_forest])
def test_training_requires_both_classes(spark, fit):
    with pytest.raises(TrainingDataError, match="both outcomes"):
        fit(
            create_df(
                spark,
                f"{CAMPAIGN_SCHEMA}, target int",
                [(1, 1.0, 1.0, "a", 1), (2, 2.0, 1.0, "a", 1)],
            )
        )


class TestSavedModels:
    @pytest.mark.parametrize(
        "fit",
        [fit_logistic, lambda df: fit_forest(df, settings=SMALL_FOREST_SETTINGS)],
        ids=["logistic", "forest"],
    )
    def test_loaded_model_scores_match_original(
        self, spark, awkward_tables, tmp_path, fit
    ):
        model = fit(labelled_rows(read_campaigns(spark, awkward_tables)))
        model.save(spark, tmp_path)
        rows = [
            (1, 5, 9, "Art"),
            (2, 5, 9, "art"),
            (3, 5, None, "art"),
            (4, 5, 1, None),
        ]
        input_df = create_df(spark, CAMPAIGN_SCHEMA, rows)
        scores_df = SuccessModel.load(spark, tmp_path).score(input_df)
        assert_same_rows(scores_df, model.score(input_df))
        assert_same_rows(
            scores_df.select(
                "id", "status", F.isnull("probability"), F.isnull("prediction")
            ),
            [
                (1, "scored", False, False),
                (2, "unknown_category", True, True),
                (3, "missing_feature", True, True),
                (4, "missing_feature", True, True),
            ],
        )

    def test_interrupted_save_keeps_previous_version(
        self, spark, tmp_path, monkeypatch
    ):
        df = create_df(
            spark, "a double, b double, target int", [(1, 2, 0), (2, 1, 1), (3, 3, 1)]
        )
        first_model, second_model = (
            fit_logistic(df, Features((name,))) for name in "ab"
        )
        first_model.save(spark, tmp_path)
        with monkeypatch.context() as patch:
            patch.setattr(storage, "touch", lambda *args: None)
            second_model.save(spark, tmp_path)
        assert SuccessModel.load(spark, tmp_path).features == first_model.features
        second_model.save(spark, tmp_path)
        assert SuccessModel.load(spark, tmp_path).features == second_model.features

    def test_loading_missing_model_raises(self, spark, tmp_path):
        with pytest.raises(MissingInputError, match="Saved model"):
            SuccessModel.load(spark, tmp_path)


class TestPredictionJobs:
    def test_model_comparison_metrics(self, spark, medium_tables):
        comparison_df = prediction.compare_success_models(spark, medium_tables)
        metrics_pdf = comparison_df.toPandas().set_index("model")
        baseline = metrics_pdf.loc["logistic_regression"]
        forest = metrics_pdf.loc["random_forest"]
        pdf = join_with_input(
            prediction.train_test_split(spark, medium_tables), medium_tables
        )
        train, test = split_train_test(pdf)
        for metrics in (baseline, forest):
            row_counts = list(metrics[["n_rows", "n_train", "n_test"]])
            assert row_counts == [len(pdf), len(train), len(test)]
            assert metrics["tp"] + metrics["fn"] == test["won"].sum()
            assert metrics["accuracy"] == (metrics["tp"] + metrics["tn"]) / len(test)
            assert metrics["accuracy"] > max(test["won"].mean(), 1 - test["won"].mean())
        reference_coefs = fit_logistic_regression(
            standardised(train, train), train["won"].to_numpy()
        )
        expected_auc = compute_auc(
            test["won"],
            predict_probabilities(reference_coefs, standardised(test, train)),
        )
        assert (
            baseline["roc_auc"] == pytest.approx(expected_auc, abs=1e-4)
            and expected_auc >= 0.78
        )
        assert forest["roc_auc"] >= 0.92

    def test_model_comparison_uses_available_features(
        self, spark, awkward_tables, tmp_path
    ):
        campaigns_df = read_campaigns(spark, awkward_tables).drop("main_category")
        assert (
            run_model_comparison(campaigns_df, tmp_path, SMALL_FOREST_SETTINGS).count()
            == 2
        )
        importance_rows = collect_dicts(
            spark.read.csv(str(tmp_path / "feature_importance.csv"), header=True)
        )
        assert {row["feature"] for row in importance_rows} == {
            "usd_goal_real",
            "backers",
        }
        assert float(importance_rows[0]["importance"]) >= float(
            importance_rows[1]["importance"]
        )

    def test_backtest(self, spark, medium_tables):
        raw_df = read_aligned_exports(spark, medium_tables)
        old_pdf, new_pdf = (
            labelled_rows(clean_export(raw_df, year)).toPandas()
            for year in (2016, 2018)
        )
        pdf = encode_categories(
            pd.concat([old_pdf, new_pdf[~new_pdf["id"].isin(old_pdf["id"])]])
        )
        train = pdf[: len(old_pdf)]
        test = pdf[len(old_pdf) :]
        reference_coefs = fit_logistic_regression(
            standardised(train, train), train["target"].to_numpy()
        )
        scores = predict_probabilities(reference_coefs, standardised(test, train))

        baseline, forest = sorted(
            collect_tuples(prediction.backtest_on_later_export(spark, medium_tables))
        )
        assert (
            baseline[1:4]
            == forest[1:4]
            == (len(train), len(test), test["target"].sum())
        )
        assert baseline[4] == pytest.approx(
            ((scores > 0.5) == test["target"]).mean(), abs=0.002
        )
        assert baseline[5] == pytest.approx(
            compute_auc(test["target"], scores), abs=1e-4
        )
        assert forest[5] >= 0.9

    def test_scores_new_campaigns_with_saved_model(self, spark, medium_tables):
        excluded_ids = {
            row["id"] for row in read_table_rows(medium_tables, "campaigns")
        } | {None}
        categories = set(get_complete_campaigns(medium_tables)["main_category"])

        def get_expected_status(row):
            if row["backers"] is None or row["main_category"] is None:
                return "missing_feature"
            return (
                "scored" if row["main_category"] in categories else "unknown_category"
            )

        export_rows = collect_dicts(cleaning.clean_campaigns(spark, medium_tables))
        expected = [
            (row["id"], get_expected_status(row))
            for row in export_rows
            if row["id"] not in excluded_ids
        ]
        result_pdf = prediction.score_export_with_saved_model(
            spark, medium_tables
        ).toPandas()
        assert Counter(zip(result_pdf["id"], result_pdf["status"])) == Counter(expected)
        assert (
            result_pdf["probability"].notna() == (result_pdf["status"] == "scored")
        ).all()
        scored_pdf = result_pdf.dropna()
        assert compute_auc(scored_pdf["target"], scored_pdf["probability"]) >= 0.92
