"""Tests for feature encoding, training and explainability against NumPy, using small synthetic datasets."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql import functions as F

from stopclock.errors import MissingInputError, ValidationError
from stopclock.ml import clustering, layout, learners, shapley, training
from stopclock.ml.encoding import fit_encoding
from stopclock.ml.grouped import fit_per_group
from stopclock.ml.importance import compute_permutation_auc
from stopclock.ml.kernel import RadialKernel, fit_kernel_machine
from stopclock.ml.predictor import Predictor
from stopclock.operators import sampling
from stopclock.sources import files
from stopclock.sources.scratch import materialize
from tests.support import (
    pairwise_distances,
    create_dataframe,
    pairwise_auc,
    collect_sorted_rows,
)

SLOPE_RECIPE = training.TrainingConfig("slope", ["a", "b", "flat"], ["kind"])
RING_RECIPE = training.TrainingConfig(
    "ring", ["a", "b", "noise", "flat"], is_complete=True
)
AMOUNT_RECIPE = training.TrainingConfig(
    "amount", ["a", "b", "flat"], ["kind"], is_class=False
)


@pytest.fixture(scope="module")
def table(spark):
    """Build a synthetic dataset with three targets.

    `slope` is an imbalanced label with a noisy linear boundary, `ring` is a label with a circular boundary,
    and `amount` is a linear regression target.
    """
    rng = np.random.default_rng(11)
    rows = [
        (
            a,
            b,
            noise,
            7.0,
            kind,
            int(a + (kind == "x") + noise > 1.8),
            int(a * a + b * b > 1.4),
            3 * a - b + noise,
        )
        for (a, b, noise), kind in zip(
            rng.normal(size=(900, 3)).tolist(), ["x", "", "z"] * 300
        )
    ]
    ddl = "a double, b double, noise double, flat double, kind string, slope int, ring int, amount double"
    keyed_df = sampling.with_row_keys(create_dataframe(spark, ddl, rows))
    return materialize(sampling.with_splits(keyed_df, fold=sampling.Folds(3)))


def collect_encoded_features(predictor, df, *columns):
    rows = predictor.encoding.transform(df).select("features", *columns).collect()
    return (
        np.array([row[0].toArray() for row in rows]),
        *np.array([row[1:] for row in rows], float).T,
    )


def test_encoding_applies_training_statistics_to_new_rows(spark):
    ddl = "x double, flat double, empty int, kind string"
    train_rows = [
        (1, 0.1, None, "b"),
        (2, 0.1, None, "b"),
        (9, 0.1, None, ""),
        (None, None, None, ""),
        (4, 0.1, None, "c"),
    ]
    encoding = fit_encoding(
        create_dataframe(spark, ddl, train_rows), ["x", "flat", "empty"], ["kind"]
    )
    imputed = np.array([1, 2, 9, 3, 4])
    test_df = create_dataframe(
        spark,
        ddl,
        [(float("nan"), 5, 5, None), (10, None, None, "unseen"), (None, 0, 0, "c")],
    )
    z = (np.array([3, 10, 3]) - imputed.mean()) / imputed.std()
    vectors = [row.features.toArray() for row in encoding.transform(test_df).collect()]
    assert np.allclose(
        vectors, [[z[0], 0, 0, 1, 0, 0], [z[1], 0, 0, 0, 0, 0], [z[2], 0, 0, 0, 0, 1]]
    )
    assert encoding.input_names[2:] == [
        "num__empty",
        "cat__kind_",
        "cat__kind_b",
        "cat__kind_c",
    ]


def test_capped_encoding_buckets_infrequent_categories(spark):
    train_df = create_dataframe(
        spark, "kind string, other string", [(kind, "o") for kind in "zzzaabc"]
    )
    encoding = fit_encoding(train_df, [], ["kind", "other"], slots=3)
    test_df = create_dataframe(
        spark, "kind string, other string", [("a", "o"), ("c", "p")]
    )
    vectors = [
        row.features.toArray().tolist() for row in encoding.transform(test_df).collect()
    ]
    assert vectors == [[1, 0, 0, 1], [0, 0, 1, 0]]


def test_encodes_frequent_infrequent_unseen_and_null_categories_before_and_after_reload(
    spark, tmp_path
):
    encoding = fit_encoding(
        create_dataframe(spark, "kind string", [(kind,) for kind in "zzzaabc"]),
        [],
        ["kind"],
        slots=3,
    )
    path = str(tmp_path / "model")
    test_df = create_dataframe(
        spark, "kind string", [("a",), ("c",), ("unseen",), (None,)]
    )
    Predictor(PipelineModel([encoding])).save(path)
    Predictor.load(spark, path).save(path)
    for encoder in (encoding, Predictor.load(spark, path).encoding):
        vectors = {
            row.kind: row.features.toArray().tolist()
            for row in encoder.transform(test_df).collect()
        }
        assert vectors == {
            "a": [1, 0, 0],
            "c": [0, 0, 1],
            "unseen": [0, 0, 0],
            None: [0, 1, 0],
        }


def test_all_null_categorical_column_has_no_indicator(spark):
    df = create_dataframe(spark, "x int, kind string", [(1, None), (3, None)])
    encoded_df = fit_encoding(df, ["x"], ["kind"]).transform(df)
    assert [row.features.toArray().tolist() for row in encoded_df.collect()] == [
        [-1],
        [1],
    ]


def test_save_does_not_overwrite_non_model_directory(table, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(ValidationError, match="no saved model"):
        training.fit(table, RING_RECIPE, learners.majority_class).save(str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_logistic_regression_converges_to_weighted_optimum(table):
    predictor = training.fit(table, SLOPE_RECIPE, learners.logistic_regression)
    features, labels = collect_encoded_features(predictor, table, "slope")
    features = np.column_stack([features, np.ones(len(features))])
    weights = len(labels) / (
        2 * np.where(labels == 1, labels.sum(), len(labels) - labels.sum())
    )
    penalty = np.append(np.ones(features.shape[1] - 1), 0)

    def objective(beta):
        return (
            weights @ (np.logaddexp(0, features @ beta) - labels * (features @ beta))
            + penalty @ beta**2 / 2
        )

    optimal_beta = np.zeros(features.shape[1])
    for _ in range(20):
        probabilities = 1 / (1 + np.exp(-features @ optimal_beta))
        hessian = features.T * (
            weights * probabilities * (1 - probabilities)
        ) @ features + np.diag(penalty)
        optimal_beta -= np.linalg.solve(
            hessian,
            features.T @ (weights * (probabilities - labels)) + penalty * optimal_beta,
        )
    fitted_beta = np.append(
        predictor.model.coefficients.toArray(), predictor.model.intercept
    )
    assert objective(fitted_beta) <= 1.001 * objective(optimal_beta)


def test_fit_per_group_matches_independently_fitted_models(spark, table):
    columns_with_nulls = {
        "a": F.expr("if(b > 1, NULL, a * fold)"),
        "kind": F.expr("if(b < -1, NULL, kind)"),
    }
    df = table.filter("fold < 3 OR slope = 0").withColumns(columns_with_nulls)
    train_df = df.filter("fold = 1 OR NOT kind <=> 'z'")
    scored_df = fit_per_group(train_df, "fold", SLOPE_RECIPE).predict(df)
    expected = {}
    for fold in (1, 2):
        predictor = training.fit(
            train_df.filter(f"fold = {fold}"),
            SLOPE_RECIPE,
            learners.logistic_regression,
        )
        expected |= dict(
            predictor.predict(df.filter(f"fold = {fold}"))
            .select("row_key", "score")
            .collect()
        )
    assert dict(scored_df.select("row_key", "score").collect()) == pytest.approx(
        expected, abs=0.005
    )


def test_linear_regression_matches_least_squares_with_collinear_indicators(table):
    predictor = training.fit(table, AMOUNT_RECIPE, learners.linear_regression)
    features, amounts, scores = collect_encoded_features(
        predictor, predictor.predict(table), "amount", "score"
    )
    min_squared_error = np.sum(
        (amounts - features @ np.linalg.lstsq(features, amounts)[0]) ** 2
    )
    assert np.sum((amounts - scores) ** 2) <= 1.0001 * min_squared_error


def test_random_fourier_features_approximate_rbf_kernel():
    points = np.random.default_rng(2).normal(size=(20, 5))
    fourier_features = RadialKernel(width=5, gamma=0.2, frequencies=20_000).waves(
        points
    )[:, :-1]
    assert np.allclose(
        fourier_features @ fourier_features.T,
        np.exp(-0.2 * pairwise_distances(points) ** 2),
        atol=0.03,
    )


@pytest.mark.parametrize(
    "learner",
    [learners.kernel_svm, learners.random_forest(trees=20)],
    ids=["kernel", "forest"],
)
def test_model_learns_nonlinear_boundary_and_scores_identically_after_reload(
    spark, table, tmp_path, learner
):
    predictor = training.fit(table.filter("fold > 1"), RING_RECIPE, learner)
    test_df = table.filter("fold = 1")
    columns = ("row_key", "ring", "predicted", "score")
    scored_rows = collect_sorted_rows(predictor.predict(test_df).select(*columns))
    _, labels, predicted, scores = np.array(scored_rows).T
    assert pairwise_auc(labels, scores) > 0.95
    assert np.mean(labels == predicted) > 0.88

    predictor.save(str(tmp_path / "model"))
    loaded = Predictor.load(spark, str(tmp_path / "model"))
    assert (
        collect_sorted_rows(loaded.predict(test_df.repartition(3)).select(*columns))
        == scored_rows
    )
    with pytest.raises(MissingInputError, match="noise"):
        loaded.predict(test_df.drop("noise"))


@pytest.mark.parametrize(
    ("learner", "depth"),
    [(learners.random_forest(trees=4), 16), (learners.regression_forest(trees=4), 10)],
)
def test_forest_bootstraps_from_all_rows_and_reaches_max_depth(
    spark, tmp_path, learner, depth
):
    df = sampling.with_row_keys(
        spark.range(20_000).selectExpr(
            "hash(id) AS x", "id AS z", "hash(id, 1) & 1 AS y"
        )
    )
    forest = training.fit(
        df,
        training.TrainingConfig(
            "y", ["x", "z"], is_class=depth == 16, is_complete=True
        ),
        learner,
    ).model
    forest.save(str(tmp_path / "forest"))
    roots_df = (
        spark.read.parquet(f"{tmp_path}/forest/data")
        .filter("nodeData.id = 0")
        .select("nodeData.rawCount")
    )
    assert [row.rawCount for row in roots_df.collect()] == pytest.approx(
        [20_000] * 4, rel=0.03
    )
    assert max(tree.depth for tree in forest.trees) == depth


def test_kernel_svm_logs_non_convergence(table, caplog):
    def fit_single_pass(data):
        return [
            fit_kernel_machine(
                data.rows, RadialKernel(width=4, gamma=0.3), max_passes=1
            )
        ]

    training.fit(table, RING_RECIPE, fit_single_pass)
    assert "hasn't converged after 1 passes" in caplog.text


def test_forest_is_independent_of_partitioning_and_parallelism(
    spark, table, monkeypatch
):
    monkeypatch.setattr(layout, "MIN_ROWS_PER_TASK", 200)
    learner = learners.regression_forest(trees=10)
    first = training.fit(table, AMOUNT_RECIPE, learner)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 3)
    second = training.fit(table.repartition(3), AMOUNT_RECIPE, learner)
    weights = {row.feature: row.weight for row in first.input_weights(spark).collect()}
    assert first.model.getNumTrees == len(first.model.trees) == 10
    assert sum(weights.values()) == pytest.approx(1)
    assert weights["num__a"] > weights["num__b"] > weights["num__flat"] == 0
    assert second.model.featureImportances.toArray() == pytest.approx(
        first.model.featureImportances.toArray()
    )


def test_predict_works_after_session_uses_observation(spark):
    session = spark.newSession()
    session.range(1).observe(Observation(), F.count("id")).collect()
    df = sampling.with_row_keys(
        session.range(20).selectExpr("id AS x", "int(id > 9) AS y")
    )
    predictor = training.fit(
        df,
        training.TrainingConfig("y", ["x"], is_complete=True),
        learners.logistic_regression,
    )
    assert all(row.predicted == row.y for row in predictor.predict(df).collect())


def test_classifiers_handle_single_class_training_data(table):
    df = table.filter("ring = 0")
    classifiers = {
        "linear": learners.logistic_regression,
        "forest": learners.random_forest(3),
        "kernel": learners.kernel_svm,
    }
    scored_rows = training.predict_all(
        training.fit_all(df, RING_RECIPE, classifiers), df, []
    ).collect()
    assert all(math.isfinite(row.score) and row.predicted == 0 for row in scored_rows)


def test_cross_validation_holds_out_each_fold_and_reports_failures(table):
    train_sizes, failures = [], []

    def failing_learner(data):
        train_sizes.append(data.rows.count())
        raise ValidationError("no luck")

    folds = {1: "fold = 1", 2: "true"}
    classifiers = {"baseline": learners.majority_class, "failing": failing_learner}
    scored_df = training.cross_validate(
        table, SLOPE_RECIPE, classifiers, folds, on_failure=failures.append
    )
    assert collect_sorted_rows(
        scored_df.groupBy("model", "fold", "predicted").count()
    ) == [("baseline", 1, 0, 300)]
    assert train_sizes == [600]
    assert {(failure.model, failure.fold) for failure in failures} == {
        ("failing", 1),
        ("failing", 2),
        ("baseline", 2),
    }
    with pytest.raises(ValidationError, match="every fold"):
        training.cross_validate(
            table, SLOPE_RECIPE, classifiers, {2: "true"}, on_failure=failures.append
        )


def test_cross_validation_cleans_up_scratch_tables(spark, table):
    scratch_files = []

    def materializing_learner(data):
        scratch_files.extend(materialize(data.rows).inputFiles())
        return learners.majority_class(data)

    assert (
        training.cross_validate(
            table, RING_RECIPE, {"model": materializing_learner}, {1: "fold = 1"}
        ).count()
        == 300
    )
    assert scratch_files and not any(
        files.exists(spark, path) for path in scratch_files
    )


def test_permutation_importance_ranks_informative_features_highest(table):
    predictor = training.fit(table, SLOPE_RECIPE, learners.logistic_regression)
    importances = {
        row.feature: row
        for row in compute_permutation_auc(predictor, table, "slope").collect()
    }
    _, labels, scores = collect_encoded_features(
        predictor, predictor.predict(table), "slope", "score"
    )
    assert importances["a"].baseline_auc == pytest.approx(pairwise_auc(labels, scores))
    assert (
        importances["a"].importance
        > importances["kind"].importance
        > abs(importances["b"].importance)
    )
    assert (importances["flat"].importance, importances["flat"].test_rows) == (0, 900)


def test_shapley_values_match_brute_force(spark, table, tmp_path):
    forest = training.fit(table, RING_RECIPE, learners.random_forest(trees=3, depth=5))
    forest.model.save(str(tmp_path / "forest"))
    node_rows = spark.read.parquet(f"{tmp_path}/forest/data").collect()
    nodes = {(row.treeID, row.nodeData.id): row.nodeData for row in node_rows}

    def expected_score(point, coalition, tree, node_id=0):
        node = nodes[tree, node_id]
        if node.leftChild < 0:
            return node.impurityStats[1] / sum(node.impurityStats)
        children = (node.leftChild, node.rightChild)
        feature = node.split.featureIndex
        if feature in coalition:
            return expected_score(
                point,
                coalition,
                tree,
                children[int(point[feature] > node.split.leftCategoriesOrThreshold[0])],
            )
        weighted = [
            sum(nodes[tree, child].impurityStats)
            * expected_score(point, coalition, tree, child)
            for child in children
        ]
        return sum(weighted) / sum(node.impurityStats)

    def brute_force_shapley(point, feature):
        other_features = [other for other in range(4) if other != feature]
        return sum(
            (
                expected_score(point, (*coalition, feature), tree)
                - expected_score(point, coalition, tree)
            )
            / (3 * 4 * math.comb(3, size))
            for size in range(4)
            for coalition in combinations(other_features, size)
            for tree in range(3)
        )

    shapley_rows = forest.encoding.transform(
        shapley.with_shapley_values(forest, table.filter("fold = 1"))
    ).collect()
    for row in shapley_rows:
        assert row.shapley_values == pytest.approx(
            [brute_force_shapley(row.features, n) for n in range(4)], abs=1e-10
        )
        assert row.base_value + sum(row.shapley_values) == pytest.approx(row.score)


def test_clustering_uses_standardised_features(spark):
    rng = np.random.default_rng(4)
    rows = [
        (n, n % 3 + rng.normal(0, 0.05), 1000 * (n % 3 == 1) + rng.normal(0, 50), 1)
        for n in range(90)
    ]
    points_df = create_dataframe(spark, "n int, x double, y double, c int", rows)
    clustered_df = clustering.with_clusters(points_df, "n", ["x", "y", "c"], 3)
    pairs = collect_sorted_rows(
        clustered_df.selectExpr("n % 3", "cluster_id").distinct()
    )
    assert sorted(cluster for _, cluster in pairs) == [0, 1, 2]


@pytest.mark.parametrize("values", [[], [1.0, 1.0], [1.0, 1.0, 5.0]])
def test_cluster_count_is_capped_by_distinct_points(spark, values):
    rows = clustering.with_clusters(
        create_dataframe(spark, "n int, x double", enumerate(values)), "n", ["x"], 3
    ).collect()
    assert (
        len({row.cluster_id for row in rows})
        == len({row[1:] for row in rows})
        == len(set(values))
    )
