"""Tests for random forests: correctness against an exhaustive split search, and optimizations for large tables."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from stopclock.ml import learners
from stopclock.ml.encoding import FeatureEncoding, NumericEncoding
from stopclock.ml.learners import TrainingSet

SIZE, WIDTH = 600, 6


@pytest.fixture(scope="module")
def points():
    """Return row keys, features (two numeric, four one-hot) and a noisy target derived from the features."""
    rng = np.random.default_rng(3)
    features = np.column_stack(
        [rng.integers(-5, 9, (SIZE, 2)), np.eye(4)[rng.integers(0, 4, SIZE)]]
    )
    targets = (
        features[:, 0] * features[:, 2]
        + features[:, 1]
        + 4 * features[:, 5]
        + rng.normal(size=SIZE)
    )
    return rng.integers(-(2**63), 2**63 - 1, SIZE), features, targets


def create_training_set(spark, keys, features, labels, weights, num_partitions=2):
    vectors = [
        Vectors.sparse(WIDTH, np.flatnonzero(row), row[row != 0]) for row in features
    ]
    records = list(zip(keys.tolist(), vectors, labels.tolist(), weights.tolist()))
    df = spark.sparkContext.parallelize(records, num_partitions).toDF(
        ["row_key", "features", "label", "weight"]
    )
    return TrainingSet(
        df,
        SIZE,
        FeatureEncoding(
            [NumericEncoding(f"x{n}", 0.0, 0.0, 1.0) for n in range(WIDTH)]
        ),
        {},
    )


def brute_force_tree_predictions(features, labels, sample_counts, weights, depth):
    """Return each sampled row's prediction from a tree built by exhaustive split search."""

    def squared_error(mask):
        return (
            weights[mask]
            @ (labels[mask] - np.average(labels[mask], weights=weights[mask])) ** 2
        )

    splits = [
        column <= threshold for column in features.T for threshold in np.unique(column)
    ]
    splits = [
        mask
        for mask in splits
        if min(sample_counts[mask].sum(), sample_counts[~mask].sum()) >= 2
    ]
    predictions = np.full(len(labels), np.average(labels, weights=weights))
    if depth and splits:
        best_split = min(
            splits, key=lambda mask: squared_error(mask) + squared_error(~mask)
        )
        for mask in (best_split, ~best_split):
            predictions[mask] = brute_force_tree_predictions(
                features[mask],
                labels[mask],
                sample_counts[mask],
                weights[mask],
                depth - 1,
            )
    return predictions


def test_constant_features_and_labels_produce_single_leaf_trees(spark, points):
    training_set = create_training_set(
        spark, points[0], np.ones((SIZE, WIDTH)), np.zeros(SIZE), np.ones(SIZE)
    )
    (forest,) = learners.regression_forest(2)(training_set)
    assert (forest.totalNumNodes, forest.predict(Vectors.dense([1] * WIDTH))) == (2, 0)
