"""Exact Shapley values for random forest probabilities, as in path-dependent TreeSHAP (Lundberg et al., 2020).

A row reaches a leaf if each feature falls within that leaf's interval. A feature outside the coalition instead
contributes its cover fraction, the fraction of training rows that took the same branches. A leaf's contribution to the
prediction is therefore a product with one factor per feature. The Shapley value of a product is the integral of a
polynomial (Owen, 1972), which Gauss-Legendre quadrature evaluates exactly with a few points.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopclock.ml.encoding import FEATURES
from stopclock.ml.predictor import Predictor
from stopclock.operators.cells import as_matrix
from stopclock.sources.scratch import make_scratch_folder

# Each row is evaluated against every leaf, so partitions hold far fewer rows than their size in bytes would suggest.
ROWS_PER_TASK = 20_000


class Leaves(NamedTuple):
    """All leaves of a forest. Bounds (`low`, `high`) and cover fractions (`share`) have shape (leaves, features)."""

    low: np.ndarray
    high: np.ndarray
    share: np.ndarray
    value: np.ndarray
    """Each leaf's contribution to the forest's probability of class 1."""


def with_shapley_values(forest: Predictor, rows: DataFrame) -> DataFrame:
    """Score rows with a random forest and add `shapley_values`, one per encoded feature, and the forest's `base_value`.

    Only the leaves are broadcast; there are at most 2^depth per tree, regardless of the training set size.
    """
    spark = rows.sparkSession
    leaves = read_leaves(spark, forest.model)
    broadcast_leaves = spark.sparkContext.broadcast(tuple(leaves))
    num_points = max(1, (forest.model.getMaxDepth() + 1) // 2)

    @F.arrow_udf("array<double>")
    def shapley_udf(vectors: pa.Array) -> pa.Array:
        values = _shapley_values(
            as_matrix(vectors), Leaves(*broadcast_leaves.value), num_points
        )
        return pa.ListArray.from_arrays(
            np.arange(0, values.size + 1, values.shape[1], np.int32), values.ravel()
        )

    num_partitions = max(
        spark.sparkContext.defaultParallelism, rows.count() // ROWS_PER_TASK
    )
    scored_df = forest.predict_encoded(
        forest.encoding.transform(rows.repartition(num_partitions))
    )
    base_value = float(leaves.value @ leaves.share.prod(axis=1))
    shapley_cols = {
        "shapley_values": shapley_udf(vector_to_array(F.col(FEATURES))),
        "base_value": F.lit(base_value),
    }
    return scored_df.withColumns(shapley_cols).drop(FEATURES)


def read_leaves(spark: SparkSession, forest: RandomForestClassificationModel) -> Leaves:
    """Extract the leaves of a forest with numeric features by saving the model and reading back its node table."""
    path = f"{make_scratch_folder(spark)}/forest"
    forest.save(path)
    node_records = (
        spark.read.parquet(f"{path}/data")
        .select("treeID", "nodeData.*")
        .toArrow()
        .to_pylist()
    )
    nodes = {(node["treeID"], node["id"]): node for node in node_records}
    num_features = forest.numFeatures
    num_trees = forest.getNumTrees
    root_state = (
        np.full(num_features, -np.inf),
        np.full(num_features, np.inf),
        np.ones(num_features),
    )
    stack = [(nodes[tree_id, 0], *root_state) for tree_id in range(num_trees)]
    leaves = []
    while stack:
        node, low, high, share = stack.pop()
        node_weight = sum(node["impurityStats"])
        if node["leftChild"] < 0:
            leaves.append(
                (
                    low,
                    high,
                    share,
                    (
                        node["impurityStats"][1] / node_weight / num_trees
                        if node_weight
                        else 0.0
                    ),
                )
            )
            continue
        is_split_feature = np.arange(num_features) == node["split"]["featureIndex"]
        threshold = node["split"]["leftCategoriesOrThreshold"][0]
        left = (node["leftChild"], low, np.where(is_split_feature, threshold, high))
        right = (node["rightChild"], np.where(is_split_feature, threshold, low), high)
        for child_id, child_low, child_high in (left, right):
            child = nodes[node["treeID"], child_id]
            child_share = np.where(
                is_split_feature,
                share * sum(child["impurityStats"]) / node_weight,
                share,
            )
            stack.append((child, child_low, child_high, child_share))
    return Leaves(*map(np.array, zip(*leaves)))


def _shapley_values(rows: np.ndarray, leaves: Leaves, num_points: int) -> np.ndarray:
    """Compute Shapley values for a batch, evaluating each leaf once per interval membership pattern, not per row."""
    nodes, weights = np.polynomial.legendre.leggauss(num_points)
    inclusion_probs = (nodes + 1) / 2
    weights = weights / 2
    columns = np.ascontiguousarray(rows.T)
    result = np.zeros(columns.shape)
    for low, high, share, value, is_on_path in zip(
        *leaves, np.isfinite(leaves.low) | np.isfinite(leaves.high)
    ):
        path_features = np.flatnonzero(is_on_path).tolist()
        if not (path_features and value):
            continue
        interval_masks = [
            (columns[feature] > low[feature]) & (columns[feature] <= high[feature])
            for feature in path_features
        ]
        patterns, pattern_indices = _membership_patterns(interval_masks)
        for feature, contributions in zip(
            path_features,
            _leaf_parts(
                patterns, share[path_features], inclusion_probs, value * weights
            ),
        ):
            result[feature] += contributions[pattern_indices]
    return result.T


def _membership_patterns(
    interval_masks: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the interval membership patterns, one per column, and each row's pattern index.

    If there are at least as many possible patterns as rows, each row gets its own pattern column instead.
    """
    num_patterns = 2 ** len(interval_masks)
    num_rows = len(interval_masks[0])
    if num_patterns >= num_rows:
        return np.array(interval_masks, float), np.arange(num_rows)
    pattern_indices = np.zeros(num_rows, np.min_scalar_type(num_patterns - 1))
    for mask in reversed(interval_masks):
        pattern_indices += pattern_indices
        pattern_indices += mask.view(np.uint8)
    return (
        np.arange(num_patterns) >> np.arange(len(interval_masks))[:, None] & 1
    ).astype(float), pattern_indices.astype(np.intp)


def _leaf_parts(
    cases: np.ndarray, share: np.ndarray, known: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute one leaf's contribution to each path feature's Shapley value, for each membership pattern in `cases`.

    `known` holds the quadrature points, each of which is a probability that a feature is in the coalition.
    """
    # Factors per feature and quadrature point, for a row outside or inside the feature's interval.
    factor_outside = share[:, None] * (1 - known)
    factor_inside = factor_outside + known
    product = np.exp(
        np.log(factor_inside / factor_outside).T @ cases
        + np.log(factor_outside).sum(axis=0)[:, None]
    )
    product *= weights[:, None]
    # Logarithmic derivative of each factor with respect to the feature's inclusion probability.
    rate_outside = -1 / (1 - known)
    rate_inside = (1 - share[:, None]) / factor_inside
    return rate_outside @ product + cases * ((rate_inside - rate_outside) @ product)
