"""Tests that rows with the same split outcomes for a leaf share one Shapley evaluation of that leaf."""

import numpy as np

from stopclock.ml import shapley


def test_leaf_is_evaluated_once_per_distinct_case_and_matches_per_row_values(
    monkeypatch,
):
    lower_bounds, upper_bounds, cover_fractions = np.array(
        [[[0, -np.inf, -np.inf]], [[1, np.inf, 0.5]], [[0.3, 1, 0.7]]]
    )
    leaves = shapley.Leaves(
        lower_bounds, upper_bounds, cover_fractions, np.array([0.8])
    )
    feature_matrix = np.random.default_rng(1).normal(size=(200, 3))
    per_row_values = np.vstack(
        [shapley._shapley_values(row[None], leaves, 2) for row in feature_matrix]
    )
    original_leaf_parts = shapley._leaf_parts
    evaluated_shapes = []

    def spy_leaf_parts(cases, *args):
        evaluated_shapes.append(cases.shape)
        return original_leaf_parts(cases, *args)

    monkeypatch.setattr(shapley, "_leaf_parts", spy_leaf_parts)
    assert np.allclose(
        shapley._shapley_values(feature_matrix, leaves, 2),
        per_row_values,
        rtol=0,
        atol=1e-12,
    )
    assert evaluated_shapes == [(2, 4)]
