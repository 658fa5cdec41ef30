"""Tests for nearest-neighbour search and oversampling against brute-force results."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from stopclock.ml import oversampling
from stopclock.operators import cells, neighbours
from stopclock.queries import sql
from tests.support import (
    assert_rows_equal,
    pairwise_distances,
    create_dataframe,
    collect_sorted_rows,
)


def assert_exact_neighbours(spark, vectors, k, **options):
    points_df = create_dataframe(
        spark, "id bigint, vector array<double>", enumerate(vectors.tolist())
    )
    edges_by_id = defaultdict(list)
    for edge in sorted(
        neighbours.nearest_neighbours(points_df, k, **options).collect(),
        key=lambda edge: edge.place,
    ):
        edges_by_id[edge.id].append(edge)
    distance_matrix = pairwise_distances(vectors)
    for point_id, distances in enumerate(distance_matrix):
        edges = edges_by_id[point_id]
        assert len({edge.neighbour_id for edge in edges} - {point_id}) == len(edges)
        assert [edge.distance for edge in edges] == pytest.approx(
            np.sort(distances)[1 : k + 1]
        )
        assert [edge.distance for edge in edges] == pytest.approx(
            [distances[edge.neighbour_id] for edge in edges]
        )


def generate_skewed_points():
    """Generate clusters, a grid with tied distances, extreme outliers and identical points (a third of the total)."""
    rng = np.random.default_rng(3)
    clusters = rng.normal(size=(500, 4)) + 20 * rng.integers(0, 3, (500, 1))
    return np.vstack(
        [
            clusters,
            rng.integers(0, 3, (200, 4)),
            [[1e6, 0, 0, 0], [0, -1e9, 0, 0]],
            np.ones((350, 4)),
        ]
    )


def test_knn_is_exact_across_many_cells(spark):
    assert_exact_neighbours(spark, generate_skewed_points(), 5, cell_size=16)


def test_knn_is_exact_with_multi_pass_tree_and_skewed_cells(spark, monkeypatch):
    monkeypatch.setattr(cells, "MAX_FAN_OUT", 4)
    monkeypatch.setattr(cells, "MAX_TREE_BYTES", 4000)
    monkeypatch.setattr(neighbours, "VISITORS_PER_TASK", 10)
    assert_exact_neighbours(spark, generate_skewed_points(), 3, cell_size=8)


@pytest.mark.parametrize("count", [1, 2, 6, 40])
def test_knn_is_exact_for_small_inputs(spark, count):
    assert_exact_neighbours(
        spark, np.random.default_rng(count).normal(size=(count, 3)), 5
    )


def is_interpolated_towards_neighbour(point, source, class_points):
    distances = np.linalg.norm(class_points - source, axis=1)
    nearest_points = class_points[distances <= np.sort(distances)[:6].max() + 1e-9]
    distances_via_point = np.linalg.norm(point - source) + np.linalg.norm(
        nearest_points - point, axis=1
    )
    excess_distances = distances_via_point - np.linalg.norm(
        nearest_points - source, axis=1
    )
    return excess_distances.min() < 1e-9


def test_balance_classes_oversamples_minority_class_deterministically(spark):
    rows = [(float(i % 9), int(i > 3)) for i in range(30)]
    first, second = (
        collect_sorted_rows(
            oversampling.balance_classes(
                create_dataframe(spark, "x double, y int", input_rows), ["x"], "y"
            )
        )
        for input_rows in (rows, rows[::-1])
    )
    assert first == second
    assert Counter(row[1:] for row in first) == {
        (1, False): 26,
        (0, False): 4,
        (0, True): 22,
    }


def test_single_row_minority_class_is_not_oversampled(spark):
    rows = [(1.0, 0), (2.0, 0), (3.0, 1)]
    balanced_df = oversampling.balance_classes(
        create_dataframe(spark, "x double, y int", rows), ["x"], "y"
    )
    assert_rows_equal(balanced_df, [(*row, False) for row in rows])


def test_cell_search_returns_only_neighbours_within_query_radius():
    query_points = pa.table(
        {"id": [9, 8], "vector": [[0.0], [10.0]], "radius": [1.0, np.inf]}
    )
    candidates = pa.table({"id": [1, 2, 3], "vector": [[1.0], [2.0], [3.0]]})
    edges = neighbours._visit(query_points, candidates, 2).to_pylist()
    assert sorted(tuple(edge.values()) for edge in edges) == [
        (8, 2, 8),
        (8, 3, 7),
        (9, 1, 1),
    ]
