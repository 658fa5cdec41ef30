"""Exact k-nearest-neighbour search by Euclidean distance, without an all-pairs comparison.

Each point is first queried against its own cell. The distance to the k-th neighbour found there is an upper bound on
the distance to the true neighbours, so only the few other cells within that radius need to be searched.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stopclock.functions.sql import column_list, with_columns, named_columns
from stopclock.operators.cells import (
    MAX_TREE_BYTES,
    CellTree,
    as_matrix,
    partition_into_cells,
)
from stopclock.operators.joins import attach
from stopclock.operators.ranking import with_rank
from stopclock.operators.sampling import with_random_positions, with_row_keys
from stopclock.session import shuffle_partitions
from stopclock.sources.scratch import materialize

CELL_SIZE = 1024
VISITORS_PER_TASK = 50_000
DISTANCES_PER_BLOCK = 2_000_000

_EDGE_SCHEMA = "id bigint, neighbour_id bigint, distance double"
_CELL_POINT_SCHEMA = """id bigint, vector array<double>, neighbour_id array<bigint>, distance array<double>, cells array<int>,
    cell int"""


def nearest_neighbours(
    points: DataFrame,
    k: int,
    cell_size: int = CELL_SIZE,
    max_tree_bytes: int = MAX_TREE_BYTES,
) -> DataFrame:
    """Return the `k` nearest neighbours of each point, or all other points if there are fewer than `k`.

    `points` must have a unique bigint `id` and a `vector` of doubles, and is read more than once. The result has `id`,
    `neighbour_id`, `distance` and the 1-based rank `place`. Ties are broken deterministically.
    """
    # Only k + 1 points per distinct vector need to be searched. Any further duplicates use those as their neighbours.
    search_df = materialize(
        with_rank(points, [], ["id"], within=["vector"]).filter(f"place <= {k + 1}")
    )
    num_points, num_dims, max_copies = search_df.selectExpr(
        "count(*)", "max(size(vector))", "max(place)"
    ).first()
    if num_points < 2:
        return points.sparkSession.createDataFrame([], f"{_EDGE_SCHEMA}, place int")
    assigned_df, tree = partition_into_cells(
        search_df.drop("place"), num_points, num_dims, cell_size, max_tree_bytes
    )
    edges = _search_cells(assigned_df, tree, k)
    if max_copies > k:
        edges = edges.unionByName(_link_duplicate_points(points, search_df, k))
    return with_rank(edges, [], ["distance", "neighbour_id"], within=["id"]).filter(
        f"place <= {k}"
    )


def neighbours_by_key(rows: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Run `nearest_neighbours` on rows with a `vector` and unique `keys`, returning each neighbour's keys as a struct."""
    points = materialize(with_random_positions(with_row_keys(rows, keys), id=None))
    key_lookup = points.select(
        *named_columns(neighbour_id="id", neighbour=f"struct({column_list(keys)})")
    )
    edges = nearest_neighbours(points.select("id", "vector"), k).join(
        points.select("id", *keys), "id"
    )
    return attach(edges, key_lookup, ["neighbour_id"], "inner").select(
        *keys, "place", "neighbour", "distance"
    )


def _link_duplicate_points(
    points: DataFrame, search_df: DataFrame, k: int
) -> DataFrame:
    capped_df = (
        search_df.groupBy("vector")
        .agg(*named_columns(ids="sort_array(collect_list(id))"))
        .filter(f"size(ids) > {k}")
    )
    duplicates_df = attach(points, capped_df, ["vector"], "inner").filter(
        "NOT array_contains(ids, id)"
    )
    return duplicates_df.select(
        "id", *named_columns(neighbour_id=f"explode(slice(ids, 1, {k}))", distance="0D")
    )


def _search_cells(assigned_df: DataFrame, tree: CellTree, k: int) -> DataFrame:
    """Return edges from each point to its nearest neighbours in its own cell and in any cell that may contain closer ones."""
    spark = assigned_df.sparkSession
    if not tree.is_divided:
        return assigned_df.groupBy("cell").applyInArrow(
            lambda cell: _build_knn_edges(cell, cell, k), _EDGE_SCHEMA
        )

    broadcast_tree = spark.sparkContext.broadcast(vars(tree))
    # The search is CPU-heavy relative to its input size, so fix the partition count to stop Spark from coalescing it.
    num_partitions = min(shuffle_partitions(spark), len(tree.axis))
    by_cell = assigned_df.repartition(num_partitions, "cell").groupBy("cell")
    in_cell_df = materialize(
        by_cell.applyInArrow(
            lambda cell: _search_within_cell(cell, CellTree(**broadcast_tree.value), k),
            _CELL_POINT_SCHEMA,
        )
    )

    # Salt hot cells to avoid skew: shard their queries across tasks and replicate their points to every shard.
    radius = f"if(size(distance) < {k}, double('Infinity'), array_max(distance))"
    queries = in_cell_df.select(
        "id", "vector", *named_columns(radius=radius, cell="explode(cells)")
    )
    shard_counts = queries.groupBy("cell").agg(
        *named_columns(shards=f"int(ceil(count(*) / {VISITORS_PER_TASK}))")
    )
    queries = with_columns(
        attach(queries, shard_counts, ["cell"], "inner"),
        shard="int(pmod(xxhash64(id), shards))",
    )
    candidates = with_columns(
        in_cell_df.select("id", "vector", "cell").join(shard_counts, "cell"),
        shard="explode(sequence(0, shards - 1))",
    )
    query_groups, candidate_groups = (
        df.selectExpr(*(f"{name} AS {name}" for name in df.columns))
        .repartition(num_partitions, "cell", "shard")
        .groupBy("cell", "shard")
        for df in (queries, candidates)
    )
    cross_cell_df = query_groups.cogroup(candidate_groups).applyInArrow(
        lambda left, right: _visit(left, right, k), _EDGE_SCHEMA
    )
    return in_cell_df.selectExpr(
        "id", "inline(arrays_zip(neighbour_id, distance))"
    ).unionByName(cross_cell_df)


def _search_within_cell(cell: pa.Table, tree: CellTree, k: int) -> pa.Table:
    """Return each point in a cell with its nearest neighbours in that cell and the other cells left to search."""
    cell = cell.sort_by("id")
    neighbours, distances = _find_k_nearest(cell, cell, min(k, len(cell) - 1))
    radius = distances.max(axis=1) if len(cell) > k else np.full(len(cell), np.inf)
    row_indices, cells = tree.cells_within(as_matrix(cell["vector"]), radius)
    is_other_cell = cells != cell["cell"][0].as_py()
    row_indices = row_indices[is_other_cell]
    cells = cells[is_other_cell]
    neighbour_counts = np.full(len(cell), neighbours.shape[1])
    return pa.table(
        {
            "id": cell["id"],
            "vector": cell["vector"],
            "neighbour_id": _to_list_array(neighbours.ravel(), neighbour_counts),
            "distance": _to_list_array(distances.ravel(), neighbour_counts),
            "cells": _to_list_array(
                cells[np.argsort(row_indices, kind="stable")],
                np.bincount(row_indices, minlength=len(cell)),
            ),
            "cell": cell["cell"],
        }
    )


def _visit(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Filter `_build_knn_edges` to each query's `radius`. A query already has `k` neighbours closer than any point beyond it."""
    edges = _build_knn_edges(queries, candidates, k)
    query_radii = queries.select(["id", "radius"]).sort_by("id")
    radius = query_radii["radius"].to_numpy()[
        np.searchsorted(query_radii["id"].to_numpy(), edges["id"].to_numpy())
    ]
    return edges.filter(edges["distance"].to_numpy() <= radius)


def _build_knn_edges(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return an edge from each query to each of its `k` nearest candidates."""
    k = min(k, len(candidates) - (queries is candidates))
    queries = queries.sort_by("id")
    candidates = candidates.sort_by("id")
    neighbours, distances = _find_k_nearest(queries, candidates, k)
    ids = np.repeat(queries["id"].to_numpy(), k)
    return pa.table(
        {"id": ids, "neighbour_id": neighbours.ravel(), "distance": distances.ravel()}
    )


def _find_k_nearest(
    queries: pa.Table, candidates: pa.Table, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the IDs and distances of each query's `k` nearest candidates, unsorted and excluding the query itself."""
    neighbours = np.empty((len(queries), k), np.int64)
    distances = np.empty((len(queries), k))
    if not neighbours.size:
        return neighbours, distances
    query_ids = queries["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    query_vectors = as_matrix(queries["vector"])
    candidate_vectors = as_matrix(candidates["vector"])
    centre = np.median(candidate_vectors, axis=0)
    centred = candidate_vectors - centre
    half_squared_norms = 0.5 * np.square(centred).sum(axis=1)
    block_size = max(1, DISTANCES_PER_BLOCK // len(candidate_vectors))
    for block in (
        slice(start, start + block_size)
        for start in range(0, len(query_vectors), block_size)
    ):
        # These scores rank candidates in the same order as Euclidean distance but need only one matrix multiplication.
        scores = half_squared_norms - (query_vectors[block] - centre) @ centred.T
        scores[query_ids[block, None] == candidate_ids] = np.inf
        nearest_indices = np.argpartition(scores, k - 1, axis=1)[:, :k]
        neighbours[block] = candidate_ids[nearest_indices]
        distances[block] = np.linalg.norm(
            query_vectors[block, None] - candidate_vectors[nearest_indices], axis=2
        )
    return neighbours, distances


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )
