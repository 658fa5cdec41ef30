"""Spatial partitioning of points into cells that are each small enough for a single task.

Cells are the leaves of a k-d tree. Splits are computed on the executors from samples of the oversized cells. Only the
tree itself is collected and broadcast, and an error is raised if it would exceed a given size limit.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.errors import ValidationError
from stopclock.functions.sql import named_columns

MAX_TREE_BYTES = 256 * 2**20
MAX_FAN_OUT = 512
SAMPLE_PER_CELL = 64

# Coordinates are clipped to this magnitude during the search so that squared distances don't overflow.
MAX_COORDINATE = 1e150

LEAF = -1


@dataclass
class CellTree:
    """A k-d tree stored as arrays indexed by node. Node 0 is the root, and siblings have consecutive indices."""

    axis: np.ndarray
    threshold: np.ndarray
    lower_child: np.ndarray
    """Index of the child for coordinates at or below the threshold, or LEAF."""
    low: np.ndarray | None = None
    high: np.ndarray | None = None
    """Upper corner of each node's bounding box; `low` is the lower corner."""

    @property
    def is_divided(self) -> bool:
        """Whether the tree has more than one cell."""
        return len(self.axis) > 1

    def home_cells(self, points: np.ndarray) -> np.ndarray:
        """Return the cell that contains each point."""
        nodes = np.zeros(len(points), np.int32)
        while (active_rows := np.flatnonzero(self.lower_child[nodes] != LEAF)).size:
            parents = nodes[active_rows]
            nodes[active_rows] = self.lower_child[parents] + (
                points[active_rows, self.axis[parents]] > self.threshold[parents]
            )
        return nodes

    def cells_within(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and cells of all pairs where the cell's bounding box is closer than the point's radius."""
        row_indices = [np.empty(0, np.int64)]
        cells = [np.empty(0, np.int32)]
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, active_rows = stack.pop()
            box_offset = points[active_rows] - np.clip(
                points[active_rows], self.low[node], self.high[node]
            )
            active_rows = active_rows[
                np.linalg.norm(box_offset, axis=1) < radius[active_rows]
            ]
            if self.lower_child[node] == LEAF:
                row_indices.append(active_rows)
                cells.append(np.full(len(active_rows), node, np.int32))
            elif active_rows.size:
                stack += [
                    (self.lower_child[node], active_rows),
                    (self.lower_child[node] + 1, active_rows),
                ]
        return np.concatenate(row_indices), np.concatenate(cells)


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    values = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)
    return np.clip(matrix, -MAX_COORDINATE, MAX_COORDINATE)


def partition_into_cells(
    points: DataFrame,
    count: int,
    width: int,
    cell_size: int,
    max_tree_bytes: int = MAX_TREE_BYTES,
) -> tuple[DataFrame, CellTree]:
    """Add a `cell` column to `count` points whose `vector` has `width` dimensions, targeting `cell_size` points per cell."""
    tree = CellTree(np.zeros(1, np.int32), np.zeros(1), np.full(1, LEAF, np.int32))
    assigned_df = points.withColumn("cell", F.lit(0))
    sizes = np.array([count])
    max_nodes = max_tree_bytes // (16 * width + 16)
    while (oversized := np.flatnonzero(sizes > 2 * cell_size)).size:
        fan_out = min(MAX_FAN_OUT, (max_nodes - len(sizes)) // (2 * len(oversized)))
        if fan_out < 2:
            raise ValidationError(
                f"{count} points need a larger search tree; raise max_tree_bytes or cell_size."
            )
        num_parts = np.minimum(-(-sizes[oversized] // cell_size), fan_out)
        split_plan = pa.table(
            {
                "cell": oversized,
                "parts": num_parts,
                "share": SAMPLE_PER_CELL * num_parts / sizes[oversized],
            }
        )
        expanded_tree = _attach_subtrees(tree, _build_subtrees(assigned_df, split_plan))
        if len(expanded_tree.axis) == len(tree.axis):
            break
        tree = expanded_tree
        assigned_df = _assign_cells(points, expanded_tree)
        sizes = _compute_bounding_boxes(assigned_df, tree, width)
    return assigned_df, tree


def _assign_cells(points: DataFrame, tree: CellTree) -> DataFrame:
    broadcast_tree = points.sparkSession.sparkContext.broadcast(vars(tree).copy())

    @F.arrow_udf("int")
    def find_cell(vectors: pa.Array) -> pa.Array:
        return pa.array(CellTree(**broadcast_tree.value).home_cells(as_matrix(vectors)))

    return points.withColumn("cell", find_cell("vector"))


def _build_subtrees(assigned_df: DataFrame, split_plan: pa.Table) -> list:
    """Build a subtree for each oversized cell. The plan has one row per such cell, so the tree size limit bounds it."""
    sample = assigned_df.join(
        F.broadcast(assigned_df.sparkSession.createDataFrame(split_plan)), "cell"
    )
    sample = sample.filter("pmod(xxhash64(id), 1000000000) < share * 1000000000")
    schema = (
        "cell int, axis array<int>, threshold array<double>, lower_child array<int>"
    )
    return sorted(sample.groupBy("cell").applyInArrow(_split_sample, schema).collect())


def _split_sample(sample: pa.Table) -> pa.Table:
    """Repeatedly split a cell's sample along the highest-variance axis into the planned number of equal parts."""
    nodes = [(as_matrix(sample.sort_by("id")["vector"]), sample["parts"][0].as_py())]
    splits = []
    while len(splits) < len(nodes):
        points, num_parts = nodes[len(splits)]
        axis = int(
            np.argmax(np.where(np.ptp(points, axis=0) > 0, points.var(axis=0), -1))
        )
        values, counts = np.unique(points[:, axis], return_counts=True)
        if num_parts == 1 or len(values) == 1:
            splits.append((0, 0.0, LEAF))
            continue
        cdf = np.cumsum(counts)[:-1] / len(points)
        split_index = np.argmin(np.abs(cdf - (num_parts // 2) / num_parts))
        num_lower_parts = int(
            np.clip(np.rint(cdf[split_index] * num_parts), 1, num_parts - 1)
        )
        is_lower = points[:, axis] <= values[split_index]
        splits.append((axis, float(values[split_index]), len(nodes)))
        nodes += [
            (points[is_lower], num_lower_parts),
            (points[~is_lower], num_parts - num_lower_parts),
        ]
    axes, thresholds, children = zip(*splits)
    int_list_type = pa.list_(pa.int32())
    columns = [
        sample["cell"][:1],
        pa.array([axes], int_list_type),
        [thresholds],
        pa.array([children], int_list_type),
    ]
    return pa.table(columns, names=["cell", "axis", "threshold", "lower_child"])


def _attach_subtrees(tree: CellTree, subtrees: list) -> CellTree:
    """Return a new tree in which each subtree's root replaces the cell it splits."""
    axis = tree.axis.tolist()
    threshold = tree.threshold.tolist()
    lower_child = tree.lower_child.tolist()
    for subtree in subtrees:
        children = [
            LEAF if child == LEAF else child + len(axis) - 1
            for child in subtree.lower_child
        ]
        for column, values in (
            (axis, subtree.axis),
            (threshold, subtree.threshold),
            (lower_child, children),
        ):
            column[subtree.cell] = values[0]
            column += values[1:]
    return CellTree(
        np.array(axis, np.int32), np.array(threshold), np.array(lower_child, np.int32)
    )


def _compute_bounding_boxes(
    assigned_df: DataFrame, tree: CellTree, width: int
) -> np.ndarray:
    """Set the tree's bounding boxes in place and return the number of points in each cell."""
    bounds_df = (
        assigned_df.selectExpr("cell", "posexplode(vector) AS (axis, value)")
        .groupBy("cell", "axis")
        .agg(*named_columns(low="min(value)", high="max(value)", size="count(*)"))
    )
    cell, axis, low, high, size = (
        column.to_numpy() for column in bounds_df.toArrow().columns
    )
    num_nodes = len(tree.axis)
    tree.low, tree.high, sizes = (
        np.zeros((num_nodes, width)),
        np.zeros((num_nodes, width)),
        np.zeros(num_nodes, np.int64),
    )
    tree.low[cell, axis], tree.high[cell, axis] = np.clip(
        [low, high], -MAX_COORDINATE, MAX_COORDINATE
    )
    sizes[cell] = size
    for node in np.flatnonzero(tree.lower_child != LEAF)[::-1]:
        children = slice(tree.lower_child[node], tree.lower_child[node] + 2)
        tree.low[node], tree.high[node] = tree.low[children].min(axis=0), tree.high[
            children
        ].max(axis=0)
    return sizes
