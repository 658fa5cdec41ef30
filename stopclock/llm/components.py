"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame

from stopclock.functions.sql import named_columns, explode_rows
from stopclock.llm.frames import checkpoint_and_free_shuffle
from stopclock.operators.joins import attach

_EDGES_PER_TASK = 500_000


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root `node` of the undirected edges (`a`, `b`) to its `root`, the smallest node in its component.

    A component of n nodes converges in O(log^2 n) iterations in the worst case. Neighbours are only aggregated or
    joined, so no task holds a node's full adjacency list in memory.
    """
    edges = checkpoint_and_free_shuffle(
        input_edges.filter("a != b")
        .select(*named_columns(node="greatest(a, b)", root="least(a, b)"))
        .distinct()
    )
    # The edge count never grows, and is far below the document count that the session's partitions are sized for.
    num_partitions = max(
        input_edges.sparkSession.sparkContext.defaultParallelism,
        edges.count() // _EDGES_PER_TASK,
    )
    while not _is_star_forest(edges):
        edges = checkpoint_and_free_shuffle(
            _small_star(_large_star(edges)).coalesce(num_partitions)
        )
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*named_columns(lowest="min(root)"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    joined_df = attach(
        edges, _min_neighbours(edges).withColumnRenamed("node", "root"), ["root"]
    )
    return joined_df.select("node", *named_columns(root="coalesce(lowest, root)"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = attach(edges, _min_neighbours(edges), ["node"])
    return joined_df.select(
        *named_columns(node="if(root = lowest, node, root)", root="lowest")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has exactly one edge."""
    endpoints_df = edges.selectExpr(
        explode_rows(
            [{"id": "node", "has_root": "true"}, {"id": "root", "has_root": "false"}]
        )
    )
    return (
        endpoints_df.groupBy("id")
        .agg(*named_columns(unsettled="any(has_root) AND count(*) > 1"))
        .filter("unsettled")
        .isEmpty()
    )
