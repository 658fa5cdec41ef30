"""Link all 64-bit fingerprints within Hamming distance k using self-joins of binary tries.

A single trie of all fingerprints would not fit in one task. If the bits are split into k + 1 blocks, two fingerprints
within distance k must agree on a whole block, so one trie is built per block and value. A trie that is still too large,
as in a huge corpus or a dense cluster of near duplicates, is partitioned recursively on its remaining bits. No pair is
missed at any scale.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.functions.sql import with_columns, named_columns
from stopclock.llm.frames import checkpoint_and_free_shuffle, split_by_size
from stopclock.operators.joins import attach, union_by_name

TRIE_SIZE = 2**14

_LEAVES_PER_BATCH = 2**15
_PAIRS_PER_BATCH = 2**16
_REFINEMENT_THRESHOLD = 0.95


class Tries(NamedTuple):
    """Path-compressed binary tries. Node i < n is the leaf of fingerprint i; node n + i splits leaves i and i + 1."""

    bits: np.ndarray
    """A representative fingerprint from the node's subtree."""
    undecided: np.ndarray
    """A mask of the bits that follow the node's prefix; 0 at leaves."""
    left: np.ndarray
    right: np.ndarray
    first_leaf: np.ndarray
    last_leaf: np.ndarray


def find_hamming_links(
    fingerprints: DataFrame, max_distance: int, trie_size: int = TRIE_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) that form the same connected components as all pairs within `max_distance` bits.

    `fingerprints` must have distinct values in a bigint column `fingerprint`. Each trie emits fewer edges than it has
    leaves, regardless of how many of its pairs match.
    """
    if not 0 <= max_distance <= 16:
        raise ValueError("max_distance must be between 0 and 16.")

    def join_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["leaves"].value_lengths().to_numpy()
            for chunk in split_by_size(sizes, _LEAVES_PER_BATCH):
                leaves = batch["leaves"][chunk].flatten().to_numpy()
                component_ids = connect_leaves(
                    build_tries(leaves.view(np.uint64), sizes[chunk]), max_distance
                )
                is_non_root = component_ids != np.arange(len(leaves))
                yield pa.record_batch(
                    {"a": leaves[is_non_root], "b": leaves[component_ids[is_non_root]]}
                )

    # More than 2^k distinct fingerprints must vary in more than k bits, so a trie above that size can always be split.
    members = _partition_into_tries(
        fingerprints, max_distance + 1, max(trie_size, 2**max_distance)
    )
    tries = members.groupBy("mask", "shared").agg(
        *named_columns(leaves="sort_array(collect_list(fingerprint))")
    )
    return (
        tries.filter("size(leaves) > 1")
        .select("leaves")
        .mapInArrow(join_tries, "a bigint, b bigint")
    )


def build_tries(leaves: np.ndarray, sizes: np.ndarray) -> Tries:
    """Build one trie, bottom-up, for each consecutive sorted run of `leaves`. `sizes` holds the run lengths."""
    num_leaves = len(leaves)
    split_masks = leaves ^ np.roll(leaves, -1)
    split_masks[np.cumsum(sizes) - 1] = 0
    for shift in (1, 2, 4, 8, 16, 32):
        split_masks |= split_masks >> shift
    left, right, first_leaf, last_leaf, root_by_start, root_by_end = (
        np.tile(np.arange(num_leaves), 2) for _ in range(6)
    )
    for level_mask in np.unique(split_masks[split_masks > 0]):
        splits = np.flatnonzero(split_masks == level_mask)
        nodes = num_leaves + splits
        left[nodes], right[nodes] = root_by_end[splits], root_by_start[splits + 1]
        first_leaf[nodes], last_leaf[nodes] = (
            first_leaf[left[nodes]],
            last_leaf[right[nodes]],
        )
        root_by_start[first_leaf[nodes]] = root_by_end[last_leaf[nodes]] = nodes
    suffix_masks = np.concatenate([np.zeros_like(split_masks), split_masks])
    return Tries(np.tile(leaves, 2), suffix_masks, left, right, first_leaf, last_leaf)


def connect_leaves(tries: Tries, max_distance: int) -> np.ndarray:
    """Return each leaf's component ID: the lowest leaf index reachable through pairs within `max_distance`.

    In a dense cluster of near duplicates, a leaf has thousands of matches. Passes with a small search radius are cheap
    and connect most of such a cluster, so they run first, for as long as they merge many components. The final pass at
    `max_distance` then skips pairs that are already connected.
    """
    component_ids = np.arange(len(tries.bits) // 2)
    num_components = len(component_ids)
    radius = min(1, max_distance)
    while True:
        for pairs in find_near_pairs(tries, radius, component_ids):
            component_ids = _union_pairs(component_ids, *pairs)
        if radius == max_distance:
            return component_ids
        prev_count = num_components
        num_components = np.count_nonzero(
            component_ids == np.arange(len(component_ids))
        )
        radius = (
            radius + 1
            if num_components < _REFINEMENT_THRESHOLD * prev_count
            else max_distance
        )


def find_near_pairs(
    tries: Tries, max_distance: int, component_ids: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each trie's leaf pairs within `max_distance` in bounded batches, skipping pairs in the same component.

    The search starts from all sibling pairs and expands the node with the shorter prefix into its children. A pair is
    pruned as soon as its prefixes differ in more than `max_distance` bits, or all its leaves are in one component.
    """
    bits, suffix_masks, left, right, first_leaf, last_leaf = tries
    node_labels = np.arange(len(bits))
    if component_ids is not None:
        run_ids = np.cumsum(np.diff(component_ids, prepend=0) != 0)
        node_labels = np.where(
            run_ids[first_leaf] == run_ids[last_leaf],
            component_ids[first_leaf],
            node_labels,
        )
    stack = [(left[suffix_masks > 0], right[suffix_masks > 0])]
    while stack:
        nodes_a, nodes_b = stack.pop()
        distances = np.bitwise_count(
            (bits[nodes_a] ^ bits[nodes_b])
            & ~(suffix_masks[nodes_a] | suffix_masks[nodes_b])
        )
        candidates = np.flatnonzero(
            (distances <= max_distance) & (node_labels[nodes_a] != node_labels[nodes_b])
        )
        nodes_a = nodes_a[candidates]
        nodes_b = nodes_b[candidates]
        a_is_higher = suffix_masks[nodes_a] >= suffix_masks[nodes_b]
        higher = np.where(a_is_higher, nodes_a, nodes_b)
        lower = np.where(a_is_higher, nodes_b, nodes_a)
        is_leaf_pair = suffix_masks[higher] == 0
        yield higher[is_leaf_pair], lower[is_leaf_pair]
        higher = higher[~is_leaf_pair]
        lower = lower[~is_leaf_pair]
        if len(higher) > _PAIRS_PER_BATCH:
            stack += [(left[higher], lower), (right[higher], lower)]
        elif len(higher):
            stack.append(
                (np.concatenate([left[higher], right[higher]]), np.tile(lower, 2))
            )


def _union_pairs(
    component_ids: np.ndarray, leaves_a: np.ndarray, leaves_b: np.ndarray
) -> np.ndarray:
    """Merge the components of the given pairs (union-find) and return the lowest connected leaf index per leaf."""
    while (is_unmerged := component_ids[leaves_a] != component_ids[leaves_b]).any():
        leaves_a = component_ids[leaves_a[is_unmerged]]
        leaves_b = component_ids[leaves_b[is_unmerged]]
        np.minimum.at(
            component_ids,
            np.maximum(leaves_a, leaves_b),
            np.minimum(leaves_a, leaves_b),
        )
        while (component_ids[component_ids] != component_ids).any():
            component_ids = component_ids[component_ids]
    return component_ids


def _partition_into_tries(
    fingerprints: DataFrame, num_blocks: int, trie_size: int
) -> DataFrame:
    """Return one row per `fingerprint` and trie containing it. Tries are keyed by `mask` and masked bits `shared`."""

    @F.arrow_udf("array<bigint>")
    def refine_masks(masks: pa.Array) -> pa.Array:
        return pa.array(
            [_refine_mask(mask, num_blocks) for mask in masks.to_pylist()],
            pa.list_(pa.int64()),
        )

    pending = fingerprints.withColumn(
        "finer", F.lit(_refine_mask(0, num_blocks)).cast("array<bigint>")
    )
    assigned = []
    while True:
        members = with_columns(
            pending.select("fingerprint", F.explode("finer").alias("mask")),
            shared="fingerprint & mask",
        )
        oversized = checkpoint_and_free_shuffle(
            members.groupBy("mask", "shared")
            .count()
            .filter(F.col("count") > trie_size)
            .drop("count")
        )
        if oversized.isEmpty():
            return union_by_name([*assigned, members])
        assigned.append(attach(members, oversized, ["mask", "shared"], "left_anti"))
        pending = attach(
            members,
            oversized.withColumn("finer", refine_masks("mask")),
            ["mask", "shared"],
            "inner",
        )
        pending = checkpoint_and_free_shuffle(pending.select("fingerprint", "finer"))


def _refine_mask(mask: int, num_blocks: int) -> list[int]:
    """Split the unset bits of `mask` into blocks and return `mask` ORed with each block, as signed integers."""
    free_bits = [
        bit
        for bit in (*(1 << shift for shift in range(63)), -(2**63))
        if not mask & bit
    ]
    return [mask | sum(free_bits[block::num_blocks]) for block in range(num_blocks)]
