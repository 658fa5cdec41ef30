import random
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from stopclock.llm.components import find_connected_components
from stopclock.llm.hamming_join import (
    build_tries,
    connect_leaves,
    find_hamming_links,
    find_near_pairs,
)
from stopclock.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import documents, generate_text, collect_records
from tests.support import create_dataframe


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 4]), 42)
        for i in range(max(len(words) - 3, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_pairs(values, max_distance):
    return {
        (a, b)
        for a in values
        for b in values
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    }


def generate_clustered_fingerprints(seed, count):
    """Generate signed 64-bit fingerprints by random walks from cluster centres, flipping a few bits per step."""
    rng = random.Random(seed)
    values = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(20))]
    while len(values) < count:
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    return sorted({value - 2**64 * (value >= 2**63) for value in values})


@pytest.mark.parametrize("distance", [0, 1, 4, 9])
def test_trie_join_finds_each_near_pair_once(distance):
    values = generate_clustered_fingerprints(distance, 700)
    tries = build_tries(np.array(values).view(np.uint64), np.array([len(values)]))
    pairs = [
        sorted(pair)
        for left, right in find_near_pairs(tries, distance)
        for pair in zip(left, right)
    ]
    assert sorted((values[a], values[b]) for a, b in pairs) == sorted(
        brute_force_near_pairs(values, distance)
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 4, 9])
def test_pruning_connected_leaves_preserves_components_per_trie(distance):
    groups = [
        sorted(
            {
                value % 2**64
                for value in (*generate_clustered_fingerprints(seed, 400), *range(300))
            }
        )
        for seed in (1, 2)
    ]
    leaves = [*groups[0], *groups[1]]
    root_indices = connect_leaves(
        build_tries(np.array(leaves, np.uint64), np.array(list(map(len, groups)))),
        distance,
    )
    expected = [
        root
        for group in groups
        for root in reference_connected_components(
            group, brute_force_near_pairs(group, distance)
        ).values()
    ]
    assert [leaves[i] for i in root_indices] == expected
    assert root_indices[len(groups[0]) :].min() == len(groups[0])


def test_visits_only_pairs_involving_the_unconnected_leaf():
    tries = build_tries(np.arange(4096, dtype=np.uint64), np.array([4096]))
    root_indices = np.zeros(4096, int)
    root_indices[77] = 77
    pairs = [
        pair
        for left, right in find_near_pairs(tries, 2, root_indices)
        for pair in zip(left, right)
    ]
    assert len(pairs) == 12 + 66 and all(77 in pair for pair in pairs)


@pytest.mark.parametrize("trie_size", [24, 4096])
def test_components_match_brute_force_regardless_of_trie_size(spark, trie_size):
    values = sorted(
        {*generate_clustered_fingerprints(1, 500), *(1 << bit for bit in range(60))}
    )
    edges = find_hamming_links(
        create_dataframe(spark, "fingerprint bigint", [(value,) for value in values]),
        4,
        trie_size,
    ).collect()
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, brute_force_near_pairs(values, 4))


def test_edge_count_is_linear_in_dense_cluster_size(spark):
    edges = find_hamming_links(spark.range(2048).toDF("fingerprint"), 4).collect()
    assert len(edges) < 5 * 2048 and set(
        reference_connected_components(range(2048), edges).values()
    ) == {0}


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(8)
    edges = [(node, node + 1) for node in range(-20, 20)] + [
        (300, node) for node in range(100, 301)
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = (
        find_connected_components(create_dataframe(spark, "a bigint, b bigint", edges))
        .select("node", "root")
        .collect()
    )
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_grouping_and_deduplication_match_brute_force_on_edge_cases(spark):
    rows = [
        (10 + n, f"{generate_text(n % 5, 400)} {generate_text(100 + n, n % 9)}")
        for n in range(60)
    ]
    rows += [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two WORDS"),
        (5, "two\twords"),
        (6, "Ä"),
        (7, "ä"),
        (None, "ä"),
    ]
    rows += [
        (8, generate_text(8, 40_000)),
        (9, "again"),
        (9, "again"),
        (9, "same id"),
        (None, "no id"),
        (None, "no id"),
    ]
    fingerprints = [reference_simhash(text) for _, text in rows]
    roots = reference_connected_components(
        fingerprints, brute_force_near_pairs(fingerprints, 4)
    )
    ids_by_root = {
        root: [row[0] for row, fp in zip(rows, fingerprints) if roots[fp] == root]
        for root in roots.values()
    }
    min_id_by_root = {
        root: min((doc_id for doc_id in ids if doc_id is not None), default=None)
        for root, ids in ids_by_root.items()
    }
    assert len(min_id_by_root) < len(set(fingerprints))

    docs = documents(spark, rows)
    actual = [
        (doc_id, fp % 2**64, group)
        for doc_id, fp, group in near_duplicate_groups(docs).collect()
    ]
    assert Counter(actual) == Counter(
        (row[0], fp, min_id_by_root[roots[fp]]) for row, fp in zip(rows, fingerprints)
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    representatives = [
        (roots[reference_simhash(row["text"])], row["doc_id"])
        for row in collect_records(deduplicated_df)
    ]
    assert Counter(representatives) == Counter(min_id_by_root.items())


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
