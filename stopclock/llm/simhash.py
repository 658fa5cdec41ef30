"""Near-duplicate detection with SimHash (Charikar, 2002). Only fingerprints are shuffled to find the groups."""

from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stopclock.functions.sql import with_columns, named_columns
from stopclock.llm.components import find_connected_components
from stopclock.llm.frames import (
    join_lookup,
    checkpoint_and_free_shuffle,
    unused_column_name,
)
from stopclock.llm.hamming_join import TRIE_SIZE, find_hamming_links
from stopclock.llm.texts import map_texts
from stopclock.operators.joins import attach

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

_SHINGLES_PER_BATCH = 2**15


def simhash(text: Column | str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a bigint fingerprint. A bit is set if it is set in more than half of the shingles' XXH64 hashes.

    A shingle is `shingle_words` consecutive words, ASCII-lowercased and joined by spaces. Every occurrence is counted.
    A shorter text is treated as a single shingle, and a text with no words has fingerprint 0.
    """

    def compute_fingerprint(data: bytes) -> int:
        words = data.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), ">u8"
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
        )

    return map_texts(compute_fingerprint, "bigint", text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    trie_size: int = TRIE_SIZE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` (the smallest doc_id in the group) for each input row.

    Documents are linked if the Hamming distance between their fingerprints is at most `max_distance`, and each group
    is a connected component. Null and empty texts share fingerprint 0 and are linked like any other. Rows with a null
    doc_id are also linked; `component_id` is null only if every doc_id in the group is null.
    """
    fingerprints = checkpoint_and_free_shuffle(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    groups = _group_fingerprints(fingerprints, "doc_id", max_distance, trie_size)
    component_ids = groups.groupBy("root").agg(
        *named_columns(component_id="min(first)")
    )
    labeled_groups = attach(groups, component_ids, ["root"]).select(
        "fingerprint", "component_id"
    )
    return attach(fingerprints, labeled_groups, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    trie_size: int = TRIE_SIZE,
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, with its columns unchanged.

    The row with the smallest doc_id is kept, with nulls ordered last. Ties are broken by a hash of the text. Among
    rows with the same id and text, an arbitrary one is kept.
    """
    row_key = F.expr(
        "struct(doc_id IS NULL AS no_id, doc_id, xxhash64(text) AS version)"
    )
    fingerprints = checkpoint_and_free_shuffle(
        docs.select(
            row_key.alias("identity"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    canonical_keys = (
        _group_fingerprints(fingerprints, "identity", max_distance, trie_size)
        .groupBy("root")
        .agg(*named_columns(identity="min(first)"))
    )
    canonical_counts = checkpoint_and_free_shuffle(
        attach(
            fingerprints.groupBy("identity").count(),
            canonical_keys,
            ["identity"],
            "left_semi",
        )
    )

    match_col = unused_column_name(docs)
    joined = join_lookup(docs, {"identity": row_key}, canonical_counts, match_col)
    row_count = F.col(match_col)["count"]
    result = joined.filter(row_count == 1)
    if not canonical_counts.filter("count > 1").isEmpty():
        result = result.union(joined.filter(row_count > 1).dropDuplicates([match_col]))
    return result.drop(match_col)


def _group_fingerprints(
    fingerprints: DataFrame, key_col: str, max_distance: int, trie_size: int
) -> DataFrame:
    """Return each distinct `fingerprint` with its smallest key (`first`) and its component's `root` fingerprint."""
    distinct = checkpoint_and_free_shuffle(
        fingerprints.groupBy("fingerprint").agg(F.min(key_col).alias("first"))
    )
    roots = find_connected_components(
        find_hamming_links(distinct, max_distance, trie_size)
    ).withColumnRenamed("node", "fingerprint")
    return with_columns(
        attach(distinct, roots, ["fingerprint"]), root="coalesce(root, fingerprint)"
    )
