"""Detect benchmark contamination in documents using word-level fuzzy matching.

An item that allows k word edits is split into k + 1 segments. By the pigeonhole principle, every occurrence contains
at least one unchanged segment. Documents are searched for exact segment matches, and the window around each hit is
verified with Myers' edit distance. The segment index is broadcast, so the search does not shuffle documents.

Thousands of items may share a segment such as "which of the following". Before verification, a vectorized count filter
therefore prunes items that share too few bigrams with the document. This filter has no false negatives.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopclock.llm.edit_distance import best_occurrence
from stopclock.llm.frames import (
    extend,
    join_lookup,
    checkpoint_and_free_shuffle,
    unused_column_name,
)
from stopclock.llm.texts import clean_text, map_texts, window_hashes, word_hashes
from stopclock.operators.joins import union_by_name

ERROR_RATE = 0.2
MIN_WORDS = 6
SHARD_BYTES = 16 * 2**20

MATCHES_SCHEMA = "array<struct<item_id: bigint, edits: int, start: int, end: int>>"

# Kana and CJK ideographs are written without spaces, so each character counts as a word.
_CJK_RANGES = "\u3040-\u30ff\u3400-\u9fff"
_WORD = re.compile(rf"[^\W{_CJK_RANGES}]+|[{_CJK_RANGES}]")

_PREFILTER_BITS = 22


class BenchmarkShard(NamedTuple):
    """Array-backed search index for one shard of the benchmark."""

    item_ids: list[int | None]
    budgets: np.ndarray
    item_starts: np.ndarray
    """Item i consists of `words[item_starts[i]:item_starts[i + 1]]`."""
    words: np.ndarray
    hashes: np.ndarray
    """Sorted segment hashes."""
    places: np.ndarray
    """The item index of each segment, and its word offset within that item."""
    widths: list[int]
    sieve: np.ndarray
    """Prefilter indexed by hash prefix: true if any segment hash starts with those bits."""


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_words: int = MIN_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add a `contaminated` flag and `matches`, the items of `benchmark` (item_id, text) found in each document.

    An item of n words matches if it is within floor(n * error_rate) word edits of a span of the document. Words are
    runs of letters and digits; case, punctuation and whitespace are ignored. Each item is listed once, by item_id,
    with its minimum `edits` and the first span at that distance (`start`, `end` in code points).

    Items shorter than `min_words` words are too common to indicate contamination, so they must match the whole
    document. Null and empty texts never match, duplicate items count once, and a null item_id is reported as null.
    The benchmark is broadcast in shards of about `shard_bytes`, each requiring one pass over the documents. Only the
    matches are checkpointed between passes, and they are joined to the documents in the final pass.
    """
    docs, matches = _search_benchmark(
        docs, benchmark, error_rate, min_words, shard_bytes
    )
    return extend(
        docs,
        matches,
        lambda col: {"contaminated": F.size(col) > 0, "matches": F.sort_array(col)},
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_words: int = MIN_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Filter out documents that `with_benchmark_matches` would flag, leaving the columns unchanged."""
    searched_df, matches = _search_benchmark(
        docs, benchmark, error_rate, min_words, shard_bytes
    )
    return searched_df.filter(F.size(matches) == 0).drop(unused_column_name(docs))


def _search_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float,
    min_words: int,
    shard_bytes: int,
) -> tuple[DataFrame, Column]:
    """Return the documents and a matches expression. Matches from extra shards are joined as a temporary column."""
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1.")
    items_df = benchmark.select(
        F.col("item_id").cast("bigint"), clean_text().alias("text")
    ).distinct()
    num_shards = max(
        1,
        math.ceil(
            (items_df.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0)
            / shard_bytes
        ),
    )

    def search_shard(shard_id: int) -> Column:
        shard_items = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_shards) == shard_id
        ).toArrow()
        broadcast_shard = docs.sparkSession.sparkContext.broadcast(
            tuple(_build_shard(shard_items, error_rate, min_words))
        )
        return map_texts(
            lambda text: _find_matches(
                text.decode(), BenchmarkShard(*broadcast_shard.value), min_words
            ),
            MATCHES_SCHEMA,
        )

    if num_shards == 1:
        return docs, search_shard(0)
    temp_column = unused_column_name(docs)
    digest = F.unhex(F.sha2(clean_text(), 256))
    shard_hit_dfs = (
        docs.select("text", F.explode(search_shard(shard_id)).alias("hit"))
        for shard_id in range(1, num_shards)
    )
    hits_df = union_by_name(
        checkpoint_and_free_shuffle(df.select(digest.alias("digest"), "hit").distinct())
        for df in shard_hit_dfs
    )
    hits_by_digest = checkpoint_and_free_shuffle(
        hits_df.groupBy("digest").agg(F.collect_list("hit").alias("hits"))
    )
    joined_df = join_lookup(docs, {"digest": digest}, hits_by_digest, temp_column)
    return joined_df, F.array_union(
        search_shard(0), F.coalesce(F.col(temp_column)["hits"], F.array())
    )


def _hash_normalized_words(text: str) -> np.ndarray:
    return word_hashes(" ".join(_WORD.findall(text)).casefold().encode().split())


def _build_shard(items: pa.Table, error_rate: float, min_words: int) -> BenchmarkShard:
    words = [_hash_normalized_words(text) for text in items["text"].to_pylist()]
    max_edits_per_item = [
        int(len(item) * error_rate) if len(item) >= min_words else 0 for item in words
    ]
    hashes, locations, widths = [], [], set()
    for item_index, (item, max_edits) in enumerate(zip(words, max_edits_per_item)):
        boundaries = sorted(
            {len(item) * segment // (max_edits + 1) for segment in range(max_edits + 2)}
        )
        for start, end in zip(boundaries, boundaries[1:]):
            hashes.append(window_hashes(item[start:end], end - start)[0])
            locations.append((item_index, start))
            widths.add(end - start)
    hashes = np.array(hashes, np.uint64)
    order = np.argsort(hashes)
    prefilter = np.zeros(2**_PREFILTER_BITS, bool)
    prefilter[hashes >> 64 - _PREFILTER_BITS] = True
    return BenchmarkShard(
        item_ids=items["item_id"].to_pylist(),
        budgets=np.array(max_edits_per_item),
        item_starts=np.cumsum([0, *map(len, words)]),
        words=np.concatenate([hashes[:0], *words]),
        hashes=hashes[order],
        places=np.array(locations, np.int32).reshape(-1, 2)[order],
        widths=sorted(widths),
        sieve=prefilter,
    )


def _find_matches(text: str, shard: BenchmarkShard, min_words: int) -> list[tuple]:
    words = _hash_normalized_words(text)
    matches = set()
    for item_index, starts in _find_candidates(words, shard).items():
        pattern = shard.words[
            shard.item_starts[item_index] : shard.item_starts[item_index + 1]
        ].tolist()
        if len(pattern) < min(min_words, len(words)):
            continue
        max_edits = int(shard.budgets[item_index])
        occurrences = []
        for window_start, window_end in _candidate_windows(
            starts, len(pattern), max_edits
        ):
            if best := best_occurrence(
                pattern, words[window_start:window_end].tolist(), max_edits
            ):
                occurrences.append(
                    (best.edits, window_start + best.start, window_start + best.end)
                )
        if occurrences:
            matches.add((shard.item_ids[item_index], *min(occurrences)))
    spans = [word.span() for word in _WORD.finditer(text)] if matches else []
    return [
        (item_id, edits, spans[start][0], spans[end - 1][1])
        for item_id, edits, start, end in matches
    ]


def _find_candidates(words: np.ndarray, shard: BenchmarkShard) -> dict[int, set[int]]:
    """Map each candidate item to the start positions implied by its segment matches, assuming no edits."""
    positions = _find_piece_positions(words, shard)
    candidates = defaultdict(set)
    if not positions:
        return candidates
    matched_hashes = np.fromiter(positions, np.uint64)
    segment_indices = _concat_ranges(
        shard.hashes.searchsorted(matched_hashes, "left"),
        shard.hashes.searchsorted(matched_hashes, "right"),
    )
    item_indices, inverse = np.unique(
        shard.places[segment_indices, 0], return_inverse=True
    )
    segment_indices = segment_indices[
        _passes_bigram_filter(item_indices, words, shard)[inverse]
    ]
    for segment_hash, (item_index, offset) in zip(
        shard.hashes[segment_indices].tolist(), shard.places[segment_indices].tolist()
    ):
        candidates[item_index].update(
            position - offset for position in positions[segment_hash]
        )
    return candidates


def _find_piece_positions(
    words: np.ndarray, shard: BenchmarkShard
) -> dict[int, list[int]]:
    """Return the word positions of exact segment matches in a document, keyed by segment hash."""
    positions = defaultdict(list)
    for width in shard.widths:
        ngram_hashes = window_hashes(words, width)
        candidate_positions = np.flatnonzero(
            shard.sieve[ngram_hashes >> 64 - _PREFILTER_BITS]
        )
        if not len(candidate_positions):
            continue
        nearest_hashes = shard.hashes.take(
            shard.hashes.searchsorted(ngram_hashes[candidate_positions]), mode="clip"
        )
        matched_positions = candidate_positions[
            nearest_hashes == ngram_hashes[candidate_positions]
        ]
        for segment_hash, position in zip(
            ngram_hashes[matched_positions].tolist(), matched_positions.tolist()
        ):
            positions[segment_hash].append(position)
    return positions


def _passes_bigram_filter(
    item_indices: np.ndarray, words: np.ndarray, shard: BenchmarkShard
) -> np.ndarray:
    """Return a mask of the items that could match the document, given that each edit affects at most two bigrams."""
    bits = len(words).bit_length() + 4
    in_document = np.zeros(2**bits, bool)
    in_document[window_hashes(words, 2) >> 64 - bits] = True
    starts = shard.item_starts[item_indices]
    ends = shard.item_starts[item_indices + 1]
    bigram_hashes = window_hashes(shard.words[_concat_ranges(starts, ends)], 2)
    cumulative_misses = np.cumulative_sum(
        ~in_document[bigram_hashes >> 64 - bits], include_initial=True
    )
    boundaries = np.cumulative_sum(ends - starts, include_initial=True)
    return (
        cumulative_misses[boundaries[1:] - 1] - cumulative_misses[boundaries[:-1]]
        <= 2 * shard.budgets[item_indices]
    )


def _concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, end) into a single array."""
    lengths = ends - starts
    return np.repeat(ends - np.cumsum(lengths), lengths) + np.arange(lengths.sum())


def _candidate_windows(
    starts: set[int], length: int, max_edits: int
) -> Iterator[tuple[int, int]]:
    """Yield the windows that may contain an item, merging overlaps so that no word is verified twice."""
    first = last = min(starts)
    for start in sorted(starts):
        if start - last > length + 2 * max_edits:
            yield max(0, first - max_edits), last + length + max_edits
            first = start
        last = start
    yield max(0, first - max_edits), last + length + max_edits
