"""Exact byte-level BPE token counts, with merges vectorized across pre-tokens.

The distinct pre-tokens of a batch are concatenated into one symbol array. In each iteration, every pre-token merges
all occurrences of its lowest-ranked pair. A pre-token with no mergeable pair is finished, and its remaining symbols
are its tokens.

A pre-token needs one iteration per merge rank it uses, so it is first split between any two bytes that no merge can
join. This does not change its tokens, and keeps text without spaces from taking thousands of iterations.
"""

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopclock.llm.frames import split_by_size
from stopclock.llm.texts import clean_text, iter_texts
from stopclock.llm.vocabulary import SPACE, Vocabulary, read_vocabulary

# Suffixes that form a separate pre-token together with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_TEXT_BYTES_PER_BATCH = 4 * 2**20


def with_token_counts(docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Add `n_bytes` (UTF-8 length) and `n_tokens` (see `token_count`). Both are 0 for null and empty texts."""
    n_bytes = F.octet_length(clean_text()).cast("bigint")
    return docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": token_count(docs.sparkSession, tokenizer_path)}
    )


def token_count(
    spark: SparkSession, tokenizer_path: str | Path, text: Column | str = "text"
) -> Column:
    """Count the tokens that `tokenizers` would produce for the full text, without adding BOS or EOS tokens.

    A special token appearing in the text counts as one token. The tokenizer file is read on the driver, and its
    arrays (about 2 MB for 50,000 merges) are broadcast.
    """
    broadcast_vocabulary = spark.sparkContext.broadcast(
        tuple(read_vocabulary(tokenizer_path))
    )

    @F.arrow_udf("bigint")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(*broadcast_vocabulary.value)
        ranks = pd.Index(vocabulary.pairs)
        for texts in batches:
            counts = np.zeros(len(texts), np.int64)
            for batch_slice in split_by_size(
                pc.binary_length(texts).to_numpy(), _TEXT_BYTES_PER_BATCH
            ):
                counts[batch_slice] = _count_tokens(
                    texts[batch_slice], vocabulary, ranks
                )
            yield pa.array(counts)

    return count_tokens(clean_text(text))


def _count_tokens(
    texts: pa.Array, vocabulary: Vocabulary, ranks: pd.Index
) -> np.ndarray:
    added_token_pattern = b"|".join(
        map(re.escape, sorted(vocabulary.added_tokens, key=len, reverse=True))
    )
    segments_by_text = [
        re.split(added_token_pattern, text) if added_token_pattern else [text]
        for text in iter_texts(texts)
    ]
    segment_counts = np.array([len(segments) for segments in segments_by_text])
    data = b"".join(segment for segments in segments_by_text for segment in segments)
    segment_offsets = np.cumsum(
        [0, *(len(segment) for segments in segments_by_text for segment in segments)]
    )

    is_boundary = _pre_token_boundaries(data, segment_offsets, vocabulary.classes)
    byte_pairs = np.ndarray(max(len(data) - 1, 0), ">u2", data, strides=1)
    is_boundary[1:-1] |= ~vocabulary.can_join[byte_pairs]
    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    pre_tokens = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    lengths = pc.binary_length(pre_tokens.dictionary).to_numpy()
    pre_token_bytes = np.frombuffer(
        pre_tokens.dictionary.buffers()[2] or b"", np.uint8, lengths.sum()
    )
    token_counts = _count_symbols_after_merges(
        vocabulary.byte_symbols[pre_token_bytes], lengths, ranks, vocabulary.products
    )

    cumulative_counts = np.cumulative_sum(
        token_counts[pre_tokens.indices.to_numpy()], include_initial=True
    )
    text_offsets = segment_offsets[
        np.cumulative_sum(segment_counts, include_initial=True)
    ]
    return (
        np.diff(cumulative_counts[offsets.searchsorted(text_offsets)])
        + segment_counts
        - 1
    )


def _pre_token_boundaries(
    data: bytes, segment_offsets: np.ndarray, class_lookup: np.ndarray
) -> np.ndarray:
    """Return a mask of the byte offsets where a pre-token starts or ends. Pre-tokens never cross segment boundaries.

    A pre-token is a contraction or a run of one character class. When whitespace is followed by non-whitespace, its
    last character is split off and, if it is a space (U+0020), becomes part of the next pre-token.
    """
    code_points = np.frombuffer((data.decode() + "\0\0").encode("utf-32-le"), "<u4")
    continuation_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 == 0x80)
    num_chars = len(code_points) - 2
    char_classes = class_lookup.take(code_points)
    is_segment_boundary = np.zeros(len(code_points), bool)
    is_segment_boundary[
        segment_offsets - continuation_offsets.searchsorted(segment_offsets)
    ] = True

    is_start = is_segment_boundary.copy()
    is_start[1:] |= char_classes[1:] != char_classes[:-1]
    last_spaces = np.flatnonzero(
        (char_classes[:-1] == SPACE)
        & (char_classes[1:] != SPACE)
        & ~is_segment_boundary[1:]
    )
    is_start[last_spaces] = True
    is_start[last_spaces + 1] = code_points[last_spaces] != ord(" ")
    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start)
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_segment_boundary[matches + offset]
            ]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True

    return np.insert(
        is_start[: num_chars + 1],
        continuation_offsets - np.arange(len(continuation_offsets)),
        False,
    )


def _count_symbols_after_merges(
    symbols: np.ndarray,
    lengths: np.ndarray,
    ranks: pd.Index,
    merged_symbols: np.ndarray,
) -> np.ndarray:
    """Apply BPE merges until none remain, and return the final symbol count of each sequence."""
    no_merge_rank = len(ranks)

    def get_pair_ranks(positions: np.ndarray) -> np.ndarray:
        matched_ranks = ranks.get_indexer(
            symbols[positions].astype(np.int64) << 32
            | symbols.take(positions + 1, mode="clip")
        )
        return np.where(matched_ranks < 0, no_merge_rank, matched_ranks).astype(
            np.int32
        )

    symbol_counts = lengths.copy()
    active_sequences = np.arange(len(lengths))
    pair_ranks = get_pair_ranks(np.arange(len(symbols)))
    while len(active_sequences):
        ends = np.cumsum(lengths)
        pair_ranks[ends - 1] = no_merge_rank
        min_ranks = np.minimum.reduceat(pair_ranks, ends - lengths)
        can_merge = min_ranks < no_merge_rank
        target_ranks = np.repeat(np.where(can_merge, min_ranks, -1), lengths)
        merge_idx = _drop_overlapping_pairs(np.flatnonzero(pair_ranks == target_ranks))
        symbols[merge_idx] = merged_symbols[pair_ranks[merge_idx]]
        pair_ranks[merge_idx] = -1

        keep_mask = target_ranks >= 0
        keep_mask[merge_idx + 1] = False
        lengths = np.add.reduceat(keep_mask, ends - lengths)[can_merge]
        active_sequences = active_sequences[can_merge]
        symbol_counts[active_sequences] = lengths
        keep_idx = np.flatnonzero(keep_mask)
        symbols, pair_ranks = symbols[keep_idx], pair_ranks[keep_idx]
        stale_idx = np.flatnonzero(pair_ranks < 0)
        pair_ranks[stale_idx], pair_ranks[stale_idx - 1] = get_pair_ranks(
            stale_idx
        ), get_pair_ranks(stale_idx - 1)
    return symbol_counts


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in 'aaaa'), starting from the left."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) & 1 == 0]
