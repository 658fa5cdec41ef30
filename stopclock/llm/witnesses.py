"""Find candidate duplicate spans and their witnesses (occurrences in earlier documents) by hashing word windows.

This is the only step of substring deduplication that shuffles a record per word. Windows are therefore shuffled in
packed blocks rather than as rows, which takes about 11 bytes per window as long as blocks contain dozens of them.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.functions.sql import named_columns
from stopclock.llm.frames import split_by_size
from stopclock.llm.texts import mix64, window_hashes, batch_word_hashes
from stopclock.session import shuffle_partitions

# Links are aggregated per chunk of this many windows, so a long document isn't sent in full to each of its witnesses.
CHUNK_WORDS = 1024

_WINDOW_DTYPE = np.dtype([("hash", "<u8"), ("doc_id", "<i8"), ("position", "<i4")])
_REPEATS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "at": pa.int32(),
        "witness_id": pa.int64(),
        "witness_at": pa.int32(),
    }
)

_TEXT_BYTES_PER_BUCKET = 8 * 2**20
_TEXT_BYTES_PER_BATCH = 4 * 2**20
_HOT_KEY_THRESHOLD = 8


def find_witness_links(texts: DataFrame, window_size: int) -> DataFrame:
    """Link each window of `window_size` words to one with the same hash in a document with a smaller id, if any.

    `texts` must have non-null `doc_id` and `text`. Each result row pairs the word range [`start`, `end`) of `doc_id`,
    which contains such windows, with the range [`witness_start`, `witness_end`) of `witness_id`, which contains their
    matches.
    """
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_buckets = max(
        4 * shuffle_partitions(texts.sparkSession), text_bytes // _TEXT_BYTES_PER_BUCKET
    )

    def partition_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        window_batches = (
            _build_windows(batch[batch_slice], window_size)
            for batch in batches
            for batch_slice in split_by_size(
                pc.binary_length(batch["text"]).to_numpy(), _TEXT_BYTES_PER_BATCH
            )
        )
        return (
            _pack_windows(windows, num_buckets)
            for windows in _mitigate_skew(window_batches)
        )

    def match_windows(bucket: pa.Table) -> pa.Table:
        windows = (
            np.concatenate(
                [_unpack_windows(block) for block in bucket["block"].to_pylist()]
            )
            .view(_WINDOW_DTYPE)
            .ravel()
        )
        sides = [
            windows.take(indices)
            for indices in _find_cross_document_repeats(
                windows, _find_duplicate_windows(windows)
            )
        ]
        return pa.table(
            [side[name].copy() for side in sides for name in ("doc_id", "position")],
            _REPEATS_SCHEMA,
        )

    # Salting depends on which documents share a batch, so sort them to keep task retries deterministic.
    return (
        texts.sortWithinPartitions("doc_id", "text")
        .mapInArrow(partition_windows, "bucket int, block binary")
        .groupBy("bucket")
        .applyInArrow(
            match_windows, "doc_id bigint, at int, witness_id bigint, witness_at int"
        )
        .groupBy(
            "doc_id",
            "witness_id",
            *named_columns(
                own=f"at DIV {CHUNK_WORDS}", other=f"witness_at DIV {CHUNK_WORDS}"
            ),
        )
        .agg(
            *named_columns(start="min(at)", end=f"max(at) + {window_size}"),
            *named_columns(
                witness_start="min(witness_at)",
                witness_end=f"max(witness_at) + {window_size}",
            ),
        )
        .drop("own", "other")
    )


def _build_windows(docs: pa.RecordBatch, window_size: int) -> np.ndarray:
    hashes, word_counts = batch_word_hashes(docs["text"])
    window_counts = np.maximum(word_counts - window_size + 1, 0)
    windows = np.empty(window_counts.sum(), _WINDOW_DTYPE)
    positions = np.arange(len(windows)) - np.repeat(
        np.cumsum(window_counts) - window_counts, window_counts
    )
    windows["hash"] = mix64(
        window_hashes(hashes, window_size)[
            np.repeat(np.cumsum(word_counts) - word_counts, window_counts) + positions
        ]
    )
    windows["doc_id"], windows["position"] = (
        np.repeat(docs["doc_id"].to_numpy(), window_counts),
        positions,
    )
    return windows


def _find_duplicate_windows(windows: np.ndarray) -> np.ndarray:
    """The indexes of the windows whose hash occurs more than once, by hash, doc_id and position."""
    order = np.argsort(windows["hash"])
    hashes = windows["hash"][order]
    is_duplicate = np.zeros(len(order), bool)
    adjacent_matches = np.flatnonzero(hashes[1:] == hashes[:-1])
    is_duplicate[adjacent_matches] = is_duplicate[adjacent_matches + 1] = True
    duplicate_idx = order[is_duplicate]
    return duplicate_idx[
        np.lexsort(
            (
                windows["position"][duplicate_idx],
                windows["doc_id"][duplicate_idx],
                hashes[is_duplicate],
            )
        )
    ]


def _find_cross_document_repeats(
    windows: np.ndarray, duplicate_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of duplicates whose hash also occurs under a smaller doc_id, and of their first occurrences."""
    hashes = windows["hash"][duplicate_idx]
    first_idx = duplicate_idx[hashes.searchsorted(hashes)]
    is_later_doc = windows["doc_id"][duplicate_idx] > windows["doc_id"][first_idx]
    return duplicate_idx[is_later_doc], first_idx[is_later_doc]


def _mitigate_skew(window_batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Drop redundant windows and salt hot keys, so a window that is frequent within a task does not skew one bucket.

    A link spans from the first to the last occurrence in a chunk, so those in between need not be shuffled. Any
    earlier occurrence is a valid witness, so only the first document with a hot key keeps the original hash. The
    others are matched to a replica of its window, under a hash salted with its doc_id.

    That first window is carried over for as long as each batch repeats it. A window that occurs everywhere therefore
    reaches its unsalted bucket from one document per task, and the carryover never exceeds the size of a batch.
    """
    carryover = np.empty(0, _WINDOW_DTYPE)
    for batch in window_batches:
        windows = np.concatenate([carryover, batch])
        duplicate_idx = _find_duplicate_windows(windows)
        is_interior = _is_interior_duplicate(windows.take(duplicate_idx))
        repeat_idx, first_idx = _find_cross_document_repeats(
            windows, duplicate_idx[~is_interior]
        )
        is_hot_key = (first_idx < len(carryover)) | (
            np.bincount(first_idx)[first_idx] >= _HOT_KEY_THRESHOLD
        )
        hot_witness_idx, inverse_idx = np.unique(
            first_idx[is_hot_key], return_inverse=True
        )
        replicas = windows.take(hot_witness_idx)
        replicas["hash"] ^= mix64(replicas["doc_id"].astype(np.uint64))
        windows["hash"][repeat_idx[is_hot_key]] = replicas["hash"][inverse_idx]
        output_idx = np.delete(
            np.arange(len(windows)), np.r_[: len(carryover), duplicate_idx[is_interior]]
        )
        yield np.concatenate(
            [windows.take(output_idx), replicas[hot_witness_idx >= len(carryover)]]
        )
        carryover = windows.take(hot_witness_idx)


def _is_interior_duplicate(sorted_windows: np.ndarray) -> np.ndarray:
    """Return a mask of the windows that also occur both earlier and later in the same chunk of their document."""
    keys = (
        sorted_windows["hash"],
        sorted_windows["doc_id"],
        sorted_windows["position"] // CHUNK_WORDS,
    )
    is_interior = np.zeros(len(sorted_windows), bool)
    is_interior[1:-1] = np.logical_and.reduce([key[:-2] == key[2:] for key in keys])
    return is_interior


def _pack_windows(windows: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    """Pack windows into one byte-transposed block per bucket: all first bytes, then all second bytes, and so on.

    In this layout the high bytes of ids and positions form long runs, which compress well in the shuffle.
    """
    bucket_ids = (windows["hash"] % num_buckets).astype(np.min_scalar_type(num_buckets))
    nonempty_buckets, counts = np.unique(bucket_ids, return_counts=True)
    rows = (
        windows.take(np.argsort(bucket_ids, kind="stable"))
        .view(np.uint8)
        .reshape(-1, _WINDOW_DTYPE.itemsize)
    )
    ends = np.cumsum(counts).tolist()
    blocks = [rows[start:end].tobytes("F") for start, end in zip([0, *ends], ends)]
    return pa.record_batch(
        {
            "bucket": nonempty_buckets.astype(np.int32),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def _unpack_windows(block: bytes) -> np.ndarray:
    """Unpack a block into a byte matrix with one row per window."""
    return np.frombuffer(block, np.uint8).reshape(_WINDOW_DTYPE.itemsize, -1).T.copy()
