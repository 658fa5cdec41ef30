"""Word splitting and hashing. Words are delimited by ASCII whitespace, as in `bytes.split`."""

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def clean_text(column: Column | str = "text") -> Column:
    """Convert a column to valid UTF-8 text, replacing nulls with empty strings."""
    text = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit(""))


def iter_texts(texts: pa.Array) -> Iterator[bytes]:
    """Iterate over an Arrow batch of cleaned texts, yielding each as UTF-8 bytes."""
    return (text.as_buffer().to_pybytes() for text in texts)


def map_texts(
    func: Callable[..., Any], ddl: str, text: Column | str = "text", *extra_cols: Column
) -> Column:
    """Apply `func` to each row's text bytes and `extra_cols` in an Arrow UDF, returning a column of type `ddl`."""
    result_type = DataType.fromDDL(ddl)
    arrow_type = to_arrow_type(result_type)

    @F.arrow_udf(result_type)
    def map_batch(texts: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(
                map(
                    func,
                    iter_texts(texts),
                    *(column.to_pylist() for column in extra_arrays)
                )
            ),
            arrow_type,
        )

    return map_batch(clean_text(text), *extra_cols)


def word_starts(text: bytes) -> np.ndarray:
    """Return the starting byte offset of each word."""
    is_space = _is_space(b" " + text)
    return np.flatnonzero(is_space[:-1] > is_space[1:])


def word_count(text: Column | str = "text") -> Column:
    """Count the words in each text."""
    return map_texts(lambda data: len(word_starts(data)), "bigint", text)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 mixing function."""
    values = values + _GOLDEN
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def batch_word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word in the batch, and the word count of each text.

    Vectorized to avoid creating a Python object per word. The hash function differs from that of `word_hashes`.
    """
    encoded_texts = list(iter_texts(texts))
    data = b" ".join([b"", *encoded_texts, b" " * 8])
    starts, ends = (np.flatnonzero(np.diff(_is_space(data))) + 1).reshape(-1, 2).T
    # A word's hash is the sum of the hashes of its 8-byte blocks, each salted with the number of bytes remaining.
    block_counts = (ends - starts + 7) // 8
    first_block_idx = np.cumsum(block_counts) - block_counts
    block_offsets = np.repeat(
        starts - 8 * first_block_idx, block_counts
    ) + 8 * np.arange(block_counts.sum())
    remaining_bytes = (np.repeat(ends, block_counts) - block_offsets).astype(np.uint64)
    values = np.ndarray(len(data) - 7, "<u8", data, strides=1)[
        block_offsets
    ] << 64 - 8 * np.minimum(remaining_bytes, 8)
    text_ends = np.cumsum([len(text) + 1 for text in encoded_texts])
    hashes = np.add.reduceat(mix64(mix64(values) + remaining_bytes), first_block_idx)
    return hashes, np.diff(starts.searchsorted(text_ends), prepend=0)


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Combine word hashes into a 64-bit hash per sliding window. Empty if there are fewer than `window_size` words."""
    if len(hashes) < window_size:
        return hashes[:0]
    return np.correlate(hashes, np.cumprod(np.full(window_size, _GOLDEN)))


def _is_space(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, np.uint8)
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
