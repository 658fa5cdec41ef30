"""Compact MinHash fingerprints for estimating the Jaccard similarity of two texts' shingle sets.

Each shingle is hashed once; the hash selects a bin, and each bin keeps its minimum (Li, Owen and Zhang, 2012). Empty
bins are filled by optimal densification (Shrivastava, 2017). Only a few low bits per bin are stored, and the estimate
is corrected for random collisions (Li and König, 2010).
"""

from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopclock.llm.texts import iter_texts, mix64, window_hashes, word_hashes

_EMPTY_BIN = np.iinfo(np.uint64).max
_TEXTS_PER_BATCH = 2048


@dataclass(frozen=True)
class OnePermutationMinHash:
    """One-permutation b-bit MinHash. The defaults give 128-byte fingerprints and a standard error of about 0.03."""

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins * self.bits % 64
            or min(self.bins, self.shingle_words) < 1
        ):
            raise ValueError(
                "bits must be 1, 2, 4, 8 or 16, the bins must fill 64-bit words, and shingles need words."
            )

    def with_fingerprints(self, docs: DataFrame) -> DataFrame:
        """Add a `fingerprint` column computed from `text`. Requires no shuffle."""
        return docs.withColumn("fingerprint", self.fingerprint())

    def fingerprint(self, text: Column | str = "text") -> Column:
        """Return the low bits of each bin, packed into an array of bigints.

        Shingles are built from the words' raw bytes, valid UTF-8 or not, with A-Z lowercased. A text with too few words
        is a single shingle. Null, empty and blank texts get an all-zero fingerprint, so they match only each other.
        """

        @F.arrow_udf("array<bigint>")
        def minhash(texts: pa.Array) -> pa.Array:
            packed = np.zeros((len(texts), self.bins * self.bits // 64), np.uint64)
            for start in range(0, len(texts), _TEXTS_PER_BATCH):
                chunk = slice(start, start + _TEXTS_PER_BATCH)
                packed[chunk] = self._packed(
                    _densify(self._bin_minima(texts[chunk].fill_null("")))
                )
            offsets = np.arange(0, packed.size + 1, packed.shape[1], np.int32)
            return pa.ListArray.from_arrays(offsets, packed.view(np.int64).ravel())

        # Avoid intermediate expressions so that text produced by another Python UDF stays in the same worker.
        return minhash((F.col(text) if isinstance(text, str) else text).cast("string"))

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) from two fingerprints. Return null if either is null."""
        low_bit_mask = int(np.uint64((2**64 - 1) // (2**self.bits - 1)).view(np.int64))

        def count_mismatches(a: Column, b: Column) -> Column:
            shifted = (
                F.shiftrightunsigned(a.bitwiseXOR(b), shift)
                for shift in range(self.bits)
            )
            return F.bit_count(
                reduce(lambda x, y: x.bitwiseOR(y), shifted).bitwiseAND(low_bit_mask)
            )

        num_mismatches = F.aggregate(
            F.zip_with(left, right, count_mismatches), F.lit(0), lambda acc, x: acc + x
        )
        estimate = 1 - num_mismatches / (self.bins * (1 - 2.0**-self.bits))
        return (estimate + F.abs(estimate)) / 2

    def _bin_minima(self, texts: pa.Array) -> np.ndarray:
        minima = np.full((len(texts), self.bins), _EMPTY_BIN, np.uint64)
        for row_minima, text in zip(minima, iter_texts(texts)):
            if words := text.lower().split():
                hashes = mix64(
                    window_hashes(
                        word_hashes(words), min(self.shingle_words, len(words))
                    )
                )
                np.minimum.at(row_minima, (hashes % self.bins).astype(np.intp), hashes)
        return minima

    def _packed(self, minima: np.ndarray) -> np.ndarray:
        # Salt the hash with the bin index so that bins densified from the same value collide independently.
        low_bits = (
            mix64(minima + np.arange(self.bins, dtype=np.uint64))
            % 2**self.bits
            * (minima != _EMPTY_BIN)
        )
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        return np.bitwise_or.reduce(
            low_bits.reshape(len(minima), -1, len(shifts)) << shifts, axis=2
        )


def as_hex(fingerprint: Column | str) -> Column:
    """Format a packed fingerprint as a lowercase hexadecimal string."""
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0")), ""
        )
    )


def _densify(minima: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first non-empty bin in its random probe sequence, which all texts share."""
    num_bins = minima.shape[1]
    is_filled = minima != _EMPTY_BIN
    rows, empty_bins = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
    for attempt in count():
        if not len(rows):
            return minima
        probes = (
            mix64(np.arange(num_bins, dtype=np.uint64) + attempt * num_bins) % num_bins
        ).astype(np.intp)[empty_bins]
        is_hit = is_filled[rows, probes]
        minima[rows[is_hit], empty_bins[is_hit]] = minima[rows[is_hit], probes[is_hit]]
        rows = rows[~is_hit]
        empty_bins = empty_bins[~is_hit]
