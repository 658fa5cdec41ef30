"""Language-independent, document-level statistics for scoring text quality."""

import string
from collections import Counter
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column

from stopclock.llm.texts import map_texts

# Punctuation used in ordinary prose. All other ASCII punctuation counts as symbols.
PROSE_PUNCTUATION = ".,;:'\"()-"

# Long texts naturally repeat words, so lexical diversity is measured within chunks of this many words.
CHUNK_WORDS = 256

_SYMBOLS = "".join(sorted(set(string.punctuation) - set(PROSE_PUNCTUATION)))
_CHAR_GROUPS = (
    string.ascii_letters,
    string.ascii_uppercase,
    string.digits,
    _SYMBOLS,
    ".?!",
)
_CHAR_GROUP_MASKS = np.array(
    [[chr(byte) in group for byte in range(256)] for group in _CHAR_GROUPS], np.int64
)


class TextStatistics(NamedTuple):
    """Text quality features, all zero for a text with no words.

    Character shares are measured in bytes, and non-ASCII bytes count as letters.
    """

    words: float = 0.0
    bytes_per_word: float = 0.0
    words_per_line: float = 0.0
    letter_share: float = 0.0
    capital_share: float = 0.0
    digit_share: float = 0.0
    symbol_share: float = 0.0
    sentence_ends_per_word: float = 0.0
    short_word_share: float = 0.0
    distinct_word_share: float = 0.0
    top_word_share: float = 0.0
    repeated_pair_share: float = 0.0
    repeated_line_share: float = 0.0


def text_statistics(text: Column | str = "text") -> Column:
    """Return a struct column with the fields of `TextStatistics`."""
    return map_texts(
        _compute_statistics,
        ", ".join(f"{name} double" for name in TextStatistics._fields),
        text,
    )


def _compute_statistics(text: bytes) -> TextStatistics:
    words = text.split()
    if not words:
        return TextStatistics()
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    letters, capitals, digits, symbols, sentence_ends = (
        _CHAR_GROUP_MASKS @ byte_counts
    ).tolist()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    word_counts = Counter(words)
    distinct_count = sum(
        len(set(words[start : start + CHUNK_WORDS]))
        for start in range(0, len(words), CHUNK_WORDS)
    )
    return TextStatistics(
        words=float(len(words)),
        bytes_per_word=len(text) / len(words),
        words_per_line=len(words) / len(lines),
        letter_share=(letters + int(byte_counts[128:].sum())) / len(text),
        capital_share=capitals / len(text),
        digit_share=digits / len(text),
        symbol_share=symbols / len(text),
        sentence_ends_per_word=sentence_ends / len(words),
        short_word_share=sum(
            count
            for word, count in word_counts.items()
            if len(word) <= 3 and word.isalpha()
        )
        / len(words),
        distinct_word_share=distinct_count / len(words),
        top_word_share=max(word_counts.values()) / len(words),
        repeated_pair_share=1 - (len(set(zip(words, words[1:]))) + 1) / len(words),
        repeated_line_share=1 - len(set(lines)) / len(lines),
    )
