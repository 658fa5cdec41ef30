"""Load a byte-level BPE tokenizer file into the lookup arrays used for token counting."""

import json
import sys
from pathlib import Path
from typing import NamedTuple

import numpy as np
from tokenizers import Regex, normalizers

from stopclock.errors import ValidationError

OTHER, LETTER, NUMBER, SPACE = range(4)


class Vocabulary(NamedTuple):
    """BPE lookup tables. Symbol pairs are packed as `left << 32 | right`. A merge's rank is its index in the file."""

    byte_symbols: np.ndarray
    pairs: np.ndarray
    """The input symbol pair of each merge, indexed by rank."""
    products: np.ndarray
    """The output symbol of each merge, indexed by rank."""
    can_join: np.ndarray
    """Indexed by `left << 8 | right`: whether a symbol ending in byte `left` merges with any starting with `right`."""
    classes: np.ndarray
    """The character class of each code point."""
    added_tokens: list[bytes]


def read_vocabulary(path: str | Path) -> Vocabulary:
    """Read a `tokenizers` JSON file, rejecting settings that would make token counts differ from that library's."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_bpe(config):
        raise ValidationError(
            f"{path} isn't a plain byte-level BPE tokenizer without normaliser, affixes or dropout."
        )
    symbol_ids = config["model"]["vocab"]
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    ]
    return Vocabulary(
        byte_symbols=np.array(
            [symbol_ids[char] for char in _bytes_to_unicode()], np.int32
        ),
        pairs=np.array(
            [symbol_ids[left] << 32 | symbol_ids[right] for left, right in merges],
            np.int64,
        ),
        products=np.array(
            [symbol_ids[left + right] for left, right in merges], np.int32
        ),
        can_join=_mergeable_byte_pairs(merges),
        classes=_character_classes(),
        added_tokens=[token["content"].encode() for token in config["added_tokens"]],
    )


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: visible Latin-1 to itself, and the rest to U+0100 onwards."""
    placeholders = map(chr, range(0x100, 0x200))
    return [
        char if char.isprintable() and char != " " else next(placeholders)
        for char in map(chr, range(0x100))
    ]


def _mergeable_byte_pairs(merges: list[list[str]]) -> np.ndarray:
    char_to_byte = {char: byte for byte, char in enumerate(_bytes_to_unicode())}
    is_mergeable = np.zeros(2**16, bool)
    is_mergeable[
        [char_to_byte[left[-1]] << 8 | char_to_byte[right[0]] for left, right in merges]
    ] = True
    return is_mergeable


def _character_classes() -> np.ndarray:
    """Classify every code point using `tokenizers`, because Python's tables follow a different Unicode version."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    all_chars = code_points.tobytes().decode("utf-32-le")
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for class_id, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        matched_chars = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            all_chars
        )
        classes[np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")] = class_id
    return classes
