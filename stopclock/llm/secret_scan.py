"""Detect and redact credentials, including those nested in URL, Unicode, base64 and compression encodings."""

import re
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.llm.decoding import decode_layers
from stopclock.llm.spans import Span, merge_spans
from stopclock.llm.texts import map_texts

# Secret kind -> (regex, capture group containing the secret, minimum length of that group).
DETECTORS = {
    "assign": (
        re.compile(
            rb"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        2,
        12,
    ),
    "access": (re.compile(rb"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(rb"[0-9a-f]{16,}"), 0, 16),
}
OPAQUE = "opaque"
KINDS = (*DETECTORS, OPAQUE)

REDACTION_MARKER = "[REDACTED]"
EXTRA_DECODE_BYTES = 16 * 2**20

SECRETS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, encodings: array<string>>>"
)

_MAX_EXPANSION_RATIO = 16


def with_secrets(docs: DataFrame, extra_bytes: int = EXTRA_DECODE_BYTES) -> DataFrame:
    """Add `secrets`: the `kind`, `start` and `end` (code point offsets) of each match, sorted by start, kind and end.

    Scans the text and every layer that can be decoded from it. `encodings` lists the layers enclosing a match,
    outermost first, and is empty for plaintext matches. A decoded match spans the characters that encode it, or the
    whole stream if it is compressed. Matches of one kind in one layer are leftmost and non-overlapping; spans found in
    multiple layers are deduplicated. Null and empty texts have no matches.

    Decoded output is limited to 16 times the text size plus `extra_bytes`. Content over that limit, such as a
    decompression bomb, cannot be verified as clean and is reported with the kind 'opaque'.
    """

    def find_secrets(text: bytes) -> list[tuple]:
        findings = _scan(text, extra_bytes)
        code_points = _code_point_offsets(
            text, (offset for start, _, end in findings for offset in (start, end))
        )
        return [
            (KINDS[kind_index], code_points[start], code_points[end], encodings)
            for (start, kind_index, end), encodings in sorted(findings.items())
        ]

    return docs.withColumn("secrets", map_texts(find_secrets, SECRETS_SCHEMA))


def redact_secrets(
    docs: DataFrame,
    marker: str = REDACTION_MARKER,
    extra_bytes: int = EXTRA_DECODE_BYTES,
) -> DataFrame:
    """Replace `with_secrets` matches with `marker`, merging contiguous spans. Clean and null texts are unchanged."""

    def redact(text: bytes) -> bytes | None:
        spans = merge_spans((start, end) for start, _, end in _scan(text, extra_bytes))
        if not spans:
            return None
        boundaries = [0, *(offset for span in spans for offset in span), len(text)]
        return marker.encode().join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )

    return docs.withColumn("text", F.coalesce(map_texts(redact, "string"), "text"))


def _scan(text: bytes, extra_bytes: int) -> dict[tuple[int, int, int], list[str]]:
    """Scan for secrets and map each finding's (start byte, kind index, end byte) to its enclosing encodings."""
    findings = {}
    for layer, is_decoded in decode_layers(
        text, _MAX_EXPANSION_RATIO * len(text) + extra_bytes
    ):
        for kind, span in (
            _find_matches(layer.data)
            if is_decoded
            else [(OPAQUE, (0, len(layer.data)))]
        ):
            start, end = _align_to_char_boundaries(text, *layer.locate(*span))
            findings.setdefault((start, KINDS.index(kind), end), layer.encodings())
    return findings


def _find_matches(data: bytes) -> Iterator[tuple[str, Span]]:
    for kind, (pattern, group, min_length) in DETECTORS.items():
        yield from (
            (kind, match.span())
            for match in pattern.finditer(data)
            if len(match[group]) >= min_length
        )


def _align_to_char_boundaries(text: bytes, start: int, end: int) -> Span:
    """Widen a span that splits a UTF-8 character, as can happen when a corrupt stream runs into the following text."""
    while text[start] & 0xC0 == 0x80:
        start -= 1
    while end < len(text) and text[end] & 0xC0 == 0x80:
        end += 1
    return start, end


def _code_point_offsets(text: bytes, byte_offsets: Iterable[int]) -> dict[int, int]:
    """Map each byte offset to its code point offset."""
    counts, previous = {0: 0}, 0
    for offset in sorted(byte_offsets):
        counts[offset] = counts[previous] + len(text[previous:offset].decode())
        previous = offset
    return counts
