"""Decode nested encodings in a text while tracking the source offsets of each decoded byte."""

import bz2
import hashlib
import lzma
import re
import zlib
from base64 import urlsafe_b64decode
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from html.entities import html5
from typing import NamedTuple

from stopclock.llm.spans import Span, merge_spans

_PERCENT_ESCAPE = re.compile(rb"%([0-9A-Fa-f]{2})")

# Form encoding writes a space as '+', which is also valid base64. Also try it as a space if next to escaped '=' or ':'.
_FORM_ESCAPE = re.compile(rb"%([0-9A-Fa-f]{2})|\+")
_FORM_ENCODING_HINT = re.compile(rb"\+%3[ADad]|%3[ADad]\+")

_ASCII_ENTITIES = "|".join(
    name
    for name, character in html5.items()
    if name.endswith(";") and character.isascii()
)
_UNICODE_ESCAPE = re.compile(
    rb"""\\u(?P<short>[0-9A-Fa-f]{4}) | \\U(?P<long>[0-9A-Fa-f]{8}) | \\x(?P<byte>[0-9A-Fa-f]{2})
    | \\(?P<quoted>["'/\\]) | &\#[xX](?P<entity>[0-9A-Fa-f]{1,6}); | &\#(?P<decimal>[0-9]{1,7});
    | \\u\{(?P<braced>[0-9A-Fa-f]{1,6})\} | %%u(?P<percent>[0-9A-Fa-f]{4}) | \\(?P<line_break>[rn]) | &(?P<named>%s)
    | \xef(?P<fullwidth>\xbc[\x81-\xbf] | \xbd[\x80-\x9e])
    | \xe2\x80[\x8b-\x8d] | \xe2\x81\xa0 | \xef\xbb\xbf | \xc2\xad  # characters of no width
    """
    % _ASCII_ENTITIES.encode(),
    re.VERBOSE,
)
_FULLWIDTH_SHIFT = 0xFEE0

# ASCII text encoded as UTF-16 in either byte order, matched from its first character to its last.
_UTF16 = re.compile(rb"[\t\n\r -~](?:\x00[\t\n\r -~]){15,}")

# The rest of a word plus up to two more on the same line, in either direction. Secrets span at most `name = value`.
_CONTEXT = re.compile(rb"([^ \n]*+)(?: ++[^ \n]*+){0,2}")

# Standard or URL-safe base64. A line of 60 or more characters may wrap onto the next, as in MIME and PEM.
_BASE64_CHAR = rb"[A-Za-z0-9+/_-]"
_BASE64 = re.compile(
    rb"%s{16,}(?:(?<=%s{60})\r?\n%s+)*={0,2}"
    % (_BASE64_CHAR, _BASE64_CHAR, _BASE64_CHAR)
)
_BASE64_IGNORED_CHARS = re.compile(rb"[\r\n=]+")
_PRINTABLE_RUN = re.compile(r"[^\x00-\x08\x0e-\x1f\ufffd]{16}")

# Magic bytes for each compression format.
_COMPRESSION_MAGIC = re.compile(
    rb"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\x78[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9])|(?P<xz>\xfd7zXZ)"
)


class Layer(NamedTuple):
    """Decoded bytes and their offset mapping to the enclosing layer."""

    data: bytes
    encoding: str = ""
    outer: "Layer | None" = None
    to_outer: Callable[[int, int], Span] | None = None

    def locate(self, start: int, end: int) -> Span:
        """Return the byte span of the original text that `data[start:end]` was decoded from."""
        layer = self
        while layer.outer:
            start, end = layer.to_outer(start, end)
            layer = layer.outer
        return start, end

    def encodings(self) -> list[str]:
        """Return the encodings decoded to reach this layer, outermost first."""
        layer, names = self, []
        while layer.outer:
            names.append(layer.encoding)
            layer = layer.outer
        return names[::-1]


def decode_layers(text: bytes, byte_budget: int) -> Iterator[tuple[Layer, bool]]:
    """Yield the text and its decoded layers breadth-first, each with a flag for whether it is decoded further.

    Stops when no decoder finds a new layer. Layers are deduplicated by content and source span, which breaks cycles
    and merges equivalent decoding orders. Layers beyond `byte_budget` total decoded bytes are not decoded further.
    """
    worklist, seen = deque([Layer(text)]), set()
    while worklist:
        layer = worklist.popleft()
        yield layer, True
        for inner in _decode_inner_layers(layer, max(byte_budget, 0) + 1):
            dedup_key = hashlib.blake2b(inner.data).digest(), inner.locate(
                0, len(inner.data)
            )
            if dedup_key in seen:
                continue
            seen.add(dedup_key)
            if len(inner.data) <= byte_budget:
                worklist.append(inner)
            else:
                yield inner, False
            byte_budget -= len(inner.data)


def _decode_inner_layers(layer: Layer, max_bytes: int) -> Iterator[Layer]:
    decoders = (
        _decode_escapes(layer),
        _decode_utf16(layer),
        _decode_base64(layer),
        _decode_compressed(layer, max_bytes),
    )
    return (inner for decoder in decoders for inner in decoder if inner.data)


def _decode_escapes(layer: Layer) -> Iterator[Layer]:
    """Decode each escaped span once per escape scheme it contains. Plain text between spans is not copied."""
    schemes = (
        ("url", _PERCENT_ESCAPE, _PERCENT_ESCAPE, _unescape_byte),
        ("form", _FORM_ENCODING_HINT, _FORM_ESCAPE, _unescape_byte),
        ("unicode", _UNICODE_ESCAPE, _UNICODE_ESCAPE, _unescape_character),
    )
    spans = merge_spans(
        span
        for pattern in (_PERCENT_ESCAPE, _UNICODE_ESCAPE)
        for span in _find_escape_spans(pattern, layer.data)
    )
    for encoding, hint_pattern, pattern, unescape in schemes:
        for start, end in spans:
            if hint_pattern.search(layer.data, start, end):
                decoded, to_outer = _replace_with_offset_map(
                    layer.data, start, end, pattern, unescape
                )
                yield Layer(decoded, encoding, layer, to_outer)


def _find_escape_spans(pattern: re.Pattern, data: bytes) -> Iterator[Span]:
    """Yield the span of each word containing an escape sequence, including its surrounding context."""
    reversed_data, word_end = b"", 0
    while escape := pattern.search(data, word_end):
        reversed_data = reversed_data or data[::-1]
        before = _CONTEXT.match(reversed_data, len(data) - escape.start())
        after = _CONTEXT.match(data, escape.end())
        yield len(data) - before.end(), after.end()
        word_end = after.end(1)


def _unescape_byte(escape: re.Match) -> bytes:
    return bytes([int(escape[1], 16)]) if escape[1] else b" "


def _unescape_character(escape: re.Match) -> bytes:
    match escape.lastgroup:
        case None:
            return b""
        case "quoted":
            return escape["quoted"]
        case "line_break":
            return b"\n" if escape["line_break"] == b"n" else b"\r"
        case "named":
            return html5[escape["named"].decode()].encode()
        case "byte":
            return bytes([int(escape["byte"], 16)])
        case "fullwidth":
            return bytes([ord(escape[0].decode()) - _FULLWIDTH_SHIFT])
    code_point = int(
        escape[escape.lastgroup], 10 if escape.lastgroup == "decimal" else 16
    )
    return chr(min(code_point, 0x10FFFF)).encode(errors="replace")


def _replace_with_offset_map(
    data: bytes,
    start: int,
    end: int,
    pattern: re.Pattern,
    replace: Callable[[re.Match], bytes],
) -> tuple[bytes, Callable[[int, int], Span]]:
    """Return `data[start:end]` with matches replaced, and a function mapping result spans back to spans of `data`."""
    result, cursor = bytearray(), start
    replacement_starts = [0]
    replacements = [(0, start, start)]
    for escape in pattern.finditer(data, start, end):
        result += data[cursor : escape.start()]
        replacement_starts.append(len(result))
        result += replace(escape)
        replacements.append((len(result), *escape.span()))
        cursor = escape.end()
    result += data[cursor:end]

    def get_source_span(offset: int) -> Span:
        replacement_end, escape_start, escape_end = replacements[
            bisect_right(replacement_starts, offset) - 1
        ]
        delta = offset - replacement_end
        return (
            (escape_start, escape_end)
            if delta < 0
            else (escape_end + delta, escape_end + delta + 1)
        )

    return bytes(result), lambda span_start, span_end: (
        get_source_span(span_start)[0],
        get_source_span(span_end - 1)[1],
    )


def _decode_utf16(layer: Layer) -> Iterator[Layer]:
    if b"\0" not in layer.data:
        return
    for match in _UTF16.finditer(layer.data):
        yield Layer(
            match[0][::2],
            "utf16",
            layer,
            lambda start, end, offset=match.start(): (
                offset + 2 * start,
                offset + 2 * end - 1,
            ),
        )


def _decode_base64(layer: Layer) -> Iterator[Layer]:
    for blob in _BASE64.finditer(layer.data):
        encoded, locate = _replace_with_offset_map(
            layer.data, *blob.span(), _BASE64_IGNORED_CHARS, lambda _: b""
        )
        # A prefix such as a path can also look like base64, so try all four alignments.
        for offset in range(4):
            data = urlsafe_b64decode(
                encoded[offset:] + b"AAA"[: (offset - len(encoded)) % 4]
            )
            data = data[: (len(encoded) - offset) * 3 // 4]

            def to_outer(
                start: int, end: int, offset: int = offset, locate: Callable = locate
            ) -> Span:
                return locate(offset + start * 4 // 3, offset + (end * 4 + 2) // 3)

            if (
                _COMPRESSION_MAGIC.search(data)
                or _UTF16.search(data)
                or _PRINTABLE_RUN.search(data.decode(errors="replace"))
            ):
                yield Layer(data, "base64", layer, to_outer)


def _decode_compressed(layer: Layer, max_bytes: int) -> Iterator[Layer]:
    """Decompress each stream up to any corruption. An output byte may depend on the whole stream, so it maps to it."""
    # Compressed data is not valid UTF-8, so the outermost layer cannot contain a stream.
    position = 0
    while layer.outer and (magic := _COMPRESSION_MAGIC.search(layer.data, position)):
        data, length = _decompress_stream(
            magic.lastgroup, memoryview(layer.data)[magic.start() :], max(max_bytes, 1)
        )
        stream_span = magic.start(), magic.start() + length
        yield Layer(
            data,
            magic.lastgroup,
            layer,
            lambda _start, _end, stream_span=stream_span: stream_span,
        )
        position = stream_span[1] if data else magic.end()
        max_bytes = max_bytes - len(data)


def _decompress_stream(
    encoding: str, stream: memoryview, max_bytes: int
) -> tuple[bytes, int]:
    """Return up to `max_bytes` of output and the compressed length, which may cover all remaining input if truncated."""
    factories = {"bzip2": bz2.BZ2Decompressor, "xz": lzma.LZMADecompressor}
    decompressor = (
        factories[encoding]()
        if encoding in factories
        else zlib.decompressobj(zlib.MAX_WBITS | 32)
    )
    content, bytes_read = bytearray(), 0
    while (
        bytes_read < len(stream) and len(content) < max_bytes and not decompressor.eof
    ):
        # Use small chunks to recover the output that precedes corrupt data or a bad checksum.
        chunk = stream[bytes_read : bytes_read + 1 + bytes_read // 256]
        bytes_read += len(chunk)
        try:
            content += decompressor.decompress(chunk, max_bytes - len(content))
        except (zlib.error, lzma.LZMAError, OSError):
            break
    return bytes(content), (
        bytes_read - len(decompressor.unused_data)
        if len(content) < max_bytes
        else len(stream)
    )
