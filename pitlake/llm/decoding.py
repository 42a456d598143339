"""Decoders that remove one layer of encoding from a text and map decoded offsets back to the source.

Decoded bytes are represented as code points 0 to 255 (Latin-1), so text and binary layers are searched the same way.
"""

import base64
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import chain, groupby
from typing import NamedTuple

import zstandard

Span = tuple[int, int]


class DecodedSegment(NamedTuple):
    """A decoded part of a text. ``locate`` maps a span of ``text`` to the source span that encodes it.

    ``text`` is None if the output would have exceeded the size limit.
    """

    encoding: str
    text: str | None
    locate: Callable[[int, int], Span]


# The shortest secret is 12 bytes, or 16 base64 characters. Long runs may be wrapped over several lines.
_BASE64_CHAR = "[A-Za-z0-9+/_-]"
_BASE64 = re.compile(
    rf"(?<!{_BASE64_CHAR})(?={_BASE64_CHAR}{{16}})(?:{_BASE64_CHAR}{{60,}}+\r?\n)*{_BASE64_CHAR}+"
)
_PLAIN_WORD = re.compile("[A-Z]?[a-z]+")
_LINE_BREAK = re.compile(r"[ \t]*\r?\n[ \t]*")
# Lines of any width and indentation. They could be one wrapped value or separate values, so both are tried.
_BASE64_BLOCK = re.compile(
    rf"(?<!{_BASE64_CHAR}){_BASE64_CHAR}++(?:{_LINE_BREAK.pattern}{_BASE64_CHAR}++)+"
)
_MIN_BASE64_RUN = re.compile(f"(?:{_BASE64_CHAR}(?:{_LINE_BREAK.pattern})?){{16}}")

_URL_ESCAPE = re.compile("%[0-9A-Fa-f]{2}")
_FORM_ESCAPE = re.compile(r"%[0-9A-Fa-f]{2}|\+")

# ASCII homoglyphs and invisible characters. Stripping NUL also handles ASCII text encoded as UTF-16.
_CONFUSABLE_CHARS = "\N{FULLWIDTH EXCLAMATION MARK}-\N{FULLWIDTH TILDE}\N{IDEOGRAPHIC SPACE}\N{NO-BREAK SPACE}"
_INVISIBLE_CHARS = (
    "\x00\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}\N{WORD JOINER}"
    "\N{ZERO WIDTH NO-BREAK SPACE}"
)
# UTF-8 lead bytes of those characters, as they appear inside a decoded layer.
_UTF8_LEAD_BYTES = "\xe2\xe3\xef"
_UNICODE_ESCAPE = re.compile(
    "|".join(
        [
            r"\\x([0-9A-Fa-f]{2})|[\\%]u([0-9A-Fa-f]{4})|\\U([0-9A-Fa-f]{8})|\\u\{([0-9A-Fa-f]{1,6})\}",
            r"""\\["'/\\nr]""",
            "&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[a-z]{2,8});",
            f"[{_UTF8_LEAD_BYTES}][\x80-\xbf]{{2}}",
            f"[{_CONFUSABLE_CHARS}]|[{_INVISIBLE_CHARS}]+",
        ]
    )
)

# Magic bytes of each compression format.
_COMPRESSION_MAGIC = re.compile(
    r"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\x78[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9]1AY&SY)"
    r"|(?P<xz>\xfd7zXZ\x00)|(?P<zstd>\x28\xb5\x2f\xfd)"
)
_DECOMPRESS_CHUNK_BYTES = 64

# Matches somewhere in every text that has a layer to decode.
ENCODING_PREFILTER = "|".join(
    [
        _MIN_BASE64_RUN.pattern,
        _URL_ESCAPE.pattern,
        _UNICODE_ESCAPE.pattern,
        _COMPRESSION_MAGIC.pattern,
    ]
)


def unwrap(text: str, max_bytes: int) -> Iterator[DecodedSegment]:
    """Decode one layer of every part of ``text`` that looks encoded. Decompressed output is capped at ``max_bytes``."""
    for start, lines in _iter_matching_line_blocks(_URL_ESCAPE, text):
        yield _decode_matches("url", _URL_ESCAPE, _decode_url_escape, lines, start)
        if "+" in lines:
            yield _decode_matches("url", _FORM_ESCAPE, _decode_url_escape, lines, start)
    for start, lines in _iter_matching_line_blocks(_UNICODE_ESCAPE, text):
        if (
            decoded := _decode_matches(
                "unicode", _UNICODE_ESCAPE, _decode_unicode_escape, lines, start
            )
        ).text != lines:
            yield decoded
    blocks = (
        block
        for block in _BASE64_BLOCK.finditer(text)
        if _MIN_BASE64_RUN.match(block[0])
    )
    for match in {
        match.span(): match for match in chain(_BASE64.finditer(text), blocks)
    }.values():
        if not _PLAIN_WORD.fullmatch(match[0]):
            payload = _decode_matches(
                "base64", _LINE_BREAK, lambda _: "", match[0], match.start()
            )
            # A match may be prefixed with a path or a name, so try all four base64 alignments.
            yield from (_decode_base64(payload, offset) for offset in range(4))
    yield from _iter_decompressed_segments(text, max_bytes)


def _iter_matching_line_blocks(
    pattern: re.Pattern[str], text: str
) -> Iterator[tuple[int, str]]:
    """Yield the start offset and text of each block of consecutive lines that all contain a match."""
    start = 0
    if pattern.search(text):
        for has_match, lines in groupby(
            text.split("\n"), lambda line: bool(pattern.search(line))
        ):
            block = "\n".join(lines)
            if has_match:
                yield start, block
            start += len(block) + 1


def _decode_matches(
    encoding: str,
    pattern: re.Pattern[str],
    replace: Callable[[re.Match[str]], str],
    text: str,
    offset: int,
) -> DecodedSegment:
    """Replace the matches in ``text`` and track their spans. ``text`` starts at ``offset`` in the source text."""
    new_starts, new_ends, old_starts, old_ends = (array("q", [0]) for _ in range(4))

    def replace_and_track(match: re.Match[str]) -> str:
        replacement = replace(match)
        new_starts.append(new_ends[-1] + match.start() - old_ends[-1])
        new_ends.append(new_starts[-1] + len(replacement))
        old_starts.append(match.start())
        old_ends.append(match.end())
        return replacement

    def get_source_span(position: int) -> Span:
        index = bisect_right(new_starts, position) - 1
        source_pos = old_ends[index] + position - new_ends[index]
        return (
            (old_starts[index], old_ends[index])
            if position < new_ends[index]
            else (source_pos, source_pos + 1)
        )

    def locate(start: int, end: int) -> Span:
        return offset + get_source_span(start)[0], offset + get_source_span(end - 1)[1]

    return DecodedSegment(encoding, pattern.sub(replace_and_track, text), locate)


def _decode_url_escape(escape: re.Match[str]) -> str:
    return " " if escape[0] == "+" else chr(int(escape[0][1:], 16))


def _decode_unicode_escape(escape: re.Match[str]) -> str:
    raw = escape[0]
    if escape.lastindex:
        return chr(min(int(escape[escape.lastindex], 16), 0x10FFFF))
    if raw[0] == "\\":
        return {"n": "\n", "r": "\r"}.get(raw[1], raw[1])
    if raw[0] == "&":
        return html.unescape(raw)
    character = (
        raw.encode("latin-1").decode(errors="replace")
        if raw[0] in _UTF8_LEAD_BYTES
        else raw[0]
    )
    return (
        ""
        if character in _INVISIBLE_CHARS
        else unicodedata.normalize("NFKC", character)
    )


def _decode_base64(payload: DecodedSegment, offset: int) -> DecodedSegment:
    aligned = payload.text[offset:]
    trimmed = aligned[:-1] if len(aligned) % 4 == 1 else aligned

    def locate(start: int, end: int) -> Span:
        return payload.locate(offset + start * 4 // 3, offset + (end * 4 + 2) // 3)

    return DecodedSegment(
        "base64", base64.urlsafe_b64decode(trimmed + "==").decode("latin-1"), locate
    )


def _iter_decompressed_segments(text: str, max_bytes: int) -> Iterator[DecodedSegment]:
    """Decompress each stream in ``text``. Compression loses offsets, so every span maps to the whole stream."""
    data, position = None, 0
    while header := _COMPRESSION_MAGIC.search(text, position):
        data = data or text.encode("latin-1", "replace")
        content, end, is_complete = _decompress_stream(
            header.lastgroup, data, header.start(), max_bytes
        )
        decoded = content.decode("latin-1") if len(content) <= max_bytes else None
        yield DecodedSegment(
            header.lastgroup,
            decoded,
            lambda _start, _end, span=(header.start(), end): span,
        )
        position = end if is_complete else header.end()
        max_bytes = max(0, max_bytes - len(content))


def _decompress_stream(
    encoding: str, data: bytes, position: int, max_bytes: int
) -> tuple[bytearray, int, bool]:
    """Decompress until EOF, an error, or output beyond ``max_bytes``. Return ``(content, end, is_complete)``."""
    decompressor = {
        "gzip": lambda: zlib.decompressobj(wbits=31),
        "zlib": zlib.decompressobj,
        "bzip2": bz2.BZ2Decompressor,
        "xz": lambda: lzma.LZMADecompressor(memlimit=2**27),
        "zstd": lambda: zstandard.ZstdDecompressor().decompressobj(),
    }[encoding]()
    content = bytearray()
    try:
        while (
            position < len(data) and not decompressor.eof and len(content) <= max_bytes
        ):
            chunk = data[position : position + _DECOMPRESS_CHUNK_BYTES]
            limit_args = () if encoding == "zstd" else (max_bytes + 1 - len(content),)
            content += decompressor.decompress(chunk, *limit_args)
            position += len(chunk)
    except (zlib.error, OSError, lzma.LZMAError, zstandard.ZstdError):
        return content, position, False
    return (
        content,
        (position - len(decompressor.unused_data) if decompressor.eof else len(data)),
        decompressor.eof,
    )
