"""Detect credentials in documents, including under nested layers of URL, Unicode, base64 and compressed encoding.

The scan is breadth-first, starting from the document. Each layer is scanned and then decoded into child layers, until
no new layers remain. Findings in a decoded layer are mapped back to the encoded span in the original document.
"""

import hashlib
import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlake.llm.batches import map_texts
from pitlake.llm.decoding import ENCODING_PREFILTER, Span, DecodedSegment, unwrap

# Per-document limit on decoded characters: this base budget plus a multiple of the document's length.
DECODING_BUDGET = 2**25
_BUDGET_PER_CHARACTER = 32
OPAQUE = "opaque"


class SecretRule(NamedTuple):
    """A detection rule: a match of ``pattern`` is a secret if its ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: re.Pattern[str]
    group: int = 0
    min_length: int = 0


_ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    SecretRule("assign", re.compile(_ASSIGNMENT, re.ASCII), group=2, min_length=6),
    SecretRule("access", re.compile("AKIA[A-Z0-9]{16,}")),
    SecretRule("hex", re.compile("[0-9a-f]{24,}")),
)
_KIND_ORDER = [*(rule.kind for rule in RULES), OPAQUE]
_SCAN_PREFILTER = "|".join(
    [*(rule.pattern.pattern for rule in RULES), ENCODING_PREFILTER]
)


class Finding(NamedTuple):
    """A detected span in code points, end exclusive. ``layers`` lists the secret's encodings, outermost first."""

    kind: str
    start: int
    end: int
    layers: tuple[str, ...]


_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, layers: array<string>>>"
)
_FINDING_ARROW_TYPE = pa.struct(
    {
        "kind": pa.utf8(),
        "start": pa.int64(),
        "end": pa.int64(),
        "layers": pa.list_(pa.utf8()),
    }
)


def scan_secrets(docs: DataFrame, decoding_room: int = DECODING_BUDGET) -> DataFrame:
    """Add a ``secrets`` column with the findings in each full text, sorted by start, kind and end. Does not shuffle.

    Null and empty texts have no findings. Rows are scanned independently, so ids, ties and duplicate rows have no
    effect, and empty input gives empty output. Invalid UTF-8 bytes are treated as replacement characters. A span that
    exceeds the decoding budget set by ``decoding_room``, such as a decompression bomb, is reported as ``opaque`` rather
    than treated as clean. Texts may have any length. Other columns pass through; an existing ``secrets`` is replaced.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        flagged_texts = zip(
            texts,
            pc.match_substring_regex(texts, _SCAN_PREFILTER).to_pylist(),
            strict=True,
        )
        findings = [
            find_secrets(text.as_py(), decoding_room) if is_candidate else []
            for text, is_candidate in flagged_texts
        ]
        return pa.array(findings, pa.list_(_FINDING_ARROW_TYPE))

    return docs.withColumn(
        "secrets",
        map_texts(F.make_valid_utf8("text"), lambda: scan_batch, _FINDINGS_SCHEMA),
    )


class _Layer:
    def __init__(self, content: DecodedSegment, outer: "_Layer | None") -> None:
        self.content, self.outer = content, outer

    def _outwards(self) -> Iterator[DecodedSegment]:
        layer = self
        while layer.outer is not None:
            yield layer.content
            layer = layer.outer

    def in_document(self, start: int, end: int) -> Span:
        for content in self._outwards():
            start, end = content.locate(start, end)
        return start, end

    def encodings(self) -> tuple[str, ...]:
        return tuple(content.encoding for content in self._outwards())[::-1]


def find_secrets(text: str, decoding_room: int = DECODING_BUDGET) -> list[Finding]:
    """Scan one text for secrets. A span found at several decoding depths is reported once, at the shallowest."""
    layers_by_match: dict[tuple[str, int, int], tuple[str, ...]] = {}
    remaining_budget = decoding_room + _BUDGET_PER_CHARACTER * len(text)
    queue = deque(
        [_Layer(DecodedSegment("", text, lambda start, end: (start, end)), None)]
    )
    # Deduplicate layers by content and source span to break cycles and avoid rescanning decodings that commute.
    seen: set[tuple[bytes, Span]] = set()
    while queue:
        layer = queue.popleft()
        for kind, pattern, group, min_length in RULES:
            for match in pattern.finditer(layer.content.text):
                if len(match[group]) >= min_length:
                    layers_by_match.setdefault(
                        (kind, *layer.in_document(*match.span())), layer.encodings()
                    )
        for content in unwrap(layer.content.text, remaining_budget):
            if content.text == "":
                continue
            inner_layer = _Layer(content, layer)
            source_span = inner_layer.in_document(0, len(content.text or ""))
            if content.text is None or len(content.text) > remaining_budget:
                layers_by_match.setdefault(
                    (OPAQUE, *source_span), inner_layer.encodings()
                )
            elif (layer_key := (_digest(content.text), source_span)) not in seen:
                seen.add(layer_key)
                queue.append(inner_layer)
                remaining_budget -= len(content.text)
    findings = (
        Finding(*match_key, layers) for match_key, layers in layers_by_match.items()
    )
    return sorted(
        findings,
        key=lambda finding: (
            finding.start,
            _KIND_ORDER.index(finding.kind),
            finding.end,
        ),
    )


def _digest(text: str) -> bytes:
    return hashlib.sha256(text.encode(errors="surrogatepass")).digest()
