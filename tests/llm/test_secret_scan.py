"""All credentials in this file are fake test values."""

import base64
import bz2
import gzip
import hashlib
import lzma
import random
import re
import zlib

import pytest
import zstandard
from pyspark.sql import functions as F

from pitlake.llm import queries, secret_scan
from pitlake.llm.decoding import DecodedSegment
from pitlake.llm.secret_scan import Finding, find_secrets, scan_secrets
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    edge_case_rows,
    generate_text,
    create_text_df,
    with_colliding_columns,
    write_documents,
)
from tests.support import assert_rows, physical_plan, rows_of

ASSIGNMENT = "password=madeup-123"
ACCESS_KEY = "AKIA" + "MADEUP0123456789"


def in_base64(text):
    return base64.b64encode(text.encode("latin-1")).decode()


def make_compressing_encoder(compress):
    return lambda text: in_base64(compress(text.encode("latin-1")).decode("latin-1"))


ENCODERS = {
    "url": lambda text: "".join(f"%{ord(character):02X}" for character in text),
    "escapes": lambda text: "".join(f"\\u{ord(character):04x}" for character in text),
    "entities": lambda text: "".join(f"&#{ord(character)};" for character in text),
    "base64": in_base64,
    "url-safe base64": lambda text: base64.urlsafe_b64encode(
        b"\xff\xfe " + text.encode()
    )
    .decode()
    .rstrip("="),
    "wrapped base64": lambda text: base64.encodebytes(b". " * 26 + text.encode())
    .decode()
    .strip(),
    "utf-16": lambda text: base64.b64encode(text.encode("utf-16-le")).decode(),
    "gzip": make_compressing_encoder(gzip.compress),
    "zlib": make_compressing_encoder(zlib.compress),
    "bzip2": make_compressing_encoder(bz2.compress),
    "xz": make_compressing_encoder(lzma.compress),
    "zstd": make_compressing_encoder(zstandard.compress),
}


def reference_spans(text):
    pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        (0, "assign", match)
        for match in re.finditer(pattern, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    matches += [
        (1, "access", match)
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    matches += [
        (2, "hex", match)
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    matches.sort(key=lambda entry: (entry[2].start(), entry[0]))
    return [f"{kind}:{match.start()}:{match.end()}" for _, kind, match in matches]


def test_plaintext_secrets_match_regex_reference(spark, tmp_path):
    pieces = [
        "Token",
        "API_KEY",
        "ſecret",
        "passwd",
        "=",
        ": ",
        "'",
        "abc",
        "0123456789ab",
        "é🏁 ",
        "%41",
    ]
    pieces += [ACCESS_KEY, "AKIA1"]
    rng = random.Random(4)
    rows = [
        (doc_id, "".join(rng.choices(pieces, k=rng.randrange(30))))
        for doc_id in range(400)
    ] + [(400, None)]
    result = {
        row[0]: row
        for row in rows_of(
            queries.document_secrets(spark, write_documents(tmp_path, rows))
        )
    }
    assert len(result) == len(rows)
    for doc_id, text in rows:
        spans = reference_spans(text or "")
        counts = [
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert result[doc_id][1:5] == (
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert set(spans) <= set(result[doc_id][5].split(","))


def test_locates_secrets_in_every_pair_of_nested_encodings(spark):
    encoded_texts = [
        outer(inner(ACCESS_KEY))
        for outer in ENCODERS.values()
        for inner in (str, *ENCODERS.values())
    ]
    docs = create_text_df(
        spark,
        [(doc_id, f"🏁 see {text} here") for doc_id, text in enumerate(encoded_texts)],
    )
    for doc_id, findings in rows_of(scan_secrets(docs).select("doc_id", "secrets")):
        key_findings = [finding for finding in findings if finding["kind"] == "access"]
        assert key_findings, encoded_texts[doc_id]
        assert all(
            6 <= finding["start"] < finding["end"] <= 6 + len(encoded_texts[doc_id])
            for finding in key_findings
        )


@pytest.mark.parametrize(
    ("before", "encoded", "after", "layers"),
    [
        ("x?a=%20&", "pass%77ord%3Dmadeup-12%33", "&b", ("url",)),
        ("", "token+%3D+madeup", "&b", ("url",)),
        ('{\\"', 'token\\": \\"madeup', '\\"}', ("unicode",)),
        ("é ", "ｔｏｋｅｎ＝made\N{ZERO WIDTH SPACE}up", " é", ("unicode",)),
        (
            "files/" + in_base64("a word: ."),
            in_base64("token=madeup"),
            in_base64(" and more"),
            ("base64",),
        ),
        ("", "%252574oken=madeup", "", ("url", "url", "url")),
    ],
)
def test_spans_map_to_exactly_the_encoded_characters(before, encoded, after, layers):
    expected = Finding("assign", len(before), len(before + encoded), layers)
    assert find_secrets(before + encoded + after) == [expected]


@pytest.mark.parametrize("name", ["base64", "gzip"])
def test_decodes_line_wrapped_and_indented_blocks(spark, name):
    encoded = ENCODERS[name](
        f"{generate_text(3, 9)} {ACCESS_KEY} {'. ' * 9}{ACCESS_KEY} and more"
    )
    rows, expected = [], []
    for doc_id, (width, separator) in enumerate(
        [(64, "\n    "), (76, "\r\n\t"), (40, "\n"), (21, " \n  "), (8, "\n")]
    ):
        block = separator.join(
            encoded[start : start + width] for start in range(0, len(encoded), width)
        )
        rows.append((doc_id, f"data: |\n{block}\nnext: 1"))
        for finding in find_secrets(encoded):
            first, last = (
                8 + offset + offset // width * len(separator)
                for offset in (finding.start, finding.end - 1)
            )
            expected.append((doc_id, "access", first, last + 1))
    scanned_df = (
        scan_secrets(create_text_df(spark, rows))
        .select("doc_id", F.inline("secrets"))
        .drop("layers")
    )
    assert expected and set(expected) <= set(rows_of(scanned_df))


def test_decodes_values_on_consecutive_lines_separately():
    first = in_base64("just some words.").rstrip("=")
    second = in_base64(ASSIGNMENT).rstrip("=")
    text = f"  {first}\n  {second}\n  {first}"
    assert Finding(
        "assign", text.index(second), text.index(second) + len(second), ("base64",)
    ) in find_secrets(text)


def test_decoding_depth_is_unlimited():
    text = ASSIGNMENT
    for name in ["gzip", "base64", "bzip2"] * 5:
        text = ENCODERS[name](text)
    assert [len(finding.layers) for finding in find_secrets(text)] == [25]
    assert [
        len(finding.layers)
        for finding in find_secrets("&" + "amp;" * 1_200 + "#116;oken=madeup")
    ] == [1_201]


def test_terminates_on_decoding_cycle(monkeypatch):
    def fake_unwrap(text, _budget):
        yield DecodedSegment(
            "mirror",
            text[::-1],
            lambda start, end: (len(text) - end, len(text) - start),
        )

    monkeypatch.setattr(secret_scan, "unwrap", fake_unwrap)
    assert find_secrets(ASSIGNMENT[::-1]) == [
        Finding("assign", 0, len(ASSIGNMENT), ("mirror",))
    ]


@pytest.mark.parametrize("name", ["gzip", "bzip2", "xz", "zstd"])
def test_reports_decompression_bomb(name):
    findings = find_secrets(
        f"{ASSIGNMENT} {ENCODERS[name](' ' * 2**22)}", decoding_room=2**16
    )
    assert [finding.kind for finding in findings] == ["assign", "opaque"]


def test_finds_secret_in_truncated_stream():
    stream = gzip.compress(f"{ASSIGNMENT} {generate_text(1, 900)}".encode())[:500]
    assert [
        finding.kind for finding in find_secrets(base64.b64encode(stream).decode())
    ] == ["assign"]


def test_benign_encoded_data_has_no_findings():
    noise = base64.b64encode(random.Random(5).randbytes(60_000)).decode()
    assert (
        find_secrets(
            " ".join(
                [
                    noise,
                    *(
                        encode("just some words in a row")
                        for encode in ENCODERS.values()
                    ),
                ]
            )
        )
        == []
    )


@pytest.mark.parametrize("unit", ["A", "V", "%20", "\\", "token ", "x\x9c", "&amp;"])
def test_long_repetitive_text_has_no_findings(unit):
    assert find_secrets(unit * 100_000) == []


def test_handles_edge_case_rows(spark):
    long_text = f"{generate_text(2, 50_000)} {ASSIGNMENT}"
    scanned_df = scan_secrets(
        with_colliding_columns(
            create_text_df(spark, [*edge_case_rows(), (10, long_text), (10, long_text)])
        )
    )
    assert_colliding_columns_preserved(scanned_df)
    assert scanned_df.where("size(secrets) = 0").count() == len(edge_case_rows())
    assert_rows(
        scanned_df.select(F.inline("secrets")),
        [("assign", len(long_text) - len(ASSIGNMENT), len(long_text), [])] * 2,
    )
    assert_rows(scan_secrets(create_text_df(spark, [])), [])


def test_scans_invalid_utf8_and_filter_does_not_reevaluate_udf(spark):
    docs = spark.range(1).select(
        F.concat(F.unhex(F.lit("FF")).cast("string"), F.lit(ASSIGNMENT)).alias("text")
    )
    flagged_df = scan_secrets(docs).where("size(secrets) > 0")
    assert physical_plan(flagged_df).count("ArrowEvalPython") == 1
    assert_rows(
        flagged_df.select(F.inline("secrets")), [("assign", 1, 1 + len(ASSIGNMENT), [])]
    )
