import random

import pytest

from pitlake.operators.chunking import split_chunks, split_sections, split_units
from tests.support import create_df, physical_plan

LAP_SENTENCES = [f"Lap {n} done." for n in range(6)]


def create_article_df(spark, text):
    return create_df(spark, [("T", text)], "title string, text string")


def collect_sections(spark, text):
    rows = (
        split_sections(create_article_df(spark, text), "text")
        .orderBy("section_index")
        .collect()
    )
    return [(row.section, row.body) for row in rows]


def chunks(spark, text, size, overlap):
    rows = (
        split_chunks(create_article_df(spark, text), "text", "title", {size: overlap})
        .orderBy("chunk_index")
        .collect()
    )
    return [row.chunk_text.removeprefix("T > Introduction: ") for row in rows]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "a\n== A ==\nb\n=== B ===\nc\n== C ==\nd",
            [("Introduction", "a"), ("A", "b"), ("A > B", "c"), ("C", "d")],
        ),
        ("== A ==\n==== D ====\na\n=== B ===\nb", [("A > D", "a"), ("A > B", "b")]),
        ("== See ALSO ==\na\n=== In ===\nb\n== Out ==\nc", [("Out", "c")]),
        (
            "= Title =\n== Unclosed\n====",
            [("Introduction", "= Title =\n== Unclosed\n====")],
        ),
        ("== Uneven ===\na", [("Uneven =", "a")]),
        ("== A ==\na\n== A ==\na", [("A", "a"), ("A", "a")]),
        (" \n ", []),
        (None, []),
    ],
)
def test_splits_sections_on_headings(spark, text, expected):
    assert collect_sections(spark, text) == expected


def test_splits_sentences_only_before_a_valid_start_character(spark):
    body = 'Dr. Who won. then left! "Why?" 3 laps? (Yes) Éa. Él\nnext'
    units = (
        split_units(create_df(spark, [(body,)], "body string"), {200: 30})
        .orderBy("unit_index")
        .collect()
    )
    expected = ["Dr.", "Who won. then left!", '"Why?" 3 laps?', "(Yes) Éa. Él", "next"]
    assert [unit.unit_text for unit in units] == expected


@pytest.mark.parametrize(
    ("overlap", "spans"), [(4, [(0, 3), (2, 5), (4, 6)]), (0, [(0, 3), (3, 6)])]
)
def test_consecutive_chunks_overlap_as_configured(spark, overlap, spans):
    assert chunks(spark, " ".join(LAP_SENTENCES), 12, overlap) == [
        " ".join(LAP_SENTENCES[start:end]) for start, end in spans
    ]


def test_splits_sentence_exceeding_chunk_size(spark):
    assert [len(chunk.split()) for chunk in chunks(spark, "on " * 14, 8, 0)] == [
        6,
        6,
        2,
    ]


def test_drops_overlap_when_next_unit_would_not_fit(spark):
    assert chunks(spark, "A short one. Then six more words follow it.", 8, 4) == [
        "A short one.",
        "Then six more words follow it.",
    ]


def test_chunks_are_numbered_across_sections_and_never_span_them(spark):
    assert chunks(spark, "Lead.\n== A ==\nBody.\n== Notes ==\nSkipped.", 400, 60) == [
        "Lead.",
        "T > A: Body.",
    ]


def test_long_text_is_not_truncated(spark):
    rng = random.Random(3)
    words = [rng.choice(["lap", "pit", "Flag", "end.", "🏁"]) for _ in range(200_000)]
    assert " ".join(chunks(spark, " ".join(words), 200, 0)).split() == words


def test_preserves_overlap_throughout_large_section(spark):
    sentences = [f"Lap {n} done." for n in range(100_001)]
    assert chunks(spark, " ".join(sentences), 12, 4) == [
        " ".join(sentences[start : start + 3]) for start in range(0, 100_000, 2)
    ]


def test_handles_article_with_many_sections(spark):
    text = "== Top ==" + "".join(f"\n=== {n} ===\nBody." for n in range(50_000))
    assert collect_sections(spark, text) == [
        (f"Top > {n}", "Body.") for n in range(50_000)
    ]


def test_chunking_plan_has_no_shuffle_or_python_udf(spark):
    articles_df = spark.range(1).selectExpr("string(id) AS title", "string(id) AS text")
    plan = physical_plan(split_chunks(articles_df, "text", "title", {200: 30}))
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_rejects_chunk_size_too_small_for_one_word(spark):
    with pytest.raises(ValueError, match="holds no word"):
        chunks(spark, "text", 1, 0)
