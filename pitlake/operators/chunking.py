"""Split articles with ``== Heading ==`` markup into sections, sentence units and overlapping chunks.

Every step is a per-row array expression, so the full text is processed without a shuffle or a Python UDF.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlake.functions.casts import matches
from pitlake.functions.columns import column, empty_array
from pitlake.functions.text import (
    WORDS_PER_TOKEN,
    cleaned,
    single_spaced_word_count,
    strip_whitespace,
    estimate_tokens,
    word_count,
)
from pitlake.operators.frames import inline_rows, with_columns_no_pushdown

LEAD_SECTION = "Introduction"
# Headings of boilerplate sections, which are dropped along with their subsections.
BOILERPLATE_HEADINGS = (
    "references",
    "external links",
    "see also",
    "notes",
    "further reading",
    "bibliography",
    "sources",
    "citations",
    "footnotes",
    "notes and references",
)
# A sentence boundary is whitespace between terminal punctuation and a capital letter, digit, quote or parenthesis.
SENTENCE_BREAK = r"""(?U)(?<=[.!?])\s+(?=[A-Z0-9"'(])"""
# A heading's level is the number of equals signs on each side of its name.
HEADING_LEVELS = range(2, 7)

_UNITS_PER_SEGMENT = 512


def _heading_pattern(level: int) -> str:
    """Return a regex that matches a heading line of the given ``level`` and captures its name."""
    return rf"(?U)={{{level}}}([^\n]+)={{{level}}}[^\S\n]*(?:\n|\z)"


def _section_struct(path: Column, body: Column) -> Column:
    return F.struct(path.alias("path"), body.alias("body"))


def _split_at_headings(parts: Column, level: int) -> Column:
    """Split an array of ``(path, body)`` at headings of one level, moving each heading from the body to the path."""
    not_deeper_lookahead = (
        f"(?!{_heading_pattern(level + 1)})" if level + 1 in HEADING_LEVELS else ""
    )

    def split_section(section: Column) -> Column:
        def build_subsection(text: Column, index: Column) -> Column:
            heading = F.substring_index(text, "\n", 1)
            path = F.array_append(
                section["path"],
                strip_whitespace(F.regexp_extract(heading, _heading_pattern(level), 1)),
            )
            subsection = _section_struct(path, F.substr(text, F.length(heading) + 1))
            return F.when(index == 0, _section_struct(section["path"], text)).otherwise(
                subsection
            )

        subsections = F.transform(
            F.split(
                section["body"],
                rf"\n{not_deeper_lookahead}(?={_heading_pattern(level)})",
            ),
            build_subsection,
        )
        return F.when(
            section["body"].contains("\n" + "=" * level), subsections
        ).otherwise(F.array(section))

    return F.flatten(F.transform(parts, split_section))


def _sections(text: Column) -> Column:
    """Parse raw text into an array of ``(section, body)``, dropping empty and boilerplate sections."""

    def is_content_section(section: Column) -> Column:
        return ~F.exists(
            section["path"],
            lambda heading: matches(heading, f"(?iu){'|'.join(BOILERPLATE_HEADINGS)}"),
        )

    def format_section(section: Column) -> Column:
        name = F.when(F.size(section["path"]) == 0, LEAD_SECTION).otherwise(
            F.array_join(section["path"], " > ")
        )
        return F.struct(
            name.alias("section"), strip_whitespace(section["body"]).alias("body")
        )

    root = F.array(
        _section_struct(empty_array("string"), F.concat(F.lit("\n"), cleaned(text)))
    )
    sections = F.transform(
        F.filter(reduce(_split_at_headings, HEADING_LEVELS, root), is_content_section),
        format_section,
    )
    return F.filter(sections, lambda section: section["body"] != "")


def _to_sentence_lines(body: Column) -> Column:
    """Normalize a section body to one sentence per line, with single spaces between words."""
    return F.regexp_replace(
        F.regexp_replace(body, SENTENCE_BREAK, "\n"), r"(?U)[^\S\n]{2,}|[^\S\n ]", " "
    )


def _explode_chunk_sizes(df: DataFrame, chunk_sizes: Mapping[int, int]) -> DataFrame:
    """Repeat each row per ``chunk_size``, adding its ``_overlap`` and a ``_unit_pattern`` that limits unit length."""
    settings = []
    for size, overlap in chunk_sizes.items():
        max_words = int(size * WORDS_PER_TOKEN)
        if max_words < 1:
            raise ValueError(f"A chunk of {size} tokens holds no word")
        settings.append((size, overlap, rf"[^ \n]+(?: [^ \n]+){{0,{max_words - 1}}}+"))
    return df.select(
        "*", inline_rows(["chunk_size", "_overlap", "_unit_pattern"], settings)
    )


def _text_units(lines: Column) -> Column:
    """Return the sentences as an array of ``(text, tokens)``, splitting any that exceed the chunk size."""
    return F.transform(
        F.regexp_extract_all(lines, F.col("_unit_pattern"), 0),
        lambda text: F.struct(
            text.alias("text"),
            estimate_tokens(single_spaced_word_count(text)).alias("tokens"),
        ),
    )


def _chunk_spans(units: Column) -> Column:
    """Greedily pack a non-empty array of units into chunks and return each one's ``first`` and ``last`` unit index.

    The accumulator's ``before`` field holds the token offset of each unit in the current chunk, so the size of any
    suffix takes one subtraction. Spark copies the accumulator at every step. To keep the runtime linear, it holds no
    text, and completed ``spans`` move to an outer accumulator after each segment of units.
    """
    empty_spans = empty_array("struct<first: int, last: int>")

    def build_state(spans: Column, offsets: Column, total: Column) -> Column:
        return F.struct(
            spans.alias("spans"), offsets.alias("before"), total.alias("total")
        )

    def append_span(state: Column, end: Column) -> Column:
        span = F.struct(
            (end - F.size(state["before"])).alias("first"), (end - 1).alias("last")
        )
        return F.array_append(state["spans"], span)

    def add_unit(state: Column, index: Column) -> Column:
        offsets = state["before"]
        total = state["total"]
        tokens = units[index]["tokens"]
        token_budget = F.col("chunk_size") - tokens
        is_full = total - F.get(offsets, 0) > token_budget
        overlap_offsets = F.filter(
            offsets, lambda offset: total - offset <= F.least("_overlap", token_budget)
        )
        return build_state(
            F.when(is_full, append_span(state, index)).otherwise(state["spans"]),
            F.array_append(F.when(is_full, overlap_offsets).otherwise(offsets), total),
            total + tokens,
        )

    def add_segment(acc: Column, start: Column) -> Column:
        return F.aggregate(
            F.sequence(start, F.least(start + _UNITS_PER_SEGMENT, F.size(units)) - 1),
            build_state(empty_spans, acc["before"], acc["total"]),
            add_unit,
            lambda state: build_state(
                F.concat(acc["spans"], state["spans"]), state["before"], state["total"]
            ),
        )

    segment_starts = F.sequence(F.lit(0), F.size(units) - 1, F.lit(_UNITS_PER_SEGMENT))
    initial_state = build_state(empty_spans, empty_array("int"), F.lit(0))
    return F.aggregate(
        segment_starts,
        initial_state,
        add_segment,
        lambda state: append_span(state, F.size(units)),
    )


def split_sections(articles_df: DataFrame, text_col: str) -> DataFrame:
    """Explode ``text_col`` into one row per section: ``section_index``, ``section`` (heading path) and ``body``."""
    passthrough_cols = articles_df.drop(text_col).columns
    exploded_df = articles_df.select(
        *passthrough_cols,
        F.posexplode(_sections(column(text_col))).alias("section_index", "_section"),
    )
    return exploded_df.select(*passthrough_cols, "section_index", "_section.*")


def split_units(sections_df: DataFrame, chunk_sizes: Mapping[int, int]) -> DataFrame:
    """Explode ``body`` by chunk size and unit into ``chunk_size``, ``unit_index``, ``unit_text`` and ``tokens``."""
    passthrough_cols = [*sections_df.drop("body").columns, "chunk_size"]
    per_size_df = _explode_chunk_sizes(
        with_columns_no_pushdown(
            sections_df, {"_lines": _to_sentence_lines(F.col("body"))}
        ),
        chunk_sizes,
    )
    units_df = per_size_df.select(
        *passthrough_cols,
        F.posexplode(_text_units(F.col("_lines"))).alias("unit_index", "_unit"),
    )
    return units_df.select(
        *passthrough_cols,
        "unit_index",
        F.col("_unit.text").alias("unit_text"),
        "_unit.tokens",
    )


def split_chunks(
    articles_df: DataFrame,
    text_col: str,
    title_col: str,
    chunk_sizes: Mapping[int, int],
) -> DataFrame:
    """Explode ``text_col`` into one row per chunk, for each size and overlap (in tokens) in ``chunk_sizes``.

    The new columns are ``chunk_size``, ``chunk_index`` (numbered across sections), ``section``, ``chunk_text``
    (prefixed with the title and section) and ``token_count``. Chunks never span sections.
    """

    def split_into_lines(section: Column) -> Column:
        return F.struct(
            section["section"].alias("section"),
            _to_sentence_lines(section["body"]).alias("lines"),
        )

    def split_into_units(section: Column) -> Column:
        return F.struct(
            section["section"].alias("section"),
            _text_units(section["lines"]).alias("units"),
        )

    def chunk_section(section: Column) -> Column:
        def build_chunk(span: Column) -> Column:
            texts = F.transform(
                F.sequence(span["first"], span["last"]),
                lambda i: section["units"][i]["text"],
            )
            return F.struct(
                section["section"].alias("section"),
                F.array_join(texts, " ").alias("words"),
            )

        return F.transform(_chunk_spans(section["units"]), build_chunk)

    passthrough_cols = [*articles_df.drop(text_col).columns, "chunk_size"]
    sectioned_df = with_columns_no_pushdown(
        articles_df,
        {"_sections": F.transform(_sections(column(text_col)), split_into_lines)},
    )
    per_size_df = _explode_chunk_sizes(sectioned_df, chunk_sizes)
    chunks = F.flatten(
        F.transform(F.transform("_sections", split_into_units), chunk_section)
    )
    indexed_chunks = F.posexplode(chunks).alias("chunk_index", "_chunk")
    prefix = F.concat(title_col, F.lit(" > "), "_chunk.section", F.lit(": "))
    body = F.col("_chunk.words")
    return per_size_df.select(*passthrough_cols, indexed_chunks).select(
        *passthrough_cols,
        "chunk_index",
        "_chunk.section",
        F.concat(prefix, body).alias("chunk_text"),
        estimate_tokens(word_count(prefix) + single_spaced_word_count(body)).alias(
            "token_count"
        ),
    )
