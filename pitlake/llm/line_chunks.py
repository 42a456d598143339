"""Deduplicate runs of lines using content-defined chunking.

Chunks end at the local minima of a rolling hash over a document's line hashes. Boundaries depend only on nearby lines,
so a passage is chunked the same way regardless of its document or position. This does not hold for short passages or
the edges of long ones, so each pair of consecutive non-blank lines is also compared.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlake.functions.columns import all_of, let, struct_of
from pitlake.llm.frames import document_key, settle, unique_column_name
from pitlake.operators.broadcasts import broadcast_if_small, estimate_size_bytes
from pitlake.operators.joins import join_lookup

# Spans are packed into one integer, first line in the high bits, because Spark compares sets of structs pairwise.
_LINE_BITS = 31


def split_line_chunks(lines: Column, window: int = 2, reach: int = 1) -> Column:
    """Split an array of lines into ``(first, size)`` chunks, with 1-based line numbers.

    The rolling hash covers ``window`` lines. A chunk ends at a line whose hash is the minimum within ``reach`` lines on
    both sides, so chunks have more than ``reach`` lines, and ``2 * reach + 1`` on average.
    """
    if window < 1 or reach < 1:
        raise ValueError("The window and the reach are at least one line.")

    def compute_rolling_hashes(line_hashes: Column) -> Column:
        def cyclic_polynomial_hash(current_hash: Column, idx: Column) -> Column:
            lagged_hashes = (
                _rotate_left(F.coalesce(F.get(line_hashes, idx - lag), F.lit(0)), lag)
                for lag in range(1, window)
            )
            return reduce(lambda acc, x: acc.bitwiseXOR(x), lagged_hashes, current_hash)

        return F.transform(line_hashes, cyclic_polynomial_hash)

    def find_chunk_ends(rolling_hashes: Column) -> Column:
        def mark_chunk_end(current_hash: Column, idx: Column) -> Column:
            offsets = range(1, reach + 1)
            is_local_min = all_of(
                (current_hash < F.get(rolling_hashes, idx - n))
                & (current_hash <= F.get(rolling_hashes, idx + n))
                for n in offsets
            )
            remaining_lines = F.size(rolling_hashes) - idx - 1
            return F.when(
                is_local_min & (remaining_lines > reach) | (remaining_lines == 0),
                idx + 1,
            )

        return F.filter(F.transform(rolling_hashes, mark_chunk_end), F.isnotnull)

    def build_chunks(ends: Column) -> Column:
        def build_chunk(end: Column, idx: Column) -> Column:
            prev_end = F.coalesce(F.get(ends, idx - 1), F.lit(0))
            return F.struct(
                (prev_end + 1).alias("first"), (end - prev_end).alias("size")
            )

        return F.transform(ends, build_chunk)

    return let(
        let(
            let(
                F.transform(lines, lambda line: F.xxhash64(line)),
                compute_rolling_hashes,
            ),
            find_chunk_ends,
        ),
        build_chunks,
    )


def remove_repeated_line_chunks(
    docs: DataFrame, window: int = 2, reach: int = 1
) -> DataFrame:
    """Remove runs of lines that exactly duplicate an earlier run from ``text``, and add a ``lines_removed`` count.

    Runs are ordered by document id, then by start line, so three or more consecutive copies of a line collapse to one.
    Only runs with at least two non-blank lines are removed, so single lines, null texts and empty texts are unchanged.
    Blank lines around a run are removed only as part of a duplicate chunk. A document whose lines are all removed is
    kept with empty text.

    Null ids sort last, and the text hash breaks ties between duplicate ids. Rows with the same id and text count as one
    document and get the same result. Empty input produces empty output. Texts may have any length. Other columns pass
    through, but an existing ``lines_removed`` column is overwritten.

    Hashes only select candidate chunks and line pairs. Only candidates have their bytes shuffled for exact comparison.
    The documents are shuffled once, or not at all if the candidate spans are small enough to broadcast.
    """
    keyed_df = docs.select(document_key().alias("key"), "text")
    chunks_df = settle(
        keyed_df.select(
            "key",
            F.inline(
                let(
                    _lines(), lambda lines: _build_candidate_spans(lines, window, reach)
                )
            ),
        )
    )
    duplicate_hashes_df = chunks_df.groupBy("hash").count().where("count > 1")
    candidates_df = (
        join_lookup(chunks_df, duplicate_hashes_df, ["hash"], "left_semi")
        .groupBy("key")
        .agg(F.collect_set("span").alias("spans"))
    )
    candidates_df = settle(candidates_df)
    [[candidate_bytes]] = candidates_df.select(
        estimate_size_bytes(candidates_df.schema)
    ).collect()

    # Both joins below select the full row so that they reuse a single shuffle of the documents.
    packed_df = docs.select(
        document_key().alias("key"), struct_of(docs.columns).alias("row")
    )
    candidate_docs_df = packed_df.join(
        broadcast_if_small(candidates_df, candidate_bytes), "key"
    )
    first_occurrences_df = _find_first_occurrences(
        candidate_docs_df.withColumn("text", let(F.col("row"), lambda row: row["text"]))
    )
    duplicate_spans = F.coalesce(F.array_except("spans", "firsts"), "spans")
    duplicates_df = (
        candidates_df.join(first_occurrences_df, "key", "left")
        .select("key", duplicate_spans.alias("spans"))
        .where(F.size("spans") > 0)
    )

    duplicate_lines_col = unique_column_name(docs, "_spans")
    # Duplicates are a subset of the candidates, so the candidate size is an upper bound.
    marked_df = packed_df.join(
        broadcast_if_small(duplicates_df, candidate_bytes), "key", "left"
    )
    marked_df = marked_df.select(
        "row.*", _covered_lines(F.col("spans")).alias(duplicate_lines_col)
    )
    is_unchanged = F.col(duplicate_lines_col).isNull()
    text = F.when(is_unchanged, F.col("text")).otherwise(
        let(_lines(), lambda lines: _drop_lines(lines, F.col(duplicate_lines_col)))
    )
    num_removed = F.when(is_unchanged, 0).otherwise(F.size(duplicate_lines_col))
    return marked_df.withColumns({"text": text, "lines_removed": num_removed}).drop(
        duplicate_lines_col
    )


def _lines() -> Column:
    return F.split("text", "\n")


def _rotate_left(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))


def _pack_span(first: Column, last: Column) -> Column:
    return F.shiftleft(first.cast("bigint"), _LINE_BITS) + last


def _unpack_span(span: Column) -> tuple[Column, Column]:
    return F.shiftright(span, _LINE_BITS).cast("int"), (span % 2**_LINE_BITS).cast(
        "int"
    )


def _covered_lines(spans: Column) -> Column:
    return F.array_distinct(
        F.flatten(F.transform(spans, lambda span: F.sequence(*_unpack_span(span))))
    )


def _slice_lines(lines: Column, span: Column) -> Column:
    first, last = _unpack_span(span)
    return F.slice(lines, first, last - first + 1)


def _chunk_hash(lines: Column) -> Column:
    return F.xxhash64(lines)


def _build_candidate_spans(lines: Column, window: int, reach: int) -> Column:
    """Return the span and hash of each chunk with multiple non-blank lines and each consecutive non-blank line pair."""

    def is_non_blank(line: Column) -> Column:
        return line.rlike(r"\S")

    def has_multiple_non_blank_lines(span: Column) -> Column:
        return F.size(F.filter(_slice_lines(lines, span), is_non_blank)) > 1

    def chunk_to_span(chunk: Column) -> Column:
        return _pack_span(chunk["first"], chunk["first"] + chunk["size"] - 1)

    def build_pair_spans(line_numbers: Column) -> Column:
        return F.array_compact(
            F.transform(
                line_numbers,
                lambda first, idx: _pack_span(first, F.get(line_numbers, idx + 1)),
            )
        )

    chunk_spans = F.filter(
        F.transform(split_line_chunks(lines, window, reach), chunk_to_span),
        has_multiple_non_blank_lines,
    )
    non_blank_line_numbers = F.array_compact(
        F.transform(lines, lambda line, idx: F.when(is_non_blank(line), idx + 1))
    )
    return F.transform(
        F.array_union(chunk_spans, let(non_blank_line_numbers, build_pair_spans)),
        lambda span: F.struct(
            span.alias("span"), _chunk_hash(_slice_lines(lines, span)).alias("hash")
        ),
    )


def _find_first_occurrences(candidates_df: DataFrame) -> DataFrame:
    """For each document, collect into ``firsts`` the ``spans`` that are the first occurrence of their content."""

    def attach_span_bytes(lines: Column) -> Column:
        def build_chunk(span: Column) -> Column:
            content = F.array_join(_slice_lines(lines, span), "\n").cast("binary")
            return F.struct(span.alias("span"), content.alias("bytes"))

        return F.transform("spans", build_chunk)

    chunks_df = candidates_df.select("key", F.inline(let(_lines(), attach_span_bytes)))
    first_occurrences_df = (
        chunks_df.groupBy("bytes")
        .agg(F.min(F.struct("key", "span")).alias("place"))
        .select("place.*")
    )
    return first_occurrences_df.groupBy("key").agg(
        F.collect_list("span").alias("firsts")
    )


def _drop_lines(lines: Column, line_numbers: Column) -> Column:
    """Drop the lines at the given 1-based ``line_numbers`` and join the rest into a single string."""
    retained_line_numbers = F.array_except(
        F.sequence(F.lit(1), F.size(lines)), line_numbers
    )
    return F.array_join(
        F.transform(
            retained_line_numbers, lambda line_number: F.get(lines, line_number - 1)
        ),
        "\n",
    )
