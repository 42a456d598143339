import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from pitlake.llm import line_chunks
from pitlake.llm.line_chunks import remove_repeated_line_chunks
from pitlake.operators import broadcasts
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    lines,
    edge_case_rows,
    create_text_df,
    with_colliding_columns,
)
from tests.support import assert_rows, physical_plan, rows_of


def reference_chunks(text):
    doc_lines = text.split("\n")
    hashes = [0, *(xxhash.xxh64_intdigest(line.encode(), 42) for line in doc_lines)]
    unsigned = [
        (curr ^ prev << 1 ^ prev >> 63) % 2**64
        for prev, curr in zip(hashes, hashes[1:], strict=False)
    ]
    rolling = [value - (value >> 63 << 64) for value in unsigned]
    ends = [
        n + 1
        for n in range(1, len(doc_lines) - 2)
        if rolling[n - 1] > rolling[n] <= rolling[n + 1]
    ]
    return [
        doc_lines[start:end]
        for start, end in zip([0, *ends], [*ends, len(doc_lines)], strict=True)
    ]


def reference_chunk_removal(rows):
    seen_chunks, seen_runs, result = set(), set(), []
    for doc_id, text in sorted(rows):
        doc_lines, removed_indices, start = text.split("\n"), set(), 0
        for chunk in reference_chunks(text):
            if (
                sum(bool(line.strip()) for line in chunk) > 1
                and tuple(chunk) in seen_chunks
            ):
                removed_indices.update(range(start, start + len(chunk)))
            seen_chunks.add(tuple(chunk))
            start += len(chunk)
        for first, last in combinations(
            [n for n, line in enumerate(doc_lines) if line.strip()], 2
        ):
            if (run := tuple(doc_lines[first : last + 1])) in seen_runs:
                removed_indices.update(range(first, last + 1))
            seen_runs.add(run)
        kept_lines = [
            line for n, line in enumerate(doc_lines) if n not in removed_indices
        ]
        result.append(
            (doc_id, "\n".join(kept_lines), text.count("\n") + 1 - len(kept_lines))
        )
    return result


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    passages = [lines(n, size) for n, size in enumerate([1, 2, 3, 6, 14, 30])] + [
        ["", " ", ""]
    ]

    def build_text(seed):
        parts = [
            lines((seed, n), rng.randrange(4)) + rng.choice(passages)
            for n in range(rng.randint(1, 3))
        ]
        return "\n".join(line for part in parts for line in part)

    return [
        (doc_id, build_text(doc_id % 70)) for doc_id in rng.sample(range(1_000), 100)
    ]


@pytest.mark.parametrize("broadcast_bytes", [broadcasts.MAX_BROADCAST_BYTES, 0])
def test_matches_sequential_reference_in_id_order(
    spark, rows, large_tables, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(broadcasts, "MAX_BROADCAST_BYTES", broadcast_bytes)
    assert_rows(
        remove_repeated_line_chunks(create_text_df(spark, rows)),
        reference_chunk_removal(rows),
    )


def test_shuffles_documents_once_when_broadcast_is_disabled(
    spark, rows, large_tables, monkeypatch, tmp_path
):
    monkeypatch.setattr(broadcasts, "MAX_BROADCAST_BYTES", 0)
    create_text_df(spark, rows).withColumn("source", F.lit("web")).write.parquet(
        str(tmp_path / "docs")
    )
    deduplicated_df = remove_repeated_line_chunks(
        spark.read.parquet(str(tmp_path / "docs"))
    )
    deduplicated_df.collect()
    final_plan = physical_plan(deduplicated_df).partition("== Initial Plan ==")[0]
    assert re.search(r"ReusedExchange \[key#\d+, row#\d+\]", final_plan)


def test_hash_collisions_do_not_remove_distinct_chunks(spark, rows, monkeypatch):
    monkeypatch.setattr(line_chunks, "_chunk_hash", lambda chunk: F.size(chunk) % 2)
    assert_rows(
        remove_repeated_line_chunks(create_text_df(spark, rows)),
        reference_chunk_removal(rows),
    )


def test_detects_duplicate_passage_at_any_offset(spark):
    passage = lines("passage", 40)
    rows = [
        (doc_id, "\n".join([*lines(doc_id, doc_id), *passage, *lines(-doc_id, 3)]))
        for doc_id in range(1, 9)
    ]
    for doc_id, text, lines_removed in rows_of(
        remove_repeated_line_chunks(create_text_df(spark, rows))
    ):
        assert lines_removed == (0 if doc_id == 1 else 40)
        assert set(lines(doc_id, doc_id) + lines(-doc_id, 3)) <= set(text.split("\n"))


def test_fully_removes_short_duplicate_passages_in_any_context(spark):
    rows, expected = [], []
    for size in range(2, 9):
        for copy_index in range(12):
            doc_id = 100 * size + copy_index
            before = lines(doc_id, copy_index % 4)
            after = lines(-doc_id, copy_index % 3)
            rows.append((doc_id, "\n".join([*before, *lines(size, size), *after])))
            expected.append(
                (doc_id, "\n".join(before + after), size)
                if copy_index
                else (*rows[-1], 0)
            )
    assert_rows(remove_repeated_line_chunks(create_text_df(spark, rows)), expected)


def test_collapses_identical_lines_to_one(spark):
    assert_rows(
        remove_repeated_line_chunks(
            create_text_df(spark, [(1, "\n".join(["echo"] * 200))])
        ),
        [(1, "echo", 199)],
    )


def test_handles_edge_case_rows(spark):
    deduplicated_df = remove_repeated_line_chunks(
        with_colliding_columns(create_text_df(spark, edge_case_rows()))
    )
    assert_colliding_columns_preserved(deduplicated_df)
    page = edge_case_rows()[0][1]
    expected = [
        (doc_id, "", 12) if text == page and doc_id != 1 else (doc_id, text, 0)
        for doc_id, text in edge_case_rows()
    ]
    assert_rows(deduplicated_df.select("doc_id", "text", "lines_removed"), expected)
    assert_rows(remove_repeated_line_chunks(create_text_df(spark, [])), [])
