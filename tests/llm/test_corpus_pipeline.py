"""Tests for the corpus pipeline. The low-quality documents are deliberately corrupted synthetic text."""

from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

import corpus_pipeline
from pitlake.llm import queries
from pitlake.llm.class_model import fit_class_model, score_texts
from pitlake.llm.frames import settle
from pitlake.llm.line_chunks import remove_repeated_line_chunks
from pitlake.llm.mixing import mix_sources
from pitlake.llm.simhash import simhash_components
from pitlake.llm.substrings import remove_repeated_substrings
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_colliding_columns_preserved,
    lines,
    edge_case_rows,
    generate_text,
    with_colliding_columns,
    write_documents,
    write_table,
)
from tests.support import assert_rows, create_df, rows_of

LABEL_SCHEMA = "doc_id bigint, quality int"


def run_stages(spark, docs_df, folder):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(docs_df := settle(stage(spark, docs_df, folder)))
    return results


def test_every_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    passage = lines("passage", 30)
    long_text = generate_text("essay", 900)
    clean = {
        doc_id: "\n".join(lines(doc_id, 1 + doc_id % 40, 10)) for doc_id in range(300)
    }
    corrupted = {
        doc_id: " ".join(
            f"{word}!!" for word in generate_text(doc_id, doc_id % 90 + 9).split()
        )
        for doc_id in range(300, 360)
    }
    duplicates = {
        400: "\n".join(passage),
        401: "\n".join([*lines("own", 5), *passage]),
        402: clean[9],
    }
    duplicates |= {403: long_text, 404: f"{long_text} more"}
    corpus = clean | corrupted | duplicates
    rows = [
        (doc_id, text, "en", "books" if doc_id % 10 == 0 else "web", len(text))
        for doc_id, text in corpus.items()
    ]
    folder = write_table(
        tmp_path,
        "labels",
        [(doc_id, int(doc_id in clean)) for doc_id in range(0, 360, 2)],
        LABEL_SCHEMA,
    )

    filtered, line_deduped, doc_deduped, mixed, tokenized = map(
        rows_of, run_stages(spark, create_df(spark, rows, DOCUMENT_SCHEMA), folder)
    )
    assert {row[0] for row in filtered} == {*clean, *duplicates}
    texts = {doc_id: text for doc_id, text, *_ in line_deduped}
    assert texts | {401: duplicates[401], 402: duplicates[402]} == clean | duplicates
    assert 402 not in texts and len(texts[401]) < len(duplicates[401]) / 2
    assert all(len(text) == n_chars for _, text, *_, n_chars in line_deduped)
    assert set(line_deduped) - set(doc_deduped) == {
        row for row in line_deduped if row[0] == 404
    }
    assert set(mixed) <= set(doc_deduped)
    assert sum(row[3] == "books" for row in mixed) / len(mixed) == pytest.approx(
        0.27, abs=0.08
    )
    assert Counter(row[0] for row in tokenized) == Counter(row[0] for row in mixed)
    assert all(
        round_trip and n_tokens == len(ids) > 0
        for *_, ids, round_trip, n_tokens in tokenized
    )


def test_every_stage_handles_edge_case_rows_and_preserves_columns(spark, tmp_path):
    write_table(tmp_path, "labels", [(1, 1), (None, 0), (2, None)], LABEL_SCHEMA)
    folder = write_documents(tmp_path, edge_case_rows())
    extra_columns = {
        name: F.lit("own")
        for name in ("Score", "lines_removed", "copy_index", "shuffle_key")
    }
    docs_df = with_colliding_columns(
        queries.read_table(spark, folder, "documents")
    ).withColumns(extra_columns)
    for _, stage in corpus_pipeline.STAGES:
        result_df = settle(stage(spark, docs_df, folder))
        assert result_df.dtypes == docs_df.dtypes or stage is corpus_pipeline.tokenize
        assert_colliding_columns_preserved(result_df)
        assert_rows(result_df.select(*extra_columns).distinct(), [("own",) * 4])


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_table(tmp_path, "labels", [], LABEL_SCHEMA)
    assert_rows(corpus_pipeline.run(spark, write_documents(tmp_path, [])), [])


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: mix_sources(df, queries.SOURCE_WEIGHTS),
        lambda df: score_texts(df, fit_class_model(df, 4, clustered_words=20)),
        remove_repeated_line_chunks,
        remove_repeated_substrings,
        simhash_components,
    ],
    ids=["mixing", "language model", "lines", "substrings", "simhash"],
)
def test_task_retries_do_not_change_results(spark, tmp_path, operator):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("This task is lost")

    folder = write_documents(
        tmp_path, [(doc_id, "\n".join(lines(doc_id % 7, 6))) for doc_id in range(20)]
    )
    docs_df = queries.read_table(spark, folder, "documents")
    assert_rows(
        operator(docs_df.mapInArrow(fail_once, docs_df.schema)),
        rows_of(operator(docs_df)),
    )
