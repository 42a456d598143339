"""Knowledge job tests not covered by test_queries.py. Random pages, prompts and chat turns are synthetic test data."""

import random
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator, cloudpickle
from pyspark.sql import functions as F

from pitlake.models.interfaces import Reply
from pitlake.models.learned import LearnedEmbedder
from pitlake.models.stand_ins import TermCountEmbedder, TermOverlapJudge
from pitlake.operators.inference import ModelUnavailableError
from pitlake.plans.knowledge import answers, evaluation, inputs, queries
from pitlake.plans.knowledge.retrieval import Retriever, search_requests
from pitlake.plans.specs import build_spec_sql
from tests.support import (
    NOW,
    arrow_table,
    assert_matches_sql,
    assert_rows,
    data_dir,
    create_df,
    rows_of,
    run_sql,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class FlakyChat:
    calls: Accumulator
    name: str = "flaky"

    def reply(self, instructions, prompt, max_tokens):
        self.calls.add(1)
        if prompt == "slow":
            raise TimeoutError
        return Reply(f" {prompt.upper()}\n", 1, max_tokens)


class UnreachableModel:
    name = "unreachable"

    def reply(self, *_):
        raise ConnectionError("no route")

    mark = reply


def index_by_key(table, key):
    return {row[key]: row for row in table.to_pylist()}


@pytest.fixture(scope="module")
def chunks(awkward_dir):
    return index_by_key(
        run_sql(awkward_dir, build_spec_sql("chunk_articles")), "chunk_id"
    )


@pytest.mark.parametrize(
    "query", [queries.article_sections, queries.sentence_units, queries.chunk_articles]
)
def test_splitting_random_markup_matches_sql_spec(spark, tmp_path, query):
    fragments = [
        *"\n\n\r \t\xa0\u2003\u2028\x85=?(7É🏁",
        "==",
        ". ",
        "Lap",
        "Notes",
        "\n== A ==\n",
        "\n===",
        "on " * 60,
    ]
    rng = random.Random(10)
    pages = ("".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(300))
    fetches = [
        (n, 1, "T", "team", n, "T", "url", 1, text, "") for n, text in enumerate(pages)
    ]
    pq.write_table(
        arrow_table(fetches, inputs.FETCH_SCHEMA), tmp_path / "article_fetches.parquet"
    )
    assert_matches_sql(
        query(spark, str(tmp_path)), str(tmp_path), build_spec_sql(query.__name__)
    )


def test_prompts_are_sent_once_and_request_failures_are_isolated(spark, lake):
    schema = "question_id int, category string, use_retrieval boolean, prompt string, chunk_ids array<string>"
    prompts = create_df(
        spark,
        [(n, None, True, text, []) for n, text in enumerate(["fine", "slow", None])],
        schema,
    )
    model = FlakyChat(spark.sparkContext.accumulator(0))
    log = lake.table(answers.REQUEST_LOG)
    for run in (1, 2):
        logged_df = answers.answer_and_log(prompts, model, log, "tester", NOW)
        expected = [(0, "FINE", 500, None), (1, None, None, "TimeoutError()")]
        expected.append((2, answers.REFUSAL_WITH_CONTEXT, 0, None))
        assert_rows(
            logged_df.select("question_id", "answer", "completion_tokens", "error"),
            expected,
        )
        assert (model.calls.value, log.read().count()) == (2 * run, 3 * run)


def test_model_outage_fails_job_without_writing(spark, lake, awkward_dir):
    with pytest.raises(ModelUnavailableError, match="model calls failed.*no route"):
        queries.generate_model_answers(
            spark, awkward_dir, lake.root, UnreachableModel()
        )
    with pytest.raises(ModelUnavailableError):
        queries.judge_model_answers(spark, awkward_dir, lake.root, UnreachableModel())
    assert not lake.layer("gold")


def test_logged_requests(spark, lake, awkward_dir):
    logged_df = queries.answer_and_log_questions(
        spark, awkward_dir, lake.root, user="tester"
    )
    assert_matches_sql(
        logged_df.drop("request_id", "latency_ms"),
        awkward_dir,
        build_spec_sql("digest_answers"),
    )
    assert (
        logged_df.where("latency_ms >= 0").select("request_id").distinct().count()
        == logged_df.count()
    )
    assert_rows(
        lake.read(answers.REQUEST_LOG).select("user_name", "requested_at").distinct(),
        [("tester", NOW)],
    )


def test_generated_answers_quote_cited_chunk(spark, awkward_dir, chunks):
    generated = queries.generate_model_answers(spark, awkward_dir).collect()
    assert_rows(
        inputs.questions(spark, awkward_dir).select("question_id"),
        [row[:1] for row in generated],
    )
    reasons = {
        (False, None),
        (True, None),
        (True, "unknown category"),
        (True, "nothing retrieved"),
    }
    assert {(row.refused, row.refusal_reason) for row in generated} | {
        (True, None)
    } == reasons
    for row in generated:
        assert row.completion_tokens <= answers.MAX_ANSWER_TOKENS
        if not row.refused:
            quote, _, citation = row.answer.rpartition(" ")
            assert (
                quote
                in chunks[row.retrieved_chunk_ids[int(citation.strip("[]")) - 1]][
                    "chunk_text"
                ]
            )


def test_evaluation_answers_are_judged_against_retrieved_chunks(
    spark, awkward_dir, chunks
):
    sql = "FROM eval_questions JOIN qa_log USING (question_id) WHERE eval_config IN ('no_rag', 'rag_200', 'rag_400')"
    expected = []
    for case in run_sql(awkward_dir, sql).to_pylist():
        retrieved = [
            (n, chunks[key])
            for n, key in enumerate(case["retrieved_chunk_ids"] or [], 1)
            if key in chunks
        ]
        context = "\n\n".join(
            f"[{n}] {hit['title']} at {hit['section']}\n{hit['chunk_text']}"
            for n, hit in retrieved
        )
        judge_inputs = (
            case["question"],
            case["expected_answer"],
            case["answer"],
            context or None,
        )
        scores = (
            [None] * 3
            if case["answer"] is None
            else TermOverlapJudge().mark(*judge_inputs)
        )
        expected.append((case["request_id"], *scores))
    verdicts = queries.judge_model_answers(spark, awkward_dir)
    assert_rows(
        verdicts.select("request_id", "correct", "relevant", "grounded"), expected
    )


def test_evaluation_runs_every_question_in_every_config(spark, lake, awkward_dir):
    summary = index_by_key(
        queries.evaluate_assistant(spark, awkward_dir, lake.root).toArrow(),
        "eval_config",
    )
    hit_rates = index_by_key(
        run_sql(awkward_dir, build_spec_sql("retrieval_hit_rate")), "chunk_size"
    )
    for size, rate in hit_rates.items():
        assert summary[f"rag_{size}"]["hit_at_5"] == rate["hit_at_5"]
        assert summary[f"rag_{size}"]["groundedness"] > 0.5
    # The stub model only quotes retrieved context, so it always refuses when there is none.
    assert (summary["no_rag"]["false_refusals"], summary["no_rag"]["groundedness"]) == (
        1,
        None,
    )
    question_count = inputs.questions(spark, awkward_dir).count()
    for table in (answers.REQUEST_LOG, evaluation.VERDICTS):
        assert_rows(
            lake.read(table).groupBy("eval_config").count(),
            [(name, question_count) for name in evaluation.CONFIGS],
        )


def test_rejected_questions_are_quarantined(spark, lake, awkward_dir):
    hits = queries.hybrid_retrieve(spark, awkward_dir, lake.root)
    rejected_df = lake.read("quarantine.questions")
    assert {("Team",), ("",)} <= set(rows_of(rejected_df.select("category")))
    assert hits.join(rejected_df, "question_id").isEmpty()


def test_learned_embedding_retrieves_articles_for_unseen_questions(spark, lake):
    input_dir = data_dir("sf0.01")
    questions = inputs.questions(spark, input_dir)
    chunks = queries.chunk_articles(spark, input_dir).where("chunk_size = 400")

    def count_matched_questions(hits):
        joined_df = hits.join(chunks, "chunk_id").join(questions, "question_id")
        return (
            joined_df.where("answerable AND title = expected_title")
            .select("question_id")
            .distinct()
            .count()
        )

    embedding_hits = queries.learn_chunk_embeddings(spark, input_dir, lake.root)
    requests = search_requests(questions, [400], use_category=False)
    assert (
        2 * count_matched_questions(embedding_hits)
        >= count_matched_questions(
            Retriever.without_index(chunks, TermCountEmbedder()).by_keywords(requests)
        )
        > 0
    )

    model = LearnedEmbedder.load(lake.read("models.term_weights"))
    for hit in (
        embedding_hits.join(chunks, "chunk_id")
        .join(questions, "question_id")
        .where("score > 0")
        .take(20)
    ):
        query_vec, chunk_vec = model.embed([hit.question, hit.chunk_text])
        assert hit.score == pytest.approx(
            query_vec
            @ chunk_vec
            / np.linalg.norm(query_vec)
            / np.linalg.norm(chunk_vec),
            abs=1e-6,
        )


def test_refusals_are_detected_by_prefix(spark):
    expected = {
        "I don't know. Sorry.": True,
        "i don't know.": False,
        "Well, I don't know.": False,
        None: None,
    }
    answers_df = create_df(spark, [(text,) for text in expected], "answer string")
    assert_rows(
        answers_df.select("answer", answers.is_refusal(F.col("answer"))),
        expected.items(),
    )
