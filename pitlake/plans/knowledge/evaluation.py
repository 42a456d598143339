"""Retrieval quality, answer quality and usage metrics for the assistant."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlake.functions.columns import typed_null
from pitlake.lakehouse import Lakehouse
from pitlake.models.interfaces import ChatModel, Judge, Verdicts
from pitlake.operators.broadcasts import materialize_join_side
from pitlake.operators.frames import inline_rows, union_by_name
from pitlake.operators.inference import with_verdicts
from pitlake.operators.joins import join_lookup
from pitlake.operators.ranking import top_n
from pitlake.plans.knowledge.answers import (
    COST_COLUMNS,
    REQUEST_LOG,
    answer_and_log,
    context_text,
    grounded_prompts,
    is_refusal,
    plain_prompts,
    with_cited_chunks,
)
from pitlake.plans.knowledge.articles import CHUNK_SIZES
from pitlake.plans.knowledge.retrieval import REQUEST_KEYS, Retriever, search_requests
from pitlake.session import materialize

NO_RETRIEVAL = "no_rag"
CONFIGS = (NO_RETRIEVAL, *(f"rag_{size}" for size in CHUNK_SIZES))
PREVIEW_LENGTH = 120
VERDICTS = "gold.verdicts"


def unfiltered_hits(questions: DataFrame, retriever: Retriever) -> DataFrame:
    """Return the top five hits per question and chunk size, without a category filter."""
    return retriever.hybrid(
        search_requests(questions, CHUNK_SIZES, 5, use_category=False)
    )


def hit_rates(questions: DataFrame, hits: DataFrame) -> DataFrame:
    """Compute the hit rate and mean rank of the expected article in ``unfiltered_hits``, per chunk size."""
    answerable = questions.where("answerable")
    expected = answerable.select("question_id", F.col("expected_title").alias("title"))
    ranks = (
        hits.join(expected, ["question_id", "title"])
        .groupBy(*REQUEST_KEYS)
        .agg(F.min("place").alias("rank"))
    )
    hit_stats = ranks.groupBy("chunk_size").agg(
        F.count("*").alias("hits"), F.avg("rank").alias("mean_rank")
    )
    question_counts = answerable.select(
        inline_rows(
            ["chunk_size", "questions"], [(size, F.count("*")) for size in CHUNK_SIZES]
        )
    )
    stats = question_counts.join(hit_stats, "chunk_size", "left").fillna({"hits": 0})
    return stats.select(
        "chunk_size",
        "questions",
        "hits",
        F.bround(F.try_divide("hits", "questions"), 2).alias("hit_at_5"),
        F.bround("mean_rank", 2).alias("avg_rank_when_hit"),
    )


def _evaluation_requests(request_log: DataFrame, questions: DataFrame) -> DataFrame:
    """Filter the request log to known evaluation configurations and inner join it to the questions."""
    return join_lookup(
        request_log.where(F.col("eval_config").isin(*CONFIGS)).drop("question"),
        questions,
        ["question_id"],
    )


def _true_rate(outcome: Column, condition: Column) -> Column:
    """Return the fraction of non-null outcomes that are true, over the rows matching ``condition``."""
    return F.avg(F.when(condition, outcome.cast("int")))


def summarize_configs(
    request_log: DataFrame, questions: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compare the configurations on ``hit_rates``, judge verdicts, refusals and cost."""
    is_answerable = F.col("answerable")
    is_refused = is_refusal(F.col("answer"))
    metrics = {
        "correctness": _true_rate(F.col("verdicts.correct"), is_answerable),
        "relevance": _true_rate(F.col("verdicts.relevant"), is_answerable),
        "groundedness": _true_rate(
            F.col("verdicts.grounded"),
            is_answerable & (F.col("eval_config") != NO_RETRIEVAL),
        ),
        "honest_refusals": _true_rate(is_refused, ~is_answerable),
        "false_refusals": _true_rate(is_refused, is_answerable),
        "avg_prompt_tokens": F.avg("prompt_tokens"),
        "avg_latency_ms": F.avg("latency_ms"),
    }
    requests_by_config = _evaluation_requests(request_log, questions).groupBy(
        "eval_config"
    )
    answer_metrics = requests_by_config.agg(
        *(F.bround(metric, 2).alias(name) for name, metric in metrics.items())
    )
    retrieval_metrics = rates.select(
        F.concat(F.lit("rag_"), "chunk_size").alias("eval_config"), "hit_at_5"
    )
    return answer_metrics.join(retrieval_metrics, "eval_config", "left").select(
        "eval_config", "hit_at_5", *metrics
    )


def judge_requests(
    request_log: DataFrame, questions: DataFrame, chunks: DataFrame, judge: Judge
) -> DataFrame:
    """Judge every evaluation answer. Groundedness is only judged where a retrieved chunk still exists."""
    requests = _evaluation_requests(request_log, questions)
    cited_ids = materialize_join_side(
        requests.select(F.explode("retrieved_chunk_ids").alias("chunk_id")).distinct()
    )
    cited_chunks = chunks.join(cited_ids, "chunk_id", "left_semi").select(
        "chunk_id", "title", "section", "chunk_text"
    )
    enriched = with_cited_chunks(requests, cited_chunks)
    id_columns = ["request_id", "eval_config", "question_id"]
    judge_inputs = enriched.select(
        *id_columns,
        "question",
        "expected_answer",
        "answer",
        context_text(F.col("hits")).alias("context"),
    )
    judged = with_verdicts(judge_inputs, judge)
    return judged.select(
        *id_columns, *Verdicts._fields, F.lit(judge.name).alias("judge_name"), "error"
    )


def evaluate(
    questions: DataFrame,
    retriever: Retriever,
    chat: ChatModel,
    judge: Judge,
    lake: Lakehouse,
    user: str,
    now: datetime,
) -> DataFrame:
    """Run every question in every configuration, log the answers, store the verdicts, and summarize the results."""
    uncategorized = questions.withColumn("category", typed_null("string"))
    hits = materialize(unfiltered_hits(uncategorized, retriever))
    rag_prompts = (
        grounded_prompts(uncategorized, hits.where(F.col("chunk_size") == size))
        for size in CHUNK_SIZES
    )
    prompts_by_config = zip(
        CONFIGS, [plain_prompts(uncategorized), *rag_prompts], strict=True
    )
    prompts = union_by_name(
        df.withColumn("eval_config", F.lit(config)) for config, df in prompts_by_config
    )
    logged = answer_and_log(prompts, chat, lake.table(REQUEST_LOG), user, now)
    verdicts = judge_requests(
        logged, questions, hits.dropDuplicates(["chunk_id"]), judge
    )
    stored_verdicts = lake.table(VERDICTS).replace(verdicts).read()
    judged = logged.join(
        stored_verdicts.select(
            "request_id", F.struct(*Verdicts._fields).alias("verdicts")
        ),
        "request_id",
    )
    return summarize_configs(judged, questions, hit_rates(questions, hits))


def pivot_answers_by_config(request_log: DataFrame, questions: DataFrame) -> DataFrame:
    """Pivot the latest answers into one row per evaluated question and one column per configuration."""

    def latest_answer(config: str) -> Column:
        is_candidate = (F.col("eval_config") == config) & F.isnotnull("answer")
        return F.max(
            F.when(is_candidate, F.struct("requested_at", "request_id", "answer"))
        )["answer"].alias(config)

    return (
        _evaluation_requests(request_log, questions)
        .groupBy("question_id", "question")
        .agg(*map(latest_answer, CONFIGS))
    )


def usage(request_log: DataFrame) -> DataFrame:
    """Compute request counts and average costs, with and without retrieval."""
    avg_costs = (F.round(F.avg(name)).alias(f"avg_{name}") for name in COST_COLUMNS)
    return request_log.groupBy("use_retrieval").agg(
        F.count("*").alias("requests"), *avg_costs
    )


def latest_requests(request_log: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most recent requests with their chunk count and an answer preview."""
    previews = request_log.select(
        "request_id",
        "requested_at",
        "question",
        "category_filter",
        "use_retrieval",
        F.array_size("retrieved_chunk_ids").alias("chunks"),
        F.substring("answer", 1, PREVIEW_LENGTH).alias("answer_preview"),
        "latency_ms",
    )
    return top_n(previews, [F.desc("requested_at"), "request_id"], n)
