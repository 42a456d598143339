"""Prompt construction, answer generation, request logging and answer formatting."""

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlake.functions.columns import any_of, empty_array
from pitlake.functions.text import strip_whitespace
from pitlake.functions.times import timestamp_literal
from pitlake.models.interfaces import ChatModel
from pitlake.operators.inference import with_replies
from pitlake.plans.knowledge.articles import DEFAULT_CHUNK_SIZE
from pitlake.plans.knowledge.retrieval import TOP_K, Retriever, has_valid_category
from pitlake.sources.tables import StoredTable

# Exact text of the assistant's two refusal messages.
REFUSAL_WITHOUT_CONTEXT = "I don't know."
REFUSAL_WITH_CONTEXT = "I don't know based on the available articles."
REFUSALS = (REFUSAL_WITHOUT_CONTEXT, REFUSAL_WITH_CONTEXT)
MAX_ANSWER_TOKENS = 500
INDEX_NAME = "chunk_index"
REQUEST_LOG = "gold.request_log"
DEFAULT_OPTIONS = {"chunk_size": DEFAULT_CHUNK_SIZE, "top_k": TOP_K}
COST_COLUMNS = ("prompt_tokens", "completion_tokens", "latency_ms")

GROUNDED_INSTRUCTIONS = (
    "You are a motor-racing assistant. The numbered passages are all you may rely on. Answer in at most four"
    " sentences, and put the number of each passage you use after the claim it backs, like [2]."
    f" If the passages do not settle the question, say only: {REFUSAL_WITH_CONTEXT}"
)
PLAIN_INSTRUCTIONS = (
    "You are a motor-racing assistant. Answer in at most four sentences."
    f" When in doubt, say only: {REFUSAL_WITHOUT_CONTEXT}"
)


def is_refusal(answer: Column) -> Column:
    """Check whether an answer starts with one of the refusal messages."""
    return any_of(answer.startswith(refusal) for refusal in REFUSALS)


def _sources(hits: Column) -> Column:
    """Format the distinct article sections in ``hits``, in order of first appearance. Null gives an empty array."""
    sections = F.array_distinct(
        F.transform(hits, lambda hit: F.array(hit["title"], hit["section"], hit["url"]))
    )
    citations = F.transform(
        sections,
        lambda parts: F.format_string("%s § %s (%s)", parts[0], parts[1], parts[2]),
    )
    return F.coalesce(citations, empty_array("string"))


def context_text(hits: Column) -> Column:
    """Concatenate an array of hits into numbered passages."""

    def format_passage(hit: Column) -> Column:
        rank = hit["place"].cast("string")
        return F.format_string(
            "[%s] %s at %s\n%s", rank, hit["title"], hit["section"], hit["chunk_text"]
        )

    return F.array_join(F.transform(hits, format_passage), "\n\n")


def _collect_ranked_hits(hits: DataFrame, key_col: str) -> DataFrame:
    """Collect the hits per ``key_col`` into a ``hits`` array sorted by rank. Assumes few hits per key."""
    hit = F.struct("place", *hits.drop(key_col, "place").columns)
    return hits.groupBy(key_col).agg(F.sort_array(F.collect_list(hit)).alias("hits"))


def _prompts(questions: DataFrame, use_retrieval: bool, **columns: Column) -> DataFrame:
    aliased = (value.alias(name) for name, value in columns.items())
    return questions.select(
        "question_id",
        "question",
        "category",
        F.lit(use_retrieval).alias("use_retrieval"),
        *aliased,
    )


def plain_prompts(questions: DataFrame) -> DataFrame:
    """Use each question as its prompt, without retrieved context."""
    empty = empty_array("string")
    return _prompts(
        questions, False, prompt=F.col("question"), chunk_ids=empty, sources=empty
    )


def grounded_prompts(questions: DataFrame, hits: DataFrame) -> DataFrame:
    """Build each prompt from the retrieved context followed by the question. It is null if there are no hits."""
    with_hits = questions.join(
        _collect_ranked_hits(hits, "question_id"), "question_id", "left"
    )
    return _prompts(
        with_hits,
        True,
        prompt=F.concat(
            F.lit("Context:\n"),
            context_text(F.col("hits")),
            F.lit("\n\nQuestion: "),
            "question",
        ),
        chunk_ids=F.coalesce("hits.chunk_id", empty_array("string")),
        sources=_sources(F.col("hits")),
    )


def answer_and_log(
    prompts: DataFrame,
    model: ChatModel,
    log_table: StoredTable,
    user: str,
    now: datetime,
    max_tokens: int = MAX_ANSWER_TOKENS,
) -> DataFrame:
    """Send the prompts to the model, append one record per request to the log, and return these records.

    A question with no retrieved context is refused without calling the model. A failed call is logged with its
    ``error``. Any additional columns in ``prompts`` are logged too.
    """
    run_id = uuid.uuid4().hex
    uses_retrieval = F.col("use_retrieval")
    is_refused = F.isnull("prompt")
    instructions = F.when(uses_retrieval, GROUNDED_INSTRUCTIONS).otherwise(
        PLAIN_INSTRUCTIONS
    )
    records = with_replies(
        prompts.withColumn("instructions", instructions), model, max_tokens
    ).select(
        F.uuid().alias("request_id"),
        F.lit(run_id).alias("run_id"),
        timestamp_literal(now).alias("requested_at"),
        F.lit(user).alias("user_name"),
        F.col("category").alias("category_filter"),
        F.when(uses_retrieval, INDEX_NAME).alias("index_name"),
        F.col("chunk_ids").alias("retrieved_chunk_ids"),
        F.when(is_refused, REFUSAL_WITH_CONTEXT)
        .otherwise(strip_whitespace(F.col("answer")))
        .alias("answer"),
        F.lit(model.name).alias("model_name"),
        *(
            F.when(is_refused, 0).otherwise(F.col(cost_col)).alias(cost_col)
            for cost_col in COST_COLUMNS
        ),
        "error",
        *prompts.drop("category", "chunk_ids", "prompt").columns,
    )
    log_table.append(records, evolve=True)
    return log_table.read().where(F.col("run_id") == run_id)


def with_cited_chunks(requests: DataFrame, chunks: DataFrame) -> DataFrame:
    """Add ``hits``: each request's retrieved chunks that still exist, in retrieval order; null if none do."""
    cited = requests.select(
        "request_id", F.posexplode("retrieved_chunk_ids").alias("place", "chunk_id")
    )
    hits = cited.withColumn("place", F.col("place") + 1).join(chunks, "chunk_id")
    return requests.join(_collect_ranked_hits(hits, "request_id"), "request_id", "left")


def _display_text() -> Column:
    """Append the ``sources`` to the ``answer``, unless it is a refusal or has no sources."""
    answer = F.col("answer")
    with_sources = F.concat(
        answer, F.lit("\n\nSources:\n- "), F.array_join("sources", "\n- ")
    )
    return (
        F.when((F.size("sources") == 0) | answer.isin(*REFUSALS), answer)
        .otherwise(with_sources)
        .alias("display_text")
    )


def display_answers(requests: DataFrame, chunks: DataFrame) -> DataFrame:
    """Format each logged answer for display, citing the article sections of its retrieved chunks."""
    cited = with_cited_chunks(
        requests, chunks.select("chunk_id", "title", "section", "url")
    )
    with_sources = cited.withColumn("sources", _sources(F.col("hits")))
    return with_sources.select(
        "request_id", F.size("sources").alias("source_count"), _display_text()
    )


def requests_with_overrides(questions: DataFrame) -> DataFrame:
    """Build one search request per question. Non-null ``chunk_size`` and ``top_k`` columns override the defaults."""
    options = (
        F.coalesce(
            *([name] if name in questions.columns else []), F.lit(default)
        ).alias(name)
        for name, default in DEFAULT_OPTIONS.items()
    )
    return questions.select(
        "question_id", "category", *options, F.col("question").alias("text")
    )


def ask(
    questions: DataFrame,
    retriever: Retriever,
    model: ChatModel,
    log_table: StoredTable,
    user: str,
    now: datetime,
) -> DataFrame:
    """Answer each row of ``question_id``, ``question`` and ``category`` from retrieved chunks, and log it.

    A row may override ``chunk_size`` and ``top_k``. Returns one record per question, with a ``display_text``. If the
    model call is skipped, the answer is the refusal message and ``refusal_reason`` records why.
    """
    hits = retriever.hybrid(requests_with_overrides(questions))
    reason = F.when(~has_valid_category(), "unknown category").when(
        F.isnull("prompt"), "nothing retrieved"
    )
    prompts = grounded_prompts(questions, hits).withColumn("refusal_reason", reason)
    return answer_and_log(prompts, model, log_table, user, now).select(
        "*", _display_text()
    )


def last_user_messages(turns: DataFrame) -> DataFrame:
    """Return each conversation's last non-blank user message. A multi-part ``text`` is joined with spaces."""
    message = F.when(
        F.col("role") == "user", strip_whitespace(F.concat_ws(" ", "text"))
    )
    candidate = F.when(F.col("message") != "", F.struct("turn", "message"))
    latest = (
        turns.withColumn("message", message)
        .groupBy("conv_id")
        .agg(F.max(candidate).alias("last"))
    )
    return latest.select("conv_id", "last.*")
