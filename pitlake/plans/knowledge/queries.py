"""Knowledge-base jobs and reports that run over a directory of Parquet tables.

Functions that take ``output`` write their tables under that root, which defaults to a new shared directory. Offline
stub models are used unless the caller passes real ones; the ``model_name`` and ``judge_name`` columns record which.
"""

import logging
import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlake.functions.text import cleaned, estimate_tokens, word_count
from pitlake.functions.vectors import l2_normalize
from pitlake.lakehouse import Lakehouse
from pitlake.models.interfaces import ChatModel, EmbeddingModel, Judge
from pitlake.models.learned import LearnedEmbedder, fit_term_weights
from pitlake.models.stand_ins import (
    DigestChat,
    QuotingChat,
    TermCountEmbedder,
    TermOverlapJudge,
)
from pitlake.operators.chunking import split_sections, split_units
from pitlake.operators.frames import union_by_name
from pitlake.operators.inference import with_embedding
from pitlake.operators.search import with_ranked_score
from pitlake.operators.vector_neighbors import approximate_neighbors
from pitlake.operators.vector_search import VectorSearch, knn_search
from pitlake.plans import AS_OF
from pitlake.plans.knowledge import answers, evaluation, inputs
from pitlake.plans.knowledge.articles import (
    CHUNK_SIZES,
    DEFAULT_CHUNK_SIZE,
    chunk_pages,
    classify_fetches,
    accepted_fetches,
    latest_pages,
)
from pitlake.plans.knowledge.cell_index import CellIndex
from pitlake.plans.knowledge.conversations import reply_to_conversations
from pitlake.plans.knowledge.index import sync_index
from pitlake.plans.knowledge.retrieval import (
    TOP_K,
    Retriever,
    has_valid_category,
    rejected_questions,
    search_requests,
)
from pitlake.session import materialize, run_concurrently

log = logging.getLogger(__name__)

BATCH_USER = "batch"
REJECTED_QUESTIONS = "quarantine.questions"
VECTOR_DIMENSIONS = 64

_EMBEDDER = TermCountEmbedder()
_WIDE_EMBEDDER = TermCountEmbedder(1_024)
_DIGEST_CHAT = DigestChat()
_QUOTING_CHAT = QuotingChat(answers.REFUSAL_WITH_CONTEXT)
_JUDGE = TermOverlapJudge()


def _chunks(spark: SparkSession, data_dir: str, *sizes: int) -> DataFrame:
    return chunk_pages(
        latest_pages(inputs.fetches(spark, data_dir)),
        {size: CHUNK_SIZES[size] for size in sizes},
    )


def _retriever(
    spark: SparkSession, data_dir: str, model: EmbeddingModel, *sizes: int
) -> Retriever:
    return Retriever.without_index(
        materialize(_chunks(spark, data_dir, *sizes).drop("text_hash")), model
    )


def _requests(
    spark: SparkSession, data_dir: str, chunk_size: int, k: int = TOP_K
) -> DataFrame:
    return search_requests(inputs.questions(spark, data_dir), [chunk_size], k)


def _hybrid_hits(
    spark: SparkSession, data_dir: str, model: EmbeddingModel, k: int, chunk_size: int
) -> DataFrame:
    return _retriever(spark, data_dir, model, chunk_size).hybrid(
        _requests(spark, data_dir, chunk_size, k)
    )


def _all_prompts(
    spark: SparkSession, data_dir: str, model: EmbeddingModel
) -> DataFrame:
    questions = inputs.questions(spark, data_dir)
    hits = _hybrid_hits(spark, data_dir, model, TOP_K, DEFAULT_CHUNK_SIZE)
    rag_prompts = answers.grounded_prompts(questions.where(has_valid_category()), hits)
    return rag_prompts.unionByName(answers.plain_prompts(questions))


def curate_fetched_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each fetch as accepted, a missing page, or a duplicate caused by a redirect."""
    classified = classify_fetches(inputs.fetches(spark, data_dir))
    return classified.select(
        "fetch_id",
        "fetch_run",
        "requested_title",
        "page_id",
        "outcome",
        "kept_fetch_id",
    )


def clean_article_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's latest revision with normalized whitespace and an estimated token count."""
    pages = latest_pages(inputs.fetches(spark, data_dir))
    clean_pages = pages.withColumn("clean_text", cleaned(F.col("page_text"))).drop(
        "fetch_id", "page_text"
    )
    return clean_pages.withColumn(
        "token_count", estimate_tokens(word_count(F.col("clean_text")))
    )


def article_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each article into sections with their heading paths, dropping empty and boilerplate sections."""
    return split_sections(
        latest_pages(inputs.fetches(spark, data_dir)).select("page_id", "page_text"),
        "page_text",
    )


def sentence_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each section into sentences, splitting further where needed to fit each chunk size."""
    return split_units(article_sections(spark, data_dir).drop("section"), CHUNK_SIZES)


def chunk_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each article into overlapping chunks of every size, prefixed with the title and section."""
    return _chunks(spark, data_dir, *CHUNK_SIZES).drop("text_hash")


def keyword_top_k(
    spark: SparkSession,
    data_dir: str,
    k: int = TOP_K,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    """Return the top ``k`` chunks per question by BM25 score."""
    retriever = Retriever.without_index(_chunks(spark, data_dir, chunk_size), _EMBEDDER)
    return retriever.by_keywords(_requests(spark, data_dir, chunk_size), k).drop(
        "chunk_size"
    )


def vector_top_k(
    spark: SparkSession,
    data_dir: str,
    k: int = TOP_K,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    model: EmbeddingModel = _EMBEDDER,
) -> DataFrame:
    """Return the top ``k`` chunks per question by embedding similarity, using exact search."""
    retriever = Retriever.without_index(_chunks(spark, data_dir, chunk_size), model)
    return retriever.by_embedding(_requests(spark, data_dir, chunk_size), k).drop(
        "chunk_size"
    )


def hybrid_retrieve(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = TOP_K,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    model: EmbeddingModel = _EMBEDDER,
) -> DataFrame:
    """Return the top ``k`` chunks per question by hybrid search, and quarantine rejected questions."""
    quarantine_table = Lakehouse(spark, output).table(REJECTED_QUESTIONS)
    hits, _ = run_concurrently(
        spark,
        lambda: _hybrid_hits(spark, data_dir, model, k, chunk_size),
        lambda: quarantine_table.replace(
            rejected_questions(inputs.questions(spark, data_dir))
        ),
    )
    return hits.drop("chunk_size", "chunk_text", "revision_id")


def learn_chunk_embeddings(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = TOP_K
) -> DataFrame:
    """Fit an embedding model on the chunks, store its weights and the vectors, and search them for each question."""
    lake = Lakehouse(spark, output)
    chunks = materialize(
        _chunks(spark, data_dir, DEFAULT_CHUNK_SIZE).select("chunk_id", "chunk_text")
    )
    weights = lake.table("models.term_weights").replace(
        fit_term_weights(chunks, "chunk_text")
    )
    model = LearnedEmbedder.load(weights.read())
    vectors = lake.table("index.learned_chunks").replace(
        with_embedding(chunks, "chunk_text", model).drop("chunk_text")
    )
    config = VectorSearch(["question_id"], "chunk_id", k, decimals=12)
    queries = with_embedding(inputs.questions(spark, data_dir), "question", model)
    return with_ranked_score(knn_search(queries, vectors.read(), config), config)


def build_vector_index(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cells: int = 16,
    dimensions: int = VECTOR_DIMENSIONS,
) -> DataFrame:
    """Cluster the embeddings into cells by cosine similarity and store them as an IVF index."""
    index = CellIndex(Lakehouse(spark, output), "embeddings")
    return index.build(inputs.vectors(spark, data_dir, dimensions), cells).select(
        "vec_id", "cell_id", "distance"
    )


def search_vector_index(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = TOP_K,
    visited_cells: int = 8,
    dimensions: int = VECTOR_DIMENSIONS,
) -> DataFrame:
    """Build an IVF index with about sqrt(n) cells and search it for each embedding's nearest neighbours."""
    lake = Lakehouse(spark, output)
    vectors = inputs.vectors(spark, data_dir, dimensions).select("vec_id", "embedding")
    distinct_count = vectors.select(l2_normalize(F.col("embedding"))).distinct().count()
    indexed = CellIndex(lake, "embeddings").build(
        vectors, max(1, math.ceil(math.sqrt(distinct_count)))
    )
    config = VectorSearch(["query_id", "own_cell"], "vec_id", k, skip_own_id=True)
    queries = indexed.selectExpr(
        "vec_id AS query_id", "cell_id AS own_cell", "embedding"
    )
    hits = CellIndex(lake, "embeddings").search(queries, config, visited_cells)
    neighbors = hits.select(
        "query_id", "place", "own_cell", "vec_id", "cell_id", "score"
    )
    return neighbors.toDF(
        "vec_id", "place", "cell_id", "neighbor_id", "neighbor_cell_id", "score"
    )


def approximate_vector_search(
    spark: SparkSession,
    data_dir: str,
    k: int = TOP_K,
    dimensions: int = VECTOR_DIMENSIONS,
) -> DataFrame:
    """Find each embedding's approximate nearest neighbours among those with the same label."""
    return approximate_neighbors(
        inputs.vectors(spark, data_dir, dimensions), "vec_id", "label", k, dimensions
    )


def build_prompts(
    spark: SparkSession, data_dir: str, model: EmbeddingModel = _EMBEDDER
) -> DataFrame:
    """Build each question's prompt with its retrieved chunks, and a baseline prompt without them."""
    return _all_prompts(spark, data_dir, model).drop("question", "category")


def answer_and_log_questions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    chat: ChatModel = _DIGEST_CHAT,
    embedder: EmbeddingModel = _EMBEDDER,
    user: str = BATCH_USER,
    now: datetime = AS_OF,
) -> DataFrame:
    """Answer every question with and without retrieval, and append the requests to the request log."""
    request_log = Lakehouse(spark, output).table(answers.REQUEST_LOG)
    logged = answers.answer_and_log(
        _all_prompts(spark, data_dir, embedder), chat, request_log, user, now
    )
    request_columns = [
        "question_id",
        "use_retrieval",
        "request_id",
        "question",
        "category_filter",
        "index_name",
    ]
    return logged.select(
        *request_columns,
        "retrieved_chunk_ids",
        "answer",
        "model_name",
        *answers.COST_COLUMNS,
    )


def generate_model_answers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    chat: ChatModel = _QUOTING_CHAT,
    embedder: EmbeddingModel = _EMBEDDER,
    user: str = BATCH_USER,
    now: datetime = AS_OF,
) -> DataFrame:
    """Answer every question from retrieved context only, with citations or a refusal."""
    request_log = Lakehouse(spark, output).table(answers.REQUEST_LOG)
    retriever = _retriever(spark, data_dir, embedder, DEFAULT_CHUNK_SIZE)
    logged = answers.ask(
        inputs.questions(spark, data_dir), retriever, chat, request_log, user, now
    )
    is_refused = answers.is_refusal(F.col("answer")).alias("refused")
    metadata_columns = [
        "retrieved_chunk_ids",
        "sources",
        "model_name",
        "prompt_tokens",
        "completion_tokens",
    ]
    return logged.select(
        "question_id",
        "question",
        "answer",
        is_refused,
        "refusal_reason",
        "error",
        *metadata_columns,
    )


def judge_model_answers(
    spark: SparkSession, data_dir: str, output: str | None = None, judge: Judge = _JUDGE
) -> DataFrame:
    """Judge every logged evaluation answer on correctness, relevance and groundedness, and store the verdicts."""
    request_log = inputs.request_log(spark, data_dir)
    questions = inputs.questions(spark, data_dir)
    verdicts = evaluation.judge_requests(
        request_log, questions, _chunks(spark, data_dir, *CHUNK_SIZES), judge
    )
    return Lakehouse(spark, output).table(evaluation.VERDICTS).replace(verdicts).read()


def retrieval_hit_rate(
    spark: SparkSession, data_dir: str, model: EmbeddingModel = _EMBEDDER
) -> DataFrame:
    """Compute the hit rate and mean rank of the expected article, per chunk size."""
    answerable = inputs.questions(spark, data_dir).where("answerable")
    hits = evaluation.unfiltered_hits(
        answerable, _retriever(spark, data_dir, model, *CHUNK_SIZES)
    )
    return evaluation.hit_rates(answerable, hits)


def evaluation_summary(
    spark: SparkSession, data_dir: str, model: EmbeddingModel = _EMBEDDER
) -> DataFrame:
    """Compare the assistant's configurations on retrieval, judge verdicts, refusals and cost."""
    rates = retrieval_hit_rate(spark, data_dir, model)
    return evaluation.summarize_configs(
        inputs.request_log(spark, data_dir), inputs.questions(spark, data_dir), rates
    )


def evaluate_assistant(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    chat: ChatModel = _QUOTING_CHAT,
    judge: Judge = _JUDGE,
    embedder: EmbeddingModel = _EMBEDDER,
    user: str = BATCH_USER,
    now: datetime = AS_OF,
) -> DataFrame:
    """Run a new evaluation: answer every question in every configuration, judge the answers and compare results."""
    questions = inputs.questions(spark, data_dir)
    retriever = _retriever(spark, data_dir, embedder, *CHUNK_SIZES)
    return evaluation.evaluate(
        questions, retriever, chat, judge, Lakehouse(spark, output), user, now
    )


def answers_with_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged answer with its source article sections appended."""
    return answers.display_answers(
        inputs.request_log(spark, data_dir), _chunks(spark, data_dir, *CHUNK_SIZES)
    )


def answers_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each evaluation question with the latest answer from every configuration."""
    return evaluation.pivot_answers_by_config(
        inputs.request_log(spark, data_dir), inputs.questions(spark, data_dir)
    )


def qa_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report request counts, average token usage and average latency, with and without retrieval."""
    return evaluation.usage(inputs.request_log(spark, data_dir))


def recent_requests(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the ``n`` most recent requests to the assistant."""
    return evaluation.latest_requests(inputs.request_log(spark, data_dir), n)


def last_user_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last user message in each conversation, which is the question to answer."""
    return answers.last_user_messages(inputs.conversations(spark, data_dir))
