"""Readers for the knowledge-base input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlake.functions.vectors import is_normalizable
from pitlake.sources.parquet import ParquetTable

FETCH_SCHEMA = (
    "fetch_id bigint, fetch_run int, requested_title string, category string, page_id bigint, title string,"
    " url string, revision_id bigint, page_text string, fetched_at string"
)
QUESTION_SCHEMA = (
    "question_id bigint, question string, expected_answer string, expected_title string, category string,"
    " answerable boolean"
)
CHAT_SCHEMA = (
    "message_id bigint, chat_id bigint, role string, content string,"
    " content_parts array<struct<part_type: string, text: string>>, category string, chunk_size int, top_k int"
)


def fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the article fetches, one row per request."""
    return ParquetTable(spark, data_dir, "article_fetches", FETCH_SCHEMA).read()


def questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the questions used to evaluate the assistant."""
    return ParquetTable(spark, data_dir, "eval_questions", QUESTION_SCHEMA).read()


def request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of past requests to the assistant."""
    return ParquetTable(spark, data_dir, "qa_log").read()


def conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations, one row per turn."""
    return ParquetTable(spark, data_dir, "conversations").read()


def chat_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the messages sent to the assistant, one row per message with its search options."""
    return ParquetTable(spark, data_dir, "chat_messages", CHAT_SCHEMA).read()


def vectors(spark: SparkSession, data_dir: str, dimensions: int) -> DataFrame:
    """Read the labelled embeddings, keeping those that can be normalized for cosine similarity."""
    return (
        ParquetTable(spark, data_dir, "embeddings")
        .read()
        .where(is_normalizable(F.col("embedding"), dimensions))
    )
