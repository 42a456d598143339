"""Keyword, vector and hybrid retrieval of chunks for a table of questions."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlake.functions.columns import typed_null
from pitlake.models.interfaces import EmbeddingModel
from pitlake.operators.broadcasts import materialize_join_side
from pitlake.operators.inference import with_embedding
from pitlake.operators.joins import join_lookup
from pitlake.operators.keyword_search import bm25_search, build_postings
from pitlake.operators.search import SearchConfig, fuse_rankings
from pitlake.operators.vector_search import VectorSearch, knn_search
from pitlake.session import materialize, run_concurrently

CATEGORIES = ("driver", "team", "circuit", "season", "general")
TOP_K = 5
# Number of candidates taken from each ranking before rank fusion.
FUSION_DEPTH = 50

REQUEST_KEYS = ("question_id", "chunk_size")
_FILTER_COLUMNS = ("chunk_size", "category")


def search_requests(
    questions: DataFrame,
    chunk_sizes: Iterable[int],
    k: int = TOP_K,
    *,
    use_category: bool = True
) -> DataFrame:
    """Build one top-``k`` search request per question and chunk size, optionally filtered to its category."""
    return questions.select(
        "question_id",
        F.explode(F.lit(list(chunk_sizes))).alias("chunk_size"),
        "category" if use_category else typed_null("string").alias("category"),
        F.lit(k).alias("top_k"),
        F.col("question").alias("text"),
    )


def has_valid_category() -> Column:
    """Return whether a question's category is null or one of ``CATEGORIES``."""
    return F.isnull("category") | F.col("category").isin(*CATEGORIES)


def rejected_questions(questions: DataFrame) -> DataFrame:
    """Return the questions that hybrid search rejects for having an unknown category."""
    return questions.where(~has_valid_category())


@dataclass(frozen=True)
class Retriever:
    """Searches keyword ``postings`` and a vector ``index`` embedded by ``model``. ``chunks`` only enriches the hits.

    A request is a row of ``question_id``, ``chunk_size``, ``category``, ``top_k`` and ``text``, so each has its own
    options; ``search_requests`` builds uniform ones. A hit is ``(question_id, chunk_size, place, chunk_id, score)``.
    """

    chunks: DataFrame
    postings: DataFrame
    index: DataFrame
    model: EmbeddingModel

    @classmethod
    def without_index(cls, chunks: DataFrame, model: EmbeddingModel) -> Self:
        """Create a retriever that tokenizes and embeds at query time, which reads ``chunks`` several times."""
        documents = chunks.select(
            "chunk_id", *_FILTER_COLUMNS, F.col("chunk_text").alias("text")
        )
        return cls(
            chunks,
            build_postings(documents),
            with_embedding(chunks, "chunk_text", model),
            model,
        )

    def by_keywords(self, requests: DataFrame, k: int = TOP_K) -> DataFrame:
        """Rank the chunks that share a term with the question by BM25."""
        return bm25_search(
            requests,
            self.postings,
            SearchConfig(REQUEST_KEYS, "chunk_id", k, _FILTER_COLUMNS),
            "chunk_size",
        )

    def by_embedding(self, requests: DataFrame, k: int = TOP_K) -> DataFrame:
        """Rank the chunks with a positive cosine similarity to the question."""
        config = VectorSearch(REQUEST_KEYS, "chunk_id", k, _FILTER_COLUMNS, above=0)
        return knn_search(
            with_embedding(requests, "text", self.model), self.index, config
        )

    def hybrid(self, requests: DataFrame) -> DataFrame:
        """Fuse the keyword and vector rankings, and return each request's ``top_k`` hits with chunk text and metadata.

        Requests that differ only in their id and ``top_k`` are deduplicated into one search.
        """
        valid_requests = requests.where(has_valid_category())
        search_keys = [*_FILTER_COLUMNS, "text"]
        searches = valid_requests.select(*search_keys).distinct()
        searches = materialize(
            searches.withColumn("question_id", F.monotonically_increasing_id())
        )
        rankings = run_concurrently(
            requests.sparkSession,
            lambda: self.by_keywords(searches, FUSION_DEPTH),
            lambda: self.by_embedding(searches, FUSION_DEPTH),
        )
        fused = fuse_rankings(
            rankings,
            SearchConfig(
                REQUEST_KEYS, "chunk_id", len(rankings) * FUSION_DEPTH, decimals=9
            ),
        )
        mapped_requests = join_lookup(
            valid_requests,
            searches.withColumnRenamed("question_id", "_search"),
            search_keys,
        )
        request_limits = mapped_requests.groupBy("_search", *REQUEST_KEYS).agg(
            F.max("top_k").alias("top_k")
        )
        search_hits = fused.select(
            F.col("question_id").alias("_search"), "place", "chunk_id", "score"
        )
        hits = join_lookup(
            request_limits,
            search_hits,
            ["_search"],
            where=F.col("place") <= F.col("top_k"),
        )
        hits = materialize_join_side(hits.drop("_search", "top_k"))
        chunk_columns = (
            "title",
            "category",
            "section",
            "url",
            "chunk_text",
            "revision_id",
        )
        return hits.join(
            self.chunks.select("chunk_id", *chunk_columns), "chunk_id"
        ).select(*hits.columns, *chunk_columns)
