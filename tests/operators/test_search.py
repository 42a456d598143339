"""Compare search operators with brute-force results on both the broadcast and non-broadcast paths."""

import math
import random
from dataclasses import replace

import numpy as np
import pytest

from pitlake.operators import broadcasts, keyword_search
from pitlake.operators.keyword_search import bm25_search, build_postings
from pitlake.operators.search import SearchConfig, fuse_rankings
from pitlake.operators.vector_search import VectorSearch, knn_search
from tests.support import assert_rows, create_df


def rank_top_k(scores, k):
    """Return the top ``k`` ``(query, rank, item, score)`` rows per query from ``{query: {item: score}}``."""
    return [
        (query, rank, item, item_scores[item])
        for query, item_scores in scores.items()
        for rank, item in enumerate(
            sorted(item_scores, key=lambda item: (-round(item_scores[item], 6), item))[
                :k
            ],
            1,
        )
    ]


def bm25(query, document, corpus):
    mean_length = sum(map(len, corpus)) / len(corpus)
    score = 0
    for term in set(query) & set(document):
        doc_freq = sum(term in doc for doc in corpus)
        term_freq = document.count(term)
        idf = math.log(1 + (len(corpus) - doc_freq + 0.5) / (doc_freq + 0.5))
        score += (
            idf
            * 2.2
            * term_freq
            / (term_freq + 1.2 * (0.25 + 0.75 * len(document) / mean_length))
        )
    return score


@pytest.mark.parametrize("broadcast_limit", [broadcasts.MAX_BROADCAST_BYTES, 0])
def test_keyword_search_matches_brute_force(
    spark, large_tables, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(broadcasts, "MAX_BROADCAST_BYTES", broadcast_limit)
    monkeypatch.setattr(keyword_search, "_PUSHED_TERMS", min(broadcast_limit, 100))
    rng = random.Random(4)

    def generate_rows(count, length_limit):
        term_lists = (
            rng.choices("abcdefgh", range(8, 0, -1), k=rng.randrange(length_limit))
            for _ in range(count)
        )
        return [
            (n, n % 2, rng.choice(["x", "y", None]), terms)
            for n, terms in enumerate(term_lists)
        ]

    def create_text_df(rows, key):
        text_rows = [(*row[:3], " ".join(row[3]) or None) for row in rows]
        return create_df(
            spark, text_rows, f"{key} int, shelf int, kind string, text string"
        )

    queries = generate_rows(20, 5)
    documents = generate_rows(80, 12)
    scores = {
        query: {
            item: bm25(
                query_terms,
                doc_terms,
                [doc[3] for doc in documents if doc[1] == query_shelf],
            )
            for item, doc_shelf, doc_kind, doc_terms in documents
            if doc_shelf == query_shelf
            and query_kind in (None, doc_kind)
            and set(query_terms) & set(doc_terms)
        }
        for query, query_shelf, query_kind, query_terms in queries
    }
    config = SearchConfig(["query"], "item", 3, ["shelf", "kind"])
    postings_df = build_postings(create_text_df(documents, "item"))
    assert_rows(
        bm25_search(create_text_df(queries, "query"), postings_df, config, "shelf"),
        rank_top_k(scores, 3),
    )


@pytest.mark.parametrize(("queries", "block_rows"), [(100, 2**17), (10_000, 2**19)])
def test_fewer_queries_use_smaller_posting_blocks(
    spark, monkeypatch, queries, block_rows
):
    def create_text_df(count, key):
        return spark.range(count).selectExpr(
            f"id AS {key}", "0 AS shelf", "'a b c' AS text"
        )

    monkeypatch.setattr(
        keyword_search, "search_tiles", lambda query_input, item_input, *_: item_input
    )
    config = SearchConfig(["query"], "item", 3, ["shelf"])
    item_input = bm25_search(
        create_text_df(queries, "query"),
        build_postings(create_text_df(5, "item")),
        config,
        "shelf",
    )
    assert (item_input.block_rows, item_input.rows.count()) == (block_rows, 15)


@pytest.mark.parametrize("block_rows", [4_096, 7])
def test_vector_search_matches_brute_force(spark, block_rows):
    """Use small integer components to produce duplicate vectors, zero vectors and many ties."""
    rng = random.Random(5)
    queries, items = (
        [
            (
                n,
                rng.choice(["x", "y", None]),
                [float(rng.randint(-1, 1)) for _ in range(3)],
            )
            for n in range(count)
        ]
        for count in (30, 60)
    )
    scores = {
        query: {
            item: float(
                np.dot(query_vector, item_vector)
                / np.linalg.norm(query_vector)
                / np.linalg.norm(item_vector)
            )
            for item, item_kind, item_vector in items
            if query_kind in (None, item_kind) and np.dot(query_vector, item_vector) > 0
        }
        for query, query_kind, query_vector in queries
    }
    schema_suffix = "int, kind string, embedding array<float>"
    config = replace(
        VectorSearch(["query"], "item", 4, ["kind"], above=0), block_rows=block_rows
    )
    hits_df = knn_search(
        create_df(spark, queries, f"query {schema_suffix}"),
        create_df(spark, items, f"item {schema_suffix}"),
        config,
    )
    assert_rows(hits_df, rank_top_k(scores, 4))


def test_rank_fusion_favours_items_in_both_rankings(spark):
    schema = "query int, place int, item string"
    rankings = [
        create_df(spark, [(1, 1, top_item), (1, 2, "both")], schema)
        for top_item in ("b", "a")
    ]
    fused_df = fuse_rankings(rankings, SearchConfig(["query"], "item", 2, decimals=9))
    assert_rows(fused_df, [(1, 1, "both", 2 / 62), (1, 2, "a", 1 / 61)])
