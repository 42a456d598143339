"""Verify that splitting a search into many tiles does not change its results. All text data is synthetic."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from pitlake.functions.vectors import to_list_array
from pitlake.operators import keyword_search, vector_search
from pitlake.operators.keyword_search import bm25_search, build_postings
from pitlake.operators.search import SearchConfig
from pitlake.operators.shares import TaskAllocation
from pitlake.operators.tiles import BlockInput, search_tiles
from pitlake.operators.vector_search import VectorSearch, knn_search
from pitlake.session import tuned
from tests.support import assert_rows, create_df, physical_plan, rows_of


def create_text_df(spark, key, count):
    rng = random.Random(count)
    rows = [
        (n, n % 2, rng.choice(["x", None]), " ".join(rng.choices("abcde", k=3)))
        for n in range(count)
    ]
    return create_df(spark, rows, f"{key} int, shelf int, kind string, text string")


def test_keyword_scores_are_summed_per_tile_without_hash_aggregate(spark, monkeypatch):
    config = SearchConfig(["query"], "item", 3, ["shelf", "kind"])
    search_args = (
        create_text_df(spark, "query", 20),
        build_postings(create_text_df(spark, "item", 120)),
        config,
        "shelf",
    )
    baseline_df = bm25_search(*search_args)
    assert "HashAggregate" not in physical_plan(baseline_df)
    monkeypatch.setattr(keyword_search, "_BLOCK_POSTINGS", 40)
    monkeypatch.setattr(keyword_search, "_BLOCK_TERMS", 12)
    assert_rows(bm25_search(*search_args), rows_of(baseline_df))


@pytest.mark.parametrize("groups", [[], ["shelf"]])
def test_task_load_exceeds_allocation_by_at_most_one_tile(spark, groups):
    def report_task_load(query_block, item_block):
        partition_id = TaskContext.get().partitionId()
        return pa.table(
            {"query": [0], "item": [partition_id], "score": [float(len(item_block))]}
        )

    query_input = BlockInput(
        spark.range(3).selectExpr("id AS query", "id AS shelf"), ["query"], 1_000
    )
    item_input = BlockInput(
        spark.range(30_000).selectExpr("id AS item", "least(id % 10, 2) AS shelf"),
        ["item"],
        500,
    )
    tiles_df = search_tiles(
        query_input,
        item_input,
        groups,
        report_task_load,
        SearchConfig(["query"], "item", 1_000),
    )
    rows_per_task = [
        row_count for _, row_count in tiles_df.groupBy("item").sum("score").collect()
    ]
    assert sum(rows_per_task) == 30_000
    assert max(rows_per_task) < 3.5 * item_input.block_rows


@pytest.fixture
def sent_per_task(monkeypatch):
    """Record how many rows each task sends to tiles, first for the query side and then for the item side."""
    counts, original_method = [], TaskAllocation.dealt

    def record_counts(allocation, df, *args):
        counts.append(
            [
                row_count
                for _, row_count in df.select(F.spark_partition_id())
                .groupBy(1)
                .count()
                .collect()
            ]
        )
        return original_method(allocation, df, *args)

    monkeypatch.setattr(TaskAllocation, "dealt", record_counts)
    return counts


def test_postings_per_task_are_bounded_regardless_of_compression(spark, sent_per_task):
    def create_repeated_text_df(count, key):
        text = " ".join(f"w{n}" for n in range(100))
        return spark.range(count, numPartitions=1).selectExpr(
            f"id AS {key}", "0 AS shelf", f"'{text}' AS text"
        )

    config = SearchConfig(["query"], "item", 3, ["shelf"])
    with tuned(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        hits_df = bm25_search(
            create_repeated_text_df(1, "query"),
            build_postings(create_repeated_text_df(2_000, "item")),
            config,
            "shelf",
        )
        assert_rows(hits_df.select("place", "item"), [(1, 0), (2, 1), (3, 2)])
    _, posting_counts = sent_per_task
    assert sum(posting_counts) == 200_000
    assert max(posting_counts) <= 2**16


@pytest.mark.parametrize(("query_blocks", "item_blocks"), [(1, 24), (24, 1), (6, 6)])
def test_input_replication_is_spread_across_tasks(
    spark, sent_per_task, query_blocks, item_blocks
):
    def create_input(num_blocks, key):
        return BlockInput(
            spark.range(1_000 * num_blocks, numPartitions=1).toDF(key), [key], 1_000
        )

    def count_pairs(query_block, item_block):
        return pa.table(
            {
                "query": [0],
                "item": [0],
                "score": [float(len(query_block) * len(item_block))],
            }
        )

    inputs = create_input(query_blocks, "query"), create_input(item_blocks, "item")
    tiles_df = search_tiles(
        *inputs, [], count_pairs, SearchConfig(["query"], "item", 1_000)
    )
    assert_rows(tiles_df.agg(F.sum("score")), [(1e6 * query_blocks * item_blocks,)])
    replicated_counts = [
        counts
        for counts, replicas in zip(
            sent_per_task, (item_blocks, query_blocks), strict=True
        )
        if replicas > 1
    ]
    assert max(map(max, replicated_counts)) < 5_000


def test_query_with_null_filter_searches_tiles_for_all_values(spark):
    def create_vector_df(key, count):
        rows = [
            (n, [None, "x", "y"][n % 3], [float(n % 4), float(n % 5)])
            for n in range(count)
        ]
        return create_df(spark, rows, f"{key} int, kind string, embedding array<float>")

    queries_df = create_vector_df("query", 18)
    items_df = create_vector_df("item", 40)
    config = VectorSearch(["query"], "item", 4, ["kind"])
    assert_rows(
        knn_search(queries_df, items_df, replace(config, block_rows=1)),
        rows_of(knn_search(queries_df, items_df, config)),
    )


@pytest.mark.parametrize("decimals", [1, 6])
def test_task_emits_top_k_per_query_across_batches(decimals):
    rng = np.random.default_rng(3)
    query_vectors, item_vectors = (
        rng.integers(-2, 3, (count, 3)).astype(float) for count in (300, 500)
    )
    query_vectors[0] = item_vectors[0] = 0
    queries = pa.table(
        {"query": np.arange(300), "embedding": to_list_array(query_vectors)}
    )
    items = pa.table(
        {"item": np.arange(500), "embedding": to_list_array(item_vectors)}
    ).take(rng.permutation(500))
    config = VectorSearch(["query"], "item", 5, decimals=decimals)
    hits = pa.Table.from_batches(
        vector_search._top_k_across_blocks(queries, items.to_batches(70), config)
    )
    norm_products = np.sqrt(
        np.outer(
            np.square(query_vectors).sum(axis=1), np.square(item_vectors).sum(axis=1)
        )
    )
    similarities = query_vectors @ item_vectors.T / np.maximum(norm_products, 1)
    assert (
        hits["item"].to_pylist()
        == np.argsort(-similarities.round(decimals), kind="stable")[:, :5]
        .ravel()
        .tolist()
    )
