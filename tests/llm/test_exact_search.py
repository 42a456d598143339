import math
import operator

import numpy as np
import pytest

from pitlake.llm import queries
from pitlake.llm.exact_search import (
    TopKHits,
    Page,
    build_approximation_file,
    exact_top_k,
    prune_candidate_pages,
    compute_score_bounds,
)
from tests.llm.corpus import with_colliding_columns
from tests.support import (
    assert_matches_sql,
    assert_rows,
    data_dir,
    create_df,
    physical_plan,
)


def brute_force_search(query_rows, candidate_rows, k):
    hits = []
    for query_id, query in query_rows:
        scored = [
            (-sum(map(operator.mul, query, vector)), vec_id)
            for vec_id, vector in candidate_rows
            if vec_id != query_id
        ]
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return hits


@pytest.mark.parametrize(
    ("kind", "bits"), [("bigint", 8), ("bigint", 1), ("double", 4)]
)
def test_matches_brute_force_across_pages_and_blocks(spark, kind, bits):
    rng = np.random.default_rng(2)
    points = (
        rng.integers(-3, 4, (600, 6)) if kind == "bigint" else rng.normal(size=(600, 6))
    )
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    vectors_df = create_df(spark, rows, f"vec_id bigint, embedding array<{kind}>")
    pages_df = build_approximation_file(vectors_df, bits, page_components=150)
    hits_df = exact_top_k(
        vectors_df.where("vec_id % 10 = 0"), pages_df, k=7, queries_per_task=25
    )
    assert_rows(hits_df, brute_force_search(rows[::10], rows, 7))


def test_page_search_reads_few_exact_vectors():
    points = np.random.default_rng(3).normal(size=(5_000, 32))
    hits_per_query = [TopKHits(10, np.float64) for _ in range(20)]
    Page.of(np.arange(5_000), points, 8).search(
        points[:20], points, hits_per_query, None
    )
    for query, hits in zip(points, hits_per_query, strict=False):
        assert hits.ids.tolist() == np.argsort(-points @ query)[:10].tolist()
        assert hits.vectors_read < 50


def test_bounds_scan_skips_exact_vectors_and_prunes_most_pages(spark):
    rows = list(enumerate(np.random.default_rng(4).normal(size=(6_000, 7)).tolist()))
    vectors_df = create_df(spark, rows, "vec_id bigint, embedding array<double>")
    pages_df = build_approximation_file(vectors_df, page_components=240)
    bounds_df = compute_score_bounds(
        vectors_df.where("vec_id < 20").toDF("query_id", "embedding"),
        pages_df,
        3,
        True,
        8,
    )
    assert "cells" in physical_plan(bounds_df) and "exact" not in physical_plan(
        bounds_df
    )
    assert (
        pages_df.count() >= 200
        and 20 <= prune_candidate_pages(bounds_df, 3).count() < 20 * 20
    )


def test_integer_scores_stay_exact_beyond_double_precision(spark):
    rows = [(vec_id, [2**31, 2**30 + vec_id, 1]) for vec_id in range(1, 20)] + [
        (0, [2**31 - 1, 1, 1])
    ]
    vectors_df = create_df(spark, rows, "vec_id bigint, embedding array<bigint>")
    hits_df = exact_top_k(
        vectors_df.where("vec_id = 0"), build_approximation_file(vectors_df), 3
    )
    assert_rows(hits_df, brute_force_search(rows[-1:], rows, 3))


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [0.0, 0.0]),
        (3, [-1.0]),
        (4, []),
        (5, [1.0, 1.0, 9.0]),
    ]
    invalid_rows = [
        (None, [5.0, 5.0]),
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan, 1.0]),
        (9, [math.inf, 1.0]),
    ]
    vectors_df = with_colliding_columns(
        create_df(
            spark, valid_rows + invalid_rows, "vec_id bigint, embedding array<float>"
        )
    )
    assert_rows(
        exact_top_k(vectors_df, build_approximation_file(vectors_df), 10),
        brute_force_search(valid_rows[1:], valid_rows, 10),
    )


def test_supports_self_matches_and_empty_inputs(spark):
    vectors_df = create_df(spark, [(1, [2])], "vec_id int, embedding array<int>")
    assert_rows(
        exact_top_k(
            vectors_df, build_approximation_file(vectors_df), 2, skip_own_id=False
        ),
        [(1, 1, 1, 4)],
    )
    assert_rows(
        exact_top_k(vectors_df, build_approximation_file(vectors_df.limit(0)), 2), []
    )
    assert_rows(
        exact_top_k(vectors_df.limit(0), build_approximation_file(vectors_df), 2), []
    )


def test_query_matches_reference_sql(spark):
    folder = data_dir()
    assert_matches_sql(
        queries.highest_inner_products(spark, folder),
        folder,
        queries.HIGHEST_INNER_PRODUCTS_SQL,
    )
