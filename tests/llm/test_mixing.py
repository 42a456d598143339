import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitlake.llm import mixing
from pitlake.llm.mixing import (
    fixed_weights,
    mix_sources,
    poisson_steps,
    compute_sampling_rates,
    tempered_weights,
)
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    edge_case_rows,
    create_text_df,
    with_colliding_columns,
)
from tests.support import assert_rows, create_df, rows_of

TARGET_WEIGHTS = fixed_weights({"web": 1, "books": 2, None: 1})


@pytest.fixture(scope="module")
def docs(spark):
    source_expr = "CASE WHEN id < 6000 THEN 'web' WHEN id < 7000 THEN 'books' WHEN id < 7500 THEN 'spam' END"
    return spark.range(8_000).selectExpr(
        "id AS doc_id", "lpad(id, 10, 'x') AS text", f"{source_expr} AS source"
    )


def test_sampling_rates_scale_source_sizes_to_target_shares(docs):
    expected = [
        ("web", 60_000, 0.25, 2 / 3),
        ("books", 10_000, 0.5, 8.0),
        (None, 5_000, 0.25, 8.0),
    ]
    assert_rows(
        compute_sampling_rates(docs, TARGET_WEIGHTS, epochs=2),
        [*expected, ("spam", 5_000, 0.0, 0.0)],
    )
    assert {
        rate
        for *_, rate in rows_of(
            compute_sampling_rates(docs, tempered_weights(1), size=F.lit(1))
        )
    } == {1.0}


@pytest.mark.parametrize("mean", [1e-9, 0.3, 7.0, 5_000.0])
def test_poisson_steps_match_exact_cdf(mean):
    min_count, cdf = poisson_steps(mean)
    pmf = [
        math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
        for k in range(min_count, min_count + len(cdf))
    ]
    assert cdf == pytest.approx(np.cumsum(pmf), abs=1e-9)


def test_copy_counts_match_inverse_cdf_of_document_hash(docs):
    rates = {
        source: rate
        for source, *_, rate in rows_of(compute_sampling_rates(docs, TARGET_WEIGHTS))
    }
    expected = []
    for doc_id, source, doc_hash in rows_of(
        docs.selectExpr("doc_id", "source", "xxhash64(5, doc_id, text)")
    ):
        residual, pmf, count = (
            (doc_hash % 2**64 >> 11) / 2**53,
            math.exp(-rates[source]),
            0,
        )
        while residual >= pmf:
            residual, pmf, count = (
                residual - pmf,
                pmf * rates[source] / (count + 1),
                count + 1,
            )
        expected += [(doc_id, copy_index) for copy_index in range(count)]
    assert_rows(
        mix_sources(docs, TARGET_WEIGHTS, seed=5).select("doc_id", "copy_index"),
        expected,
    )


def test_mix_is_deterministic_and_slices_match_target_shares(docs):
    mixed = mix_sources(docs, TARGET_WEIGHTS).toArrow()
    assert mixed == mix_sources(docs.repartition(7), TARGET_WEIGHTS).toArrow()
    assert mixed != mix_sources(docs, TARGET_WEIGHTS, seed=1).toArrow()
    assert mixed["shuffle_key"].to_pylist() == sorted(mixed["shuffle_key"].to_pylist())
    assert len(mixed) == pytest.approx(8_000, rel=0.04)
    for sample in (mixed[:2_000], mixed[-2_000:]):
        shares = {
            source: count / 2_000
            for source, count in Counter(sample["source"].to_pylist()).items()
        }
        assert shares == pytest.approx(
            {"web": 0.25, "books": 0.5, None: 0.25}, abs=0.04
        )


def test_partitions_scale_with_output_size_and_are_balanced(docs, monkeypatch):
    monkeypatch.setattr(mixing, "PARTITION_BYTES", 60_000)
    for epochs, num_partitions in [(1, 10), (3, 30)]:
        sizes = dict(
            rows_of(
                mix_sources(docs, TARGET_WEIGHTS, epochs)
                .groupBy(F.spark_partition_id())
                .count()
            )
        )
        assert sizes == pytest.approx(
            dict.fromkeys(range(num_partitions), 800), rel=0.15
        )


def test_handles_edge_case_rows(spark):
    docs = create_text_df(spark, edge_case_rows()).withColumn(
        "source", F.when(F.col("text") == "", "only empty texts")
    )
    mixed_df = mix_sources(
        with_colliding_columns(docs), tempered_weights(0.5), epochs=12
    )
    assert_colliding_columns_preserved(mixed_df)
    first_copies_df = mixed_df.where("copy_index = 0").select("doc_id", "text")
    assert_rows(first_copies_df, [row for row in edge_case_rows() if row[1] != ""])


def test_empty_input_and_unmatched_or_negative_weights(spark, docs):
    assert_rows(
        mix_sources(
            create_df(spark, [], "doc_id bigint, text string, source string"),
            TARGET_WEIGHTS,
        ),
        [],
    )
    assert_rows(mix_sources(docs, fixed_weights({"absent": 1})), [])
    with pytest.raises(ValueError, match="not negative"):
        fixed_weights({"web": -1})
