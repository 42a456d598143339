"""Streaming results must match batch results, regardless of arrival order or where a run is interrupted."""

import random

import pytest
from pitlake.sources.files import read_file_stream
from pitlake.streaming.drain import for_each_batch
from tests.support import at, land_parquet, physical_plan


def test_micro_batches_use_adaptive_query_execution_for_skew_handling(
    spark, landing, tmp_path
):
    plans = []
    land_parquet(landing, [(1,)], "id int")
    stream = read_file_stream(spark, str(landing), "parquet", "id int")
    for_each_batch(
        stream,
        str(tmp_path / "progress"),
        lambda batch_df, _: plans.append(physical_plan(batch_df.distinct())),
    )
    assert [plan.split()[0] for plan in plans] == ["AdaptiveSparkPlan"]
