from pathlib import Path
from unittest import mock

import pytest

from pitlake.session import (
    new_scratch_path,
    materialize,
    map_concurrently,
    run_concurrently,
    get_shared_folder,
)


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert len(set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints) == 1
    assert materialized_df.count() == 3
    assert Path(new_scratch_path(spark)).parent == checkpoint_dir


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)


def test_concurrent_jobs_return_results_and_propagate_errors(spark):
    assert map_concurrently(
        spark, lambda name: spark.range(len(name)).count(), ["a", "abc"]
    ) == {"a": 1, "abc": 3}
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
