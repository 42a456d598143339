"""Jobs must produce the same rows and counts when tasks fail partway through and are retried."""

import pytest
from pyspark import TaskContext

from pitlake.operators.broadcasts import materialize_join_side
from pitlake.sources.files import export_json_shards
from tests.support import assert_rows

ROWS = [(n % 50, n % 7, n) for n in range(200)]


@pytest.fixture
def flaky_rows(spark):
    """Return ``ROWS`` as a DataFrame whose tasks fail on their first attempt, after emitting their rows."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("This task is lost")

    df = spark.range(0, len(ROWS), numPartitions=2).selectExpr(
        "id % 50 AS key", "id % 7 AS value", "id AS sent"
    )
    return df.mapInArrow(fail_once, df.schema)


def test_append_writes_each_row_exactly_once(lake, flaky_rows):
    lake.table("bronze.rows").append(flaky_rows)
    assert_rows(lake.read("bronze.rows"), ROWS)


def test_shards_and_checkpoints_do_not_drop_or_duplicate_rows(tmp_path, flaky_rows):
    assert_rows(export_json_shards(flaky_rows, str(tmp_path), 5).read(), ROWS)
    assert_rows(materialize_join_side(flaky_rows), ROWS)
