from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from pitlake.functions.times import (
    age_in_days,
    timestamp_literal,
    format_iso_timestamp,
    utc_date,
    in_time_range,
)
from tests.support import NOW, assert_rows, at, create_df


def test_date_functions_use_utc(spark):
    df = create_df(
        spark, [(datetime(2025, 12, 30, 0, 0, 0, 999_999, UTC),)], "time timestamp"
    )
    time_col = F.col("time")
    result_df = df.select(
        utc_date(time_col), format_iso_timestamp(time_col), age_in_days(time_col, NOW)
    )
    assert_rows(result_df, [(date(2025, 12, 30), "2025-12-30T00:00:00Z", 2.0)])


def test_time_range_includes_start_and_excludes_end(spark):
    df = create_df(spark, [(at(n),) for n in range(4)], "time timestamp")
    assert_rows(
        df.where(in_time_range(F.col("time"), at(1), at(3))), [(at(1),), (at(2),)]
    )
    assert df.where(in_time_range(F.col("time"), None, None)).count() == 4


def test_timestamp_literal_rejects_naive_datetime(spark):
    with pytest.raises(ValueError, match="no time zone"):
        timestamp_literal(NOW.replace(tzinfo=None))
