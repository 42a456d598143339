from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from pitlake.functions.casts import parsed, parsed_or_fail, nullify_markers
from tests.support import assert_rows, create_df

VALID_CASTS = {
    "int": {"+03": 3, " 42 ": 42, "-2147483648": -(2**31)},
    "bigint": {"9223372036854775807": 2**63 - 1},
    "double": {"-37.8497": -37.8497, "1e1": 10.0, " 0.5": 0.5, "7": 7.0},
    "boolean": {"true": True, "FALSE": False},
    "date": {"2024-02-29": date(2024, 2, 29)},
    "time": {"06:00:00": "06:00:00", "23:59:59": "23:59:59"},
    "timestamp": {
        "2025-03-09T14:05:00.000250+02:00": datetime(2025, 3, 9, 12, 5, 0, 250, UTC),
        "2025-03-09T14:05-0130": datetime(2025, 3, 9, 15, 35, tzinfo=UTC),
        "2025-03-09 14:05:01.5": datetime(2025, 3, 9, 14, 5, 1, 500_000, UTC),
        "2025-03-09": datetime(2025, 3, 9, tzinfo=UTC),
    },
}
INVALID_CASTS = {
    "int": ["1.0", "1e1", "2147483648", "1\n", "\t1", "٣", "1 2"],
    "bigint": ["9223372036854775808", "1L"],
    "double": ["NaN", "Infinity", "1e999", "1d", "12,5", "0x1p3"],
    "boolean": ["yes", "1"],
    "date": [
        "2023-02-29",
        "2024",
        "2024-2-9",
        "07/01/1985",
        "2024-02-09T10:00",
        " 2024-02-09",
    ],
    "time": ["24:00:00", "6:00:00", "06:00"],
    "timestamp": ["1:36:12.345", "2025-13-01T00:00:00Z", "now"],
}


@pytest.mark.parametrize("sql_type", VALID_CASTS)
def test_parses_valid_strings_and_returns_null_otherwise(spark, sql_type):
    expected = VALID_CASTS[sql_type] | dict.fromkeys(
        [*INVALID_CASTS[sql_type], "", "\\N", "n/a", None]
    )
    df = create_df(spark, [(text,) for text in expected], "text string")
    assert_rows(df.select("text", parsed(F.col("text"), sql_type)), expected.items())


def test_unsupported_type_raises(spark):
    with pytest.raises(ValueError, match="decimal"):
        parsed(F.col("text"), "decimal")


def test_strict_parsing_accepts_null_and_reports_invalid_value(spark):
    strict_cast = parsed_or_fail(F.col("text"), "int")
    assert_rows(
        create_df(spark, [("1",), (None,)], "text string").select(strict_cast),
        [(1,), (None,)],
    )
    with pytest.raises(Exception, match="Not a valid int: pit"):
        create_df(spark, [("pit",)], "text string").select(strict_cast).collect()


def test_null_markers_become_null(spark):
    df = create_df(spark, [("\\N",), ("",), ("N",)], "text string")
    assert_rows(df.select(nullify_markers(F.col("text"))), [(None,), ("",), ("N",)])
