"""Shared test helpers: DataFrame builders, DuckDB queries, order-insensitive assertions and failure injection."""

import os
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitlake.sources.filesystem import Folder

NOW = datetime(2026, 1, 1, tzinfo=UTC)


def data_dir(scale: str = "sf0.001") -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after 2025-01-01 00:00 UTC."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema))


def _sort_key(value: object) -> str:
    if isinstance(value, float):
        return f"{value + 0.0:.6g}"
    return (
        str([_sort_key(item) for item in value])
        if isinstance(value, (list, tuple))
        else str(value)
    )


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def rows_of(result: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples in a deterministic order, with timestamps in UTC."""
    return sorted(_to_tuples(result.toArrow()), key=_sort_key)


def assert_rows(result: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring row order and floating-point rounding error."""
    actual_rows = rows_of(result)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        if row != expected_row:
            assert row == tuple(
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
    assert len(actual_rows) == len(expected_rows)


def run_sql(data_path: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB, with each Parquet table in ``data_path`` registered as a view."""
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in Path(data_path).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{table}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(result: DataFrame, data_path: str, sql: str) -> None:
    expected = run_sql(data_path, sql)
    assert result.columns == expected.column_names
    assert_rows(result, _to_tuples(expected))


def physical_plan(result: DataFrame) -> str:
    """Return the physical plan as text. After an action on this same DataFrame, this is the final AQE plan."""
    return result._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture each DataFrame's plan before a write or checkpoint, since a materialized result's plan is only a scan."""
    plans = []
    write = ClassicDataFrame.write.fget
    checkpoint = ClassicDataFrame.checkpoint

    def record_plan(df: DataFrame) -> DataFrame:
        plans.append(physical_plan(df))
        return df

    with (
        mock.patch.object(
            ClassicDataFrame, "write", property(lambda df: write(record_plan(df)))
        ),
        mock.patch.object(
            ClassicDataFrame, "checkpoint", lambda df: checkpoint(record_plan(df))
        ),
    ):
        yield plans


def land_parquet(landing_dir: Path, rows: Iterable[Sequence], schema: str) -> None:
    """Write rows to a new Parquet file in the landing directory."""
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(
        arrow_table(rows, schema), landing_dir / f"{uuid.uuid4().hex}.parquet"
    )


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping_at(table: str) -> Iterator[None]:
    """Fail the enclosed job after it writes data files for ``layer.table`` but before it commits them."""
    create_text = Folder.create_text

    def create_text_or_fail(folder: Folder, name: str, text: str) -> None:
        if folder.path.endswith(table.replace(".", "/")):
            raise Stopped("Stopped by the test")
        create_text(folder, name, text)

    with mock.patch.object(Folder, "create_text", create_text_or_fail), pytest.raises(
        Exception, match="by the test"
    ):
        yield
