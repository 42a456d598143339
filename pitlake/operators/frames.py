"""Small helpers for building and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of report or control rows whose size is known to the optimizer."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def inline_rows(
    column_names: Sequence[str], rows: Sequence[Sequence[object]]
) -> Column:
    """Build a generator column that emits ``rows``. Values may be columns, aggregates or Python literals.

    Using aggregates as values computes a multi-row report in a single scan.
    """
    return F.stack(
        F.lit(len(rows)), *(F.lit(value) for row in rows for value in row)
    ).alias(*column_names)


def with_columns_no_pushdown(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns so that downstream filters reuse them instead of recomputing them.

    Predicate pushdown through a projection inlines the projected expression into the filter, once per reference.
    Filters on a generator's output cannot be pushed down, so the columns are produced by a generator.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(expr.alias(name) for name, expr in exprs.items())))
        ),
    )
