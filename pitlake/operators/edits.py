"""UPDATE, DELETE and INSERT as DataFrame operations. Each provides the resulting table and its change records."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlake.functions.columns import Expression, as_column, column, is_true, struct_of
from pitlake.operators.changes import change_rows
from pitlake.operators.schema import SchemaMismatchError, enforce_schema


@dataclass(frozen=True)
class Update:
    """Update the rows that match a condition. All assignments are evaluated against the original row."""

    where: Expression
    assignments: Mapping[str, Expression]

    def apply(self, df: DataFrame) -> DataFrame:
        condition = as_column(self.where)
        new_values = self._new_values(df)
        return df.withColumns(
            {
                name: F.when(condition, value).otherwise(column(name))
                for name, value in new_values.items()
            }
        )

    def changes(self, df: DataFrame) -> DataFrame:
        new_values = self._new_values(df)
        postimage = F.struct(
            *(new_values.get(name, column(name)).alias(name) for name in df.columns)
        )
        return change_rows(df.where(self.where), struct_of(df.columns), postimage)

    def _new_values(self, df: DataFrame) -> dict[str, Column]:
        if unknown_cols := self.assignments.keys() - set(df.columns):
            raise SchemaMismatchError(
                f"unknown column {', '.join(sorted(unknown_cols))}"
            )
        dtypes = dict(df.dtypes)
        return {
            name: as_column(value).cast(dtypes[name])
            for name, value in self.assignments.items()
        }


@dataclass(frozen=True)
class Delete:
    """Delete the rows that match a condition. Rows where the condition is null are kept."""

    where: Expression

    def apply(self, df: DataFrame) -> DataFrame:
        return df.where(~is_true(as_column(self.where)))

    def changes(self, df: DataFrame) -> DataFrame:
        return df.where(self.where).withColumn("change_type", F.lit("delete"))


@dataclass(frozen=True)
class Insert:
    """Append rows, filling missing columns with null."""

    new_rows: DataFrame

    def apply(self, df: DataFrame) -> DataFrame:
        return df.unionByName(enforce_schema(self.new_rows, df.schema))

    def changes(self, df: DataFrame) -> DataFrame:
        return enforce_schema(self.new_rows, df.schema).withColumn(
            "change_type", F.lit("insert")
        )


type Statement = Update | Delete | Insert
