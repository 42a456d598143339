"""Sums and counts over multiple tables, computed in a single aggregation."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlake.functions.columns import Expression, as_column
from pitlake.operators.frames import inline_rows, union_by_name


class MetricAggregator:
    """Collects a report's metrics and computes them together, with one scan per DataFrame and a single small shuffle.

    ``sum`` and ``count`` return aggregate expressions for use in the rows passed to ``report``.
    """

    def __init__(self) -> None:
        self._amounts: dict[DataFrame, list[Column]] = defaultdict(list)

    def sum(self, df: DataFrame, amount: Expression) -> Column:
        """Register and return the sum of a numeric or boolean expression, as a double. Empty input sums to 0."""
        amounts = self._amounts[df]
        amount_col = f"amount_{len(amounts)}"
        amounts.append(as_column(amount).cast("double").alias(amount_col))
        is_from_df = F.col("part") == list(self._amounts).index(df)
        return F.coalesce(F.sum(F.when(is_from_df, F.col(amount_col))), F.lit(0.0))

    def count(self, df: DataFrame, condition: Expression = "true") -> Column:
        """Register and return the count of rows that satisfy a condition."""
        return self.sum(df, condition).cast("bigint")

    def report(
        self, column_names: Sequence[str], report_rows: Sequence[Sequence[object]]
    ) -> DataFrame:
        """Compute all registered metrics and return ``report_rows`` as a DataFrame with ``column_names``."""
        tagged_dfs = (
            df.select(F.lit(n).alias("part"), *self._amounts[df])
            for n, df in enumerate(self._amounts)
        )
        return union_by_name(tagged_dfs).select(inline_rows(column_names, report_rows))
