"""Access to named tables stored under a common root directory."""

import re

from pyspark.sql import DataFrame, SparkSession

from pitlake.functions.columns import quoted
from pitlake.session import new_scratch_path
from pitlake.sources.catalog import register, sql_string_literal
from pitlake.sources.filesystem import Folder
from pitlake.sources.tables import UNPARTITIONED, StoredTable
from pitlake.streaming.tables import StreamTable


class Lakehouse:
    """Tables named ``layer.table``, stored at ``root/layer/table``. The root defaults to a new shared scratch path."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (root or new_scratch_path(spark)).rstrip("/")

    def _path(self, name: str) -> str:
        if not re.fullmatch(r"\w[\w$-]*\.\w[\w$ -]*", name):
            raise ValueError(f"A table name looks like layer.table, not {name!r}")
        return f"{self.root}/{name.replace('.', '/')}"

    def table(self, name: str) -> StoredTable:
        """Return a table that supports overwrite, append and merge."""
        return StoredTable(self.spark, self._path(name))

    def stream_table(self, name: str) -> StreamTable:
        """Return a table that a streaming query appends to."""
        return StreamTable(self.spark, self._path(name))

    def find(self, name: str) -> StoredTable | StreamTable:
        """Look up a stored or streaming table by name, defaulting to a stored table if neither exists."""
        table = self.table(name)
        if table.exists():
            return table
        stream_table = self.stream_table(name)
        return stream_table if stream_table.exists() else table

    def read(self, name: str) -> DataFrame:
        return self.find(name).read()

    def layer(self, layer: str) -> dict[str, StoredTable | StreamTable]:
        """Return the existing tables in a layer, keyed by unqualified name."""
        tables = {
            name: self.find(f"{layer}.{name}")
            for name in Folder(self.spark, f"{self.root}/{layer}").names()
        }
        return {name: table for name, table in tables.items() if table.exists()}

    def view(self, name: str) -> DataFrame:
        """Register a table's current snapshot as the temporary view ``layer_table`` and return that view."""
        view_name = re.sub(r"\W", "_", name)
        self.read(name).createOrReplaceTempView(view_name)
        return self.spark.table(view_name)

    def publish(self, name: str) -> DataFrame:
        """Register a table's current snapshot in the Spark catalog as ``layer.table`` and return the catalog table.

        The table is visible to every session that shares the catalog. Republish after each write; dependent views
        pick up the change. A partitioned table exposes one extra column.
        """
        table, (layer, table_name) = self.find(name), name.split(".")
        schema = table.schema
        qualified_name = f"{quoted(layer)}.{quoted(table_name)}"
        location = sql_string_literal(
            Folder(self.spark, f"{self.root}/{layer}").address
        )
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quoted(layer)} LOCATION {location}"
        )
        partition_paths = table.partition_folders()
        if not partition_paths:
            partition_paths = {UNPARTITIONED: f"{table.path}/empty"}
            Folder(self.spark, partition_paths[UNPARTITIONED]).make()
        register(self.spark, qualified_name, schema, partition_paths)
        return self.spark.read.table(qualified_name)
