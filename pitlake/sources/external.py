"""Federated queries against tables in an external relational database."""

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlake.functions.columns import quoted
from pitlake.sources.filesystem import Folder
from pitlake.sources.parquet import ParquetTable

_CATALOG_CLASS = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"
# Read timestamps without a time zone as TIMESTAMP_NTZ to preserve their wall-clock value.
_DEFAULT_OPTIONS = {"fetchsize": "10000", "preferTimestampNTZ": "true"}


@dataclass(frozen=True)
class Connection:
    """Connection settings for a database schema. ``options`` are Spark JDBC options, e.g. ``user`` and ``password``."""

    url: str = field(repr=False)
    schema: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8


class JdbcDatabase:
    """A database registered as a Spark catalog, with column pruning and filter, aggregate and top-N pushdown."""

    def __init__(self, spark: SparkSession, connection: Connection) -> None:
        self.spark = spark
        self._connection = connection
        options = {"url": connection.url, **_DEFAULT_OPTIONS, **connection.options}
        # A session never reloads a catalog, so each set of options needs a unique catalog name.
        self.catalog = f"external_{hashlib.sha256(repr(sorted(options.items())).encode()).hexdigest()[:12]}"
        for name, value in options.items():
            spark.conf.set(f"spark.sql.catalog.{self.catalog}.{name}", value)
        spark.conf.set(f"spark.sql.catalog.{self.catalog}", _CATALOG_CLASS)
        self._schema = f"{self.catalog}.{quoted(connection.schema)}"

    def schema_names(self) -> list[str]:
        return sorted(
            row.namespace
            for row in self.spark.sql(f"SHOW NAMESPACES IN {self.catalog}").collect()
        )

    def table_names(self) -> list[str]:
        return sorted(
            row.tableName
            for row in self.spark.sql(f"SHOW TABLES IN {self._schema}").collect()
        )

    def table(self, name: str, partition_column: str | None = None) -> DataFrame:
        """Read a table. Given an integer ``partition_column``, read its ranges in parallel over several connections."""
        full_name = f"{self._schema}.{quoted(name)}"
        df = self.spark.table(full_name)
        if partition_column is None:
            return df
        [(low, high)] = df.select(
            F.min(partition_column), F.max(partition_column)
        ).collect()
        if low is None:
            return df
        return self.spark.read.options(
            partitionColumn=partition_column,
            lowerBound=low,
            upperBound=high,
            numPartitions=self._connection.max_connections,
        ).table(full_name)

    def preview(self, name: str, n: int) -> DataFrame:
        """Return up to ``n`` arbitrary rows. If the dialect lacks LIMIT, the cursor closes after one fetch of ``n``."""
        return (
            self.spark.read.option("fetchsize", n)
            .table(f"{self._schema}.{quoted(name)}")
            .limit(n)
        )


class FolderDatabase:
    """A database substitute backed by a folder of Parquet tables."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self._data_dir = data_dir

    def table_names(self) -> list[str]:
        return [
            name.removesuffix(".parquet")
            for name in Folder(self.spark, self._data_dir).names("*.parquet")
        ]

    def table(self, name: str, partition_column: str | None = None) -> DataFrame:
        """Read a table. ``partition_column`` is ignored because Spark splits file scans automatically."""
        return ParquetTable(self.spark, self._data_dir, name).read()

    def preview(self, name: str, n: int) -> DataFrame:
        return self.table(name).limit(n)


type Database = JdbcDatabase | FolderDatabase


def open_database(
    spark: SparkSession, connection: Connection | None, data_dir: str
) -> Database:
    """Open the JDBC database, or fall back to the Parquet tables in ``data_dir`` if no connection is given."""
    return (
        JdbcDatabase(spark, connection)
        if connection
        else FolderDatabase(spark, data_dir)
    )
