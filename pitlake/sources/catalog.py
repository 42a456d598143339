"""Spark catalog integration: register stored tables as external tables, and merge into catalog-managed tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitlake.functions.columns import all_of, column, quoted
from pitlake.operators.frames import create_local_dataframe
from pitlake.sources.filesystem import Folder
from pitlake.sources.layouts import PARTITION, Layout
from pitlake.sources.tables import UNPARTITIONED, CommitMarker

# Table property that identifies a table as registered by pitlake and stores its column DDL.
_COLUMNS_PROPERTY = "pitlake.columns"


def register(
    spark: SparkSession, name: str, schema: StructType, folders: Mapping[str, str]
) -> None:
    """Register ``name`` as an external Parquet table, with ``folders`` mapping each partition to its location.

    The table is recreated only if its columns changed. Data files are not modified, and a table that pitlake did not
    register is never replaced.
    """

    def location_clause(folder: str) -> str:
        return f"LOCATION {sql_string_literal(Folder(spark, folder).address)}"

    columns_ddl = schema.toNullable().toDDL()
    if UNPARTITIONED in folders:
        storage = f"OPTIONS (recursiveFileLookup true) {location_clause(folders[UNPARTITIONED])}"
    else:
        columns_ddl = f"{columns_ddl}, {PARTITION} string"
        storage = f"PARTITIONED BY ({PARTITION}) {location_clause(min(folders.values()).rpartition('/')[0])}"

    if spark.catalog.tableExists(name):
        existing_ddl = dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(
            _COLUMNS_PROPERTY
        )
        if existing_ddl is None:
            raise FileExistsError(
                f"The catalog has a table {name} that was not published from a lakehouse"
            )
        if existing_ddl != columns_ddl:
            spark.sql(f"DROP TABLE {name}")
    properties = (
        f"TBLPROPERTIES ('{_COLUMNS_PROPERTY}' = {sql_string_literal(columns_ddl)})"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING parquet {storage} {properties}"
    )

    if UNPARTITIONED in folders:
        spark.sql(f"ALTER TABLE {name} SET {location_clause(folders[UNPARTITIONED])}")
    else:
        existing_partitions = {
            spec.partition("=")[2]
            for [spec] in spark.sql(f"SHOW PARTITIONS {name}").collect()
        }
        for partition in sorted(existing_partitions | folders.keys()):
            spec = f"PARTITION ({PARTITION} = {sql_string_literal(partition)})"
            if partition not in folders:
                spark.sql(f"ALTER TABLE {name} DROP {spec}")
            else:
                alter_clause = (
                    f"{spec} SET" if partition in existing_partitions else f"ADD {spec}"
                )
                spark.sql(
                    f"ALTER TABLE {name} {alter_clause} {location_clause(folders[partition])}"
                )
    spark.catalog.refreshTable(name)


def sql_string_literal(text: str) -> str:
    """Quote and escape ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class CatalogTable:
    """An alternative merge target to ``StoredTable``, for catalogs that support ``MERGE INTO``.

    Use it when keys are so scattered that every batch would rewrite most partitions. It stores no commit markers, so
    it suits merges that are idempotent when the latest batch is replayed: plain upserts and ``UpsertRule``.
    """

    spark: SparkSession
    name: str
    checkpoint: str

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def has(self, mark: CommitMarker | None) -> bool:
        return False

    def create(self, schema: StructType, layout: Layout | None = None) -> None:
        """Create the table if it does not exist. ``layout`` is ignored because the catalog manages the layout."""
        if not self.exists():
            create_local_dataframe(self.spark, [], schema.toNullable()).writeTo(
                self.name
            ).create()

    def read(self) -> DataFrame:
        return self.spark.read.table(self.name)

    def read_near(self, rows: DataFrame) -> DataFrame:
        return self.read()

    def upsert(
        self, source: DataFrame, keys: Sequence[str], mark: CommitMarker | None = None
    ) -> None:
        merge_condition = all_of(
            F.col(f"{self.name}.{quoted(key)}") == column("incoming", key)
            for key in keys
        )
        merge = source.alias("incoming").mergeInto(self.name, merge_condition)
        merge.whenMatched().updateAll().whenNotMatched().insertAll().merge()
