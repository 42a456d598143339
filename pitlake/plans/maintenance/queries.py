"""Maintenance queries over a directory of Parquet tables. Results go under ``output`` or a new shared directory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from pitlake.lakehouse import Lakehouse
from pitlake.plans.maintenance.editing import migrate_table
from pitlake.plans.maintenance.layout import cluster
from pitlake.plans.maintenance.profiling import profile
from pitlake.plans.racing import inputs
from pitlake.plans.racing.schemas import RESULT_COLUMNS, RESULT_IDS
from pitlake.sources.files import export_json_shards
from pitlake.sources.parquet import ParquetTable

RAW_LAYER = (
    "result_messages",
    "raw_races",
    "raw_circuits",
    "raw_constructors",
    "raw_drivers",
    "pushed_results",
)
DRIVER_RENAMES = {"dob": "date_of_birth"}
_FILE_NAME = "_metadata.file_path AS file_name"


def profile_tables(
    spark: SparkSession, data_dir: str, names: Sequence[str] = RAW_LAYER
) -> DataFrame:
    """Return each table's row count, column count, null counts per column, size and last modification time."""
    return profile({name: ParquetTable(spark, data_dir, name) for name in names})


def shard_results_to_json(
    spark: SparkSession, data_dir: str, output: str | None = None, files: int = 1_000
) -> DataFrame:
    """Export the pushed results as evenly sized JSON Lines shards and return each row with its file path."""
    results_df = inputs.pushed_results(spark, data_dir).read().select(*RESULT_COLUMNS)
    export = export_json_shards(
        results_df, f"{Lakehouse(spark, output).root}/result_shards", files
    )
    return export.read().selectExpr(
        *RESULT_IDS, "finish_position", "points", "time_text", _FILE_NAME
    )


def cluster_results(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    columns: Sequence[str] = ("race_id", "driver_id"),
) -> DataFrame:
    """Write the pushed results clustered by ``columns`` and return each row with its file path."""
    target = Lakehouse(spark, output).table("silver.clustered_results")
    cluster(inputs.pushed_results(spark, data_dir), target, columns)
    return target.read().selectExpr(
        "result_id", "race_id", "driver_id", "points", "produced_at", _FILE_NAME
    )


def migrate_driver_columns(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    renames: Mapping[str, str] = DRIVER_RENAMES,
    drops: Sequence[str] = ("url",),
) -> DataFrame:
    """Rename and drop columns in ``raw.drivers``, initializing the table from ``data_dir`` on the first run."""
    lake = Lakehouse(spark, output)
    table = lake.table("raw.drivers")
    if not table.exists():
        table.replace(inputs.raw_entity(spark, data_dir, "drivers").read())
    migrate_table(table, renames, drops)
    return lake.view("raw.drivers")
