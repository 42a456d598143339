"""Append-only tables backed by the Structured Streaming file sink."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pitlake.operators.schema import enforce_schema
from pitlake.sources.filesystem import Folder
from pitlake.sources.tables import UNPARTITIONED
from pitlake.streaming.drain import BatchProgress, run_available_now


class StreamTable:
    """An append-only table with exactly-once writes from a single stream, also usable as a streaming source."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._folder = Folder(spark, path)
        self._rows = f"{self.path}/rows"

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(json.loads(self._folder.read_text("schema.json")))

    def exists(self) -> bool:
        return self._folder.exists("schema.json")

    def partition_folders(self) -> dict[str, str]:
        return {UNPARTITIONED: self._rows}

    def folders(self) -> list[str]:
        return [self._rows]

    def batches(self) -> int:
        """Return the number of batches committed by the sink, used to detect new data."""
        log_files = self._folder.names("rows/_spark_metadata/[0-9]*")
        return max((int(name.partition(".")[0]) + 1 for name in log_files), default=0)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self._rows)

    def follow(self) -> DataFrame:
        """Read the table as a streaming DataFrame."""
        return self.spark.readStream.schema(self.schema).parquet(self._rows)

    def fill(self, stream_df: DataFrame) -> list[BatchProgress]:
        """Append new rows from ``stream_df``. The first run saves the schema and later runs enforce it."""
        if self.exists():
            stream_df = enforce_schema(stream_df, self.schema)
        else:
            self._folder.make("rows")
            self._folder.create_text("schema.json", stream_df.schema.json())
        return run_available_now(
            stream_df.writeStream.format("parquet").option("path", self._rows),
            f"{self.path}/checkpoint",
        )
