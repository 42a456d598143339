"""Externally produced input tables, each stored as a ``<name>.parquet`` file or folder."""

from pyspark.sql import DataFrame, SparkSession

from pitlake.sources.filesystem import Folder, FileStats


class ParquetTable:
    """A read-only table in a data folder. An explicit schema avoids a schema inference job."""

    def __init__(
        self, spark: SparkSession, data_dir: str, name: str, schema: str | None = None
    ) -> None:
        self.spark = spark
        self._data_dir = data_dir.rstrip("/")
        self._file = f"{name}.parquet"
        self._schema = schema

    def folders(self) -> list[str]:
        return [f"{self._data_dir}/{self._file}"]

    def footprint(self) -> FileStats:
        return Folder(self.spark, self._data_dir).footprint(self._file)

    def read(self) -> DataFrame:
        return self.spark.read.load(self.folders(), "parquet", self._schema)

    def follow(self) -> DataFrame:
        """Read the table as a streaming DataFrame."""
        # The file stream source accepts a single file only if its path is a glob.
        return self.spark.readStream.schema(self._schema or self.read().schema).parquet(
            f"{self._data_dir}/{{{self._file}}}"
        )
