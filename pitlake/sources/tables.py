"""Tables stored in plain Parquet folders, optionally one folder per partition.

Spark cannot overwrite files that it is reading, and an interrupted overwrite loses the table. Data is therefore
replaced by writing a new folder and then committing a small manifest that references it. Reads scan the folders in
the manifest. A table supports one writer at a time. Files are never deleted: ``unused_folders`` lists the folders
that a retention job can remove.
"""

import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitlake.operators.frames import create_local_dataframe
from pitlake.operators.merge import sync_scope, upsert
from pitlake.operators.schema import enforce_schema, evolved_schema
from pitlake.operators.shares import TaskAllocation
from pitlake.sources.filesystem import Folder, FileStats
from pitlake.sources.layouts import PARTITION, Layout

# Partition value for the single partition of a table without a layout.
UNPARTITIONED = ""


class CommitMarker(NamedTuple):
    """A writer's position, such as a streaming batch ID. Writes whose marker is already committed are skipped."""

    writer: str
    position: int


@dataclass(frozen=True)
class Manifest:
    """Table metadata, including the schema and partition folders. The highest-numbered manifest is the current one."""

    number: int = 0
    schema: dict = field(default_factory=dict)
    layout: Sequence | None = None
    folders: dict[str, str] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)


def _manifest_name(version: int) -> str:
    return f"pointer-{version:012d}.json"


class StoredTable:
    """A folder-backed table with atomic table and partition overwrites."""

    def __init__(
        self, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._format = file_format
        self._folder = Folder(spark, path)
        latest_name = self._folder.last_name("pointer-*.json")
        self._pointer = self._load(latest_name) if latest_name else Manifest()

    @property
    def pointer(self) -> Manifest:
        """The current manifest. Its number is 0 if the table does not exist."""
        while self._folder.exists(
            next_name := _manifest_name(self._pointer.number + 1)
        ):
            self._pointer = self._load(next_name)
        return self._pointer

    @property
    def schema(self) -> StructType:
        if not self.exists():
            raise FileNotFoundError(f"No table at {self.path}")
        return StructType.fromJson(self._pointer.schema)

    @property
    def layout(self) -> Layout | None:
        layout = self.pointer.layout
        return layout and Layout(*layout)

    @property
    def checkpoint(self) -> str:
        """The checkpoint location of the stream that writes to this table."""
        return f"{self.path}/checkpoint"

    def exists(self) -> bool:
        return self.pointer.number > 0

    def has(self, mark: CommitMarker | None) -> bool:
        """Return whether the write with this marker is already committed."""
        return (
            mark is not None
            and self.pointer.marks.get(mark.writer, mark.position - 1) >= mark.position
        )

    def partition_folders(self) -> dict[str, str]:
        return {
            partition: f"{self.path}/{name}"
            for partition, name in self.pointer.folders.items()
        }

    def folders(self) -> list[str]:
        """Return the data folders in the current manifest."""
        return list(self.partition_folders().values())

    def unused_folders(self) -> list[str]:
        """Return the unreferenced folders left by overwrites and incomplete writes."""
        written = (
            self._partitions_in(name).values() or [name]
            for name in self._folder.names("rows-*")
        )
        return sorted(
            {f"{self.path}/{name}" for names in written for name in names}
            - set(self.folders())
        )

    def footprints(self) -> dict[str, FileStats]:
        """Return the file count and size of each partition."""
        return {
            partition: self._folder.footprint(name)
            for partition, name in self.pointer.folders.items()
        }

    def footprint(self) -> FileStats:
        partition_stats = self.footprints().values()
        return FileStats(
            sum(stats.files for stats in partition_stats),
            sum(stats.bytes for stats in partition_stats),
        )

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the existing partitions that ``rows`` map to. Only the columns used for partitioning are required."""
        existing = self.pointer.folders
        layout = self.layout
        if not existing or not layout:
            return list(existing)
        [[partition_values]] = rows.select(F.collect_set(layout.partition())).collect()
        return sorted(existing.keys() & partition_values)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (all by default). Later writes do not affect the DataFrame."""
        schema = self.schema
        folders = self.partition_folders()
        paths = [
            folders[partition]
            for partition in (folders if partitions is None else partitions)
        ]
        if not paths:
            return create_local_dataframe(self.spark, [], schema.toNullable())
        return self.spark.read.load(
            paths, self._format, schema, recursiveFileLookup=True
        )

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions that ``rows`` map to."""
        return self.read(self.partitions_of(rows))

    def create(self, schema: StructType, layout: Layout | None = None) -> None:
        """Create an empty table if none exists. An existing table keeps its layout."""
        if not self.exists():
            self._point(None, schema=schema.jsonValue(), layout=layout)

    def replace(
        self,
        rows: DataFrame,
        mark: CommitMarker | None = None,
        *,
        layout: Layout | None = None,
        split_by: str | None = None,
    ) -> Self:
        """Overwrite the data, schema and layout. Files are split by the ``split_by`` column, which is not stored."""
        if not self.has(mark):
            schema = StructType(
                [
                    struct_field
                    for struct_field in rows.schema
                    if struct_field.name != split_by
                ]
            )
            folder = self._write(rows, layout, split_by)
            folders = self._partitions_in(folder) if layout else {UNPARTITIONED: folder}
            self._point(mark, schema=schema.jsonValue(), layout=layout, folders=folders)
        return self

    def replace_partitions(
        self,
        partitions: Collection[str],
        rows: DataFrame,
        mark: CommitMarker | None = None,
        allocation: TaskAllocation | None = None,
    ) -> None:
        """Overwrite ``partitions`` with ``rows``, which may also add new partitions. Other partitions are unchanged."""
        layout = self.layout
        unchanged = {
            partition: name
            for partition, name in self.pointer.folders.items()
            if partition not in partitions
        }
        folder = self._write(
            enforce_schema(rows, self.schema), layout, None, allocation
        )
        written = self._partitions_in(folder) if layout else {UNPARTITIONED: folder}
        if conflicts := written.keys() & unchanged.keys():
            raise ValueError(
                f"Some rows belong in partitions of {self.path} that were not read: {sorted(conflicts)}"
            )
        self._point(mark, folders=unchanged | written)

    def upsert(
        self, source: DataFrame, keys: Sequence[str], mark: CommitMarker | None = None
    ) -> None:
        """Upsert ``source``, rewriting only the affected partitions. ``source`` must be materialized."""
        if not self.has(mark):
            affected = self.partitions_of(source)
            self.replace_partitions(
                affected, upsert(self.read(affected), source, keys), mark
            )

    def sync_scope(
        self,
        source: DataFrame,
        scope: DataFrame,
        keys: Sequence[str],
        mark: CommitMarker | None = None,
        where: Column | None = None,
        loads: DataFrame | None = None,
    ) -> None:
        """Apply ``sync_scope``, rewriting only the partitions affected by ``scope``, which must be materialized.

        ``loads`` is used to size the write tasks. Each of its rows represents a group of rows in the synced table,
        and holds the columns used for partitioning plus ``load``, the fraction of a task's capacity the group needs.
        """
        if not self.has(mark):
            affected = self.partitions_of(scope)
            layout = self.layout
            allocation = (
                layout.shares(loads, scope) if layout and loads is not None else None
            )
            self.replace_partitions(
                affected,
                sync_scope(self.read(affected), source, scope, keys, where),
                mark,
                allocation,
            )

    def append(
        self, rows: DataFrame, mark: CommitMarker | None = None, *, evolve: bool = False
    ) -> None:
        """Append rows, creating the table if needed. ``evolve`` enables schema evolution (new columns, wider types).

        As with any Parquet append, completed files are moved into the table one at a time. If that is interrupted,
        retrying with the same commit marker moves the remaining files.
        """
        if self.has(mark):
            return
        if not self.exists():
            self.replace(rows, mark)
            return
        schema = evolved_schema(self.schema, rows.schema) if evolve else self.schema
        layout = self.layout
        staging_dir = f"rows-{(uuid.uuid5(uuid.NAMESPACE_OID, repr(mark)) if mark else uuid.uuid4()).hex}"
        if not self._folder.exists(staging_dir):
            self._folder.rename(
                self._write(enforce_schema(rows, schema), layout), staging_dir
            )
        if schema != self.schema:
            self._point(None, schema=schema.jsonValue())
        staged = (
            self._partitions_in(staging_dir) if layout else {UNPARTITIONED: staging_dir}
        )
        folders = self.pointer.folders
        for partition in staged.keys() & folders.keys():
            for file in self._folder.names(f"{staged[partition]}/part-*"):
                self._folder.rename(
                    f"{staged[partition]}/{file}", f"{folders[partition]}/{file}"
                )
        self._point(mark, folders=staged | folders)

    def _write(
        self,
        rows: DataFrame,
        layout: Layout | None,
        split_by: str | None = None,
        allocation: TaskAllocation | None = None,
    ) -> str:
        name = f"rows-{uuid.uuid4().hex}"
        writer = (layout.arranged(rows, allocation) if layout else rows).write
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.save(
            f"{self.path}/{name}",
            self._format,
            partitionBy=PARTITION if layout else split_by,
        )
        return name

    def _partitions_in(self, folder: str) -> dict[str, str]:
        return {
            name.partition("=")[2]: f"{folder}/{name}"
            for name in self._folder.names(f"{folder}/{PARTITION}=*")
        }

    def _load(self, name: str) -> Manifest:
        return Manifest(**json.loads(self._folder.read_text(name)))

    def _point(self, mark: CommitMarker | None, **changes: object) -> None:
        """Commit the next manifest version. Fails if another writer has committed since the manifest was last read."""
        markers = self._pointer.marks | ({mark.writer: mark.position} if mark else {})
        manifest = replace(
            self._pointer, number=self._pointer.number + 1, marks=markers, **changes
        )
        self._folder.create_text(
            _manifest_name(manifest.number), json.dumps(asdict(manifest))
        )
        self._pointer = manifest
