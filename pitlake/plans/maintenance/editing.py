"""DML statements and schema migrations for stored tables."""

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import functions as F

from pitlake.functions.times import timestamp_literal
from pitlake.operators.edits import Insert, Statement
from pitlake.operators.schema import migrate_columns
from pitlake.sources.tables import CommitMarker, StoredTable

_RUN_PREFIX = "statements of "


def run_statements(
    table: StoredTable,
    change_feed: StoredTable,
    statements: Iterable[Statement],
    now: datetime,
    run_id: str,
) -> None:
    """Apply statements in order, committing each as a new version, and append their changes to a change feed.

    Retrying with the same ``run_id`` skips statements that were already committed. A run that failed mid-statement
    must be retried before another can start. Inserts only append files. Other statements rewrite the partitions
    that contain affected rows.
    """

    def get_commit_counts(stored_table: StoredTable) -> dict[str, int]:
        return {
            writer: count
            for writer, count in stored_table.pointer.marks.items()
            if writer.startswith(_RUN_PREFIX)
        }

    for writer, _ in (
        get_commit_counts(change_feed).items() - get_commit_counts(table).items()
    ):
        if writer != _RUN_PREFIX + run_id:
            raise RuntimeError(f"The {writer} stopped halfway; repeat that run first")
    for statement_number, statement in enumerate(statements, 1):
        marker = CommitMarker(_RUN_PREFIX + run_id, statement_number)
        if table.has(marker):
            continue
        df = table.read()
        version = sum(get_commit_counts(table).values()) + 1
        commit_columns = {
            "commit_version": F.lit(version).cast("bigint"),
            "committed_at": timestamp_literal(now),
        }
        changes = statement.changes(df)
        change_feed.append(changes.withColumns(commit_columns), marker)
        if isinstance(statement, Insert):
            table.append(statement.new_rows, marker)
        else:
            affected_partitions = table.partitions_of(changes)
            table.replace_partitions(
                affected_partitions,
                statement.apply(table.read(affected_partitions)),
                marker,
            )


def migrate_table(
    table: StoredTable, renames: Mapping[str, str], drop_columns: Iterable[str]
) -> None:
    """Rename and drop columns by rewriting the table. This is a no-op if the migration was already applied."""
    df = table.read()
    migrated = migrate_columns(df, renames, drop_columns)
    if migrated.columns != df.columns:
        table.replace(migrated)
