"""Volume monitoring: log each table's row count over time and detect drops."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlake.functions.times import timestamp_literal
from pitlake.operators.monitoring import VOLUME_ALERT_PERCENT, volume_change
from pitlake.operators.rules import QualityError
from pitlake.sources.tables import StoredTable


def _append(log: StoredTable, entries_df: DataFrame) -> None:
    """Append entries with a sequence number, because two builds may share the same timestamp."""
    log.append(
        entries_df.withColumn(
            "append_number", F.lit(log.pointer.number + 1).cast("bigint")
        )
    )


def log_volume(log: StoredTable, name: str, rows: DataFrame, now: datetime) -> None:
    """Append a table's row count to the log."""
    _append(
        log,
        rows.select(F.lit(name), F.count("*"), timestamp_literal(now)).toDF(
            "table_name", "row_count", "logged_at"
        ),
    )


def log_and_alert(
    log: StoredTable,
    entries_df: DataFrame,
    threshold_percent: float = VOLUME_ALERT_PERCENT,
) -> DataFrame:
    """Append ``(table_name, row_count, logged_at)`` entries, then compare each table's two latest logged counts."""
    _append(log, entries_df)
    return volume_change(log.read(), threshold_percent)


def validate_volume_change(
    log: StoredTable, threshold_percent: float = VOLUME_ALERT_PERCENT
) -> DataFrame:
    """Return each table's volume change, or raise ``QualityError`` listing tables whose drop exceeds the threshold."""
    changes_df = volume_change(log.read(), threshold_percent)
    if flagged_tables := sorted(
        row.table_name for row in changes_df.where("alert").collect()
    ):
        raise QualityError(
            f"The volume of {', '.join(flagged_tables)} fell by more than {-threshold_percent}%"
        )
    return changes_df
