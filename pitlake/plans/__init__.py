"""Jobs and reports, one package per domain.

In each package, ``queries`` has the ``(spark, data_dir)`` entry points that run them on a directory of Parquet tables,
and ``sql`` has the equivalent plain SQL.
"""

from datetime import UTC, datetime

# Default current time for the query entry points. It is fixed so that results are reproducible.
AS_OF = datetime(2026, 1, 1, tzinfo=UTC)
