"""Overwrite named tables from CSV files or from DataFrames that pass constraint validation."""

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from pitlake.lakehouse import Lakehouse
from pitlake.operators.frames import create_local_dataframe
from pitlake.operators.rules import Rules, count_violations
from pitlake.session import map_concurrently
from pitlake.sources.files import read_csv

log = logging.getLogger(__name__)

_OUTCOME_SCHEMA = "table_name string, row_count bigint, violating_rows bigint, written boolean, broken array<string>"


def load_csv_folders(
    landing_dir: str, table_names: Iterable[str], lake: Lakehouse, layer: str
) -> None:
    """Overwrite the data and schema of each table ``<layer>.<name>`` with the CSV files in ``<landing_dir>/<name>``.

    The tables are published to the catalog so that other jobs can read them by name.
    """

    def load_table(name: str) -> None:
        lake.table(f"{layer}.{name}").replace(
            read_csv(lake.spark, f"{landing_dir}/{name}")
        )
        lake.publish(f"{layer}.{name}")

    map_concurrently(lake.spark, load_table, table_names)


def validate_and_publish(
    candidates: Mapping[str, DataFrame],
    constraints: Mapping[str, Rules],
    lake: Lakehouse,
    layer: str,
) -> DataFrame:
    """Overwrite each table whose candidate rows all satisfy its constraints, leaving the other tables unchanged.

    Constraints for tables not in ``candidates`` are ignored. Returns one row per table, with violated constraints
    listed in ``broken``. Each candidate is read twice, so it must not change between validation and the write.
    """

    def publish_if_valid(name: str) -> list[object]:
        violations = count_violations(candidates[name], constraints.get(name, {}))
        if violations.violating_rows:
            log.warning(
                "Refused %s.%s; rows per broken constraint: %s",
                layer,
                name,
                violations.by_rule,
            )
        else:
            lake.table(f"{layer}.{name}").replace(candidates[name])
        return [
            name,
            violations.row_count,
            violations.violating_rows,
            not violations.violating_rows,
            list(violations.by_rule),
        ]

    return create_local_dataframe(
        lake.spark,
        map_concurrently(lake.spark, publish_if_valid, candidates).values(),
        _OUTCOME_SCHEMA,
    )
