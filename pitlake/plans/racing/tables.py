"""Registry of racing lakehouse tables, derived from bronze and accessed by name.

``bronze.<entity>``      raw source rows
``typed.results``        all parsed result messages
``checked.<entity>``     typed rows to validate; for results, the latest message per result
``kept.<entity>``        rows that pass validation
``rejected.<entity>``    rows that fail validation, with their ``failed_rules``
``quarantine.<entity>``  rejected rows; for results, includes the raw payload
``silver.<entity>``      valid rows; for drivers, the SCD2 history
``gold.<table>``         the star schema, plus ``season_results``, the input to its three aggregates
"""

from collections.abc import Callable, Mapping
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from pitlake.lakehouse import Lakehouse
from pitlake.operators.history import build_history, current_values
from pitlake.operators.rules import Rules, filter_invalid_rows, enforce_rules
from pitlake.plans.racing import gold, inputs, silver
from pitlake.session import materialize_parquet, map_concurrently
from pitlake.sources.tables import CommitMarker

type Reader = Callable[[str], DataFrame]


class RacingTables:
    """Lazy DataFrames keyed by table name. Tables derived after ``pin`` or ``store`` reuse the materialized data."""

    def __init__(
        self,
        spark: SparkSession,
        read_bronze: Reader,
        rules: Mapping[str, Rules],
        constraints: Mapping[str, Rules] | None = None,
    ) -> None:
        self.rules = rules
        self.constraints = constraints or {}
        self._spark = spark
        self._bronze = read_bronze
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, now: datetime, **rule_overrides: Rules
    ) -> Self:
        """Use the raw tables and message log in ``data_dir`` as bronze. Rules can be overridden per entity."""

        def read_bronze(entity: str) -> DataFrame:
            if entity == "results":
                return inputs.messages(spark, data_dir)
            return inputs.raw_entity(spark, data_dir, entity).read()

        return cls(spark, read_bronze, silver.get_default_rules(now) | rule_overrides)

    def read(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames.setdefault(name, self._derive(*name.split(".")))
        return self._frames[name]

    def current_drivers(self) -> DataFrame:
        """The current versions of ``gold.dim_driver``, at a fraction of the cost of the whole history."""
        return current_values(self.read("kept.drivers"), silver.DRIVER_HISTORY)

    def provide(self, name: str, df: DataFrame) -> None:
        """Register ``df`` as the contents of a table that is maintained elsewhere."""
        self._frames[name] = df

    def pin(self, *names: str) -> Self:
        """Materialize tables to Parquet concurrently, so downstream readers can reuse them with column pruning."""
        self._frames |= map_concurrently(
            self._spark, lambda name: materialize_parquet(self.read(name)), names
        )
        return self

    def store(
        self, lake: Lakehouse, *names: str, mark: CommitMarker | None = None
    ) -> Self:
        """Overwrite the named tables concurrently, skipping those already committed with ``mark``.

        A table that violates its constraints is not written and raises ``QualityError``.
        """

        def overwrite_table(name: str) -> DataFrame:
            if name in self.constraints:
                enforce_rules(self.read(name), self.constraints[name], name)
            return lake.table(name).replace(self.read(name), mark).read()

        self._frames |= map_concurrently(self._spark, overwrite_table, names)
        return self

    def _derive(self, layer: str, table: str) -> DataFrame:
        read = self.read
        match layer, table:
            case "bronze", _:
                return self._bronze(table)
            case "typed", "results":
                return silver.parse_results(read("bronze.results"))
            case "checked", "results":
                return silver.build_result_candidates(
                    read("typed.results"), read("silver.races")
                )
            case "checked", _:
                return silver.build_entity_candidates(read(f"bronze.{table}"), table)
            case "kept", _:
                return silver.kept_rows(
                    read(f"checked.{table}"), table, self.rules[table]
                )
            case "rejected", _:
                return filter_invalid_rows(read(f"checked.{table}"), self.rules[table])
            case "quarantine", "results":
                return silver.with_payloads(
                    read("rejected.results"), read("bronze.results")
                )
            case "quarantine", _:
                return read(f"rejected.{table}")
            case "silver", "drivers":
                return build_history(read("kept.drivers"), silver.DRIVER_HISTORY)
            case "silver", _:
                return read(f"kept.{table}")
            case "gold", "fact_results":
                return gold.fact_results(read("silver.results"), read("silver.races"))
            case "gold", "season_results":
                return gold.season_results(
                    read("gold.fact_results"), read("gold.dim_race")
                )
            case "gold", _ if table in gold.DIMENSION_ENTITIES:
                return gold.build_dimension(
                    table, read(f"silver.{gold.DIMENSION_ENTITIES[table]}")
                )
            case "gold", _ if table in gold.AGGREGATE_KEYS:
                return gold.aggregate_results(
                    read("gold.season_results"), gold.AGGREGATE_KEYS[table]
                )
        raise KeyError(f"No racing table is named {layer}.{table}")
