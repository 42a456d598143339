import json
import os
from datetime import date

import pytest
from pitlake.streaming import discovery
from pitlake.streaming.discovery import (
    compute_field_coverage,
    ingest_evolving,
    ingest_inferred,
)
from tests.support import NOW, assert_rows, at, stopping_at

TYPES = {"id": "bigint", "born": "date"}


@pytest.fixture
def bronze(lake):
    return lake.stream_table("bronze.rows")


def test_inferred_schema_is_reused_across_runs(landing, bronze):
    assert ingest_inferred(str(landing), bronze, NOW) == []
    (landing / "a.json").write_text('{"points": 1, "name": "A"}\n{"points": 0.5}')
    ingest_inferred(str(landing), bronze, NOW)
    (landing / "b.json").write_text('{"points": "many", "name": 7}')
    ingest_inferred(str(landing), bronze, NOW)
    expected = [("A", 1.0, None), (None, 0.5, None), ("7", None, '{"points":"many"}')]
    assert_rows(bronze.read().select("name", "points", "rescued_data"), expected)


def test_inferred_fields_are_renamed_on_column_name_collision(landing, bronze):
    for n in range(2):
        (landing / f"{n}.json").write_text(
            json.dumps({"ID": n, "id": "x", "source_file": "own"})
        )
        ingest_inferred(str(landing), bronze, NOW)
    assert_rows(
        bronze.read().select("ID", "id_", "source_file_"),
        [(0, "x", "own"), (1, "x", "own")],
    )


def test_schema_evolution_adds_columns_after_interrupted_run(landing, lake):
    table = lake.table("bronze.rows")
    (landing / "none.json").write_text("oops")
    ingest_evolving(str(landing), table, at(0))
    (landing / "a.json").write_text('{"id": 1, "stops": null}')
    ingest_evolving(str(landing), table, at(1))
    (landing / "b.json").write_text(
        '{"id": "x", "stops": [1], "ID": true, "a.b": "", "source_file": "own"}'
    )
    with stopping_at("bronze.rows"):
        ingest_evolving(str(landing), table, at(2))
    ingest_evolving(str(landing), table, at(2))
    df = table.read().select("id", "stops", "ID_", "source_file_", "corrupt_line")
    assert_rows(
        df,
        [(*[None] * 4, "oops"), ("1", *[None] * 4), ("x", "[1]", "true", "own", None)],
    )
    new_field_coverage = [
        (name, at(2), 1, 3) for name in ("stops", "ID", "a.b", "source_file")
    ]
    assert_rows(
        compute_field_coverage(table), [("id", at(1), 2, 3), *new_field_coverage]
    )


@pytest.mark.parametrize("ingest", [ingest_evolving, ingest_inferred])
def test_record_with_too_many_fields_is_kept_raw_without_blocking_ingestion(
    landing, lake, bronze, ingest
):
    table = bronze if ingest is ingest_inferred else lake.table("bronze.evolving")
    wide_line = json.dumps({"id": "wide"} | {f"field{n}": n for n in range(5_000)})
    (landing / "a.json").write_text(f'{wide_line}\n{{"id": "good"}}')
    ingest(str(landing), table, NOW)
    assert_rows(
        table.read().select("id", "wide_line"), [("wide", wide_line), ("good", None)]
    )
    assert "field0" not in table.read().columns


def test_field_limit_keeps_most_frequent_fields_without_data_loss(
    landing, lake, monkeypatch
):
    monkeypatch.setattr(discovery, "MAX_FIELDS", 2)
    lines = ['{"z": 12345678901234567890.125}', '{"z": 1, "y": 2}', '{"y": 3, "a": 4}']
    (landing / "a.json").write_text("\n".join(lines))
    ingest_evolving(str(landing), lake.table("bronze.rows"), NOW)
    expected = [
        (None, "12345678901234567890.125", None),
        ("2", "1", None),
        ("3", None, lines[2]),
    ]
    assert_rows(lake.read("bronze.rows").select("y", "z", "wide_line"), expected)
