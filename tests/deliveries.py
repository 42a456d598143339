"""Helpers that write small synthetic racing and article datasets to the landing zone in each job's input format."""

import json
import uuid
from pathlib import Path

from pitlake.plans.racing.schemas import ENTITY_COLUMNS
from pitlake.sources.messages import MESSAGE_SCHEMA
from tests.support import NOW, land_parquet


def land_csv(landing: Path, entity: str, *lines: str) -> None:
    (landing / entity).mkdir(exist_ok=True)
    (landing / entity / f"{uuid.uuid4().hex}.csv").write_text(
        "\n".join([",".join(ENTITY_COLUMNS[entity]), *lines])
    )


def land_results(landing: Path, first_offset: int, *results: tuple) -> None:
    """Write ``(result_id, race_id, driver_id, grid, position_order, points)`` tuples as JSON messages."""
    fields = ("resultId", "raceId", "driverId", "grid", "positionOrder", "points")
    payloads = (
        json.dumps(dict(zip(fields, result, strict=True), constructorId=10)).encode()
        for result in results
    )
    messages = [
        ("results", 0, offset, NOW, "10", payload)
        for offset, payload in enumerate(payloads, first_offset)
    ]
    land_parquet(landing / "messages", messages, MESSAGE_SCHEMA)


def land_season(landing: Path) -> None:
    """Write a season with one team, two drivers, one race, and an orphan result whose race has not arrived yet."""
    land_csv(landing, "circuits", "100,ring,The Ring,Town,Land,50.3,6.9,600")
    land_csv(landing, "constructors", "10,blue,Blue,Landish", "x,bad,No id,Landish")
    land_csv(
        landing,
        "drivers",
        "1,ann,44,ANN,Ann,Ash,1985-01-07,Landish,",
        "2,bo,7,BOB,Bo,Birch,1990-05-05,Landish,",
    )
    land_csv(landing, "races", "1,2020,1,100,Opener,2020-03-01,06:00:00")
    land_results(
        landing, 0, (1, 1, 1, 1, 1, 25), (2, 1, 2, 0, 2, 18), (3, 2, 1, 2, 3, 7.5)
    )


def land_article(
    landing: Path, fetch_id: int, page_id: int, revision_id: int, text: str
) -> None:
    ids = {"fetch_id": fetch_id, "page_id": page_id, "revision_id": revision_id}
    page = {
        "title": f"Page {page_id}",
        "category": "team",
        "url": f"https://example.org/{page_id}",
        "page_text": text,
    }
    (landing / f"{fetch_id}.json").write_text(json.dumps(ids | page, indent=2))
