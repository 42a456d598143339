"""Datasets for end-to-end query tests: the smallest sample plus edge cases, and empty copies of the same tables.

All rows defined here, including the chat turns and the corrupted payloads, are synthetic test data.
"""

import json
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import data_dir

# Base ID for added rows: well outside the sample's ID range and a double's exact integer range.
ID = 2**60
# Added rows are dated in these months, on both sides of every cutoff that the queries use.
MONTHS = (2, 6, 8, 10, 12)
EDGE_CASE_STRINGS = (
    "",
    " ",
    " outer ",
    'a "quote", a comma',
    "back\\slash\\",
    "#hash",
    "Ünï 🏁",
    "￮",
    "tab\tbed",
    "a\nb",
    None,
)
NULL_MARKERS = (None, "\\N")
NUMERIC_STRINGS = (
    "+03",
    " 7 ",
    "1.0",
    "1e1",
    "-1",
    "0",
    "2147483648",
    "12,5",
    "NaN",
    "1d",
    "0x10",
    "٣",
    "",
    *NULL_MARKERS,
)


def _month_timestamp(n: int) -> datetime:
    return datetime(2025, MONTHS[n % len(MONTHS)], 1, 12, 0, 0, 250, tzinfo=UTC)


def _circuit_rows() -> list[dict]:
    return [
        *(
            {"circuit_id": str(ID + n), "lat": text, "lng": text, "alt": text}
            for n, text in enumerate(NUMERIC_STRINGS)
        ),
        *(
            {"circuit_id": str(ID + 50), "circuit_name": text}
            for text in (*EDGE_CASE_STRINGS, "a\r\nb", "a\rb", "\\N")
        ),
        {"circuit_id": str(ID), "lat": "90", "lng": "-180"},
        {"circuit_id": str(2**63), "lat": "1e999"},
    ]


def _race_rows() -> list[dict]:
    dates = (
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        "2024",
        " 2024-02-09",
        "2024-02-09T10:00",
    )
    times = ("23:59:59", "24:00:00", "6:00:00", "06:00", "06:00:00 ", None)
    defaults = {
        "season_year": "2024",
        "season_round": "1",
        "circuit_id": str(ID),
        "race_date": "2024-03-01",
    }
    return [
        *({**defaults, "race_id": str(ID + n)} for n in (0, *range(12))),
        *(
            {**defaults, "race_id": str(ID + 20 + n), "race_date": date}
            for n, date in enumerate(dates)
        ),
        *(
            {**defaults, "race_id": str(ID + 30 + n), "start_time": time}
            for n, time in enumerate(times)
        ),
        *(
            {**defaults, "race_id": str(ID + 40 + n), "season_round": text}
            for n, text in enumerate(NUMERIC_STRINGS)
        ),
        *(
            {**defaults, "race_id": str(ID + 1), "season_year": year}
            for year in ("1949", "2026", "2027")
        ),
    ]


def _driver_rows() -> list[dict]:
    return [
        *(
            {
                "driver_id": str(ID),
                "driver_number": text,
                "ingested_at": _month_timestamp(n),
            }
            for n, text in enumerate(NUMERIC_STRINGS)
        ),
        *(
            {
                "driver_id": str(ID + 1),
                "surname": text,
                "ingested_at": _month_timestamp(n),
            }
            for n, text in enumerate(EDGE_CASE_STRINGS)
        ),
        *(
            {
                "driver_id": str(ID + 5),
                "driver_code": code,
                "ingested_at": _month_timestamp(n),
            }
            for n, code in enumerate(NULL_MARKERS)
        ),
        {
            "driver_id": f" +0{ID + 2} ",
            "forename": None,
            "surname": None,
            "driver_code": None,
            "dob": "1500-03-01",
        },
    ]


def _result_payloads() -> list[str | None]:
    def make_payload(n: int, **overrides: object) -> str:
        ids = {
            "resultId": ID + n,
            "raceId": ID + n % 3,
            "driverId": ID + n % 4,
            "constructorId": ID + n % 2,
        }
        defaults = {
            "grid": n % 3,
            "positionText": "1",
            "positionOrder": 1,
            "points": 0.5,
            "laps": 50,
            "statusId": 1,
        }
        return json.dumps(ids | defaults | overrides, ensure_ascii=False)

    return [
        *(make_payload(n) for n in range(40)),
        *(make_payload(100 + n, grid=text) for n, text in enumerate(NUMERIC_STRINGS)),
        *(make_payload(200 + n, points=text) for n, text in enumerate(NUMERIC_STRINGS)),
        *(make_payload(300 + n, time=text) for n, text in enumerate(EDGE_CASE_STRINGS)),
        *(
            make_payload(400 + n, laps=value)
            for n, value in enumerate((True, 1.5, [1], {"a": 1}))
        ),
        make_payload(1, points=-1),
        make_payload(500, resultId=None),
        make_payload(501, raceId=ID - 1),
        make_payload(502, Grid="other case", **{"dotted.name": 1}),
        make_payload(503).replace(", ", ",\n"),
        f"  {make_payload(504)}  ",
        f"{make_payload(505)} trailing",
        f"{make_payload(506)},{make_payload(507)}",
        f"[{make_payload(508)}]",
        f"{make_payload(511)},null]",
        f"{make_payload(512)},{make_payload(513)}] junk",
        make_payload(509)[:-1],
        make_payload(510).replace('"', "'"),
        *("{}", "null", "17", '"text"', "", "  ", None),
    ]


def _message_rows() -> list[dict]:
    return [
        {
            "topic": topic,
            "msg_offset": ID + n,
            "sent_at": _month_timestamp(n),
            "payload": text and text.encode(),
        }
        for topic in ("results", "sprint_results", "Results")
        for n, text in enumerate(_result_payloads())
    ]


def _pushed_result_rows() -> list[dict]:
    def make_row(
        id_offset: int, source_file: str, month_index: int, **values: object
    ) -> dict:
        return {
            "result_id": ID + id_offset,
            "source_file": source_file,
            "produced_at": _month_timestamp(month_index),
            **values,
        }

    return [
        *(make_row(0, "a", 0, time_text=text) for text in (*EDGE_CASE_STRINGS, "\\N")),
        *(
            make_row(1, "a", 0, points=1.0),
            make_row(1, "z", 2, points=1.0),
            make_row(1, "é", 1, points=2.0, constructor_id=ID),
        ),
        *(make_row(2, "a", 1, grid=1), make_row(2, "z", 1, grid=2)),
        *(
            make_row(
                10 + n,
                "z",
                3,
                race_id=ID + n % 2,
                driver_id=ID + 2,
                grid=3,
                finish_position=None,
            )
            for n in range(12)
        ),
    ]


def _weather_rows() -> list[dict]:
    hourly_readings = (
        [0.1] * 24,
        [None] * 12 + [0.5] * 2,
        [1] * 12,
        [],
        [0] * 12 + [None],
        [0] * 12 + ["0.3"],
        None,
        "rain",
    )
    bodies = [
        *(
            json.dumps({"hourly": {"precipitation": readings}})
            for readings in hourly_readings
        ),
        '{"hourly": ',
        "[]",
        None,
    ]
    return [
        {"reply_id": ID + n, "race_id": ID + n, "http_status": 200, "reply_json": body}
        for n, body in enumerate(bodies)
    ]


def _change_feed_rows() -> list[dict]:
    change_histories = (
        [
            (0, "insert", "A"),
            (100, "delete", "A"),
            (101, "insert", "A"),
            (300, "update_postimage", None),
        ],
        [
            (150, "update_postimage", "A"),
            (151, "delete", "A"),
            (151, "insert", "B"),
            (700, "insert", "B"),
        ],
        [(5, "delete", "A"), (6, "INSERT", "A"), (7, "update_preimage", "A")],
        [
            (-3, "insert", None),
            (120, "update_postimage", ""),
            (130, "update_postimage", None),
        ],
    )
    return [
        {
            "customer_id": ID + id_offset,
            "commit_version": version,
            "committed_at": datetime.fromtimestamp(1_750_000_000 + version, UTC),
            "change_type": change_type,
            "first_name": name,
        }
        for id_offset, history in enumerate(change_histories)
        for version, change_type, name in history
    ]


def _fetch_rows() -> list[dict]:
    pages = (
        "== Only a heading ==",
        " Lead.\r\n\r\n\r\n=== Deep ===\nOne. Two! (Three)\n== NOTES ==\nx\n=== In ===\ny\n== B ===\nz",
        "Lead\n= Not one =\n== A ==\nfirst\n== A ==\nsecond\n======= Seven =======\nthird",
        "word " * 1_000,
        " ".join(f"Sentence number {n} ends here." for n in range(400)),
        " \n\t ",
        "",
    )
    defaults = {
        "title": "Awkward 🏁 page",
        "url": "https://example.org/page",
        "revision_id": 5,
        "fetch_run": 1,
    }
    rows = [
        {**defaults, "page_id": ID + n, "page_text": text}
        for n, text in enumerate(pages)
    ]
    rows += [
        {
            **defaults,
            "page_id": ID + 3,
            "page_text": " ",
            "revision_id": 7,
            "fetch_run": 2,
        },
        {
            **defaults,
            "page_id": ID + 3,
            "page_text": "Older, but later.",
            "revision_id": 6,
            "fetch_run": 3,
        },
        {
            **defaults,
            "page_id": ID + 4,
            "page_text": "Same revision again.",
            "fetch_run": 2,
            "fetched_at": "yesterday",
        },
        {**defaults, "page_id": ID + 9, "page_text": "No address.", "url": None},
    ]
    return [{**row, "fetch_id": ID + n} for n, row in enumerate(rows)]


def _question_rows() -> list[dict]:
    questions = (
        ("", None),
        ("?!", None),
        ("SENTENCE number 7 7", None),
        ("awkward page", "Team"),
        ("awkward page", ""),
    )
    return [
        {"question_id": ID + n, "question": text, "category": category}
        for n, (text, category) in enumerate(questions)
    ]


def _request_rows() -> list[dict]:
    prefix = f"{ID + 2}_400_000"
    chunk_id_lists = (
        None,
        [],
        [None, "gone"],
        [f"{prefix}2", f"{prefix}0", f"{prefix}1", f"{prefix}2"],
    )
    answers = (None, "", "I don't know.", "I don't know. Sorry", "🏁" * 130)
    return [
        {
            "request_id": f"r{n}-{m}",
            "retrieved_chunk_ids": ids,
            "answer": answer,
            "requested_at": _month_timestamp(4),
        }
        for n, ids in enumerate(chunk_id_lists)
        for m, answer in enumerate(answers)
    ]


def _turn_rows() -> list[dict]:
    turns = (
        (0, None, "user", "a"),
        (0, 1, "user", "　"),
        (0, 2, "User", "b"),
        (1, 0, None, "c"),
    )
    turns += ((2, 1, "user", " ￮"), (2, 1, "user", "🏁\n"), (2, 2, "user", None))
    return [
        {"conv_id": ID + n, "turn": turn, "role": role, "text": text}
        for n, turn, role, text in turns
    ]


def _chat_rows() -> list[dict]:
    options = (
        (None, None, 60),
        (None, None, 60),
        ("team", 200, 1),
        (None, 300, 5),
        ("", 400, 5),
        (None, 400, -1),
    )
    long_query = " ".join(
        pq.read_table(f"{data_dir()}/eval_questions.parquet")["question"].to_pylist()[
            :6
        ]
    )
    message = {"role": "user", "content": long_query}
    return [
        {
            **message,
            "message_id": ID + n,
            "chat_id": ID + n,
            "category": category,
            "chunk_size": size,
            "top_k": top_k,
        }
        for n, (category, size, top_k) in enumerate(options)
    ]


def _vectors() -> list[dict]:
    invalid_vectors = (
        None,
        [],
        [0.0] * 64,
        [1.0] * 63,
        [1.0] * 63 + [None],
        [float("nan")] * 64,
        [float("inf")] * 64,
    )
    rows = [{"embedding": vector} for vector in invalid_vectors]
    rows += [
        {"embedding": [1.0] * 64, "label": label}
        for label in (*[1] * 9, None, 777, 778, 778)
    ]
    return [{**row, "vec_id": ID + n} for n, row in enumerate(rows)]


def _edge_case_rows_by_table() -> dict[str, list[dict]]:
    """Return the edge-case rows for each table. Omitted columns default to the values in the table's first row."""
    return {
        "raw_circuits": _circuit_rows(),
        "raw_constructors": [
            {"constructor_id": str(ID), "constructor_name": name}
            for name in ("🏁", "￮", *NULL_MARKERS)
        ],
        "raw_races": _race_rows(),
        "raw_drivers": _driver_rows(),
        "result_messages": _message_rows(),
        "pushed_results": _pushed_result_rows(),
        "weather_replies": _weather_rows(),
        "access_roles": [
            {
                "user_email": "viewer01@example.org",
                "user_role": role,
                "constructor_id": constructor_id,
            }
            for role, constructor_id in (
                ("constructor_viewer", ID),
                ("constructor_viewer", None),
                ("Admin", ID + 1),
            )
        ],
        "customer_feed": _change_feed_rows(),
        "article_fetches": _fetch_rows(),
        "eval_questions": _question_rows(),
        "qa_log": _request_rows(),
        "conversations": _turn_rows(),
        "chat_messages": _chat_rows(),
        "embeddings": _vectors(),
        "customer": [
            {"c_custkey": ID, "c_name": None, "c_acctbal": None, "c_mktsegment": None}
        ],
        "supplier": [{"s_suppkey": ID, "s_name": None}],
        "orders": [
            {"o_orderkey": ID, "o_custkey": None, "o_totalprice": 9e6},
            {
                "o_orderkey": ID + 1,
                "o_custkey": ID,
                "o_totalprice": None,
                "o_orderdate": None,
            },
        ],
    }


def write_edge_case_dataset(folder: Path) -> str:
    for name, rows in _edge_case_rows_by_table().items():
        sample = pq.read_table(f"{data_dir()}/{name}.parquet")
        [first_row] = sample.slice(0, 1).to_pylist()
        edge_cases = pa.Table.from_pylist(
            [first_row | row for row in rows], sample.schema
        )
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), folder / f"{name}.parquet"
        )
    return str(folder)


def write_empty_dataset(folder: Path) -> str:
    for name in _edge_case_rows_by_table():
        pq.write_table(
            pq.read_schema(f"{data_dir()}/{name}.parquet").empty_table(),
            folder / f"{name}.parquet",
        )
    return str(folder)
