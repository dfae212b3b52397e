"""Test data. All users, names and malformed lines are synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ebbtide.functions.clock import DAY_MS, HOUR_MS
from ebbtide.schema import EVENT_FIELDS, PAGES

PLAY = PAGES.play
CANCEL = PAGES.cancel
DOWNGRADE = PAGES.downgrade
ERROR = PAGES.error
NAN, INFINITY = float("nan"), float("inf")

_ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "double": pa.float64()}
_LOG = [
    ("event_id", pa.int64()),
    *((name, _ARROW_TYPES[dtype]) for name, dtype in EVENT_FIELDS.items()),
]
SCHEMAS = {
    "activity_log": pa.schema(_LOG),
    "activity_batches": pa.schema([*_LOG, ("batch_date", pa.date32())]),
    "activity_lines": pa.schema(
        {"line_id": "int64", "file_name": "string", "line": "string"}
    ),
    "risk_scores": pa.schema(
        {
            "score_id": "int64",
            "user_id": "string",
            "model_name": "string",
            "scored_ms": "int64",
            "probability": "float64",
        }
    ),
    "events": pa.schema(
        {
            "event_id": "int64",
            "ts": "timestamp[us]",
            "user_id": "int64",
            "event_type": "string",
        }
    ),
}


def at(timestamp: str) -> int:
    """Convert an ISO-format UTC timestamp to epoch milliseconds."""
    return (datetime.fromisoformat(timestamp) - datetime(1970, 1, 1)) // timedelta(
        milliseconds=1
    )


def to_export_key(column: str) -> str:
    first, *rest = column.removesuffix("_ms").split("_")
    return first + "".join(word.title() for word in rest)


def make_table_df(spark, table: str, rows: list[dict]):
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS[table]))


def make_log_df(spark, rows: list[dict]):
    """Build an activity log DataFrame. Event ids default to a sequence and other fields to null."""
    return make_table_df(
        spark, "activity_log", [{"event_id": n, **row} for n, row in enumerate(rows, 1)]
    )


def write_file(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[table]), path)


def write_tables(data_dir: Path, tables: dict[str, list[dict]], parts: int = 3) -> str:
    """Write each table as Parquet part files and return the directory. Omitted tables are empty."""
    for name in SCHEMAS:
        for part in range(parts):
            rows = tables.get(name, [])[part::parts]
            write_file(
                data_dir / f"{name}.parquet" / f"part-{part}.parquet", name, rows
            )
    return str(data_dir)


GOLDEN_LOG = [
    dict(
        zip(("user_id", "session_id", "ts_ms", "page", "song", "length", "gender"), row)
    )
    for row in [
        ("1", 10, at("2024-01-01 23:00"), PLAY, "a", 200.0, "M"),
        ("1", 10, at("2024-01-01 23:59:59.999"), PLAY, "b", 100.0, "M"),
        ("1", 11, at("2024-01-02 01:00"), PLAY, "a", 200.0, "M"),
        ("1", 11, at("2024-01-02 01:05"), ERROR, None, None, "M"),
        ("1", 11, at("2024-01-02 01:10"), CANCEL, None, None, "M"),
        ("2", 10, at("2024-01-01 08:00"), PLAY, "c", 300.0, "F"),
        ("2", 20, at("2024-01-03 10:00"), PLAY, None, NAN, "F"),
        ("2", 21, at("2024-01-05 09:00"), DOWNGRADE, None, None, "F"),
        ("3", None, at("2024-01-04 12:00"), "Home", None, None, "F"),
        ("4", 40, at("2024-01-01 05:00"), PLAY, "a", 200.0, "F"),
        ("4", 40, at("2024-01-01 06:00"), PLAY, "b", 100.0, "F"),
        ("4", 40, at("2024-01-01 06:00"), CANCEL, None, None, "F"),
        ("4", 41, at("2024-01-03 07:00"), PLAY, "c", 300.0, "F"),
        ("", 50, at("2024-01-01 00:00"), "Home", None, None, None),
        ("", 50, at("2024-01-01 00:01"), "Login", None, None, None),
        (None, 51, at("2024-01-01 00:02"), PLAY, "a", 200.0, None),
    ]
]

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
_EDGE_CASE_TEXTS = ["", " ", "é", "é", 'a "b"\nc', "￮", "🎷"]
_USERS = [
    None,
    "7",
    "007",
    "7 ",
    "abc",
    "ABC",
    "9" * 25,
    *_EDGE_CASE_TEXTS,
    *map(str, range(10, 50)),
]
_EXTREME_TIMES = [at("0001-01-01"), -DAY_MS, -1, 0, at("9999-12-31 23:59:59.999")]
_BOUNDARY_TIMES = [
    at(day) + ms for day in ("2024-02-05", "2024-03-04") for ms in (-1, 0)
]


def _make_edge_case_event(rng: random.Random, event_id: int) -> dict:
    user_id = "9" if rng.random() < 0.35 else rng.choice(_USERS)
    coarse_time = (
        at("2024-01-10") + rng.randrange(50) * DAY_MS + rng.choice([0, 7, 23]) * HOUR_MS
    )
    edge_case_times = [
        None,
        *_BOUNDARY_TIMES,
        *(_EXTREME_TIMES if user_id in ("9", "10") else []),
    ]
    pages = [PLAY, "Home", ERROR, CANCEL, DOWNGRADE, "nextsong", f"{CANCEL} ", "", None]
    return {
        "event_id": event_id,
        "user_id": user_id,
        "session_id": rng.choice([None, 1, 1, 2, 3, 2**63 - 1]),
        "item_in_session": rng.choice([None, 0, 1, 2]),
        "ts_ms": (
            None
            if user_id == "11"
            else rng.choice([coarse_time] * 25 + edge_case_times)
        ),
        "page": rng.choices(
            pages, [0 if user_id == "12" else 50, 12, 12, 5, 4, 1, 1, 1, 2]
        )[0],
        "song": rng.choice([None, "a", "b", *_EDGE_CASE_TEXTS]),
        "artist": rng.choice([None, *"abcdefgh", *_EDGE_CASE_TEXTS]),
        "length": rng.choice(
            [None, NAN, INFINITY, 0.0, -1.5, *[rng.uniform(30, 400)] * 8]
        ),
        "gender": (
            None if user_id == "13" else rng.choice([None, _default_gender(user_id)])
        ),
        "level": rng.choice(["free", "free", "paid", "paid", "Paid", "", None]),
        "auth": rng.choice(["Logged In", "Guest", None]),
        "method": rng.choice(["GET", "PUT"]),
        "status": rng.choice([None, -5, 30, 200, 404, 1000, 2**62 + 1, 2**62]),
        "first_name": "Ada",
        "last_name": "NaN",
        "location": rng.choice([None, "Town, XY", *_EDGE_CASE_TEXTS]),
    }


def _default_gender(user_id: str | None) -> str:
    return random.Random(str(user_id)).choice(["F", "F", "M", "M", "", "￮", "🎷"])


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all tables, with about a third of the rows on one account and many duplicates."""
    rng = random.Random(seed)
    log = [
        _make_edge_case_event(rng, event_id)
        for event_id in rng.sample(range(1, 5000), 900)
    ]
    for event in rng.sample(log, 12):
        event["gender"] = (
            rng.choice(["F", "X", "🎷"]) if event["user_id"] != "13" else None
        )
    for page, n_duplicates in ((PLAY, 150), (CANCEL, 90)):
        log += [
            next(e for e in log if e["user_id"] == "9" and e["page"] == page)
        ] * n_duplicates
    log += rng.sample(log, 40)
    rng.shuffle(log)

    batch_events = []
    for day in (4, 5, 7):
        # An event id may reappear in a later batch with a different payload.
        for event_id in rng.sample(range(4800, 5200), 80):
            event = {
                **_make_edge_case_event(rng, event_id),
                "batch_date": date(2024, 3, day),
            }
            if rng.random() < 0.2:
                event.update(
                    user_id=f"new {rng.randrange(5)}", gender=rng.choice(["A", "X"])
                )
            batch_events += [event] * rng.choice(
                [1, 1, 2, 40 if event["gender"] == "X" else 1]
            )

    lines = [
        json.dumps(
            {to_export_key(name): event[name] for name in EVENT_FIELDS},
            ensure_ascii=n % 2,
        )
        for n, event in enumerate(log)
        if event["length"] != INFINITY
    ]
    lines += [
        "",
        " \t",
        "17",
        "[]",
        "{}",
        "not json",
        lines[0][:40],
        '{"userId": 7, "ts": -1}',
    ]
    lines += [
        '{"userId": "7", "status": "200"}',
        '{"userId": "x", "player": {"on": [1]}}',
    ]

    scores = [
        {
            "score_id": score_id,
            "user_id": rng.choice(["9"] * 25 + ["unknown", *_USERS]),
            "model_name": rng.choice(["fine", "coarse", ""]),
            "scored_ms": rng.choice([None, 1, 2, 3]),
            "probability": rng.choice(
                [None, NAN, -1.0, 1.5, 0.0, 0.5, 1.0, *[rng.random()] * 5]
            ),
        }
        for score_id in rng.sample(range(5000), 600)
    ]
    scores += (
        rng.sample(scores, 30)
        + [{**scores[0], "score_id": 5000, "probability": 0.3}] * 100
    )
    scores.append(
        {"score_id": 5001, "user_id": "9", "model_name": "one", "probability": 0.2}
    )

    shop_times = [datetime(2024, 1, 1, microsecond=n) for n in range(40)]
    shop_events = [
        {
            "event_id": rng.randrange(300),
            "ts": rng.choice([None, *shop_times]),
            "user_id": rng.choice([None, 0, 0, 0, 1, 2, 3, 4]),
            "event_type": rng.choice(
                ["view", "view", "view", "purchase", "View", "click", None]
            ),
        }
        for _ in range(400)
    ]
    return {
        "activity_log": log,
        "activity_batches": batch_events,
        "activity_lines": [
            {"line_id": n, "file_name": "a.json", "line": line}
            for n, line in enumerate(lines)
        ],
        "risk_scores": scores,
        "events": shop_events,
    }


def make_separable_users(spark, n_users: int = 400):
    """Build a user table where ``days_active`` separates the classes and other features are noise."""
    return spark.range(n_users).selectExpr(
        "string(id) AS user_id",
        "int(id % 4 = 0) AS label",
        "double(id % 23) AS avg_play_hour",
        "double(id DIV 4 % 2) AS gender_dum",
        "int(id % 11 + if(id % 4 = 0, 5, 30)) AS days_active",
        "1 + id % 13 AS n_sessions",
        "double(id % 17) AS avg_sess_songs",
        "id % 3 AS n_errors",
    )
