"""Check queries on a small synthetic log against hand-computed results."""

from datetime import date, datetime
from hashlib import md5

import pytest

from ebbtide.cli import discover_queries
from ebbtide.functions.clock import DAY_MS, HOUR_MS
from tests.samples import CANCEL, DOWNGRADE, ERROR, PLAY, at, write_tables
from tests.support import assert_same_rows


def jan(day, hour=10):
    """Return epoch milliseconds for a day and hour in January 2024, which starts on a Monday."""
    return at(f"2024-01-{day:02} {hour}:00")


LOG_COLUMNS = (
    "event_id",
    "user_id",
    "session_id",
    "ts_ms",
    "page",
    "artist",
    "level",
    "gender",
)
LOG = [
    (1, "ann", 1, jan(1), PLAY, "X", "paid", "F"),
    (2, "ann", 1, jan(1, 11), DOWNGRADE, None, "paid", "F"),
    (3, "ann", 2, jan(3), ERROR, None, "free", "F"),
    (4, "ann", 2, jan(3, 23), CANCEL, None, "free", "F"),
    (5, "bob", 1, jan(1), PLAY, "X", "free", "M"),
    (6, "bob", 1, jan(1, 11), PLAY, "Y", "free", "M"),
    (6, "bob", 1, jan(1, 11), PLAY, "Y", "free", "M"),
    (7, "bob", 3, jan(9), "Home", None, "paid", None),
    (8, "18", 4, jan(9), PLAY, "X", "free", "M"),
    (9, "", 4, jan(9) + HOUR_MS // 2, "Home", None, None, None),
    (10, "", 1, jan(1) - 5, "Home", None, None, None),
    (11, None, 4, jan(9) + HOUR_MS // 2 + 1, DOWNGRADE, None, None, None),
]
SCORES = [
    (1, "ann", 0.9),
    (2, "bob", 0.9),
    (3, "18", 0.2),
    (4, "ann", 0.1),
    (5, "nobody", 0.5),
]
SHOP_EVENTS = [
    (1, "view"),
    (2, "view"),
    (2, "purchase"),
    (3, "view"),
    (4, "purchase"),
    (5, "click"),
]


def bucket(user_id):
    bucket_id = int(md5(f"42:{user_id}".encode()).hexdigest()[:8], 16) % 100
    return bucket_id, "train" if bucket_id < 80 else "test"


EXPECTED = {
    "anonymous_pages": [("Home", 2)],
    "flagged_events": [
        ("downgrade", 2, "ann", 1, None, jan(1, 11), "paid"),
        ("cancellation", 4, "ann", 2, None, jan(3, 23), "free"),
        ("downgrade", 11, None, 4, None, LOG[-1][3], None),
    ],
    "session_summary": [
        ("ann", 1, jan(1), jan(1, 11), 2, 1, 0, 0, 0),
        ("ann", 2, jan(3), jan(3, 23), 2, 0, 0, 1, 1),
        ("bob", 1, jan(1), jan(1, 11), 3, 3, 0, 0, 0),
        ("bob", 3, jan(9), jan(9), 1, 0, 0, 0, 0),
        ("18", 4, jan(9), jan(9), 1, 1, 0, 0, 0),
    ],
    "user_page_counts": [
        *(("ann", page, 1, 1, 0.25) for page in (PLAY, DOWNGRADE, ERROR, CANCEL)),
        ("bob", PLAY, 3, 1, 0.75),
        ("bob", "Home", 1, 1, 0.25),
        ("18", PLAY, 1, 1, 1.0),
    ],
    "index_categories": [
        ("gender", "F", 4, 0.0),
        ("gender", "M", 4, 1.0),
        ("gender", None, 1, 2.0),
        ("level", "free", 6, 0.0),
        ("level", "paid", 3, 1.0),
        ("location", None, 9, 0.0),
    ],
    "split_users": [
        (user, int(user == "ann"), *bucket(user)) for user in ("ann", "bob", "18")
    ],
    "periods_on_other_log": [(7, 2, 2), (7, 1, 1)],
    "events_before_cancellation": [
        ("ann", 1, 3, ERROR, 13 * HOUR_MS),
        ("ann", 2, 2, DOWNGRADE, 2 * DAY_MS + 12 * HOUR_MS),
        ("ann", 3, 1, PLAY, 2 * DAY_MS + 13 * HOUR_MS),
    ],
    "level_history": [
        ("ann", 1, "paid", jan(1), jan(3), 2),
        ("ann", 2, "free", jan(3), None, 2),
        ("bob", 1, "free", jan(1), jan(9), 2),
        ("bob", 2, "paid", jan(9), None, 1),
        ("18", 1, "free", jan(9), None, 1),
    ],
    "page_transitions": [
        (PLAY, DOWNGRADE, 1),
        (DOWNGRADE, None, 1),
        (ERROR, CANCEL, 1),
        (CANCEL, None, 1),
        (PLAY, PLAY, 1),
        (PLAY, None, 2),
        ("Home", None, 1),
    ],
    "action_rates_by_cohort": [
        *((1, page, 1, 1, 0.5, 100.0) for page in (PLAY, DOWNGRADE, ERROR, CANCEL)),
        (0, PLAY, 4, 2, 4 / 3, 100.0),
        (0, "Home", 1, 1, 1 / 3, 25.0),
    ],
    "downgrade_vs_churn": [(1, 1, 1, 1.0, 1, 2.5), (0, 2, 0, 0.0, 0, None)],
    "churn_by_attribute": [
        ("gender", "F", 1, 1, 1.0),
        ("gender", "M", 2, 0, 0.0),
        ("level", "free", 2, 1, 0.5),
        ("level", "paid", 1, 0, 0.0),
        ("location", None, 3, 1, 1 / 3),
    ],
    "top_artists_by_cohort": [(1, 1, "X", 1, 1), (0, 1, "X", 2, 2), (0, 2, "Y", 1, 2)],
    "daily_activity": [
        (date(2024, 1, 1), 5, 4, 0, 2, 0, 2),
        (date(2024, 1, 3), 2, 0, 1, 1, 1, 2),
        (date(2024, 1, 9), 2, 1, 0, 2, 0, 3),
    ],
    "weekly_retention": [
        (date(2024, 1, 1), 0, 2, 2, 1.0, 1),
        (date(2024, 1, 1), 1, 2, 1, 0.5, 1),
        (date(2024, 1, 8), 0, 1, 1, 1.0, 0),
    ],
    "survival_curve": [(0, 3, 0, 1, 1.0), (2, 2, 1, 0, 0.5), (8, 1, 0, 1, 0.5)],
    "lift_by_decile": [
        ("m", 1, 1, 1, 0.9, 1.0, 2.0, 0.5),
        ("m", 3, 1, 0, 0.9, 0.0, 0.0, 0.5),
        ("m", 6, 1, 0, 0.2, 0.0, 0.0, 0.5),
        ("m", 8, 1, 1, 0.1, 1.0, 2.0, 1.0),
    ],
    "recover_missing_user_ids": [
        (9, 4, LOG[-3][3], "Home", "recovered", "18", HOUR_MS // 2),
        (10, 1, LOG[-2][3], "Home", "ambiguous", None, 5),
        (11, 4, LOG[-1][3], DOWNGRADE, "unmatched", None, None),
    ],
    "look_up_accounts": [("18", 1, 8, jan(9), 4, None, PLAY, "X", None, "free", 0, 0)],
}


@pytest.fixture(scope="module")
def paper_dir(tmp_path_factory):
    tables = {
        "activity_log": [dict(zip(LOG_COLUMNS, row)) for row in LOG],
        "risk_scores": [
            {
                "score_id": score_id,
                "user_id": user_id,
                "model_name": "m",
                "probability": score,
            }
            for score_id, user_id, score in SCORES
        ],
        "events": [
            {"user_id": 7, "ts": datetime(2024, 1, d), "event_type": t}
            for d, t in SHOP_EVENTS
        ],
    }
    return write_tables(tmp_path_factory.mktemp("paper"), tables)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(spark, paper_dir, name):
    assert_same_rows(discover_queries()[name](spark, paper_dir), EXPECTED[name])
