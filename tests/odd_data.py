"""Small input tables covering edge cases. All IDs and malformed strings are synthetic."""

import json
import random
from datetime import date, datetime, timedelta, timezone

from matinee.schemas import (
    DEVICE_TYPES,
    EVENT_TYPES,
    FINISHED,
    PAUSED,
    QUEUED_EVENT,
    REQUEST_FIELDS,
    SEARCHED,
    STARTED,
)
from tests.support import (
    ABSENT,
    parse_utc,
    make_request_element,
    make_event,
    make_message_value,
)

# The last two IDs sort differently by code point than by UTF-16 code unit.
EDGE_CASE_IDS = ["", "a", "A", "a ", "é", "é", 'q"\\/', "x" * 300, "ｍ", "\U0001f3ac"]
USERS = [*EDGE_CASE_IDS, *(f"user{i}" for i in range(25))]
MOVIES = [*EDGE_CASE_IDS, *(f"movie{i}" for i in range(8))]
PROGRESS_VALUES = [
    None,
    0,
    -5,
    1,
    599,
    600,
    1_200,
    3_000,
    9_000,
    70_000,
    5_400_000,
    2**31 - 1,
    -(2**31),
]

# Covers dates one and seven days apart, a daylight saving time transition and a gap of over a month.
DATES = [
    "02-01",
    "03-08",
    "03-09",
    "03-25",
    "03-27",
    "03-28",
    "03-30",
    "03-31",
    "04-01",
    "04-03",
]
DELAYS = [
    timedelta(seconds=seconds) for seconds in (-0.5, 0, 2, 5, 60, 60.9, 61, 4_000)
] + [timedelta(days=2)]

INVALID_TIMESTAMPS = [
    "",
    "2025-02-30T10:00:00Z",
    "2025-03-27 10:00:00",
    "2025-03-27T24:00:00Z",
    "2025-03-27T10:00:00+18:01",
]
MALFORMED_JSON = [
    None,
    "",
    "{",
    "{'user_id': 'u'}",
    "a=b",
    "[] []",
    json.dumps(make_request_element()) + " x",
]
NON_OBJECT_JSON = [
    "null",
    "7",
    '"text"',
    "[[]]",
    "[null]",
    json.dumps(json.dumps(make_request_element())),
]

METRIC_VALUES = {
    "dau": ["12", "1.5e3", "-0.25", '"12"', "null", "[1]"],
    "avg_watch_time_seconds": ["3392.355837924566", "0", "true"],
    "view_conversion": ["0.0", "2", "{}"],
    "retention": [
        '{"d1": 0.5, "d7": 0}',
        '{"d7":1,"d1":0.0}',
        '{"d1": 0.5}',
        '{"d1": "0", "d7": 0}',
        "0.5",
    ],
    "top_movies": [
        "[]",
        json.dumps(
            [
                {"movie_id": movie, "views": views}
                for views, movie in enumerate(EDGE_CASE_IDS)
            ]
        ),
        '[{"movie_id": "a", "views": 2}, {"movie_id": 1, "views": 1}]',
        '[{"movie_id": "a", "views": 1.5}]',
        '{"movie_id": "a", "views": 1}',
    ],
    "DAU": ["1"],
    "dau ": ["2"],
    "cost in $": [' { "spaced" : 1.50 } '],
}


def tables(seed: int = 0) -> dict[str, list]:
    rng = random.Random(seed)
    stored_events = _generate_events(rng, 900)
    receipt_event_ids = [
        *(row["event_id"] for row in rng.choices(stored_events, k=200)),
        "never stored",
        "copied",
        "copied",
    ]
    return {
        "movie_events": stored_events,
        "event_requests": _generate_requests(rng),
        "event_messages": _generate_messages(rng),
        "queued_events": _generate_queued_events(rng, stored_events),
        "publish_receipts": [(event_id, "published") for event_id in receipt_event_ids],
        "stored_metrics": list(
            {row[:2]: row for row in _generate_metrics(rng, 90)}.values()
        ),
        "metric_writes": [
            (write_id * 7 % 151, *row)
            for write_id, row in enumerate(_generate_metrics(rng, 150))
        ],
    }


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp biased toward ties and the boundaries of the visit, search, match and resend windows."""
    seconds = 1_800 * rng.choice([0, 1, 2, 6, 12, 13, 24, 47, 48]) + rng.choice(
        [0, 0, 0, 1, 60, 61, -1]
    )
    return parse_utc(f"2025-{rng.choice(DATES)}T00:00:00") + timedelta(
        seconds=max(0, min(seconds, 86_399))
    )


def _random_event(rng: random.Random) -> dict:
    user_id = rng.choice(USERS)
    event_time = _random_timestamp(rng)
    return make_event(
        user_id,
        event_time,
        rng.choice(
            [
                *EVENT_TYPES * 3,
                *[STARTED] * 6,
                "",
                "view_started",
                "VIEW_FINISHED ",
                "LIKED>LIKED",
            ]
        ),
        event_id=f"e{rng.randrange(4_000)}",
        movie_id=MOVIES[
            (USERS.index(user_id) + rng.choice([0, 0, 0, 1, 5])) % len(MOVIES)
        ],
        device_type=rng.choice([*DEVICE_TYPES * 4, "", "tv"]),
        session_id=rng.choice(
            [f"of {user_id}"] * 40 + ["", "", f"shared{rng.randrange(8)}"]
        ),
        progress_seconds=rng.choice(PROGRESS_VALUES),
        ingested_at=event_time + rng.choice(DELAYS),
    )


def _generate_events(rng: random.Random, count: int) -> list[dict]:
    """Generate skewed events: a hot (user, session, movie) key and a duplicated ID each cover about 25% of rows."""
    events = [_random_event(rng) for _ in range(count)]
    hot_key = {"user_id": "guest", "session_id": "kiosk", "movie_id": "a"}
    events += [_random_event(rng) | hot_key for _ in range(count // 2)]
    for original in rng.sample(events, count // 8):
        resend_time = original["event_time"] + timedelta(
            seconds=rng.choice([0, 30, 60, 61])
        )
        resend_overrides = {"event_id": f"r{resend_time}", "event_time": resend_time}
        events.append(
            original
            | rng.choice(
                [
                    {},
                    {"progress_seconds": None},
                    {"event_time": resend_time},
                    resend_overrides,
                ]
            )
        )
    for event_type in (STARTED, PAUSED, SEARCHED, FINISHED):
        duplicate = make_event(
            "guest",
            "2025-03-27T10:00:00",
            event_type,
            event_id="copied",
            progress_seconds=7,
        )
        events += [duplicate] * (count // 8)
    rng.shuffle(events)
    return events


def _random_timestamp_string(rng: random.Random, timestamp: datetime) -> str:
    tz = timezone(timedelta(minutes=rng.choice([0, 345, -480, 1_080])))
    naive_iso = timestamp.replace(tzinfo=None).isoformat()
    valid_timestamps = [
        timestamp.astimezone(tz).isoformat(),
        naive_iso,
        f"{naive_iso}.999999999Z",
        f"{naive_iso}.5",
    ]
    return rng.choice(valid_timestamps * 8 + INVALID_TIMESTAMPS)


def _generate_queued_events(
    rng: random.Random, stored_events: list[dict]
) -> list[dict]:
    events = _generate_events(rng, 120) + rng.sample(stored_events, 20)
    queued_events = (
        row | {"time_text": _random_timestamp_string(rng, row["event_time"])}
        for row in events
    )
    return [
        {name: row.get(name) for name in QUEUED_EVENT.names} for row in queued_events
    ]


def _generate_requests(rng: random.Random) -> list[tuple]:
    edge_cases = [
        {"user_id": 1},
        {"movie_id": ABSENT, "session_id": None},
        {"event_id": "mine", "timestamp": 0},
    ]
    edge_cases += [
        {"progress_seconds": value}
        for value in (5.0, 1.5, "5", "-3", "+3", "", 2**31, True, ABSENT)
    ]

    def random_element() -> dict:
        event = _random_event(rng)
        return make_request_element(
            **{name: event[name] for name in REQUEST_FIELDS.names}
            | rng.choice([{}] * 60 + edge_cases)
        )

    bodies = [json.dumps(random_element()) for _ in range(250)]
    bodies += [
        json.dumps([random_element() for _ in range(rng.randrange(4))], indent=1)
        for _ in range(80)
    ]
    bodies += [
        json.dumps([make_request_element(user_id="guest")] * 150),
        bodies[0],
        *MALFORMED_JSON,
        *NON_OBJECT_JSON,
    ]
    rng.shuffle(bodies)
    return [
        (i - 5, _random_timestamp(rng) + timedelta(microseconds=i), body)
        for i, body in enumerate(bodies)
    ]


def _generate_messages(rng: random.Random) -> list[tuple]:
    edge_cases = [{"user_id": 1}, {"timestamp": ABSENT}, {"trace": {"hops": [1]}}]
    edge_cases += [{"progress_seconds": value} for value in (5.0, "5", 2**31, ABSENT)]
    key_value_pairs = [(None, value) for value in MALFORMED_JSON + NON_OBJECT_JSON]
    for row in _generate_events(rng, 200):
        fields = {name: row[name] for name in ("event_id", *REQUEST_FIELDS.names)}
        fields |= {
            "timestamp": _random_timestamp_string(rng, row["event_time"])
        } | rng.choice([{}] * 60 + edge_cases)
        key_value_pairs.append(
            (
                rng.choice([row["user_id"]] * 20 + [None, "other"]),
                make_message_value(**fields),
            )
        )
    rng.shuffle(key_value_pairs)

    messages, offsets = [], [0, 2**40, -9]
    for key, value in key_value_pairs:
        partition = len(key or "") % 3
        offsets[partition] += rng.choice([1] * 30 + [2, 5, 2**33])
        messages += [
            (offsets[partition], partition, _random_timestamp(rng), key, value)
        ] * rng.choice([1, 1, 1, 2, 3])
    return messages + [messages[40]] * 200


def _generate_metrics(rng: random.Random, count: int) -> list[tuple]:
    days = [
        date.fromisoformat(f"2025-{day}") for day in (*DATES, "01-05", "03-26", "03-24")
    ]
    names = rng.choices(list(METRIC_VALUES), k=count)
    return [
        (
            rng.choice(days),
            name,
            rng.choice(METRIC_VALUES[name]),
            _random_timestamp(rng),
        )
        for name in names
    ]
