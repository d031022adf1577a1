"""Small edge-case tables with many ties, boundary values, duplicates and nulls.

All rows, including the malformed ones, are synthetic test data.
"""

import json
from datetime import UTC, datetime, timedelta, timezone
from random import Random

from tests.support import write_table

USER_IDS = ["busy"] * 5 + [None, None, "", "a", "A", "b", "c", "\u00e9", "e\u0301"]
SESSION_IDS = [None, None, "", "s1", "s2", "s3"]
EVENT_TYPES = ["page_view"] * 6 + [
    "click",
    "add_to_cart",
    "add_to_cart",
    "purchase",
    "purchase",
    "Purchase",
    "",
]
PAGES = [
    "/",
    "/",
    "/find",
    None,
    "",
    " /",
    '/a,"b"\\',
    "/one\r\ntwo",
    "/\uff5e",
    "/\U0001f45f",
]
PAGES += [f"/product/{n}" for n in range(14)]
CAMPAIGNS = ["none"] * 8 + [None, "", "None", "spring", "brand"]

# Gaps between events, in microseconds: ties, slice and window boundaries, and values just below, at and above the usual gaps.
TIME_GAPS_US = [
    0,
    0,
    1,
    999,
    10**6,
    20 * 10**6,
    30 * 10**6,
    59_999_999,
    60 * 10**6,
    300 * 10**6,
    600 * 10**6,
]
LONG_TIME_GAPS_US = [
    1_799_999_999,
    1800 * 10**6,
    1800 * 10**6,
    1_800_000_001,
    3600 * 10**6,
]

MALFORMED_PAYLOADS = [
    None,
    None,
    b"",
    b"null",
    b"{}",
    b"[]",
    b"oops",
    b'{"page": "/',
    b"\xff\xfe",
    b'[{"page": "/"}]',
]

EXPORT_LINES = [
    "window_start,window_end,page,pageviews,unique_users,unique_sessions,purchases,revenue",
    "",
    " ",
    "2025-02-30T08:00:00.000Z,2025-01-20T08:00:20.000Z,/,3,2,1,0,0.0",
    "#####,2025-01-20T08:00:20.000Z,/,3,2,1,0,0.0",
    *(
        f"2025-01-20T08:00:00.000Z,2025-01-20T08:00:20.000Z,{suffix}"
        for suffix in [
            "/,3,2,1,0,0.0",
            "/,3,2,1,0,0.0",
            ",3,2,1,0,-1.5E2",
            '"",3,2,1,0,7',
            " /padded ,3,2,1,0,0.0",
            '" /a,\\"b\\" ",3,2,1,0,0.0',
            '/mid"dle\\,3,2,1,0,0.0',
            '/,"3",2,1,0,"0.5"',
            f'"/{"x," * 9000}",3,2,1,0,0.0',
            '"/unclosed,3,2,1,0,0.0',
            '"/stray"quote,3,2,1,0,0.0',
            "/,3,2,1,0,",
            "/,3,2,1,0",
            "/,3,2,1,0,0.0,extra",
            "/,3.5,2,1,0,0.0",
            "/,n/a,2,1,0,0.0",
            "/,99999999999999999999,2,1,0,0.0",
        ]
    ),
]


def write_edge_case_tables(output_dir: str, seed: int = 7) -> None:
    rng = Random(seed)
    archive_rows = _generate_archive_rows(rng)
    write_table(output_dir, "event_archive", archive_rows)
    write_table(output_dir, "topic_messages", _generate_topic_rows(rng))
    write_table(output_dir, "outbox_events", _generate_outbox_rows(rng))
    write_table(output_dir, "stored_page_metrics", _generate_page_metrics(rng))
    write_table(output_dir, "stored_sessions", _generate_sessions(rng))
    lines = [
        {"file_id": n % 2, "line_no": n, "line_text": text}
        for n, text in enumerate(EXPORT_LINES, 1)
    ]
    write_table(output_dir, "export_lines", lines)
    write_table(output_dir, "events", _generate_generic_events(rng))


def _fields(rng: Random, user_id: str | None) -> dict:
    return {
        "user_id": user_id,
        "session_id": rng.choice(SESSION_IDS),
        "event_type": rng.choice(EVENT_TYPES),
        "page": rng.choice(PAGES),
        "referrer": rng.choice(["direct", "", None]),
        "device": rng.choice(["mobile", "Mobile", "desktop", None]),
        "browser": rng.choice(["One", "Two, Lite", None]),
        "country": rng.choice(["US", "US", "", None]),
        "campaign": rng.choice(CAMPAIGNS),
        "latency_ms": rng.choice([None, -1, 0, 80, 80, 81, 65_535, 65_536, 2**40]),
        "revenue": rng.choice([None, None, None, 10.0, 0.125, -0.125, 99.99]),
    }


def _generate_timestamps(
    rng: Random, start: datetime, count: int, gaps_us: list[int]
) -> list[datetime]:
    timestamps = [start]
    while len(timestamps) < count:
        timestamps.append(timestamps[-1] + timedelta(microseconds=rng.choice(gaps_us)))
    return timestamps


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _generate_archive_rows(rng: Random) -> list[dict]:
    def make_row(ts: datetime, user_id: str | None, **overrides) -> dict:
        kafka_ts = min(ts, ingest_cutoff) - timedelta(
            seconds=rng.choice([-2, -2, 0, 300, 301])
        )
        return {
            **_fields(rng, user_id),
            "event_ts": ts,
            "event_time_ts": ts,
            "kafka_timestamp": kafka_ts,
            **overrides,
        }

    ingest_cutoff = datetime(2025, 3, 10, 21, tzinfo=UTC)
    start_times = [
        datetime(2025, month, day, 23, 30, tzinfo=UTC)
        for month, day in [(2, 16), (2, 23), (3, 2), (3, 8)]
    ]
    start_times += [
        ingest_cutoff - timedelta(hours=1),
        ingest_cutoff.replace(year=2024),
        ingest_cutoff.replace(year=2035),
    ]
    rows = [
        make_row(ts, user_id)
        for user_id in USER_IDS
        for start in rng.sample(start_times, 4)
        for ts in _generate_timestamps(
            rng, start, rng.randint(1, 25), TIME_GAPS_US * 2 + LONG_TIME_GAPS_US
        )
    ]
    burst_times = _generate_timestamps(
        rng, start_times[1] + timedelta(seconds=570), 50, [10**6, 2 * 10**6]
    )
    rows += [
        make_row(ts, "crawler", event_type="page_view", page=f"/product/{n}")
        for n, ts in enumerate(burst_times)
    ]
    rows += [
        make_row(start_times[0], f"chain{n + offset}", session_id=f"link{n}")
        for n in range(12)
        for offset in (0, 1)
    ]
    return _add_duplicates(rng, rows)


def _generate_topic_rows(rng: Random) -> list[dict]:
    messages = []
    for ts in _generate_timestamps(
        rng, datetime(2025, 3, 10, 21, tzinfo=UTC), 500, TIME_GAPS_US[:-1]
    ):
        lateness = rng.choice([0] * 8 + [-90, 15, 1800, 4000, 8000, 40 * 3600])
        tz = timezone(timedelta(minutes=rng.choice([0, 0, 330, -180])))
        event_time = rng.choice(
            [(ts - timedelta(seconds=lateness)).astimezone(tz).isoformat()] * 12
            + [None, "noon"]
        )
        fields = {"event_time": event_time, **_fields(rng, rng.choice(USER_IDS))}
        fields.update(
            rng.choice(
                [{}] * 8
                + [{"event_type": None}, {"revenue": "9"}, {"Page": [1], "x": {"y": 1}}]
            )
        )
        payload = (
            rng.choice(MALFORMED_PAYLOADS)
            if rng.random() < 0.06
            else json.dumps(fields).encode()
        )
        messages.append(
            {
                "kafka_timestamp": ts.replace(
                    microsecond=ts.microsecond // 1000 * 1000
                ),
                "payload": payload,
            }
        )
    offsets, rows = [0, 2**18 - 40, 3 * 10**9], []
    for index, message in enumerate(
        sorted(_add_duplicates(rng, messages), key=lambda row: row["kafka_timestamp"])
    ):
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += rng.choice([1] * 30 + [2, 10**6])
        position = {"topic_partition": partition, "topic_offset": offsets[partition]}
        rows.append({"message_id": index * 7919 % 10007, **position, **message})
    return rows


def _generate_outbox_rows(rng: Random) -> list[dict]:
    timestamps = _generate_timestamps(
        rng, datetime(2025, 3, 11, 3, tzinfo=UTC), 80, TIME_GAPS_US[:-2]
    ) + [None, None]
    return _add_duplicates(
        rng,
        [{"event_time": ts, **_fields(rng, rng.choice(USER_IDS))} for ts in timestamps],
    )


def _generate_page_metrics(rng: Random) -> list[dict]:
    rows = []
    for _ in range(300):
        start = datetime(2025, 2, rng.choice([4, 6]), tzinfo=UTC) + timedelta(
            seconds=20 * rng.randint(-2, 1)
        )
        int_columns = (
            "run_id",
            "batch_id",
            "pageviews",
            "unique_users",
            "unique_sessions",
            "purchases",
        )
        window = {
            "window_start": start,
            "window_end": start + timedelta(seconds=20),
            "page": rng.choice(PAGES[:10]),
        }
        rows.append(
            {
                **window,
                **{name: rng.randint(1, 2) for name in int_columns},
                "revenue": rng.choice([0.0, 9.5]),
            }
        )
    return _add_duplicates(rng, rows)


def _generate_sessions(rng: Random) -> list[dict]:
    rows = [
        {
            "user_id": user_id,
            "session_start": start,
            "session_end": start + timedelta(minutes=rng.choice([30] * 6 + [31, 200])),
            **{
                name: rng.randint(1, 2)
                for name in (
                    "run_id",
                    "batch_id",
                    "events_in_session",
                    "distinct_pages",
                )
            },
            "session_revenue": rng.choice([0.0, 9.5]),
        }
        for user_id in ["", " a ", 'b,"\n', "\u00e9"]
        for base_ts in (
            datetime(2025, 1, 31, 20, tzinfo=UTC),
            datetime(2025, 2, 3, 20, tzinfo=UTC),
        )
        for start in _generate_timestamps(rng, base_ts, 25, [0, 1, *LONG_TIME_GAPS_US])
    ]
    return _add_duplicates(rng, rows)


def _generate_generic_events(rng: Random) -> list[dict]:
    six_hours_us = 6 * 3600 * 10**6
    rows = [
        {
            "event_id": 1,
            "ts": ts,
            "user_id": user_id,
            "event_type": event_type,
            "value": rng.choice([None, 1.5, -2.0]),
        }
        for user_id in (None, 0, 1)
        for event_type in (None, "", "view")
        for ts in [
            None,
            *_generate_timestamps(
                rng,
                datetime(2024, 3, 9, tzinfo=UTC),
                12,
                [0, 1, six_hours_us, six_hours_us + 1],
            ),
        ]
    ]
    return _add_duplicates(rng, rows)
