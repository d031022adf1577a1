"""Tests for event parsing and encoding. The malformed payloads are synthetic."""

import json
from datetime import UTC, datetime
from random import Random

import pytest

from tests.support import (
    BASE_TIME,
    assert_same_rows,
    at,
    make_event,
    events,
    messages,
    read_table_rows,
    collect_sorted_tuples,
)
from webevents.functions.times import micros
from webevents.operators import ingest
from webevents.schemas import PAYLOAD_SCHEMA
from webevents.sinks import queries as sinks

EXPECTED_TIMESTAMP = datetime(2025, 3, 9, 2, 30, 5, tzinfo=UTC)

TIMESTAMP_CASES = {
    "2025-03-09T02:30:05": EXPECTED_TIMESTAMP,
    "2025-03-09T02:30:05Z": EXPECTED_TIMESTAMP,
    "2025-03-09T08:00:05+05:30": EXPECTED_TIMESTAMP,
    "2025-03-08T23:30:05-0300": EXPECTED_TIMESTAMP,
    "2025-03-09T11:30:05+09": EXPECTED_TIMESTAMP,
    "2025-03-09T02:30:05.1Z": EXPECTED_TIMESTAMP.replace(microsecond=100_000),
    "2025-03-09T02:30:05.123456+00:00": EXPECTED_TIMESTAMP.replace(microsecond=123_456),
    "2025-03-09T02:30:05.999999999": EXPECTED_TIMESTAMP.replace(microsecond=999_999),
    "1969-12-31T23:59:59.5Z": datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
    "0001-01-01T00:00:00Z": datetime(1, 1, 1, tzinfo=UTC),
    **dict.fromkeys(
        [
            "2025-03-09 02:30:05",
            "2025-03-09",
            "2025",
            "12:30:00",
            "",
            "soon",
            "1741640425737",
        ]
    ),
    **dict.fromkeys(
        [
            "2025-02-30T00:00:00Z",
            "2025-03-09T24:00:00Z",
            "2025-03-09T23:59:60Z",
            "0000-01-01T00:00:00Z",
        ]
    ),
    **dict.fromkeys(
        [
            "2025-03-09T02:30:05Z\n",
            " 2025-03-09T02:30:05Z",
            "2025-03-09T02:30:05.",
            "2025-03-09T02:30Z",
        ]
    ),
    **dict.fromkeys(
        [
            "2025-03-09T02:30:05.1234567890Z",
            "2025-03-09T02:30:05+25:00",
            "2025-03-09T02:30:05z",
        ]
    ),
}


def test_event_time_is_parsed_strictly_and_falls_back_to_kafka_timestamp(spark):
    normalized_df = ingest.normalize_events(
        messages(
            spark,
            [json.dumps({"event_time": text}).encode() for text in TIMESTAMP_CASES],
        )
    )
    expected = [
        (text, timestamp, timestamp or BASE_TIME)
        for text, timestamp in TIMESTAMP_CASES.items()
    ]
    assert_same_rows(
        collect_sorted_tuples(normalized_df, "event_time", "event_time_ts", "event_ts"),
        expected,
    )


def test_malformed_or_empty_payloads_parse_to_all_nulls(spark):
    full_payload = b'{"user_id": "a\\"b", "latency_ms": "slow", "extra": {"k": [1, 2]}, "page": "/", "revenue": 1.5e2}'
    truncated_payloads = [full_payload[:length] for length in range(len(full_payload))]
    invalid_payloads = [
        None,
        b"null",
        b"{}",
        b"7",
        b'"text"',
        b"[" + full_payload + b"]",
        b"\xff\xfe",
        b'{"page": "\xff"}',
        *truncated_payloads,
    ]
    assert collect_sorted_tuples(
        ingest.parse_events(messages(spark, invalid_payloads)), *PAYLOAD_SCHEMA.names
    ) == [(None,) * 12] * len(invalid_payloads)


def test_invalid_value_does_not_affect_other_fields(spark):
    cases = {
        '"latency_ms": "12"': (None, None, None),
        '"latency_ms": 12.5': (None, None, None),
        '"latency_ms": 99999999999999999999': (None, None, None),
        '"latency_ms": {"user_id": "nested"}': (None, None, None),
        '"latency_ms": -4294967296': (None, -(2**32), None),
        '"revenue": "12.5"': (None, None, None),
        '"revenue": true': (None, None, None),
        '"revenue": 12': (None, None, 12.0),
        '"revenue": "NaN"': (None, None, float("nan")),
        '"user_id": 17': ("17", None, None),
        '"user_id": false': ("false", None, None),
        '"user_id": " \\u00e9\\n"': (" \u00e9\n", None, None),
        '"User_ID": "a"': (None, None, None),
    }
    parsed_df = ingest.parse_events(
        messages(spark, [f'{{{entry}, "page": "/"}}'.encode() for entry in cases])
    )
    expected = [
        (message_id, *values, "/") for message_id, values in enumerate(cases.values())
    ]
    assert_same_rows(
        collect_sorted_tuples(
            parsed_df, "message_id", "user_id", "latency_ms", "revenue", "page"
        ),
        expected,
    )


def test_event_type_defaults_only_when_null(spark):
    payloads = [
        None,
        b'{"event_type": null}',
        b'{"event_type": ""}',
        b'{"event_type": "scroll"}',
    ]
    actual = collect_sorted_tuples(
        ingest.normalize_events(messages(spark, payloads)), "message_id", "event_type"
    )
    assert actual == list(enumerate(["page_view", "page_view", "", "scroll"]))


def test_filters_do_not_reparse_json(spark, capsys):
    messages_df = messages(spark, [b"{}"]).repartition(1)
    ingest.filter_identified_events(ingest.normalize_events(messages_df)).filter(
        "event_ts IS NOT NULL"
    ).explain()
    assert capsys.readouterr().out.count("from_json") == 1


def test_clock_skew_correction_replaces_only_timestamps_too_far_ahead(spark):
    events_df = events(
        spark,
        [
            make_event(seconds, kafka_timestamp=BASE_TIME)
            for seconds in (-(10**8), 300, 300.000001)
        ],
    )
    actual = collect_sorted_tuples(
        ingest.correct_clock_skew(events_df), "event_ts", "clock_corrected"
    )
    assert actual == [(at(-(10**8)), False), (BASE_TIME, True), (at(300), False)]


def test_decoding_replaces_invalid_utf8_like_python(spark):
    rng = Random(1)
    alphabet = b"A\x80\x90\xa0\xbf\xc0\xc2\xe0\xed\xef\xf0\xf4\xff"
    payloads = [bytes(rng.choices(alphabet, k=rng.randint(0, 6))) for _ in range(2000)]
    actual = collect_sorted_tuples(
        ingest.decode_messages(messages(spark, [*payloads, None])),
        "message_id",
        "json_str",
    )
    assert actual == list(
        enumerate([*(payload.decode(errors="replace") for payload in payloads), None])
    )


def test_published_messages_match_outbox(spark, awkward_dir):
    outbox_rows = read_table_rows(awkward_dir, "outbox_events")
    for row in outbox_rows:
        row["event_time"] = row["event_time"] and row["event_time"].isoformat(
            timespec="microseconds"
        )
    published = sinks.publish_events(spark, awkward_dir).toArrow()
    assert_same_rows(
        collect_sorted_tuples(published, *PAYLOAD_SCHEMA.names),
        [tuple(row.values()) for row in outbox_rows],
    )
    for row in published.to_pylist():
        assert list(json.loads(row["payload_text"]).items()) == [
            (name, row[name]) for name in PAYLOAD_SCHEMA.names
        ]
        assert row["key_count"] == 12


def test_duration_parsing():
    assert micros("1 hour 30 Minutes") == 5400 * 10**6
    assert micros("1 millisecond") == 1000
    for text in ("", "30", "1 month", "-5 seconds"):
        with pytest.raises(ValueError, match="not a duration"):
            micros(text)
