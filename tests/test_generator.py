"""Tests for the synthetic event generator and producer."""

import math
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_same_table, collect_sorted_tuples
from webevents.schemas import LONG, MESSAGE_SCHEMA, schema
from webevents.session import configured, run_concurrently
from webevents.sources import generator
from webevents.sources import queries as sources
from webevents.sources.topics import MessageFolder
from webevents.streaming import queries as streaming
from webevents.streaming.producer import produce_events

NUMBERED_MESSAGE_SCHEMA = schema(MESSAGE_SCHEMA, event_no=LONG)

EVENT_COUNT = 60_000


@pytest.fixture(scope="module")
def load(spark) -> dict[str, list]:
    return generator.generate_events(spark, EVENT_COUNT).toArrow().to_pydict()


def assert_proportions(values: list, expected_shares: dict) -> None:
    counts = Counter(values)
    assert counts.keys() == expected_shares.keys()
    for value, share in expected_shares.items():
        assert abs(counts[value] / EVENT_COUNT - share) <= 5 * math.sqrt(
            share * (1 - share) / EVENT_COUNT
        ), value


def test_fields_match_expected_distributions(load):
    assert_proportions(
        load["event_type"],
        {"page_view": 0.75, "click": 0.15, "add_to_cart": 0.07, "purchase": 0.03},
    )
    assert_proportions(
        [session_id is None for session_id in load["session_id"]],
        {True: 0.3, False: 0.7},
    )
    for name, values in generator.FIELD_VALUES.items():
        assert_proportions(load[name], dict.fromkeys(values, 1 / len(values)))


def test_fields_are_sampled_independently(load):
    pairs = list(zip(load["page"], load["browser"]))
    assert_proportions(pairs, dict.fromkeys(pairs, 1 / 32))


def test_value_ranges_and_timestamps(load):
    assert set(load["user_id"]) <= {f"user_{n}" for n in range(1, 5001)}
    assert (min(load["latency_ms"]), max(load["latency_ms"])) == (50, 1200)
    assert [amount is not None for amount in load["revenue"]] == [
        event_type == "purchase" for event_type in load["event_type"]
    ]
    assert all(
        10 <= amount <= 200 and round(amount, 2) == amount
        for amount in filter(None, load["revenue"])
    )
    assert load["event_time"][1] == "2025-01-01T00:00:00.200000+00:00"
    assert load["event_time"][-1] == "2025-01-01T03:19:59.800000+00:00"


def test_events_are_deterministic_given_event_number_and_seed(spark, load):
    assert generator.generate_events(spark, 50).toArrow().to_pydict() == {
        name: load[name][:50] for name in load
    }
    assert (
        generator.generate_events(spark, 50, seed=2).toArrow()["user_id"].to_pylist()
        != load["user_id"][:50]
    )


def test_streamed_events_match_batch_output_at_fixed_rate(spark, awkward_dir):
    streamed = streaming.generate_event_stream(spark, awkward_dir).toArrow()
    assert_same_table(
        streamed.drop_columns("tick"), sources.generate_events(spark, awkward_dir)
    )
    rate = math.ceil(streamed.num_rows / 4)
    assert all(
        tick == event_no // rate
        for event_no, tick in collect_sorted_tuples(streamed, "event_no", "tick")
    )


def test_failed_send_raises_and_restart_resumes_from_checkpoint(
    spark, tmp_path, monkeypatch
):
    topic = MessageFolder(str(tmp_path / "topic"))
    original_send = MessageFolder.send

    def produce(count: int) -> None:
        produce_events(
            spark,
            topic,
            str(tmp_path / "checkpoint"),
            rate=0,
            tick="0 seconds",
            count=count,
        )

    def fail_after_first_batch(folder, messages, batch):
        if folder.size(spark):
            raise OSError("topic is full")
        original_send(folder, messages, batch)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="topic is full"
    ):
        patch.setattr(MessageFolder, "send", fail_after_first_batch)
        produce(3)
    produce(3)
    assert collect_sorted_tuples(
        topic.read(spark, NUMBERED_MESSAGE_SCHEMA), "message_id", "event_no"
    ) == [(0, 0), (1, 1), (2, 2)]
    with pytest.raises(ValueError, match="another load"):
        produce(4)


def test_concurrent_producers_send_distinct_events(spark, tmp_path):
    topic = MessageFolder(str(tmp_path / "topic"))
    run_concurrently(
        spark,
        lambda name: produce_events(
            spark, topic, str(tmp_path / name), 50, "0 seconds", 100
        ),
        "ab",
    )
    messages_df = topic.read(spark, NUMBERED_MESSAGE_SCHEMA)
    assert collect_sorted_tuples(messages_df, "message_id") == [
        (n,) for n in range(200)
    ]
    assert collect_sorted_tuples(
        messages_df.select("event_no", "payload").distinct(), "event_no"
    ) == [(n // 2,) for n in range(200)]


def test_events_from_multiple_tasks_are_sent_in_order_without_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    topic = MessageFolder(str(tmp_path / "topic"))
    original_send = MessageFolder.send

    def explain_and_send(folder, messages, batch):
        messages.explain()
        original_send(folder, messages, batch)

    monkeypatch.setattr(MessageFolder, "send", explain_and_send)
    produce_events(
        spark,
        topic,
        str(tmp_path / "checkpoint"),
        rate=20_003,
        tick="0 seconds",
        count=30_000,
    )
    plans = capsys.readouterr().out
    assert "Physical Plan" in plans and "Exchange" not in plans
    assert collect_sorted_tuples(
        topic.read(spark, NUMBERED_MESSAGE_SCHEMA), "message_id", "event_no"
    ) == [(n, n) for n in range(30_000)]


@pytest.mark.parametrize(("files", "shuffled_to"), [(1, 3), (3, None)])
def test_backlog_is_repartitioned_only_below_min_partitions(
    spark, tmp_path, files, shuffled_to
):
    topic = MessageFolder(str(tmp_path / "topic"), min_partitions=3)
    topic.send(
        spark.range(30, numPartitions=files).selectExpr("binary(string(id)) AS payload")
    )
    with configured(spark, {"spark.sql.files.minPartitionNum": 3}):
        assert topic.for_backlog(spark).min_partitions == shuffled_to
