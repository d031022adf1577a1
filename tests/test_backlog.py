"""Tests that the state partition count scales with backlog size without changing results."""

from pathlib import Path

import pytest

from tests.support import (
    at,
    make_message_rows,
    payload,
    collect_sorted_tuples,
    write_table,
)
from webevents.streaming import backlog, queries

ROWS_PER_PARTITION = 3


@pytest.fixture
def users(spark, tmp_path, monkeypatch) -> list[str]:
    """Write a backlog with more users than cores and return the user IDs.

    Each user has enough messages for one state partition: an event, its duplicate and a later event.
    """
    monkeypatch.setattr(
        backlog, "ROWS_PER_STATE_PARTITION", ROWS_PER_PARTITION, raising=False
    )
    monkeypatch.setattr(backlog, "work_folder", lambda *_: str(tmp_path / "output"))
    user_ids = [
        f"user_{n:04}" for n in range(spark.sparkContext.defaultParallelism + 1)
    ]
    payloads = [
        payload(second, user_id=user_id)
        for user_id in user_ids
        for second in (0, 0, 7200)
    ]
    write_table(tmp_path, "topic_messages", make_message_rows(payloads))
    return user_ids


def state_partitions(folder: Path, output_name: str, suffix: str = "") -> int:
    """Count an output's partitions that have checkpointed state files ending in ``suffix``."""
    state_dir = folder / "output" / "_chk" / output_name / "state"
    return len({file.parent.name for file in state_dir.glob(f"*/[0-9]*/1*{suffix}")})


def test_state_partitions_scale_with_backlog_unless_overridden(spark, tmp_path):
    path = str(tmp_path / "topic")
    cores = spark.sparkContext.defaultParallelism
    assert backlog.build_folder_settings(spark, path).state_partitions == cores
    spark.range(250_000 * cores + 1).selectExpr("0L AS topic_partition").write.parquet(
        path
    )
    assert backlog.build_folder_settings(spark, path).state_partitions == cores + 1
    assert (
        backlog.build_folder_settings(spark, path, state_partitions=2).state_partitions
        == 2
    )


def test_deduplication_uses_partitioned_on_disk_state(spark, tmp_path, users):
    result_df = queries.stream_distinct_events(spark, str(tmp_path))
    assert collect_sorted_tuples(result_df, "user_id", "event_ts") == [
        (user, at(second)) for user in users for second in (0, 7200)
    ]
    assert state_partitions(tmp_path, "distinct_events", ".zip") == len(users)


def test_open_sessions_are_recovered_from_every_state_partition(spark, tmp_path, users):
    result_df = queries.recover_open_sessions(spark, str(tmp_path))
    assert collect_sorted_tuples(
        result_df, "user_id", "session_start", "events_in_session"
    ) == [(user, at(7200), 1) for user in users]
    assert state_partitions(tmp_path, "sessions") == len(users)


def test_all_aggregations_use_partitioned_on_disk_state(spark, tmp_path, users):
    output_names = ("geo_metrics", "page_metrics", "sessions")
    totals = collect_sorted_tuples(
        queries.run_all_streams(spark, str(tmp_path)), "result_name", "events"
    )
    assert totals == [
        ("events_raw", 3 * len(users)),
        *((name, 2 * len(users)) for name in sorted(2 * output_names)),
    ]
    assert [state_partitions(tmp_path, name, ".zip") for name in output_names] == [
        len(users)
    ] * 3


def test_sessionization_uses_more_state_partitions_than_cores(spark, tmp_path, users):
    result_df = queries.stream_sessions(spark, str(tmp_path))
    assert collect_sorted_tuples(
        result_df, "user_id", "session_start", "events_in_session"
    ) == [(user, at(0), 2) for user in users]
    assert state_partitions(tmp_path, "sessions") == len(users)
