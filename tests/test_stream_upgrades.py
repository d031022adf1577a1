"""Tests for recovering open sessions from a stopped stream and for archive schema evolution."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count, lit
from pyspark.sql.types import BooleanType

from tests.streams import send, make_stream_settings
from tests.support import (
    BASE_TIME,
    assert_close_estimates,
    at,
    get_data_file_mtimes,
    create_df,
    messages,
    payload,
    run_duckdb_query,
    collect_sorted_tuples,
)
from webevents.definitions import load_sql_definition
from webevents.operators.ingest import normalize_events
from webevents.schemas import (
    EVENT_SCHEMA,
    GEO_METRICS_SCHEMA,
    MESSAGE_SCHEMA,
    SESSIONS_SCHEMA,
    TEXT,
    schema,
)
from webevents.sinks.results import ResultStore
from webevents.streaming import evolution
from webevents.streaming.app import run_streams
from webevents.streaming.evolution import (
    EventSchema,
    read_versioned_archive,
    start_versioned_archive,
)
from webevents.streaming.outputs import CHECKPOINT_MANAGER_KEY, await_streams
from webevents.streaming.queries import recover_open_sessions
from webevents.streaming.recovery import open_sessions
from webevents.streaming.settings import ARCHIVE_OUTPUT

EXTENDED_SCHEMA = EventSchema(2, schema(app_version=TEXT, consent=BooleanType()))


def read_file_contents(folder: str) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def test_recovered_sessions_match_sql(spark, awkward_dir):
    actual = recover_open_sessions(spark, awkward_dir)
    expected = run_duckdb_query(awkward_dir, load_sql_definition("open_sessions"))
    assert expected.num_rows > 0
    assert_close_estimates(
        actual, expected, ["user_id", "session_start"], ["distinct_pages"]
    )


@pytest.mark.parametrize("state_on_disk", [False, True])
def test_recovered_sessions_match_resumed_stream_output(spark, tmp_path, state_on_disk):
    settings = make_stream_settings(
        tmp_path, outputs=("sessions",), state_on_disk=state_on_disk
    )
    checkpoint = f"{settings.checkpoint_folder}/sessions"
    assert open_sessions(spark, checkpoint).isEmpty()
    page_events = [
        payload(5000, str(page_count), page=f"/{n}", revenue=0.5)
        for page_count in (1, 300, 3000)
        for n in range(page_count)
    ]
    send(
        spark,
        settings,
        payload(0, "closed"),
        payload(3195, "twice"),
        payload(5000, "twice"),
        *page_events,
    )
    run_streams(spark, settings)

    files_before = read_file_contents(settings.output_folder)
    recovered = open_sessions(spark, checkpoint).toArrow()
    assert files_before.items() <= read_file_contents(settings.output_folder).items()
    assert collect_sorted_tuples(recovered, "watermark") == [(at(4990),)] * 5

    send(spark, settings, payload(50_000, "later"))
    written = (
        run_streams(spark, settings)
        .read("sessions", SESSIONS_SCHEMA)
        .filter("user_id != 'closed'")
        .toArrow()
    )
    exact_columns = [name for name in SESSIONS_SCHEMA.names if name != "distinct_pages"]
    assert collect_sorted_tuples(recovered, *exact_columns) == collect_sorted_tuples(
        written, *exact_columns
    )
    recovered_pages, written_pages = (
        dict(collect_sorted_tuples(table, "user_id", "distinct_pages"))
        for table in (recovered, written)
    )
    assert (
        recovered_pages == pytest.approx(written_pages, rel=0.01)
        and recovered_pages["twice"] == 0
    )


def test_schema_upgrade_archives_each_message_once_without_rewriting_files(
    spark, tmp_path
):
    settings = make_stream_settings(tmp_path)

    def publish(*payloads: bytes | None, recorded: int) -> None:
        column_overrides = {
            "message_id": lit(None).cast("long"),
            "kafka_timestamp": lit(at(recorded)),
        }
        settings.source.send(
            messages(spark, payloads).withColumns(column_overrides).coalesce(1)
        )

    publish(
        payload(0, "old", consent=True), payload(0, "old", consent=True), recorded=100
    )
    await_streams(start_versioned_archive(spark, settings, EventSchema()))
    v1_file_mtimes = get_data_file_mtimes(settings.output_folder)
    assert v1_file_mtimes and not any(
        "consent" in pq.read_schema(path).names for path in v1_file_mtimes
    )

    consent_values = [True, False, "true", 1, "", [True], {"user_id": "nested"}]
    v2_payloads = [
        payload(0, "new", consent=consent, app_version="4.1")
        for consent in consent_values
    ]
    publish(*v2_payloads, payload(0, "case", Consent=True), None, recorded=50)
    await_streams(start_versioned_archive(spark, settings, EXTENDED_SCHEMA))
    publish(payload(0, "next day"), recorded=100_000)
    await_streams(start_versioned_archive(spark, settings, EXTENDED_SCHEMA))

    archive_df = read_versioned_archive(spark, settings, EXTENDED_SCHEMA)
    assert collect_sorted_tuples(
        archive_df, "message_id", "schema_version", "user_id", "app_version", "consent"
    ) == [
        (0, 1, "old", None, None),
        (1, 1, "old", None, None),
        (2, 2, "new", "4.1", True),
        (3, 2, "new", "4.1", False),
        *((n, 2, "new", "4.1", None) for n in range(4, 9)),
        (9, 2, "case", None, None),
        (10, 2, None, None, None),
        (11, 2, "next day", None, None),
    ]
    assert (
        v1_file_mtimes.items() <= get_data_file_mtimes(settings.output_folder).items()
    )


def record(spark, settings, message_ids: list[int], day: int) -> None:
    """Send one null-payload message per ID, with a Kafka timestamp ``day`` days after ``BASE_TIME``."""
    rows = [
        {"message_id": message_id, "kafka_timestamp": at(day * 86_400)}
        for message_id in message_ids
    ]
    settings.source.send(create_df(spark, MESSAGE_SCHEMA, rows).coalesce(1))


def test_full_folder_upgrade_parses_only_new_messages_without_caching(
    spark, tmp_path, monkeypatch
):
    def normalize_with_row_count(df, fields):
        return normalize_events(df.observe("parsed", count("*").alias("rows")), fields)

    def run_and_count_parsed_rows(event_schema: EventSchema) -> int:
        await_streams(query := start_versioned_archive(spark, settings, event_schema))
        return sum(
            progress.observedMetrics["parsed"].rows for progress in query.recentProgress
        )

    settings = make_stream_settings(tmp_path)
    monkeypatch.setattr(evolution, "normalize_events", normalize_with_row_count)
    monkeypatch.setattr(type(spark.range(0)), "persist", None)
    record(spark, settings, [1, 1, 3], day=0)
    assert run_and_count_parsed_rows(EventSchema()) == 3
    record(spark, settings, [2], day=0)
    record(spark, settings, [4], day=1)
    assert run_and_count_parsed_rows(EXTENDED_SCHEMA) == 2


@pytest.mark.parametrize("batch_cap", [None, 100])
def test_upgrade_keeps_duplicate_ids_and_skips_write_without_new_messages(
    spark, tmp_path, batch_cap
):
    settings = make_stream_settings(tmp_path, batch_cap=batch_cap)
    record(spark, settings, [1, 1], day=0)
    await_streams(start_versioned_archive(spark, settings, EventSchema()))
    record(spark, settings, [1, 2, 2], day=0)
    await_streams(start_versioned_archive(spark, settings, EXTENDED_SCHEMA))
    mtimes_before = get_data_file_mtimes(settings.output_folder)
    await_streams(
        start_versioned_archive(spark, settings, replace(EXTENDED_SCHEMA, version=3))
    )
    assert get_data_file_mtimes(settings.output_folder) == mtimes_before
    actual = collect_sorted_tuples(
        read_versioned_archive(spark, settings, EXTENDED_SCHEMA),
        "message_id",
        "schema_version",
        "user_id",
    )
    assert actual == [(1, 1, None), (1, 1, None), (2, 2, None), (2, 2, None)]


def test_resumed_stream_reads_only_batch_date_partitions(spark, tmp_path, monkeypatch):
    settings = make_stream_settings(tmp_path)
    for day in range(2):
        record(spark, settings, [day], day)
    await_streams(start_versioned_archive(spark, settings, EXTENDED_SCHEMA))
    record(spark, settings, [2], day=1)
    requested_dates = []
    original_read_dates = ResultStore.read_dates

    def spy_read_dates(store, name, columns, dates):
        requested_dates.extend(map(str, dates))
        return original_read_dates(store, name, columns, dates)

    monkeypatch.setattr(ResultStore, "read_dates", spy_read_dates)
    await_streams(start_versioned_archive(spark, settings, EXTENDED_SCHEMA))
    assert requested_dates == ["2025-03-02"]


def test_rejects_added_field_with_conflicting_name():
    with pytest.raises(ValueError, match="page"):
        replace(EXTENDED_SCHEMA, added=schema(Page=TEXT))


def test_pre_epoch_events_are_archived_but_excluded_from_streaming_metrics(
    spark, tmp_path
):
    settings = make_stream_settings(tmp_path, outputs=(ARCHIVE_OUTPUT, "geo_metrics"))
    epoch_offset = -BASE_TIME.timestamp()
    send(
        spark,
        settings,
        payload(epoch_offset - 1),
        payload(epoch_offset + 1),
        payload(0),
    )
    store = run_streams(spark, settings)
    assert collect_sorted_tuples(
        store.read(ARCHIVE_OUTPUT, EVENT_SCHEMA), "event_ts"
    ) == [(at(epoch_offset - 1),), (at(epoch_offset + 1),), (at(0),)]
    assert collect_sorted_tuples(
        store.read("geo_metrics", GEO_METRICS_SCHEMA), "window_start", "events"
    ) == [(at(epoch_offset), 1)]


def test_recovery_rejects_non_session_checkpoint(spark, tmp_path):
    settings = make_stream_settings(tmp_path, outputs=("geo_metrics",))
    send(spark, settings, payload(0))
    run_streams(spark, settings)
    assert spark.conf.get(CHECKPOINT_MANAGER_KEY, None) is None
    with pytest.raises(ValueError, match="session stream"):
        open_sessions(spark, f"{settings.checkpoint_folder}/geo_metrics")
