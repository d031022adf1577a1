"""Tests that maintenance jobs preserve unaffected data and are safe to rerun."""

import shutil
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.streams import send, make_stream_settings
from tests.support import (
    assert_same_table,
    at,
    get_data_file_mtimes,
    make_event,
    events,
    messages,
    payload,
    read_table_rows,
    collect_sorted_tuples,
)
from webevents.operators import metrics
from webevents.operators.ingest import normalize_events
from webevents.plans import backfill
from webevents.plans.compaction import Compaction
from webevents.plans.incremental import BASE, DailyPageTable, SessionTable
from webevents.plans.queries import compact_event_archive
from webevents.schemas import EVENT_SCHEMA, SESSIONS_SCHEMA
from webevents.sinks.files import PARQUET, FileLayout
from webevents.sinks.results import ResultStore, with_date_field
from webevents.streaming.app import run_streams
from webevents.streaming.settings import ARCHIVE_OUTPUT

DAY = 86_400
FIRST, SECOND, THIRD = (date(2025, 3, day) for day in (1, 2, 3))


def dates_of(files) -> set[str]:
    return {file.parent.name.removeprefix("dt=") for file in files}


def test_daily_page_merge_is_idempotent_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    table = DailyPageTable(spark, str(tmp_path))
    table.merge(
        events(
            spark, [make_event(0, page="/"), make_event(DAY), make_event(DAY, page="/")]
        ),
        BASE,
    )
    base_files = get_data_file_mtimes(tmp_path)
    batch_df = events(
        spark,
        [
            make_event(DAY, event_type="purchase", revenue=5.0),
            make_event(2 * DAY, page=""),
        ],
    )
    table.merge(batch_df, "late")
    merged_files = get_data_file_mtimes(tmp_path)
    table.merge(batch_df, "late")

    assert (
        get_data_file_mtimes(tmp_path) == merged_files
        and base_files.items() < merged_files.items()
    )
    assert dates_of(merged_files.keys() - base_files.keys()) == {
        str(SECOND),
        str(THIRD),
    }
    assert collect_sorted_tuples(table.read("late")) == [
        (FIRST, "/", 1, 0, 0.0, "unchanged"),
        (SECOND, None, 2, 1, 5.0, "updated"),
        (SECOND, "/", 1, 0, 0.0, "unchanged"),
        (THIRD, "", 1, 0, 0.0, "inserted"),
    ]


def test_late_event_merges_sessions_across_midnight_on_retry_after_failure(
    spark, tmp_path, monkeypatch
):
    table = SessionTable(spark, str(tmp_path))
    table.create(
        events(
            spark,
            [
                make_event(DAY - 1800, page="/"),
                make_event(DAY + 1800, page="/"),
                make_event(2 * DAY, "b"),
            ],
        )
    )
    base_files = get_data_file_mtimes(tmp_path)
    batch_df = events(spark, [make_event(DAY, page="/new", revenue=2.0)])

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(table.sessions, "replace_dates", lambda *_: 1 / 0)
        table.merge(batch_df, "late")
    table.merge(batch_df, "late")
    merged_files = get_data_file_mtimes(tmp_path)
    table.merge(batch_df, "late")

    assert get_data_file_mtimes(tmp_path) == merged_files
    assert dates_of(merged_files.keys() - base_files.keys()) == {str(FIRST)}
    assert collect_sorted_tuples(table.read()) == [
        ("a", at(DAY - 1800), at(DAY + 3600), 3, 2, 2.0, 1),
        ("b", at(2 * DAY), at(2 * DAY + 1800), 1, 0, 0.0, 0),
    ]


def test_extreme_timestamps_are_merged_read_and_compacted(spark, tmp_path):
    timestamps = "0001-01-01T00:00:00+01:00", "9999-12-31T23:59:59-05:00"
    batch_df = normalize_events(
        messages(spark, [payload(0, event_time=timestamp) for timestamp in timestamps])
    ).select(*EVENT_SCHEMA.names)
    page_table = DailyPageTable(spark, str(tmp_path / "pages"))
    session_table = SessionTable(spark, str(tmp_path / "sessions"))
    page_table.merge(batch_df, BASE)
    page_table.merge(batch_df, "again")
    actual_df = page_table.read("again").selectExpr("string(dt)", "pageviews")
    assert collect_sorted_tuples(actual_df) == [("+10000-01-01", 2), ("0000-12-31", 2)]
    session_table.create(batch_df)
    session_table.merge(batch_df, "again")
    assert collect_sorted_tuples(
        session_table.read(), "events_in_session", "new_events"
    ) == [(2, 1), (2, 1)]

    source = ResultStore(spark, str(tmp_path / "source"), FileLayout((PARQUET,)))
    source.append_by_date("events", batch_df, "event_ts")
    earliest, latest = source.dates("events")
    assert source.read_range("events", EVENT_SCHEMA, earliest, FIRST).count() == 1
    compaction = Compaction(source, "events", EVENT_SCHEMA, str(tmp_path / "target"))
    assert compaction.run(before=latest + 1) == [earliest, latest]
    assert collect_sorted_tuples(compaction.report(), "compacted", "row_count") == [
        (True, 1),
        (True, 1),
    ]


def test_backfill_replaces_previous_run_unless_reconciliation_fails(
    spark, tmp_path, monkeypatch
):
    root = str(tmp_path)
    events_df = events(
        spark, [make_event(0), make_event(1, user_id=None), make_event(DAY)]
    )
    with pytest.raises(FileNotFoundError):
        backfill.get_latest_backfill(spark, root)
    backfill.backfill(events(spark, [make_event(0), make_event(2 * DAY)]), root)
    store = backfill.backfill(events_df, root)
    expected = [(FIRST, 2, 2, 1), (SECOND, 1, 1, 1)]
    assert (
        collect_sorted_tuples(
            backfill.daily_totals(store),
            "dt",
            "pageviews",
            "geo_events",
            "session_events",
        )
        == expected
    )
    assert_same_table(
        *(
            store.read("sessions", with_date_field(SESSIONS_SCHEMA), file_format)
            for file_format in store.layout.formats
        )
    )

    original_geo_metrics = metrics.geo_metrics
    monkeypatch.setattr(
        metrics,
        "geo_metrics",
        lambda df, window: original_geo_metrics(df.dropna("any"), window),
    )
    with pytest.raises(backfill.ReconciliationError):
        backfill.backfill(events_df, root)
    assert backfill.get_latest_backfill(spark, root).root == store.root


def test_compaction_preserves_rows_limits_file_size_and_handles_late_data(
    spark, tmp_path
):
    source = ResultStore(
        spark, str(tmp_path / "source"), FileLayout((PARQUET,), max_rows_per_file=4)
    )
    rows = [make_event(0)] * 95 + [make_event(DAY)] * 6 + [make_event(2 * DAY)] * 6
    source.append_by_date("events", events(spark, rows), "event_ts")
    source_files = get_data_file_mtimes(source.root)
    compaction = Compaction(
        source,
        "events",
        EVENT_SCHEMA,
        str(tmp_path / "target"),
        FileLayout(max_rows_per_file=10),
    )

    assert compaction.run(before=THIRD) == [FIRST, SECOND]
    assert compaction.run(before=THIRD) == []
    assert get_data_file_mtimes(source.root) == source_files
    compacted_files = get_data_file_mtimes(tmp_path / "target")
    assert max(pq.read_metadata(file).num_rows for file in compacted_files) <= 10
    files_per_partition = Counter(file.parent.name for file in compacted_files)
    assert files_per_partition[f"dt={FIRST}"] <= 11
    assert collect_sorted_tuples(compaction.report()) == [
        (FIRST, True, 95, 24, files_per_partition[f"dt={FIRST}"]),
        (SECOND, True, 6, 2, 1),
        (THIRD, False, 6, 2, 2),
    ]

    source.append_by_date("events", events(spark, [make_event(DAY + 1)]), "event_ts")
    assert_same_table(
        compaction.read(), source.read("events", with_date_field(EVENT_SCHEMA))
    )
    assert compaction.run(before=THIRD) == [SECOND]
    assert_same_table(
        compaction.read(), source.read("events", with_date_field(EVENT_SCHEMA))
    )

    next(file for file in source_files if f"dt={FIRST}" in file.parts).unlink()
    with pytest.raises(
        ValueError, match=f"fewer rows than the compacted copy on {FIRST}"
    ):
        compaction.run(before=THIRD)


def test_archive_compaction_ignores_uncommitted_files(spark, tmp_path):
    settings = make_stream_settings(tmp_path, outputs=(ARCHIVE_OUTPUT,), by_date=True)
    send(spark, settings, payload(0), payload(1))
    store = run_streams(spark, settings)
    (committed_file,) = get_data_file_mtimes(store.root)
    shutil.copy(
        committed_file, committed_file.with_name("part-never-committed.parquet")
    )
    compaction = Compaction(
        store, ARCHIVE_OUTPUT, EVENT_SCHEMA, str(tmp_path / "target")
    )
    assert compaction.run(before=SECOND) == [FIRST]
    assert collect_sorted_tuples(compaction.read(), "event_ts") == [(at(0),), (at(1),)]


def test_archive_compaction_skips_latest_partition(spark, awkward_dir):
    counts_by_date = Counter(
        row["kafka_timestamp"].date()
        for row in read_table_rows(awkward_dir, "topic_messages")
    )
    older_partition, latest_partition = report = collect_sorted_tuples(
        compact_event_archive(spark, awkward_dir)
    )
    assert [row[:3] for row in report] == [
        (day, day < max(counts_by_date), counts_by_date[day])
        for day in sorted(counts_by_date)
    ]
    assert (
        older_partition[3] > older_partition[4] == 1
        and latest_partition[3] == latest_partition[4]
    )
