"""Tests for the streaming application: late data, restarts, failures and run IDs."""

from collections import defaultdict
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.streams import send, make_stream_settings
from tests.support import (
    assert_close_estimates,
    assert_same_rows,
    at,
    data_dir,
    get_data_file_mtimes,
    payload,
    run_duckdb_query,
    collect_sorted_tuples,
)
from webevents.definitions import load_sql_definition
from webevents.schemas import (
    EVENT_SCHEMA,
    GEO_METRICS_SCHEMA,
    PAGE_METRICS_SCHEMA,
    SESSIONS_SCHEMA,
)
from webevents.session import RECOMMENDED_SETTINGS, configured
from webevents.sinks.files import CSV, FORMATS, FileLayout
from webevents.sinks.results import ResultStore
from webevents.sources.topics import LATEST
from webevents.streaming import queries
from webevents.streaming.app import run_streams, start_streams
from webevents.streaming.backlog import build_backlog_settings
from webevents.streaming.freshness import measure_freshness
from webevents.streaming.outputs import await_streams, supervised
from webevents.streaming.reports import compute_output_totals
from webevents.streaming.settings import ARCHIVE_OUTPUT, ZERO_TRIGGER_INTERVAL


@pytest.mark.parametrize(
    ("query", "definition", "key", "estimates"),
    [
        (
            queries.stream_page_metrics,
            "closed_page_metrics",
            ["window_start", "page"],
            PAGE_METRICS_SCHEMA.names[4:6],
        ),
        (
            queries.stream_sessions,
            "closed_sessions",
            ["user_id", "session_start"],
            ["distinct_pages"],
        ),
    ],
)
def test_approximate_results_are_close_to_exact_sql(
    spark, awkward_dir, query, definition, key, estimates
):
    for input_dir in (awkward_dir, data_dir("sf0.1")):
        assert_close_estimates(
            query(spark, input_dir),
            run_duckdb_query(input_dir, load_sql_definition(definition)),
            key,
            estimates,
        )


@pytest.mark.parametrize(
    ("min_partitions", "state_on_disk"), [(None, False), (4, True)]
)
def test_sessions_are_independent_of_partitioning_and_keep_no_per_event_state(
    spark, tmp_path, min_partitions, state_on_disk
):
    settings = make_stream_settings(
        tmp_path, outputs=("sessions",), state_on_disk=state_on_disk
    )
    settings = replace(
        settings, source=replace(settings.source, min_partitions=min_partitions)
    )
    send(spark, settings, payload(10_000, "z"))
    store = run_streams(spark, settings)
    send(
        spark,
        settings,
        payload(7000),
        payload(8000),
        payload(9000),
        *(payload(50_000 + n, "z") for n in range(500)),
    )
    [query] = start_streams(spark, settings)
    await_streams(query)
    expected = [("a", at(9000), at(10_800), 1), ("z", at(10_000), at(11_800), 1)]
    assert (
        collect_sorted_tuples(
            store.read("sessions", SESSIONS_SCHEMA), *SESSIONS_SCHEMA.names[:4]
        )
        == expected
    )
    assert (
        sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)
        == 1
    )


def test_hourly_batch_sessions_match_python_reference(spark, awkward_dir):
    gap = timedelta(minutes=30)
    batches = defaultdict(list)
    open_sessions = []
    closed_sessions = []
    watermarks = [datetime.min] * 2
    for row in run_duckdb_query(
        awkward_dir, load_sql_definition("normalize_events")
    ).to_pylist():
        if row["user_id"] is not None:
            window = (
                row["user_id"],
                row["event_ts"],
                row["event_ts"] + gap,
                1,
                row["revenue"] or 0.0,
            )
            batches[row["kafka_timestamp"].isoformat(timespec="hours")].append(window)
    for windows in [*(batches[hour] for hour in sorted(batches)), []]:
        merged = []
        for window in sorted(
            open_sessions + [window for window in windows if window[2] > watermarks[-2]]
        ):
            if merged and window[0] == merged[-1][0] and window[1] <= merged[-1][2]:
                user, start, end, count, revenue = merged.pop()
                window = (
                    user,
                    start,
                    max(end, window[2]),
                    count + window[3],
                    revenue + window[4],
                )
            merged.append(window)
        closed_sessions += [
            session for session in merged if session[2] <= watermarks[-1]
        ]
        open_sessions = [session for session in merged if session[2] > watermarks[-1]]
        candidate_watermarks = [
            window[1] - timedelta(seconds=10, microseconds=window[1].microsecond % 1000)
            for window in windows
        ]
        watermarks.append(max([watermarks[-1], *candidate_watermarks]))

    actual = collect_sorted_tuples(queries.stream_late_sessions(spark, awkward_dir))
    actual_tz_naive = [
        (row[0], *(time.replace(tzinfo=None) for time in row[1:3]), *row[3:])
        for row in actual
    ]
    assert_same_rows(actual_tz_naive, closed_sessions)


@pytest.mark.parametrize("parse_once", [False, True])
def test_restart_preserves_open_windows_without_duplicating_output(
    spark, tmp_path, parse_once
):
    settings = make_stream_settings(
        tmp_path, session_gap="30 seconds", parse_once=parse_once
    )
    send(spark, settings, payload(0), payload(65))
    run_streams(spark, settings)
    first_files = get_data_file_mtimes(settings.output_root)
    run_streams(spark, settings)
    assert get_data_file_mtimes(settings.output_root) == first_files

    send(spark, settings, payload(1), payload(70), payload(200))
    store = run_streams(spark, settings)
    assert first_files.items() < get_data_file_mtimes(settings.output_root).items()
    expected_totals = [
        (name, file_format, 2, 3)
        for name in settings.outputs[1:]
        for file_format in FORMATS
    ]
    actual = collect_sorted_tuples(
        compute_output_totals(store),
        "result_name",
        "file_format",
        "row_count",
        "events",
    )
    assert_same_rows(actual, [(ARCHIVE_OUTPUT, "parquet", 5, 5), *expected_totals])


@pytest.mark.parametrize("by_date", [False, True])
def test_live_queries_stream_from_initially_empty_archive(spark, tmp_path, by_date):
    settings = make_stream_settings(
        tmp_path,
        outputs=(ARCHIVE_OUTPUT, "geo_metrics"),
        parse_once=True,
        by_date=by_date,
    )
    Path(settings.source.path).mkdir()
    with supervised(
        start_streams(spark, replace(settings, trigger_interval=ZERO_TRIGGER_INTERVAL))
    ) as active_queries:
        send(spark, settings, payload(0), payload(65))
        for query in active_queries:
            query.processAllAvailable()
    written = ResultStore(spark, settings.output_folder).read(
        "geo_metrics", GEO_METRICS_SCHEMA
    )
    assert collect_sorted_tuples(written, "window_start", "events") == [(at(0), 1)]


def test_partial_write_failure_stops_all_queries_and_restart_recovers(
    spark, tmp_path, monkeypatch
):
    append_format = ResultStore.append_format

    def fail_on_csv(store, name, file_format, rows, batch):
        if file_format == CSV:
            raise OSError("no room for CSV")
        return append_format(store, name, file_format, rows, batch)

    settings = make_stream_settings(
        tmp_path, outputs=(ARCHIVE_OUTPUT, "geo_metrics"), by_date=True
    )
    send(spark, settings, payload(-1), payload(0), payload(65))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="no room for CSV"
    ):
        patch.setattr(ResultStore, "append_format", fail_on_csv)
        run_streams(spark, replace(settings, trigger_interval=ZERO_TRIGGER_INTERVAL))
    assert not spark.streams.active

    send(spark, settings, payload(66), payload(200))
    store = run_streams(spark, settings)
    for file_format in FORMATS:
        written = store.read("geo_metrics", GEO_METRICS_SCHEMA, file_format)
        assert collect_sorted_tuples(written, "window_start", "events") == [
            (at(-30), 1),
            (at(0), 1),
            (at(60), 2),
        ]


def test_run_id_isolates_state_and_output(spark, tmp_path):
    settings = make_stream_settings(
        tmp_path, outputs=("geo_metrics",), checkpoint_root=str(tmp_path / "state")
    )
    send(spark, settings, payload(0), payload(65))
    first = run_streams(spark, replace(settings, run_id="first"))
    first_files = get_data_file_mtimes(first.root)
    send(spark, settings, payload(1))
    second = run_streams(spark, replace(settings, run_id="second"))
    assert [
        collect_sorted_tuples(store.read("geo_metrics", GEO_METRICS_SCHEMA), "events")
        for store in (first, second)
    ] == [[(1,)], [(2,)]]
    assert get_data_file_mtimes(first.root) == first_files
    assert (tmp_path / "state" / "second" / "geo_metrics" / "commits").is_dir()


def test_new_checkpoint_is_not_treated_as_retry(spark, tmp_path):
    for run_index in (0, 1):
        settings = make_stream_settings(
            tmp_path / str(run_index), outputs=("geo_metrics",)
        )
        settings = replace(
            settings,
            output_root=str(tmp_path / "out"),
            checkpoint_root=settings.output_root,
        )
        send(spark, settings, payload(30 * run_index), payload(200))
        store = run_streams(spark, settings)
    assert collect_sorted_tuples(
        store.read("geo_metrics", GEO_METRICS_SCHEMA), "window_start"
    ) == [(at(0),), (at(30),)]


def test_latest_start_position_applies_only_to_first_run(spark, tmp_path):
    settings = make_stream_settings(
        tmp_path, outputs=(ARCHIVE_OUTPUT,), start_position=LATEST
    )
    send(spark, settings, payload(0, "before the first start"))
    run_streams(spark, settings)
    send(
        spark,
        settings,
        payload(1, "while stopped"),
        recorded=datetime.now().astimezone(),
    )
    assert collect_sorted_tuples(
        run_streams(spark, settings).read(ARCHIVE_OUTPUT, EVENT_SCHEMA), "user_id"
    ) == [("while stopped",)]


def test_production_settings_use_rocksdb_and_write_compressed_date_partitions(
    spark, tmp_path
):
    settings = (
        make_stream_settings(tmp_path, files=FileLayout(writers=1))
        .for_production()
        .bounded()
    )
    send(
        spark,
        settings,
        payload(0, page="/a"),
        payload(0, "b", page="/b"),
        payload(9000),
    )
    with configured(spark, RECOMMENDED_SETTINGS):
        store = run_streams(spark, replace(settings, start_position=at(0)))
    assert list(Path(settings.checkpoint_folder).rglob("*.changelog"))
    assert (
        len(
            list(
                Path(store.path(ARCHIVE_OUTPUT, "parquet")).glob("dt=2025-03-01/part-*")
            )
        )
        == 1
    )
    for name in settings.outputs[1:]:
        assert (
            len(list(Path(store.path(name, CSV)).glob("dt=2025-03-01/*/part-*.csv.gz")))
            == 1
        )
        assert (
            len(
                list(
                    Path(store.path(name, "parquet")).glob(
                        "dt=2025-03-01/*/part-*.snappy.parquet"
                    )
                )
            )
            == 1
        )


def test_console_taps_print_limited_rows_without_truncation(spark, tmp_path, capsys):
    settings = make_stream_settings(tmp_path, outputs=(ARCHIVE_OUTPUT,), taps=True)
    send(spark, settings, *[payload(0, page="/" + "p" * 300, referrer="r" * 300)] * 25)
    run_streams(spark, settings)
    stdout = capsys.readouterr().out
    assert (stdout.count("r" * 300), stdout.count("p" * 300)) == (10, 10 + 20)


def test_freshness_reflects_trigger_interval_and_covers_all_closed_windows(
    spark, awkward_dir
):
    interval = 12
    settings = build_backlog_settings(
        spark, awkward_dir, trigger_interval=f"{interval} seconds", state_partitions=2
    )
    report = measure_freshness(spark, settings)
    assert report.filter("backlog").count() > 0
    live_rows = collect_sorted_tuples(
        report.filter("NOT backlog"), "passed_at", "written_at", "seconds_to_files"
    )
    assert live_rows and all(0 < seconds < 5 * interval for _, _, seconds in live_rows)
    # Triggers fire at multiples of the interval. One reads the last message; its watermark applies only in the next.
    passed_at, written_at, _ = live_rows[-1]
    assert written_at.timestamp() // interval > passed_at.timestamp() // interval

    # Late-event drops depend on timing, so check row counts against the files and only the max window end against SQL.
    reported = report.groupBy("result_name").agg(
        {"row_count": "sum", "window_end": "max"}
    )
    written = compute_output_totals(ResultStore(spark, settings.output_folder))
    assert (
        collect_sorted_tuples(reported, "result_name", "sum(row_count)")
        == collect_sorted_tuples(written, "result_name", "row_count")[1::2]
    )
    expected_ends = collect_sorted_tuples(
        run_duckdb_query(awkward_dir, load_sql_definition("run_all_streams")),
        "result_name",
        "last_time",
    )
    assert (
        collect_sorted_tuples(reported, "result_name", "max(window_end)")
        == expected_ends[1::2]
    )


@pytest.mark.parametrize(
    "changes",
    [
        {"outputs": ("clicks",)},
        {"outputs": ("sessions",), "parse_once": True},
        {"start_position": "middle"},
        {"start_position": datetime(2025, 1, 1)},
        {"page_window": "0 seconds"},
        {"session_gap": "a while"},
        {"batch_cap": 0},
    ],
)
def test_rejects_invalid_settings(tmp_path, changes):
    with pytest.raises(ValueError):
        make_stream_settings(tmp_path, **changes)
