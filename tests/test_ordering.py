"""Check sliced window operations and sessionization against plain Python, using small slices to exercise boundaries."""

from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, session_window

from tests.support import (
    assert_same_rows,
    assert_same_table,
    at,
    make_event,
    events,
    collect_sorted_tuples,
)
from webevents.analytics.users import flag_automated_users
from webevents.operators.metrics import geo_metrics, user_sessions
from webevents.operators.ordering import (
    RangeFrame,
    Running,
    with_slice,
    with_next_row,
    with_running_totals,
)
from webevents.operators.windows import session_windows
from webevents.sources.tables import read_archive


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_running_totals_are_independent_of_slice_width(spark, width):
    rng = Random(width)
    rows = [
        (rng.choice("aaab"), rng.randint(-40, 40), rng.choice([None, -3, 1, 8]))
        for _ in range(150)
    ]
    actual_df = with_running_totals(
        spark.createDataFrame(rows, "key string, position long, value long"),
        ["key"],
        "position",
        width,
        before=Running.max("value", RangeFrame.BEFORE),
        up_to=Running.sum("value", RangeFrame.UP_TO),
        onward=Running.min("value", RangeFrame.ONWARD),
        whole=Running.sum("value", RangeFrame.WHOLE),
    )
    expected = []
    for key, position, value in rows:
        partition_rows = [
            (row_position, row_value)
            for row_key, row_position, row_value in rows
            if row_key == key and row_value is not None
        ]
        preceding_max = max(
            (
                row_value
                for row_position, row_value in partition_rows
                if row_position < position
            ),
            default=None,
        )
        running_sum = sum(
            row_value
            for row_position, row_value in partition_rows
            if row_position <= position
        )
        suffix_min = min(
            (
                row_value
                for row_position, row_value in partition_rows
                if row_position >= position
            ),
            default=None,
        )
        expected.append(
            (
                key,
                position,
                value,
                preceding_max,
                running_sum,
                suffix_min,
                sum(row_value for _, row_value in partition_rows),
            )
        )
    assert_same_rows(collect_sorted_tuples(actual_df), expected)


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_next_row_is_found_across_slices(spark, width):
    rng = Random(width)
    positions = {
        key: sorted(rng.sample(range(-60, 60), size))
        for key, size in [("a", 50), (None, 5), ("b", 1)]
    }
    df = spark.createDataFrame(
        [(key, n) for key in positions for n in positions[key]],
        "key string, position long",
    )
    actual_df = with_next_row(with_slice(df, "position", width), ["key"], ["position"])
    expected = [
        (key, *pair) for key in positions for pair in pairwise([*positions[key], None])
    ]
    assert_same_rows(
        collect_sorted_tuples(
            actual_df.select("key", "position", col("next.position").alias("following"))
        ),
        expected,
    )


def test_window_and_session_boundaries(spark):
    events_df = events(
        spark,
        [
            make_event(0, page="/"),
            make_event(30, page="/"),
            make_event(60.000001),
            make_event(5, user_id=None),
        ],
    )
    windows = collect_sorted_tuples(
        geo_metrics(events_df, "30 seconds"), "window_start", "events"
    )
    assert windows == [(at(0), 2), (at(30), 1), (at(60), 1)]
    expected_sessions = [
        ("a", at(0), at(60), 2, 1, 0.0),
        ("a", at(60.000001), at(90.000001), 1, 0, 0.0),
    ]
    assert (
        collect_sorted_tuples(user_sessions(events_df, "30 seconds"))
        == expected_sessions
    )


@pytest.mark.parametrize("gap", ["20 seconds", "7 minutes", "1 hour"])
def test_sliced_sessions_match_native_session_window(spark, awkward_dir, gap):
    archive_df = read_archive(spark, awkward_dir)
    native_df = (
        archive_df.filter("user_id IS NOT NULL")
        .groupBy("user_id", session_window("event_ts", gap))
        .count()
    )
    actual_df = user_sessions(archive_df, gap).drop("distinct_pages", "session_revenue")
    assert_same_table(
        actual_df,
        native_df.select("user_id", "session_window.*", "count").toDF(
            *actual_df.columns
        ),
    )


def test_session_windows_do_not_overwrite_input_columns(spark):
    column_names = ["slice", "span", "time_us", "key", "session_start"]
    events_df = events(spark, [make_event(0), make_event(1)]).withColumns(
        dict.fromkeys(column_names, lit(1))
    )
    actual_df = session_windows(
        events_df,
        "event_ts",
        "1 minute",
        ["user_id"],
        [F.sum(name) for name in column_names],
    )
    assert collect_sorted_tuples(actual_df) == [("a", at(0), at(61), 2, 2, 2, 2, 2)]


def test_peak_event_rate_is_detected_across_slice_boundary(spark):
    burst = [make_event(570 + 2 * n, "fast") for n in range(30)]
    below_threshold = [make_event(570 + 2 * n, "slower") for n in range(29)] + [
        make_event(630, "slower")
    ]
    long_session = [make_event(1800 * n, "patient") for n in range(9)]
    actual = collect_sorted_tuples(
        flag_automated_users(events(spark, burst + below_threshold + long_session))
    )
    assert actual == [
        ("fast", 30, 30, 58.0, True, False),
        ("patient", 9, 1, 14_400.0, False, True),
    ]
