"""Batch sessionization by inactivity gap, without shuffling all events of a key to one task.

Time is split into slices no longer than the gap, so a key's events in one slice always share a session. A regular
aggregation, with map-side combining before the shuffle, reduces each slice to one row. Only those rows are scanned in
order, and their number per key is bounded by the time range, even for hot keys.

Times in this module are integer microseconds, in columns that end in ``_us``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lag,
    timestamp_micros,
    unix_micros,
    when,
)

from webevents.functions.measures import event_count, revenue_sum, sum_columns
from webevents.functions.times import HOUR, MINUTE, micros, shift_time
from webevents.operators.ingest import filter_identified_events
from webevents.operators.ordering import SLICE_COLUMN, with_slice
from webevents.operators.skew import repartition_by_keys

SESSION_GAP = "30 minutes"
MAX_SLICE_WIDTH = 10 * MINUTE

USER_SLICE_KEYS = ["user_id", SLICE_COLUMN]
USER_SESSION_KEYS = ["user_id", "start_us"]


def get_slice_width(gap: str) -> int:
    if micros(gap) <= 0:
        raise ValueError("the session gap must be longer than zero")
    return min(micros(gap), MAX_SLICE_WIDTH)


def with_time_slice(df: DataFrame, time_column: str, gap: str) -> DataFrame:
    """Add ``time_us`` and its ``slice``. Rows with a null timestamp are dropped."""
    timestamped = df.filter(col(time_column).isNotNull()).withColumn(
        "time_us", unix_micros(time_column)
    )
    return with_slice(timestamped, "time_us", get_slice_width(gap))


def enable_shuffle_reuse(slice_totals: DataFrame) -> DataFrame:
    """Let several branches of one query read a per-slice aggregate from a single scan and shuffle.

    Spark reuses a shuffle only if all its consumers need the same rows and columns. These filters remove nothing, but
    they stop the optimizer from pruning columns per consumer, and from pushing a join's null check into only one branch.
    """
    return slice_totals.filter(isnotnull(SLICE_COLUMN)).dropna("all")


def slice_user_events(events: DataFrame, gap: str) -> DataFrame:
    """Keep the events of identified users and assign each to a time slice."""
    return with_time_slice(filter_identified_events(events), "event_ts", gap)


def aggregate_slices(
    sliced_events: DataFrame, *aggregates: Column, key: str = "user_id"
) -> DataFrame:
    """Return one row per key and slice, with ``first_us``, ``last_us`` and the given ``aggregates``."""
    time_bounds = F.min("time_us").alias("first_us"), F.max("time_us").alias("last_us")
    return sliced_events.groupBy(key, SLICE_COLUMN).agg(*time_bounds, *aggregates)


def session_start(gap: str, key: str = "user_id") -> Column:
    """Return the time of the session's first event for each row of ``aggregate_slices``."""
    key_window = Window.partitionBy(key).orderBy("first_us")
    inactivity_us = col("first_us") - lag("last_us").over(key_window)
    new_session_start = when(
        inactivity_us.isNull() | (inactivity_us > micros(gap)), col("first_us")
    )
    return F.max(new_session_start).over(
        key_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def sessionize_slices(
    sliced_events: DataFrame, gap: str, *aggregates: Column, key: str = "user_id"
) -> DataFrame:
    """Run ``aggregate_slices`` and add ``start_us``, which together with the key identifies the slice's session.

    The result is partitioned by key, so grouping it by session or by key needs no further shuffle.
    """
    return aggregate_slices(sliced_events, *aggregates, key=key).withColumn(
        "start_us", session_start(gap, key)
    )


def aggregate_slice_pages(sliced_events: DataFrame, gap: str) -> DataFrame:
    """Aggregate ``slice_user_events`` per user, slice and page, with ``first_ts`` and the implied ``session_end``."""
    return sliced_events.groupBy(*USER_SLICE_KEYS, "page").agg(
        F.min("event_ts").alias("first_ts"),
        shift_time(F.max("event_ts"), micros(gap)).alias("session_end"),
        event_count().alias("events_in_session"),
        revenue_sum().alias("session_revenue"),
    )


def session_pages(
    events: DataFrame, gap: str, is_unskewed: Column | None = None
) -> DataFrame:
    """Return ``aggregate_slice_pages`` rows with their ``session_start``.

    Repeated events are aggregated before the join so that they cannot skew it. Events matching ``is_unskewed`` are
    first repartitioned by user and slice, so the page totals, slice bounds and join share one shuffle.
    """
    sliced_events = slice_user_events(events, gap)
    if is_unskewed is None:
        page_totals = aggregate_slice_pages(sliced_events, gap)
    else:
        skewed_totals = repartition_by_keys(
            aggregate_slice_pages(sliced_events.filter(~is_unskewed), gap),
            USER_SLICE_KEYS,
        )
        page_totals = aggregate_slice_pages(
            repartition_by_keys(sliced_events.filter(is_unskewed), USER_SLICE_KEYS), gap
        ).union(skewed_totals)
    page_totals = enable_shuffle_reuse(page_totals)
    first_us = unix_micros(F.min("first_ts"))
    last_us = unix_micros(F.max("session_end")) - micros(gap)
    slice_bounds = page_totals.groupBy(*USER_SLICE_KEYS).agg(
        first_us.alias("first_us"), last_us.alias("last_us")
    )
    session_starts = slice_bounds.select(
        *USER_SLICE_KEYS, timestamp_micros(session_start(gap)).alias("session_start")
    )
    return page_totals.join(session_starts, USER_SLICE_KEYS)


def merged_start(keys: Sequence[str], start_column: str = "session_start") -> Column:
    """Return each row's start after merging overlapping or adjacent ``start_column`` to ``session_end`` intervals."""
    key_window = Window.partitionBy(*keys).orderBy(start_column)
    max_previous_end = F.max("session_end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_start = when(
        max_previous_end.isNull() | (col(start_column) > max_previous_end),
        col(start_column),
    )
    return F.max(new_session_start).over(key_window)


def merge_overlapping_sessions(
    partial_sessions: DataFrame, key: str, total_columns: Sequence[str]
) -> DataFrame:
    """Merge each key's overlapping or adjacent partial sessions, summing ``total_columns``.

    Partial sessions that start in the same hour are merged first, which leaves few rows even for a hot key.
    """

    def merge_intervals(df: DataFrame, keys: list[str]) -> DataFrame:
        by_session = df.withColumn("session_start", merged_start(keys)).groupBy(
            *keys, "session_start"
        )
        return by_session.agg(
            F.max("session_end").alias("session_end"), *sum_columns(*total_columns)
        )

    by_hour = with_slice(
        partial_sessions.withColumn("start_us", unix_micros("session_start")),
        "start_us",
        HOUR,
    )
    return merge_intervals(merge_intervals(by_hour, [key, SLICE_COLUMN]), [key])
