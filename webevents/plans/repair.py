"""Deduplication and repair of results that retries and replays have written more than once.

Each input row carries the ``run_id`` and ``batch_id`` that wrote it; higher values are more recent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, lit, struct

from webevents.functions.measures import event_count, sum_columns
from webevents.functions.times import DAY, HOUR, floor_time
from webevents.operators.sessions import merge_overlapping_sessions
from webevents.schemas import PAGE_METRICS_SCHEMA


def deduplicate_page_metrics(metrics_df: DataFrame) -> DataFrame:
    """Return the latest row per window and page, with its number of ``copies`` and whether their pageviews conflict."""
    value_cols = (
        "window_end",
        "pageviews",
        "unique_users",
        "unique_sessions",
        "purchases",
        "revenue",
    )
    latest_df = metrics_df.groupBy("window_start", "page").agg(
        _latest_row(*value_cols),
        event_count().alias("copies"),
        (F.min("pageviews") != F.max("pageviews")).alias("conflicting"),
    )
    return latest_df.select("*", "last.*").select(
        *PAGE_METRICS_SCHEMA.names, "run_id", "copies", "conflicting"
    )


def rollup_page_metrics(metrics_df: DataFrame) -> DataFrame:
    """Roll up deduplicated page metrics to UTC hours and days, including each period's peak window.

    Distinct user counts are not additive, so only their maximum is kept.
    """
    hour, day = (floor_time("window_start", duration) for duration in (HOUR, DAY))
    periods = explode(create_map(lit("hour"), hour, lit("day"), day)).alias(
        "grain", "period_start"
    )
    peak = F.min(struct(-col("pageviews"), "window_start"))
    return (
        metrics_df.select("*", periods)
        .groupBy("grain", "period_start", "page")
        .agg(
            event_count().alias("windows"),
            *sum_columns("pageviews", "purchases", "revenue"),
            F.max("pageviews").alias("peak_pageviews"),
            peak["window_start"].alias("peak_window"),
            F.max("unique_users").alias("peak_users"),
        )
    )


def stitch_sessions(sessions_df: DataFrame) -> DataFrame:
    """Keep the latest version of each session fragment and merge overlapping or adjacent ones into full sessions."""
    sum_cols = ["events_in_session", "session_revenue"]
    latest_df = sessions_df.groupBy("user_id", "session_start").agg(
        _latest_row("session_end", *sum_cols)
    )
    fragments_df = latest_df.select(
        "user_id", "session_start", "last.*", lit(1).alias("pieces")
    )
    return merge_overlapping_sessions(fragments_df, "user_id", [*sum_cols, "pieces"])


def _latest_row(*value_cols: str) -> Column:
    """Return the group's latest row as the struct ``last``, breaking ties within a batch by ``value_cols`` in order."""
    return F.max(struct("run_id", "batch_id", *value_cols)).alias("last")
