"""The three core aggregations. Each takes normalised events, as a batch DataFrame or a watermarked stream."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from webevents.functions.measures import (
    distinct_count,
    event_count,
    purchase_count,
    revenue_sum,
    sum_columns,
)
from webevents.operators.ingest import filter_identified_events
from webevents.operators.sessions import SESSION_GAP, session_pages
from webevents.operators.windows import (
    single_shuffle_windows,
    session_windows,
    tumbling_windows,
)
from webevents.schemas import GEO_METRICS_SCHEMA, PAGE_METRICS_SCHEMA, SESSIONS_SCHEMA

PAGE_WINDOW = "20 seconds"
GEO_WINDOW = "30 seconds"


def page_metrics(
    events: DataFrame,
    window: str = PAGE_WINDOW,
    exact: bool = False,
    gather: Column | None = None,
) -> DataFrame:
    """Aggregate traffic, visitors, purchases and revenue per window and page.

    ``pageviews`` counts events of every type. ``unique_sessions`` counts client session IDs, which are unrelated to
    the sessions computed here. Distinct counts are approximate unless ``exact`` is set, which requires batch input.

    In batch mode, the optional ``gather`` predicate selects groups that fit in one task, which are counted exactly in
    a single shuffle. It must depend only on the window and page, and never be null; see ``skew.build_unskewed_filters``.
    """
    aggregates = _page_aggregates(partial(distinct_count, exact=exact))
    if gather is None:
        return tumbling_windows(events, "event_ts", window, ["page"], aggregates)
    distinct_columns = ["user_id", "session_id"]
    unskewed_metrics = single_shuffle_windows(
        events.filter(gather),
        "event_ts",
        window,
        ["page"],
        _page_aggregates(count),
        once=distinct_columns,
    )
    return unskewed_metrics.union(
        tumbling_windows(
            events.filter(~gather), "event_ts", window, ["page"], aggregates
        )
    )


def _page_aggregates(count_visitors: Callable[[str], Column]) -> list[Column]:
    return [
        event_count().alias("pageviews"),
        count_visitors("user_id").alias("unique_users"),
        count_visitors("session_id").alias("unique_sessions"),
        purchase_count().alias("purchases"),
        revenue_sum().alias("revenue"),
    ]


def geo_metrics(events: DataFrame, window: str = GEO_WINDOW) -> DataFrame:
    """Count events per window, country and browser."""
    return tumbling_windows(
        events,
        "event_ts",
        window,
        ["country", "browser"],
        [event_count().alias("events")],
    )


def user_sessions(
    events: DataFrame, gap: str = SESSION_GAP, gather: Column | None = None
) -> DataFrame:
    """Aggregate events, distinct pages and revenue per session for identified users.

    Page counts are exact in batch mode and approximate in streaming. In batch mode, the optional ``gather`` predicate
    selects user time slices that fit in one task, which then need fewer shuffles. It must never be null; see
    ``skew.build_unskewed_filters``.
    """
    distinct_pages = distinct_count("page", exact=not events.isStreaming).alias(
        "distinct_pages"
    )
    if events.isStreaming:
        stream_aggregates = [
            event_count().alias("events_in_session"),
            distinct_pages,
            revenue_sum().alias("session_revenue"),
        ]
        return session_windows(
            filter_identified_events(events),
            "event_ts",
            gap,
            ["user_id"],
            stream_aggregates,
        )
    batch_aggregates = (
        F.max("session_end").alias("session_end"),
        distinct_pages,
        *sum_columns("events_in_session", "session_revenue"),
    )
    return (
        session_pages(events, gap, gather)
        .groupBy("user_id", "session_start")
        .agg(*batch_aggregates)
        .select(*SESSIONS_SCHEMA.names)
    )


@dataclass(frozen=True)
class ResultSpec:
    """A result's schema and the names of its start time, end time, event count and revenue columns."""

    schema: StructType
    start: str
    end: str
    events: str
    revenue: str | None


RESULTS = {
    "page_metrics": ResultSpec(
        PAGE_METRICS_SCHEMA, "window_start", "window_end", "pageviews", "revenue"
    ),
    "geo_metrics": ResultSpec(
        GEO_METRICS_SCHEMA, "window_start", "window_end", "events", None
    ),
    "sessions": ResultSpec(
        SESSIONS_SCHEMA,
        "session_start",
        "session_end",
        "events_in_session",
        "session_revenue",
    ),
}
