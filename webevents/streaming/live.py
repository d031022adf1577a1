"""Additional aggregations over a stream of normalised events.

All use streaming aggregation, whose map-side partial aggregation prevents skew from high-volume users, popular pages
or bursts of duplicates. Where a result is split into two functions, the first runs on the stream and the second on
each micro-batch of closed windows; all rows of a window are emitted in the same batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    current_timestamp,
    desc,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from webevents.folders import materialize_by
from webevents.functions.measures import event_count, sum_columns, traffic_totals
from webevents.operators.ingest import correct_clock_skew, filter_identified_events
from webevents.operators.ordering import top_n_per_group
from webevents.operators.windows import (
    WATERMARK_DELAY,
    sliding_windows,
    tumbling_windows,
    watermark_events,
)
from webevents.schemas import PAYLOAD_SCHEMA, WINDOW_SCHEMA


def distinct_events(events: DataFrame, delay: str = "5 minutes") -> DataFrame:
    """Deduplicate events within the watermark, emitting each on first arrival. Use update mode.

    ``dropDuplicates`` would shuffle every duplicate. Instead, an event is new if all its occurrences share one batch,
    identified by ``current_timestamp``, which Spark holds constant within a batch and across its retries.
    """
    dedup_keys = [*PAYLOAD_SCHEMA.names, "event_ts"]
    with_batch_time = watermark_events(events, delay).withColumn(
        "batch_time", current_timestamp()
    )
    flagged_events = with_batch_time.groupBy(*dedup_keys).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    return flagged_events.filter("is_new").select(*dedup_keys)


def sliding_page_traffic(
    events: DataFrame,
    window: str = "5 minutes",
    slide: str = "1 minute",
    delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """Aggregate traffic and revenue per page over a sliding ``window`` that advances every ``slide``."""
    events = watermark_events(events, delay)
    return sliding_windows(
        events, "event_ts", window, slide, ["page"], traffic_totals("pageviews")
    )


def guarded_geo_metrics(
    events: DataFrame,
    window: str = "5 minutes",
    delay: str = "5 minutes",
    tolerance: str = "5 minutes",
) -> DataFrame:
    """Compute geo metrics, correcting future-dated events before watermarking and counting them as ``corrected``."""
    corrected_events = watermark_events(correct_clock_skew(events, tolerance), delay)
    measures = [
        event_count().alias("events"),
        count_if("clock_corrected").alias("corrected"),
    ]
    return tumbling_windows(
        corrected_events, "event_ts", window, ["country", "browser"], measures
    )


def count_page_events(
    events: DataFrame, window: str = "1 minute", delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Count events per window and page, as input to ``top_pages``."""
    events = watermark_events(events, delay)
    return tumbling_windows(
        events, "event_ts", window, ["page"], [event_count().alias("pageviews")]
    )


def top_pages(closed_counts: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` pages per window and their share of all its events, including those with a null page."""
    totals = closed_counts.groupBy(*WINDOW_SCHEMA.names).agg(
        F.sum("pageviews").alias("events")
    )
    non_null_pages = closed_counts.filter(isnotnull("page"))
    ranked_pages = top_n_per_group(
        non_null_pages, WINDOW_SCHEMA.names, [desc("pageviews"), "page"], count
    )
    share = col("pageviews") / col("events")
    return ranked_pages.join(totals, WINDOW_SCHEMA.names).select(
        *WINDOW_SCHEMA.names, "place", "page", "pageviews", share.alias("share")
    )


def aggregate_user_traffic(
    events: DataFrame, window: str = "1 minute", delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Aggregate traffic per window and user, as input to ``visitor_kinds``."""
    return tumbling_windows(
        watermark_events(events, delay),
        "event_ts",
        window,
        ["user_id"],
        traffic_totals(),
    )


def materialize_known_users(archive: DataFrame) -> DataFrame:
    """Materialise the archive's distinct user IDs to avoid reshuffling them in every batch."""
    return materialize_by(
        filter_identified_events(archive).select("user_id").distinct(), "user_id"
    )


def visitor_kinds(closed_traffic: DataFrame, known_users: DataFrame) -> DataFrame:
    """Aggregate traffic per window for anonymous, returning and new visitors. Each user is looked up once per window."""
    enriched_traffic = closed_traffic.join(
        known_users.withColumn("known", lit(True)), "user_id", "left"
    )
    visitor_kind = (
        when(isnull("user_id"), "anonymous")
        .when(col("known"), "returning")
        .otherwise("new")
    )
    return enriched_traffic.groupBy(
        *WINDOW_SCHEMA.names, visitor_kind.alias("visitor_kind")
    ).agg(*sum_columns("events", "purchases", "revenue"))


def campaign_totals(events: DataFrame) -> DataFrame:
    """Compute running totals per campaign and referrer. Late events are never dropped. Use update mode."""
    return events.groupBy("campaign", "referrer").agg(
        *traffic_totals(), F.max("event_ts").alias("last_event_ts")
    )


def user_profiles(events: DataFrame) -> DataFrame:
    """Compute running totals and the latest page per user, by event time rather than arrival order. Use update mode."""
    latest_view = F.max(when(isnotnull("page"), struct("event_ts", "page")))
    return (
        filter_identified_events(events)
        .groupBy("user_id")
        .agg(
            F.min("event_ts").alias("first_seen"),
            F.max("event_ts").alias("last_seen"),
            *traffic_totals(),
            latest_view["page"].alias("last_page"),
        )
    )


def track_partition_progress(messages: DataFrame) -> DataFrame:
    """Track the consumed offset range and the number of skipped offsets per topic partition. Use update mode."""
    first_offset = F.min("topic_offset")
    last_offset = F.max("topic_offset")
    return messages.groupBy("topic_partition").agg(
        event_count().alias("messages"),
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        (last_offset - first_offset + 1 - event_count()).alias("skipped_offsets"),
        F.max("kafka_timestamp").alias("last_record_time"),
    )
