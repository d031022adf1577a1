"""Streaming jobs that run to completion over a directory of input tables.

Each job writes to a new working directory, then reads back and returns its output. Unless stated otherwise, the
recorded topic is processed as a single backlog, so no event is late. Windows still open at the final watermark remain
in the checkpoint and are not returned.
"""

import math
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from webevents.folders import FileSystemClient, work_folder
from webevents.operators import ingest
from webevents.schemas import (
    EVENT_SCHEMA,
    GEO_METRICS_SCHEMA,
    LONG,
    MESSAGE_SCHEMA,
    PAYLOAD_SCHEMA,
    SESSIONS_SCHEMA,
    schema,
)
from webevents.sinks.files import PARQUET_ONLY, write_table
from webevents.sinks.publish import publish_events
from webevents.sinks.versions import KeyedTable
from webevents.sources.generator import DEFAULT_SEED
from webevents.sources.tables import read_archive, read_messages, read_table, table_path
from webevents.sources.topics import (
    EARLIEST,
    KafkaTopic,
    MessageFolder,
    StartPosition,
    Topic,
    stream_parquet,
)
from webevents.streaming import carts, live, reports
from webevents.streaming.app import PARSED_TAP_ROWS, RAW_TAP_ROWS, run_streams
from webevents.streaming.backlog import (
    build_backlog_settings,
    drain_stream,
    build_folder_settings,
    replay_and_upsert,
    replay_hourly,
    run_single_result,
)
from webevents.streaming.freshness import measure_freshness
from webevents.streaming.outputs import OutputManager, await_streams
from webevents.streaming.producer import produce_events
from webevents.streaming.recovery import open_sessions
from webevents.streaming.settings import (
    ARCHIVE_OUTPUT,
    ZERO_TRIGGER_INTERVAL,
    StreamSettings,
)


def run_all_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole application and return one row of totals for each output and file format."""
    settings = build_backlog_settings(
        spark, data_dir, parse_once=True, state_on_disk=True, state_changelog=False
    )
    return reports.compute_output_totals(run_streams(spark, settings))


def run_production_settings(
    spark: SparkSession,
    data_dir: str,
    start_time: datetime = datetime(2025, 3, 10, 22, tzinfo=UTC),
) -> DataFrame:
    """Run the application with production settings as if first started at ``start_time``; return totals per date."""
    settings = (
        build_backlog_settings(spark, data_dir, parse_once=True)
        .for_production()
        .bounded()
    )
    return reports.compute_daily_output_totals(
        run_streams(spark, replace(settings, start_position=start_time))
    )


def stream_event_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every message as exactly one typed event, including malformed and duplicate messages."""
    return run_streams(
        spark, build_backlog_settings(spark, data_dir, outputs=(ARCHIVE_OUTPUT,))
    ).read(ARCHIVE_OUTPUT, EVENT_SCHEMA)


def stream_page_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic, approximate unique visitors, purchases and revenue per page and closed 20-second window."""
    return run_single_result(
        spark, build_backlog_settings(spark, data_dir), "page_metrics"
    )


def stream_geo_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per country, browser and closed 30-second window."""
    return run_single_result(
        spark, build_backlog_settings(spark, data_dir), "geo_metrics"
    )


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events by user and return the sessions closed by a 30-minute inactivity gap."""
    return run_single_result(spark, build_backlog_settings(spark, data_dir), "sessions")


def recover_open_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visits still in progress when the session stream stops, taken from its checkpoint and stored apart."""
    settings = build_backlog_settings(spark, data_dir, outputs=("sessions",))
    run_streams(spark, settings)
    open_sessions_df = open_sessions(spark, f"{settings.checkpoint_folder}/sessions")
    return write_table(open_sessions_df, f"{settings.output_folder}/open_sessions")


def publish_then_aggregate(
    spark: SparkSession,
    data_dir: str,
    record_time: datetime = datetime(2025, 3, 11, 5, tzinfo=UTC),
) -> DataFrame:
    """Publish the outbox events, consume them, and return page metrics without the approximate distinct counts."""
    topic = MessageFolder(work_folder(spark, "topic"))
    publish_events(read_table(spark, data_dir, "outbox_events"), topic, record_time)
    metrics_df = run_single_result(
        spark, build_folder_settings(spark, topic.path, source=topic), "page_metrics"
    )
    return metrics_df.drop("unique_users", "unique_sessions")


def tap_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print a few raw messages per batch to verify ingestion, and return all messages processed."""
    settings = build_backlog_settings(spark, data_dir, files=PARQUET_ONLY)
    return _run_tap(
        settings,
        "raw_tap",
        ingest.decode_messages(settings.source.stream(spark)),
        RAW_TAP_ROWS,
    )


def tap_parsed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print a few parsed events per batch to verify parsing, and return all events processed."""
    settings = build_backlog_settings(spark, data_dir, files=PARQUET_ONLY)
    return _run_tap(
        settings,
        "parsed_tap",
        ingest.preview_events(_read_event_stream(spark, settings)),
        PARSED_TAP_ROWS,
    )


def throttled_ingest(
    spark: SparkSession, data_dir: str, cap: int | None = None
) -> DataFrame:
    """Ingest the backlog in offset order and return each message's partition, offset and batch number.

    ``cap`` limits the messages per batch. It defaults to the application's limit, raised if needed to finish within
    eight batches.
    """
    settings = build_backlog_settings(spark, data_dir, files=PARQUET_ONLY)
    cap = cap or max(
        StreamSettings.batch_cap, math.ceil(settings.source.read(spark).count() / 8)
    )
    output_manager = OutputManager(spark, replace(settings, batch_cap=cap))
    await_streams(
        output_manager.append(
            "messages",
            settings.source.stream(spark, batch_cap=cap),
            number_column="batch_no",
        )
    )
    offsets_schema = schema(
        message_id=LONG, topic_partition=LONG, topic_offset=LONG, batch_no=LONG
    )
    return output_manager.store.read("messages", offsets_schema)


def generate_event_stream(
    spark: SparkSession, data_dir: str, num_batches: int = 4
) -> DataFrame:
    """Publish one synthetic event per recorded message in ``num_batches`` batches, then read them back."""
    message_count = read_messages(spark, data_dir).count()
    rows_per_batch = max(math.ceil(message_count / num_batches), 1)
    work_dir = work_folder(spark, "load")
    topic = MessageFolder(f"{work_dir}/topic")
    FileSystemClient(spark, work_dir).make(topic.path)
    produce_events(
        spark,
        topic,
        f"{work_dir}/checkpoint",
        rows_per_batch,
        tick=ZERO_TRIGGER_INTERVAL,
        count=message_count,
        seed=DEFAULT_SEED,
    )
    published_df = topic.read(spark, schema(MESSAGE_SCHEMA, event_no=LONG, tick=LONG))
    return ingest.parse_events(published_df).select(
        "event_no", "tick", *PAYLOAD_SCHEMA.names
    )


def subscribe_live_topic(
    spark: SparkSession,
    data_dir: str,
    topic: Topic | None = None,
    start_position: StartPosition = EARLIEST,
) -> DataFrame:
    """Consume a topic up to its latest offsets and return the progress and skipped offsets of each partition.

    Pass a ``KafkaTopic`` to subscribe to a broker. Defaults to the recorded topic.
    """
    settings = build_backlog_settings(spark, data_dir)
    topic = topic or replace(settings.source, min_partitions=KafkaTopic.min_partitions)
    progress_df = live.track_partition_progress(topic.stream(spark, start_position))
    table = KeyedTable(
        spark,
        f"{settings.output_folder}/partitions",
        progress_df.schema,
        ["topic_partition"],
    )
    await_streams(
        OutputManager(spark, settings).upsert("partitions", progress_df, table)
    )
    return table.read()


def timed_trigger_freshness(
    spark: SparkSession, data_dir: str, interval: str = "30 seconds"
) -> DataFrame:
    """Run the result streams on a processing-time trigger and report the latency from window end to file write.

    The recorded topic is replayed in chunks while the streams run. A window's latency is measured from the first
    arrival that reaches its end. Takes two to three times ``interval`` to run.
    """
    return measure_freshness(
        spark, build_backlog_settings(spark, data_dir, trigger_interval=interval)
    )


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute geo metrics from hourly batches. Late events are always archived, but only counted in open windows."""
    return replay_hourly(spark, data_dir, outputs=(ARCHIVE_OUTPUT, "geo_metrics")).read(
        "geo_metrics", GEO_METRICS_SCHEMA
    )


def stream_late_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize hourly batches. Late events extend or merge open sessions, but never change emitted ones."""
    return (
        replay_hourly(spark, data_dir, outputs=("sessions",))
        .read("sessions", SESSIONS_SCHEMA)
        .drop("distinct_pages")
    )


def stream_clock_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream geo metrics from the archive, preventing clock skew from advancing the watermark."""
    archive_path = table_path(data_dir, "event_archive")
    metrics_df = live.guarded_geo_metrics(
        stream_parquet(spark, archive_path, EVENT_SCHEMA)
    )
    return drain_stream(
        build_folder_settings(spark, archive_path), "guarded_geo_metrics", metrics_df
    )


def stream_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event stream. State is stored on disk because it holds every event in the backlog."""
    settings = build_backlog_settings(
        spark, data_dir, state_on_disk=True, state_changelog=False
    )
    return drain_stream(
        settings,
        "distinct_events",
        live.distinct_events(_read_event_stream(spark, settings)),
        mode="update",
    )


def stream_sliding_page_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic and revenue per page over five-minute windows that slide every minute."""
    settings = build_backlog_settings(spark, data_dir)
    return drain_stream(
        settings,
        "sliding_page_traffic",
        live.sliding_page_traffic(_read_event_stream(spark, settings)),
    )


def stream_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five pages by event count for each closed one-minute window."""
    settings = build_backlog_settings(spark, data_dir)
    return drain_stream(
        settings,
        "top_pages",
        live.count_page_events(_read_event_stream(spark, settings)),
        finish=live.top_pages,
    )


def stream_new_vs_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic per closed one-minute window and visitor type: anonymous, new or returning (in the archive)."""
    settings = build_backlog_settings(spark, data_dir)
    known_users_df = live.materialize_known_users(read_archive(spark, data_dir))
    traffic_df = live.aggregate_user_traffic(_read_event_stream(spark, settings))
    return drain_stream(
        settings,
        "visitor_kinds",
        traffic_df,
        finish=lambda batch_df: live.visitor_kinds(batch_df, known_users_df),
    )


def stream_cart_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return add-to-cart events whose 30-minute window has closed, matched to a purchase or marked as abandoned."""
    settings = build_backlog_settings(spark, data_dir)
    return drain_stream(
        settings,
        "cart_outcomes",
        carts.cart_outcomes(_read_event_stream(spark, settings)),
    )


def stream_campaign_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded topic in three batches, upsert totals per campaign and referrer, and return the table."""
    return replay_and_upsert(
        spark,
        data_dir,
        "campaign_totals",
        live.campaign_totals,
        ["campaign", "referrer"],
    )


def stream_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded topic in three batches, upsert user profiles, and return the table."""
    return replay_and_upsert(
        spark, data_dir, "user_profiles", live.user_profiles, ["user_id"]
    )


def _read_event_stream(spark: SparkSession, settings: StreamSettings) -> DataFrame:
    return ingest.normalize_events(settings.source.stream(spark))


def _run_tap(
    settings: StreamSettings, name: str, df: DataFrame, num_rows: int
) -> DataFrame:
    output_manager = OutputManager(df.sparkSession, settings)
    await_streams(output_manager.tap(name, df, num_rows, keep=True))
    return output_manager.store.read(name, df.schema)
