"""Main streaming application: reads messages and writes an event archive, page metrics, geo metrics and sessions."""

from collections.abc import Iterator
from contextlib import ExitStack
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from webevents.folders import FileSystemClient
from webevents.functions.times import utc_date
from webevents.operators import ingest, metrics
from webevents.operators.windows import watermark_events
from webevents.schemas import EVENT_SCHEMA
from webevents.sinks.files import PARQUET
from webevents.sinks.results import ResultStore
from webevents.sources.topics import EARLIEST, LATEST, StartPosition
from webevents.streaming.outputs import OutputManager, await_streams
from webevents.streaming.settings import ARCHIVE_OUTPUT, StreamSettings

RAW_TAP_ROWS, PARSED_TAP_ROWS = 10, 20
PINNED_TIME_FORMAT = "%Y%m%dT%H%M%S.%f"


def run_streams(spark: SparkSession, settings: StreamSettings) -> ResultStore:
    """Run the application until all queries terminate and return the result store.

    Runs indefinitely if a trigger interval is set. If a query fails, all are stopped and its exception is raised.
    """
    await_streams(*start_streams(spark, settings))
    return OutputManager(spark, settings).store


def start_streams(
    spark: SparkSession, settings: StreamSettings
) -> list[StreamingQuery]:
    """Start and return one query per output. If any fails to start, stop those already running."""
    queries = []
    with ExitStack() as on_failure:
        for query in _start_output_queries(spark, settings):
            on_failure.callback(query.stop)
            queries.append(query)
        on_failure.pop_all()
    return queries


def build_result_stream(
    events: DataFrame, name: str, settings: StreamSettings
) -> DataFrame:
    """Build the page metrics, geo metrics or sessions stream. Each row is emitted once, when the watermark passes its end."""
    if settings.clock_tolerance:
        events = ingest.correct_clock_skew(events, settings.clock_tolerance)
    delay = settings.watermark_delay
    if name == "page_metrics":
        result = metrics.page_metrics(
            watermark_events(events, delay), settings.page_window
        )
    elif name == "geo_metrics":
        result = metrics.geo_metrics(
            watermark_events(events, delay), settings.geo_window
        )
    else:
        # Anonymous events belong to no session, so they must not advance the watermark that closes sessions.
        identified_events = watermark_events(
            ingest.filter_identified_events(events), delay
        )
        result = metrics.user_sessions(identified_events, settings.session_gap)
    return (
        result.withColumn("dt", utc_date(metrics.RESULTS[name].start))
        if settings.by_date
        else result
    )


def _start_output_queries(
    spark: SparkSession, settings: StreamSettings
) -> Iterator[StreamingQuery]:
    outputs = OutputManager(spark, settings)
    messages = settings.source.stream(
        spark, _pin_start_position(spark, settings), settings.batch_cap
    )
    events = ingest.normalize_events(messages).select(*EVENT_SCHEMA.names)
    if settings.taps:
        yield outputs.tap("raw_tap", ingest.decode_messages(messages), RAW_TAP_ROWS)
        yield outputs.tap("parsed_tap", ingest.preview_events(events), PARSED_TAP_ROWS)
    if ARCHIVE_OUTPUT in settings.outputs:
        if settings.by_date:
            events = events.withColumn("dt", utc_date("kafka_timestamp"))
        archive_query = outputs.archive(ARCHIVE_OUTPUT, events)
        yield archive_query
        if settings.parse_once:
            if not settings.trigger_interval:
                # A bounded query reads only the data available at startup, so the archive must finish first.
                archive_query.awaitTermination()
            events = spark.readStream.schema(events.schema).parquet(
                outputs.store.path(ARCHIVE_OUTPUT, PARQUET)
            )
    for name in settings.outputs:
        if name in metrics.RESULTS:
            yield outputs.append(name, build_result_stream(events, name, settings))


def _pin_start_position(spark: SparkSession, settings: StreamSettings) -> StartPosition:
    """Persist and return the first run's start position, so all outputs share it and restarts skip no new messages."""
    start = (
        datetime.now(UTC)
        if settings.start_position == LATEST
        else settings.start_position
    )
    requested = (
        start
        if start == EARLIEST
        else start.astimezone(UTC).strftime(PINNED_TIME_FORMAT)
    )
    pinned = FileSystemClient(spark, settings.checkpoint_folder).remember(
        settings.checkpoint_folder, "start", requested
    )
    return (
        pinned
        if pinned == EARLIEST
        else datetime.strptime(pinned, PINNED_TIME_FORMAT).replace(tzinfo=UTC)
    )
