"""Measure result freshness by replaying a recorded topic across several processing-time triggers."""

import time
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from webevents.functions.times import SECOND, micros
from webevents.operators.ingest import normalize_events
from webevents.operators.metrics import RESULTS
from webevents.sources.topics import MessageFolder
from webevents.streaming.app import start_streams
from webevents.streaming.outputs import OutputManager, await_streams, supervised
from webevents.streaming.replay import DELIVERY, by_record_time, staged_recording
from webevents.streaming.reports import Arrival, compute_result_freshness
from webevents.streaming.settings import StreamSettings

ARRIVALS_PER_TRIGGER = 4


def measure_freshness(
    spark: SparkSession, settings: StreamSettings, num_deliveries: int = 5
) -> DataFrame:
    """Run the three result streams on the configured trigger and return the ``compute_result_freshness`` report.

    The recording is split into ``num_deliveries`` by record time. The first is the initial backlog; the rest arrive at
    wall-clock intervals regardless of query progress. The run ends once every query has applied the final watermark.
    """
    interval_seconds = micros(settings.trigger_interval) / SECOND / ARRIVALS_PER_TRIGGER
    with staged_recording(
        spark,
        settings.source,
        lambda messages: by_record_time(messages, num_deliveries),
    ) as deliveries:
        max_event_times = _get_max_event_times(deliveries.read_waiting())
        arrivals = []

        def deliver(delivery_id: int) -> None:
            arrivals.append(
                Arrival(time.time_ns() // 1000, max_event_times[delivery_id])
            )
            deliveries.deliver(delivery_id)

        if max_event_times:
            backlog_id, *remaining_ids = sorted(max_event_times)
            deliver(backlog_id)
            live_settings = replace(
                settings,
                source=MessageFolder(deliveries.inbox),
                outputs=tuple(RESULTS),
                parse_once=False,
            )
            with supervised(start_streams(spark, live_settings)) as queries:
                for delivery_id in remaining_ids:
                    time.sleep(interval_seconds)
                    deliver(delivery_id)
                last_delivered_at = datetime.now(UTC)
                await_streams(
                    *queries,
                    until=lambda: all(
                        _is_idle_since(query, last_delivered_at) for query in queries
                    )
                )
    return compute_result_freshness(OutputManager(spark, settings).store, arrivals)


def _get_max_event_times(messages: DataFrame) -> dict[int, dict[str, int | None]]:
    """Return the maximum event time per delivery and result. Sessions exclude anonymous events."""
    event_time = unix_micros("event_ts")
    time_columns = {name: event_time for name in RESULTS} | {
        "sessions": when(isnotnull("user_id"), event_time)
    }
    max_times = (
        normalize_events(messages)
        .groupBy(DELIVERY)
        .agg(*map(F.max, time_columns.values()))
    )
    return {
        delivery_id: dict(zip(time_columns, times))
        for delivery_id, *times in max_times.collect()
    }


def _is_idle_since(query: StreamingQuery, since: datetime) -> bool:
    """Return whether the latest trigger started after ``since`` and had no input rows."""
    progress = query.lastProgress
    return (
        progress is not None
        and progress.numInputRows == 0
        and datetime.fromisoformat(progress.timestamp) > since
    )
