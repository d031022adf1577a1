"""Publish events to a topic."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, lit

from webevents.operators.ingest import encode_events
from webevents.sources.topics import Topic


def publish_events(
    events_df: DataFrame,
    topic: Topic,
    record_time: datetime | None = None,
    batch: str | None = None,
) -> None:
    """Send one keyless JSON message per event, in parallel from the executors. Raises if a send fails.

    A ``MessageFolder`` uses ``record_time`` as the message timestamp, defaulting to the current time.
    """
    timestamp = lit(record_time) if record_time else current_timestamp()
    topic.send(encode_events(events_df).withColumn("kafka_timestamp", timestamp), batch)
