"""A load generator that publishes synthetic events from all executors."""

import secrets
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.types import IntegerType

from webevents.folders import FileSystemClient
from webevents.schemas import LONG, MESSAGE_SCHEMA, schema
from webevents.sinks.publish import publish_events
from webevents.sources.generator import DEFAULT_RATE, generate_stream
from webevents.sources.topics import MessageFolder, Topic
from webevents.streaming.outputs import await_streams, make_batch_labeler

POSITION_COLUMNS = ["topic_partition", "topic_offset"]


def produce_events(
    spark: SparkSession,
    topic: Topic,
    checkpoint: str,
    rate: int = DEFAULT_RATE,
    tick: str = "1 second",
    count: int | None = None,
    seed: int | None = None,
    wall_clock: bool = False,
    producer_no: int = 0,
    stop_after: int | None = None,
) -> None:
    """Publish ``rate`` events every ``tick``, up to ``count`` events or ``stop_after`` ticks, or indefinitely if unset.

    Restarting with the same checkpoint, rate and count resumes the run. Without a ``seed``, each checkpoint generates
    its own, so producers send different events. A message folder stores each event's ``producer_no``, ``event_no``
    and ``tick`` alongside the message, and each producer's offsets increase with its event numbers.
    """
    rate = max(rate, 1)
    load_profile = f"{rate}-per-tick-up-to-{count}"
    if (
        saved_profile := FileSystemClient(spark, checkpoint).remember(
            checkpoint, "load", load_profile
        )
    ) != load_profile:
        raise ValueError(
            f"{checkpoint} was started with another load, {saved_profile}; resuming would skip events"
        )
    if seed is None:
        seed = int(
            FileSystemClient(spark, checkpoint).remember(
                checkpoint, "seed", str(secrets.randbits(31))
            )
        )
    events = generate_stream(spark, rate, seed, wall_clock)
    if count is not None:
        events = events.filter(col("event_no") < count)
    batch_labeler = make_batch_labeler(spark, checkpoint)
    finished = Event()

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        if count is not None and batch_id * rate >= count:
            finished.set()
            return
        producer_columns = {
            "producer_no": lit(producer_no),
            "tick": lit(batch_id).cast("long"),
        }
        publish_events(
            batch_df.withColumns(producer_columns), topic, batch=batch_labeler(batch_id)
        )
        if batch_id + 1 == stop_after:
            finished.set()

    query = (
        events.writeStream.foreachBatch(publish_batch)
        .trigger(processingTime=tick)
        .start(checkpointLocation=checkpoint)
    )
    await_streams(query, until=finished.is_set)


def read_acknowledgements(spark: SparkSession, topic: MessageFolder) -> DataFrame:
    """Return the partition and offset that the message folder assigned to each producer's events."""
    messages = topic.read(
        spark, schema(MESSAGE_SCHEMA, producer_no=IntegerType(), event_no=LONG)
    )
    return messages.filter(isnotnull("event_no")).select(
        "producer_no", "event_no", *POSITION_COLUMNS
    )
