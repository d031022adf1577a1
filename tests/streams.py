"""Helpers for configuring test streams and sending messages to them."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from tests.support import BASE_TIME, messages
from webevents.sources.topics import MessageFolder
from webevents.streaming.settings import StreamSettings


def make_stream_settings(folder: Path, **overrides) -> StreamSettings:
    settings = StreamSettings(
        MessageFolder(str(folder / "topic")), str(folder / "output"), state_partitions=2
    )
    return replace(settings.bounded(), **overrides)


def send(
    spark: SparkSession,
    settings: StreamSettings,
    *payloads: bytes,
    recorded: datetime = BASE_TIME
) -> None:
    settings.source.send(
        messages(spark, payloads)
        .withColumn("kafka_timestamp", lit(recorded))
        .coalesce(1)
    )
