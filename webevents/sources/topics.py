"""Message topics. Kafka topics and folders of message files share the same ``stream`` and ``send`` interface."""

import posixpath
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    shiftleft,
    spark_partition_id,
    struct,
    substring,
    when,
)
from pyspark.sql.types import StructType

from webevents.folders import FileSystemClient, generate_unique_name
from webevents.functions.times import floor_div
from webevents.schemas import MESSAGE_SCHEMA
from webevents.sinks.versions import VersionStore
from webevents.sources.capped import read_rate_limited_stream

EARLIEST, LATEST = "earliest", "latest"

# Starting position of a new stream: the earliest offset, the latest offset, or a record timestamp.
StartPosition = str | datetime

# A Kafka message ID packs the offset into the low bits and the partition into the high bits.
OFFSET_BITS = 47

# Files are named after the sequence number of their first message. Messages are assigned to partitions round-robin.
SENT_FILE = "messages-"
NUMBER_DIGITS = 19
FOLDER_PARTITIONS = 3


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, ``spark-sql-kafka-0-10``.

    ``options`` are passed through to the connector and take precedence, e.g. ``{"kafka.security.protocol": "SSL"}``.
    """

    brokers: str = "kafka:9092"
    name: str = "events"
    min_partitions: int = 3
    fail_on_lost_offsets: bool = False
    acknowledgement: str = "1"
    retries: int = 10
    compression: str = "none"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(
        self, start: StartPosition, batch_cap: int | None
    ) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "minPartitions": str(self.min_partitions),
            "failOnDataLoss": str(self.fail_on_lost_offsets).lower(),
        }
        if isinstance(start, datetime):
            options["startingTimestamp"] = str(int(start.timestamp() * 1000))
            options["startingOffsetsByTimestampStrategy"] = LATEST
        else:
            options["startingOffsets"] = start
        if batch_cap:
            options["maxOffsetsPerTrigger"] = str(batch_cap)
        return {**options, **self.options}

    def writer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            "kafka.acks": self.acknowledgement,
            "kafka.retries": str(self.retries),
            "kafka.compression.type": self.compression,
            # Allow only one in-flight request so that retries cannot reorder messages.
            "kafka.max.in.flight.requests.per.connection": "1",
            "kafka.retry.backoff.ms": "500",
            "kafka.request.timeout.ms": "30000",
            **self.options,
        }

    def stream(
        self,
        spark: SparkSession,
        start: StartPosition = EARLIEST,
        batch_cap: int | None = None,
    ) -> DataFrame:
        """Read the topic as a stream, with at most ``batch_cap`` messages per micro-batch."""
        return convert_kafka_records(
            spark.readStream.load(
                format="kafka", **self.reader_options(start, batch_cap)
            )
        )

    def send(self, messages: DataFrame, batch_label: str | None = None) -> None:
        """Publish each ``payload`` without a key, raising on failure. Kafka sets the timestamp; retries may duplicate rows."""
        messages.select(col("payload").alias("value")).write.save(
            format="kafka", **self.writer_options()
        )


@dataclass(frozen=True)
class MessageFolder:
    """A topic backed by Parquet files, such as a recording of a Kafka topic.

    Row groups are not splittable, so ``min_partitions`` repartitions each batch to that many partitions, or to one per
    core if that is greater. Leave it unset unless there are too few files to fully utilise the cluster.
    """

    path: str
    compression: str = "snappy"
    min_partitions: int | None = None

    def stream(
        self,
        spark: SparkSession,
        start: StartPosition = EARLIEST,
        batch_cap: int | None = None,
    ) -> DataFrame:
        """Read the folder as a stream, with at most ``batch_cap`` messages per micro-batch.

        For an existing checkpoint, the limit can be changed but cannot be added or removed.
        """
        num_partitions = max(
            self.min_partitions or 1, spark.sparkContext.defaultParallelism
        )
        if batch_cap:
            raw_messages = read_rate_limited_stream(
                spark, self.path, batch_cap, num_partitions
            )
            file_metadata = struct("file_name", "row_index")
        else:
            raw_messages = stream_parquet(spark, self.path, MESSAGE_SCHEMA)
            file_metadata = col("_metadata")
        messages = _with_positions(raw_messages, file_metadata).select(
            *MESSAGE_SCHEMA.names
        )
        if start != EARLIEST:
            messages = messages.filter(
                col("kafka_timestamp")
                >= (datetime.now(UTC) if start == LATEST else start)
            )
        return messages.repartition(num_partitions) if self.min_partitions else messages

    def for_backlog(self, spark: SparkSession) -> "MessageFolder":
        """Return this source tuned for a new stream that reads the whole backlog in one batch and then stops.

        Skips the shuffle if the file scan already yields at least ``min_partitions`` non-empty partitions.
        """
        partition_ids = self.read(spark).select(spark_partition_id()).distinct()
        return (
            replace(self, min_partitions=None)
            if partition_ids.count() >= (self.min_partitions or 0)
            else self
        )

    def size(self, spark: SparkSession) -> int:
        """Return the total size of the message files in bytes."""
        return FileSystemClient(spark, self.path).size(self.path)

    def read(
        self, spark: SparkSession, schema: StructType = MESSAGE_SCHEMA
    ) -> DataFrame:
        """Read all messages as a batch DataFrame. Pass a wider ``schema`` to include extra columns written with them."""
        return _with_positions(
            spark.read.schema(schema).parquet(self.path, recursiveFileLookup=True),
            col("_metadata"),
        )

    def send(self, messages: DataFrame, batch_label: str | None = None) -> None:
        """Append ``messages`` atomically. The write is idempotent for a given ``batch_label``.

        Messages without a partition and offset are assigned the next available ones. Safe for concurrent writers.
        """
        spark = messages.sparkSession
        label = batch_label or generate_unique_name()
        versions = VersionStore(spark, self.path)
        fs = FileSystemClient(spark, self.path)
        with versions.draft(label) as staging_dir:
            messages.write.parquet(f"{staging_dir}/new", compression=self.compression)
            grouped_by_file = (
                spark.read.schema(messages.schema)
                .parquet(f"{staging_dir}/new")
                .groupBy("_metadata.file_name")
            )
            row_counts = {
                f"new/{name}": row_count
                for name, row_count in sorted(grouped_by_file.count().collect())
            }
            while True:
                next_version = versions.count()
                if versions.has(label):
                    return
                end_offsets = (
                    fs.names(f"{versions.path(next_version - 1)}/_end")
                    if next_version
                    else ["0"]
                )
                row_counts, end_offset = _assign_file_offsets(
                    fs, staging_dir, row_counts, first=max(map(int, end_offsets))
                )
                fs.make(f"{staging_dir}/_end/{end_offset}")
                if versions.claim(next_version, staging_dir, label):
                    return


Topic = KafkaTopic | MessageFolder


def _assign_file_offsets(
    fs: FileSystemClient, folder: str, row_counts: dict[str, int], first: int
) -> tuple[dict[str, int], int]:
    """Rename files by start offset, beginning at ``first``. Return row counts by new name and the exclusive end offset."""
    renamed = {}
    for name, row_count in row_counts.items():
        new_name = (
            f"{SENT_FILE}{first:0{NUMBER_DIGITS}d}-{generate_unique_name()[:8]}.parquet"
        )
        fs.publish(f"{folder}/{name}", f"{folder}/{new_name}")
        renamed[new_name], first = row_count, first + row_count
    return renamed, first


def _with_positions(messages: DataFrame, file_metadata: Column) -> DataFrame:
    """Fill null message IDs, partitions and offsets from the ``file_name`` and ``row_index`` in ``file_metadata``."""
    base_offset = substring(
        file_metadata["file_name"], len(SENT_FILE) + 1, NUMBER_DIGITS
    ).try_cast("long")
    sequence_number = when(
        file_metadata["file_name"].startswith(SENT_FILE),
        base_offset + file_metadata["row_index"],
    )
    positions = {
        "message_id": sequence_number,
        "topic_partition": sequence_number % FOLDER_PARTITIONS,
        "topic_offset": floor_div(sequence_number, FOLDER_PARTITIONS),
    }
    return messages.withColumns(
        {name: coalesce(name, value) for name, value in positions.items()}
    )


def convert_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to the library's message schema."""
    partition = col("partition").cast("long")
    return records.select(
        (shiftleft(partition, OFFSET_BITS) + col("offset")).alias("message_id"),
        partition.alias("topic_partition"),
        col("offset").alias("topic_offset"),
        col("timestamp").alias("kafka_timestamp"),
        col("value").alias("payload"),
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, **options: int
) -> DataFrame:
    """Read a Parquet folder or a single Parquet file as a stream."""
    if FileSystemClient(spark, path).is_file(path):
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        parent, name = posixpath.split(path)
        path = posixpath.join(parent, f"{{{name}}}")
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **options)
        .parquet(path)
    )
