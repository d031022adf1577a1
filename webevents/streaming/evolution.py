"""An event archive that supports additive schema evolution.

Each schema version has its own checkpoint, so it may re-read messages that an earlier version archived. These are
deduplicated by message ID. The archive is partitioned by record date, so a batch scans only its own dates, and none
once the stream is past the dates that existed at startup. Files are never rewritten.

Collecting a batch's dates requires caching it and making a second pass. Two cases avoid this: the initial run, which
has nothing to deduplicate against, and a run that reads a whole message folder in one batch. The latter covers every
date anyway, so it drops already archived messages on read, before parsing.
"""

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructType

from webevents.folders import FileSystemClient
from webevents.functions.times import Day, collect_distinct_days, utc_date
from webevents.operators.ingest import normalize_events
from webevents.schemas import EVENT_SCHEMA, LONG, MESSAGE_SCHEMA, PAYLOAD_SCHEMA, schema
from webevents.sinks.files import PARQUET
from webevents.sinks.results import ResultStore
from webevents.sources.topics import MessageFolder
from webevents.streaming.outputs import OutputManager
from webevents.streaming.settings import StreamSettings

VERSIONED_ARCHIVE = "events_versioned"

BASE_SCHEMA = schema(
    schema(message_id=LONG), EVENT_SCHEMA, schema_version=IntegerType()
)

STORED_BYTES_PER_TASK = 16 << 20


@dataclass(frozen=True)
class EventSchema:
    """A schema ``version`` and all top-level fields ``added`` to the twelve base payload fields."""

    version: int = 1
    added: StructType = field(default_factory=StructType)

    def __post_init__(self) -> None:
        if conflicts := {
            *BASE_SCHEMA.names,
            *MESSAGE_SCHEMA.names,
            "dt",
            "batch",
        } & set(map(str.lower, self.added.names)):
            raise ValueError(
                f"the archive already has columns named {sorted(conflicts)}"
            )

    @property
    def columns(self) -> StructType:
        return schema(BASE_SCHEMA, self.added)


def start_versioned_archive(
    spark: SparkSession, settings: StreamSettings, known: EventSchema
) -> StreamingQuery:
    """Archive all messages not archived by another schema version. The previous version's query must be stopped first."""
    store = _store(spark, settings)
    existing_dates = set(store.dates(VERSIONED_ARCHIVE))
    version_settings = replace(
        settings, checkpoint_root=f"{settings.checkpoint_folder}/schema-{known.version}"
    )
    outputs = OutputManager(spark, version_settings, store)

    def read_archived_ids(dates: set[Day]) -> DataFrame:
        archived = store.read_dates(VERSIONED_ARCHIVE, BASE_SCHEMA, sorted(dates))
        return archived.filter(col("schema_version") != known.version).select(
            "message_id"
        )

    def exclude_archived(batch_df: DataFrame) -> DataFrame:
        dates = existing_dates.intersection(
            collect_distinct_days(batch_df.select("dt"))
        )
        return batch_df.join(read_archived_ids(dates), "message_id", "left_anti")

    messages = settings.source.stream(spark, batch_cap=settings.batch_cap)
    if not existing_dates:
        return outputs.append(VERSIONED_ARCHIVE, _build_archive_rows(messages, known))
    if not _reads_folder_in_single_batch(spark, version_settings):
        return outputs.append(
            VERSIONED_ARCHIVE,
            _build_archive_rows(messages, known),
            finish=exclude_archived,
        )

    # Use a shuffle hash join: each task holds a bounded partition of the archived IDs, and the messages need no sort.
    stored_bytes = settings.source.size(spark) + FileSystemClient(
        spark, store.root
    ).size(store.path(VERSIONED_ARCHIVE, PARQUET))
    num_partitions = max(
        spark.sparkContext.defaultParallelism, stored_bytes // STORED_BYTES_PER_TASK
    )
    archived_ids = (
        read_archived_ids(existing_dates)
        .repartition(num_partitions, "message_id")
        .hint("shuffle_hash")
    )
    new_messages = messages.repartition(num_partitions, "message_id").join(
        archived_ids, "message_id", "left_anti"
    )
    return outputs.append(VERSIONED_ARCHIVE, _build_archive_rows(new_messages, known))


def read_versioned_archive(
    spark: SparkSession, settings: StreamSettings, known: EventSchema
) -> DataFrame:
    """Read events from all schema versions. A field is null for events archived before it was added."""
    return _store(spark, settings).read(VERSIONED_ARCHIVE, known.columns)


def _build_archive_rows(messages: DataFrame, known: EventSchema) -> DataFrame:
    events = normalize_events(messages, schema(PAYLOAD_SCHEMA, known.added)).withColumn(
        "schema_version", lit(known.version)
    )
    return events.select(*known.columns.names, utc_date("kafka_timestamp").alias("dt"))


def _reads_folder_in_single_batch(
    spark: SparkSession, settings: StreamSettings
) -> bool:
    """Check if one batch reads the whole folder. Excludes Kafka, which may retain far fewer dates than the archive."""
    if (
        not isinstance(settings.source, MessageFolder)
        or settings.batch_cap
        or settings.trigger_interval
    ):
        return False
    return not FileSystemClient(spark, settings.checkpoint_folder).exists(
        settings.checkpoint_folder
    )


def _store(spark: SparkSession, settings: StreamSettings) -> ResultStore:
    return ResultStore(
        spark, settings.output_folder, replace(settings.files, formats=(PARQUET,))
    )
