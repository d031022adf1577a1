"""Input tables. Each is a Parquet file or directory named ``<name>.parquet`` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from webevents.schemas import (
    DOUBLE,
    EVENT_SCHEMA,
    LONG,
    MESSAGE_SCHEMA,
    OUTBOX_EVENT_SCHEMA,
    PAGE_METRICS_SCHEMA,
    SESSIONS_SCHEMA,
    TEXT,
    TIME,
    schema,
)

WRITE_METADATA_SCHEMA = schema(run_id=LONG, batch_id=LONG)

TABLE_SCHEMAS = {
    "topic_messages": MESSAGE_SCHEMA,
    "event_archive": EVENT_SCHEMA,
    "outbox_events": OUTBOX_EVENT_SCHEMA,
    "stored_page_metrics": schema(WRITE_METADATA_SCHEMA, PAGE_METRICS_SCHEMA),
    "stored_sessions": schema(WRITE_METADATA_SCHEMA, SESSIONS_SCHEMA),
    "export_lines": schema(file_id=LONG, line_no=LONG, line_text=TEXT),
    "events": schema(
        event_id=LONG, ts=TIME, user_id=LONG, event_type=TEXT, value=DOUBLE, props=TEXT
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Timestamps stored without a time zone are read as UTC."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded topic's raw messages with their offsets."""
    return read_table(spark, data_dir, "topic_messages")


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of normalised events from previous weeks."""
    return read_table(spark, data_dir, "event_archive")
