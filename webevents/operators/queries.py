"""Run the parsing and window operators on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webevents.functions.measures import distinct_count, event_count, revenue_sum
from webevents.operators import ingest, metrics, windows
from webevents.schemas import EVENT_SCHEMA, PAYLOAD_SCHEMA
from webevents.sources.tables import read_archive, read_messages, read_table


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each recorded message into its twelve typed fields, which are null where the message is malformed."""
    parsed = ingest.parse_events(read_messages(spark, data_dir))
    return parsed.select("message_id", *PAYLOAD_SCHEMA.names, "kafka_timestamp")


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each recorded message to an event with a type and a resolved timestamp."""
    return ingest.normalize_events(read_messages(spark, data_dir)).select(
        "message_id", *EVENT_SCHEMA.names
    )


def daily_page_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate archived traffic, exact visitor counts, purchases and revenue per page and UTC day."""
    return metrics.page_metrics(read_archive(spark, data_dir), "1 day", exact=True)


def geo_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived events per country, browser and five-minute window."""
    return metrics.geo_metrics(read_archive(spark, data_dir), "5 minutes")


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the archive with a 30-minute inactivity gap and exact distinct page counts."""
    return metrics.user_sessions(read_archive(spark, data_dir))


def tumbling_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the generic ``events`` table by type and six-hour window. It does not use the web event schema."""
    aggregates = [
        event_count().alias("events"),
        distinct_count("user_id", exact=True).alias("users"),
        revenue_sum("value").alias("total_value"),
        F.max("value").alias("max_value"),
    ]
    return windows.tumbling_windows(
        read_table(spark, data_dir, "events"),
        "ts",
        "6 hours",
        ["event_type"],
        aggregates,
    )


def session_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the generic ``events`` table by user and event type with a six-hour inactivity gap."""
    events = ingest.filter_identified_events(read_table(spark, data_dir, "events"))
    aggregates = [
        event_count().alias("events"),
        revenue_sum("value").alias("total_value"),
    ]
    return windows.session_windows(
        events, "ts", "6 hours", ["user_id", "event_type"], aggregates
    )
