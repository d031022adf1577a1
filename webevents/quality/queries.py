"""Entry points that run the data quality checks on a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from webevents.folders import work_folder
from webevents.operators.ingest import normalize_events
from webevents.quality import lateness, messages, results
from webevents.schemas import EVENT_SCHEMA, GEO_METRICS_SCHEMA
from webevents.sources.tables import read_archive, read_messages
from webevents.streaming.backlog import replay_hourly
from webevents.streaming.settings import ARCHIVE_OUTPUT


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the topic into valid and quarantine tables, and return each message's verdict from those tables."""
    valid_df, quarantine_df = messages.validate_messages(
        read_messages(spark, data_dir), work_folder(spark, "validated")
    )
    return quarantine_df.select("message_id", "verdict").union(
        valid_df.select("message_id", lit(messages.OK))
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types that producers actually send, including those the declared schema ignores."""
    return messages.detect_schema_drift(read_messages(spark, data_dir))


def drop_repeated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates caused by producer retries, keeping the first copy of each message."""
    return messages.deduplicate_messages(read_messages(spark, data_dir))


def find_lost_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges that the stream reader silently skips."""
    return messages.find_lost_offsets(read_messages(spark, data_dir))


def watermark_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the watermark and late arrivals for each hourly batch."""
    return lateness.compute_watermark_progress(
        normalize_events(read_messages(spark, data_dir))
    )


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the worst-case loss of events, purchases and revenue for watermark delays from ten seconds to an hour."""
    return lateness.sweep_watermark_delays(
        normalize_events(read_messages(spark, data_dir))
    )


def reconcile_late_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in hourly batches, then list the windows that are undercounted relative to the archive."""
    store = replay_hourly(spark, data_dir, outputs=(ARCHIVE_OUTPUT, "geo_metrics"))
    return results.missed_events(
        store.read("geo_metrics", GEO_METRICS_SCHEMA),
        store.read(ARCHIVE_OUTPUT, EVENT_SCHEMA),
    )


def visitor_estimate_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare approximate and exact daily visitor counts per page, to show where approximation is acceptable."""
    return results.compute_visitor_estimate_error(
        read_archive(spark, data_dir), "1 day"
    )
