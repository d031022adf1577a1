"""Entry points that run the maintenance jobs on a data directory. Any output is written to a new work directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from webevents.folders import work_folder
from webevents.operators.ingest import normalize_events
from webevents.plans import backfill, repair
from webevents.plans.compaction import Compaction
from webevents.plans.incremental import BASE, DailyPageTable, SessionTable
from webevents.schemas import EVENT_SCHEMA
from webevents.sinks.files import write_table
from webevents.sources.tables import read_archive, read_messages, read_table
from webevents.streaming.backlog import replay_hourly
from webevents.streaming.settings import ARCHIVE_OUTPUT

DELIVERY_LABEL = "topic"


def backfill_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all three result tables from the archive and return their reconciled daily totals."""
    return backfill.daily_totals(
        backfill.backfill(read_archive(spark, data_dir), work_folder(spark, "backfill"))
    )


def deduplicate_stored_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a copy of the stored page metrics, deduplicated by window and page."""
    deduped_df = repair.deduplicate_page_metrics(
        read_table(spark, data_dir, "stored_page_metrics")
    )
    return write_table(deduped_df, work_folder(spark, "repaired-page-metrics"))


def rollup_page_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored page metrics and roll them up by hour and by day."""
    return repair.rollup_page_metrics(
        repair.deduplicate_page_metrics(
            read_table(spark, data_dir, "stored_page_metrics")
        )
    )


def stitch_stored_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the overlapping session fragments left by late events and restarts into complete sessions."""
    return repair.stitch_sessions(read_table(spark, data_dir, "stored_sessions"))


def upsert_daily_page_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily page totals from the archive, upsert the recorded topic's events, and return the table."""
    table = DailyPageTable(spark, work_folder(spark, "daily-pages"))
    table.merge(read_archive(spark, data_dir), BASE)
    table.merge(normalize_events(read_messages(spark, data_dir)), DELIVERY_LABEL)
    return table.read(DELIVERY_LABEL)


def merge_new_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sessions from the archive, merge in the recorded topic's events, and return the table."""
    table = SessionTable(spark, work_folder(spark, "session-table"))
    table.create(read_archive(spark, data_dir))
    table.merge(normalize_events(read_messages(spark, data_dir)), DELIVERY_LABEL)
    return table.read()


def compact_event_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic in hourly batches, compact all but the latest date, and return daily row and file counts."""
    store = replay_hourly(spark, data_dir, outputs=(ARCHIVE_OUTPUT,), by_date=True)
    compaction = Compaction(
        store, ARCHIVE_OUTPUT, EVENT_SCHEMA, work_folder(spark, "compacted-archive")
    )
    compaction.run(before=max(store.dates(ARCHIVE_OUTPUT), default=date.min))
    return compaction.report()
