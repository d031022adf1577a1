"""Queries that run the sinks on the input tables. Each writes to a new work directory and reads its output back."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    json_object_keys,
    lit,
)

from webevents.folders import work_folder
from webevents.functions.measures import event_count, sum_columns, total, traffic_totals
from webevents.operators.ingest import parse_events, payload_text
from webevents.schemas import EVENT_SCHEMA, PAYLOAD_SCHEMA, SESSIONS_SCHEMA
from webevents.sinks import publish
from webevents.sinks.files import (
    CSV,
    PARQUET,
    PARQUET_ONLY,
    FileLayout,
    read_files,
    with_file_metadata,
    write_files,
)
from webevents.sinks.results import ResultStore, with_date_field
from webevents.sources.tables import read_table
from webevents.sources.topics import MessageFolder


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox to a ``MessageFolder`` and return each message's payload, JSON key count and parsed fields."""
    topic = MessageFolder(work_folder(spark, "topic"))
    publish.publish_events(read_table(spark, data_dir, "outbox_events"), topic)
    return parse_events(topic.read(spark)).select(
        payload_text().alias("payload_text"),
        array_size(json_object_keys(payload_text())).alias("key_count"),
        *PAYLOAD_SCHEMA.names,
    )


def write_sized_files(
    spark: SparkSession, data_dir: str, writers: int | None = None
) -> DataFrame:
    """Copy the archive with at most ``writers`` tasks (default: one per core) and return one row of file statistics."""
    layout = FileLayout(writers=writers or spark.sparkContext.defaultParallelism)
    path = work_folder(spark, "sized-files")
    write_files(read_table(spark, data_dir, "event_archive"), path, PARQUET, layout)
    file_stats_df = (
        with_file_metadata(read_files(spark, path, PARQUET, EVENT_SCHEMA))
        .groupBy("file")
        .agg(*traffic_totals("rows"))
    )
    return file_stats_df.select(
        total("rows").alias("row_count"),
        total("purchases").alias("purchases"),
        total("revenue").alias("revenue"),
        count_if(col("rows") > layout.max_rows_per_file).alias("oversized_files"),
        lit(layout.writers).cast("long").alias("writers"),
        count("file").alias("files"),
        coalesce(F.max("rows"), lit(0)).alias("largest_file"),
    )


def write_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored page metrics partitioned by date and return totals per format and date."""
    metrics_df = read_table(spark, data_dir, "stored_page_metrics")
    store = ResultStore(spark, work_folder(spark, "dated-results"))
    store.append_by_date("page_metrics", metrics_df, "window_start")
    return (
        store.read_formats("page_metrics", with_date_field(metrics_df.schema))
        .groupBy("file_format", "dt")
        .agg(
            event_count().alias("row_count"),
            count_distinct("page").alias("pages"),
            *sum_columns("pageviews", "revenue"),
            F.min("window_start").alias("first_window"),
            F.max("window_start").alias("last_window"),
        )
    )


def export_compressed_csv(
    spark: SparkSession, data_dir: str, compression: str = "gzip"
) -> DataFrame:
    """Export the archive as compressed CSV and read it back. The round trip is lossless."""
    path = work_folder(spark, "csv-export")
    events_df = read_table(spark, data_dir, "event_archive")
    write_files(events_df, path, CSV, FileLayout(csv_compression=compression))
    return read_files(spark, path, CSV, EVENT_SCHEMA)


def read_results_by_date(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2025, 2, 1),
    end_date: date = date(2025, 2, 3),
) -> DataFrame:
    """Write the stored sessions partitioned by session start date and read back the given inclusive date range."""
    store = ResultStore(spark, work_folder(spark, "dated-results"), PARQUET_ONLY)
    store.append_by_date(
        "sessions", read_table(spark, data_dir, "stored_sessions"), "session_start"
    )
    return store.read_range("sessions", SESSIONS_SCHEMA, start_date, end_date)
