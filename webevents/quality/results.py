"""Checks that measure how late events and approximate counts affect the accuracy of results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, floor, lit, log10

from webevents.functions.measures import distinct_count, event_count, total
from webevents.functions.times import floor_time, micros
from webevents.operators.metrics import GEO_WINDOW, PAGE_WINDOW, geo_metrics
from webevents.schemas import WINDOW_SCHEMA


def missed_events(
    written_df: DataFrame, archive_df: DataFrame, window: str = GEO_WINDOW
) -> DataFrame:
    """Return the windows where the geo metrics in ``written_df`` differ from the archive, which includes late events.

    Windows after the last written one are still open and are excluded. The returned windows are backfill candidates.
    """
    last_window_end = written_df.agg(F.max("window_end")).scalar()
    expected_df = geo_metrics(archive_df, window).filter(
        col("window_end") <= last_window_end
    )
    count_cols = ["archived_events", "written_events"]
    return (
        expected_df.withColumnRenamed("events", count_cols[0])
        .unionByName(
            written_df.withColumnRenamed("events", count_cols[1]),
            allowMissingColumns=True,
        )
        .groupBy(*WINDOW_SCHEMA.names)
        .agg(*(total(name).alias(name) for name in count_cols))
        .withColumn("missed_events", col(count_cols[0]) - col(count_cols[1]))
        .filter(col("missed_events") != 0)
    )


def compute_visitor_estimate_error(
    events_df: DataFrame, window: str = PAGE_WINDOW
) -> DataFrame:
    """Compute the relative error of approximate per-page ``unique_users``, by order of magnitude of the exact count."""
    group_cols = ["window_start", "page"]
    visits_df = events_df.select(
        floor_time("event_ts", micros(window)).alias("window_start"), "page", "user_id"
    )
    counts_df = (
        visits_df.dropna(subset="user_id")
        .distinct()
        .groupBy(*group_cols)
        .agg(event_count().alias("users"), distinct_count("user_id").alias("estimate"))
    )
    relative_error = F.abs(col("estimate") - col("users")) / col("users")
    return counts_df.groupBy(
        F.pow(lit(10), floor(log10("users"))).cast("long").alias("users_from")
    ).agg(
        event_count().alias("row_count"),
        count_if(relative_error == 0).alias("exact_rows"),
        avg(relative_error).alias("mean_relative_error"),
        F.max(relative_error).alias("max_relative_error"),
    )
