"""Backfill of all three result tables from archived events. Unlike streaming, it never drops or withholds data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, window

from webevents.folders import generate_unique_name
from webevents.functions.measures import total
from webevents.functions.times import floor_time
from webevents.operators import metrics
from webevents.operators.sessions import SESSION_GAP, get_slice_width
from webevents.operators.skew import build_unskewed_filters
from webevents.session import run_concurrently
from webevents.sinks.files import DEFAULT_LAYOUT, FileLayout
from webevents.sinks.results import ResultStore, with_date_field
from webevents.sinks.versions import VersionStore

TOTALS = "daily_totals"


class ReconciliationError(RuntimeError):
    """Raised when result tables built from the same events have different event counts."""


def backfill(
    events_df: DataFrame,
    root: str,
    page_window: str = "1 minute",
    geo_window: str = "5 minutes",
    gap: str = SESSION_GAP,
    layout: FileLayout = DEFAULT_LAYOUT,
) -> ResultStore:
    """Write exact, date-partitioned page metrics, geo metrics and sessions under ``root``.

    The three tables replace the previous backfill atomically, and only after their totals have been reconciled.
    """
    spark = events_df.sparkSession
    # Few events share a short window and a page or user, so map-side aggregation only helps for skewed groups.
    is_unskewed_window, is_unskewed_slice = build_unskewed_filters(
        events_df,
        [window("event_ts", page_window), "page"],
        [floor_time("event_ts", get_slice_width(gap)), "user_id"],
    )
    results = {
        "page_metrics": metrics.page_metrics(
            events_df, page_window, exact=True, gather=is_unskewed_window
        ),
        "geo_metrics": metrics.geo_metrics(events_df, geo_window),
        "sessions": metrics.user_sessions(events_df, gap, gather=is_unskewed_slice),
    }
    with VersionStore(spark, root).adding(generate_unique_name()) as version_dir:
        store = ResultStore(spark, version_dir, layout)

        def write_result(name: str) -> None:
            store.append_by_date(name, results[name], metrics.RESULTS[name].start)

        run_concurrently(spark, write_result, results)
        reconcile(store)
    return get_latest_backfill(spark, root, layout)


def get_latest_backfill(
    spark: SparkSession, root: str, layout: FileLayout = DEFAULT_LAYOUT
) -> ResultStore:
    """Return the result store of the latest completed backfill under ``root``."""
    versions = VersionStore(spark, root)
    if not (version_count := versions.count()):
        raise FileNotFoundError(f"no backfill has finished under {root}")
    return ResultStore(spark, versions.path(version_count - 1), layout)


def reconcile(store: ResultStore) -> None:
    """Write the ``daily_totals`` table and raise if page and geo metrics have different event counts on any date."""
    _compute_daily_totals(store).write.parquet(f"{store.root}/{TOTALS}")
    mismatched_df = daily_totals(store).filter(col("pageviews") != col("geo_events"))
    mismatch = mismatched_df.select(col("dt").cast("string")).first()
    if mismatch:
        raise ReconciliationError(
            f"page and geo metrics count different numbers of events on {mismatch.dt}"
        )


def daily_totals(store: ResultStore) -> DataFrame:
    """Read the daily row, event and revenue totals of each backfilled table, as computed from its output files."""
    return store.spark.read.parquet(f"{store.root}/{TOTALS}")


def _compute_daily_totals(store: ResultStore) -> DataFrame:
    def read_result(name: str, **columns: str) -> DataFrame:
        stored_df = store.read(
            name, with_date_field(metrics.RESULTS[name].schema), store.layout.formats[0]
        )
        df = stored_df.withColumn("one", lit(1))
        return df.select(
            "dt", *(col(column).alias(alias) for alias, column in columns.items())
        )

    result_dfs = [
        read_result(
            "page_metrics",
            page_rows="one",
            pageviews="pageviews",
            page_revenue="revenue",
        ),
        read_result("geo_metrics", geo_rows="one", geo_events="events"),
        read_result(
            "sessions",
            session_rows="one",
            session_events="events_in_session",
            session_revenue="session_revenue",
        ),
    ]
    count_cols = (
        "page_rows",
        "geo_rows",
        "session_rows",
        "pageviews",
        "geo_events",
        "session_events",
    )
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), result_dfs
    )
    revenue_cols = "page_revenue", "session_revenue"
    return combined_df.groupBy("dt").agg(
        *(total(name).alias(name) for name in count_cols + revenue_cols)
    )
