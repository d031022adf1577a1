"""Tables that incrementally merge batches of events, however late, without a full rebuild.

Each batch has a label, and merges are idempotent per label. Only the date partitions that a batch affects are
rewritten; those dates are the only values these jobs collect to the driver.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    min_by,
    timestamp_micros,
    when,
)

from webevents.folders import materialize
from webevents.functions.measures import sum_columns, traffic_totals
from webevents.functions.times import Day, collect_distinct_days, utc_date
from webevents.operators.ordering import SLICE_COLUMN
from webevents.operators.sessions import (
    SESSION_GAP,
    merged_start,
    session_pages,
    aggregate_slice_pages,
    slice_user_events,
)
from webevents.schemas import DOUBLE, LONG, SESSIONS_SCHEMA, TEXT, schema
from webevents.sinks.versions import DatePartitionedTable

BASE = "base"


class DailyPageTable:
    """Page views, purchases and revenue per UTC date and page."""

    SCHEMA = schema(
        page=TEXT,
        pageviews=LONG,
        purchases=LONG,
        revenue=DOUBLE,
        inserted_by=TEXT,
        updated_by=TEXT,
    )

    def __init__(self, spark: SparkSession, root: str):
        self.table = DatePartitionedTable(spark, root, self.SCHEMA)

    def merge(self, events_df: DataFrame, batch_label: str) -> None:
        """Upsert a batch of events, adding to the totals of matching rows and inserting new dates and pages."""
        if self.table.has(batch_label):
            return
        totals_df = events_df.groupBy(utc_date("event_ts").alias("dt"), "page").agg(
            *traffic_totals("pageviews")
        )
        totals_df = totals_df.withColumns(
            {"inserted_by": lit(batch_label), "updated_by": lit(batch_label)}
        )
        if self.table.count():
            batch_df = materialize(totals_df)
            is_existing = col("updated_by") != batch_label
            totals_df = (
                batch_df.unionByName(
                    self.table.read(collect_distinct_days(batch_df.select("dt")))
                )
                .groupBy("dt", "page")
                .agg(
                    *sum_columns("pageviews", "purchases", "revenue"),
                    max_by("inserted_by", is_existing).alias("inserted_by"),
                    min_by("updated_by", is_existing).alias("updated_by"),
                )
            )
        self.table.replace_dates(totals_df.hint("rebalance", "dt"), batch_label)

    def read(self, batch_label: str) -> DataFrame:
        """Read the table, with ``row_state`` showing how the latest batch, ``batch_label``, affected each row."""
        row_state = (
            when(col("inserted_by") == batch_label, "inserted")
            .when(col("updated_by") == batch_label, "updated")
            .otherwise("unchanged")
        )
        return (
            self.table.read()
            .withColumn("row_state", row_state)
            .drop("inserted_by", "updated_by")
        )


class SessionTable:
    """Exact user sessions, partitioned by UTC start date. ``new_events`` counts the events merged since ``create``.

    Distinct page counts are not additive when sessions merge, so a second table holds each session's totals per page.
    That table is written first and the sessions are derived from it, which lets an interrupted merge resume.
    """

    SESSION = ["user_id", "session_start"]
    TOTALS = ["events_in_session", "session_revenue", "new_events"]
    PAGES_SCHEMA = schema(
        SESSIONS_SCHEMA[:3],
        page=TEXT,
        events_in_session=LONG,
        session_revenue=DOUBLE,
        new_events=LONG,
    )

    def __init__(self, spark: SparkSession, root: str, gap: str = SESSION_GAP):
        self.sessions = DatePartitionedTable(
            spark, f"{root}/sessions", schema(SESSIONS_SCHEMA, new_events=LONG)
        )
        self.pages = DatePartitionedTable(
            spark, f"{root}/session_pages", self.PAGES_SCHEMA
        )
        self.gap = gap

    def create(self, events_df: DataFrame) -> None:
        """Initialise the table with the sessions in ``events_df``. An existing table is left unchanged."""
        if not self.pages.count():
            self._store_pages(
                session_pages(events_df, self.gap).withColumn("new_events", lit(0)),
                BASE,
            )
        self._derive_sessions()

    def merge(self, events_df: DataFrame, batch_label: str) -> None:
        """Upsert a batch's sessions, replacing any existing sessions that it extends or bridges.

        Each time slice of the batch is first treated as a separate session, keyed by the start of the slice.
        """
        self._derive_sessions()
        if self.pages.has(batch_label):
            return
        new_cols = {
            "session_start": timestamp_micros(SLICE_COLUMN),
            "new_events": col("events_in_session"),
        }
        batch_df = materialize(
            aggregate_slice_pages(
                slice_user_events(events_df, self.gap), self.gap
            ).withColumns(new_cols)
        )
        remap_df = materialize(self._moves(batch_df))
        dates = collect_distinct_days(
            remap_df.select(
                explode(array(utc_date("session_start"), utc_date("merged_start")))
            )
        )
        pages_df = batch_df.select(*self.PAGES_SCHEMA.names).union(
            self.pages.read(dates).drop("dt")
        )
        start = coalesce("merged_start", "session_start")
        self._store_pages(
            pages_df.join(remap_df, self.SESSION, "left").withColumn(
                "session_start", start
            ),
            batch_label,
            dates,
        )
        self._derive_sessions()

    def read(self) -> DataFrame:
        """Return one row per session."""
        return self.sessions.read().drop("dt")

    def _moves(self, batch_df: DataFrame) -> DataFrame:
        """Map each incoming slice, and each existing session that the batch affects, to its ``merged_start``.

        Slices never overlap each other, nor do existing sessions, so the rows per user are bounded by the time range.
        """
        bounds = F.min("first_ts").alias("first_ts"), F.max("session_end").alias(
            "session_end"
        )
        new_df = batch_df.groupBy(*self.SESSION).agg(*bounds, lit(True).alias("is_new"))
        existing_df = self.read().join(
            batch_df.select("user_id").distinct(), "user_id", "left_semi"
        )
        return (
            new_df.union(
                existing_df.select(
                    *self.SESSION, "session_start", "session_end", lit(False)
                )
            )
            .withColumn("merged_start", merged_start(["user_id"], "first_ts"))
            .withColumn(
                "changes",
                bool_or("is_new").over(Window.partitionBy("user_id", "merged_start")),
            )
            .filter("changes")
            .select(*self.SESSION, "merged_start")
            .distinct()
        )

    def _store_pages(
        self, pages_df: DataFrame, label: str, clear_dates: Collection[Day] = ()
    ) -> None:
        self._store(
            self.pages,
            pages_df.groupBy(*self.SESSION, "page").agg(*self._totals()),
            label,
            clear_dates,
        )

    def _derive_sessions(self) -> None:
        """Update the session table to match the latest version of the page table."""
        for version in range(self.sessions.count(), self.pages.count()):
            dates = self.pages.dates_of(version)
            by_session = self.pages.read(dates).groupBy(*self.SESSION)
            sessions_df = by_session.agg(
                count("page").alias("distinct_pages"), *self._totals()
            )
            self._store(self.sessions, sessions_df, self.pages.label(version), dates)

    def _totals(self) -> list[Column]:
        return [F.max("session_end").alias("session_end"), *sum_columns(*self.TOTALS)]

    @staticmethod
    def _store(
        table: DatePartitionedTable,
        df: DataFrame,
        label: str,
        clear_dates: Collection[Day],
    ) -> None:
        table.replace_dates(
            df.withColumn("dt", utc_date("session_start")).hint("rebalance", "dt"),
            label,
            clear_dates,
        )
