"""Totals and freshness reports computed from the streaming application's output files."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from webevents.functions.measures import event_count, total
from webevents.functions.times import SECOND
from webevents.operators.metrics import RESULTS
from webevents.schemas import EVENT_SCHEMA
from webevents.sinks.files import PARQUET, with_file_metadata
from webevents.sinks.results import ResultStore, with_date_field
from webevents.streaming.settings import ARCHIVE_OUTPUT


class Arrival(NamedTuple):
    """The arrival time of a chunk of messages and its maximum event time per result, both in microseconds."""

    time_us: int
    reach_us: dict[str, int | None]


def compute_output_totals(store: ResultStore) -> DataFrame:
    """Compute row count, event count, revenue and latest timestamp for the archive and each result and file format."""
    archive_totals_df = store.read(ARCHIVE_OUTPUT, EVENT_SCHEMA).agg(
        *_totals(lit(1), "revenue", "event_ts")
    )
    totals_dfs = [_with_output_labels(archive_totals_df, ARCHIVE_OUTPUT, PARQUET)]
    for name, result in RESULTS.items():
        agg_exprs = _totals(result.events, result.revenue, result.end)
        for file_format in store.layout.formats:
            totals_dfs.append(
                _with_output_labels(
                    store.read(name, result.schema, file_format).agg(*agg_exprs),
                    name,
                    file_format,
                )
            )
    return reduce(DataFrame.unionByName, totals_dfs)


def compute_daily_output_totals(store: ResultStore) -> DataFrame:
    """Compute output totals for date-partitioned results, grouped by result, file format and date."""
    totals_dfs = [
        store.read_formats(name, with_date_field(result.schema))
        .groupBy(lit(name).alias("result_name"), "file_format", "dt")
        .agg(*_totals(result.events, result.revenue, result.end))
        for name, result in RESULTS.items()
    ]
    return reduce(DataFrame.unionByName, totals_dfs)


def compute_result_freshness(
    store: ResultStore, arrivals: Sequence[Arrival]
) -> DataFrame:
    """Compute the latency until all rows are written in every format, per result and window or session end.

    Latency is measured from ``passed_at``, the first arrival with an event time at or after that end. Windows already
    ended as of the first of ``arrivals`` are flagged as ``backlog``: they reflect catch-up time, not trigger latency.
    """
    output_dfs = [
        with_file_metadata(store.read(name, result.schema, file_format)).select(
            lit(name).alias("result_name"),
            col(result.end).alias("window_end"),
            "written_at",
        )
        for name, result in RESULTS.items()
        for file_format in store.layout.formats
    ]
    arrival_time_exprs = [
        when(
            (col("result_name") == name)
            & (unix_micros("window_end") <= max_event_time_us),
            arrival.time_us,
        )
        for arrival in arrivals
        for name, max_event_time_us in arrival.reach_us.items()
    ]
    passed_at_us = coalesce(*arrival_time_exprs, lit(None).cast("long"))
    return (
        reduce(DataFrame.unionByName, output_dfs)
        .groupBy("result_name", "window_end")
        .agg(
            (event_count() / len(store.layout.formats)).cast("long").alias("row_count"),
            timestamp_micros(passed_at_us).alias("passed_at"),
            F.max("written_at").alias("written_at"),
            ((unix_micros(F.max("written_at")) - passed_at_us) / SECOND).alias(
                "seconds_to_files"
            ),
            passed_at_us.isin([arrival.time_us for arrival in arrivals[:1]]).alias(
                "backlog"
            ),
        )
    )


def _totals(
    events_column: Column | str, revenue_column: str | None, time_column: str
) -> list[Column]:
    return [
        event_count().alias("row_count"),
        total(events_column).alias("events"),
        (total(revenue_column) if revenue_column else lit(None).cast("double")).alias(
            "revenue"
        ),
        F.max(time_column).alias("last_time"),
    ]


def _with_output_labels(totals_df: DataFrame, name: str, file_format: str) -> DataFrame:
    return totals_df.select(
        lit(name).alias("result_name"), lit(file_format).alias("file_format"), "*"
    )
