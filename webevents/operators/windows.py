"""Time window aggregations with arbitrary keys and measures, for batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    nullif,
    session_window,
    spark_partition_id,
    struct,
    timestamp_micros,
    unix_micros,
    window,
)
from pyspark.sql.types import StructType

from webevents.folders import get_checkpoint_dir, generate_unique_name
from webevents.functions.times import floor_to, micros, shift_time
from webevents.operators.ordering import SLICE_COLUMN
from webevents.operators.sessions import (
    sessionize_slices,
    get_slice_width,
    with_time_slice,
)
from webevents.operators.skew import repartition_by_keys

WATERMARK_DELAY = "10 seconds"

# Internal streaming columns. Their names are part of the state schema, so they must be stable across restarts.
SPAN = "__webevents_span"
SALT = "__webevents_salt"


def watermark_events(events_df: DataFrame, delay: str) -> DataFrame:
    """Set a watermark so that windows close and their state is evicted ``delay`` after ``event_ts`` passes them."""
    return events_df.withWatermark("event_ts", delay)


def tumbling_windows(
    df: DataFrame,
    time_column: str,
    size: str,
    keys: Sequence[str],
    measures: Sequence[Column],
) -> DataFrame:
    """Aggregate by key and epoch-aligned window ``[window_start, window_end)``, dropping rows with null timestamps."""
    return sliding_windows(df, time_column, size, size, keys, measures)


def single_shuffle_windows(
    df: DataFrame,
    time_column: str,
    size: str,
    keys: Sequence[str],
    measures: Sequence[Column],
    once: Sequence[str],
) -> DataFrame:
    """Compute ``tumbling_windows`` in a single shuffle, for batch data with no skewed (window, key) groups.

    In the columns listed in ``once``, duplicate values within a group are set to null. A plain count of such a column
    then equals its distinct count, for which Spark would otherwise shuffle an extra copy of the rows twice.
    """
    group = ["window_start", *keys]
    df = repartition_by_keys(
        df.withColumn("window_start", window(time_column, size)["start"]), group
    )
    deduped = {
        name: nullif(
            col(name), lag(name).over(Window.partitionBy(*group).orderBy(name))
        )
        for name in once
    }
    agg_df = df.withColumns(deduped).groupBy(*group).agg(*measures)
    return agg_df.select(
        "window_start",
        window("window_start", size)["end"].alias("window_end"),
        *agg_df.columns[1:],
    )


def sliding_windows(
    df: DataFrame,
    time_column: str,
    size: str,
    slide: str,
    keys: Sequence[str],
    measures: Sequence[Column],
) -> DataFrame:
    """Aggregate like ``tumbling_windows``, but start a window every ``slide``, so a row may fall in several."""
    return _aggregate_windows(
        df, window(time_column, size, slide).alias(SPAN), "window", keys, measures
    )


def session_windows(
    df: DataFrame,
    time_column: str,
    gap: str,
    keys: Sequence[str],
    measures: Sequence[Column],
) -> DataFrame:
    """Aggregate each key's rows into sessions in which consecutive rows are at most ``gap`` apart (inclusive).

    ``session_start`` is the first timestamp and ``session_end`` is the last timestamp plus the gap. Null is a valid
    key; rows with a null timestamp are dropped. In streaming mode, a row is dropped as late once the watermark has
    reached its own timestamp plus the gap, regardless of the other rows in its batch.
    """
    if df.isStreaming:
        windowed_df = df.withColumn(SPAN, session_window(time_column, gap))
        if "spark.watermarkDelayMs" in df.schema[time_column].metadata:
            windowed_df = _drop_late_rows(windowed_df, time_column)
        sessions_df = _aggregate_windows(
            windowed_df, col(SPAN), "session", keys, measures
        )
        return sessions_df.select(*keys, *sessions_df.drop(*keys).columns)
    key_col, slice_col, start_col = (
        f"{name}_{generate_unique_name()}" for name in ("key", "slice", "start")
    )
    sliced_df = with_time_slice(
        df.select(struct(*keys), time_column).toDF("key", "time"), "time", gap
    )
    starts_df = sessionize_slices(sliced_df, gap, key="key").select(
        "key", SLICE_COLUMN, timestamp_micros("start_us")
    )
    return (
        df.withColumns(
            {
                key_col: struct(*keys),
                slice_col: floor_to(unix_micros(time_column), get_slice_width(gap)),
            }
        )
        .join(starts_df.toDF(key_col, slice_col, start_col), [key_col, slice_col])
        .groupBy(*keys, col(start_col).alias("session_start"))
        .agg(
            shift_time(F.max(time_column), micros(gap)).alias("session_end"), *measures
        )
    )


def _drop_late_rows(windowed_df: DataFrame, time_column: str) -> DataFrame:
    """Drop late rows so that tasks can then merge a hot key's rows into partial sessions before the shuffle.

    Only stateful operators see the watermark. An outer join drops late rows like any of them, but immediately emits
    rows that can never match instead of storing them. So this joins with an empty stream on an always-false condition.
    """
    spark = windowed_df.sparkSession
    df = windowed_df.withMetadata(time_column, {}).withColumn(
        SALT, spark_partition_id()
    )
    key_schema = (
        StructType()
        .add("span", windowed_df.schema[SPAN].dataType)
        .add("salt", "integer")
    )
    empty_df = spark.readStream.schema(key_schema).parquet(
        f"{get_checkpoint_dir(spark)}/no-files/*"
    )
    always_false = (
        (df[SPAN] == empty_df.span)
        & (df[SALT] == empty_df.salt)
        & (df[SPAN]["end"] < df[SPAN]["start"])
    )
    return df.join(empty_df, always_false, "left").drop(empty_df.span, empty_df.salt)


def _aggregate_windows(
    df: DataFrame,
    window_col: Column,
    prefix: str,
    keys: Sequence[str],
    measures: Sequence[Column],
) -> DataFrame:
    agg_df = df.groupBy(window_col, *keys).agg(*measures)
    bounds = [col(SPAN)[bound].alias(f"{prefix}_{bound}") for bound in ("start", "end")]
    return agg_df.select(*bounds, "*").drop(SPAN)
