"""Traffic analytics: audience breakdowns, unique users, heavy hitters and spike detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    create_map,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    try_divide,
    unix_micros,
)

from webevents.functions.measures import (
    event_count,
    hash_user_id,
    sum_columns,
    traffic_totals,
)
from webevents.functions.times import HOUR, micros, truncate_to_week, utc_date
from webevents.operators.windows import tumbling_windows

# Log2 of the maximum number of HyperLogLog registers. Gives a standard error of 1.6%.
VISITOR_SKETCH_LG_K = 12


def compute_audience_breakdown(
    events: DataFrame, dimensions: Sequence[str] = ("country", "device", "browser")
) -> DataFrame:
    """Cube totals and exact user counts over ``dimensions``. The ``by_`` flags distinguish subtotals from null values.

    Events are pre-aggregated to one row per user and dimension combination before the cube expands them.
    """
    per_user = events.groupBy(*dimensions, "user_id").agg(*traffic_totals())
    grouping_flags = {f"by_{name}": grouping(name) == 0 for name in dimensions}
    cube = per_user.cube(*dimensions).agg(
        *(flag.alias(name) for name, flag in grouping_flags.items()),
        count_distinct("user_id").alias("users"),
        *sum_columns("events", "purchases", "revenue"),
    )
    return cube.select(
        *grouping_flags, *dimensions, "events", "users", "purchases", "revenue"
    )


def detect_traffic_spikes(
    events: DataFrame,
    window_duration: str = "5 minutes",
    min_events: int = 10,
    factor: int = 4,
) -> DataFrame:
    """Detect windows where a country's event rate exceeds ``factor`` times its rate in the preceding hour."""
    counts = tumbling_windows(
        events,
        "event_ts",
        window_duration,
        ["country"],
        [event_count().alias("events")],
    )
    previous_hour_window = (
        Window.partitionBy("country")
        .orderBy(unix_micros("window_start"))
        .rangeBetween(-HOUR, -1)
    )
    baseline = coalesce(F.sum("events").over(previous_hour_window), lit(0)).alias(
        "previous_hour_events"
    )
    hourly_rate = col("events") * (HOUR / micros(window_duration))
    return (
        counts.select("window_start", "country", "events", baseline)
        .filter(
            (col("events") >= min_events)
            & (hourly_rate > factor * col("previous_hour_events"))
        )
        .withColumn("factor", try_divide(hourly_rate, "previous_hour_events"))
    )


def build_daily_visitor_sketches(events: DataFrame) -> DataFrame:
    """Aggregate page views and a mergeable HyperLogLog sketch of visitors (a few kilobytes at most) per day and page."""
    visitor_sketch = hll_sketch_agg(hash_user_id(), VISITOR_SKETCH_LG_K).alias(
        "visitors"
    )
    return events.groupBy(utc_date("event_ts").alias("day"), "page").agg(
        event_count().alias("pageviews"), visitor_sketch
    )


def roll_up_unique_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and all-time unique users per page using only the daily sketches."""
    day = col("day")
    periods = create_map(lit("week"), truncate_to_week(day), lit("all"), lit(None))
    merged = (
        sketches.select("*", explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start", "page")
        .agg(*sum_columns("pageviews"), hll_union_agg("visitors").alias("visitors"))
    )
    daily = sketches.select(
        lit("day").alias("grain"),
        day.alias("period_start"),
        "page",
        "pageviews",
        "visitors",
    )
    return (
        daily.unionByName(merged)
        .withColumn("unique_users", hll_sketch_estimate("visitors"))
        .drop("visitors")
    )


def find_heavy_hitters(
    events: DataFrame,
    fields: Sequence[str] = ("user_id", "session_id", "page"),
    min_support: float = 0.005,
) -> DataFrame:
    """Find values of ``fields`` that account for at least ``min_support`` of all events, without grouping by every value.

    The first pass uses ``2 / min_support`` counters per field and has no false negatives. The second counts the candidates.
    """
    key_cols = ["field_name", "field_value"]
    frequent_items = (
        events.freqItems(list(fields), min_support / 2)
        .toDF(*fields)
        .unpivot([], list(fields), *key_cols)
    )
    candidates = frequent_items.withColumn("field_value", explode("field_value"))
    total_events = events.count()
    return (
        events.unpivot([], list(fields), *key_cols)
        .join(broadcast(candidates), key_cols, "left_semi")
        .groupBy(*key_cols)
        .agg(event_count().alias("estimated_events"))
        .withColumn("total_events", lit(total_events).cast("long"))
        .filter(try_divide("estimated_events", "total_events") >= min_support)
    )
