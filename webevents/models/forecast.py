"""Forecast hourly traffic for capacity planning."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, median, pmod, unix_micros, when

from webevents.functions.measures import sum_columns
from webevents.functions.times import HOUR, floor_div, shift_time

HOURS_PER_WEEK = 7 * 24


def forecast_hourly_traffic(
    events: DataFrame, cutoff: datetime, history_weeks: int = 3
) -> DataFrame:
    """Return ``forecast`` and ``actual_events`` for each hour of the week starting at ``cutoff``.

    The forecast is the weekday's median total times the hour's median share of daily traffic, over the weeks before the
    cutoff. Using medians keeps traffic spikes and outages from being projected forward.
    """
    history_hours = history_weeks * HOURS_PER_WEEK
    start = cutoff - timedelta(hours=history_hours)
    end = cutoff + timedelta(hours=HOURS_PER_WEEK)
    hour = col("hour")
    actual = col("actual_events")
    hour_spine = events.sparkSession.range(
        -history_hours, HOURS_PER_WEEK, numPartitions=1
    ).select("id", lit(0))
    hourly_counts = (
        events.filter((col("event_ts") >= start) & (col("event_ts") < end))
        .select(
            floor_div(unix_micros("event_ts") - unix_micros(lit(cutoff)), HOUR), lit(1)
        )
        .union(hour_spine)
        .toDF("hour", "actual_events")
        .groupBy("hour")
        .agg(*sum_columns("actual_events"))
    )
    day = floor_div(hour, 24)
    day_window, hour_window, weekday_window = map(
        Window.partitionBy, (day, pmod(hour, lit(24)), pmod(day, lit(7)))
    )
    historical_count = when(hour < 0, actual)
    forecast_df = (
        hourly_counts.withColumn("day_total", F.sum(historical_count).over(day_window))
        .withColumn(
            "share",
            median((historical_count + 1 / 24) / (col("day_total") + 1)).over(
                hour_window
            ),
        )
        .withColumn("level", median("day_total").over(weekday_window))
        .withColumn(
            "forecast", col("level") * col("share") / F.sum("share").over(day_window)
        )
    )
    return forecast_df.filter(hour >= 0).select(
        shift_time(lit(cutoff), hour * HOUR).alias("hour_start"), actual, "forecast"
    )
