"""Late data analysis on a recorded topic, for tuning the watermark delay before a stream drops any events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lag,
    lit,
    struct,
    unix_micros,
    when,
)

from webevents.folders import materialize
from webevents.functions.measures import event_count, total, traffic_totals
from webevents.functions.times import (
    HOUR,
    MILLISECOND,
    MINUTE,
    SECOND,
    floor_time,
    floor_to,
    micros,
    shift_time,
)
from webevents.operators.metrics import GEO_WINDOW, PAGE_WINDOW
from webevents.operators.ordering import RangeFrame, Running, with_running_totals
from webevents.operators.windows import WATERMARK_DELAY


def compute_watermark_progress(
    events_df: DataFrame, window: str = GEO_WINDOW, delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Compute the watermark, late events and dropped revenue, assuming one batch per hour of Kafka timestamps.

    Spark drops an event only if its window closed two batches earlier, so ``dropped`` is a subset of ``behind``.
    """
    batch_hour = floor_time("kafka_timestamp", HOUR).alias("batch_hour")
    arrivals_df = materialize(events_df.select(batch_hour, "event_ts", "revenue"))
    by_batch = Window.orderBy("batch_hour")
    batches_df = (
        arrivals_df.groupBy("batch_hour")
        .agg(F.max("event_ts").alias("max_event_ts"))
        .withColumn(
            "front", floor_time(F.max("max_event_ts").over(by_batch), MILLISECOND)
        )
        .withColumn("watermark", shift_time("front", -micros(delay)))
        .withColumns(
            {
                "one_back": lag("watermark").over(by_batch),
                "two_back": lag("watermark", 2).over(by_batch),
            }
        )
    )
    is_dropped = shift_time(
        floor_time("event_ts", micros(window)), micros(window)
    ) <= col("two_back")
    return (
        arrivals_df.join(batches_df, "batch_hour")
        .groupBy("batch_hour")
        .agg(
            event_count().alias("messages"),
            F.max("max_event_ts").alias("max_event_ts"),
            F.max("watermark").alias("watermark"),
            count_if(col("event_ts") < col("one_back")).alias("behind"),
            count_if(is_dropped).alias("dropped"),
            total(when(is_dropped, col("revenue"))).alias("dropped_revenue"),
        )
    )


def sweep_watermark_delays(
    events_df: DataFrame,
    delays_seconds: Sequence[int] = (10, 60, 300, 1800, 3600),
    window: str = PAGE_WINDOW,
) -> DataFrame:
    """Compute the worst-case data loss for each delay, which occurs when every Kafka timestamp is its own batch.

    An event is late if its window ends at or before the maximum event time of earlier records minus the delay.
    """
    event_us = unix_micros("event_ts")
    window_end_us = (floor_to(event_us, micros(window)) + micros(window)).alias(
        "closes_us"
    )
    arrivals_df = materialize(
        events_df.groupBy(
            unix_micros("kafka_timestamp").alias("recorded_us"), window_end_us
        ).agg(F.max(event_us).alias("latest_us"), *traffic_totals())
    )
    running_max_df = with_running_totals(
        arrivals_df,
        [],
        "recorded_us",
        MINUTE,
        front_us=Running.max("latest_us", RangeFrame.BEFORE),
    )
    losses = []
    for delay in delays_seconds:
        is_late = col("closes_us") <= col("front_us") - delay * SECOND
        late_sums = [
            total(when(is_late, col(name))).alias(f"late_{name}")
            for name in ("events", "purchases", "revenue")
        ]
        losses.append(
            struct(
                lit(delay).alias("delay_seconds"),
                total("events").alias("events"),
                *late_sums,
            )
        )
    return running_max_df.agg(array(*losses).alias("losses")).select(inline("losses"))
