"""Page load latency percentiles. Events with null or negative latency are excluded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx, struct, when

from webevents.functions.measures import event_count
from webevents.functions.times import utc_date
from webevents.operators.ordering import RangeFrame, Running, with_running_totals

PERCENTILES = (50, 95, 99)
LATENCY_BUCKET_MS = 1 << 16

# The rank error of an approximate percentile is at most the group size divided by this value.
APPROX_PERCENTILE_ACCURACY = 1000


def latency_percentiles(
    events: DataFrame,
    keys: Sequence[str] = ("page", "device"),
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Compute exact nearest-rank percentiles and the maximum per key from a histogram of whole milliseconds."""
    histogram = (
        _filter_valid_latency(events)
        .groupBy(*keys, "latency_ms")
        .agg(event_count().alias("times"))
    )
    count_aggs = {
        "up_to": Running.sum("times", RangeFrame.UP_TO),
        "samples": Running.sum("times", RangeFrame.WHOLE),
    }
    keyed_histogram = histogram.select(
        struct(*keys).alias("key"), "latency_ms", "times"
    )
    cumulative_counts = with_running_totals(
        keyed_histogram, ["key"], "latency_ms", LATENCY_BUCKET_MS, **count_aggs
    )
    percentile_columns = [
        F.min(
            when(col("up_to") * 100 >= col("samples") * percentile, col("latency_ms"))
        ).alias(f"p{percentile}_ms")
        for percentile in percentiles
    ]
    result = cumulative_counts.groupBy("key", "samples").agg(
        *percentile_columns, F.max("latency_ms").alias("max_ms")
    )
    return result.select("key.*", "*").drop("key")


def estimate_daily_latency_percentiles(
    events: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate latency percentiles per UTC day and country using a mergeable, bounded-size sketch."""
    estimates = percentile_approx(
        "latency_ms",
        [percentile / 100 for percentile in percentiles],
        APPROX_PERCENTILE_ACCURACY,
    )
    daily_groups = _filter_valid_latency(events).groupBy(
        utc_date("event_ts").alias("dt"), "country"
    )
    percentile_columns = [
        estimates[i].alias(f"p{percentile}_ms")
        for i, percentile in enumerate(percentiles)
    ]
    return daily_groups.agg(event_count().alias("samples"), *percentile_columns)


def _filter_valid_latency(events: DataFrame) -> DataFrame:
    return events.filter(col("latency_ms") >= 0)
