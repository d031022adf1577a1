"""Synthetic events for load tests. Each event is determined by its event number and the seed."""

import math
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, current_timestamp, least, lit, when

from webevents.functions.draws import KeyedRandom
from webevents.functions.times import (
    MILLISECOND,
    floor_div,
    format_iso_timestamp,
    shift_time,
)
from webevents.schemas import PAYLOAD_SCHEMA, PURCHASE

DEFAULT_SEED = 1
DEFAULT_RATE = 5
FIRST_EVENT_TIME = datetime(2025, 1, 1, tzinfo=UTC)
EVENT_SPACING = 200 * MILLISECOND

# Target events per task in a micro-batch, so that a low-rate producer writes few files.
EVENTS_PER_TASK = 10_000

# The share of each event type, in percent.
TYPE_WEIGHTS = {"page_view": 75, "click": 15, "add_to_cart": 7, "purchase": 3}

# Values of the categorical fields, each sampled uniformly.
FIELD_VALUES = {
    "page": (
        "/",
        "/home",
        "/search",
        "/product/sku-1",
        "/product/sku-2",
        "/cart",
        "/checkout",
        "/help",
    ),
    "referrer": ("direct", "google", "facebook", "twitter", "email", "partner"),
    "device": ("desktop", "mobile", "tablet"),
    "browser": ("Chrome", "Safari", "Firefox", "Edge"),
    "country": ("US", "IN", "DE", "GB", "CA", "AU", "FR", "BR", "SG", "AE"),
    "campaign": ("spring_sale", "retargeting", "launch", "brand", "none"),
}

# Inclusive ranges of the random numeric values, and the fraction of events that have a session ID.
USER_ID_RANGE = (1, 5000)
SESSION_ID_RANGE = (1, 500_000)
LATENCY_MS_RANGE = (50, 1200)
REVENUE_RANGE = (10, 200)
SESSION_ID_SHARE = 0.7


def generate_events(
    spark: SparkSession, num_events: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``num_events`` events with evenly spaced timestamps and ``event_no`` starting at 0."""
    return with_random_payload(
        spark.range(num_events).toDF("event_no"), seed, _synthetic_event_time()
    )


def generate_stream(
    spark: SparkSession,
    rate: int = DEFAULT_RATE,
    seed: int = DEFAULT_SEED,
    use_wall_clock: bool = False,
) -> DataFrame:
    """Generate the same events as ``generate_events`` as an unbounded stream, ``rate`` (minimum 1) per micro-batch.

    Each batch is ordered by ``event_no`` within and across partitions. With ``use_wall_clock``, the event time is the
    batch timestamp, simulating a live producer.
    """
    rate = max(rate, 1)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, math.ceil(rate / EVENTS_PER_TASK)
    )
    rate_df = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=rate, numPartitions=num_partitions
    )
    event_time = current_timestamp() if use_wall_clock else _synthetic_event_time()
    return with_random_payload(
        rate_df.select(
            _renumber_contiguously(col("value"), rate, num_partitions).alias("event_no")
        ),
        seed,
        event_time,
    )


def with_random_payload(df: DataFrame, seed: int, event_time: Column) -> DataFrame:
    """Return each ``event_no`` in ``df`` with its twelve generated payload fields."""
    rng = KeyedRandom(col("event_no"), seed)

    def generate_id(prefix: str, bounds: tuple[int, int]) -> Column:
        return concat(lit(prefix), rng.integer(prefix, *bounds).cast("string"))

    event_type = rng.weighted_choice("event_type", TYPE_WEIGHTS)
    revenue_cents = rng.integer("revenue", *(100 * bound for bound in REVENUE_RANGE))
    fields = {
        "event_time": format_iso_timestamp(event_time),
        "user_id": generate_id("user_", USER_ID_RANGE),
        "session_id": when(
            rng.chance("has_session", SESSION_ID_SHARE),
            generate_id("sess_", SESSION_ID_RANGE),
        ),
        "event_type": event_type,
        **{name: rng.choice(name, values) for name, values in FIELD_VALUES.items()},
        "latency_ms": rng.integer("latency_ms", *LATENCY_MS_RANGE),
        "revenue": when(event_type == PURCHASE, revenue_cents / 100),
    }
    return df.select(
        "event_no", *(fields[name].alias(name) for name in PAYLOAD_SCHEMA.names)
    )


def _renumber_contiguously(
    value: Column, batch_size: int, num_partitions: int
) -> Column:
    """Renumber each batch's round-robin distributed values so that every partition holds a contiguous range."""
    position = value % batch_size
    partition_id, (base_size, remainder) = position % num_partitions, divmod(
        batch_size, num_partitions
    )
    return (
        value
        - position
        + partition_id * base_size
        + least(partition_id, lit(remainder))
        + floor_div(position, num_partitions)
    )


def _synthetic_event_time() -> Column:
    return shift_time(lit(FIRST_EVENT_TIME), col("event_no") * EVENT_SPACING)
