"""Stateful tracking of cart conversion and abandonment.

A stream-stream join would pair every cart of a high-volume user with each of their purchases. Instead, carts are
buffered in state and resolved with an as-of lookup. State is keyed by user shard and a short time bucket, which splits
hot keys across buckets and avoids one call per low-volume user. Only cart and purchase events leave the JVM.

The state function is a closure, which Spark serialises by value, so executors do not need this package installed.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from webevents.functions.measures import has_event_type
from webevents.functions.times import MILLISECOND, floor_to, micros
from webevents.operators.windows import WATERMARK_DELAY, watermark_events
from webevents.schemas import ADD_TO_CART, PURCHASE

STATE_SCHEMA = "cart_users array<string>, cart_times array<long>, buyers array<string>, purchase_times array<long>"
OUTCOME_SCHEMA = "user_id string, cart_us long, purchase_us long"


def cart_outcomes(
    events: DataFrame,
    timeout: str = "30 minutes",
    delay: str = WATERMARK_DELAY,
    shards: int = 128,
    period: str = "5 minutes",
) -> DataFrame:
    """Emit one row per distinct cart addition once the watermark passes its event time plus ``timeout``.

    ``purchase_ts`` is the user's earliest purchase in that interval, bounds inclusive; if there is none, the cart is
    ``abandoned``. To keep state rows small, increase ``shards`` for higher overall traffic or shorten ``period`` for
    high-volume users. Neither can be changed for an existing checkpoint.
    """
    timeout_us = micros(timeout)
    period_us = micros(period)
    time_us = unix_micros("event_ts")
    is_purchase = has_event_type(PURCHASE)
    earliest_cart_us = when(is_purchase, time_us - timeout_us).otherwise(time_us)
    period_starts = sequence(
        floor_to(earliest_cart_us, period_us),
        floor_to(time_us, period_us),
        lit(period_us),
    )
    is_relevant = isnotnull("user_id") & (has_event_type(ADD_TO_CART) | is_purchase)
    # explode() drops all other events. A filter would be pushed down and drop them before they advance the watermark.
    keyed_events = watermark_events(events, delay).select(
        "user_id",
        "event_ts",
        time_us.alias("time_us"),
        is_purchase.alias("is_purchase"),
        pmod(xxhash64("user_id"), lit(shards)).alias("shard"),
        explode(when(is_relevant, period_starts)).alias("period_start"),
    )
    outcomes = keyed_events.groupBy("shard", "period_start").applyInPandasWithState(
        _make_cart_state_handler(timeout_us, period_us),
        OUTCOME_SCHEMA,
        STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    return outcomes.select(
        "user_id",
        timestamp_micros("cart_us").alias("cart_ts"),
        timestamp_micros("purchase_us").alias("purchase_ts"),
        isnull("purchase_us").alias("abandoned"),
    )


def _make_cart_state_handler(
    timeout_us: int, period_us: int
) -> Callable[..., Iterator[pd.DataFrame]]:
    def find_first_purchase(
        purchases: list[tuple[str, int]], user_id: str, cart_us: int
    ) -> int | None:
        index = bisect_left(purchases, (user_id, cart_us))
        has_match = index < len(purchases) and purchases[index] <= (
            user_id,
            cart_us + timeout_us,
        )
        return purchases[index][1] if has_match else None

    def update_cart_state(
        key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        period_end = int(key[1]) + period_us
        watermark_us = state.getCurrentWatermarkMs() * MILLISECOND
        previous_state = state.get if state.exists else [()] * 4
        carts, purchases = set(zip(*previous_state[:2])), set(zip(*previous_state[2:]))
        for chunk in chunks:
            for user_id, time_us, is_purchase in zip(
                chunk["user_id"], chunk["time_us"], chunk["is_purchase"]
            ):
                (purchases if is_purchase else carts).add((user_id, time_us))
        # Of a user's purchases after the period ends, only the earliest can match a cart.
        earliest_purchases = {
            (user_id, min(time_us, period_end)): (user_id, time_us)
            for user_id, time_us in sorted(purchases, reverse=True)
        }
        purchases = sorted(earliest_purchases.values())

        if expired_carts := {
            (user_id, time_us)
            for user_id, time_us in carts
            if time_us + timeout_us < watermark_us
        }:
            outcomes = [
                (*cart, find_first_purchase(purchases, *cart)) for cart in expired_carts
            ]
            yield pd.DataFrame(
                outcomes, columns=["user_id", "cart_us", "purchase_us"], dtype=object
            )
        pending_carts = list(carts - expired_carts)
        next_expiry_us = (
            min((time_us for _, time_us in pending_carts), default=period_end)
            + timeout_us
        )
        if next_expiry_us < watermark_us or not (pending_carts or purchases):
            state.remove()
        else:
            state.update(
                tuple(
                    [event[field] for event in events]
                    for events in (pending_carts, purchases)
                    for field in (0, 1)
                )
            )
            state.setTimeoutTimestamp(next_expiry_us // MILLISECOND)

    return update_cart_state
