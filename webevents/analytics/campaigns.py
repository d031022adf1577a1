"""Campaign revenue attribution and audience overlap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    unix_micros,
    when,
)

from webevents.functions.measures import (
    has_campaign,
    has_event_type,
    hash_user_id,
    purchase_count,
    revenue_sum,
    sum_columns,
)
from webevents.functions.times import micros
from webevents.operators.ingest import filter_identified_events
from webevents.operators.ordering import RangeFrame, Running, with_running_totals
from webevents.operators.sessions import MAX_SLICE_WIDTH
from webevents.schemas import PURCHASE

FIRST_TOUCH = "first_touch"
LAST_TOUCH = "last_touch"

# Log2 of the theta sketch's nominal entries, chosen for a standard error below 1%.
AUDIENCE_SKETCH_LG_K = 14

NUM_CAMPAIGN_BLOCKS = 16


def campaign_attribution(events: DataFrame, lookback: str = "168 hours") -> DataFrame:
    """Attribute each purchase to the buyer's first-touch and last-touch campaigns within ``lookback``.

    Both rules use as-of lookups on the buyer's timeline instead of range joins: the last touch is the latest one at or
    before the purchase, and the first touch is the earliest one in the lookback window. Purchases without a buyer or a
    touch are attributed to a null campaign.
    """
    is_touch = has_campaign() & isnotnull("user_id")
    buyer_activity = (
        events.filter(is_touch | has_event_type(PURCHASE))
        .groupBy(
            struct("user_id").alias("buyer"), unix_micros("event_ts").alias("time_us")
        )
        .agg(
            F.min(when(is_touch, col("campaign"))).alias("campaign"),
            purchase_count().alias("purchases"),
            revenue_sum(when(has_event_type(PURCHASE), col("revenue"))).alias(
                "revenue"
            ),
        )
    )
    has_purchase = col("purchases") > 0
    is_last_touch_rule = col("credit_rule") == LAST_TOUCH
    event_time = col("time_us")
    lookback_start = col("time_us") - micros(lookback)
    rules = when(has_purchase, lit([LAST_TOUCH, FIRST_TOUCH])).otherwise(
        lit([LAST_TOUCH])
    )
    timeline = buyer_activity.withColumn("credit_rule", explode(rules))
    timeline = timeline.withColumn(
        "position", when(is_last_touch_rule, event_time).otherwise(lookback_start)
    )

    touch = when(
        is_last_touch_rule & isnotnull("campaign"), struct("time_us", "campaign")
    )
    asof_lookups = {
        "latest": Running.max(touch, RangeFrame.UP_TO),
        "earliest": Running.min(touch, RangeFrame.ONWARD),
    }
    matched_touch = when(is_last_touch_rule, col("latest")).otherwise(col("earliest"))
    attributed_campaign = when(
        matched_touch["time_us"].between(lookback_start, event_time),
        matched_touch["campaign"],
    )
    return (
        with_running_totals(
            timeline, ["buyer"], "position", MAX_SLICE_WIDTH, **asof_lookups
        )
        .filter(has_purchase)
        .groupBy("credit_rule", attributed_campaign.alias("campaign"))
        .agg(*sum_columns("purchases", "revenue"))
    )


def estimate_campaign_overlap(events: DataFrame) -> DataFrame:
    """Estimate the audience sizes, union and intersection for each pair of campaigns.

    Events are aggregated into one theta sketch per campaign. Campaigns are hashed into blocks, and the block pair is
    used as the join key to distribute the pairwise sketch comparisons across tasks.
    """
    audiences = (
        filter_identified_events(events)
        .filter(has_campaign())
        .groupBy("campaign")
        .agg(theta_sketch_agg(hash_user_id(), AUDIENCE_SKETCH_LG_K).alias("sketch"))
    )
    block_id = pmod(F.hash("campaign"), lit(NUM_CAMPAIGN_BLOCKS))
    all_block_ids = explode(lit(list(range(NUM_CAMPAIGN_BLOCKS))))
    left = audiences.select("*", block_id, all_block_ids).toDF(
        "campaign_a", "a", "block_a", "block_b"
    )
    right = audiences.select("*", all_block_ids, block_id).toDF(
        "campaign_b", "b", "block_a", "block_b"
    )
    sketches = {
        "users_a": col("a"),
        "users_b": col("b"),
        "users_either": theta_union("a", "b", AUDIENCE_SKETCH_LG_K),
        "users_both": theta_intersection("a", "b"),
    }
    estimates = [
        theta_sketch_estimate(sketch).alias(name) for name, sketch in sketches.items()
    ]
    pairs = left.join(right, ["block_a", "block_b"]).filter(
        col("campaign_a") < col("campaign_b")
    )
    return pairs.select("campaign_a", "campaign_b", *estimates)
