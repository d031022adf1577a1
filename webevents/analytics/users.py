"""User-level analytics: lifetime value, bot detection, activity, retention and sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    date_from_unix_date,
    datediff,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from webevents.folders import materialize
from webevents.functions.draws import KeyedRandom
from webevents.functions.measures import (
    event_count,
    purchase_count,
    revenue_sum,
    sum_columns,
    total,
)
from webevents.functions.times import (
    MINUTE,
    SECOND,
    floor_to,
    truncate_to_week,
    utc_date,
    utc_epoch_day,
)
from webevents.operators.ingest import filter_identified_events
from webevents.operators.ordering import (
    SLICE_COLUMN,
    RangeFrame,
    Running,
    with_running_totals,
)
from webevents.operators.sessions import (
    SESSION_GAP,
    USER_SLICE_KEYS,
    MAX_SLICE_WIDTH,
    sessionize_slices,
    slice_user_events,
)

RANK_BUCKET_CENTS = 10_000


def compute_user_lifetime_value(events: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Compute each user's sessions, purchases, most used device, revenue and revenue rank.

    Revenue is summed in integer cents so that ties are exact. Ranks come from a running count over the distinct
    amounts, which avoids sorting all users in a single partition.
    """
    revenue_cents = total(F.round(col("revenue") * 100).try_cast("long")).alias(
        "revenue_cents"
    )
    user_totals = materialize(
        sessionize_slices(
            slice_user_events(events, gap),
            gap,
            purchase_count().alias("purchases"),
            revenue_cents,
        )
        .groupBy("user_id")
        .agg(
            count_if(col("first_us") == col("start_us")).alias("sessions"),
            timestamp_micros(F.min("first_us")).alias("first_seen"),
            timestamp_micros(F.max("last_us")).alias("last_seen"),
            *sum_columns("purchases", "revenue_cents"),
        )
    )
    revenue_histogram = user_totals.groupBy("revenue_cents").agg(
        event_count().alias("equals")
    )
    users_at_or_above = Running.sum("equals", RangeFrame.ONWARD)
    ranks = with_running_totals(
        revenue_histogram,
        [],
        "revenue_cents",
        RANK_BUCKET_CENTS,
        as_good=users_at_or_above,
    )
    main_devices = (
        filter_identified_events(events)
        .filter(isnotnull("device"))
        .groupBy("user_id", "device")
        .agg(event_count().alias("uses"))
        .groupBy("user_id")
        .agg(F.min(struct(-col("uses"), "device"))["device"].alias("main_device"))
    )
    rank = (col("as_good") - col("equals") + 1).alias("revenue_rank")
    profiles = user_totals.join(main_devices, "user_id", "left").join(
        ranks, "revenue_cents"
    )
    return profiles.select(*user_totals.columns, rank, "main_device")


def compute_peak_rates(events: DataFrame) -> DataFrame:
    """Compute ``peak_per_minute``, each user's maximum event count in a 60-second window starting at one of their events.

    Each slice also includes the first minute of the next slice. The count is the difference of two running sums, because
    a sliding frame would re-aggregate the whole minute for every event.
    """
    time_us = unix_micros("event_ts")
    slice_starts = array_distinct(
        array(
            floor_to(time_us, MAX_SLICE_WIDTH),
            floor_to(time_us - MINUTE, MAX_SLICE_WIDTH),
        )
    )
    timestamp_counts = (
        filter_identified_events(events)
        .select(
            "user_id",
            time_us.alias("time_us"),
            explode(slice_starts).alias(SLICE_COLUMN),
        )
        .groupBy(*USER_SLICE_KEYS, "time_us")
        .agg(event_count().alias("events"))
    )
    slice_window = Window.partitionBy(*USER_SLICE_KEYS).orderBy("time_us")
    sum_to_end, sum_to_start = (
        F.sum("events").over(
            slice_window.rangeBetween(Window.unboundedPreceding, offset)
        )
        for offset in (MINUTE - 1, 0)
    )
    rates = timestamp_counts.withColumn(
        "rate", sum_to_end - sum_to_start + col("events")
    )
    return rates.groupBy("user_id").agg(F.max("rate").alias("peak_per_minute"))


def flag_automated_users(
    events: DataFrame,
    gap: str = SESSION_GAP,
    min_events_per_minute: int = 30,
    min_session_seconds: int = 4 * 3600,
) -> DataFrame:
    """Flag likely bots: accounts whose peak event rate or longest session reaches the given threshold.

    Slice counts give an upper bound on each user's rate, so the exact peak is only computed for a few candidates.
    """
    rate_bound_window = (
        Window.partitionBy("user_id")
        .orderBy("first_us")
        .rangeBetween(0, MAX_SLICE_WIDTH + MINUTE)
    )
    longest_session_seconds = F.max(col("last_us") - col("start_us")) / SECOND
    candidates = materialize(
        sessionize_slices(
            slice_user_events(events, gap), gap, event_count().alias("events")
        )
        .withColumn("rate_bound", F.sum("events").over(rate_bound_window))
        .groupBy("user_id")
        .agg(
            *sum_columns("events"),
            longest_session_seconds.alias("longest_session_seconds"),
            F.max("rate_bound").alias("rate_bound"),
        )
        .withColumn("too_long", col("longest_session_seconds") >= min_session_seconds)
        .filter(col("too_long") | (col("rate_bound") >= min_events_per_minute))
    )
    flagged = candidates.join(
        compute_peak_rates(events.join(candidates, "user_id", "left_semi")), "user_id"
    ).select(
        "user_id",
        "events",
        "peak_per_minute",
        "longest_session_seconds",
        (col("peak_per_minute") >= min_events_per_minute).alias("too_fast"),
        "too_long",
    )
    return flagged.filter(col("too_fast") | col("too_long"))


def active_users(events: DataFrame, window_days: Sequence[int] = (7, 28)) -> DataFrame:
    """Compute exact active user counts for each day and its trailing windows, plus daily new users.

    On each date, a user is counted through their most recent active day. Each active day therefore only needs the gap
    to the next one, so user IDs are aggregated away before days are exploded into windows.
    """
    max_window_days = max(window_days)
    user_window = Window.partitionBy("user_id").orderBy("day")
    intervals = (
        filter_identified_events(events)
        .select("user_id", utc_epoch_day("event_ts").alias("day"))
        .distinct()
        .select(
            "day",
            least(
                lead("day").over(user_window) - col("day"), lit(max_window_days)
            ).alias("lasts"),
            isnull(lag("day").over(user_window)).alias("is_first"),
        )
    )
    interval_counts = intervals.groupBy(*intervals.columns).agg(
        event_count().alias("users")
    )
    age_days = col("age")
    user_count = col("users")
    return (
        interval_counts.withColumn("age", explode(sequence(lit(0), col("lasts") - 1)))
        .groupBy(date_from_unix_date(col("day") + age_days).alias("dt"))
        .agg(
            total(when(age_days == 0, user_count)).alias("daily_users"),
            *(
                total(when(age_days < days, user_count)).alias(f"users_{days}d")
                for days in window_days
            ),
            total(when((age_days == 0) & col("is_first"), user_count)).alias(
                "new_users"
            ),
        )
        .filter(col("daily_users") > 0)
    )


def compute_retention_cohorts(events: DataFrame) -> DataFrame:
    """Compute retention by week offset for each weekly cohort of new users. Weeks start on Monday, UTC."""
    user_weeks = (
        filter_identified_events(events)
        .select("user_id", truncate_to_week(utc_date("event_ts")).alias("week"))
        .distinct()
    )
    cohort_activity = (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        )
        .agg(event_count().alias("active_users"))
    )
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    retention = (col("active_users") / cohort_size).alias("retention")
    return cohort_activity.select(
        "cohort_week",
        "weeks_later",
        cohort_size.alias("cohort_size"),
        "active_users",
        retention,
    )


def sample_users(events: DataFrame, fraction: float = 0.1, seed: int = 1) -> DataFrame:
    """Return all events for a deterministically sampled ``fraction`` of users, keeping their sessions intact."""
    return filter_identified_events(events).filter(
        KeyedRandom(col("user_id"), seed).chance("sample", fraction)
    )


def compute_user_totals(events: DataFrame) -> DataFrame:
    """Compute each user's event count, revenue, and first and last event timestamps."""
    return events.groupBy("user_id").agg(
        event_count().alias("events"),
        revenue_sum().alias("revenue"),
        F.min("event_ts").alias("first_seen"),
        F.max("event_ts").alias("last_seen"),
    )
