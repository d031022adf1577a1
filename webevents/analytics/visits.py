"""Session-level analytics: counts, concurrency, funnels, and landing and exit pages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnull,
    lag,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    timestamp_micros,
    when,
)

from webevents.functions.measures import (
    event_count,
    has_event_type,
    purchase_count,
    sum_columns,
    total,
    traffic_totals,
)
from webevents.functions.times import DAY, MINUTE, SECOND, floor_to, micros, utc_date
from webevents.operators.sessions import (
    SESSION_GAP,
    USER_SESSION_KEYS,
    USER_SLICE_KEYS,
    sessionize_slices,
    session_start,
    aggregate_slices,
    slice_user_events,
)
from webevents.operators.skew import collapse_duplicates, expand_duplicates
from webevents.schemas import ADD_TO_CART, PAGE_VIEW, PURCHASE


def session_gap_sweep(
    events: DataFrame, gaps_seconds: Sequence[int] = (30, 300, 1800, 3600)
) -> DataFrame:
    """Compute session count and size statistics for each inactivity gap in a single pass over the events."""
    slices = aggregate_slices(
        slice_user_events(events, f"{min(gaps_seconds)} seconds"),
        event_count().alias("events"),
    )
    session_starts = [
        struct(
            lit(gap).alias("gap_seconds"),
            session_start(f"{gap} seconds").alias("start_us"),
        )
        for gap in gaps_seconds
    ]
    session_stats = (
        slices.withColumn("starts", array(*session_starts))
        .select("*", inline("starts"))
        .groupBy("gap_seconds", *USER_SESSION_KEYS)
        .agg(*sum_columns("events"), F.max("last_us").alias("last_us"))
        .groupBy("gap_seconds")
        .agg(
            event_count().alias("sessions"),
            count_if(col("events") == 1).alias("single_event_sessions"),
            F.max("events").alias("max_events"),
            avg((col("last_us") - col("start_us")) / SECOND).alias("mean_seconds"),
        )
    )
    gaps = events.sparkSession.range(1).select(
        explode(lit(list(gaps_seconds))).alias("gap_seconds")
    )
    return gaps.join(session_stats, "gap_seconds", "left").fillna(
        0, ["sessions", "single_event_sessions"]
    )


def concurrent_sessions(events: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """The sessions open at each whole minute, and those of them that ever buy: the session stream's load.

    A session adds one where it opens and takes one away where it closes, on each day that it touches, so the days
    are summed up independently and no session is expanded into minutes.
    """
    sessions = (
        sessionize_slices(
            slice_user_events(events, gap), gap, purchase_count().alias("purchases")
        )
        .groupBy(*USER_SESSION_KEYS)
        .agg(
            floor_to(col("start_us") + (MINUTE - 1), MINUTE).alias("first_minute"),
            floor_to(F.max("last_us") + (micros(gap) - 1), MINUTE).alias("last_minute"),
            (F.sum("purchases") > 0).cast("int").alias("buys"),
        )
        .filter(col("first_minute") <= col("last_minute"))
    )
    days = sequence(floor_to(col("first_minute"), DAY), col("last_minute"), lit(DAY))
    open_delta = struct(
        greatest("first_minute", "day").alias("minute"), lit(1).alias("change")
    )
    last_open_minute = least("last_minute", col("day") + (DAY - MINUTE))
    close_delta = struct(
        (last_open_minute + MINUTE).alias("minute"), lit(-1).alias("change")
    )
    day_window = Window.partitionBy("day").orderBy("minute")
    running_counts = (
        sessions.withColumn("day", explode(days))
        .select("day", "buys", inline(array(open_delta, close_delta)))
        .groupBy("day", "minute")
        .agg(
            F.sum("change").alias("change"),
            F.sum(col("change") * col("buys")).alias("buying_change"),
        )
        .select(
            "minute",
            lead("minute").over(day_window).alias("next_change"),
            F.sum("change").over(day_window).alias("open_sessions"),
            F.sum("buying_change").over(day_window).alias("buying_sessions"),
        )
        .filter(col("open_sessions") > 0)
    )
    per_minute = running_counts.withColumn(
        "minute", explode(sequence("minute", col("next_change") - MINUTE, lit(MINUTE)))
    )
    return per_minute.select(
        timestamp_micros("minute").alias("minute_ts"),
        "open_sessions",
        "buying_sessions",
    )


def tag_events_with_sessions(events: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Add ``session_start``, ``session_no``, ``step_no`` and ``seconds_since_previous``; null for anonymous events.

    Events with the same user and timestamp get the same ``step_no``.
    """
    sliced_events = slice_user_events(events, gap)
    user_window = Window.partitionBy("user_id").orderBy("first_us")
    session_window = Window.partitionBy(*USER_SESSION_KEYS).orderBy("first_us")
    slices = sessionize_slices(
        sliced_events, gap, event_count().alias("events")
    ).select(
        *USER_SLICE_KEYS,
        "start_us",
        count_if(col("first_us") == col("start_us"))
        .over(user_window)
        .alias("session_no"),
        (F.sum("events").over(session_window) - col("events")).alias("events_before"),
        lag("last_us").over(session_window).alias("before_us"),
    )
    earlier_events_window = (
        Window.partitionBy(*USER_SLICE_KEYS)
        .orderBy("time_us")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    previous_us = coalesce(F.max("time_us").over(earlier_events_window), "before_us")
    tagged = (
        collapse_duplicates(sliced_events)
        .join(slices, USER_SLICE_KEYS)
        .select(
            *events.columns,
            timestamp_micros("start_us").alias("session_start"),
            "session_no",
            (
                col("events_before")
                + coalesce(F.sum("copies").over(earlier_events_window), lit(0))
                + 1
            ).alias("step_no"),
            ((col("time_us") - previous_us) / SECOND).alias("seconds_since_previous"),
            "copies",
        )
    )
    return expand_duplicates(tagged).unionByName(
        events.filter(isnull("user_id")), allowMissingColumns=True
    )


def purchase_funnel(events: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Per day, the sessions that view a page, then add to the cart, then buy. Equal times count as in order.

    A slice cannot know the stage at which its session enters it. So it offers its earliest cart and purchase for each
    possible stage, and the session takes the earliest offer that is in order.
    """

    def earliest_at_or_after(candidate_cols: Sequence[str], start_col: str) -> Column:
        return F.min(
            least(
                *(
                    when(col(name) >= col(start_col), col(name))
                    for name in candidate_cols
                )
            )
        )

    stage = when(
        col("event_type").isin(PAGE_VIEW, ADD_TO_CART, PURCHASE), col("event_type")
    )
    steps = (
        slice_user_events(events, gap)
        .select(*USER_SLICE_KEYS, "time_us", stage.alias("event_type"))
        .distinct()
    )
    view_us, cart_us, purchase_us = (
        when(has_event_type(name), col("time_us"))
        for name in (PAGE_VIEW, ADD_TO_CART, PURCHASE)
    )
    slice_window = Window.partitionBy(*USER_SLICE_KEYS)
    session_window = Window.partitionBy(*USER_SESSION_KEYS)
    steps = steps.withColumns(
        {
            "view": F.min(view_us).over(slice_window),
            "cart": F.min(cart_us).over(slice_window),
        }
    )
    steps = steps.withColumn(
        "viewed_cart", F.min(when(cart_us >= col("view"), cart_us)).over(slice_window)
    )
    cart_cols = ["cart", "viewed_cart"]
    purchase_cols = ["purchase", "purchase_after_cart", "purchase_after_viewed_cart"]
    candidate_aggs = [F.min(name).alias(name) for name in ("view", *cart_cols)] + [
        F.min(purchase_us).alias("purchase")
    ]
    candidate_aggs += [
        F.min(when(purchase_us >= col(name), purchase_us)).alias(
            f"purchase_after_{name}"
        )
        for name in cart_cols
    ]
    sessions = (
        sessionize_slices(steps, gap, *candidate_aggs)
        .withColumn("view_us", F.min("view").over(session_window))
        .withColumn(
            "cart_us", earliest_at_or_after(cart_cols, "view_us").over(session_window)
        )
        .groupBy(*USER_SESSION_KEYS, "view_us", "cart_us")
        .agg(earliest_at_or_after(purchase_cols, "cart_us").alias("purchase_us"))
    )
    return sessions.groupBy(utc_date(timestamp_micros("start_us")).alias("dt")).agg(
        event_count().alias("sessions"),
        count("view_us").alias("viewed"),
        count("cart_us").alias("carted"),
        count("purchase_us").alias("purchased"),
        avg((col("purchase_us") - col("view_us")) / SECOND).alias(
            "mean_seconds_to_purchase"
        ),
    )


def compute_landing_and_exit_metrics(
    events: DataFrame, gap: str = SESSION_GAP
) -> DataFrame:
    """Count landings and exits per page, attributing bounces, conversions and revenue to the landing page."""
    time_and_page = struct("time_us", "page")
    boundary_aggs = F.min(time_and_page).alias("landing"), F.max(time_and_page).alias(
        "exit"
    )
    sessions = (
        sessionize_slices(
            slice_user_events(events, gap), gap, *boundary_aggs, *traffic_totals()
        )
        .groupBy(*USER_SESSION_KEYS)
        .agg(
            F.min("landing").alias("landing"),
            F.max("exit").alias("exit"),
            *sum_columns("events", "purchases", "revenue"),
        )
    )
    is_landing = col("end") == 0
    return (
        sessions.select(
            "*", posexplode(array("landing.page", "exit.page")).alias("end", "page")
        )
        .groupBy("page")
        .agg(
            count_if(is_landing).alias("landings"),
            count_if(~is_landing).alias("exits"),
            count_if(is_landing & (col("events") == 1)).alias("bounces"),
            count_if(is_landing & (col("purchases") > 0)).alias("converted"),
            total(when(is_landing, col("revenue"))).alias("revenue"),
        )
    )
