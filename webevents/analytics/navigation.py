"""Page navigation and clickstream path analysis."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    isnotnull,
    isnull,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from webevents.folders import materialize
from webevents.functions.measures import event_count, has_event_type, is_product_page
from webevents.functions.times import SECOND
from webevents.operators import graphs
from webevents.operators.cooccurrence import find_top_cooccurring_items
from webevents.operators.ordering import (
    RangeFrame,
    Running,
    top_n_per_group,
    with_running_totals,
)
from webevents.operators.sessions import (
    SESSION_GAP,
    USER_SESSION_KEYS,
    USER_SLICE_KEYS,
    sessionize_slices,
    enable_shuffle_reuse,
    slice_user_events,
)
from webevents.operators.skew import join_summary
from webevents.schemas import PAGE_VIEW, PURCHASE

HOME_PAGE = "/"
VIEW_ORDER = ["time_us", "page"]


def get_session_views(events: DataFrame, gap: str) -> DataFrame:
    """Return each session's distinct page views with their ``copies`` count and the session's earliest ``purchase_us``.

    ``next`` holds the time and page of the next view in the session. For the last view in a slice, it comes from the
    slice aggregates. All event types are used for sessionization, but only page views with a non-null page are returned.
    """
    viewed_page = when(has_event_type(PAGE_VIEW), col("page")).alias("page")
    is_purchase = has_event_type(PURCHASE).alias("bought")
    deduped = slice_user_events(events, gap).groupBy(
        *USER_SLICE_KEYS, "time_us", viewed_page, is_purchase
    )
    deduped = enable_shuffle_reuse(deduped.agg(event_count().alias("copies")))
    view = struct(*VIEW_ORDER)
    is_view = isnotnull("page")
    first_purchase = F.min(when(col("bought"), col("time_us"))).alias("purchase_us")
    session_window = Window.partitionBy(*USER_SESSION_KEYS)
    later_slices_window = session_window.orderBy(desc("first_us")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    slices = sessionize_slices(
        deduped, gap, first_purchase, F.min(when(is_view, view)).alias("first_view")
    ).select(
        *USER_SLICE_KEYS,
        "start_us",
        F.min("purchase_us").over(session_window).alias("purchase_us"),
        F.min("first_view").over(later_slices_window).alias("next"),
    )
    # Sort non-view events separately and drop them last: a filter before the window would be pushed down to the scan.
    next_view = lead(view).over(
        Window.partitionBy(*USER_SLICE_KEYS).orderBy(is_view, *VIEW_ORDER)
    )
    views = deduped.join(slices, USER_SLICE_KEYS).withColumn(
        "next", coalesce(next_view, "next")
    )
    return views.filter(is_view).drop("bought")


def page_trails(events: DataFrame, gap: str) -> DataFrame:
    """Return ``get_session_views`` truncated at each session's first purchase, if any."""

    def is_within_cutoff(time_col: str) -> Column:
        return isnull("purchase_us") | (col(time_col) <= col("purchase_us"))

    views = get_session_views(events, gap).filter(is_within_cutoff("time_us"))
    return views.withColumn("next", when(is_within_cutoff("next.time_us"), col("next")))


def count_page_transitions(events: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Count direct transitions from ``from_page`` to a different ``to_page`` within a session."""
    transitions = get_session_views(events, gap).select(
        col("page").alias("from_page"), col("next.page").alias("to_page")
    )
    return (
        transitions.filter(col("from_page") != col("to_page"))
        .groupBy(*transitions.columns)
        .agg(event_count().alias("moves"))
    )


def page_transitions(events: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Build the navigation graph: transition counts with each edge's ``share`` of its source page's outgoing total."""
    transitions = count_page_transitions(events, gap)
    outgoing_totals = transitions.groupBy("from_page").agg(
        F.sum("moves").alias("leaving")
    )
    share = col("moves") / col("leaving")
    return join_summary(transitions, outgoing_totals, "from_page").select(
        *transitions.columns, share.alias("share")
    )


def compute_time_on_page(events: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Compute the distinct view count and the total and lower median dwell time for each page.

    Dwell time runs until the session's next strictly later view, falling back to its last event. Views with no later
    event are excluded from ``timed_views``.
    """
    viewed_page = when(has_event_type(PAGE_VIEW), col("page")).alias("page")
    deduped = enable_shuffle_reuse(
        slice_user_events(events, gap)
        .select(*USER_SLICE_KEYS, "time_us", viewed_page)
        .distinct()
    )
    min_view_us = F.min(when(isnotnull("page"), col("time_us")))
    session_window = Window.partitionBy(*USER_SESSION_KEYS)
    later_slices_window = session_window.orderBy(desc("first_us")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    fallback_end_us = coalesce(
        F.min("view_us").over(later_slices_window),
        F.max("last_us").over(session_window),
    ).alias("until_us")
    slices = sessionize_slices(deduped, gap, min_view_us.alias("view_us")).select(
        *USER_SLICE_KEYS, fallback_end_us
    )
    later_events_window = (
        Window.partitionBy(*USER_SLICE_KEYS)
        .orderBy(desc("time_us"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    dwell_us = coalesce(min_view_us.over(later_events_window), "until_us") - col(
        "time_us"
    )
    dwell_times = (
        deduped.join(slices, USER_SLICE_KEYS)
        .withColumn("stay_us", dwell_us)
        .filter(isnotnull("page"))
    )

    timed_views = when(col("stay_us") > 0, col("count")).otherwise(0)
    running_counts = {
        "up_to": Running.sum(timed_views, RangeFrame.UP_TO),
        "timed": Running.sum(timed_views, RangeFrame.WHOLE),
    }
    ranked = with_running_totals(
        materialize(dwell_times.groupBy("page", "stay_us").count()),
        ["page"],
        "stay_us",
        SECOND,
        **running_counts,
    )
    seconds = col("stay_us") / SECOND
    in_upper_half = (timed_views > 0) & (2 * col("up_to") >= col("timed"))
    return ranked.groupBy("page").agg(
        F.sum("count").alias("views"),
        F.sum(timed_views).alias("timed_views"),
        F.sum(seconds * col("count")).alias("total_seconds"),
        F.min(when(in_upper_half, seconds)).alias("median_seconds"),
    )


def rank_pages(transitions: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each page's weighted PageRank in the navigation graph. Scores sum to one."""
    edges = transitions.select("from_page", "to_page", "share").toDF(
        "source", "target", "weight"
    )
    return graphs.page_rank(edges, iterations).toDF("page", "score")


def compute_click_depth(
    transitions: DataFrame, home_page: str = HOME_PAGE
) -> DataFrame:
    """Compute each page's shortest observed distance from ``home_page`` and its predecessor on a shortest path."""
    edges = transitions.select("from_page", "to_page").toDF("source", "target")
    return graphs.compute_hop_counts(edges, home_page).toDF("page", "depth", "via_page")


def find_top_paths_to_purchase(
    events: DataFrame, gap: str = SESSION_GAP, path_length: int = 3, top_n: int = 100
) -> DataFrame:
    """Find the most common paths to a session's first purchase. Reloads count once; short paths are left-padded with nulls."""
    converting_views = page_trails(events, gap).filter(isnotnull("purchase_us"))
    deduped_views = converting_views.filter(~col("page").eqNullSafe(col("next.page")))
    last_pages = top_n_per_group(
        deduped_views,
        USER_SESSION_KEYS,
        [desc(name) for name in VIEW_ORDER],
        path_length,
    )
    path_cols = {
        f"page_{n}": F.max(when(col("place") == path_length + 1 - n, col("page")))
        for n in range(1, path_length + 1)
    }
    paths = last_pages.groupBy(*USER_SESSION_KEYS).agg(
        *(page.alias(name) for name, page in path_cols.items())
    )
    sort_cols = [desc("sessions"), *path_cols]
    top_paths = (
        paths.groupBy(*path_cols)
        .agg(event_count().alias("sessions"))
        .orderBy(*sort_cols)
        .limit(top_n)
    )
    return top_paths.select(
        row_number().over(Window.orderBy(*sort_cols)).alias("place"), "*"
    )


def compute_purchase_probability(
    events: DataFrame, gap: str = SESSION_GAP, max_steps: int = 20
) -> DataFrame:
    """Compute the probability of a purchase within ``max_steps`` of each page, modeling navigation as a Markov chain.

    Paths are truncated at the session's first purchase. ``views`` is the number of path views behind each estimate.
    """
    has_purchase = isnotnull("purchase_us")
    transitions = materialize(
        page_trails(events, gap)
        .groupBy("page", col("next.page").alias("next_page"))
        .agg(
            F.sum("copies").alias("views"),
            F.sum(col("copies") - 1).alias("repeats"),
            count_if(isnotnull("next") | has_purchase).alias("continued"),
        )
    )
    page_totals = transitions.groupBy("page").agg(
        F.sum("views").alias("views"), F.sum("repeats").alias("repeats")
    )

    # Propagate probabilities backwards from the null node, an absorbing state that represents the purchase.
    purchase_node = events.sparkSession.range(1).select(
        lit(None).cast("string").alias("node"), lit(1.0).alias("value")
    )
    edges = (
        join_summary(transitions.drop("views", "repeats"), page_totals, "page")
        .select("next_page", "page", col("continued") / col("views"))
        .union(page_totals.select("page", "page", col("repeats") / col("views")))
        .union(purchase_node.select("node", "node", "value"))
        .toDF("source", "target", "weight")
    )
    probabilities = graphs.propagate(
        edges.filter(col("weight") > 0), purchase_node, max_steps
    ).toDF("page", "chance")
    return page_totals.join(probabilities, "page", "left").select(
        "page", "views", coalesce("chance", lit(0.0)).alias("chance")
    )


def compute_page_cooccurrence(
    events: DataFrame, gap: str = SESSION_GAP, top_n: int = 10
) -> DataFrame:
    """For each product page, find the product pages that co-occur in the most sessions. Session length is not capped.

    ``lift`` is the ratio of shared sessions to the number expected if the two pages were independent.
    """
    sliced_events = slice_user_events(events, gap)
    is_session_start = (col("first_us") == col("start_us")).alias("opens_session")
    slices = materialize(
        sessionize_slices(sliced_events, gap).select(
            *USER_SLICE_KEYS, "start_us", is_session_start
        )
    )
    products = (
        sliced_events.filter(is_product_page())
        .select(*USER_SLICE_KEYS, col("page").alias("item"))
        .distinct()
    )
    session_items = materialize(
        products.join(slices, USER_SLICE_KEYS)
        .select(*USER_SESSION_KEYS, "item")
        .distinct()
    )
    total_sessions = slices.filter("opens_session").count()
    item_counts = session_items.groupBy("item").count()
    lift = (
        col("shared_sessions")
        / col("sessions")
        * total_sessions
        / col("other_sessions")
    )
    top_pairs = find_top_cooccurring_items(
        session_items, USER_SESSION_KEYS, top_n
    ).toDF("page", "other_page", "shared_sessions", "place")
    top_pairs = top_pairs.join(item_counts.toDF("page", "sessions"), "page")
    top_pairs = join_summary(
        top_pairs, item_counts.toDF("other_page", "other_sessions"), "other_page"
    )
    return top_pairs.select(
        "page", "place", "other_page", "shared_sessions", lift.alias("lift")
    )
