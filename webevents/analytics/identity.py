"""Identity resolution: link events and accounts by ``session_id``, which is a browser cookie."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    isnotnull,
    isnull,
    least,
    lit,
    nullif,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from webevents.folders import materialize
from webevents.functions.measures import event_count
from webevents.functions.times import micros
from webevents.operators.graphs import connected_components
from webevents.operators.ordering import RangeFrame, Running, with_running_totals
from webevents.operators.sessions import MAX_SLICE_WIDTH
from webevents.operators.skew import join_summary


def assign_anonymous_events(
    events: DataFrame, tolerance: str = "30 minutes"
) -> DataFrame:
    """Return anonymous events with the user and timestamp of the nearest identified event that has the same cookie.

    Ties are broken by earliest event, then by smallest user ID. Both added columns are null if the event has no cookie
    or no match within ``tolerance``.
    """
    anonymous_events = events.filter(isnull("user_id"))
    cookies = materialize(
        anonymous_events.filter(col("session_id") != "").select("session_id").distinct()
    )
    timeline = (
        events.join(cookies, "session_id", "left_semi")
        .groupBy("session_id", unix_micros("event_ts").alias("time_us"))
        .agg(
            F.min("user_id").alias("user_id"),
            bool_or(isnull("user_id")).alias("has_anonymous"),
        )
    )
    identified_event = when(isnotnull("user_id"), struct("time_us", "user_id"))
    asof_lookups = {
        "before": Running.max(identified_event, RangeFrame.UP_TO),
        "after": Running.min(identified_event, RangeFrame.ONWARD),
    }
    candidates = []
    for direction in asof_lookups:
        distance = F.abs(col(f"{direction}.time_us") - col("time_us"))
        candidate = struct(
            distance.alias("distance"), f"{direction}.time_us", f"{direction}.user_id"
        )
        candidates.append(when(distance <= micros(tolerance), candidate))
    nearest = least(*candidates)
    matches = (
        with_running_totals(
            timeline, ["session_id"], "time_us", MAX_SLICE_WIDTH, **asof_lookups
        )
        .filter("has_anonymous")
        .select(
            "session_id",
            timestamp_micros("time_us").alias("event_ts"),
            nearest["user_id"].alias("assigned_user"),
            timestamp_micros(nearest["time_us"]).alias("matched_ts"),
        )
    )
    return anonymous_events.join(matches, ["session_id", "event_ts"], "left")


def link_identities(events: DataFrame) -> DataFrame:
    """Group users transitively connected by shared cookies. ``group_id`` is the smallest user ID in the group."""
    cookie = nullif("session_id", lit("")).alias("cookie")
    user_cookies = materialize(
        events.filter(col("user_id") != "").select("user_id", cookie).distinct()
    )
    # Link each user of a cookie to its smallest user ID to connect them without generating all pairwise edges.
    cookie_stats = user_cookies.groupBy("cookie").agg(
        F.min("user_id").alias("target"), event_count().alias("users")
    )
    edges = join_summary(
        user_cookies, cookie_stats.filter(col("users") > 1), "cookie"
    ).withColumnRenamed("user_id", "source")
    user_components = materialize(
        connected_components(edges).toDF("user_id", "component")
    )
    groups = user_components.groupBy("component").agg(
        F.min("user_id").alias("group_id"), event_count().alias("group_size")
    )
    return (
        user_cookies.select("user_id")
        .distinct()
        .join(join_summary(user_components, groups, "component"), "user_id", "left")
        .select(
            "user_id",
            coalesce("group_id", "user_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
