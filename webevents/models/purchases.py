"""Predict, at a session's first event, whether the session will include a purchase."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    log,
    struct,
    timestamp_micros,
)

from webevents.functions.measures import first_event_time, extract_site_section
from webevents.models import linear
from webevents.operators.sessions import (
    SESSION_GAP,
    USER_SESSION_KEYS,
    sessionize_slices,
    slice_user_events,
)
from webevents.schemas import PURCHASE

FIRST_EVENT_FIELDS = ["event_type", "device", "referrer", "campaign"]
FEATURES = [*FIRST_EVENT_FIELDS, "section", "buying_habit"]

# Smooth each user's conversion rate with a prior of one purchase in five sessions.
ASSUMED_PURCHASES, ASSUMED_SESSIONS = 1, 5


def build_session_features(events: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Return each session's features as of its first event, plus ``purchase_ts``, the time of its first purchase."""
    sliced_events = slice_user_events(events, gap)
    first_event = F.min(struct("time_us", *FIRST_EVENT_FIELDS, "page")).alias("opening")
    sessions = (
        sessionize_slices(
            sliced_events,
            gap,
            first_event,
            first_event_time(PURCHASE).alias("purchase_us"),
        )
        .groupBy(*USER_SESSION_KEYS)
        .agg(
            F.min("opening").alias("opening"), F.min("purchase_us").alias("purchase_us")
        )
    )
    history_window = (
        Window.partitionBy("user_id")
        .orderBy("start_us")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    conversion_rate = (
        count("purchase_us").over(history_window) + ASSUMED_PURCHASES
    ) / (count("*").over(history_window) + ASSUMED_SESSIONS)
    return sessions.select(
        "user_id",
        timestamp_micros("start_us").alias("session_start"),
        timestamp_micros("purchase_us").alias("purchase_ts"),
        *(f"opening.{name}" for name in FIRST_EVENT_FIELDS),
        extract_site_section("opening.page").alias("section"),
        F.round(log(conversion_rate), 1).alias("buying_habit"),
    )


def train(session_features: DataFrame, cutoff: datetime, model_path: str) -> None:
    """Train on sessions that start before ``cutoff``. Only purchases before the cutoff count, to avoid leakage."""
    train_df = session_features.filter(col("session_start") < cutoff)
    purchased = coalesce(col("purchase_ts") < cutoff, lit(False))
    linear.fit_logistic_regression(
        train_df.withColumn("purchased", purchased), FEATURES, "purchased", model_path
    )


def score(session_features: DataFrame, model_path: str) -> DataFrame:
    """Return each session's predicted purchase ``probability`` and its actual ``purchased`` label."""
    scored = linear.with_probability(session_features, model_path)
    return scored.select(
        "user_id",
        "session_start",
        isnotnull("purchase_ts").alias("purchased"),
        "probability",
    )
