"""Retention model that predicts which existing users will return within a week."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    least,
    lit,
    log1p,
    unix_micros,
    when,
)

from webevents.functions.measures import event_count, purchase_count, total
from webevents.functions.times import DAY, floor_div
from webevents.models import linear
from webevents.operators.ingest import filter_identified_events

HORIZON_DAYS = 7
FEATURES = [
    "days_away",
    "days_last_week",
    "days_week_before",
    "recent_events",
    "recent_purchases",
]


def build_retention_features(events: DataFrame, as_of: datetime) -> DataFrame:
    """Build activity features for each user seen before ``as_of``, with a ``returned`` label for the following week.

    The lookback window is capped at two weeks, so the features do not depend on how much history the archive holds.
    """
    day = col("day")
    daily_activity = (
        filter_identified_events(events)
        .filter(col("event_ts") < as_of + timedelta(days=HORIZON_DAYS))
        .groupBy(
            "user_id",
            floor_div(unix_micros("event_ts") - unix_micros(lit(as_of)), DAY).alias(
                "day"
            ),
        )
        .agg(event_count().alias("events"), purchase_count().alias("purchases"))
    )
    feature_exprs = {
        "days_away": least(F.min(when(day < 0, -day)), lit(14)),
        "days_last_week": count_if(day.between(-7, -1)),
        "days_week_before": count_if(day.between(-14, -8)),
        "recent_events": total(when(day.between(-14, -1), col("events"))),
        "recent_purchases": total(when(day.between(-14, -1), col("purchases"))),
    }
    user_features = daily_activity.groupBy("user_id").agg(
        bool_or(day < 0).alias("known"),
        bool_or(day >= 0).alias("returned"),
        *(F.round(log1p(feature_exprs[name]), 1).alias(name) for name in FEATURES),
    )
    return user_features.filter("known").drop("known")


def train(events: DataFrame, cutoff: datetime, model_path: str) -> None:
    """Train on user features as of a week before ``cutoff``, so that the labels are fully observed by the cutoff."""
    linear.fit_logistic_regression(
        build_retention_features(events, cutoff - timedelta(days=HORIZON_DAYS)),
        FEATURES,
        "returned",
        model_path,
    )


def score(events: DataFrame, as_of: datetime, model_path: str) -> DataFrame:
    """Predict each existing user's return ``probability`` for the week from ``as_of``, with the ``returned`` label."""
    return linear.with_probability(
        build_retention_features(events, as_of), model_path
    ).select("user_id", "returned", "probability")
