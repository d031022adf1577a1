"""Run the models on the event archive in a data directory. Each query saves its model to a new work folder."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from webevents.folders import materialize, work_folder
from webevents.models import (
    forecast,
    latency,
    purchases,
    recommendations,
    returns,
    segments,
)
from webevents.sinks.files import write_table
from webevents.sources.tables import read_archive

# The default end of the training period.
TRAINING_CUTOFF = datetime(2025, 3, 3, tzinfo=UTC)


def predict_session_purchase(
    spark: SparkSession, data_dir: str, cut: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the purchase probability of each session starting at or after ``cut``, as of its first event."""
    session_features = materialize(
        purchases.build_session_features(read_archive(spark, data_dir))
    )
    model_path = work_folder(spark, "purchase-model")
    purchases.train(session_features, cut, model_path)
    return purchases.score(
        session_features.filter(col("session_start") >= cut), model_path
    )


def predict_user_return(
    spark: SparkSession, data_dir: str, cut: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that each user seen before ``cut`` returns in the following week."""
    events = read_archive(spark, data_dir)
    model_path = work_folder(spark, "return-model")
    returns.train(events, cut, model_path)
    return returns.score(events, cut, model_path)


def predict_latency(
    spark: SparkSession, data_dir: str, cut: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict latency from page, device and country for events at or after ``cut`` that have a measured latency."""
    latency_events = latency.filter_events_with_latency(read_archive(spark, data_dir))
    model_path = work_folder(spark, "latency-model")
    latency.train(latency_events, cut, model_path)
    return latency.score(latency_events.filter(col("event_ts") >= cut), model_path)


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments and return each user's activity counts and segment."""
    user_features = materialize(
        segments.build_user_features(read_archive(spark, data_dir))
    )
    if user_features.isEmpty():
        return user_features.withColumn("segment", lit(0))
    model_path = work_folder(spark, "segment-model")
    segments.train(user_features, model_path)
    return segments.assign_segments(user_features, model_path)


def recommend_products(
    spark: SparkSession, data_dir: str, cut: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Write and return ten unvisited product pages per user, based on browsing history before ``cut``."""
    history = read_archive(spark, data_dir).filter(col("event_ts") < cut)
    return write_table(
        recommendations.recommend_products(history),
        work_folder(spark, "recommendations"),
    )


def forecast_hourly_traffic(
    spark: SparkSession, data_dir: str, cut: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return forecast and actual event counts for each hour of the week starting at ``cut``."""
    return forecast.forecast_hourly_traffic(read_archive(spark, data_dir), cut)
