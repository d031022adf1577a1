"""Predict expected latency from page, device and country, as a baseline for detecting unusually slow events.

The three effects are multiplicative, so the model is linear in log latency.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, log

from webevents.functions.measures import extract_site_section
from webevents.models import linear

FEATURES = ["section", "page", "device", "country"]


def filter_events_with_latency(events: DataFrame) -> DataFrame:
    """Return the events with a positive latency measurement."""
    return events.filter(col("latency_ms") > 0).select(
        "event_ts", "page", "device", "country", "latency_ms"
    )


def train(latency_events: DataFrame, cutoff: datetime, model_path: str) -> None:
    """Train the latency model on events before ``cutoff`` and save it to ``model_path``."""
    derived_columns = {"section": extract_site_section(), "log_ms": log("latency_ms")}
    linear.fit_linear_regression(
        latency_events.filter(col("event_ts") < cutoff).withColumns(derived_columns),
        FEATURES,
        "log_ms",
        model_path,
    )


def score(events: DataFrame, model_path: str) -> DataFrame:
    """Add ``expected_ms``. Predictions for unseen pages fall back on their site section."""
    scored = linear.with_prediction(
        events.withColumn("section", extract_site_section()), model_path
    )
    return scored.select(*events.columns, exp("prediction").alias("expected_ms"))
