"""User segmentation by clustering on browsing and purchase activity."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count_distinct, log1p

from webevents.functions.measures import event_count, purchase_count
from webevents.functions.times import utc_epoch_day
from webevents.operators.ingest import filter_identified_events

FEATURES = ["events", "pages", "active_days", "purchases"]


def build_user_features(events: DataFrame) -> DataFrame:
    """Count each user's events, distinct pages, active UTC days and purchases."""
    return (
        filter_identified_events(events)
        .groupBy("user_id")
        .agg(
            event_count().alias("events"),
            count_distinct("page").alias("pages"),
            count_distinct(utc_epoch_day("event_ts")).alias("active_days"),
            purchase_count().alias("purchases"),
        )
    )


def train(
    user_features: DataFrame, model_path: str, num_segments: int = 5, seed: int = 1
) -> None:
    """Fit k-means on standardised log features and save the scaler and centroids. Requires at least one user."""
    scaler = StandardScaler(inputCol="logarithms", outputCol="point", withMean=True)
    # The block solver fails when there are fewer distinct points than segments.
    kmeans = KMeans(
        featuresCol="point",
        predictionCol="segment",
        k=num_segments,
        seed=seed,
        tol=1e-2,
        solver="row",
    )
    Pipeline(stages=[scaler, kmeans]).fit(_with_log_features(user_features)).save(
        model_path
    )


def assign_segments(user_features: DataFrame, model_path: str) -> DataFrame:
    """Add ``segment``, the index of the nearest centroid in the saved model."""
    return (
        PipelineModel.load(model_path)
        .transform(_with_log_features(user_features))
        .select(*user_features.columns, "segment")
    )


def _with_log_features(user_features: DataFrame) -> DataFrame:
    return user_features.withColumn(
        "logarithms", array_to_vector(array(*map(log1p, FEATURES)))
    )
