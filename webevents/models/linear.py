"""Linear models on hashed features, fitted and saved with Spark ML.

Feature hashing needs no vocabulary, so null, unseen and long-tail values all get a prediction. Examples with identical
features are pre-aggregated into weighted rows, so the cost per optimizer iteration does not grow with the event count.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, lit

from webevents.folders import materialize

NUM_HASHED_FEATURES = 1 << 15

# Regularization strength, as a count of zero-effect pseudo-examples. Shrinks rare feature values toward the mean.
PRIOR_EXAMPLES = 5.0
OPTIMIZER_PARAMS = {
    "maxIter": 50,
    "tol": 1e-5,
    "standardization": False,
    "weightCol": "weight",
}


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[str], label_column: str, path: str
) -> None:
    """Fit a logistic regression on the boolean ``label_column`` and save it to the new directory ``path``."""
    weighted_df = examples.groupBy(
        *features, col(label_column).cast("double").alias("label")
    ).agg(count("*").alias("weight"))
    _fit(
        LogisticRegression(family="binomial", **OPTIMIZER_PARAMS),
        weighted_df,
        features,
        [0.0, 1.0],
        path,
    )


def fit_linear_regression(
    examples: DataFrame, features: Sequence[str], label_column: str, path: str
) -> None:
    """Fit a linear regression on the numeric ``label_column`` and save it to the new directory ``path``."""
    weighted_df = examples.groupBy(*features).agg(
        avg(label_column).alias("label"), count("*").alias("weight")
    )
    _fit(
        LinearRegression(solver="l-bfgs", **OPTIMIZER_PARAMS),
        weighted_df,
        features,
        [0.0],
        path,
    )


def with_probability(df: DataFrame, path: str) -> DataFrame:
    """Add ``probability`` using the model saved by ``fit_logistic_regression``."""
    scored = PipelineModel.load(path).transform(df)
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )


def with_prediction(df: DataFrame, path: str) -> DataFrame:
    """Add ``prediction`` using the model saved by ``fit_linear_regression``."""
    return PipelineModel.load(path).transform(df).select(*df.columns, "prediction")


def _fit(
    estimator: Estimator,
    weighted_df: DataFrame,
    features: Sequence[str],
    prior_labels: list[float],
    path: str,
) -> None:
    """Fit and save the pipeline. Adds one null-feature row per prior label so that empty input still yields a model."""
    prior_df = weighted_df.sparkSession.range(1).select(
        explode(lit(prior_labels)).alias("label"), lit(1).alias("weight")
    )
    weighted_df = materialize(
        weighted_df.unionByName(prior_df, allowMissingColumns=True).hint(
            "rebalance", *features
        )
    )
    estimator.setRegParam(PRIOR_EXAMPLES / weighted_df.agg(F.sum("weight")).first()[0])
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    Pipeline(stages=[hasher, estimator]).fit(weighted_df).save(path)
