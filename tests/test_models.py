"""Tests for model accuracy on the holdout week and for leakage of holdout data into predictions."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_same_rows,
    data_dir,
    make_event,
    run_duckdb_query,
    read_table_rows,
    collect_sorted_tuples,
    write_table,
)
from webevents.definitions import expand_sql
from webevents.models import queries
from webevents.models.queries import TRAINING_CUTOFF
from webevents.models.segments import FEATURES

WEEK = timedelta(days=7)


@pytest.fixture(scope="module")
def shop_dir() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def shortened_dir(shop_dir, tmp_path_factory) -> str:
    """Return a directory with the shop's archive truncated one day after the training cutoff."""
    folder = str(tmp_path_factory.mktemp("shortened"))
    end_ts = TRAINING_CUTOFF + timedelta(days=1)
    truncated_archive = [
        row
        for row in read_table_rows(shop_dir, "event_archive")
        if row["event_ts"] < end_ts
    ]
    write_table(folder, "event_archive", truncated_archive)
    return folder


def run(query, spark, folder) -> pd.DataFrame:
    return query(spark, folder).toArrow().to_pandas()


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def assert_same_predictions(
    full_df: pd.DataFrame,
    truncated_df: pd.DataFrame,
    join_keys: list[str],
    prediction_column: str,
) -> None:
    joined_df = truncated_df.merge(full_df.drop_duplicates(join_keys), on=join_keys)
    assert len(joined_df) == len(truncated_df) > 0
    np.testing.assert_allclose(
        joined_df[f"{prediction_column}_x"],
        joined_df[f"{prediction_column}_y"],
        rtol=1e-6,
    )


def test_session_purchase_prediction(spark, shop_dir, shortened_dir):
    predictions = queries.predict_session_purchase(spark, shop_dir).toArrow()
    sessions_sql = """SELECT user_id, session_start, bool_or(event_type = 'purchase') FROM ${session_events}
                  WHERE session_start >= '2025-03-03' GROUP BY ALL"""
    assert_same_rows(
        collect_sorted_tuples(predictions.drop_columns("probability")),
        collect_sorted_tuples(run_duckdb_query(shop_dir, expand_sql(sessions_sql))),
    )
    predictions = predictions.to_pandas()
    assert area_under_roc(predictions["purchased"], predictions["probability"]) >= 0.62
    assert (
        abs(predictions["probability"].mean() - predictions["purchased"].mean()) <= 0.08
    )
    truncated_predictions = run(queries.predict_session_purchase, spark, shortened_dir)
    assert_same_predictions(
        predictions, truncated_predictions, ["user_id", "session_start"], "probability"
    )


def test_user_return_prediction(spark, shop_dir, shortened_dir):
    predictions = run(queries.predict_user_return, spark, shop_dir)
    archive = read_table_rows(shop_dir, "event_archive")
    known_users = {
        row["user_id"] for row in archive if row["event_ts"] < TRAINING_CUTOFF
    } - {None}
    holdout_users = {
        row["user_id"]
        for row in archive
        if TRAINING_CUTOFF <= row["event_ts"] < TRAINING_CUTOFF + WEEK
    }
    assert_same_rows(
        zip(predictions["user_id"], predictions["returned"]),
        [(user, user in holdout_users) for user in known_users],
    )
    assert area_under_roc(predictions["returned"], predictions["probability"]) >= 0.63
    assert_same_predictions(
        predictions,
        run(queries.predict_user_return, spark, shortened_dir),
        ["user_id"],
        "probability",
    )


def test_latency_prediction(spark, shop_dir, shortened_dir):
    predictions = run(queries.predict_latency, spark, shop_dir)
    latency_rows = [
        row
        for row in read_table_rows(shop_dir, "event_archive")
        if (row["latency_ms"] or 0) > 0
    ]
    assert len(predictions) == sum(
        row["event_ts"] >= TRAINING_CUTOFF for row in latency_rows
    )
    median = np.median(
        [row["latency_ms"] for row in latency_rows if row["event_ts"] < TRAINING_CUTOFF]
    )
    model_error, baseline_error = (
        np.log(predicted / predictions["latency_ms"]).abs().mean()
        for predicted in (predictions["expected_ms"], median)
    )
    assert model_error <= 0.75 * baseline_error
    truncated_predictions = run(queries.predict_latency, spark, shortened_dir)
    assert_same_predictions(
        predictions, truncated_predictions, ["page", "device", "country"], "expected_ms"
    )


def test_segments_have_low_within_cluster_variance(spark, shop_dir):
    user_segments = queries.segment_users(spark, shop_dir).toArrow()
    features_sql = """SELECT user_id, count(*), count(DISTINCT page), count(DISTINCT CAST(event_ts AS DATE)),
                       count(*) FILTER (event_type = 'purchase')
                FROM ${archived_events} WHERE user_id IS NOT NULL GROUP BY ALL"""
    assert_same_rows(
        collect_sorted_tuples(user_segments.drop_columns("segment")),
        collect_sorted_tuples(run_duckdb_query(shop_dir, expand_sql(features_sql))),
    )
    user_segments = user_segments.to_pandas()
    features = np.log1p(user_segments[FEATURES])
    features = (features - features.mean()) / features.std(ddof=0)
    within_cluster_sse = (
        ((features - features.groupby(user_segments["segment"]).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(user_segments["segment"]) == set(range(5))
    assert within_cluster_sse <= 0.35 * (features**2).to_numpy().sum()


@pytest.mark.parametrize(
    ("users", "segments"), [("", 0), ("a", 1), ("ab", 1), ("abb", 2)]
)
def test_segmentation_handles_fewer_distinct_feature_vectors_than_clusters(
    spark, tmp_path, users, segments
):
    write_table(tmp_path, "event_archive", [make_event(0, user) for user in users])
    actual = collect_sorted_tuples(
        queries.segment_users(spark, str(tmp_path)), "segment"
    )
    assert (len(actual), len(set(actual))) == (len(set(users)), segments)


def load_product_history(folder: str) -> tuple[dict[str, set], set[tuple]]:
    training_history = defaultdict(set)
    holdout_visits = set()
    for row in read_table_rows(folder, "event_archive"):
        if row["user_id"] is not None and (row["page"] or "").startswith("/product/"):
            if row["event_ts"] < TRAINING_CUTOFF:
                training_history[row["user_id"]].add(row["page"])
            else:
                holdout_visits.add((row["user_id"], row["page"]))
    return training_history, holdout_visits


def assert_valid_recommendations(
    recommendations: list[tuple], training_history: dict[str, set]
) -> None:
    catalog = set().union(*training_history.values())
    expected_ranks = [
        (user, n + 1)
        for user, visited in training_history.items()
        for n in range(min(10, len(catalog - visited)))
    ]
    assert_same_rows([row[:2] for row in recommendations], expected_ranks)
    assert len(
        {
            (user, page)
            for user, _, page in recommendations
            if page in catalog - training_history[user]
        }
    ) == len(recommendations)


def test_recommendations_outperform_popularity_baseline(spark, shop_dir, shortened_dir):
    training_history, holdout_visits = load_product_history(shop_dir)
    recommendations = collect_sorted_tuples(queries.recommend_products(spark, shop_dir))
    assert_valid_recommendations(recommendations, training_history)
    visitor_counts = Counter(
        page for visited in training_history.values() for page in visited
    )
    popular_pages = sorted(
        visitor_counts, key=lambda page: (-visitor_counts[page], page)
    )
    baseline = {
        (user, page)
        for user in training_history
        for page in islice(
            (p for p in popular_pages if p not in training_history[user]), 10
        )
    }
    assert len(
        {(user, page) for user, _, page in recommendations} & holdout_visits
    ) >= 1.1 * len(baseline & holdout_visits)
    assert (
        collect_sorted_tuples(queries.recommend_products(spark, shortened_dir))
        == recommendations
    )


def test_recommendation_count_is_capped_by_unvisited_products(spark, tmp_path):
    products_by_user = {"all": range(14), "most": range(11), "one": [0], "alone": [99]}
    common_fields = {
        "event_type": "click",
        "event_ts": TRAINING_CUTOFF - WEEK,
        "kafka_timestamp": TRAINING_CUTOFF,
    }
    rows = [
        {"user_id": user, "page": f"/product/{n}", **common_fields}
        for user in products_by_user
        for n in products_by_user[user]
    ]
    write_table(tmp_path, "event_archive", rows)
    training_history, _ = load_product_history(str(tmp_path))
    assert_valid_recommendations(
        collect_sorted_tuples(queries.recommend_products(spark, str(tmp_path))),
        training_history,
    )


def test_forecast_outperforms_mean_baseline(spark, shop_dir, shortened_dir):
    folder = data_dir("sf0.1")
    predictions = run(queries.forecast_hourly_traffic, spark, folder).sort_values(
        "hour_start"
    )
    hourly_counts = Counter(
        (row["event_ts"] - TRAINING_CUTOFF) // timedelta(hours=1)
        for row in read_table_rows(folder, "event_archive")
    )
    assert predictions["actual_events"].tolist() == [
        hourly_counts[n] for n in range(168)
    ]
    historical_mean = sum(hourly_counts[n] for n in range(-504, 0)) / 504
    model_error, baseline_error = (
        (predicted - predictions["actual_events"]).abs().sum()
        for predicted in (predictions["forecast"], historical_mean)
    )
    assert model_error <= 0.7 * baseline_error
    full_predictions, truncated_predictions = (
        run(queries.forecast_hourly_traffic, spark, input_dir)
        for input_dir in (shop_dir, shortened_dir)
    )
    assert_same_predictions(
        full_predictions, truncated_predictions, ["hour_start"], "forecast"
    )


@pytest.mark.parametrize(
    ("query", "prediction", "highest"),
    [
        (queries.predict_session_purchase, "probability", 1),
        (queries.predict_user_return, "probability", 1),
        (queries.predict_latency, "expected_ms", math.inf),
    ],
)
def test_models_score_unseen_and_null_values_without_training_data(
    spark, tmp_path, query, prediction, highest
):
    event_fields = [
        {"event_ts": TRAINING_CUTOFF - timedelta(hours=1)},
        {"event_ts": TRAINING_CUTOFF, "latency_ms": 5, "device": "new"},
    ]
    write_table(
        tmp_path,
        "event_archive",
        [{"user_id": "", "event_type": "", **fields} for fields in event_fields],
    )
    ((value,),) = collect_sorted_tuples(query(spark, str(tmp_path)), prediction)
    assert 0 < value < highest
