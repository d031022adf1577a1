"""Check approximate aggregates and samples against exact values computed in plain Python."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from tests.support import (
    assert_same_rows,
    data_dir,
    read_table_rows,
    collect_sorted_tuples,
)
from webevents.analytics import queries
from webevents.operators.metrics import page_metrics
from webevents.quality.queries import visitor_estimate_error
from webevents.sources.tables import read_archive


@pytest.fixture(scope="module", params=["awkward", "shop"])
def folder(request, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else data_dir("sf0.1")


@pytest.fixture(scope="module")
def archive(folder) -> list[dict]:
    return read_table_rows(folder, "event_archive")


def test_unique_users_roll_up_without_double_counting(spark, folder, archive):
    visitors = defaultdict(list)
    for row in archive:
        day = row["event_ts"].date()
        for period in [
            ("day", day),
            ("week", day - timedelta(days=day.weekday())),
            ("all", None),
        ]:
            visitors[*period, row["page"]].append(row["user_id"])
    actual = collect_sorted_tuples(queries.approx_unique_users_rollup(spark, folder))
    assert_same_rows(
        [row[:4] for row in actual],
        [(*key, len(users)) for key, users in visitors.items()],
    )
    for *key, _, estimate in actual:
        exact_count = len(set(visitors[*key]) - {None})
        assert abs(estimate - exact_count) <= 0.1 * exact_count


def test_reported_estimate_error_matches_page_metrics_error(spark, folder, archive):
    visitors = defaultdict(set)
    errors_by_bucket = defaultdict(list)
    for row in archive:
        visitors[row["event_ts"].date(), row["page"]].add(row["user_id"])
    estimates_df = page_metrics(read_archive(spark, folder), "1 day")
    for window_start, page, estimate in collect_sorted_tuples(
        estimates_df, "window_start", "page", "unique_users"
    ):
        if exact_count := len(visitors[window_start.date(), page] - {None}):
            errors_by_bucket[10 ** (len(str(exact_count)) - 1)].append(
                abs(estimate - exact_count) / exact_count
            )
    expected = [
        (bucket, len(errors), errors.count(0), sum(errors) / len(errors), max(errors))
        for bucket, errors in errors_by_bucket.items()
    ]
    assert_same_rows(
        collect_sorted_tuples(visitor_estimate_error(spark, folder)), expected
    )


def test_latency_percentiles_are_observed_values_within_rank_tolerance(
    spark, folder, archive
):
    latencies = defaultdict(list)
    for row in archive:
        if row["latency_ms"] is not None and row["latency_ms"] >= 0:
            latencies[row["event_ts"].date(), row["country"]].append(row["latency_ms"])
    actual = collect_sorted_tuples(queries.approx_latency_percentiles(spark, folder))
    assert_same_rows(
        [row[:3] for row in actual],
        [(*key, len(values)) for key, values in latencies.items()],
    )
    for day, country, count, *estimates in actual:
        values, tolerance = sorted(latencies[day, country]), 0.01 * count + 1
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_heavy_hitters_are_exactly_the_values_meeting_frequency_threshold(
    spark, folder, archive
):
    counts = Counter(
        (name, row[name])
        for row in archive
        for name in ("user_id", "session_id", "page")
    )
    expected = [
        (*key, n, len(archive))
        for key, n in counts.items()
        if key[1] is not None and 200 * n >= len(archive)
    ]
    assert_same_rows(
        collect_sorted_tuples(queries.approx_heavy_hitters(spark, folder)), expected
    )


def test_campaign_overlap(spark, folder, archive):
    audiences = defaultdict(set)
    for row in archive:
        if row["campaign"] not in (None, "", "none") and row["user_id"] is not None:
            audiences[row["campaign"]].add(row["user_id"])
    actual = collect_sorted_tuples(queries.approx_campaign_overlap(spark, folder))
    assert [row[:2] for row in actual] == list(combinations(sorted(audiences), 2))
    for campaign_a, campaign_b, *estimates in actual:
        a = audiences[campaign_a]
        b = audiences[campaign_b]
        assert estimates == pytest.approx(
            [len(a), len(b), len(a | b), len(a & b)], rel=0.03
        )


def test_user_sample_is_deterministic_and_includes_all_events_per_user(
    spark, folder, archive
):
    events_by_user = defaultdict(list)
    for row in archive:
        events_by_user[row["user_id"]].append(row)
    del events_by_user[None]
    actual = collect_sorted_tuples(queries.sample_users(spark, folder))
    assert (
        abs(len(actual) - len(events_by_user) / 10)
        <= 1.5 * math.sqrt(len(events_by_user)) + 1
    )
    expected = []
    for user, *_ in collect_sorted_tuples(queries.sample_users(spark, folder)):
        timestamps = [row["event_ts"] for row in events_by_user[user]]
        expected.append(
            (
                user,
                len(timestamps),
                sum(row["revenue"] or 0.0 for row in events_by_user[user]),
                min(timestamps),
                max(timestamps),
            )
        )
    assert_same_rows(actual, expected)
