"""Small test cases with hand-computed expected results."""

from datetime import date

from pyspark.sql import DataFrame
from tests.support import (
    assert_same_rows,
    at,
    make_event,
    events,
    create_df,
    make_message_rows,
    messages,
    payload,
    collect_sorted_tuples,
)
from webevents.analytics import campaigns, navigation, traffic, users, visits
from webevents.operators.ingest import normalize_events
from webevents.plans.repair import rollup_page_metrics
from webevents.quality import lateness
from webevents.quality.messages import validate_messages
from webevents.schemas import MESSAGE_SCHEMA, PAGE_METRICS_SCHEMA

FIRST, DAY = date(2025, 3, 1), 86_400


def test_funnel_enforces_stage_order_within_and_across_time_slices(spark):
    event_types = {"v": "page_view", "c": "add_to_cart", "p": "purchase", "x": "click"}
    sessions = {
        "in one slice": "p0 c1 p2 v3 p4 c5 p6 p7",
        "across slices": "c0 v10 p20 p610 c620 x2000 p3700",
        "at one instant": "v5 c5 c5 p5",
        "skips the cart": "v0 p1",
        "never views": "c0 p1",
        "comes back too late": "v0 c1 p1802",
    }
    rows = [
        make_event(int(step[1:]), user, event_types[step[0]])
        for user, steps in sessions.items()
        for step in steps.split()
    ]
    assert collect_sorted_tuples(visits.purchase_funnel(events(spark, rows))) == [
        (FIRST, 7, 5, 4, 3, (3 + 3690 + 0) / 3)
    ]


def test_landings_exits_and_bounces(spark):
    rows = [
        make_event(0, page="/in"),
        make_event(700, "a", "purchase", page="/out", revenue=9.0),
        make_event(0, "b", page="/in"),
    ]
    actual = visits.compute_landing_and_exit_metrics(events(spark, rows))
    assert collect_sorted_tuples(actual) == [
        ("/in", 2, 1, 1, 1, 9.0),
        ("/out", 0, 1, 0, 0, 0.0),
    ]


def test_non_view_events_extend_session_without_adding_transitions(spark):
    rows = [
        make_event(0, page="/a"),
        make_event(0, page="/a"),
        make_event(1, "a", "click", page="/x"),
        make_event(2),
        make_event(3, page="/b"),
    ]
    rows += [
        make_event(1700, "a", "click"),
        make_event(3400, page="/a"),
        make_event(3401, page="/c"),
        make_event(9000, page="/b"),
    ]
    expected = [("/a", "/b", 1, 0.5), ("/a", "/c", 1, 0.5), ("/b", "/a", 1, 1.0)]
    assert (
        collect_sorted_tuples(navigation.page_transitions(events(spark, rows)))
        == expected
    )


def test_attributes_purchase_to_touches_within_lookback(spark):
    rows = [
        make_event(0, campaign="expired"),
        make_event(1, campaign="early"),
        make_event(50, campaign="late"),
    ]
    rows += [
        make_event(60, campaign="none"),
        make_event(3601, "a", "purchase", revenue=5.0),
        make_event(3602, campaign="after"),
    ]
    rows += [make_event(9, None, "purchase", campaign="late", revenue=2.0)]
    assert_same_rows(
        collect_sorted_tuples(
            campaigns.campaign_attribution(events(spark, rows), "1 hour")
        ),
        [("first_touch", "early", 1, 5.0), ("last_touch", "late", 1, 5.0)]
        + [(rule, None, 1, 2.0) for rule in ("first_touch", "last_touch")],
    )


def test_time_on_page_ends_at_next_view_or_last_event(spark):
    rows = [
        *[make_event(0, page="/a")] * 2,
        make_event(0, page="/b"),
        make_event(5, "a", "click"),
        make_event(700, page="/a"),
    ]
    rows += [
        make_event(710, "a", "click"),
        make_event(9000, page="/a"),
        make_event(9000, page="/c"),
    ]
    expected = [
        ("/a", 3, 2, 710.0, 10.0),
        ("/b", 1, 1, 700.0, 700.0),
        ("/c", 1, 0, 0.0, None),
    ]
    assert (
        collect_sorted_tuples(navigation.compute_time_on_page(events(spark, rows)))
        == expected
    )


def test_cohorts_start_on_mondays(spark):
    rows = [
        make_event(0),
        make_event(2 * DAY - 1),
        make_event(9 * DAY),
        make_event(0, "b"),
        make_event(2 * DAY, "c"),
        make_event(0, None),
    ]
    expected = [
        (date(2025, 2, 24), 0, 2, 2, 1.0),
        (date(2025, 2, 24), 2, 2, 1, 0.5),
        (date(2025, 3, 3), 0, 1, 1, 1.0),
    ]
    assert (
        collect_sorted_tuples(users.compute_retention_cohorts(events(spark, rows)))
        == expected
    )


def test_detects_spikes_above_four_times_previous_hour_rate(spark):
    rows = (
        [make_event(0)] * 30
        + [make_event(3600)] * 10
        + [make_event(3900)] * 10
        + [make_event(20_000)] * 9
    )
    expected = [(at(0), None, 30, 0, None), (at(3900), None, 10, 10, 12.0)]
    assert (
        collect_sorted_tuples(traffic.detect_traffic_spikes(events(spark, rows)))
        == expected
    )


def test_validation_reports_first_failing_rule(spark, tmp_path):
    cases = {
        "no_payload": b"",
        "not_an_object": b"[]",
        "bad_time": payload(0, event_time="noon", event_type="scroll"),
        "unknown_type": payload(0, event_type="Click"),
        "no_page": payload(0, page="", revenue=1.0),
        "bad_revenue": payload(
            0, page="/", event_type="purchase", revenue=0.0, latency_ms=-1
        ),
        "bad_latency": payload(0, page="/", latency_ms=-1),
        "ok": payload(0, None, page="/"),
    }
    accepted, quarantined = validate_messages(
        messages(spark, cases.values()), str(tmp_path / "checked")
    )
    assert collect_sorted_tuples(accepted, "message_id") == [(7,)]
    assert (
        collect_sorted_tuples(quarantined, "message_id", "verdict")
        == list(enumerate(cases))[:-1]
    )


def test_rollup_sums_counts_and_takes_max_visitors(spark):
    windows = [(0, 2, 2), (20, 5, 1), (3600, 5, 4)]
    rows = [
        (at(start), at(start + 20), "/", views, visitors, 1, 1, 0.5)
        for start, views, visitors in windows
    ]
    assert collect_sorted_tuples(
        rollup_page_metrics(spark.createDataFrame(rows, PAGE_METRICS_SCHEMA))
    ) == [
        ("day", at(0), "/", 3, 12, 3, 1.5, 5, at(20), 4),
        ("hour", at(0), "/", 2, 7, 2, 1.0, 5, at(20), 2),
        ("hour", at(3600), "/", 1, 5, 1, 0.5, 5, at(3600), 4),
    ]


def make_late_events(spark) -> DataFrame:
    """Build three hourly batches. The first sets the watermark to 90, closing two windows before the third arrives."""
    hours_and_times = [(0, 100), (1, 5), (2, 10), (2, 89), (2, 90), (2, 7200)]
    rows = make_message_rows(payload(time, revenue=1.0) for _, time in hours_and_times)
    timestamped_rows = [
        {**row, "kafka_timestamp": at(3600 * hour)}
        for row, (hour, _) in zip(rows, hours_and_times)
    ]
    return create_df(spark, MESSAGE_SCHEMA, timestamped_rows)


def test_longer_watermark_delay_drops_fewer_events(spark):
    actual = lateness.sweep_watermark_delays(
        normalize_events(make_late_events(spark)), [0, 80, 81]
    )
    assert collect_sorted_tuples(actual) == [
        (0, 6, 4, 0, 4.0),
        (80, 6, 2, 0, 2.0),
        (81, 6, 0, 0, 0.0),
    ]
