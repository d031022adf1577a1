"""Tests for query plan properties that affect scalability."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, spark_partition_id

from tests.support import (
    BASE_TIME,
    assert_same_table,
    at,
    data_dir,
    collect_sorted_tuples,
)
from webevents.analytics.users import compute_peak_rates
from webevents.catalog import discover_queries
from webevents.functions.times import shift_time
from webevents.models.recommendations import recommend_products
from webevents.operators.metrics import page_metrics, user_sessions
from webevents.operators.sessions import (
    SESSION_GAP,
    sessionize_slices,
    slice_user_events,
)
from webevents.operators.skew import (
    COPIES_PER_CHUNK,
    collapse_duplicates,
    build_unskewed_filters,
    expand_duplicates,
)
from webevents.plans.backfill import backfill
from webevents.session import configured
from webevents.sinks.results import ResultStore
from webevents.sources.tables import read_archive

QUERIES = discover_queries()
SESSION_COLUMNS = {"user_id", "event_ts"}

COLUMNS_READ = {
    "geo_metrics": {"country", "browser", "event_ts"},
    "user_sessions": SESSION_COLUMNS | {"page", "revenue"},
    "session_gap_sweep": SESSION_COLUMNS,
    "concurrent_sessions": SESSION_COLUMNS | {"event_type"},
    "tag_events_with_sessions": SESSION_COLUMNS | {"event_type", "page"},
    "purchase_funnel": SESSION_COLUMNS | {"event_type"},
    "page_transitions": SESSION_COLUMNS | {"event_type", "page"},
    "campaign_attribution": SESSION_COLUMNS | {"event_type", "campaign", "revenue"},
    "approx_campaign_overlap": {"user_id", "campaign"},
    "assign_anonymous_events": SESSION_COLUMNS | {"session_id", "event_type", "page"},
    "flag_automated_users": SESSION_COLUMNS,
    "active_users": SESSION_COLUMNS,
    "latency_percentiles": {"page", "device", "latency_ms"},
    "find_lost_offsets": {
        "message_id",
        "topic_partition",
        "topic_offset",
        "kafka_timestamp",
    },
}


@pytest.mark.parametrize("name", COLUMNS_READ)
def test_plans_prune_columns_and_avoid_unscalable_operators(spark, capsys, name):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        QUERIES[name](spark, data_dir("sf0.001")).explain("formatted")
    plan = capsys.readouterr().out
    input_scans = re.findall(
        r"Location: .*\.parquet\]\n(?:.+\n)*?ReadSchema: struct<(.*)>", plan
    )
    assert set(re.findall(r"(\w+):", ",".join(input_scans))) == COLUMNS_READ[name]
    assert not re.search("SinglePartition|Broadcast|CartesianProduct|EvalPython", plan)


@pytest.mark.parametrize(
    "name",
    ["user_sessions", "purchase_funnel", "page_transitions", "approx_campaign_overlap"],
)
def test_archive_is_scanned_once(spark, capsys, name):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result_df = QUERIES[name](spark, data_dir("sf0.001"))
        result_df.collect()
    result_df.explain()
    assert (
        capsys.readouterr().out.partition("== Initial Plan ==")[0].count("FileScan")
        == 1
    )


def test_time_range_filter_is_pushed_down(spark, capsys):
    QUERIES["forecast_hourly_traffic"](spark, data_dir("sf0.001")).explain("formatted")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(event_ts.*LessThan\(event_ts",
        capsys.readouterr().out,
    )


def test_recommendations_avoid_auto_broadcast_joins(spark, capsys):
    visits_df = spark.range(300).selectExpr(
        "string(id % 50) AS user_id", "concat('/product/', id % 31) AS page"
    )
    recommend_products(visits_df).explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan


@pytest.fixture
def busy_day(spark) -> DataFrame:
    """Return a full day of events for a single user, at ten events per second."""
    return spark.range(864_000).select(
        lit("busy").alias("user_id"),
        shift_time(lit(BASE_TIME), col("id") * 100_000).alias("event_ts"),
        (col("id") % 1000).cast("string").alias("page"),
        lit(0.5).alias("revenue"),
    )


def test_high_volume_user_is_preaggregated_to_one_row_per_slice(busy_day):
    assert (
        sessionize_slices(slice_user_events(busy_day, SESSION_GAP), SESSION_GAP).count()
        == 144
    )
    assert collect_sorted_tuples(user_sessions(busy_day)) == [
        ("busy", BASE_TIME, at(86_399.9 + 1800), 864_000, 1000, 432_000.0)
    ]
    assert collect_sorted_tuples(compute_peak_rates(busy_day)) == [("busy", 600)]


def test_heavily_duplicated_rows_are_expanded_across_partitions(spark):
    counts = [("a", 1), ("b", COPIES_PER_CHUNK), ("c", 20 * COPIES_PER_CHUNK + 1)]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        expanded_df = expand_duplicates(
            spark.createDataFrame(counts, "name string, copies long")
        )
        assert collect_sorted_tuples(collapse_duplicates(expanded_df)) == counts
        assert max(
            collect_sorted_tuples(
                expanded_df.groupBy(spark_partition_id()).count(), "count"
            )
        ) < (5 * COPIES_PER_CHUNK,)


def test_skew_detection_flags_hot_key_with_few_false_positives(spark):
    df = spark.range(9000).selectExpr("id", "if(id < 3000, NULL, id) AS flooded")
    is_unskewed_key, is_unskewed_id = build_unskewed_filters(df, ["flooded"], ["id"])
    assert df.filter(is_unskewed_key).filter("flooded IS NULL").isEmpty()
    assert 3000 <= df.filter(~is_unskewed_key).count() < 3500
    assert df.filter(is_unskewed_id).count() == 9000


def test_backfill_shuffles_events_once_by_window_and_once_by_slice(
    spark, tmp_path, monkeypatch, capsys
):
    output_dfs = {}
    original_append_by_date = ResultStore.append_by_date

    def capture_and_append(store, name, df, time_column):
        output_dfs[name] = df
        original_append_by_date(store, name, df, time_column)

    def get_shuffle_keys(name: str) -> list[list[str]]:
        output_dfs[name].collect()
        output_dfs[name].explain()
        plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
        return [
            re.findall(r"(\w+)#", keys)
            for keys in re.findall(r"- Exchange hashpartitioning\((.*?)\)", plan)
        ]

    monkeypatch.setattr(ResultStore, "append_by_date", capture_and_append)
    string_exprs = (
        f"string(id % 7) AS {name}"
        for name in ("session_id", "event_type", "page", "country", "browser")
    )
    events_df = spark.range(3000).selectExpr(
        "timestamp_seconds(10 * id) AS event_ts",
        "string(id % 50) AS user_id",
        "double(id) AS revenue",
        *string_exprs,
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        backfill(events_df, str(tmp_path))
        assert get_shuffle_keys("page_metrics") == [["window_start", "page"]]
        # One shuffle partitions the events by slice; the other does the same for each slice's session start.
        assert [keys for keys in get_shuffle_keys("sessions") if "slice" in keys] == [
            ["user_id", "slice"]
        ] * 2


@pytest.mark.parametrize(
    "folder, gathered_share",
    [("awkward_dir", 1), ("awkward_dir", 0.5), ("empty_dir", 1)],
)
def test_gather_option_preserves_results_with_nulls_duplicates_or_empty_input(
    spark, request, folder, gathered_share
):
    archive_df = read_archive(spark, request.getfixturevalue(folder))
    events_df = archive_df.union(archive_df)
    gather_filter = pmod(F.hash("page"), lit(10)) < 10 * gathered_share
    assert_same_table(
        *(
            page_metrics(events_df, "7 minutes", exact=True, gather=condition)
            for condition in (gather_filter, None)
        )
    )
    assert_same_table(
        user_sessions(events_df, gather=gather_filter), user_sessions(events_df)
    )
