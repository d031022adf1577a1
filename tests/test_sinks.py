"""Tests for file sinks, the result store and versioned tables."""

import csv
import gzip
from datetime import date
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, isnull

from tests.support import (
    assert_same_table,
    data_dir,
    get_data_file_mtimes,
    make_event,
    events,
    run_duckdb_query,
    collect_sorted_tuples,
)
from webevents.folders import FileSystemClient
from webevents.schemas import EVENT_SCHEMA, LONG, TEXT, schema
from webevents.sinks import queries
from webevents.sinks.files import (
    CSV,
    FORMATS,
    PARQUET,
    FileLayout,
    read_files,
    write_with_quarantine,
    write_files,
)
from webevents.sinks.results import ResultStore
from webevents.sinks.versions import DatePartitionedTable, KeyedTable

DAY = 86_400
FIRST, SECOND, THIRD = (date(2025, 3, day) for day in (1, 2, 3))


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    # These edge-case strings are synthetic test data.
    rng = Random(2)
    fragments = ['"', '""', ",", "\\", "\n", "\r", "\r\n", " ", "\t", "#", "'"]
    fragments += ["a", "\\N", "null", "\ufeff", "\0", "\u00e9"]
    values = [
        None,
        "",
        "x" * 100_000,
        *fragments,
        *("".join(rng.choices(fragments, k=4)) for _ in range(3000)),
    ]
    header = ("a", "b", "c")
    df = spark.createDataFrame(
        [header, *((value, value, value) for value in values)], header
    )
    write_files(df, str(tmp_path), CSV)
    assert_same_table(read_files(spark, str(tmp_path), CSV, df.schema), df)


def test_gzip_csv_follows_rfc_4180_with_microsecond_timestamps(spark, tmp_path):
    amounts = [float("nan"), float("inf"), float("-inf"), 5e-324, 0.1 + 0.2]
    events_df = events(
        spark,
        [
            make_event(0.000001, page='a,"b"\n', revenue=amount, latency_ms=-(2**63))
            for amount in amounts
        ],
    )
    write_files(
        events_df, str(tmp_path), CSV, FileLayout(csv_compression="gzip", writers=1)
    )
    (file,) = get_data_file_mtimes(tmp_path)
    with gzip.open(file, "rt", newline="") as csv_file:
        first_row = next(csv.DictReader(csv_file))
    assert (first_row["page"], first_row["event_ts"]) == (
        'a,"b"\n',
        "2025-03-01T00:00:00.000001Z",
    )
    assert repr(
        collect_sorted_tuples(read_files(spark, str(tmp_path), CSV, EVENT_SCHEMA))
    ) == repr(collect_sorted_tuples(events_df))


def test_layout_limits_rows_per_file_and_file_count(spark, tmp_path):
    layout = FileLayout(max_rows_per_file=300, writers=2)
    write_files(spark.range(1000, numPartitions=9), str(tmp_path), PARQUET, layout)
    row_counts = [
        pq.read_metadata(file).num_rows for file in get_data_file_mtimes(tmp_path)
    ]
    assert (
        sum(row_counts) == 1000
        and max(row_counts) == 300
        and len(row_counts) <= 1000 // 300 + 2
    )


def test_sized_files_contain_full_archive(spark):
    folder = data_dir("sf0.1")
    report = queries.write_sized_files(spark, folder, writers=2).toArrow()
    totals_sql = "count(*) AS row_count, count(*) FILTER (event_type = 'purchase') AS purchases, sum(revenue) AS revenue"
    assert_same_table(
        report.select(range(3)),
        run_duckdb_query(folder, f"SELECT {totals_sql} FROM event_archive"),
    )
    (row,) = report.to_pylist()
    assert (row["oversized_files"], row["largest_file"], row["writers"]) == (
        0,
        50_000,
        2,
    )
    assert row["files"] <= row["row_count"] // 50_000 + 2


@pytest.mark.parametrize(
    "settings",
    [{"formats": ()}, {"formats": ("orc",)}, {"writers": 0}, {"max_rows_per_file": 0}],
)
def test_invalid_layouts_are_rejected(settings):
    with pytest.raises(ValueError):
        FileLayout(**settings)


def test_empty_dataframe_writes_no_files(spark, tmp_path):
    store = ResultStore(spark, str(tmp_path))
    store.append("events", events(spark, []))
    assert not [path for path in tmp_path.rglob("*") if path.is_file()]
    assert collect_sorted_tuples(store.read_formats("events", EVENT_SCHEMA)) == []


def test_append_is_idempotent_only_with_batch_id(spark, tmp_path):
    store = ResultStore(spark, str(tmp_path))
    events_df = events(spark, [make_event(0), make_event(0)])
    store.append("events", events_df, batch="7")
    initial_files = get_data_file_mtimes(tmp_path)
    store.append("events", events_df, batch="7")
    assert get_data_file_mtimes(tmp_path) == initial_files
    store.append("events", events_df)
    assert initial_files.items() < get_data_file_mtimes(tmp_path).items()
    assert [
        store.read("events", EVENT_SCHEMA, file_format).count()
        for file_format in FORMATS
    ] == [4, 4]


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    failing_df = spark.range(100, numPartitions=4).filter(
        isnull(assert_true(col("id") < 99))
    )
    with pytest.raises(PySparkException):
        ResultStore(spark, str(tmp_path)).append("numbers", failing_df)
    assert not (tmp_path / "numbers" / PARQUET).exists()


@pytest.mark.parametrize("file_format", FORMATS)
def test_date_range_read_prunes_partitions(spark, tmp_path, file_format):
    store = ResultStore(spark, str(tmp_path))
    store.append_by_date(
        "events",
        events(
            spark, [make_event(DAY - 0.000001), make_event(DAY), make_event(2 * DAY)]
        ),
        "event_ts",
    )
    store.append_by_date("events", events(spark, [make_event(DAY + 1)]), "event_ts")
    actual_df = store.read_range("events", EVENT_SCHEMA, SECOND, SECOND, file_format)
    assert collect_sorted_tuples(actual_df, "dt") == [(SECOND,), (SECOND,)]
    assert all(f"dt={SECOND}" in file for file in actual_df.inputFiles())
    assert (
        store.read_range(
            "events", EVENT_SCHEMA, date(2020, 1, 1), date(2020, 1, 2), file_format
        ).count()
        == 0
    )


def test_rows_are_quarantined_when_condition_is_false_or_null(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (-1, "b"), (None, "c")], "n int, raw string")
    accepted_df, quarantined_df = write_with_quarantine(
        df, str(tmp_path / "split"), col("n") > 0, ["n"], ["n", "raw"]
    )
    assert (
        collect_sorted_tuples(accepted_df),
        collect_sorted_tuples(quarantined_df),
    ) == ([(1,)], [(None, "c"), (-1, "b")])


def test_date_partitioned_table_replaces_and_clears_partitions(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path), schema(n=LONG))
    table.replace_dates(
        spark.createDataFrame([(FIRST, 1), (SECOND, 2), (THIRD, 3)], table.schema),
        "one",
    )
    initial_files = get_data_file_mtimes(tmp_path)
    table.replace_dates(
        spark.createDataFrame([(SECOND, 20)], table.schema), "two", cleared=[THIRD]
    )
    assert collect_sorted_tuples(table.read()) == [(FIRST, 1), (SECOND, 20)]
    assert initial_files.items() < get_data_file_mtimes(tmp_path).items()
    assert [Path(folder).name for folder in table.superseded()] == [
        f"dt={SECOND}",
        f"dt={THIRD}",
    ]
    with pytest.raises(ValueError, match="label"):
        table.replace_dates(table.read(), "../elsewhere")


def test_keyed_table_keeps_latest_row_per_key_across_merges(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "FAN_IN", 2)
    table = KeyedTable(spark, str(tmp_path), schema(key=TEXT, n=LONG), ["key"])
    expected = {}
    for n, keys in enumerate([["a", "b", None], ["a"], [""], [None], ["a"]]):
        table.upsert(
            spark.createDataFrame([(key, n) for key in keys], table.schema),
            f"batch-{n}",
        )
        expected.update(dict.fromkeys(keys, n))
        assert dict(collect_sorted_tuples(table.read())) == expected
    assert len({Path(file).parent for file in table.superseded()}) == 3
    for file in table.superseded():
        Path(file).unlink()
    assert (
        dict(collect_sorted_tuples(table.read())) == expected
        and table.has("batch-0")
        and not table.has("batch-9")
    )


def test_upsert_does_not_scan_full_version_history(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), schema(key=TEXT), ["key"])
    checked_paths = []
    original_exists = FileSystemClient.exists
    for version in range(3000):
        Path(table.path(version)).mkdir()
    monkeypatch.setattr(
        FileSystemClient,
        "exists",
        lambda fs, path: checked_paths.append(path) or original_exists(fs, path),
    )
    table.upsert(spark.createDataFrame([("a",)], table.schema), "new")
    assert (
        len(checked_paths) < 60
        and table.root not in checked_paths
        and table.count() == 3001
    )
