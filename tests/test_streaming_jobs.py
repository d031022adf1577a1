"""Tests for the additional streaming jobs across micro-batches, and for their source topics."""

from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id

from tests.streams import send, make_stream_settings
from tests.support import (
    BASE_TIME,
    at,
    make_event,
    events,
    payload,
    read_table_rows,
    collect_sorted_tuples,
)
from webevents.operators.ingest import normalize_events
from webevents.schemas import LONG, MESSAGE_SCHEMA, schema
from webevents.session import configured
from webevents.sinks.files import PARQUET_ONLY
from webevents.sinks.publish import publish_events
from webevents.sinks.results import ResultStore
from webevents.sinks.versions import KeyedTable
from webevents.sources.topics import EARLIEST, LATEST, KafkaTopic, convert_kafka_records
from webevents.streaming import live, queries
from webevents.streaming.outputs import OutputManager, await_streams


def test_lookup_join_does_not_shuffle_known_users(spark, capsys):
    known_users = live.materialize_known_users(events(spark, [make_event(0)]))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        events(spark, [make_event(1)]).join(known_users, "user_id", "left").explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_retried_upsert_is_idempotent_and_keeps_latest_page(
    spark, tmp_path, monkeypatch
):
    settings = make_stream_settings(tmp_path)
    upsert = KeyedTable.upsert
    send(spark, settings, payload(100, page="/new"))
    profiles = live.user_profiles(normalize_events(settings.source.stream(spark)))
    table = KeyedTable(spark, str(tmp_path / "profiles"), profiles.schema, ["user_id"])

    def upsert_then_fail(*args):
        upsert(*args)
        raise OSError("stopped after the write")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped after the write"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        await_streams(
            OutputManager(spark, settings).upsert("profiles", profiles, table)
        )
    send(spark, settings, payload(0, page="/old"))
    await_streams(OutputManager(spark, settings).upsert("profiles", profiles, table))
    assert collect_sorted_tuples(table.read()) == [
        ("a", at(0), at(100), 2, 0, 0.0, "/new")
    ]


def test_throttled_batches_are_full_and_in_offset_order(spark, awkward_dir):
    ingested = queries.throttled_ingest(spark, awkward_dir, cap=150).toArrow()
    source_rows = read_table_rows(awkward_dir, "topic_messages")
    assert collect_sorted_tuples(ingested, "message_id") == sorted(
        (row["message_id"],) for row in source_rows
    )
    assert Counter(ingested["batch_no"].to_pylist()) == Counter(
        n // 150 for n in range(len(source_rows))
    )
    batches_by_partition = defaultdict(list)
    for partition, _, batch_id in collect_sorted_tuples(
        ingested, "topic_partition", "topic_offset", "batch_no"
    ):
        batches_by_partition[partition].append(batch_id)
    assert all(
        batch_ids == sorted(batch_ids) for batch_ids in batches_by_partition.values()
    )


def test_raw_tap_emits_every_message(spark, awkward_dir):
    expected = [
        (
            row["message_id"],
            (
                row["payload"]
                if row["payload"] is None
                else row["payload"].decode(errors="replace")
            ),
        )
        for row in read_table_rows(awkward_dir, "topic_messages")
    ]
    assert collect_sorted_tuples(
        queries.tap_raw_messages(spark, awkward_dir), "message_id", "json_str"
    ) == sorted(expected)


def test_large_file_reads_respect_batch_cap_and_order_across_restarts(
    spark, tmp_path, monkeypatch
):
    settings = make_stream_settings(tmp_path, batch_cap=300, files=PARQUET_ONLY)
    append = ResultStore.append
    (tmp_path / "topic").mkdir()
    ids = Random(0).sample(range(10, 1010), 1000)
    source_table = pa.table(
        [ids, [n % 2 for n in ids], [n // 2 for n in ids]], MESSAGE_SCHEMA.names[:3]
    )
    pq.write_table(
        source_table[:900], tmp_path / "topic" / "a.parquet", row_group_size=700
    )
    pq.write_table(source_table[900:], tmp_path / "topic" / "b.parquet")

    def run_copy_stream() -> None:
        messages = settings.source.stream(spark, batch_cap=settings.batch_cap)
        await_streams(
            OutputManager(spark, settings).append(
                "copy", messages, number_column="batch_no"
            )
        )

    def fail_after_second_batch(store, name, rows, batch):
        append(store, name, rows, batch)
        assert not batch.startswith("00000001"), "stopped halfway"

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped halfway"
    ):
        patch.setattr(ResultStore, "append", fail_after_second_batch)
        run_copy_stream()
    run_copy_stream()
    publish_events(events(spark, [make_event(0), make_event(1)]), settings.source)
    run_copy_stream()
    copied = OutputManager(spark, settings).store.read(
        "copy", schema(message_id=LONG, batch_no=LONG)
    )
    assert collect_sorted_tuples(copied) == [
        (0, 4),
        (1, 4),
        *((n + 10, n // 300) for n in range(1000)),
    ]


def test_concurrent_producers_get_unique_contiguous_offsets(spark, tmp_path):
    settings = make_stream_settings(tmp_path, files=PARQUET_ONLY)
    events_df = events(spark, [make_event(n) for n in range(60)]).coalesce(2)
    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                lambda batch_id: publish_events(
                    events_df, settings.source, batch=batch_id
                ),
                "abc",
            )
        )
    publish_events(events_df, settings.source, batch="a")
    actual = settings.source.read(spark)
    assert collect_sorted_tuples(actual, *MESSAGE_SCHEMA.names[:3]) == [
        (n, n % 3, n // 3) for n in range(180)
    ]

    partition_ids = (
        replace(settings.source, min_partitions=20)
        .stream(spark)
        .select(spark_partition_id().alias("task"))
    )
    await_streams(OutputManager(spark, settings).append("tasks", partition_ids))
    assert (
        OutputManager(spark, settings)
        .store.read("tasks", partition_ids.schema)
        .distinct()
        .count()
        >= 20
    )


def test_kafka_options():
    topic = KafkaTopic("broker:1", "clicks")
    assert topic.reader_options(EARLIEST, 3000) == {
        "kafka.bootstrap.servers": "broker:1",
        "subscribe": "clicks",
        "startingOffsets": "earliest",
        "minPartitions": "3",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "3000",
    }
    assert "maxOffsetsPerTrigger" not in topic.reader_options(LATEST, None)
    assert topic.reader_options(BASE_TIME, None)["startingTimestamp"] == "1740787200000"
    extra_options = {"kafka.security.protocol": "SSL", "kafka.retry.backoff.ms": "9"}
    assert (
        replace(topic, options=extra_options).reader_options(LATEST, None).items()
        >= extra_options.items()
    )
    assert replace(
        topic, compression="gzip", options=extra_options
    ).writer_options() == {
        "kafka.bootstrap.servers": "broker:1",
        "topic": "clicks",
        "kafka.acks": "1",
        "kafka.retries": "10",
        "kafka.compression.type": "gzip",
        "kafka.max.in.flight.requests.per.connection": "1",
        "kafka.request.timeout.ms": "30000",
        **extra_options,
    }


def test_converts_kafka_records_to_messages(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    actual = convert_kafka_records(
        spark.createDataFrame(
            [(None, b"{}", "clicks", n, 7, BASE_TIME) for n in (0, 1)], kafka_schema
        )
    )
    assert actual.schema == MESSAGE_SCHEMA
    assert collect_sorted_tuples(actual) == [
        (7, 0, 7, BASE_TIME, b"{}"),
        (2**47 + 7, 1, 7, BASE_TIME, b"{}"),
    ]
