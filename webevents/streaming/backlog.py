"""Bounded runs of streaming jobs over a recorded topic."""

import math
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from webevents.folders import work_folder
from webevents.operators.ingest import normalize_events
from webevents.operators.metrics import RESULTS
from webevents.sinks.files import PARQUET_ONLY, create_empty_df
from webevents.sinks.results import ResultStore
from webevents.sinks.versions import KeyedTable
from webevents.sources.tables import table_path
from webevents.sources.topics import MessageFolder
from webevents.streaming.app import run_streams, start_streams
from webevents.streaming.outputs import BatchTransform, OutputManager, await_streams
from webevents.streaming.replay import by_record_hour, by_record_time, replay
from webevents.streaming.settings import StreamSettings

# One task sorts and aggregates all of a batch's rows for its state partition, at roughly 1 KB per row.
ROWS_PER_STATE_PARTITION = 250_000


def build_backlog_settings(
    spark: SparkSession, data_dir: str, **changes
) -> StreamSettings:
    """Call ``build_folder_settings`` for the recorded topic in ``data_dir``."""
    return build_folder_settings(
        spark, table_path(data_dir, "topic_messages"), **changes
    )


def build_folder_settings(spark: SparkSession, path: str, **changes) -> StreamSettings:
    """Build settings for a bounded run from ``path`` to a new work folder, with ``changes`` overriding the defaults.

    Every state partition writes files in every batch, so use one partition per core unless the backlog needs more to
    limit the number of rows per task.
    """
    source = MessageFolder(path)
    row_count = source.read(spark).count() if source.size(spark) else 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(row_count / ROWS_PER_STATE_PARTITION),
    )
    settings = StreamSettings(
        source, work_folder(spark, "streams"), state_partitions=num_partitions
    )
    return replace(settings.bounded(), **changes)


def run_single_result(
    spark: SparkSession, settings: StreamSettings, name: str
) -> DataFrame:
    """Run the application with only the named result enabled and return its output."""
    return run_streams(spark, replace(settings, outputs=(name,))).read(
        name, RESULTS[name].schema
    )


def replay_hourly(spark: SparkSession, data_dir: str, **changes) -> ResultStore:
    """Run the application over the recorded topic with one batch per hour of record time, writing Parquet."""
    settings = build_backlog_settings(spark, data_dir, files=PARQUET_ONLY, **changes)
    replay(
        spark,
        settings,
        by_record_hour,
        lambda replay_settings: start_streams(spark, replay_settings),
    )
    return OutputManager(spark, settings).store


def drain_stream(
    settings: StreamSettings,
    name: str,
    df: DataFrame,
    finish: BatchTransform | None = None,
    mode: str = "append",
) -> DataFrame:
    """Write a stream to Parquet until its backlog is consumed and return the output."""
    spark = df.sparkSession
    outputs = OutputManager(spark, replace(settings, files=PARQUET_ONLY))
    await_streams(outputs.append(name, df, finish=finish, mode=mode))
    return outputs.store.read(
        name, (finish(create_empty_df(spark, df.schema)) if finish else df).schema
    )


def replay_and_upsert(
    spark: SparkSession,
    data_dir: str,
    name: str,
    totals: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    batches: int = 3,
) -> DataFrame:
    """Replay the recorded topic in batches, upsert the aggregates computed by ``totals``, and return the table."""
    settings = build_backlog_settings(spark, data_dir)
    schema = totals(normalize_events(settings.source.read(spark))).schema
    table = KeyedTable(spark, f"{settings.output_folder}/{name}", schema, keys)

    def start_queries(replay_settings: StreamSettings) -> list[StreamingQuery]:
        return [
            OutputManager(spark, replay_settings).upsert(
                name,
                totals(normalize_events(replay_settings.source.stream(spark))),
                table,
            )
        ]

    replay(
        spark,
        settings,
        lambda messages: by_record_time(messages, batches),
        start_queries,
        close_windows=False,
    )
    return table.read()
