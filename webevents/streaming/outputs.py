"""Start and supervise streaming writers. Each has its own checkpoint and is idempotent across batch retries."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from threading import Thread

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from webevents.folders import FileSystemClient, generate_unique_name
from webevents.session import STATE_CHANGELOG_KEY, ROCKSDB_STATE_SETTINGS, configured
from webevents.sinks.files import PARQUET
from webevents.sinks.results import ResultStore, get_partition_columns
from webevents.sinks.versions import KeyedTable
from webevents.sources.topics import MessageFolder
from webevents.streaming.settings import ZERO_TRIGGER_INTERVAL, StreamSettings

LOCAL_SESSION_MERGE_KEY = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)
POLL_SECONDS = 0.05

# On local and mounted file systems, Spark's default checkpoint manager spawns several processes per rename. A plain
# rename is atomic there and avoids that overhead.
CHECKPOINT_MANAGER_KEY = "spark.sql.streaming.checkpointFileManagerClass"
FILESYSTEM_CHECKPOINT_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"

# A final transform applied to each micro-batch. It can use operations unsupported on streams, such as ranking.
BatchTransform = Callable[[DataFrame], DataFrame]


class OutputManager:
    """Starts streaming writers with shared settings."""

    def __init__(
        self,
        spark: SparkSession,
        settings: StreamSettings,
        store: ResultStore | None = None,
    ):
        self.spark, self.settings = spark, settings
        self.store = store or ResultStore(spark, settings.output_folder, settings.files)

    def archive(self, name: str, df: DataFrame) -> StreamingQuery:
        """Append all rows to Parquet using Spark's file sink, whose metadata log exposes only committed batches."""
        file_settings = self.settings.files
        writer = (
            self._for_writers(df)
            .writeStream.format(PARQUET)
            .partitionBy(*get_partition_columns(df))
        )
        sink_options = {
            "path": self.store.path(name, PARQUET),
            "compression": file_settings.parquet_compression,
        }
        return self._start(name, writer.options(**sink_options))

    def append(
        self,
        name: str,
        df: DataFrame,
        finish: BatchTransform | None = None,
        mode: str = "append",
        number_column: str | None = None,
    ) -> StreamingQuery:
        """Append each micro-batch in every configured file format, adding the batch ID as ``number_column`` if given."""
        batch_labeler = self._batch_labels(name)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if number_column:
                batch_df = batch_df.withColumn(
                    number_column, lit(batch_id).cast("long")
                )
            self.store.append(
                name, self._for_writers(batch_df), batch_labeler(batch_id)
            )

        def transform_and_write_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df.persist()
            try:
                if batch_df.count():
                    write_batch(finish(batch_df), batch_id)
            finally:
                batch_df.unpersist()

        return self._start(
            name,
            df.writeStream.outputMode(mode).foreachBatch(
                transform_and_write_batch if finish else write_batch
            ),
        )

    def upsert(
        self, name: str, aggregates: DataFrame, table: KeyedTable
    ) -> StreamingQuery:
        """Keep ``table`` in sync with a streaming aggregation by upserting each batch's changed rows."""
        batch_labeler = self._batch_labels(name)

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if table.has(batch_labeler(batch_id)):
                # This batch is already in the table, but Spark commits aggregation state only if the batch is consumed.
                batch_df.write.format("noop").mode("append").save()
            else:
                table.upsert(batch_df, batch_labeler(batch_id))

        return self._start(
            name, aggregates.writeStream.outputMode("update").foreachBatch(upsert_batch)
        )

    def tap(
        self, name: str, df: DataFrame, max_rows: int, keep: bool = False
    ) -> StreamingQuery:
        """Print up to ``max_rows`` untruncated rows per batch. If ``keep`` is set, also store the full batch."""
        batch_labeler = self._batch_labels(name)

        def show_batch(batch_df: DataFrame, batch_id: int) -> None:
            print(f"{name}, batch {batch_id}")
            batch_df.show(max_rows, truncate=False)
            if keep:
                self.store.append(name, batch_df, batch_labeler(batch_id))

        return self._start(name, df.writeStream.foreachBatch(show_batch))

    def _checkpoint(self, name: str) -> str:
        return f"{self.settings.checkpoint_folder}/{name}"

    def _batch_labels(self, name: str) -> Callable[[int], str]:
        return make_batch_labeler(self.spark, self._checkpoint(name))

    def _for_writers(self, df: DataFrame) -> DataFrame:
        """Repartition for writing; ``coalesce`` would also reduce the parallelism of parsing and state updates.

        Double columns are excluded from the partition key because floating-point sums can differ across task retries.
        """
        num_writers = self.settings.files.writers
        return (
            df.repartition(
                num_writers, *(name for name, dtype in df.dtypes if dtype != "double")
            )
            if num_writers
            else df
        )

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        interval = self.settings.trigger_interval
        # The availableNow trigger would process only one batch from a rate-limited folder.
        needs_manual_drain = (
            not interval
            and self.settings.batch_cap
            and isinstance(self.settings.source, MessageFolder)
        )
        interval = ZERO_TRIGGER_INTERVAL if needs_manual_drain else interval
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        conf_overrides = {LOCAL_SESSION_MERGE_KEY: True}
        if FileSystemClient(self.spark, self._checkpoint(name)).is_local():
            conf_overrides[CHECKPOINT_MANAGER_KEY] = self.spark.conf.get(
                CHECKPOINT_MANAGER_KEY, FILESYSTEM_CHECKPOINT_MANAGER
            )
        if self.settings.state_on_disk:
            conf_overrides.update(
                {
                    **ROCKSDB_STATE_SETTINGS,
                    STATE_CHANGELOG_KEY: self.settings.state_changelog,
                }
            )
        if self.settings.state_partitions:
            conf_overrides["spark.sql.shuffle.partitions"] = (
                self.settings.state_partitions
            )
        with configured(self.spark, conf_overrides):
            query = writer.start(
                queryName=f"{name}_{generate_unique_name()[:8]}",
                checkpointLocation=self._checkpoint(name),
            )
        if needs_manual_drain:
            Thread(target=_stop_when_idle, args=(query,), daemon=True).start()
        return query


def _stop_when_idle(query: StreamingQuery) -> None:
    """Stop the query once all available data is processed. Failures surface to the caller awaiting the query."""
    with suppress(StreamingQueryException):
        query.processAllAvailable()
    query.stop()


def make_batch_labeler(spark: SparkSession, checkpoint: str) -> Callable[[int], str]:
    """Return a function that maps batch IDs to labels unique to this checkpoint.

    Batch IDs reset with every new checkpoint, so each label includes a token persisted in the checkpoint.
    Otherwise new batches would be mistaken for retries of old ones and skipped.
    """
    token = FileSystemClient(spark, checkpoint).remember(
        checkpoint, "writer", generate_unique_name()[:12]
    )
    return lambda batch_id: f"{batch_id:08d}-{token}"


@contextmanager
def supervised(queries: Sequence[StreamingQuery]) -> Iterator[Sequence[StreamingQuery]]:
    """Stop all ``queries`` on exit, even if the block raises."""
    try:
        yield queries
    finally:
        for query in queries:
            query.stop()


def await_streams(
    *queries: StreamingQuery, until: Callable[[], bool] = lambda: False
) -> None:
    """Block until all queries terminate or ``until`` returns true. If one fails, stop the others and raise its error."""
    with supervised(queries):
        running = list(queries)
        while running and not until():
            running = [
                query for query in running if not query.awaitTermination(POLL_SECONDS)
            ]
