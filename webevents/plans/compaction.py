"""Compaction of the small files written by streaming queries into fewer, larger files."""

import re
from collections import Counter
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, map_from_arrays, pmod, unix_date, xxhash64
from pyspark.sql.types import StructType

from webevents.folders import FileSystemClient, generate_unique_name
from webevents.functions.measures import event_count, sum_columns
from webevents.functions.times import Day, to_epoch_days
from webevents.sinks.files import PARQUET_ONLY, FileLayout, with_file_metadata
from webevents.sinks.results import DATE_PARTITION_PREFIX, ResultStore, folder_date
from webevents.sinks.versions import DatePartitionedTable

FILES_PER_WRITER = 8

# Prefix of the empty marker directory that records how many source files a compacted partition was built from.
SOURCE_MARKER_PREFIX = "_source-files-"


class Compaction:
    """Maintains a compacted copy of a result table's older date partitions at ``target``. The source is never modified.

    A partition that grows is recompacted from the source, so its source files must be kept while rows can still arrive.
    """

    def __init__(
        self,
        source: ResultStore,
        name: str,
        schema: StructType,
        target: str,
        layout: FileLayout = PARQUET_ONLY,
    ):
        self.source = source
        self.name = name
        self.schema = schema
        self.compacted = DatePartitionedTable(source.spark, target, schema, layout)
        self._folders = FileSystemClient(source.spark, target)

    def run(self, before: Day | date) -> list[Day]:
        """Compact the partitions older than ``before`` that are uncompacted or have grown, and return their dates.

        Writers are assigned in proportion to a partition's row count, and each writes at most one undersized file.
        """
        dates = [day for day in self.source.dates(self.name) if day < Day(before)]
        file_counts = self._source_files()
        compacted = _count_rows_per_date(self.compacted.read(dates))
        pending = {
            day: n
            for day, n in _count_rows_per_date(self._stored(dates)).items()
            if n != compacted.get(day)
        }
        if shrunk_dates := [
            str(day)
            for day, row_count in pending.items()
            if row_count < compacted.get(day, 0)
        ]:
            raise ValueError(
                f"the source has fewer rows than the compacted copy on {', '.join(shrunk_dates)}"
            )
        if pending:
            rows_per_writer = self.compacted.layout.max_rows_per_file * FILES_PER_WRITER
            writer_counts = [
                1 + row_count // rows_per_writer for row_count in pending.values()
            ]
            writers_by_date = map_from_arrays(
                lit(to_epoch_days(pending)), lit(writer_counts)
            )
            # Hashing the file path and row index spreads even duplicate rows and is deterministic across task retries.
            writer_id = pmod(
                xxhash64("source.file_path", "source.row_index"),
                writers_by_date[unix_date("dt")],
            )
            df = self._stored(list(pending))
            df = df.withColumn("source", df.metadataColumn("_metadata"))
            self.compacted.replace_dates(
                df.repartition("dt", writer_id), generate_unique_name()
            )
        for day, path in self.compacted.date_paths().items():
            if day in dates:
                self._folders.make(
                    f"{path}/{SOURCE_MARKER_PREFIX}{file_counts[day]:010d}"
                )
        return sorted(pending)

    def read(self) -> DataFrame:
        """Read the full table, using compacted partitions where they are up to date and the source otherwise."""
        compacted_df, uncompacted_df = self._compacted_and_rest()
        return compacted_df.unionByName(uncompacted_df)

    def report(self, *sum_cols: str) -> DataFrame:
        """Report the compaction status, row count, sums of ``sum_cols`` and file counts for each date."""

        def compute_file_stats(df: DataFrame, is_compacted: bool) -> DataFrame:
            by_file = with_file_metadata(df).groupBy(
                "dt", lit(is_compacted).alias("compacted"), "file"
            )
            return by_file.agg(
                event_count().alias("row_count"), *sum_columns(*sum_cols)
            )

        before_df = compute_file_stats(
            self._stored(self.source.dates(self.name)), False
        )
        compacted_df, uncompacted_df = self._compacted_and_rest()
        after_df = compute_file_stats(compacted_df, True).union(
            compute_file_stats(uncompacted_df, False)
        )
        return (
            after_df.groupBy("dt", "compacted")
            .agg(
                *sum_columns("row_count", *sum_cols), event_count().alias("files_after")
            )
            .join(
                before_df.groupBy("dt").agg(event_count().alias("files_before")),
                "dt",
                "left",
            )
            .select(
                "dt", "compacted", "row_count", *sum_cols, "files_before", "files_after"
            )
        )

    def _compacted_and_rest(self) -> tuple[DataFrame, DataFrame]:
        file_counts = self._source_files()
        fresh_dates = []
        for day, path in self.compacted.date_paths().items():
            markers = self._folders.names(path, SOURCE_MARKER_PREFIX)
            if file_counts[day] <= (
                int(markers[-1].removeprefix(SOURCE_MARKER_PREFIX)) if markers else 0
            ):
                fresh_dates.append(day)
        return self.compacted.read(fresh_dates), self._stored(
            sorted(file_counts.keys() - fresh_dates)
        )

    def _source_files(self) -> Counter[Day]:
        files = self._stored(self.source.dates(self.name)).inputFiles()
        return Counter(
            folder_date(re.findall(f"/({DATE_PARTITION_PREFIX}[^/]+)", file)[-1])
            for file in files
        )

    def _stored(self, dates: Sequence[Day]) -> DataFrame:
        return self.source.read_dates(self.name, self.schema, dates)


def _count_rows_per_date(df: DataFrame) -> dict[Day, int]:
    return {
        Day(day, "D"): count
        for day, count in df.groupBy(unix_date("dt")).count().collect()
    }
