"""Append-only result tables, each stored in multiple file formats."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, unix_date
from pyspark.sql.types import StructType

from webevents import schemas
from webevents.folders import FileSystemClient, generate_unique_name
from webevents.functions.times import Day, to_epoch_days, utc_date
from webevents.sinks.files import (
    DEFAULT_LAYOUT,
    PARQUET,
    FileLayout,
    create_empty_df,
    read_files,
    write_files,
)

DATE_PARTITION_PREFIX = "dt="

# Spark's streaming file sink logs committed files here. Reading a partition directly would include uncommitted ones.
COMMIT_LOG = "_spark_metadata"


def with_date_field(schema: StructType) -> StructType:
    """Prepend the ``dt`` partition column to ``schema``."""
    return schemas.schema(schemas.schema(dt=schemas.DATE), schema)


def get_partition_columns(df: DataFrame) -> list[str]:
    """Return the partition columns of ``df``: ``dt`` if present, otherwise none."""
    return ["dt"] if "dt" in df.columns else []


def folder_date(name: str) -> Day:
    return Day(name.removeprefix(DATE_PARTITION_PREFIX), "D")


def format_date_partition(day: Day | date) -> str:
    """Format a date partition name as Spark does: the year has at least four digits, and a sign if it has more."""
    year = int(str(day)[:-6])
    month_day = str(day)[-6:]
    return f"{DATE_PARTITION_PREFIX}{year:{'04' if 0 <= year <= 9999 else '+05'}}{month_day}"


class ResultStore:
    """Append-only store for result tables under ``<root>/<name>/<format>[/dt=<date>]/batch=<label>``."""

    def __init__(
        self, spark: SparkSession, root: str, layout: FileLayout = DEFAULT_LAYOUT
    ):
        self.spark = spark
        self.root = root
        self.layout = layout
        self._folders = FileSystemClient(spark, root)

    def path(self, name: str, file_format: str) -> str:
        return f"{self.root}/{name}/{file_format}"

    def append(self, name: str, df: DataFrame, batch: str | None = None) -> None:
        """Append ``df`` in every format, partitioned by ``dt`` if present. Empty input writes no files.

        ``df`` is evaluated exactly once; the other formats are copied from the first format's files. Retrying with
        the same ``batch`` label is idempotent and only adds the output missing after a failed attempt.
        """
        batch = batch or generate_unique_name()
        primary_format, *other_formats = self.layout.formats
        batch_dirs = self.append_format(name, primary_format, df, batch)
        if batch_dirs:
            for file_format in other_formats:
                stored_df = read_files(
                    self.spark,
                    self.path(name, primary_format),
                    primary_format,
                    df.schema,
                    batch_dirs,
                )
                self.append_format(name, file_format, stored_df, batch)

    def append_by_date(self, name: str, df: DataFrame, time_column: str) -> None:
        """Append ``df`` partitioned by the UTC date of ``time_column``, rebalancing to even out task sizes."""
        self.append(
            name, df.withColumn("dt", utc_date(time_column)).hint("rebalance", "dt")
        )

    def append_format(
        self, name: str, file_format: str, df: DataFrame, batch: str
    ) -> list[str]:
        """Append ``df`` in one format and return the relative paths of the batch's partition directories."""
        partition_cols = get_partition_columns(df)
        with self._folders.staging(f"{self.root}/{name}") as staging_dir:
            batch_df = df.withColumn("batch", lit(batch))
            write_files(
                batch_df,
                staging_dir,
                file_format,
                self.layout,
                [*partition_cols, "batch"],
            )
            prefixes = (
                [
                    f"{date_dir}/"
                    for date_dir in self._folders.names(
                        staging_dir, DATE_PARTITION_PREFIX
                    )
                ]
                if partition_cols
                else [""]
            )
            batch_dirs = [
                prefix + batch_dir
                for prefix in prefixes
                for batch_dir in self._folders.names(
                    f"{staging_dir}/{prefix}", "batch="
                )
            ]
            for batch_dir in batch_dirs:
                self._folders.publish(
                    f"{staging_dir}/{batch_dir}",
                    f"{self.path(name, file_format)}/{batch_dir}",
                )
        return batch_dirs

    def read(
        self, name: str, schema: StructType, file_format: str = PARQUET
    ) -> DataFrame:
        """Read a result table, or return an empty DataFrame if nothing has been written yet."""
        path = self.path(name, file_format)
        if not self._folders.exists(path):
            return create_empty_df(self.spark, schema)
        return read_files(self.spark, path, file_format, schema)

    def read_formats(self, name: str, schema: StructType) -> DataFrame:
        """Union the rows of all formats, tagged with a ``file_format`` column."""
        format_dfs = [
            self.read(name, schema, file_format).select(
                lit(file_format).alias("file_format"), "*"
            )
            for file_format in self.layout.formats
        ]
        return reduce(DataFrame.unionByName, format_dfs)

    def dates(self, name: str, file_format: str = PARQUET) -> list[Day]:
        """List a result table's partition dates in ascending order."""
        return sorted(
            map(
                folder_date,
                self._folders.names(
                    self.path(name, file_format), DATE_PARTITION_PREFIX
                ),
            )
        )

    def read_dates(
        self,
        name: str,
        schema: StructType,
        dates: Sequence[Day],
        file_format: str = PARQUET,
    ) -> DataFrame:
        """Read the given existing date partitions, including the ``dt`` column. Other partitions are not scanned."""
        path = self.path(name, file_format)
        if dates and self._folders.exists(f"{path}/{COMMIT_LOG}"):
            committed_df = read_files(
                self.spark, path, file_format, with_date_field(schema)
            )
            return committed_df.filter(unix_date("dt").isin(to_epoch_days(dates)))
        return read_files(
            self.spark,
            path,
            file_format,
            with_date_field(schema),
            [format_date_partition(day) for day in dates],
        )

    def read_range(
        self,
        name: str,
        schema: StructType,
        start_date: Day | date,
        end_date: Day | date,
        file_format: str = PARQUET,
    ) -> DataFrame:
        """Read the partitions from ``start_date`` to ``end_date``, inclusive."""
        dates = [
            day
            for day in self.dates(name, file_format)
            if Day(start_date) <= day <= Day(end_date)
        ]
        return self.read_dates(name, schema, dates, file_format)
