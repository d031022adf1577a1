"""Versioned Parquet tables that support atomic updates without a table format such as Delta or Iceberg.

Each change is written to a new ``version=<number>`` directory and committed with a single rename. A label identifies
its source, such as a delivery or a micro-batch, so that the same change is never applied twice. A table supports one
writer at a time. Cleanup of replaced files is left to the owner's retention policy; ``superseded`` lists them.
"""

import re
from bisect import bisect_left
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from webevents import schemas
from webevents.folders import FileSystemClient
from webevents.functions.times import Day
from webevents.sinks.files import (
    PARQUET,
    PARQUET_ONLY,
    FileLayout,
    read_files,
    write_files,
)
from webevents.sinks.results import (
    DATE_PARTITION_PREFIX,
    format_date_partition,
    with_date_field,
    folder_date,
)

VERSION_DIR_PREFIX = "version="
LABEL_MARKER_PREFIX = "_label-"


class VersionStore:
    """Version directories under ``root``, numbered consecutively from zero.

    The root is never listed, so commits stay cheap as versions accumulate. Version directories and their label
    markers must therefore be retained; only the paths returned by ``superseded`` may be deleted.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._folders = FileSystemClient(spark, root)

    def path(self, version: int) -> str:
        return f"{self.root}/{format_version_dir(version)}"

    def count(self) -> int:
        """Count the committed versions using exponential search."""

        def is_missing(version: int) -> bool:
            return not self._folders.exists(self.path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(upper_bound), True, upper_bound // 2, key=is_missing)

    def label(self, version: int) -> str:
        return self._folders.names(self.path(version), LABEL_MARKER_PREFIX)[
            0
        ].removeprefix(LABEL_MARKER_PREFIX)

    def has(self, label: str) -> bool:
        """Return whether a version with this label has been committed."""
        attempts = self._folders.names(self._attempts(label))
        return any(
            self._folders.exists(
                f"{self.path(int(version))}/{LABEL_MARKER_PREFIX}{label}"
            )
            for version in attempts
        )

    @contextmanager
    def adding(self, label: str) -> Iterator[str]:
        """Yield a staging directory and commit it as the next version if the block succeeds."""
        version = self.count()
        with self.draft(label) as staging_dir:
            yield staging_dir
            if not self.claim(version, staging_dir, label):
                raise FileExistsError(
                    f"another job has written to {self.root} meanwhile"
                )

    @contextmanager
    def draft(self, label: str) -> Iterator[str]:
        """Yield a labelled staging directory that is deleted on exit unless it has been committed."""
        if not re.fullmatch(r"[\w.-]+", label, re.ASCII):
            raise ValueError(
                f"label {label!r} may hold only letters, digits, '_', '.' and '-'"
            )
        with self._folders.staging(self.root) as staging_dir:
            self._folders.make(f"{staging_dir}/{LABEL_MARKER_PREFIX}{label}")
            yield staging_dir

    def claim(self, version: int, staging_dir: str, label: str) -> bool:
        """Commit ``staging_dir`` as ``version`` unless that version exists. Records the attempt first, for ``has``."""
        self._folders.make(f"{self._attempts(label)}/{version}")
        return self._folders.publish(staging_dir, self.path(version))

    def _attempts(self, label: str) -> str:
        return f"{self.root}/_attempts/{label}"


class DatePartitionedTable(VersionStore):
    """A table partitioned by date. Each version replaces whole partitions and leaves the others untouched."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        layout: FileLayout = PARQUET_ONLY,
    ):
        super().__init__(spark, root)
        self.schema = with_date_field(schema)
        self.layout = layout

    def date_paths(self) -> dict[Day, str]:
        """Map each date written by any version to its current partition path."""
        return {
            day: f"{self.root}/{date_dir}" for day, date_dir in self._date_folders()
        }

    def dates_of(self, version: int) -> list[Day]:
        """List the partition dates that ``version`` replaced."""
        return [
            folder_date(name)
            for name in self._folders.names(self.path(version), DATE_PARTITION_PREFIX)
        ]

    def read(self, dates: Collection[Day] | None = None) -> DataFrame:
        """Read the latest version of the given date partitions, or of all partitions by default."""
        current_dirs = dict(self._date_folders())
        selected_dirs = [
            date_dir
            for day, date_dir in current_dirs.items()
            if dates is None or day in dates
        ]
        return read_files(self.spark, self.root, PARQUET, self.schema, selected_dirs)

    def replace_dates(
        self, df: DataFrame, label: str, cleared: Collection[Day] = ()
    ) -> None:
        """Replace the date partitions present in ``df``. Dates in ``cleared`` with no rows in ``df`` become empty."""
        with self.adding(label) as staging_dir:
            write_files(
                df.select(*self.schema.names), staging_dir, PARQUET, self.layout, ["dt"]
            )
            for day in cleared:
                self._folders.make(f"{staging_dir}/{format_date_partition(day)}")

    def superseded(self) -> list[str]:
        """List the partition directories that later versions have replaced."""
        all_dirs = self._date_folders()
        current_dirs = dict(all_dirs)
        return [
            f"{self.root}/{date_dir}"
            for day, date_dir in all_dirs
            if current_dirs[day] != date_dir
        ]

    def _date_folders(self) -> list[tuple[Day, str]]:
        return [
            (day, f"{format_version_dir(n)}/{format_date_partition(day)}")
            for n in range(self.count())
            for day in self.dates_of(n)
        ]


class KeyedTable(VersionStore):
    """A merge-on-read table with one row per key, designed for frequent small upserts.

    Each version stores only the changed rows, and readers select the latest row per key. Every ``FAN_IN``-th version
    also compacts the versions since the previous compaction, and likewise at each higher power of ``FAN_IN``. This
    tiered compaction keeps write and read amplification logarithmic, and older rows are rewritten less and less often.
    """

    FAN_IN = 8

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType, keys: Sequence[str]
    ):
        super().__init__(spark, root)
        self.schema, self.keys = schema, list(keys)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self._history(self._live(self.count())))

    def upsert(self, df: DataFrame, label: str) -> None:
        """Insert or replace the rows of ``df``, whose keys must be unique. Null is treated as a regular key value."""
        version = self.count()
        if versions_to_compact := self._live(version) - self._live(version + 1):
            df = self._newest(
                df.withColumn("version", lit(version)).unionByName(
                    self._history(versions_to_compact)
                )
            )
        with self.adding(label) as staging_dir:
            df.write.mode("append").parquet(staging_dir)

    def superseded(self) -> list[str]:
        """List the data files made obsolete by compaction."""
        num_versions = self.count()
        stale_dirs = [
            self.path(version)
            for version in sorted(set(range(num_versions)) - self._live(num_versions))
        ]
        return [
            f"{path}/{name}"
            for path in stale_dirs
            for name in self._folders.names(path, "part-")
        ]

    def _live(self, num_versions: int) -> set[int]:
        """Return the versions needed to reconstruct the table after ``num_versions`` commits."""
        live_versions, span = set(), 1
        while num_versions:
            while num_versions % (span * self.FAN_IN) == 0:
                span *= self.FAN_IN
            live_versions.add(num_versions - 1)
            num_versions -= span
        return live_versions

    def _history(self, versions: Collection[int]) -> DataFrame:
        versioned_schema = schemas.schema(self.schema, version=schemas.LONG)
        return read_files(
            self.spark,
            self.root,
            PARQUET,
            versioned_schema,
            [format_version_dir(version) for version in versions],
        )

    def _newest(self, history_df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*self.schema.names), "version")
        return (
            history_df.groupBy(*self.keys).agg(latest_row.alias("row")).select("row.*")
        )


def format_version_dir(version: int) -> str:
    return f"{VERSION_DIR_PREFIX}{version:010d}"
