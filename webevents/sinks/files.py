"""Readers and writers for lossless Parquet and CSV round trips."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from webevents.folders import generate_unique_name
from webevents.session import configured

PARQUET, CSV = FORMATS = ("parquet", "csv")

# RFC 4180 quoting. With its default options, Spark would rewrite line breaks and drop NUL characters inside values.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
CSV_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Spark always reads an unquoted empty field as null. A null marker found in no file preserves quoted empty strings.
UNUSED_NULL_MARKER = generate_unique_name()


@dataclass(frozen=True)
class FileLayout:
    """Output format, file size and compression settings. ``writers`` caps concurrent write tasks; None is unlimited."""

    formats: tuple[str, ...] = FORMATS
    max_rows_per_file: int = 50_000
    writers: int | None = None
    parquet_compression: str = "snappy"
    csv_compression: str = "none"

    def __post_init__(self) -> None:
        if not self.formats or not set(self.formats) <= set(FORMATS):
            raise ValueError(f"formats must be taken from {FORMATS}")
        if self.max_rows_per_file < 1 or (
            self.writers is not None and self.writers < 1
        ):
            raise ValueError("max_rows_per_file and writers must be at least 1")


DEFAULT_LAYOUT = FileLayout()
PARQUET_ONLY = FileLayout(formats=(PARQUET,))


def write_files(
    df: DataFrame,
    path: str,
    file_format: str,
    layout: FileLayout = DEFAULT_LAYOUT,
    partition_cols: Sequence[str] = (),
) -> None:
    """Append ``df`` to ``path``, partitioned by ``partition_cols``."""
    if layout.writers:
        df = df.coalesce(layout.writers)
    if file_format == CSV:
        options = {
            **CSV_OPTIONS,
            "timestampFormat": CSV_TIME_FORMAT,
            "compression": layout.csv_compression,
        }
    else:
        options = {"compression": layout.parquet_compression}
    writer = df.write.mode("append").format(file_format).partitionBy(*partition_cols)
    writer.save(path, maxRecordsPerFile=layout.max_rows_per_file, **options)


def read_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType,
    subdirs: Sequence[str] | None = None,
) -> DataFrame:
    """Read the files under ``path``, restricted to ``subdirs`` if given."""
    if subdirs is not None and not subdirs:
        return create_empty_df(spark, schema)
    reader = spark.read.format(file_format).schema(schema).option("basePath", path)
    if file_format == CSV:
        reader = reader.options(
            **CSV_OPTIONS, multiLine=True, nullValue=UNUSED_NULL_MARKER
        )
    return reader.load(
        path if subdirs is None else [f"{path}/{name}" for name in subdirs]
    ).select(*schema.names)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back. Raises if ``path`` already exists."""
    df.write.parquet(path)
    return read_files(df.sparkSession, path, PARQUET, df.schema)


def write_with_quarantine(
    df: DataFrame,
    path: str,
    is_valid: Column,
    accepted_cols: Sequence[str],
    quarantined_cols: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into new accepted and quarantined Parquet tables in one pass, and return both.

    Rows matching ``is_valid`` go to ``<path>/table=accepted`` with ``accepted_cols``, and all others to
    ``<path>/table=quarantined`` with ``quarantined_cols``. Columns used only by the other table are stored as nulls.
    """
    table_cols = {"accepted": accepted_cols, "quarantined": quarantined_cols}
    target = when(is_valid, "accepted").otherwise("quarantined")
    projection = [
        when(
            target.isin([name for name in table_cols if column in table_cols[name]]),
            col(column),
        ).alias(column)
        for column in dict.fromkeys([*accepted_cols, *quarantined_cols])
    ]
    # Concurrent output writers let each task skip sorting its rows by the partition column.
    with configured(
        df.sparkSession,
        {"spark.sql.maxConcurrentOutputFileWriters": len(table_cols) + 1},
    ):
        routed_df = df.select(*projection, target.alias("table"))
        routed_df.write.partitionBy("table").parquet(path)
    stored_df = read_files(df.sparkSession, path, PARQUET, routed_df.schema)
    accepted_df, quarantined_df = (
        stored_df.filter(col("table") == name).select(*cols)
        for name, cols in table_cols.items()
    )
    return accepted_df, quarantined_df


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .limit(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
    )


def with_file_metadata(df: DataFrame) -> DataFrame:
    """Add ``file`` and ``written_at`` columns. ``df`` must come directly from ``read_files``."""
    if not df.inputFiles():
        return df.withColumns(
            {
                "file": lit(None).cast("string"),
                "written_at": lit(None).cast("timestamp"),
            }
        )
    metadata = df.metadataColumn("_metadata")
    return df.withColumns(
        {
            "file": metadata["file_path"],
            "written_at": metadata["file_modification_time"],
        }
    )
