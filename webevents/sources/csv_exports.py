"""Import page metrics from CSV exports that may contain malformed lines.

Each line is parsed independently, so an unclosed quote affects only that line.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_csv, greatest, inline, isnull, when

from webevents.schemas import DOUBLE, LONG, PAGE_METRICS_SCHEMA, TEXT, TIME
from webevents.sinks.files import UNUSED_NULL_MARKER, write_with_quarantine

HEADER = ",".join(PAGE_METRICS_SCHEMA.names)

# Validation regex for each field type. Spark's CSV parser alone would repair stray quotes and accept empty numbers.
FIELD_PATTERNS = {
    TIME: r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?Z",
    LONG: r"[+-]?\d+",
    DOUBLE: r"(?:[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|Infinity)|NaN)",
}
TEXT_PATTERN = r'(?:"(?:[^"\\]++|\\.)*+"|(?!")[^,]*+)'


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files under ``path`` as raw lines, with the source file path as ``file_id``."""
    lines_df = spark.read.text(path, recursiveFileLookup=True)
    return lines_df.select(
        col("_metadata.file_path").alias("file_id"), col("value").alias("line_text")
    )


def parse_export_lines(lines_df: DataFrame) -> DataFrame:
    """Parse lines into typed columns, keeping malformed lines in ``bad_line``. Headers and empty lines are skipped."""
    patterns = [
        (
            TEXT_PATTERN
            if field.dataType == TEXT
            else '(?:{0}|"{0}")'.format(FIELD_PATTERNS[field.dataType])
        )
        for field in PAGE_METRICS_SCHEMA
    ]
    line = col("line_text")
    is_well_formed = line.rlike(rf"(?s)\A{','.join(patterns)}\z")
    record = when(
        is_well_formed,
        from_csv(line, PAGE_METRICS_SCHEMA.toDDL(), {"nullValue": UNUSED_NULL_MARKER}),
    )
    parsed_df = lines_df.filter(~line.isin("", HEADER)).select(
        "file_id", line, inline(array(record))
    )
    required_cols = [
        field.name for field in PAGE_METRICS_SCHEMA if field.dataType != TEXT
    ]
    is_malformed = greatest(*(isnull(name) for name in required_cols))
    return parsed_df.select(
        "file_id",
        *(
            when(~is_malformed, col(name)).alias(name)
            for name in PAGE_METRICS_SCHEMA.names
        ),
        when(is_malformed, line).alias("bad_line"),
    )


def import_exports(lines_df: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write valid lines as typed page metrics and quarantine malformed ones, keeping ``file_id`` in both.

    Returns the accepted and quarantined tables, stored under the new directory ``path``.
    """
    accepted_cols = ["file_id", *PAGE_METRICS_SCHEMA.names]
    quarantined_cols = ["file_id", "bad_line"]
    return write_with_quarantine(
        parse_export_lines(lines_df),
        path,
        isnull("bad_line"),
        accepted_cols,
        quarantined_cols,
    )
