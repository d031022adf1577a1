"""Helpers for building small test inputs and comparing results."""

import json
import math
import os
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from webevents.schemas import EVENT_SCHEMA, MESSAGE_SCHEMA
from webevents.sources.tables import TABLE_SCHEMAS, table_path

BASE_TIME = datetime(2025, 3, 1, tzinfo=UTC)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``BASE_TIME``."""
    return BASE_TIME + timedelta(seconds=seconds)


def make_event(
    seconds: float, user_id: str | None = "a", event_type: str = "page_view", **fields
) -> dict:
    timestamp = at(seconds)
    return {
        "event_ts": timestamp,
        "kafka_timestamp": timestamp,
        "user_id": user_id,
        "event_type": event_type,
        **fields,
    }


def payload(seconds: float, user_id: str | None = "a", **fields) -> bytes:
    return json.dumps(
        {"event_time": at(seconds).isoformat(), "user_id": user_id, **fields}
    ).encode()


def make_message_rows(payloads: Iterable[bytes | None]) -> list[dict]:
    return [
        {
            "message_id": offset,
            "topic_partition": 0,
            "topic_offset": offset,
            "kafka_timestamp": BASE_TIME,
            "payload": body,
        }
        for offset, body in enumerate(payloads)
    ]


def create_df(
    spark: SparkSession, schema: StructType, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def events(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_df(spark, EVENT_SCHEMA, rows)


def messages(spark: SparkSession, payloads: Iterable[bytes | None]) -> DataFrame:
    return create_df(spark, MESSAGE_SCHEMA, make_message_rows(payloads))


def write_table(folder: Path | str, name: str, rows: Iterable[dict]) -> None:
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name])),
        table_path(str(folder), name),
    )


def collect_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps in UTC."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    values = [
        _cast_to_utc(table[name]).to_pylist() for name in columns or table.column_names
    ]
    return sort_rows(zip(*values))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first. Floats only break ties, because their rounding error depends on summation order."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (False, 0) if value is None or isinstance(value, float) else (True, value)
            for value in row
        ]
        float_key = [
            (i, value if value == value else math.inf)
            for i, value in enumerate(row)
            if isinstance(value, float)
        ]
        return exact_key, float_key, repr(row)

    return sorted(rows, key=sort_key)


def run_duckdb_query(folder: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``folder`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = table_path(folder, name)
            if os.path.exists(path):
                files = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(query).to_arrow_table()


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    for name in actual.column_names:
        assert _cast_to_utc(actual[name]).type == _cast_to_utc(expected[name]).type, (
            name,
            expected[name].type,
        )
    assert_same_rows(collect_sorted_tuples(actual), collect_sorted_tuples(expected))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, comparing floats with a small tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, wanted {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_close_estimates(
    actual: DataFrame, expected: pa.Table, key_cols: list[str], estimate_cols: list[str]
) -> None:
    """Assert that ``estimate_cols`` are within tolerance and all other columns match.

    Estimates must be zero wherever the exact value is zero, and within max(2, 20%) of it in at least 99% of rows.
    """
    actual = actual.toArrow()
    assert_same_table(
        actual.drop_columns(estimate_cols), expected.drop_columns(estimate_cols)
    )
    for name in estimate_cols:
        pairs = [
            (got[-1], exact[-1])
            for got, exact in zip(
                collect_sorted_tuples(actual, *key_cols, name),
                collect_sorted_tuples(expected, *key_cols, name),
            )
        ]
        assert all(got == 0 for got, exact in pairs if exact == 0)
        assert sum(
            abs(got - exact) <= max(2, 0.2 * exact) for got, exact in pairs
        ) >= 0.99 * len(pairs)


def read_table_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(table_path(folder, name)).to_pylist()


def get_data_file_mtimes(folder: Path | str) -> dict[Path, int]:
    """Return the modification time of each data file under ``folder``."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*")}


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _cast_to_utc(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return (
        column.cast(pa.timestamp("us", "UTC"))
        if pa.types.is_timestamp(column.type)
        else column
    )
