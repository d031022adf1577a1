"""A streaming source for Parquet message files that limits the rows per micro-batch, regardless of file size.

Spark's built-in file source can only limit by files or bytes. This source reads files in path order. The files in one
directory form a segment, and a segment too large for one batch is split in offset order. Batches are planned from
Parquet footers and, within a split segment, from the offsets of the upcoming row groups. Only executors read
messages. As with a Kafka source, the only state is the read position, stored in the query's checkpoint.

Files are opened with Arrow, so the path must be one that Arrow supports: local, ``hdfs://``, ``s3://`` or ``gs://``.
"""

import posixpath
import sys
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader
from pyspark.sql.pandas.types import to_arrow_schema

from webevents.schemas import LONG, MESSAGE_SCHEMA, TEXT, schema

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOCATED_MESSAGE_SCHEMA = schema(MESSAGE_SCHEMA, file_name=TEXT, row_index=LONG)

# Messages are sorted by offset, then by row index within the segment. Null offsets sort first.
SortKey = tuple[int, int]
NO_OFFSET = -(1 << 63)
BEFORE_ALL = (NO_OFFSET, -1)
AFTER_ALL = ((1 << 63) - 1, (1 << 63) - 1)


class RowGroup(NamedTuple):
    file: str
    number: int
    rows: int
    file_row: int
    segment_row: int
    least_offset: int
    greatest_offset: int


def read_rate_limited_stream(
    spark: SparkSession, path: str, cap: int, num_partitions: int
) -> DataFrame:
    """Stream the messages under ``path`` with their ``file_name`` and ``row_index``, at most ``cap`` per micro-batch.

    The data source emits only the ranges to read; ``num_partitions`` tasks then fetch the messages.
    """
    spark.dataSource.register(MessageRangeDataSource)
    ranges_df = (
        spark.readStream.format(MessageRangeDataSource.name())
        .options(folder=path, cap=cap)
        .load()
    )
    arrow_schema = to_arrow_schema(LOCATED_MESSAGE_SCHEMA)

    def fetch_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key_range in batch.to_pylist():
                group = RowGroup(**key_range["group"])
                yield from _read_range(
                    path, group, key_range["after"], key_range["up_to"], arrow_schema
                )

    return ranges_df.repartition(num_partitions).mapInArrow(
        fetch_messages, LOCATED_MESSAGE_SCHEMA
    )


class MessageRangeDataSource(DataSource):
    def schema(self) -> str:
        numeric_fields = ", ".join(f"{name}: long" for name in RowGroup._fields[1:])
        return f"group struct<file: string, {numeric_fields}>, after array<long>, up_to array<long>"

    def simpleStreamReader(self, schema) -> SimpleDataSourceStreamReader:
        return MessageRangeReader(self.options["folder"], int(self.options["cap"]))


class MessageRangeReader(SimpleDataSourceStreamReader):
    """Stream reader that plans the message ranges for each micro-batch.

    A stream offset holds the last fully read file (``done``), the last file of the partially read segment (``open``)
    and the last sort key read from that segment (``key``).
    """

    def __init__(self, path: str, cap: int):
        self.path, self.cap = path, cap

    def initialOffset(self) -> dict:
        return {"done": "", "files_done": 0, "open": "", "key": list(BEFORE_ALL)}

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        files = _list_files(self.path)
        pending_files = [file for file in files if file > start["done"]]
        if len(files) - len(pending_files) > start["files_done"]:
            raise ValueError(
                f"a new file sorts before {start['done']}, so a capped stream would never read it"
            )
        end, capacity = dict(start), self.cap
        for segment in _iter_segments(pending_files, start["open"]):
            num_rows, end_key = _plan_batch(
                self.path,
                _list_row_groups(self.path, segment),
                tuple(end["key"]),
                capacity,
            )
            if end_key == AFTER_ALL:
                end.update(
                    done=segment[-1],
                    files_done=files.index(segment[-1]) + 1,
                    open="",
                    key=list(BEFORE_ALL),
                )
            else:
                end.update(open=segment[-1], key=list(end_key))
            if not (capacity := capacity - num_rows):
                break
        return self._ranges(files, start, end), end

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        return self._ranges(_list_files(self.path), start, end)

    def _ranges(self, files: list[str], start: dict, end: dict) -> Iterator[tuple]:
        ranges, start_key = [], tuple(start["key"])
        batch_files = [
            file
            for file in files
            if start["done"] < file <= (end["open"] or end["done"])
        ]
        for segment in _iter_segments(batch_files, start["open"]):
            end_key = tuple(end["key"]) if segment[-1] == end["open"] else AFTER_ALL
            for group in _list_row_groups(self.path, segment):
                if (
                    group.greatest_offset >= start_key[0]
                    and group.least_offset <= end_key[0]
                ):
                    ranges.append((tuple(group), list(start_key), list(end_key)))
            start_key = BEFORE_ALL
        return iter(ranges)


def _iter_segments(files: list[str], open_segment_end: str) -> Iterator[list[str]]:
    """Group consecutive files by directory. New files do not extend a partially read segment."""
    return (
        list(segment)
        for _, segment in groupby(
            files, lambda file: (posixpath.dirname(file), file <= open_segment_end)
        )
    )


def _plan_batch(
    path: str, groups: list[RowGroup], start_key: SortKey, limit: int
) -> tuple[int, SortKey]:
    """Plan a read of at most ``limit`` messages after ``start_key`` in one segment.

    Returns the message count and the last message's key, or ``AFTER_ALL`` as the key if the segment is exhausted.
    """
    if (
        start_key == BEFORE_ALL
        and (total_rows := sum(group.rows for group in groups)) <= limit
    ):
        return total_rows, AFTER_ALL
    min_keys = np.empty((0, 2), np.int64)
    for group in sorted(groups, key=lambda group: group.least_offset):
        if len(min_keys) > limit and (group.least_offset, group.segment_row) > tuple(
            min_keys[-1]
        ):
            break
        if (group.greatest_offset, group.segment_row + group.rows - 1) > start_key:
            keys = _build_sort_keys(
                _read_row_group(path, group, ["topic_offset"]), group
            )
            min_keys = np.concatenate([min_keys, keys[_is_after_key(keys, start_key)]])
            min_keys = min_keys[np.lexsort(min_keys.T[::-1])[: limit + 1]]
    return (
        (limit, tuple(min_keys[limit - 1].tolist()))
        if len(min_keys) > limit
        else (len(min_keys), AFTER_ALL)
    )


def _read_range(
    path: str,
    group: RowGroup,
    start_key: SortKey,
    end_key: SortKey,
    arrow_schema: pa.Schema,
) -> list[pa.RecordBatch]:
    table = _read_row_group(path, group, arrow_schema.names)
    keys = _build_sort_keys(table, group)
    indices = np.flatnonzero(
        _is_after_key(keys, start_key) & ~_is_after_key(keys, end_key)
    )
    columns = dict(zip(table.column_names, table.take(indices).columns))
    columns |= {
        "file_name": pa.repeat(posixpath.basename(group.file), len(indices)),
        "row_index": group.file_row + indices,
    }
    return (
        pa.table(
            {
                name: columns.get(name, pa.nulls(len(indices)))
                for name in arrow_schema.names
            }
        )
        .cast(arrow_schema)
        .to_batches()
    )


def _build_sort_keys(table: pa.Table, group: RowGroup) -> np.ndarray:
    offsets = (
        table["topic_offset"]
        if "topic_offset" in table.column_names
        else pa.nulls(group.rows, pa.int64())
    )
    return np.column_stack(
        [offsets.fill_null(NO_OFFSET), group.segment_row + np.arange(group.rows)]
    )


def _is_after_key(keys: np.ndarray, key: SortKey) -> np.ndarray:
    return (keys[:, 0] > key[0]) | ((keys[:, 0] == key[0]) & (keys[:, 1] > key[1]))


def _list_files(path: str) -> list[str]:
    """Recursively list the data files at or under ``path``, skipping those that Spark treats as hidden."""
    filesystem, root = _resolve_filesystem(path)
    files = []
    stack = [filesystem.get_file_info(root)]
    while stack:
        entry = stack.pop()
        if entry.is_file:
            files.append(entry.path)
        else:
            children = filesystem.get_file_info(fs.FileSelector(entry.path))
            stack += [child for child in children if child.base_name[0] not in "_."]
    return sorted(files)


def _list_row_groups(path: str, segment: list[str]) -> list[RowGroup]:
    groups, segment_row = [], 0
    for file in segment:
        footer = pq.read_metadata(file, filesystem=_resolve_filesystem(path)[0])
        file_row = 0
        for group_index in range(footer.num_row_groups):
            group_metadata = footer.row_group(group_index)
            bounds = (NO_OFFSET, NO_OFFSET)
            if "topic_offset" in footer.schema.names:
                stats = group_metadata.column(
                    footer.schema.names.index("topic_offset")
                ).statistics
                has_exact_bounds = stats and stats.has_min_max and not stats.null_count
                bounds = (
                    (stats.min, stats.max)
                    if has_exact_bounds
                    else (NO_OFFSET, AFTER_ALL[0])
                )
            groups.append(
                RowGroup(
                    file,
                    group_index,
                    group_metadata.num_rows,
                    file_row,
                    segment_row,
                    *bounds,
                )
            )
            file_row = file_row + group_metadata.num_rows
            segment_row = segment_row + group_metadata.num_rows
    return groups


def _read_row_group(path: str, group: RowGroup, columns: list[str]) -> pa.Table:
    with pq.ParquetFile(
        group.file,
        filesystem=_resolve_filesystem(path)[0],
        coerce_int96_timestamp_unit="us",
    ) as file:
        return file.read_row_group(
            group.number, [name for name in columns if name in file.schema_arrow.names]
        )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return (
        fs.FileSystem.from_uri(path.replace("s3a://", "s3://"))
        if ":/" in path
        else (fs.LocalFileSystem(), path)
    )
