"""Helpers for vectorised processing of Arrow batches within a task."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.types import DataType

# Text processing uses tens of bytes of memory per input byte, so batches are split into chunks of about this size.
TARGET_CHUNK_BYTES = 2 << 20


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
    text: Column | str,
) -> Column:
    """Apply ``func`` to size-bounded chunks of whole texts in an Arrow UDF, treating nulls as empty strings."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_text_chunks(texts)])

    return arrow_udf(process_batch, return_type)(coalesce(text, lit("")))


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive chunks of ``texts`` that exceed ``TARGET_CHUNK_BYTES`` by at most one text."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    split_indices = np.flatnonzero(np.diff(starts // TARGET_CHUNK_BYTES)) + 1
    for start, stop in pairwise([0, *split_indices, len(texts)]):
        yield texts[start:stop]


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert ``lengths`` to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value, given the row ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets, the inverse of ``to_list_array``. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def expand_distinct(
    items: pa.ListArray, expand: Callable[[pa.Array], pa.ListArray]
) -> tuple[np.ndarray, np.ndarray]:
    """Flat-map ``expand`` over ``items``, using dictionary encoding to expand each distinct item only once.

    Returns the flattened values and the offsets that delimit each row of ``items``.
    """
    dict_encoded = items.flatten().dictionary_encode()
    values, item_offsets = flatten_list_array(
        expand(dict_encoded.dictionary).take(dict_encoded.indices)
    )
    return values, item_offsets[lengths_to_offsets(items.value_lengths().to_numpy())]
