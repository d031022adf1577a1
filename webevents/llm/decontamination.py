"""Detect benchmark contamination in training documents using spaced-seed hashing (Ma, Tromp and Li, 2002).

A seed is the hash of the words that a fixed mask selects from a short window. Skipped words may differ, so a seed
tolerates substitutions that would break every long n-gram. The masks are chosen so that any overlap within the
tolerance contains at least one intact seed. Document seeds are joined with benchmark seeds, and each hit is verified by
comparing the surrounding words.

A fixed-size Bloom filter prefilters documents so that each task emits only the excerpts around candidate hits. It can
produce false positives but no false negatives, so results are correct for a benchmark of any size.
"""

import operator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_remove,
    col,
    expr,
    greatest,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zip_with,
)

from webevents.llm.batches import (
    to_list_array,
    map_texts,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from webevents.llm.steps import (
    ROW_KEY,
    join_results,
    checkpoint_table,
    row_key,
    scratch_tables,
)
from webevents.llm.words import HASH_MULTIPLIER, hash_normalized_tokens, hash_sequences

Mask = tuple[int, ...]

# Each 32-bit half of a seed sets one Bloom filter bit. These left shifts move each half into the high bits.
HASH_HALF_SHIFTS = (0, 32)

EXCERPTS_SCHEMA = "array<struct<start: long, words: array<long>, seeds: array<struct<seed: long, place: long>>>>"


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap criteria: ``words`` consecutive words must align with at most ``substitutions`` mismatches.

    Case, punctuation and whitespace are ignored. A benchmark item shorter than ``words`` must match exactly and in
    full. An item shorter than ``seed_words`` (the number of words a mask selects) never matches, since it could occur
    by chance. The Bloom filter has 2 ** ``filter_bits`` bits; about 100 bits per benchmark word keep the false positive
    rate low.
    """

    words: int = 13
    substitutions: int = 3
    seed_words: int = 6
    filter_bits: int = 26

    def __post_init__(self):
        if not (
            1 <= self.seed_words <= self.words - self.substitutions <= self.words
            and 6 <= self.filter_bits <= 32
        ):
            raise ValueError(
                "a seed must fit into the words that match, and the filter takes 6 to 32 bits"
            )

    def masks(self) -> list[Mask]:
        """Return the contiguous mask plus spaced masks, chosen greedily to cover every substitution pattern."""
        candidates = [
            (0, *rest)
            for rest in combinations(range(1, self.words), self.seed_words - 1)
        ]
        mismatches = np.array(
            [
                _to_bitmask(indices)
                for indices in combinations(range(self.words), self.substitutions)
            ]
        )
        placements = (
            _to_bitmask(mask) << np.arange(self.words - mask[-1]) for mask in candidates
        )
        coverage = np.array(
            [(mismatches & shifted[:, None] == 0).any(axis=0) for shifted in placements]
        )
        selected, uncovered = [0], ~coverage[0]
        while uncovered.any():
            selected.append(coverage[:, uncovered].sum(axis=1).argmax())
            uncovered &= ~coverage[selected[-1]]
        return [candidates[i] for i in selected]


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Return one row per alignment between a document and a ``benchmark`` item.

    Each row has the document's id and ``row_key``, the ``item_id``, the document span from ``first_word`` (inclusive)
    to ``end_word`` (exclusive), and the number of ``matched_words`` in that span. Null and empty texts never match, and
    duplicate rows on either side are reported once. Texts are searched in full, without truncation.
    """
    with scratch_tables(docs.sparkSession) as store:
        items = store(
            _extract_excerpts(
                benchmark.select(
                    col(item_id_column).alias("item_id"), item_text_column
                ),
                config,
            )
        )
        bloom = _build_bloom_filter(items, config.filter_bits)
        excerpts = store(
            _extract_excerpts(
                docs.select(row_key(id_column, text_column), text_column), config, bloom
            )
        )
        passages, item_passages = (
            store(_deduplicate_passages(df)) for df in (excerpts, items)
        )

        item_seeds = item_passages.select("passage", inline("seeds")).toDF(
            "item_passage", "seed", "item_place"
        )
        hits = passages.select("passage", inline("seeds")).join(item_seeds, "seed")
        hits = hits.select(
            "passage", "item_passage", expr("int(place - item_place) AS shift")
        ).distinct()
        alignments = hits.join(passages.drop("seeds"), "passage").join(
            item_passages.drop("seeds").toDF("item_passage", "item_words"),
            "item_passage",
        )
        verified = store(_verify_alignments(alignments, config)).filter(
            isnotnull("first_word")
        )

        overlaps = excerpts.select(ROW_KEY, "start", "passage").join(
            verified, "passage"
        )
        overlaps = overlaps.join(
            items.select("item_id", col("passage").alias("item_passage")).distinct(),
            "item_passage",
        )
        span = [
            (col("start") + col(bound)).alias(bound)
            for bound in ("first_word", "end_word")
        ]
        overlaps = overlaps.select(
            col(ROW_KEY)["id"].alias(id_column),
            ROW_KEY,
            "item_id",
            *span,
            "matched_words",
        )
        return checkpoint_table(overlaps.distinct())


def flag_contaminated(
    docs: DataFrame,
    overlaps: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add a ``contaminated`` flag to each row of ``docs``, along with the details of its longest overlap, if any.

    Ties are broken by earliest position, then by smallest item id.
    """
    detail_columns = ["first_word", "item_id", "end_word", "matched_words"]
    longest = F.min(struct(-col("matched_words"), *detail_columns)).alias("longest")
    longest = (
        overlaps.groupBy(ROW_KEY)
        .agg(longest)
        .select(ROW_KEY, *(f"longest.{name}" for name in detail_columns))
    )
    joined, result_column = join_results(docs, row_key(id_column, text_column), longest)
    columns = {
        name: col(result_column)[name]
        for name in ("item_id", "first_word", "end_word", "matched_words")
    }
    return joined.withColumns(
        {"contaminated": isnotnull(result_column), **columns}
    ).drop(result_column)


def drop_contaminated(
    docs: DataFrame,
    overlaps: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` that have no match in ``overlaps``."""
    joined, result_column = join_results(
        docs, row_key(id_column, text_column), overlaps.groupBy(ROW_KEY).count()
    )
    return joined.filter(isnull(result_column)).drop(result_column)


def _extract_excerpts(
    df: DataFrame, config: OverlapConfig, bloom: np.ndarray | None = None
) -> DataFrame:
    """Extract the words within one window of each seed that passes the Bloom filter, from (key, text) rows.

    All seeds are used if no filter is given. ``passage`` is a hash of the words, so duplicate excerpts are joined and
    compared only once.
    """
    key = df.columns[0]
    masks = config.masks()
    margin = config.words

    def extract_batch(texts: pa.Array) -> pa.ListArray:
        return _extract_batch_excerpts(texts, masks, bloom, margin)

    excerpts = df.toDF(key, "text").select(
        key, inline_outer(map_texts(extract_batch, EXCERPTS_SCHEMA, "text"))
    )
    return excerpts.filter(isnotnull("start")).withColumn("passage", xxhash64("words"))


def _extract_batch_excerpts(
    texts: pa.Array, masks: list[Mask], bloom: np.ndarray | None, margin: int
) -> pa.ListArray:
    words, offsets = hash_normalized_tokens(texts)
    row_indices = offsets_to_row_indices(offsets)
    remaining_words = offsets[1:][row_indices] - np.arange(len(words))
    seeds, positions = [], []
    for mask_index, mask in enumerate(masks):
        hashes = (hash_sequences(words, mask) + np.uint64(mask_index)) * HASH_MULTIPLIER
        candidate_positions = np.flatnonzero(remaining_words > mask[-1])
        for shift in HASH_HALF_SHIFTS if bloom is not None else ():
            candidate_positions = candidate_positions[
                _bloom_might_contain(
                    bloom, hashes[candidate_positions] << np.uint64(shift)
                )
            ]
        seeds.append(hashes[candidate_positions].view(np.int64))
        positions.append(candidate_positions)
    order = np.argsort(np.concatenate(positions), kind="stable")
    seeds = np.concatenate(seeds)[order]
    positions = np.concatenate(positions)[order]

    window_starts = np.maximum(positions - margin, offsets[row_indices[positions]])
    window_ends = positions + np.minimum(margin + 1, remaining_words[positions])
    seed_offsets = np.flatnonzero(
        np.append(window_starts, len(words)) >= np.append(0, window_ends)
    )
    starts = window_starts[seed_offsets[:-1]]
    ends = window_ends[seed_offsets[1:] - 1]
    word_offsets = lengths_to_offsets(ends - starts)
    word_indices = (
        np.arange(word_offsets[-1])
        + (starts - word_offsets[:-1])[offsets_to_row_indices(word_offsets)]
    )
    seeds = pa.StructArray.from_arrays(
        [seeds, positions - starts[offsets_to_row_indices(seed_offsets)]],
        ["seed", "place"],
    )
    list_arrays = to_list_array(
        words[word_indices].view(np.int64), word_offsets
    ), to_list_array(seeds, seed_offsets)
    excerpts = pa.StructArray.from_arrays(
        [starts - offsets[row_indices[starts]], *list_arrays],
        ["start", "words", "seeds"],
    )
    return to_list_array(
        excerpts,
        lengths_to_offsets(np.bincount(row_indices[starts], minlength=len(texts))),
    )


def _deduplicate_passages(excerpts: DataFrame) -> DataFrame:
    return excerpts.select("passage", "words", "seeds").dropDuplicates(["passage"])


def _build_bloom_filter(items: DataFrame, index_bits: int) -> np.ndarray:
    """Build a Bloom filter over all seeds in ``items``, packed into an int64 array."""
    bit_exprs = [
        f"shiftrightunsigned(seed << {shift}, {64 - index_bits})"
        for shift in HASH_HALF_SHIFTS
    ]
    bit_indices = items.select(inline("seeds")).selectExpr(
        f"explode(array({', '.join(bit_exprs)})) AS bit"
    )
    packed = (
        bit_indices.groupBy(expr("bit >> 6 AS word"))
        .agg(expr("bit_or(1L << int(bit & 63)) AS bits"))
        .toArrow()
    )
    bloom = np.zeros(1 << (index_bits - 6), np.int64)
    bloom[packed["word"].to_numpy()] = packed["bits"].to_numpy()
    return bloom


def _bloom_might_contain(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Check whether the Bloom filter bit indexed by the high bits of each hash is set."""
    index_bits = (64 * len(bloom)).bit_length() - 1
    bit_indices = (hashes >> np.uint64(64 - index_bits)).view(np.int64)
    return bloom[bit_indices >> 6] >> (bit_indices & 63) & 1 == 1


def _verify_alignments(alignments: DataFrame, config: OverlapConfig) -> DataFrame:
    """Compare ``item_words`` with ``words`` at offset ``shift`` and return the span covered by matching windows."""
    item_start = greatest(-col("shift"), lit(0))
    start = greatest("shift", lit(0))
    length = least(size("words") - start, size("item_words") - item_start)
    is_equal = zip_with(
        F.slice("words", start + 1, length),
        F.slice("item_words", item_start + 1, length),
        operator.eq,
    )
    window_size = least(lit(config.words), size("item_words"))
    min_matches = when(
        window_size == config.words, config.words - config.substitutions
    ).otherwise(window_size)
    df = alignments.withColumns(
        {"start": start, "same": is_equal, "window": window_size, "needed": min_matches}
    )

    def count_matches(offset: Column, n_words: Column) -> Column:
        return size(array_remove(F.slice("same", offset + 1, n_words), False))

    def is_matching_window(offset: Column) -> Column:
        return (offset + col("window") <= size("same")) & (
            count_matches(offset, col("window")) >= col("needed")
        )

    df = df.withColumn(
        "windows", F.filter(sequence(lit(0), size("same")), is_matching_window)
    )
    first = array_min("windows")
    end = array_max("windows") + col("window")
    span = (col("start") + first).alias("first_word"), (col("start") + end).alias(
        "end_word"
    )
    return df.select(
        "passage",
        "item_passage",
        *span,
        count_matches(first, end - first).alias("matched_words"),
    )


def _to_bitmask(positions: Mask) -> int:
    return sum(1 << position for position in positions)
