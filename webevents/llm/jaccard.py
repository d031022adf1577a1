"""Exact Jaccard self-join on word shingles, using adaptive prefix filtering (Wang, Li and Feng, 2012).

With each document's shingles sorted by ascending document frequency, two documents that share ``overlap`` shingles must
share ``k`` of their first ``size - overlap + k``. ``k`` is chosen per document to minimise the estimated cost: a longer
prefix joins with more documents, but fewer of them have enough matches to require verification.

Frequencies are exact and corpus-wide. Documents are hash-partitioned into blocks of bounded size. Shingle counts are
pre-aggregated per block, shuffled by hash range and summed; each block then receives the totals for its shingles that
occur more than once. A shingle present in every document therefore costs only one count per block, and documents with
too few shared shingles to reach the threshold are pruned. Shingles are compared by their 64-bit hashes.

Each prefix shingle defines a bucket (see ``components``). Its documents are compared with the bucket leader first, and
then only with documents that are still in a different connected component.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    count,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from webevents.llm.batches import (
    to_list_array,
    flatten_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from webevents.llm.components import (
    find_roots,
    symmetric_difference_lower_bound,
    ordered_pair,
    find_cross_component_pairs,
    union_find,
    filter_unresolved_buckets,
)
from webevents.llm.steps import (
    ROW_KEY,
    Store,
    join_results,
    checkpoint_table,
    row_key,
    scratch_tables,
    text_or_empty,
    with_group_totals,
)
from webevents.llm.words import hash_shingles, hash_whitespace_tokens

# Verifying this many shingles costs about as much as one match between two prefixes.
SHINGLES_PER_MATCH = 8

BITMAP_WORDS = 16

# Per-row overhead added to the text size when sizing blocks.
ROW_BYTES = 32

COUNTS_SCHEMA = "block long, range long, codes array<int>, counts array<int>"
PROFILE_SCHEMA = "size long, matches int, prefix_length int, shared array<long>, bitmap array<long>, support long"


@dataclass(frozen=True)
class DocumentSimilarity:
    """Similarity criteria: the sets of ``shingle_words``-word shingles must reach the Jaccard ``threshold``.

    The other two settings affect performance only: ``most_matches`` is the maximum ``k`` for any document, and
    ``block_bytes`` is the amount of text that a task holds in memory at a time.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    most_matches: int = 8
    block_bytes: int = 4 << 20

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.most_matches, self.block_bytes) < 1
        ):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and all sizes positive"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    def enough(self, overlap: Column, size_sum: Column) -> Column:
        numerator, denominator = self.ratio
        return overlap.cast("long") * (numerator + denominator) >= size_sum * numerator


def cluster_similar_documents(
    docs: DataFrame,
    similarity: DocumentSimilarity = DocumentSimilarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster documents into the connected components of their similarity graph.

    Returns one row per input row with its id, ``n_shingles``, ``component_id``, ``component_size``, ``is_first`` and
    the ``row_key`` for joining back to the input. ``component_id`` is the smallest id in the component, and is null
    only if all its ids are null. ``is_first`` marks one row per component. Duplicate rows are clustered like any other
    identical texts.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than one shingle produces a
    single shingle; a null text or one without words produces none and never matches.
    """
    with scratch_tables(docs.sparkSession) as store:
        profiles = _build_profiles(
            docs.select(
                row_key(id_column, text_column), col(text_column).alias("text")
            ),
            similarity,
            store,
        )
        members = store(
            find_roots(
                profiles.select("node", ROW_KEY, "size"),
                _link(profiles, similarity, store),
            )
        )
        aggregations = {
            "first": (F.min, struct(ROW_KEY, "node")),
            "component_size": (F.sum, lit(1)),
        }
        result = with_group_totals(members, ["root"], "node", **aggregations).select(
            col(ROW_KEY)["id"].alias(id_column),
            col("size").alias("n_shingles"),
            col("first")[ROW_KEY]["id"].alias("component_id"),
            "component_size",
            (col("first.node") == col("node")).alias("is_first"),
            ROW_KEY,
        )
        return checkpoint_table(result)


def drop_similar_documents(
    docs: DataFrame,
    similarity: DocumentSimilarity = DocumentSimilarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each ``cluster_similar_documents`` component.

    Only one copy of a duplicate row is kept.
    """
    representatives = (
        cluster_similar_documents(docs, similarity, id_column, text_column)
        .where("is_first")
        .select(ROW_KEY, "is_first")
    )
    joined, result_column = join_results(
        docs, row_key(id_column, text_column), representatives.distinct(), once=True
    )
    return joined.where(isnotnull(result_column)).drop(result_column)


def choose_prefix_match_counts(
    posting_counts: np.ndarray, sizes: np.ndarray, min_overlaps: np.ndarray
) -> np.ndarray:
    """Choose the number of required prefix matches that minimises each document's estimated cost.

    ``posting_counts[d, k - 1]`` is how often the shingles in document d's prefix for k matches occur in other
    documents, which is the cost of candidate generation. At most 1/k as many documents can match k times, and each of
    those candidates must be verified.
    """
    match_counts = np.arange(1, posting_counts.shape[1] + 1)
    max_candidates = np.minimum.accumulate(posting_counts // match_counts, axis=1)
    costs = posting_counts + max_candidates * (1 + sizes[:, None] / SHINGLES_PER_MATCH)
    return (
        np.where(match_counts <= min_overlaps[:, None], costs, np.inf).argmin(axis=1)
        + 1
    )


def _build_profiles(
    texts: DataFrame, similarity: DocumentSimilarity, store: Store
) -> DataFrame:
    """Compute the ``PROFILE_SCHEMA`` columns for each row and assign it a unique ``node`` id."""
    row_bytes = octet_length(text_or_empty("text")) + ROW_BYTES
    key_stats = texts.groupBy(ROW_KEY).agg(
        F.sum(row_bytes).alias("bytes"), count("*").alias("rows")
    )
    total_bytes, max_rows_per_key = (
        key_stats.agg(F.sum("bytes"), F.max("rows")).fillna(0).first()
    )
    n_blocks = total_bytes // similarity.block_bytes + 1
    if max_rows_per_key > 1:
        # Salt the rows so duplicates don't all hash to one block. Materialise the salt so that both passes agree.
        texts = store(texts.withColumn("serial", monotonically_increasing_id()))

    def count_shingles(block: pa.Table) -> pa.Table:
        return _count_block_shingles(block, similarity, n_blocks)

    def build_block_profiles(block: pa.Table, totals: pa.Table) -> pa.Table:
        return _profile_block(block, totals, similarity, n_blocks)

    row_hash = xxhash64(*texts.drop("text").columns)
    blocks = texts.withColumn("block", pmod(row_hash, lit(n_blocks))).groupBy("block")
    totals = store(
        blocks.applyInArrow(count_shingles, COUNTS_SCHEMA)
        .groupBy("range")
        .applyInArrow(_aggregate_range_counts, COUNTS_SCHEMA)
    )
    schema = StructType([texts.schema[ROW_KEY], *StructType.fromDDL(PROFILE_SCHEMA)])
    profiles = blocks.cogroup(totals.groupBy("block")).applyInArrow(
        build_block_profiles, schema
    )
    return store(profiles.withColumn("node", monotonically_increasing_id()))


def _get_block_shingles(
    block: pa.Table, similarity: DocumentSimilarity
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle hash, row index) pairs in a block, sorted by hash and then by row."""
    words = hash_whitespace_tokens(block["text"].combine_chunks().fill_null(""))
    hashes, offsets = hash_shingles(*words, similarity.shingle_words)
    unique_hashes, hash_indices = np.unique(hashes, return_inverse=True)
    pairs = np.sort(hash_indices << 32 | offsets_to_row_indices(offsets))
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return unique_hashes[pairs >> 32], pairs & 0xFFFFFFFF


def _compute_counter_keys(hashes: np.ndarray, n_ranges: int) -> np.ndarray:
    """Compute each shingle's counter key: the hash range in the high 32 bits and a code within it in the low 32.

    Occasional key collisions only overestimate a shingle's frequency, so no similar pairs are missed.
    """
    return (hashes // np.uint64(-(-(1 << 32) // n_ranges))).view(np.int64)


def _count_block_shingles(
    block: pa.Table, similarity: DocumentSimilarity, n_ranges: int
) -> pa.Table:
    counter_keys, counts = np.unique(
        _compute_counter_keys(_get_block_shingles(block, similarity)[0], n_ranges),
        return_counts=True,
    )
    ranges, lengths = np.unique(counter_keys >> 32, return_counts=True)
    list_arrays = [
        to_list_array(values.astype(np.int32), lengths_to_offsets(lengths))
        for values in (counter_keys, counts)
    ]
    block_ids = np.full(len(ranges), block["block"][0].as_py())
    return pa.table(
        [block_ids, ranges, *list_arrays], ["block", "range", "codes", "counts"]
    )


def _aggregate_range_counts(sent: pa.Table) -> pa.Table:
    """Sum a hash range's partial counts and return, per block, the totals for its codes that occur more than once."""
    codes, offsets = flatten_list_array(sent["codes"])
    code_indices, _ = pd.factorize(codes)
    totals = np.bincount(code_indices, flatten_list_array(sent["counts"])[0]).clip(
        max=np.iinfo(np.int32).max
    )[code_indices]
    is_shared = totals > 1
    list_arrays = [
        to_list_array(
            values[is_shared].astype(np.int32), lengths_to_offsets(is_shared)[offsets]
        )
        for values in (codes, totals)
    ]
    result = pa.table([sent["block"], sent["range"], *list_arrays], sent.column_names)
    return result.filter(list_arrays[0].value_lengths().to_numpy() > 0)


def _profile_block(
    block: pa.Table, totals: pa.Table, similarity: DocumentSimilarity, n_ranges: int
) -> pa.Table:
    """Compute each document's ``size`` and, if it can reach the threshold, its ``shared`` shingles, rarest first.

    The prefix for ``matches`` required matches consists of the unshared shingles and the first ``prefix_length`` shared
    ones. ``bitmap`` covers all shared shingles. ``support`` is the number of other documents that contain the
    document's rarest shingle.
    """
    hashes, row_indices = _get_block_shingles(block, similarity)
    codes, offsets = flatten_list_array(totals["codes"])
    counter_keys = totals["range"].to_numpy()[
        offsets_to_row_indices(offsets)
    ] << 32 | codes.view(np.uint32)
    key_indices = pd.Index(counter_keys).get_indexer(
        _compute_counter_keys(hashes, n_ranges)
    )

    numerator, denominator = similarity.ratio
    sizes = np.bincount(row_indices, minlength=len(block))
    min_overlaps = -(-sizes * numerator // denominator)
    n_shared = np.bincount(row_indices[key_indices >= 0], minlength=len(block))
    n_shared[n_shared < min_overlaps] = 0
    is_eligible = (key_indices >= 0) & (n_shared > 0)[row_indices]
    other_doc_counts = (
        flatten_list_array(totals["counts"])[0][key_indices[is_eligible]] - 1
    )
    order = np.lexsort((other_doc_counts, row_indices[is_eligible]))

    offsets = lengths_to_offsets(n_shared)
    cumulative_counts = lengths_to_offsets(other_doc_counts[order])
    prefix_lengths = (n_shared - min_overlaps)[:, None] + np.arange(
        1, similarity.most_matches + 1
    )
    prefix_lengths = prefix_lengths.clip(0, n_shared[:, None])
    starts = offsets[:-1, None]
    match_counts = choose_prefix_match_counts(
        cumulative_counts[starts + prefix_lengths] - cumulative_counts[starts],
        sizes,
        min_overlaps,
    )
    shared = hashes[is_eligible][order].view(np.int64)
    bitmaps = np.zeros((len(block), BITMAP_WORDS), np.int64)
    np.bitwise_xor.at(
        bitmaps,
        (offsets_to_row_indices(offsets), (shared >> 32) % BITMAP_WORDS),
        1 << (shared >> 26 & 63),
    )
    return pa.table(
        {
            ROW_KEY: block[ROW_KEY],
            "size": sizes,
            "matches": match_counts.astype(np.int32),
            "prefix_length": prefix_lengths[
                np.arange(len(block)), match_counts - 1
            ].astype(np.int32),
            "shared": to_list_array(shared, offsets),
            "bitmap": to_list_array(
                bitmaps.ravel(), np.arange(len(block) + 1) * BITMAP_WORDS
            ),
            "support": np.where(
                n_shared == sizes,
                np.diff(cumulative_counts, append=cumulative_counts[-1])[offsets[:-1]],
                0,
            ),
        }
    )


def _link(
    profiles: DataFrame, similarity: DocumentSimilarity, store: Store
) -> DataFrame:
    """Build the union-find forest of similar documents. Identical shingle sets are deduplicated before the join."""
    eligible = profiles.where(col("prefix_length") > 0)
    fully_shared = eligible.where("size(shared) = size").select(
        "node", "size", xxhash64("shared").alias("set")
    )
    duplicates = with_group_totals(
        store(fully_shared), ["size", "set"], "node", root=(F.min, col("node"))
    )
    duplicates = store(
        duplicates.where(col("node") != col("root")).select("node", "root")
    )
    shingle_sets = store(eligible.drop(ROW_KEY).join(duplicates, "node", "left_anti"))

    prefix = posexplode(F.slice("shared", 1, col("prefix_length"))).alias(
        "place", "bucket"
    )
    postings = shingle_sets.select(
        "node", "size", "matches", "support", size("shared").alias("n_shared"), prefix
    )
    postings = store(
        postings.withColumn("remaining", col("n_shared") - col("place")).drop("place")
    )
    forest = union_find(
        _verified(
            store(_build_leader_pairs(postings, similarity)), shingle_sets, similarity
        ),
        store,
        duplicates,
    )

    def is_candidate_pair(x: Column, y: Column) -> Column:
        min_difference = symmetric_difference_lower_bound(
            x["bitmap"], y["bitmap"], BITMAP_WORDS
        )
        max_overlap = least(
            shiftright(x["n_shared"] + y["n_shared"] - min_difference, 1), x["n_shared"]
        )
        return _passes_positional_filter(x, y, similarity) & similarity.enough(
            max_overlap, x["size"] + y["size"]
        )

    unresolved = filter_unresolved_buckets(
        postings.drop("support"), forest, store
    ).join(shingle_sets.select("node", "bitmap"), "node")
    min_matches = least("x.matches", "y.matches").alias("required")
    pair_counts = (
        find_cross_component_pairs(unresolved, is_candidate_pair)
        .groupBy(*ordered_pair("x.node", "y.node"), min_matches)
        .count()
    )
    candidates = store(
        pair_counts.where(col("count") >= col("required")).select("a", "b")
    )
    return union_find(_verified(candidates, shingle_sets, similarity), store, forest)


def _passes_positional_filter(
    x: Column, y: Column, similarity: DocumentSimilarity
) -> Column:
    """Check whether two documents can reach the threshold if this shingle is among their first ``k`` matches."""
    max_overlap = (
        least(x["remaining"], y["remaining"]) + least(x["matches"], y["matches"]) - 1
    )
    return similarity.enough(
        least(max_overlap, x["n_shared"], y["n_shared"]), x["size"] + y["size"]
    )


def _build_leader_pairs(
    postings: DataFrame, similarity: DocumentSimilarity
) -> DataFrame:
    """Pair each document with the bucket leader of each of its prefix shingles.

    The leader is the document most likely to be the original. Edits introduce rare shingles, so documents are ranked by
    highest support, then by fewest shingles rarer than the bucket's.
    """
    sort_keys = (-col("support")).alias("oddness"), (
        col("size") - col("remaining")
    ).alias("rarer")
    posting = struct(*sort_keys, "node", "size", "matches", "n_shared", "remaining")
    leaders = postings.groupBy("bucket").agg(
        F.min(posting).alias("y"), count("*").alias("holders")
    )
    pairs = postings.select("bucket", posting.alias("x")).join(
        leaders.where("holders > 1").hint("rebalance"), "bucket"
    )
    x, y = col("x"), col("y")
    pairs = pairs.where(
        (x["node"] != y["node"]) & _passes_positional_filter(x, y, similarity)
    )
    return pairs.select(x["node"].alias("a"), y["node"].alias("b")).distinct()


def _verified(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: DocumentSimilarity
) -> DataFrame:
    """Return the ``pairs`` that reach the Jaccard threshold.

    Full sets are compared only if the prefixes have the number of matches required by at least one of the documents.
    """
    for node_column, side in ("ax", "by"):
        profile = struct("size", "matches", "prefix_length", "shared")
        pairs = pairs.join(
            shingle_sets.select("node", profile).toDF(node_column, side), node_column
        )
    prefixes = (
        F.slice(f"{side}.shared", 1, col(f"{side}.prefix_length")) for side in "xy"
    )
    passes_prefix_filter = size(array_intersect(*prefixes)) >= least(
        "x.matches", "y.matches"
    )
    overlap = when(
        passes_prefix_filter, size(array_intersect("x.shared", "y.shared"))
    ).otherwise(0)
    return pairs.where(
        similarity.enough(overlap, col("x.size") + col("y.size"))
    ).select("a", "b")
