"""Corpus-wide exact and near-duplicate line removal with MinHash LSH, using only DataFrame operations.

1. Compute a MinHash signature from the character shingles of each distinct line. Lines that match on a band share a
   bucket. Buckets with identical members are deduplicated.
2. Prune a line from a bucket if its full signature is dissimilar to all others in that bucket. Pairs ruled out by
   their signatures are never compared by text.
3. Compare each line with its bucket leaders by exact Jaccard similarity, and merge the matches with union-find.
4. In buckets that still span several components, also compare cross-component pairs that pass a bitmap filter.
5. Keep the first line of each connected component.

Where its text is not needed, a line is represented by its 64-bit hash, in the ``node`` column.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from hashlib import sha256
from itertools import accumulate, batched
from math import ceil, comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_min,
    array_position,
    array_size,
    bit_count,
    bit_xor,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    encode,
    exists,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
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
)
from webevents.session import configured

# UTF-16 allows slicing a shingle by byte offset without scanning the line.
ENCODING, CHAR_BYTES = "UTF-16BE", 2

# Shingles are batched because updating a signature costs more than comparing them. Does not affect results.
SHINGLES_PER_ROW = 32

# Hashes rarely repeat, so Parquet dictionary encoding and the first-level aggregation hash map only add overhead.
HASH_TABLE_SETTINGS = {
    "parquet.enable.dictionary": False,
    "spark.sql.codegen.aggregate.map.twolevel.enabled": False,
}

BITMAP_WORDS, WORD_BITS = 32, 64

# A signature digest packs the low six bits of each MinHash value into a lane with one extra carry bit.
LANE_BITS = 7
LANES_PER_WORD = 9
LANE_MASK = 0b111111

HASH_COLLISION_PROBABILITY = Fraction(1, 2**64)

# Maximum bucket size for all-pairs digest comparison. Larger buckets go to the exact comparison unpruned.
SMALL_BUCKET = 512


@dataclass(frozen=True)
class LineSimilarity:
    """Lines match when their sets of ``shingle_chars``-character shingles reach the Jaccard similarity ``threshold``.

    A pair with similarity s is found with probability about ``1 - (1 - s ** band_size) ** bands``: by default 99.4% at
    the threshold and 99.99% at 0.9. The default shingle spans about one word, so a short line still matches after a
    one-word edit. Short shingles also make unrelated lines more similar, so they require large bands. A line shorter
    than a shingle matches only its exact duplicates. Characters outside the Basic Multilingual Plane count as two.
    """

    threshold: float = 0.8
    shingle_chars: int = 5
    bands: int = 13
    band_size: int = 5

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_chars, self.bands, self.band_size) < 1
        ):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and all sizes positive"
            )

    def allows(self, diff_size: Column, total_size: Column) -> Column:
        """Return whether two sets meet the threshold, given their symmetric difference size and summed sizes."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()
        )
        return diff_size.cast("long") * (denominator + numerator) <= total_size.cast(
            "long"
        ) * (denominator - numerator)

    def most_differing_minima(self) -> int:
        """Return the signature distance that matching lines are less likely to exceed than 64-bit hashes to collide."""
        size = self.bands * self.band_size
        threshold = Fraction(self.threshold).limit_denominator(10_000)
        pmf = (
            comb(size, n) * (1 - threshold) ** n * threshold ** (size - n)
            for n in range(size + 1)
        )
        return next(
            n
            for n, cdf in enumerate(accumulate(pmf))
            if 1 - cdf < HASH_COLLISION_PROBABILITY
        )


def drop_similar_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    id_column: str = "doc_id",
    text: str = "text",
    count_column: str | None = "lines_dropped",
) -> DataFrame:
    """Deduplicate lines across the corpus, keeping the first (by id and position) of each connected component.

    Returns every row with its ``text`` rewritten and, if ``count_column`` is set, the number of lines removed.
    Lines are split on line feeds and may be of any length. Blank lines are kept, but a text that loses all its
    non-blank lines becomes empty. Null text stays null. Rows with a null id sort last. Rows with the same id and text
    are treated as one document and get the same result.
    """
    key = row_key(id_column, text)
    split_docs = docs.select(key, split(text, "\n").alias("lines"))
    lines = split_docs.select(
        ROW_KEY, posexplode("lines").alias("number", "line")
    ).filter(_is_non_blank(col("line")))
    lines = lines.select(
        xxhash64("line").alias("node"), struct(ROW_KEY, "number").alias("place"), "line"
    )
    with configured(docs.sparkSession, HASH_TABLE_SETTINGS), scratch_tables(
        docs.sparkSession
    ) as store:
        signatures = store(compute_band_hashes(lines, similarity))
        members = store(
            _prune_bucket_candidates(
                store(_shared_buckets(signatures)), signatures, similarity
            )
        )
        candidates = store(_select_candidate_lines(lines, signatures, members))
        candidate_texts = store(
            candidates.filter(isnotnull("line")).select("node", "line").distinct()
        )
        digests = store(
            signatures.select("node", "digest").join(
                candidate_texts.hint("shuffle_hash"), "node", "left_semi"
            )
        )
        occurrences = candidates.select("node", "place")
        components = find_roots(
            occurrences, _link(members, candidate_texts, digests, similarity, store)
        )
        first_occurrences = components.groupBy("root").agg(
            F.min("place").alias("place")
        )
        dropped = occurrences.join(
            first_occurrences.hint("shuffle_hash"), "place", "left_anti"
        ).select("place.*")
        dropped = checkpoint_table(
            dropped.groupBy(ROW_KEY).agg(collect_set("number").alias("numbers"))
        )
    return _remove_dropped_lines(*join_results(docs, key, dropped), text, count_column)


def compute_band_hashes(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return each distinct ``node`` with its number of ``copies`` and its ``buckets``, one per MinHash band.

    Each shingle of the ``line`` is hashed once, and the signature holds the minimum hash under each of several
    permutations. It therefore depends only on the shingle set, regardless of line length or repetition. The ``digest``
    packs a few bits of each minimum. Exact duplicates are merged first, so each signature is computed once and the
    signatures, which are larger than most lines, are not shuffled.
    """
    num_perm = similarity.bands * similarity.band_size
    distinct_lines = lines.groupBy("node").agg(
        count("*").alias("copies"), any_value("line").alias("line")
    )
    encoded = distinct_lines.select(
        "node", "copies", encode(text_or_empty("line"), ENCODING).alias("chars")
    )
    encoded = encoded.withColumn("last", _last_shingle_start("chars", similarity))
    batches = encoded.withColumn(
        "start", explode(_shingle_starts("chars", similarity, SHINGLES_PER_ROW))
    )
    # Pad each line's final batch with its last shingle, which does not affect the minima.
    hashes = {
        f"inverted_{n}": bitwise_not(
            _hash_shingle(
                "chars", least(col("start") + n * CHAR_BYTES, "last"), similarity
            )
        )
        for n in range(SHINGLES_PER_ROW)
    }
    # Inverting a hash back makes it a common subexpression of all minima; a plain column would be copied for each.
    permuted = [
        [f"(~{name} * {_permutation_multiplier(n)}L)" for name in hashes]
        for n in range(num_perm)
    ]
    # Disable ANSI mode so that the products wrap around on overflow.
    with configured(lines.sparkSession, {"spark.sql.ansi.enabled": False}):
        minima = array(
            *(
                expr(f"min({_build_pairwise_min_sql(products)})")
                for products in permuted
            )
        )
        signatures = (
            batches.withColumns(hashes)
            .groupBy("node", "copies")
            .agg(minima.alias("minima"))
        )
    buckets = transform(
        sequence(lit(0), lit(similarity.bands - 1)),
        lambda band: xxhash64(
            band,
            *(get("minima", band + n) for n in range(0, num_perm, similarity.bands)),
        ),
    )
    digest_words = [
        expr(
            " | ".join(
                f"shiftleft(minima[{n}] & {LANE_MASK}, {lane * LANE_BITS})"
                for lane, n in enumerate(indices)
            )
        )
        for indices in batched(range(num_perm), LANES_PER_WORD)
    ]
    return signatures.select(
        "node", "copies", buckets.alias("buckets"), array(*digest_words).alias("digest")
    )


def _build_pairwise_min_sql(
    values: Sequence[str], func: str = "least", opposite_func: str = "greatest"
) -> str:
    """Build a SQL expression for the minimum of the integer ``values``, using pairwise comparisons.

    A single long ``least`` compiles to a chain of branches that the CPU often mispredicts. The JVM selects between two
    equally likely values without branching, unless the result feeds directly into another comparison. Each level
    therefore inverts the bits of the results from the level below, which reverses their order.
    """
    if len(values) == 1:
        return values[0] if func == "least" else f"(~{values[0]})"
    if len(values) == 2 and func == "least":
        return f"least({values[0]}, {values[1]})"
    halves = values[: len(values) // 2], values[len(values) // 2 :]
    left, right = (
        _build_pairwise_min_sql(half, opposite_func, func) for half in halves
    )
    return f"{func}(~{left}, ~{right})"


def _permutation_multiplier(permutation: int) -> int:
    """Return an odd multiplier, so that multiplication permutes the 64-bit hashes."""
    return int.from_bytes(sha256(str(permutation).encode()).digest()[:8]) >> 1 | 1


def _shared_buckets(signatures: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and the member ``count`` for buckets with more than one line.

    Near duplicates collide in most bands, so buckets are deduplicated by a 64-bit hash of their members.
    """
    members = signatures.select(explode("buckets").alias("bucket"), "node")
    buckets = members.groupBy("bucket").agg(
        count("*").alias("count"), bit_xor("node").alias("content")
    )
    shared = (
        buckets.filter(col("count") > 1)
        .groupBy("content", "count")
        .agg(F.min("bucket").alias("bucket"))
    )
    return members.join(shared.drop("content").hint("shuffle_hash"), "bucket")


def _prune_bucket_candidates(
    members: DataFrame,
    signatures: DataFrame,
    similarity: LineSimilarity,
    group_column: str = "node",
) -> DataFrame:
    """Keep the ``members`` whose signature is similar to another in their bucket, plus all members of large buckets.

    Most bucket collisions come from a few common shingles, which the digests reveal without reading the text.
    Members with the same value in ``group_column`` are not matched with each other.
    """
    is_small = col("count") <= SMALL_BUCKET
    with_digests = (
        members.filter(is_small)
        .hint("shuffle_hash")
        .join(signatures.select("node", "digest"), "node")
    )
    neighbors = with_digests.select("bucket", group_column, "digest").toDF(
        "mate_bucket", "mate", "mate_digest"
    )
    is_similar = _digests_are_similar("digest", "mate_digest", similarity)
    is_neighbor = (col("bucket") == col("mate_bucket")) & (
        col(group_column) != col("mate")
    )
    return (
        with_digests.join(neighbors, is_neighbor & is_similar, "left_semi")
        .drop("digest")
        .unionByName(members.filter(~is_small))
    )


def _digests_are_similar(
    digest: str, other_digest: str, similarity: LineSimilarity
) -> Column:
    """Return whether few enough lanes differ for a match. Adding the mask sets the carry bit of each differing lane."""
    low_bits = sum(1 << lane * LANE_BITS for lane in range(LANES_PER_WORD))
    word_indices = range(ceil(similarity.bands * similarity.band_size / LANES_PER_WORD))
    carry_words = (
        get(digest, n).bitwiseXOR(get(other_digest, n)) + low_bits * LANE_MASK
        for n in word_indices
    )
    distance = sum(
        bit_count(word.bitwiseAND(low_bits * (LANE_MASK + 1))) for word in carry_words
    )
    return distance <= similarity.most_differing_minima()


def _select_candidate_lines(
    lines: DataFrame, signatures: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the ``lines`` that have exact duplicates or share a bucket. Only the latter keep their text."""
    duplicates = signatures.filter(col("copies") > 1).select(
        "node", lit(False).alias("suspect")
    )
    nodes = (
        duplicates.union(members.select("node", lit(True)))
        .groupBy("node")
        .agg(F.max("suspect").alias("suspect"))
    )
    candidates = lines.join(nodes.hint("rebalance").hint("shuffle_hash"), "node")
    return candidates.select(
        "node", "place", when(col("suspect"), col("line")).alias("line")
    )


def _link(
    members: DataFrame,
    lines: DataFrame,
    digests: DataFrame,
    similarity: LineSimilarity,
    store: Store,
) -> DataFrame:
    """Build the union-find forest of all similar lines that share a bucket."""
    followers = store(_pair_with_bucket_leaders(members))
    leader_pairs = followers.select(
        col("node").alias("a"), col("leader").alias("b")
    ).distinct()
    for side in "ab":
        leader_pairs = leader_pairs.join(digests.toDF(side, f"digest_{side}"), side)
    leader_pairs = leader_pairs.filter(
        _digests_are_similar("digest_a", "digest_b", similarity)
    )
    forest = union_find(_verified(leader_pairs, lines, similarity, store), store)

    unresolved = filter_unresolved_buckets(followers.drop("leader"), forest, store)
    unresolved = store(
        _prune_bucket_candidates(unresolved, digests, similarity, "root").drop("count")
    )
    buckets = unresolved.groupBy("node").agg(collect_list("bucket").alias("buckets"))
    bitmaps = store(_parity_bitmaps(lines.join(buckets, "node"), similarity))

    def is_candidate_pair(x: Column, y: Column) -> Column:
        min_diff = symmetric_difference_lower_bound(
            x["bitmap"], y["bitmap"], BITMAP_WORDS
        )
        may_match = similarity.allows(
            greatest(min_diff, F.abs(x["size"] - y["size"])), x["size"] + y["size"]
        )
        # Emit each pair only from its first shared bucket to avoid duplicates.
        return may_match & (
            array_min(array_intersect(x["buckets"], y["buckets"])) >= x["bucket"]
        )

    pairs = find_cross_component_pairs(
        unresolved.join(bitmaps, "node"), is_candidate_pair
    ).select(*ordered_pair("x.node", "y.node"))
    return union_find(_verified(pairs, lines, similarity, store), store, forest)


def _pair_with_bucket_leaders(members: DataFrame) -> DataFrame:
    """Pair non-leaders with their bucket's ``leader``: the line with the most collisions, so likely the original."""
    collision_counts = members.groupBy("node").agg(
        F.sum(col("count") - 1).alias("mates")
    )
    leader = F.max(struct("mates", "node"))["node"].alias("leader")
    with_leaders = members.join(
        members.join(collision_counts, "node")
        .groupBy("bucket")
        .agg(leader)
        .hint("rebalance"),
        "bucket",
    )
    return with_leaders.filter(col("node") != col("leader")).select(
        "bucket", "count", "node", "leader"
    )


def _verified(
    pairs: DataFrame, lines: DataFrame, similarity: LineSimilarity, store: Store
) -> DataFrame:
    """Return the ``pairs`` whose exact Jaccard similarity meets the threshold."""
    for side in "ab":
        pairs = pairs.join(lines.toDF(side, f"line_{side}"), side)
    shingle_sets = pairs.select(
        "a",
        "b",
        *(
            _shingle_set(f"line_{side}", similarity).alias(f"set_{side}")
            for side in "ab"
        ),
    )
    # Derive the overlap from the set difference, which is much smaller than the intersection for similar sets.
    overlap = F.size("set_a") - F.size(array_except("set_a", "set_b"))
    total_size = F.size("set_a") + F.size("set_b")
    # Materialize before filtering so that the optimizer does not recompute the sets for every reference.
    sizes = store(
        shingle_sets.select("a", "b", overlap.alias("shared"), total_size.alias("both"))
    )
    return sizes.filter(similarity.allows(col("both") - 2 * col("shared"), col("both")))


def _parity_bitmaps(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Replace ``line`` with its shingle count, ``size``, and a ``bitmap`` for ``symmetric_difference_lower_bound``.

    Avoids exploding the line: the bit positions of its shingles are sorted, and each word XORs its own slice of them.
    """
    word_starts = [i * WORD_BITS for i in range(BITMAP_WORDS + 1)]
    bit_positions = transform(
        _shingle_set("line", similarity),
        lambda shingle: shingle.bitwiseAND(word_starts[-1] - 1),
    )
    # Add each word's first bit twice as a sentinel: it marks the start of the word's slice and cancels out under XOR.
    with_sentinels = lines.withColumn(
        "flips", sort_array(concat(bit_positions, lit(2 * word_starts)))
    )
    with_offsets = with_sentinels.withColumn(
        "runs",
        array(*(array_position("flips", start).cast("int") for start in word_starts)),
    )
    word_sql = "aggregate(slice(flips, runs[n], runs[n + 1] - runs[n]), 0L, (word, bit) -> word ^ shiftleft(1L, int(bit)))"
    bitmap = expr(f"transform(sequence(0, {BITMAP_WORDS - 1}), n -> {word_sql})")
    size = (F.size("flips") - 2 * len(word_starts)).cast("long")
    return with_offsets.select(
        *lines.drop("line").columns, size.alias("size"), bitmap.alias("bitmap")
    )


def _remove_dropped_lines(
    docs: DataFrame, dropped_column: str, text: str, count_column: str | None
) -> DataFrame:
    """Remove the lines whose numbers are listed in ``dropped_column`` from ``text``."""
    line_numbers = col(dropped_column)["numbers"]

    def join_remaining_lines(lines: Column) -> Column:
        remaining = transform(
            array_except(sequence(lit(0), F.size(lines) - 1), line_numbers),
            lambda n: lines[n],
        )
        return when(
            exists(remaining, _is_non_blank), array_join(remaining, "\n")
        ).otherwise("")

    rewritten = transform(array(split(text, "\n")), join_remaining_lines)[0]
    docs = docs.withColumn(
        text, when(isnull(line_numbers), col(text)).otherwise(rewritten)
    )
    if count_column:
        docs = docs.withColumn(
            count_column, coalesce(array_size(line_numbers), lit(0)).cast("long")
        )
    return docs.drop(dropped_column)


def _is_non_blank(line: Column) -> Column:
    # Fast path: all whitespace sorts before "!", so the first character decides most lines without decoding them.
    return (line >= "!") | ((line != "") & line.rlike(r"\S"))


def _shingle_starts(
    encoded: Column | str, similarity: LineSimilarity, step: int = 1
) -> Column:
    return sequence(
        lit(1), _last_shingle_start(encoded, similarity), lit(step * CHAR_BYTES)
    )


def _last_shingle_start(encoded: Column | str, similarity: LineSimilarity) -> Column:
    return greatest(length(encoded) - similarity.shingle_chars * CHAR_BYTES + 1, lit(1))


def _hash_shingle(
    encoded: Column | str, start: Column, similarity: LineSimilarity
) -> Column:
    return xxhash64(substring(encoded, start, similarity.shingle_chars * CHAR_BYTES))


def _shingle_set(line: str, similarity: LineSimilarity) -> Column:
    def hash_shingles(encoded: Column) -> Column:
        return transform(
            _shingle_starts(encoded, similarity),
            lambda start: _hash_shingle(encoded, start, similarity),
        )

    # Binding the encoded line to a lambda argument shares it across shingles; a column would be copied for each one.
    # Expressions outside the lambda use codegen and operate on primitive values.
    return array_distinct(transform(array(encode(line, ENCODING)), hash_shingles)[0])
