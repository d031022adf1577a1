"""Tests for line deduplication against a brute-force all-pairs comparison."""

import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, explode, expr, get, lit, xxhash64

from tests.llm.support import (
    assert_extra_columns_preserved,
    brute_force_components,
    documents,
    replace_random_words,
    jaccard_at_least,
    generate_text,
)
from tests.support import sort_rows, collect_sorted_tuples
from webevents.llm import components as graph
from webevents.llm import lines as dedup
from webevents.llm.lines import (
    LineSimilarity,
    _parity_bitmaps,
    _shingle_set,
    compute_band_hashes,
    drop_similar_lines,
)
from webevents.session import configured


def get_char_shingles(line, width=LineSimilarity.shingle_chars):
    return {line[n : n + width] for n in range(max(len(line) - width + 1, 1))}


def test_keeps_first_line_of_each_component(spark, monkeypatch):
    monkeypatch.setattr(graph, "TILE", 8)
    rng = random.Random(1)
    originals = [generate_text(rng, count) for count in (30, 60, 400)]
    lines = [
        replace_random_words(rng, line, rng.randrange(len(line) // 50))
        for line in originals
        for _ in range(70)
    ]
    chain = [generate_text(rng, 60)]
    for _ in range(40):
        chain.append(replace_random_words(rng, chain[-1], 1))
    lines += chain + [generate_text(rng, 20) for _ in range(49)]
    rng.shuffle(lines)

    roots = brute_force_components(
        [get_char_shingles(line) for line in lines], jaccard_at_least(80)
    )
    docs = [(n, "\n".join(lines[n : n + 3])) for n in range(0, len(lines), 3)]
    expected = [
        (n, "\n".join(lines[m] for m in range(n, n + 3) if roots[m] == m))
        for n, _ in docs
    ]
    assert (
        collect_sorted_tuples(
            drop_similar_lines(documents(spark, docs)), "doc_id", "text"
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    long_line = generate_text(random.Random(2), 40_000)
    many_lines = "\n".join(map(str, range(30_000)))
    cases = [
        (None, "one\nunnamed", "unnamed", 1),
        (1, "one\n\n \ntwo\none\n", "one\n\n \ntwo\n", 1),
        (2, "two\n\none", "", 2),
        (3, None, None, 0),
        (4, "", "", 0),
        (5, "repeated row\none", "repeated row", 1),
        (5, "repeated row\none", "repeated row", 1),
        (5, "one\nsame id 😀", "same id 😀", 1),
        (6, long_line, long_line, 0),
        (7, long_line + "!\nend", "end", 1),
        (8, "=" * 9000 + "\n" + "=" * 8000, "=" * 9000, 1),
        (9, f"{many_lines}\n{many_lines}", many_lines, 30_000),
    ]
    actual = drop_similar_lines(
        documents(spark, [case[:2] for case in cases])
    ).collect()
    assert sort_rows(
        (row.doc_id, row.text, row.lines_dropped) for row in actual
    ) == sort_rows((doc_id, *expected) for doc_id, _, *expected in cases)
    assert_extra_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert drop_similar_lines(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "similarity, chars_per_edit",
    [
        (LineSimilarity(), 95),
        (LineSimilarity(shingle_chars=12, bands=7, band_size=3), 170),
    ],
)
def test_lsh_recall_for_pairs_just_above_threshold(spark, similarity, chars_per_edit):
    rng, rows = random.Random(3), []
    while len(rows) < 4000:
        line = generate_text(rng, rng.randint(25, 250))
        edited_line = replace_random_words(rng, line, 1 + len(line) // chars_per_edit)
        shingle_sets = get_char_shingles(
            line, similarity.shingle_chars
        ), get_char_shingles(edited_line, similarity.shingle_chars)
        if jaccard_at_least(80)(*shingle_sets) and not jaccard_at_least(83)(
            *shingle_sets
        ):
            rows += [(len(rows), line), (len(rows) + 1, edited_line)]
    signatures = compute_band_hashes(
        spark.createDataFrame(rows, "node long, line string"), similarity
    )
    buckets = signatures.select(
        expr("node div 2").alias("pair"), explode("buckets").alias("bucket")
    )
    collisions = buckets.groupBy("pair", "bucket").count().filter("count = 2")
    assert collisions.select("pair").distinct().count() >= 0.985 * 2000


@pytest.mark.parametrize("phrase_words", [2, 20])
def test_lsh_recall_for_long_repetitive_lines_with_added_prefix(spark, phrase_words):
    # Synthetic spam: a repeated phrase, paired with a copy that has a short random prefix.
    rng, rows = random.Random(4), []
    while len(rows) < 1000:
        phrase = generate_text(rng, phrase_words) + " "
        line = phrase * (4000 // len(phrase))
        edited_line = "".join(rng.choices("0123456789", k=1 + len(phrase) // 10)) + line
        if jaccard_at_least(85)(
            get_char_shingles(line), get_char_shingles(edited_line)
        ):
            rows += [(len(rows), line), (len(rows) + 1, edited_line)]
    signatures = compute_band_hashes(
        spark.createDataFrame(rows, "node long, line string"), LineSimilarity()
    )
    buckets = {row.node: set(row.buckets) for row in signatures.collect()}
    assert (
        sum(bool(buckets[n] & buckets[n + 1]) for n in range(0, 1000, 2)) >= 0.995 * 500
    )


def test_identical_shingle_sets_hash_to_same_buckets(spark):
    repeated_text = (generate_text(random.Random(5), 4) + " ") * 50
    rows = [(n, repeated_text[n : 100 + 18 * n]) for n in range(40)]
    signatures = compute_band_hashes(
        spark.createDataFrame(rows, "node long, line string"), LineSimilarity()
    )
    assert collect_sorted_tuples(
        signatures.groupBy("buckets", "copies").count(), "copies", "count"
    ) == [(1, 40)]


def test_deduplicates_short_line_with_middle_word_changed(spark):
    # The sentence is synthetic test data.
    line = "Every parcel leaves our warehouse within three working days and can be tracked from your account."
    docs = documents(spark, [(1, line), (2, line.replace("three", "seven"))])
    assert collect_sorted_tuples(drop_similar_lines(docs), "doc_id", "text") == [
        (1, line),
        (2, ""),
    ]


def test_parity_bitmaps_match_reference_without_exploding_shingles(spark, capsys):
    texts = [
        "ab",
        "=" * 500,
        *(generate_text(random.Random(6), num_words) for num_words in (3, 60, 3000)),
    ]
    lines = spark.createDataFrame(list(enumerate(texts)), "node long, line string")
    bitmaps = _parity_bitmaps(lines, LineSimilarity())
    bitmaps.explain()
    assert "Generate" not in capsys.readouterr().out
    hashes = dict(
        lines.select("node", _shingle_set("line", LineSimilarity())).collect()
    )
    actual = {
        row.node: (row.size, [word % 2**64 for word in row.bitmap])
        for row in bitmaps.collect()
    }
    for node, text in enumerate(texts):
        expected_bitmap = [0] * 32
        for shingle in hashes[node]:
            expected_bitmap[shingle // 64 % 32] ^= 1 << shingle % 64
        assert actual[node] == (len(get_char_shingles(text)), expected_bitmap)


def test_skips_text_comparison_for_lines_sharing_only_a_phrase(spark, monkeypatch):
    rng = random.Random(7)
    compared_lines = []
    original_link = dedup._link
    phrase = generate_text(rng, 4)
    texts = [f"{phrase} {generate_text(rng, 40)}" for _ in range(30)]
    near_duplicate = replace_random_words(rng, texts[0], 1)

    def link_spy(members, lines, *args):
        compared_lines.extend(row.line for row in lines.collect())
        return original_link(members, lines, *args)

    monkeypatch.setattr(dedup, "_link", link_spy)
    actual = drop_similar_lines(
        documents(spark, enumerate([*texts, near_duplicate])),
        LineSimilarity(bands=65, band_size=1),
    )
    assert collect_sorted_tuples(actual, "doc_id", "text") == list(
        enumerate([*texts, ""])
    )
    assert sorted(compared_lines) == sorted([texts[0], near_duplicate])


def test_candidate_pruning_keeps_threshold_pairs_and_skips_large_buckets(
    spark, monkeypatch
):
    monkeypatch.setattr(dedup, "SMALL_BUCKET", 2)
    rng, buckets = random.Random(8), []
    while len(buckets) < 500:
        line = generate_text(rng, rng.randint(10, 100))
        edited_line = replace_random_words(rng, line, 1 + len(line) // 95)
        shingle_sets = get_char_shingles(line), get_char_shingles(edited_line)
        if jaccard_at_least(80)(*shingle_sets) and not jaccard_at_least(82)(
            *shingle_sets
        ):
            buckets.append([line, edited_line])
    buckets += [
        [generate_text(rng, 30) for _ in range(num_unrelated)]
        for num_unrelated in (3, 2)
    ]
    rows = [
        (n, 3 * n + m, len(texts), text)
        for n, texts in enumerate(buckets)
        for m, text in enumerate(texts)
    ]
    members = spark.createDataFrame(
        rows, "bucket long, node long, count long, line string"
    )
    signatures = compute_band_hashes(members, LineSimilarity()).localCheckpoint()
    candidates = dedup._prune_bucket_candidates(members, signatures, LineSimilarity())
    assert collect_sorted_tuples(candidates, "bucket", "node") == [
        row[:2] for row in rows[:-2]
    ]


def test_merges_exact_duplicates_before_computing_minhash(spark, capsys):
    texts = [generate_text(random.Random(9), num_words) for num_words in (1, 10, 200)]
    lines = spark.createDataFrame(list(enumerate(texts)) * 20, "node long, line string")
    signatures = compute_band_hashes(lines, LineSimilarity())
    signatures.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and plan.index("Generate") < plan.index(
        "Exchange"
    )

    hashes = dict(
        lines.select("node", _shingle_set("line", LineSimilarity())).collect()
    )
    minhashes = [
        (
            node,
            [
                min(
                    (shingle * dedup._permutation_multiplier(n) + 2**63) % 2**64 - 2**63
                    for shingle in shingles
                )
                for n in range(65)
            ],
        )
        for node, shingles in hashes.items()
    ]
    bands = [
        xxhash64(lit(band), *(get("minima", n) for n in range(band, 65, 13)))
        for band in range(13)
    ]
    expected = (
        spark.createDataFrame(minhashes, "node long, minima array<long>")
        .select("node", array(*bands))
        .collect()
    )
    assert {row.node: (row.copies, row.buckets) for row in signatures.collect()} == {
        node: (20, buckets) for node, buckets in expected
    }


def test_pairwise_min_sql_returns_minimum_for_any_column_count(spark):
    rng = random.Random(11)
    sizes = [*range(1, 10), 32]
    values = [
        -(2**63),
        2**63 - 1,
        -1,
        0,
        *(rng.randrange(-(2**63), 2**63) for _ in range(30)),
    ]
    rows = [rng.choices(values, k=32) for _ in range(300)]
    columns = [f"value_{n}" for n in range(32)]
    actual = spark.createDataFrame(rows, columns).selectExpr(
        *(dedup._build_pairwise_min_sql(columns[:size]) for size in sizes)
    )
    assert [list(row) for row in actual.collect()] == [
        [min(row[:size]) for size in sizes] for row in rows
    ]


def test_minhash_codegen_uses_pairwise_least_and_fits_jit_method_limit(spark, capsys):
    lines = spark.createDataFrame(
        [(1, generate_text(random.Random(12), 20))], "node long, line string"
    )
    with configured(spark, {"spark.sql.adaptive.enabled": False}):
        compute_band_hashes(lines, LineSimilarity()).explain("codegen")
    code = capsys.readouterr().out
    product_pattern = r"\(~?\w+#\d+L \* \d+\)"
    assert {
        len(re.findall(product_pattern, call))
        for call in re.findall(rf"least\((?:{product_pattern}(?:, )?)+\)", code)
    } == {2}
    method_sizes = [
        int(size) for size in re.findall(r"maxMethodCodeSize:(-?\d+)", code)
    ]
    assert 0 < min(method_sizes) and max(method_sizes) <= 8000


def test_writes_signatures_without_dictionary_encoding_and_restores_config(
    spark, monkeypatch
):
    dictionary_flags = set()
    original_shared_buckets = dedup._shared_buckets

    def shared_buckets_spy(signatures):
        for metadata in map(pq.read_metadata, signatures.inputFiles()):
            for row_group in map(metadata.row_group, range(metadata.num_row_groups)):
                dictionary_flags.update(
                    row_group.column(n).has_dictionary_page
                    for n in range(row_group.num_columns)
                )
        return original_shared_buckets(signatures)

    monkeypatch.setattr(dedup, "_shared_buckets", shared_buckets_spy)
    rng = random.Random(13)
    original_conf = spark.conf.getAll
    rows = [(n, generate_text(rng, 20)) for n in range(200)]
    assert (
        collect_sorted_tuples(
            drop_similar_lines(documents(spark, rows)), "doc_id", "text"
        )
        == rows
    )
    assert dictionary_flags == {False}
    assert spark.conf.getAll == original_conf


def test_deduplicates_buckets_with_identical_members(spark):
    rows = [
        (1, [10, 11, 12, 13]),
        (2, [10, 11, 12, 14]),
        (4, [15, 16, 12, 14]),
        (8, [17, 18, 19, 20]),
    ]
    members = dedup._shared_buckets(
        spark.createDataFrame(rows, "node long, buckets array<long>")
    )
    expected_buckets = {10: [1, 2], 12: [1, 2, 4], 14: [2, 4]}
    assert collect_sorted_tuples(members, "bucket", "node", "count") == [
        (bucket, node, len(nodes))
        for bucket, nodes in expected_buckets.items()
        for node in nodes
    ]


def test_skips_text_comparison_between_unrelated_clusters_in_same_bucket(
    spark, monkeypatch
):
    rng = random.Random(10)
    compared_pairs = []
    bitmap_inputs = []
    original_verified = dedup._verified
    phrase = generate_text(rng, 4)
    texts = [f"{phrase} {generate_text(rng, 40)}" for _ in range(10)]

    def verified_spy(pairs, lines, *args):
        text_by_node = dict(lines.collect())
        compared_pairs.extend(
            sorted([text_by_node[pair.a], text_by_node[pair.b]])
            for pair in pairs.collect()
        )
        return original_verified(pairs, lines, *args)

    def parity_bitmaps_spy(lines, similarity):
        bitmap_inputs.extend(lines.collect())
        return _parity_bitmaps(lines, similarity)

    monkeypatch.setattr(dedup, "_verified", verified_spy)
    monkeypatch.setattr(dedup, "_parity_bitmaps", parity_bitmaps_spy)
    docs = documents(spark, enumerate(f"{text}\n{text}!" for text in texts))
    actual = drop_similar_lines(docs, LineSimilarity(bands=65, band_size=1))
    assert collect_sorted_tuples(actual, "doc_id", "text") == list(enumerate(texts))
    assert sorted(compared_pairs) == sorted([text, f"{text}!"] for text in texts)
    assert bitmap_inputs == []


def test_minhash_mismatch_tolerance_depends_on_threshold():
    assert [
        LineSimilarity(threshold).most_differing_minima() for threshold in (0.3, 0.8, 1)
    ] == [65, 47, 0]


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError):
        LineSimilarity(threshold=0)
