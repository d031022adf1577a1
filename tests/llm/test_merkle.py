"""Tests that Merkle root hashes detect equal texts and that tree diffs cover every edit."""

import random

from pyspark.sql.functions import col, expr, when

from tests.llm.support import documents, replace_random_words, generate_text
from webevents.llm.merkle import compare_trees, build_merkle_tree


def compare_text_pairs(spark, pairs):
    df = documents(spark, pairs, "old string, new string")
    df = df.withColumns({"a": build_merkle_tree("old"), "b": build_merkle_tree("new")})
    df = df.select(
        "old",
        "new",
        expr("a.root = b.root AS equal"),
        compare_trees("a", "b").alias("difference"),
    )
    return df.select("old", "new", "equal", "difference.*").collect()


def remove_spans(text, spans):
    for start, end in reversed(spans):
        text = text[:start] + text[end:]
    return text


def test_texts_match_outside_diff_spans(spark):
    rng = random.Random(0)
    pairs = [
        (None, ""),
        (None, None),
        ("", "\n"),
        ("a", "a\n"),
        ("a\nb", "b\na"),
        ("a", None),
    ]
    paragraphs = ["", " ", "# Title", "😀", *map(str, range(30))]
    for _ in range(400):
        old = rng.choices(paragraphs, k=rng.randrange(60))
        new = list(old)
        for _ in range(rng.randrange(4)):
            start = rng.randrange(len(new) + 1)
            new[start : start + rng.randrange(3)] = rng.choices(
                paragraphs, k=rng.randrange(3)
            )
        pairs.append(("\n".join(old), "\n".join(new)))
    rows = compare_text_pairs(spark, pairs * 2)
    assert len(rows) == 2 * len(pairs)
    for old, new, roots_equal, similarity, removed, added in rows:
        old, new = old or "", new or ""
        assert roots_equal == (old == new) == (similarity == 1) and 0 <= similarity <= 1
        assert remove_spans(old, removed) == remove_spans(new, added)


def test_locates_edit_in_long_text(spark):
    old = "".join(f"paragraph {n:06}\n" for n in range(100_000))
    [row] = compare_text_pairs(
        spark, [(old, old.replace("paragraph 050000", "new\ntext"))]
    )
    assert (row.removed, row.added) == ([(850_000, 850_017)], [(850_000, 850_009)])


def test_locates_edits_within_long_paragraph(spark):
    rng = random.Random(1)
    old = ". ".join(generate_text(rng, rng.randint(2, 12)) for _ in range(5000))
    [row] = compare_text_pairs(spark, [(old, replace_random_words(rng, old, 5))])
    assert len(row.removed) == len(row.added) == 5
    assert all(end - start < 300 for start, end in row.removed + row.added)
    assert remove_spans(row.old, row.removed) == remove_spans(row.new, row.added)


def test_similarity_approximates_unchanged_fraction_of_paragraph(spark):
    rng = random.Random(2)
    texts = generate_text(rng, 400), generate_text(
        rng, 400, letters="天地玄黄宇宙😀"
    ).replace(" ", "")
    pairs = [
        (text, text[:prefix_len] + text[prefix_len:][::-1])
        for text in texts
        for prefix_len in (0, 400, 1000, 1600)
    ]
    for row, prefix_len in zip(
        compare_text_pairs(spark, pairs), (0, 400, 1000, 1600) * 2, strict=True
    ):
        assert abs(row.likeness - prefix_len / len(row.old)) < 0.04
        assert remove_spans(row.old, row.removed) == remove_spans(row.new, row.added)


def test_handles_empty_input_and_null_tree(spark):
    assert compare_text_pairs(spark, []) == []
    trees_df = documents(spark, [(1, "a")]).withColumn(
        "tree", build_merkle_tree("text")
    )
    assert (
        trees_df.select(
            compare_trees("tree", when(col("doc_id") < 0, col("tree")))
        ).first()[0]
        is None
    )
