"""Tests for the Jaccard similarity join and union-find against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest

from tests.llm.support import (
    assert_extra_columns_preserved,
    brute_force_components,
    documents,
    replace_random_words,
    jaccard_at_least,
    generate_text,
)
from tests.support import data_dir, sort_rows, read_table_rows, collect_sorted_tuples
from webevents.llm import components as graph
from webevents.llm import queries
from webevents.llm.jaccard import (
    DocumentSimilarity,
    choose_prefix_match_counts,
    drop_similar_documents,
    cluster_similar_documents,
)
from webevents.llm.steps import scratch_tables


def brute_force_jaccard_groups(texts, width, percent):
    tokenized = [text.encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized
    ]
    return list(
        zip(
            range(len(texts)),
            map(len, shingle_sets),
            brute_force_components(shingle_sets, jaccard_at_least(percent)),
        )
    )


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (1, 60)])
def test_components_match_brute_force(spark, monkeypatch, width, percent):
    monkeypatch.setattr(graph, "TILE", 8)
    rng = random.Random(width)
    passage = generate_text(rng, 80)
    originals = [generate_text(rng, count) for count in (12, 60, 300)]
    texts = [
        replace_random_words(rng, text, rng.randrange(2 + len(text) // 150))
        for text in originals
        for _ in range(60)
    ]
    texts += [f"{passage} {generate_text(rng, rng.randint(4, 12))}" for _ in range(60)]
    texts += [
        " ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randrange(14)))
        for _ in range(150)
    ]
    source_words = generate_text(rng, 400).split()
    texts += [
        " ".join(source_words[n : n + rng.randint(90, 110)]) for n in range(0, 280, 4)
    ]
    rng.shuffle(texts)
    similarity = DocumentSimilarity(percent / 100, width, block_bytes=40_000)
    actual = cluster_similar_documents(documents(spark, enumerate(texts)), similarity)
    assert collect_sorted_tuples(
        actual, "doc_id", "n_shingles", "component_id"
    ) == brute_force_jaccard_groups(texts, width, percent)


def test_corpus_clusters_match_brute_force(spark):
    rows = sorted(
        read_table_rows(data_dir("sf0.001"), "documents"), key=lambda row: row["doc_id"]
    )
    actual = queries.group_similar_documents(spark, data_dir("sf0.001"))
    assert collect_sorted_tuples(
        actual, "doc_id", "n_shingles", "component_id"
    ) == brute_force_jaccard_groups([row["text"] for row in rows], 4, 85)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(random.Random(0), 200_000)
    nine_words = "1 2 3 4 5 6 7 8 9"
    expected = [
        (1, "Two words"),
        (2, None),
        (3, None),
        (4, ""),
        (5, " \n"),
        (6, "É"),
        (7, "é"),
        (8, long_text),
    ]
    expected += [(None, "alone"), (1, "same id"), (9, nine_words), (10, "two\xa0words")]
    duplicates = [
        (None, "two words"),
        (11, "two\vWORDS "),
        (12, long_text + " more"),
        (13, nine_words[:-2]),
    ]
    actual = drop_similar_documents(
        documents(spark, expected + duplicates + [(1, "Two words")] * 50)
    ).collect()
    assert sort_rows(row[:2] for row in actual) == sort_rows(expected)
    assert_extra_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert drop_similar_documents(documents(spark, [])).collect() == []


def test_extends_prefix_only_while_cost_effective():
    list_lengths = np.array(
        [[0, 0, 0, 0], [1, 1, 1, 1], [30, 31, 32, 9000], [30, 31, 32, 33]]
    )
    assert list(
        choose_prefix_match_counts(
            list_lengths, np.full(4, 500), np.array([400, 400, 400, 2])
        )
    ) == [1, 2, 3, 2]


def test_union_find_merges_long_chains_in_any_order(spark):
    shuffled = random.Random(0).sample(range(1000, 1300), 300)
    edges = [
        *zip(range(300), range(1, 301)),
        *zip(shuffled, shuffled[1:]),
        (5000, 5000),
    ]
    with scratch_tables(spark) as materialize:
        actual = collect_sorted_tuples(
            graph.union_find(
                spark.createDataFrame(edges, "a long, b long"), materialize
            )
        )
    assert actual == [(n, 0) for n in range(1, 301)] + [
        (n, 1000) for n in range(1001, 1300)
    ]
