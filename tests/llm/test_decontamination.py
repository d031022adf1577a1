"""Tests for spaced-seed decontamination against a brute-force comparison of all windows."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    generate_text,
    words,
)
from tests.support import sort_rows, collect_sorted_tuples
from webevents.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)

BENCHMARK_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize(
    "overlap", [OverlapConfig(), OverlapConfig(10, 2, 5), OverlapConfig(8, 0, 8)]
)
def test_every_substitution_pattern_leaves_a_seed_intact(overlap):
    seeds = [
        {start + offset for offset in mask}
        for mask in overlap.masks()
        for start in range(overlap.words - mask[-1])
    ]
    for substituted_positions in combinations(
        range(overlap.words), overlap.substitutions
    ):
        assert any(seed.isdisjoint(substituted_positions) for seed in seeds)


@pytest.mark.parametrize("filter_bits", [26, 6])
def test_overlaps_match_brute_force(spark, filter_bits):
    rng = random.Random(0)
    items = [words(rng, rng.randint(13, 40)) for _ in range(12)]
    docs = []
    for _ in range(150):
        item, edit_rate = rng.choice(items), rng.choice([0, 0.1, 0.25, 0.4])
        passage = [
            "changed" if rng.random() < edit_rate else word
            for word in item[rng.randrange(8) :]
        ]
        docs.append(
            words(rng, rng.choice([0, 2, 50]))
            + passage
            + words(rng, rng.choice([8, 50]))
        )

    def has_overlap(doc, item):
        windows = [
            np.lib.stride_tricks.sliding_window_view(np.array(tokens), 13)
            for tokens in (doc, item)
        ]
        return (windows[0][:, None] == windows[1]).sum(axis=2).max() >= 10

    expected = [
        (d, i)
        for d, doc in enumerate(docs)
        for i, item in enumerate(items)
        if has_overlap(doc, item)
    ]
    tables = documents(spark, enumerate(map(" ".join, docs))), documents(
        spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA
    )
    actual = (
        find_overlaps(*tables, OverlapConfig(filter_bits=filter_bits))
        .select("doc_id", "item_id")
        .distinct()
    )
    assert 50 < len(expected) < 140 and collect_sorted_tuples(actual) == expected


def test_handles_edge_case_rows(spark):
    rng = random.Random(1)
    item = generate_text(rng, 20)
    short_item = "Which seven words make up this item?"
    benchmark = [
        (1, item),
        (1, item),
        (2, short_item),
        (3, "too short"),
        (4, None),
        (5, ""),
        (None, "東京は日本の首都です"),
    ]
    cases = [
        (1, f"Two words: {item.upper().replace(' ', ' - ')}", True, 1, 2, 22, 20),
        (1, "the same id, too short", False, None, None, None, None),
        (2, f"{generate_text(rng, 300_000)} {item}", True, 1, 300_000, 300_020, 20),
        (None, short_item, True, 2, 0, 7, 7),
        (None, short_item, True, 2, 0, 7, 7),
        (3, short_item.replace("item", "thing"), False, None, None, None, None),
        (4, None, False, None, None, None, None),
        (5, "", False, None, None, None, None),
        (6, "「東京は日本の首都です」", True, None, 0, 10, 10),
    ]
    docs = documents(spark, [case[:2] for case in cases])
    overlaps = find_overlaps(docs, documents(spark, benchmark, BENCHMARK_SCHEMA))
    flagged = flag_contaminated(docs, overlaps).collect()
    assert sort_rows(row[:2] + row[-5:] for row in flagged) == sort_rows(cases)
    assert_extra_columns_preserved(flagged)
    assert collect_sorted_tuples(drop_contaminated(docs, overlaps), "doc_id") == [
        (1,),
        (3,),
        (4,),
        (5,),
    ]


def test_empty_tables_have_no_overlaps(spark):
    rows = [(1, generate_text(random.Random(0), 20))]
    assert (
        find_overlaps(
            documents(spark, rows), documents(spark, [], BENCHMARK_SCHEMA)
        ).count()
        == 0
    )
    assert (
        find_overlaps(
            documents(spark, []), documents(spark, rows, BENCHMARK_SCHEMA)
        ).count()
        == 0
    )
