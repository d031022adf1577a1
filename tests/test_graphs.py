"""Tests for graph algorithms and co-occurrence, checked against Python reference implementations."""

from collections import Counter, defaultdict
from itertools import pairwise, permutations
from random import Random

import pytest

from tests.support import (
    assert_same_rows,
    data_dir,
    make_event,
    events,
    run_duckdb_query,
    collect_sorted_tuples,
)
from webevents.analytics import navigation, queries
from webevents.definitions import load_sql_definition
from webevents.operators import cooccurrence, graphs
from webevents.operators.cooccurrence import tile_inputs, find_top_cooccurring_items


def bfs_shortest_paths(edges: list[tuple[str, str]], origin: str) -> list[tuple]:
    visited, frontier, depth = {origin: (0, None)}, {origin}, 0
    while frontier:
        depth += 1
        frontier_edges = sorted(
            (source, target)
            for source, target in edges
            if source in frontier and target not in visited
        )
        visited.update(
            {target: (depth, source) for source, target in reversed(frontier_edges)}
        )
        frontier = {target for _, target in frontier_edges}
    return [
        (node, *visited.get(node, (None, None)))
        for node in {node for edge in edges for node in edge}
    ]


@pytest.fixture(params=["awkward", "shop"])
def folder(request, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else data_dir("sf0.001")


def test_page_rank(spark, folder):
    edges = collect_sorted_tuples(
        run_duckdb_query(folder, load_sql_definition("page_transitions")),
        "from_page",
        "to_page",
        "share",
    )
    pages = {page for edge in edges for page in edge[:2]}
    dangling_pages = pages - {source for source, _, _ in edges}
    assert dangling_pages
    scores = dict.fromkeys(pages, 1 / len(pages))
    for _ in range(20):
        contributions = dict.fromkeys(
            pages, sum(scores[page] for page in dangling_pages) / len(pages)
        )
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight
        scores = {
            page: 0.15 / len(pages) + 0.85 * contributions[page] for page in pages
        }
    assert_same_rows(
        collect_sorted_tuples(queries.rank_pages(spark, folder)), scores.items()
    )


def test_purchase_probability(spark, folder):
    transitions = collect_sorted_tuples(
        run_duckdb_query(folder, load_sql_definition("page_trails")),
        "page",
        "next_page",
        "buys",
    )
    view_counts, probabilities = Counter(
        page for page, _, _ in transitions
    ), defaultdict(float)
    for _ in range(20):
        previous, probabilities = probabilities, defaultdict(float)
        for page, next_page, has_purchase in transitions:
            probabilities[page] += (
                has_purchase if next_page is None else previous[next_page]
            ) / view_counts[page]
    expected = [(page, view_counts[page], probabilities[page]) for page in view_counts]
    assert_same_rows(
        collect_sorted_tuples(queries.purchase_chance_by_page(spark, folder)), expected
    )


def test_click_depth(spark, folder):
    edges = collect_sorted_tuples(
        run_duckdb_query(folder, load_sql_definition("page_transitions")),
        "from_page",
        "to_page",
    )
    assert_same_rows(
        collect_sorted_tuples(queries.click_depth(spark, folder)),
        bfs_shortest_paths(edges, "/"),
    )


@pytest.mark.parametrize("origin", ["n0", "absent"])
def test_hop_counts_handle_long_chains_and_unreachable_nodes(spark, origin):
    chain = [f"n{n}" for n in range(300)]
    extra_edges = [("n29", "n0"), ("n20", "n3"), ("n3", "b"), ("b", "n5")]
    unreachable_edges = [("x", "y"), ("y", "x"), ("y", "b")]
    edges = [
        *pairwise(chain),
        *pairwise(chain[250:100:-1]),
        ("n120", "n180"),
        *extra_edges,
        *unreachable_edges,
    ]
    result_df = graphs.compute_hop_counts(
        spark.createDataFrame(edges, "source string, target string"), origin
    )
    assert_same_rows(
        collect_sorted_tuples(result_df), bfs_shortest_paths(edges, origin)
    )


def test_connected_components_of_chain_star_and_pair(spark):
    chain = [f"c{n}" for n in Random(3).sample(range(1000), 300)]
    star = [("hub", f"s{n}") for n in range(200)]
    edges_df = spark.createDataFrame(
        [*pairwise(chain), *star, ("p", "q"), ("q", "p")],
        "source string, target string",
    )
    nodes_by_component = defaultdict(set)
    for node, component in collect_sorted_tuples(graphs.connected_components(edges_df)):
        nodes_by_component[component].add(node)
    expected = [{"p", "q"}, {node for edge in star for node in edge}, set(chain)]
    assert sorted(nodes_by_component.values(), key=len) == expected


@pytest.mark.parametrize("blocks", [None, 1, 9])
def test_top_cooccurring_items_are_exact_for_any_block_count(spark, blocks):
    rng = Random(5)
    items = ["", "a\0b", "a\0c", "\uff5e", "\U0001f45f", *(f"i{n}" for n in range(40))]
    groups = [
        items,
        *(rng.sample(items, rng.choice([1, 2, 2, 3, 4, 5, 25])) for _ in range(40)),
    ]
    pair_counts = Counter(pair for group in groups for pair in permutations(group, 2))
    expected = []
    for item in items:
        ranked = sorted(
            (-count, right)
            for (left, right), count in pair_counts.items()
            if left == item
        )
        expected += [
            (item, other_item, -neg_count, rank)
            for rank, (neg_count, other_item) in enumerate(ranked[:3], 1)
        ]
    members_df = spark.createDataFrame(
        [(n, item) for n, group in enumerate(groups) for item in group],
        ["basket", "item"],
    )
    assert_same_rows(
        collect_sorted_tuples(
            find_top_cooccurring_items(members_df, ["basket"], 3, blocks)
        ),
        expected,
    )


@pytest.mark.parametrize("count_per_item", [False, True])
def test_tiles_only_large_group_items_and_counts_each_pair_once(
    spark, monkeypatch, count_per_item
):
    rng = Random(7)
    items = ["", "\uff5e", "\U0001f45f", *(f"i{n}" for n in range(150))]
    large_group = rng.sample(items, 60)
    groups = [
        large_group,
        large_group[:40],
        *(rng.sample(items, rng.randint(1, 9)) for _ in range(400)),
    ]
    top_k_by_item = (
        {item: rng.randint(0, 30) for item in items[:-5]}
        if count_per_item
        else dict.fromkeys(items, 4)
    )
    pair_counts = Counter(pair for group in groups for pair in permutations(group, 2))
    expected = []
    for item, k in top_k_by_item.items():
        ranked = sorted(
            (-count, right)
            for (left, right), count in pair_counts.items()
            if left == item
        )
        expected += [
            (item, other_item, -neg_count, rank)
            for rank, (neg_count, other_item) in enumerate(ranked[:k], 1)
        ]

    tiled_item_counts = []

    def spy_tile_inputs(members, group):
        tiled_item_counts.append(members.select("block", "number").distinct().count())
        return tile_inputs(members, group)

    monkeypatch.setattr(cooccurrence, "tile_inputs", spy_tile_inputs)
    members_df = spark.createDataFrame(
        [(n, item) for n, group in enumerate(groups) for item in group],
        ["basket", "item"],
    )
    top_k = (
        spark.createDataFrame(list(top_k_by_item.items()), ["item", "wanted"])
        if count_per_item
        else 4
    )
    assert_same_rows(
        collect_sorted_tuples(
            find_top_cooccurring_items(members_df, ["basket"], top_k)
        ),
        expected,
    )
    assert tiled_item_counts == [len(large_group)]


def test_page_cooccurrence_ignores_nulls_and_duplicates_but_counts_all_sessions(spark):
    page_a, page_b = "/product/", "/product/2"
    rows = [
        make_event(n, user, page=page)
        for user in ("a", "", None)
        for n, page in enumerate([page_a, page_b, None, ""])
    ]
    single_event_sessions = [
        make_event(9000, "a", page=page_a),
        make_event(0, "b", page=None),
    ]
    result_df = navigation.compute_page_cooccurrence(
        events(spark, 2 * rows + single_event_sessions)
    )
    assert_same_rows(
        collect_sorted_tuples(result_df),
        [(page_a, 1, page_b, 2, 4 / 3), (page_b, 1, page_a, 2, 4 / 3)],
    )
    assert navigation.compute_page_cooccurrence(
        events(spark, single_event_sessions)
    ).isEmpty()


def test_single_group_with_all_items_is_not_quadratic(spark):
    members_df = spark.range(30_000).selectExpr(
        "0 AS basket", "format_string('%05d', id) AS item"
    )
    result_df = (
        find_top_cooccurring_items(members_df, ["basket"], 2)
        .groupBy("other_item")
        .count()
    )
    assert collect_sorted_tuples(result_df) == [
        ("00000", 29_999),
        ("00001", 29_999),
        ("00002", 2),
    ]


def test_shuffle_size_scales_linearly_with_large_group_count(spark):
    def count_shuffled_values(num_groups: int) -> int:
        members_df = (
            spark.range(num_groups * 400)
            .filter("pmod(hash(id), 2) = 0")
            .selectExpr("id", "1 AS wanted")
        )
        members_df = members_df.selectExpr(
            "id div 400 AS basket",
            "id % 4 AS block",
            "id % 400 div 4 AS number",
            "wanted",
        )
        return (
            tile_inputs(members_df, ["basket"])
            .selectExpr("sum(size(rows) + size(columns))")
            .first()[0]
        )

    assert count_shuffled_values(300) == pytest.approx(
        10 * count_shuffled_values(30), rel=0.05
    )
