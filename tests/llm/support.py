"""Synthetic corpus generators and pure Python reference implementations of the operators."""

import random
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = "row_key node root line lines place size block count serial part rank group start _salt a.b".split()


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from ``rows`` and add ``CONFLICTING_COLUMNS``, each set to its own name."""
    return (
        spark.createDataFrame(list(rows), schema)
        .coalesce(3)
        .withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
    )


def assert_extra_columns_preserved(rows: Sequence) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def words(
    rng: random.Random, count: int, letters: str = "abcdefghijklmnopqrstuvwxyzé"
) -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(count)]


def generate_text(rng: random.Random, count: int, **options) -> str:
    return " ".join(words(rng, count, **options))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply ``num_edits`` random word substitutions, favoring a few common words so near-duplicates share some edits."""
    tokens = text.split(" ")
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = rng.choice(["the", "of", *words(rng, 1)])
    return " ".join(tokens)


def brute_force_components[Item](
    items: Sequence[Item], has_edge: Callable[[Item, Item], bool]
) -> list[int]:
    """Return the smallest index in each item's connected component, using an all-pairs comparison."""
    roots = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if roots[i] != roots[j] and has_edge(items[i], items[j]):
            low, high = sorted((roots[i], roots[j]))
            roots = [low if root == high else root for root in roots]
    return roots


def jaccard_at_least(percent: int) -> Callable[[set, set], bool]:
    return lambda left, right: bool(left) and 100 * len(left & right) >= percent * len(
        left | right
    )
