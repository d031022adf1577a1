"""Hierarchical empirical Bayes priors for documents based on their site, computed with grouped aggregations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
)

from webevents.llm.steps import Store, with_group_totals

# Bounds on a parent prior's strength, in documents: weakest when each site has one class, strongest when sites agree.
WEAKEST_PRIOR, STRONGEST_PRIOR = 1.0, 1e6

# Captures the host and first path directory of a URL, with or without a scheme.
URL_PATTERN = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)[^/?#]*(?:/([^/?#]*)/)?"


def extract_host(url: Column | str) -> Column:
    """Extract the host from a URL or bare hostname, lowercased and without ``www.``."""
    return regexp_replace(lower(regexp_extract(url, URL_PATTERN, 1)), r"^www\.|\.$", "")


def extract_section(url: Column | str) -> Column:
    """Extract the first directory in a URL's path, or an empty string if there is none."""
    return regexp_extract(url, URL_PATTERN, 2)


def with_site_priors(
    df: DataFrame, levels: Sequence[str], prob_columns: Sequence[str], store: Store
) -> DataFrame:
    """Add ``prior_<column>`` for each of ``prob_columns``: its expected value given the other rows of the same site.

    ``prob_columns`` hold a row's probabilities for all classes, or are all null if it provides no evidence. ``levels``
    are nested grouping columns, from coarsest to finest; null forms its own group. Each group's mean is shrunk toward
    its parent's prior, and the first level toward the global mean. Group means are leave-one-out, so a row's evidence
    is not counted twice. ``df`` must be a materialized table with a unique ``serial`` per row.
    """
    has_evidence = isnotnull(prob_columns[0]).cast("long")
    sum_inputs = {
        f"sum_{column}": coalesce(column, lit(0.0)) for column in prob_columns
    }
    sum_of_squares = F.sum(_squared_norm(prob_columns))
    n_rows, total_ss, *totals = df.agg(
        count(prob_columns[0]), sum_of_squares, *map(F.sum, sum_inputs.values())
    ).first()
    totals = [total or 0.0 for total in totals]
    priors = {
        f"prior_{column}": lit((total + 1) / (n_rows + len(prob_columns)))
        for column, total in zip(prob_columns, totals)
    }
    result = df.withColumns(priors)
    parent_stats = (1, sum(total**2 for total in totals) / max(n_rows, 1))
    for depth in range(1, len(levels) + 1):
        group_stats = _explained_sum_of_squares(df, levels[:depth], prob_columns)
        strength, parent_stats = (
            estimate_prior_strength(parent_stats, group_stats, (n_rows, total_ss)),
            group_stats,
        )
        aggregations = {
            name: (F.sum, value)
            for name, value in {"counted": has_evidence, **sum_inputs}.items()
        }
        weight = strength + col("counted") - has_evidence
        priors = {
            f"prior_{column}": (
                strength * col(f"prior_{column}")
                + greatest(col(sum_column) - row_value, lit(0.0))
            )
            / weight
            for column, (sum_column, row_value) in zip(prob_columns, sum_inputs.items())
        }
        result = with_group_totals(result, levels[:depth], "serial", **aggregations)
        result = store(result.withColumns(priors).drop(*aggregations))
    return result


def estimate_prior_strength(
    parent_stats: tuple[int, float],
    group_stats: tuple[int, float],
    row_stats: tuple[int, float],
) -> float:
    """Estimate a parent prior's strength, in documents, as the ratio of within-group to between-group variance.

    Both variances come from a one-way ANOVA. Each argument is a (count, explained sum of squares) tuple for its level.
    """
    (n_parents, parent_ss), (n_groups, group_ss), (n_rows, total_ss) = (
        parent_stats,
        group_stats,
        row_stats,
    )
    if not n_parents < n_groups < n_rows:
        return STRONGEST_PRIOR
    within_var = (total_ss - group_ss) / (n_rows - n_groups)
    between_var = ((group_ss - parent_ss) / (n_groups - n_parents) - within_var) / (
        n_rows / n_groups
    )
    return (
        min(max(within_var / between_var, WEAKEST_PRIOR), STRONGEST_PRIOR)
        if between_var > 0
        else STRONGEST_PRIOR
    )


def _explained_sum_of_squares(
    df: DataFrame, keys: Sequence[str], prob_columns: Sequence[str]
) -> tuple[int, float]:
    """Return the number of groups and the sum of squares with each row replaced by its group mean."""
    means = [avg(column).alias(column) for column in prob_columns]
    groups = (
        df.filter(isnotnull(prob_columns[0]))
        .groupBy(*keys)
        .agg(count("*").alias("members"), *means)
    )
    return tuple(
        groups.agg(
            count("*"), F.sum(col("members") * _squared_norm(prob_columns))
        ).first()
    )


def _squared_norm(columns: Sequence[str]) -> Column:
    return sum(col(name) * col(name) for name in columns)
