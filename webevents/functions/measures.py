"""Shared event predicates and aggregates that keep metric definitions consistent across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    lower,
    regexp_extract,
    when,
    xxhash64,
)

from webevents.schemas import NO_CAMPAIGN, PURCHASE

PRODUCT_PREFIX = "/product/"


def has_event_type(event_type: str) -> Column:
    """Check whether the event's type is exactly ``event_type``."""
    return col("event_type") == event_type


def has_campaign() -> Column:
    """Check whether the event has a campaign other than null, empty or ``NO_CAMPAIGN``."""
    return col("campaign").isNotNull() & ~col("campaign").isin("", NO_CAMPAIGN)


def is_product_page() -> Column:
    """Check whether the event occurred on a product page."""
    return col("page").startswith(PRODUCT_PREFIX)


def extract_site_section(page_column: str = "page") -> Column:
    """Extract the first segment of the page path in lower case, such as ``/product``."""
    return lower(regexp_extract(page_column, r"/[\w-]*", 0))


def hash_user_id() -> Column:
    """Hash ``user_id`` to 64 bits for sketches, which would otherwise ignore empty strings. Nulls are preserved."""
    return when(isnotnull("user_id"), xxhash64("user_id"))


def event_count() -> Column:
    """Count all rows in the group, regardless of event type."""
    return count(lit(1))


def purchase_count() -> Column:
    """Count events whose type is exactly ``purchase``, with or without revenue."""
    return count_if(has_event_type(PURCHASE))


def first_event_time(event_type: str, time_column: str = "time_us") -> Column:
    """Return the time of the group's earliest event of type ``event_type``."""
    return F.min(when(has_event_type(event_type), col(time_column)))


def revenue_sum(amount: Column | str = "revenue") -> Column:
    """Sum revenue across all event types, treating null as zero so a group without revenue returns 0.0."""
    return F.sum(coalesce(amount, lit(0.0)))


def total(column: Column | str) -> Column:
    """Sum ``column``, returning zero instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def distinct_count(column: Column | str, exact: bool = False) -> Column:
    """Count distinct non-null values with a fixed-size HyperLogLog sketch, or exactly if ``exact`` (batch only)."""
    return count_distinct(column) if exact else approx_count_distinct(column)


def traffic_totals(count_alias: str = "events") -> list[Column]:
    """Return aggregates for the event count (aliased as ``count_alias``), ``purchases`` and ``revenue``."""
    return [
        event_count().alias(count_alias),
        purchase_count().alias("purchases"),
        revenue_sum().alias("revenue"),
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its original name."""
    return [F.sum(name).alias(name) for name in columns]
