"""Product page recommendations using item-based collaborative filtering.

Every join specifies its strategy. Spark estimates the size of an exploded table from its source files, and would
otherwise collect the candidates of all users on the driver in order to broadcast them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    lit,
    sequence,
    shiftleft,
    struct,
)

from webevents.folders import materialize
from webevents.functions.measures import event_count, is_product_page
from webevents.operators.cooccurrence import find_top_cooccurring_items
from webevents.operators.ingest import filter_identified_events
from webevents.operators.ordering import (
    RangeFrame,
    Running,
    top_n_per_group,
    with_running_totals,
)
from webevents.operators.skew import join_summary


def recommend_products(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Recommend ``top_n`` unvisited product pages, ranked by ``place``, to each user who has visited at least one.

    Pages are ranked by the number of visitors they share with the user's most visited page. For a user who has visited
    ``n`` pages, the best candidates are therefore among that page's top ``n + top_n`` neighbours. The most popular
    pages fill the remaining slots, so a user gets fewer recommendations only when the catalogue is exhausted.
    """
    visits = filter_identified_events(events).filter(is_product_page())
    interactions = materialize(
        visits.groupBy("user_id", col("page").alias("item")).agg(
            event_count().alias("times")
        )
    )
    visitor_counts = interactions.groupBy("item").agg(event_count().alias("visitors"))
    top_item = F.max(struct("times", "visitors", "item"))["item"].alias("item")
    candidate_count = (event_count() + top_n).alias("wanted")
    users = materialize(
        join_summary(interactions.hint("merge"), visitor_counts, "item")
        .groupBy("user_id")
        .agg(top_item, candidate_count)
    )
    neighbours = find_top_cooccurring_items(
        interactions,
        ["user_id"],
        users.groupBy("item").agg(F.max("wanted").alias("wanted")),
    )
    candidates = (
        users.withColumn("place", explode(sequence(lit(1), "wanted")))
        .join(neighbours.hint("merge"), ["item", "place"])
        .select("user_id", col("other_item").alias("item"), "place")
        .unionByName(
            _get_popular_candidates(interactions, top_n), allowMissingColumns=True
        )
        .groupBy("user_id", "item")
        .agg(
            F.min("place").alias("closeness"),
            F.min("more_popular").alias("more_popular"),
        )
        .join(interactions.hint("merge"), ["user_id", "item"], "left_anti")
    )
    order_by = [asc_nulls_last("closeness"), asc_nulls_last("more_popular"), "item"]
    return top_n_per_group(candidates, ["user_id"], order_by, top_n).select(
        "user_id", "place", col("item").alias("page")
    )


def _get_popular_candidates(interactions: DataFrame, top_n: int) -> DataFrame:
    """Return the ``n + top_n`` most popular pages for a user with ``n`` visited pages, so at least ``top_n`` are new."""
    # A hash in the low bits breaks ties in visitor count and spreads the long tail over many slices.
    sort_key = (F.hash("item") - shiftleft(event_count(), 32)).alias("position")
    preceding_count = Running.sum(lit(1), RangeFrame.BEFORE)
    item_positions = interactions.groupBy("item").agg(sort_key).hint("merge")
    ranked_items = with_running_totals(
        item_positions, [], "position", 1 << 24, more_popular=preceding_count
    )
    candidate_ranks = interactions.groupBy("user_id").agg(
        sequence(lit(0), event_count() + (top_n - 1)).alias("ranks")
    )
    candidate_ranks = candidate_ranks.select(
        "user_id", explode("ranks").alias("more_popular")
    )
    return candidate_ranks.join(ranked_items.hint("merge"), "more_popular").select(
        "user_id", "item", "more_popular"
    )
