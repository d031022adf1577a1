"""Analytics queries over the event archive in a data directory. Sessions time out after 30 minutes of inactivity."""

from pyspark.sql import DataFrame, SparkSession

from webevents.analytics import (
    campaigns,
    identity,
    latency,
    navigation,
    traffic,
    users,
    visits,
)
from webevents.folders import work_folder
from webevents.sinks.files import write_table
from webevents.sources.tables import read_archive


def session_gap_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare session statistics for inactivity gaps from 30 seconds to an hour, to help tune the session gap."""
    return visits.session_gap_sweep(read_archive(spark, data_dir))


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sessions open at each minute, for sizing the session stream's state."""
    return visits.concurrent_sessions(read_archive(spark, data_dir))


def tag_events_with_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each event with its session and its position within that session."""
    events = read_archive(spark, data_dir).select(
        "user_id", "event_ts", "event_type", "page"
    )
    return visits.tag_events_with_sessions(events)


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the sessions that get from a page view to the cart and on to a purchase."""
    return visits.purchase_funnel(read_archive(spark, data_dir))


def landing_and_exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landings and exits per page, with bounces, conversions and revenue per landing page."""
    return visits.compute_landing_and_exit_metrics(read_archive(spark, data_dir))


def time_on_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dwell time for each page."""
    return navigation.compute_time_on_page(read_archive(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the navigation graph of page-to-page transition frequencies."""
    return navigation.page_transitions(read_archive(spark, data_dir))


def top_paths_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 100 most common three-page paths that end in a purchase."""
    return navigation.find_top_paths_to_purchase(read_archive(spark, data_dir))


def pages_seen_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product page, find the ten others that most often co-occur in the same session."""
    return navigation.compute_page_cooccurrence(read_archive(spark, data_dir))


def rank_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's PageRank in the navigation graph."""
    return navigation.rank_pages(
        navigation.page_transitions(read_archive(spark, data_dir))
    )


def click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of observed transitions from the home page to each page."""
    return navigation.compute_click_depth(
        navigation.count_page_transitions(read_archive(spark, data_dir))
    )


def purchase_chance_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a visitor on each page goes on to purchase."""
    return navigation.compute_purchase_probability(read_archive(spark, data_dir))


def campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases and revenue to campaigns by first touch and last touch, with a one-week lookback."""
    return campaigns.campaign_attribution(read_archive(spark, data_dir))


def approx_campaign_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the user overlap between each pair of campaigns."""
    return campaigns.estimate_campaign_overlap(read_archive(spark, data_dir))


def assign_anonymous_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each anonymous event to the user seen with the same cookie within 30 minutes."""
    assigned = identity.assign_anonymous_events(read_archive(spark, data_dir))
    return assigned.select(
        "session_id", "event_ts", "event_type", "page", "assigned_user", "matched_ts"
    )


def link_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each user to their group of accounts linked by shared cookies."""
    return identity.link_identities(read_archive(spark, data_dir))


def user_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's sessions, purchases, revenue and revenue rank."""
    return users.compute_user_lifetime_value(read_archive(spark, data_dir))


def flag_automated_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag accounts with at least 30 events in a minute or a session of at least four hours."""
    return users.flag_automated_users(read_archive(spark, data_dir))


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active user counts, plus daily new users."""
    return users.active_users(read_archive(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention rates for each weekly cohort of new users."""
    return users.compute_retention_cohorts(read_archive(spark, data_dir))


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all events for a deterministic 10% sample of users and return each sampled user's totals."""
    sample = write_table(
        users.sample_users(read_archive(spark, data_dir)),
        work_folder(spark, "user-sample"),
    )
    return users.compute_user_totals(sample)


def audience_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events, users, purchases and revenue by country, device and browser, with all subtotals."""
    return traffic.compute_audience_breakdown(read_archive(spark, data_dir))


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect five-minute windows where a country's event rate exceeds four times that of the preceding hour."""
    return traffic.detect_traffic_spikes(read_archive(spark, data_dir))


def approx_unique_users_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a HyperLogLog sketch per day and page, then roll up daily, weekly and all-time unique user estimates."""
    sketches = traffic.build_daily_visitor_sketches(read_archive(spark, data_dir))
    return traffic.roll_up_unique_users(
        write_table(sketches, work_folder(spark, "visitor-sketches"))
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users, session IDs and pages that account for at least 0.5% of all events."""
    return traffic.find_heavy_hitters(read_archive(spark, data_dir))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and tail latency per page and device."""
    return latency.latency_percentiles(read_archive(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per day and country."""
    return latency.estimate_daily_latency_percentiles(read_archive(spark, data_dir))
