"""Standard clickstream jobs. Each reads from a directory containing ``page_hits.parquet``."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from quayside.clickstream import cohorts, funnels, sessions, table, traffic
from quayside.clickstream.schema import PAGE_HITS, on_page
from quayside.operators import selection
from quayside.plans.scratch import create_scratch_folder
from quayside.sources.tables import filter_date_range, read_source, get_source_path

# Reference date for date-based reports, chosen to cover the New Year traffic peak.
REPORT_DAY = dt.date(2017, 1, 1)


def read_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw page hits table from the source directory."""
    return read_source(spark, folder, PAGE_HITS)


def traffic_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date range, hit count, and approximate user and session counts."""
    return traffic.overview(read_hits(spark, folder))


def traffic_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hit count, time range and approximate distinct count of each ID column."""
    return traffic.profile(read_hits(spark, folder))


def hits_by_page_type(spark: SparkSession, folder: str) -> DataFrame:
    """Count hits by page type."""
    return traffic.count_hits_by(read_hits(spark, folder), "path1")


def hits_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """Count hits by device type."""
    return traffic.count_hits_by(read_hits(spark, folder), "device_type")


def page_type_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hit count, a sample subpage, and approximate subpage and user counts per page type."""
    return traffic.page_type_profile(read_hits(spark, folder))


def top_referrers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 30 referrer domains by hit count."""
    return selection.top_k(
        traffic.count_hits_by(read_hits(spark, folder), "ref_domain"),
        "hits",
        ["ref_domain"],
        30,
    )


def purchased_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 categories by number of purchased line items."""
    return traffic.get_top_purchased_categories(read_hits(spark, folder))


def category_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 categories by number of distinct purchases."""
    return traffic.summarize_category_sales(read_hits(spark, folder))


def purchases_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Count purchases by day of the week."""
    return traffic.count_purchases_by_weekday(read_hits(spark, folder))


def active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate active users on the report date, since 7 days before it and since 30 days before it."""
    return traffic.active_users(read_hits(spark, folder), REPORT_DAY)


def rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users for each date."""
    return traffic.estimate_rolling_active_users(read_hits(spark, folder))


def sampled_users(spark: SparkSession, folder: str) -> DataFrame:
    """Count hits and sessions per user for a deterministic 10% sample of users."""
    sampled_hits = selection.sample_by_key(read_hits(spark, folder), "userid", 0.1)
    return sampled_hits.groupBy("userid").agg(
        count("*").alias("hits"), count_distinct("sessionid").alias("sessions")
    )


def first_buying_session_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hits of the purchasing session with the lowest ID, ordered by time."""
    hits = read_hits(spark, folder)
    return sessions.get_session_trace(
        hits, hits.filter(on_page("purchase")).agg(F.min("sessionid")).first()[0]
    )


def session_event_context(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each hit with its event number, time on page, and the session's event count and order ID."""
    return sessions.add_event_context(read_hits(spark, folder))


def time_on_page_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate time-on-page quantiles per page type."""
    return sessions.estimate_time_on_page_quantiles(read_hits(spark, folder))


def session_entry_exit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the entry page, exit page and hit count of each session."""
    return sessions.get_entry_exit_pages(read_hits(spark, folder))


def top_exit_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 exit pages by session count."""
    return sessions.get_top_exit_pages(read_hits(spark, folder))


def peak_concurrent_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the peak number of concurrent sessions and when it occurred."""
    return sessions.peak_sessions(read_hits(spark, folder))


def peak_concurrency_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return the overall time range and the timestamp of peak session concurrency."""
    return peak_concurrent_sessions(spark, folder).select(
        "first_time", "last_time", "peak_time"
    )


def hourly_peak_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute peak concurrency by session start hour for the three days starting on the report date."""
    hits = filter_date_range(
        read_hits(spark, folder), "date", REPORT_DAY, REPORT_DAY + dt.timedelta(2)
    )
    return sessions.compute_hourly_peak_sessions(hits)


def checkout_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first checkout and first purchase timestamps of each session that has either event."""
    return funnels.get_checkout_times(read_hits(spark, folder))


def checkout_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quantiles of the time from first checkout to first purchase."""
    return funnels.compute_checkout_duration_quantiles(read_hits(spark, folder))


def purchase_before_checkout(spark: SparkSession, folder: str) -> DataFrame:
    """Find sessions whose first purchase precedes their first checkout."""
    return funnels.find_purchases_before_checkout(read_hits(spark, folder))


def purchase_before_checkout_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Return all hits of sessions whose first purchase precedes their first checkout."""
    hits = read_hits(spark, folder)
    return sessions.trace_sessions(hits, funnels.find_purchases_before_checkout(hits))


def repeat_checkout_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Find sessions that go back from checkout to a product page before purchasing."""
    return funnels.find_repeat_checkout_sessions(read_hits(spark, folder))


def repeat_checkout_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Return all hits of repeat-checkout sessions that have fewer than 20 hits."""
    hits = read_hits(spark, folder)
    return sessions.trace_sessions(
        hits, funnels.find_repeat_checkout_sessions(hits, fewer_hits_than=20)
    )


def fast_clicker_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Return all hits of sessions that complete the purchase funnel within ten seconds."""
    hits = read_hits(spark, folder)
    return sessions.trace_sessions(hits, funnels.find_bot_sessions(hits))


def browse_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quartiles of category-to-product transitions per user, for buyers and non-buyers."""
    return funnels.compute_browse_quantiles(read_hits(spark, folder))


def buyer_browse_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quartiles of category-to-product transitions for users with at least one purchase."""
    return browse_quantiles(spark, folder).filter("buyer").drop("buyer")


def nonbuyer_browse_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quartiles of category-to-product transitions for users with no purchases."""
    return browse_quantiles(spark, folder).filter("NOT buyer").drop("buyer")


def purchase_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count users who reach each step of the purchase funnel within five minutes."""
    return funnels.purchase_funnel(read_hits(spark, folder))


def campaign_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate session funnel counts and revenue by landing campaign."""
    return funnels.compute_campaign_funnel(read_hits(spark, folder))


def cohort_user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return four days of retention flags for each user active on the report date."""
    return cohorts.format_retention(
        cohorts.compute_cohort_retention(read_hits(spark, folder), REPORT_DAY, days=4)
    )


def user_retention_from(spark: SparkSession, folder: str) -> DataFrame:
    """Return eight days of retention flags from the report date for each user active in the first 11 days."""
    return cohorts.format_retention(
        cohorts.compute_user_retention(
            read_hits(spark, folder), REPORT_DAY, days=8, seen_within=11
        )
    )


def retention_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the eight-day retention curve for users active on the report date."""
    return cohorts.compute_retention_curve(read_hits(spark, folder), REPORT_DAY)


def cohort_retention_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the eight-day retention curve for each daily cohort."""
    return cohorts.compute_retention_matrix(read_hits(spark, folder))


def hits_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load raw hits into a table in the shared scratch directory and summarize each monthly partition."""
    target_path = f"{create_scratch_folder(spark, 'hits')}/{PAGE_HITS.name}"
    return table.summarize_monthly_partitions(
        table.load_hits(spark, get_source_path(folder, PAGE_HITS), target_path)
    )
