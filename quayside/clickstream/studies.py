"""Additional clickstream reports on orders, searches, devices and returning users.

Like the standard jobs, each reads from a directory containing the raw tables.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    datediff,
    dayofmonth,
    desc,
    explode,
    expr,
    floor,
    inline,
    lit,
    max_by,
    min_by,
    posexplode,
    regexp_extract_all,
    reverse,
    size,
    struct,
    transform,
    when,
)

from quayside.clickstream import funnels, sessions, table, traffic
from quayside.clickstream.queries import REPORT_DAY, read_hits
from quayside.clickstream.schema import PAGE_HITS, basket_value, on_page
from quayside.functions.aggregates import count_distinct_values
from quayside.functions.dates import (
    date_literal,
    seconds_between,
    utc_day,
    utc_hour,
    year_month,
)
from quayside.operators.ordering import number_events
from quayside.operators.overlap import compute_peak_overlap
from quayside.operators.quantiles import compute_quantiles
from quayside.operators.retention import retention_flags, sum_arrays_elementwise
from quayside.operators.sequences import PatternStep, find_sequence_matches
from quayside.operators.skew import estimate_salt_factor
from quayside.operators.totals import AggregateSpec
from quayside.plans.combine import union_all
from quayside.plans.scratch import create_scratch_folder
from quayside.sources.tables import (
    filter_date_range,
    get_partition_keys,
    get_source_path,
)


def stored_months(spark: SparkSession, folder: str) -> DataFrame:
    """List the monthly partitions that storing or exporting the hits would create."""
    return get_partition_keys(read_hits(spark, folder), PAGE_HITS)


def new_year_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Write hits partitioned by month and count daily hits in the week from the report date, pruning other months."""
    stored_hits = table.load_hits(
        spark,
        get_source_path(folder, PAGE_HITS),
        f"{create_scratch_folder(spark, 'hits')}/table",
    )
    return traffic.count_hits_by(
        filter_date_range(
            stored_hits, "date", REPORT_DAY, REPORT_DAY + dt.timedelta(6)
        ),
        "date",
    )


def hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Count hits per UTC hour, with date and month columns for rollups."""
    hourly_counts = (
        read_hits(spark, folder)
        .groupBy(utc_hour("timestamp").alias("hour"))
        .agg(count("*").alias("hits"))
    )
    return hourly_counts.select(
        year_month(utc_day("hour")).alias("month"),
        utc_day("hour").alias("date"),
        "hour",
        "hits",
    )


def daily_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct users and sessions per day."""
    hits_by_date = read_hits(spark, folder).groupBy("date")
    return hits_by_date.agg(
        count_distinct_values("userid").alias("users"),
        count_distinct_values("sessionid").alias("sessions"),
    )


def products_shown(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hit count and approximate number of distinct products shown per page type."""
    hits = read_hits(spark, folder)
    product_lines = traffic.explode_product_lines(hits, "id", keep=("path1",))
    metrics = union_all(
        [
            traffic.count_hits_by(hits, "path1"),
            product_lines.groupBy("path1").agg(
                count_distinct_values("id").alias("products")
            ),
        ]
    )
    return metrics.groupBy("path1").agg(
        F.max("hits").alias("hits"), expr("coalesce(max(products), 0) AS products")
    )


def device_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Return hit, purchase and distinct order counts, first purchase time and a sample UTM source per device type."""
    is_purchase = on_page("purchase")
    return (
        read_hits(spark, folder)
        .groupBy("device_type")
        .agg(
            count("*").alias("hits"),
            count_if(is_purchase).alias("purchases"),
            count_distinct(when(is_purchase, struct("sessionid", "timestamp"))).alias(
                "orders"
            ),
            F.min(when(is_purchase, col("timestamp"))).alias("first_purchase"),
            expr("coalesce(min(nullif(utm_source, '')), '') AS sample_source"),
        )
    )


def first_and_last_referrer(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's first and last referrer domain for sales attribution."""
    sort_key = struct("timestamp", "ref_domain")
    referrals_by_user = (
        read_hits(spark, folder).filter("ref_domain != ''").groupBy("userid")
    )
    return referrals_by_user.agg(
        min_by("ref_domain", sort_key).alias("first_referrer"),
        max_by("ref_domain", sort_key).alias("last_referrer"),
    )


def visit_calendars(spark: SparkSession, folder: str) -> DataFrame:
    """Format daily hit counts per user and month as ``day:count`` pairs, e.g. '3:12 17:1'."""
    daily_counts = read_hits(spark, folder).groupBy("userid", "date").count()
    sorted_counts = array_sort(
        collect_list(struct(dayofmonth("date").alias("day"), "count"))
    )
    visits = array_join(
        transform(
            sorted_counts, lambda visit: concat_ws(":", visit["day"], visit["count"])
        ),
        " ",
    )
    return daily_counts.groupBy("userid", year_month("date").alias("month")).agg(
        visits.alias("visits")
    )


def search_words(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize search queries and count the occurrences of each word."""
    words = regexp_extract_all("path2", lit(r"([\p{L}\p{M}\p{N}]+)"))
    search_terms = (
        read_hits(spark, folder)
        .filter(on_page("search"))
        .select(explode(words).alias("word"))
    )
    return search_terms.groupBy("word").agg(count("*").alias("searches"))


def searches_that_sold(spark: SparkSession, folder: str) -> DataFrame:
    """Find sessions where a search leads to a product with no category page in between, followed by a purchase."""
    page_types = ("search", "category", "product", "purchase")
    pattern = [PatternStep(0), PatternStep(2, directly=True), PatternStep(3)]
    hits = read_hits(spark, folder).filter(on_page(*page_types))
    return find_sequence_matches(
        hits,
        ["sessionid"],
        "timestamp",
        [on_page(page_type) for page_type in page_types],
        pattern,
    )


def browse_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Count category-to-product transitions per user and flag users who made a purchase."""
    return funnels.count_browse_transitions(read_hits(spark, folder))


def session_funnel_depths(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each session's purchase funnel depth within a 30-minute window."""
    return funnels.compute_funnel_depths(
        read_hits(spark, folder), ["sessionid"], seconds=1_800
    )


def longest_sessions(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` sessions by hit count with their entry and exit pages; these are usually crawlers."""
    return (
        sessions.get_entry_exit_pages(read_hits(spark, folder))
        .orderBy(desc("hits"), "sessionid")
        .limit(k)
    )


def pages_of_buying_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Count hits and sessions per page type for sessions with a purchase.

    Hits are pre-aggregated by session and page type, so a long session contributes only a few rows to the join.
    """
    hits = read_hits(spark, folder)
    join_keys = list(funnels.USER_SESSION_KEYS)
    purchase_sessions = hits.filter(on_page("purchase")).select(*join_keys).distinct()
    page_counts = (
        hits.groupBy(*join_keys, "path1")
        .count()
        .join(purchase_sessions, join_keys, "left_semi")
    )
    return page_counts.groupBy("path1").agg(
        F.sum("count").alias("hits"), count("*").alias("sessions")
    )


def peak_sessions_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the peak number of concurrent sessions per device type."""
    intervals = sessions.compute_session_intervals(
        read_hits(spark, folder), "device_type"
    )
    return compute_peak_overlap(
        intervals, "opened", "closed", ["device_type"]
    ).selectExpr("device_type", "peak AS peak_sessions")


def daily_peak_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's peak session concurrency and when it occurred. Sessions are split at midnight."""
    intervals = sessions.compute_session_intervals(read_hits(spark, folder), "date")
    return compute_peak_overlap(intervals, "opened", "closed", ["date"]).selectExpr(
        "date", "peak AS peak_sessions", "peak_time"
    )


def return_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the seconds between each user's consecutive session starts; null for the user's last session."""
    hits = read_hits(spark, folder)
    intervals = sessions.compute_session_intervals(hits, "userid")
    # Estimate skew from hits to avoid shuffling sessions; a user's hit count is an upper bound on their session count.
    numbered_sessions = number_events(
        intervals,
        ["userid"],
        ["opened", "sessionid"],
        estimate_salt_factor(hits, ["userid"]),
    )
    return numbered_sessions.select(
        "userid",
        "sessionid",
        "opened",
        seconds_between("opened", "next_time").alias("seconds"),
    )


def weekly_retention(spark: SparkSession, folder: str, weeks: int = 4) -> DataFrame:
    """Count users by weekly retention pattern for the cohort active in the week starting on the report date."""
    hits = filter_date_range(
        read_hits(spark, folder),
        "date",
        REPORT_DAY,
        REPORT_DAY + dt.timedelta(7 * weeks - 1),
    )
    week_offset = floor(datediff("date", date_literal(REPORT_DAY)) / 7)
    user_flags = hits.groupBy("userid").agg(
        retention_flags(*(week_offset == week for week in range(weeks))).alias("flags")
    )
    pattern = expr("array_join(CAST(flags AS array<string>), '') AS retention")
    return (
        user_flags.filter("flags[0] = 1")
        .groupBy(pattern)
        .agg(count("*").alias("users"))
    )


def retention_by_device(spark: SparkSession, folder: str, days: int = 8) -> DataFrame:
    """Compute the retention curve per device type, starting on the report date."""
    hits = filter_date_range(
        read_hits(spark, folder),
        "date",
        REPORT_DAY,
        REPORT_DAY + dt.timedelta(days - 1),
    )
    day_offset = datediff("date", date_literal(REPORT_DAY))
    user_flags = hits.groupBy("device_type", "userid").agg(
        retention_flags(*(day_offset == day for day in range(days))).alias("flags")
    )
    curves = sum_arrays_elementwise(user_flags, "flags", ["device_type"])
    return curves.select(
        "device_type", posexplode("flags").alias("day_offset", "users")
    )


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Explode purchases into one row per line item, with the order's session ID and timestamp."""
    return _read_purchases(spark, folder).select(
        "sessionid", "timestamp", inline("products")
    )


def product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute units sold and revenue in cents per product."""
    product_lines = traffic.explode_product_lines(
        _read_purchases(spark, folder), "id", "price", "quantity"
    )
    return product_lines.groupBy("id").agg(
        F.sum("quantity").alias("pieces"), expr("sum(price * quantity) AS revenue")
    )


def basket_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact quantiles of the number of line items per order, by device type."""
    basket_sizes = _read_purchases(spark, folder).select(
        "device_type", size("products.quantity").alias("lines")
    )
    return compute_quantiles(
        basket_sizes, "lines", (0.25, 0.5, 0.75, 0.95), ["device_type"]
    ).withColumnRenamed("values", "orders")


def ranked_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each order's products by descending price and format them as ``rank:id`` pairs, e.g. '1:507 2:33'."""
    sorted_products = reverse(
        array_sort(expr("transform(products, line -> struct(line.price, line.id))"))
    )
    ranked_products = transform(
        sorted_products, lambda product, index: concat_ws(":", index + 1, product["id"])
    )
    return _read_purchases(spark, folder).select(
        "sessionid", "timestamp", array_join(ranked_products, " ").alias("products")
    )


def numbered_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Number each user's orders in both chronological and reverse chronological order."""
    return _number_orders_with_totals(spark, folder).selectExpr(
        "userid",
        "timestamp",
        "cents",
        "eventnumber AS from_first",
        "orders - eventnumber + 1 AS from_latest",
    )


def orders_with_customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each order with the user's order count, total spend and first order timestamp."""
    return _number_orders_with_totals(spark, folder).drop("eventnumber", "next_time")


def _read_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return read_hits(spark, folder).filter(on_page("purchase"))


def _number_orders_with_totals(spark: SparkSession, folder: str) -> DataFrame:
    orders = _read_purchases(spark, folder).select(
        "userid", "timestamp", basket_value().alias("cents")
    )
    aggregates = {
        "orders": AggregateSpec(F.sum, lit(1)),
        "total_cents": AggregateSpec(F.sum, col("cents")),
        "customer_since": AggregateSpec(F.min, col("timestamp")),
    }
    return number_events(
        orders,
        ["userid"],
        ["timestamp", "cents"],
        estimate_salt_factor(orders, ["userid"]),
        aggregates,
    )
