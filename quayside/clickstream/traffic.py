"""Traffic, product and active user reports. Distinct counts are approximate unless ``exact`` is set."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    date_add,
    datediff,
    expr,
    hll_union_agg,
    inline,
    when,
)

from quayside.clickstream.schema import on_page
from quayside.functions.aggregates import (
    count_distinct_values,
    distinct_sketch,
    estimate_cardinality,
)
from quayside.functions.dates import date_literal, day_of_week
from quayside.operators.selection import top_k
from quayside.plans.combine import union_all
from quayside.sources.tables import filter_date_range

# Lookback window for each active user metric, in days before the reporting date.
_ACTIVITY_LOOKBACK_DAYS = {
    "users_today": 0,
    "users_last_week": 7,
    "users_last_month": 30,
}


def overview(hits: DataFrame, exact: bool = False) -> DataFrame:
    """Return the overall date range and the hit, user and session counts."""
    return hits.agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        count("*").alias("hits"),
        count_distinct_values("userid", exact).alias("users"),
        count_distinct_values("sessionid", exact).alias("sessions"),
    )


def profile(hits: DataFrame, exact: bool = False) -> DataFrame:
    """Count hits and distinct users, sessions, IPs, user agents, logins, products and categories, with the time range."""
    id_columns = {
        "users": "userid",
        "sessions": "sessionid",
        "ips": "ip_hash",
        "agents": "useragentid",
        "logins": "external_userid",
    }
    hit_stats = hits.agg(
        count("*").alias("hits"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        *(
            count_distinct_values(column, exact).alias(name)
            for name, column in id_columns.items()
        ),
    )
    product_stats = explode_product_lines(hits, "id", "category").agg(
        count_distinct_values("id", exact).alias("products"),
        count_distinct_values("category", exact).alias("categories"),
    )
    combined_stats = union_all([hit_stats, product_stats])
    return combined_stats.agg(
        *(F.max(column).alias(column) for column in combined_stats.columns)
    )


def count_hits_by(hits: DataFrame, column: str) -> DataFrame:
    """Count hits for each value of ``column``."""
    return hits.groupBy(column).agg(count("*").alias("hits"))


def page_type_profile(hits: DataFrame, exact: bool = False) -> DataFrame:
    """Count hits, subpages and users per page type, with the minimum non-empty subpage as a sample."""
    return hits.groupBy("path1").agg(
        count("*").alias("hits"),
        count_distinct_values("path2", exact).alias("subpages"),
        expr("coalesce(min(nullif(path2, '')), '')").alias("sample_subpage"),
        count_distinct_values("userid", exact).alias("users"),
    )


def explode_product_lines(
    hits: DataFrame, *fields: str, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Explode hits into one row per product, reading only the given ``fields`` of the products array."""
    return hits.select(
        *keep,
        inline(arrays_zip(*(col(f"products.{name}").alias(name) for name in fields))),
    )


def get_top_purchased_categories(hits: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` categories by purchased product lines, with their price ranges."""
    purchased_lines = explode_product_lines(
        hits.filter(on_page("purchase")), "category", "price"
    )
    category_stats = purchased_lines.groupBy("category").agg(
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        count("*").alias("lines"),
    )
    return top_k(category_stats, "lines", ["category"], k)


def summarize_category_sales(hits: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` categories by distinct purchases, with price range and product count over all page views.

    The two exact distinct counts are computed separately. In a single aggregation, Spark would duplicate every
    product line before the shuffle, even though few of them are purchases.
    """
    product_prices = (
        explode_product_lines(hits, "category", "id", "price")
        .groupBy("category", "id")
        .agg(F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    )
    purchases = explode_product_lines(
        hits.filter(on_page("purchase")), "category", keep=("sessionid", "timestamp")
    )
    category_stats = (
        union_all([product_prices, purchases.distinct()])
        .groupBy("category")
        .agg(
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
            count("id").alias("products"),
            count("sessionid").alias("sales"),
        )
    )
    return top_k(category_stats, "sales", ["category"], k)


def count_purchases_by_weekday(hits: DataFrame) -> DataFrame:
    """Count purchase hits per ``week_day`` (Monday = 1)."""
    by_weekday = hits.filter(on_page("purchase")).groupBy(
        day_of_week("date").alias("week_day")
    )
    return by_weekday.agg(count("*").alias("purchases")).orderBy("week_day")


def active_users(
    hits: DataFrame, anchor: dt.date, until: dt.date | None = None, exact: bool = False
) -> DataFrame:
    """Count distinct users on the ``anchor`` date and in the windows starting 7 and 30 days before it.

    Both windows include hits after ``anchor`` unless ``until`` excludes them.
    """
    age_days = datediff(date_literal(anchor), "date")
    recent_hits = filter_date_range(
        hits,
        "date",
        anchor - dt.timedelta(max(_ACTIVITY_LOOKBACK_DAYS.values())),
        until,
    )
    return recent_hits.agg(
        *(
            count_distinct_values(
                when(age_days <= days if days else age_days == 0, col("userid")), exact
            ).alias(name)
            for name, days in _ACTIVITY_LOOKBACK_DAYS.items()
        )
    )


def estimate_rolling_active_users(hits: DataFrame) -> DataFrame:
    """Estimate rolling daily, weekly and monthly active users as of each date.

    One HLL sketch is built per day, and the sketches, rather than the raw hits, are exploded across the following days.
    """
    daily_sketches = hits.groupBy("date").agg(distinct_sketch("userid").alias("users"))
    exploded = daily_sketches.selectExpr(
        "*", f"explode(sequence(0, {max(_ACTIVITY_LOOKBACK_DAYS.values())})) AS age"
    )
    estimates = (
        estimate_cardinality(
            hll_union_agg(when(col("age") <= days, col("users")))
        ).alias(name)
        for name, days in _ACTIVITY_LOOKBACK_DAYS.items()
    )
    rolling_counts = exploded.groupBy(date_add("date", "age").alias("date")).agg(
        *estimates, F.min("age").alias("age")
    )
    return rolling_counts.filter("age = 0").drop("age")
