"""Cohort retention: track which users active on a given day return on later days."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff, expr, posexplode

from quayside.functions.dates import date_literal
from quayside.operators.retention import compute_cohort_curves, retention_flags
from quayside.sources.tables import filter_date_range


def compute_user_retention(
    hits_df: DataFrame, start_date: dt.date, days: int, seen_within: int | None = None
) -> DataFrame:
    """Compute each user's daily 0/1 ``retention`` flags from ``start_date``, all 0 for users inactive on that date.

    Includes users seen within ``seen_within`` days, which defaults to ``days`` and is never less than it.
    """
    period_hits_df = filter_date_range(
        hits_df,
        "date",
        start_date,
        start_date + dt.timedelta(max(days, seen_within or 0) - 1),
    )
    day_offset = datediff("date", date_literal(start_date))
    return period_hits_df.groupBy("userid").agg(
        retention_flags(*(day_offset == day for day in range(days))).alias("retention")
    )


def compute_cohort_retention(
    hits_df: DataFrame, start_date: dt.date, days: int
) -> DataFrame:
    """Return ``compute_user_retention`` filtered to the users who were active on ``start_date``."""
    return compute_user_retention(hits_df, start_date, days).filter("retention[0] = 1")


def format_retention(retention_df: DataFrame) -> DataFrame:
    """Format each ``retention`` array as a string, such as '1011'."""
    return retention_df.withColumn(
        "retention", expr("array_join(CAST(retention AS array<string>), '')")
    )


def compute_retention_curve(
    hits_df: DataFrame, start_date: dt.date, days: int = 8
) -> DataFrame:
    """Count the ``start_date`` cohort's active ``users`` at each ``day_offset``; an empty cohort yields zeros."""
    sums_sql = ", ".join(
        f"coalesce(sum(retention[{offset}]), 0)" for offset in range(days)
    )
    curve_df = compute_user_retention(hits_df, start_date, days).selectExpr(
        f"array({sums_sql}) AS curve"
    )
    return curve_df.select(posexplode("curve").alias("day_offset", "users"))


def compute_retention_matrix(hits_df: DataFrame, days: int = 8) -> DataFrame:
    """Compute the retention curve for every ``cohort_date``, with the retention rate as ``retained``."""
    curves_df = compute_cohort_curves(hits_df, "userid", "date", days)
    exploded_df = curves_df.select(
        "*", posexplode("curve").alias("day_offset", "users")
    )
    return exploded_df.selectExpr(
        "cohort_date", "day_offset", "users", "users / curve[0] AS retained"
    )
