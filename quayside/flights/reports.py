"""Delay and traffic reports. Each accepts raw or stored flights and scans them once.

Date parts are always derived from ``flightdate``. Null strings are treated as '' and null delays as not delayed.
"""

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    stack,
    trunc,
    when,
    year,
)

from quayside.functions.aggregates import percent, rounded_ratio
from quayside.functions.dates import date_literal, day_of_week, in_year_range
from quayside.functions.text import filled, null_to_empty
from quayside.operators.lookup import get_first_per_key
from quayside.operators.selection import limit_per_key, top_k

# An inclusive range of years, or None for all years.
YearRange = tuple[int, int] | None

# A departure counts as delayed if it is more than this many minutes late.
DELAY_THRESHOLD_MINUTES = 10
REPORT_YEARS: YearRange = (2000, 2008)

# States and territories outside the contiguous US.
_NON_CONTIGUOUS_STATES = ("AK", "HI", "PR", "VI")


def is_delayed(threshold_minutes: int = DELAY_THRESHOLD_MINUTES) -> Column:
    """Return whether the departure delay exceeds ``threshold_minutes``, or null if the delay is null."""
    return col("depdelay") > threshold_minutes


def carrier_code() -> Column:
    """Return the IATA airline code, which identifies carriers in all reports."""
    return null_to_empty("iata_code_reporting_airline").alias("carrier")


def average_monthly_flights(flights: DataFrame, output_col: str) -> DataFrame:
    """Return the average monthly flight count, excluding months with no flights."""
    # Pre-aggregate by day so that date truncation runs once per day instead of once per flight.
    daily = flights.groupBy("flightdate").count()
    monthly = daily.groupBy(trunc("flightdate", "month")).agg(
        F.sum("count").alias("count")
    )
    return monthly.agg(avg("count").alias(output_col))


def count_by_weekday(flights: DataFrame, output_col: str) -> DataFrame:
    """Count flights per ``dayofweek`` (Monday = 1), sorted by descending count."""
    weekday = day_of_week("flightdate").alias("dayofweek")
    return (
        flights.groupBy(weekday)
        .agg(count("*").alias(output_col))
        .orderBy(desc(output_col), "dayofweek")
    )


def filter_delayed_flights(
    flights: DataFrame,
    years: YearRange = REPORT_YEARS,
    threshold_minutes: int = DELAY_THRESHOLD_MINUTES,
) -> DataFrame:
    """Return the delayed departures in the given year range."""
    return flights.filter(
        in_year_range("flightdate", years) & is_delayed(threshold_minutes)
    )


def top_k_by_flight_count(
    flights: DataFrame, columns: Sequence[str], output_col: str = "flights", k: int = 10
) -> DataFrame:
    """Group by the given string columns and return the ``k`` groups with the most flights."""
    return top_k(
        flights.groupBy(*map(filled, columns)).agg(count("*").alias(output_col)),
        output_col,
        columns,
        k,
    )


def compute_delay_rates(
    flights: DataFrame,
    *group_cols: Column | str,
    threshold_minutes: int = DELAY_THRESHOLD_MINUTES,
) -> DataFrame:
    """Compute ``flights``, ``delayed`` and ``delayed_pct`` per group."""
    counts = flights.groupBy(*group_cols).agg(
        count("*").alias("flights"),
        count_if(is_delayed(threshold_minutes)).alias("delayed"),
    )
    return counts.withColumn("delayed_pct", percent("delayed", "flights"))


def rank_carriers_by_delay(flights: DataFrame, years: YearRange) -> DataFrame:
    """Compute delay rates per carrier in the given year range, sorted by descending ``delayed_pct``."""
    delay_rates = compute_delay_rates(
        flights.filter(in_year_range("flightdate", years)), carrier_code()
    )
    return delay_rates.orderBy(desc("delayed_pct"), "carrier")


def explode_by_period(
    flights: DataFrame, periods: Mapping[str, YearRange]
) -> DataFrame:
    """Emit one row per flight and matching ``period``, so that all periods can be aggregated in a single scan."""
    conditions = {
        name: in_year_range("flightdate", years) for name, years in periods.items()
    }
    labels = stack(
        lit(len(conditions)),
        *(when(condition, name) for name, condition in conditions.items()),
    )
    return (
        flights.filter(reduce(or_, conditions.values()))
        .withColumn("period", labels)
        .filter("period IS NOT NULL")
    )


def best_connected_cities(
    flights: DataFrame, periods: Mapping[str, YearRange], k: int = 10
) -> DataFrame:
    """Return the ``k`` destination cities with the most distinct origin cities in each period."""
    origin_counts = (
        explode_by_period(flights, periods)
        .groupBy("period", filled("destcityname"))
        .agg(count_distinct(null_to_empty("origincityname")).alias("origin_cities"))
    )
    return limit_per_key(
        origin_counts, ["period"], [desc("origin_cities"), "destcityname"], k
    )


def carrier_scorecard(
    flights: DataFrame,
    cutoff_date: dt.date = dt.date(2010, 1, 1),
    active_after_year: int = 1990,
    major_flight_threshold: int = 100_000,
    threshold_minutes: int = 30,
    k: int = 1_000,
) -> DataFrame:
    """Return years of service and late arrival ``rate`` per carrier for weekday flights within the contiguous US.

    Rows are sorted by descending ``rate``. ``major`` flags carriers with enough flights for the main ranking.
    """
    is_contiguous_us = ~null_to_empty("originstate").isin(
        *_NON_CONTIGUOUS_STATES
    ) & ~null_to_empty("deststate").isin(*_NON_CONTIGUOUS_STATES)
    filtered = flights.filter(
        (col("flightdate") < date_literal(cutoff_date))
        & (day_of_week("flightdate") <= 5)
        & is_contiguous_us
    )
    totals = filtered.groupBy(carrier_code()).agg(
        year(F.min("flightdate")).alias("first_year"),
        year(F.max("flightdate")).alias("last_year"),
        count("*").alias("flights"),
        count_if(col("arrdelayminutes") > threshold_minutes).alias("flights_delayed"),
    )
    scored = totals.filter(col("last_year") > active_after_year).withColumns(
        {
            "rate": rounded_ratio("flights_delayed", "flights", 2),
            "major": col("flights") > major_flight_threshold,
        }
    )
    return top_k(scored, "rate", ["carrier"], k)


def airport_delay_profile(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return each origin's traffic and delay percentage, with its name and coordinates if listed in ``airports``.

    The lookup table is joined after aggregation so that hub airports do not skew the join.
    """
    routes = compute_delay_rates(flights, filled("origin"), filled("dest"))
    origins = routes.groupBy("origin").agg(
        F.sum("flights").alias("flights"),
        count("*").alias("destinations"),
        F.sum("delayed").alias("delayed"),
    )
    airport_lookup = airports.filter("code != ''").withColumnRenamed("code", "origin")
    lookup_cols = ["name", "latitude", "longitude"]
    return origins.join(
        get_first_per_key(airport_lookup, "origin", ["airport_id"], lookup_cols),
        "origin",
        "left",
    ).select(
        "origin",
        *lookup_cols,
        "flights",
        "destinations",
        percent("delayed", "flights").alias("delayed_pct"),
    )
