"""Additional flight reports on source data quality and airline operations.

Like the standard jobs, each reads from a folder containing the raw tables.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    dayofmonth,
    desc,
    expr,
    lit,
    month,
    nullif,
    quarter,
    split_part,
    trim,
    when,
    year,
)

from quayside.flights.queries import read_flights
from quayside.flights.reports import carrier_code, compute_delay_rates
from quayside.flights.schema import AIRPORTS, CARRIERS, FLIGHTS
from quayside.flights.table import CALENDAR_EXPRESSIONS, split_by_constraints
from quayside.functions.aggregates import count_distinct_values, rounded_ratio
from quayside.functions.dates import day_of_week
from quayside.functions.text import filled, null_to_empty
from quayside.operators.lookup import get_first_per_key, map_values
from quayside.operators.selection import limit_per_key, top_k
from quayside.sources.tables import read_source

# Maps each cancellation code to its cause.
CANCELLATION_CAUSES = {
    "A": "carrier",
    "B": "weather",
    "C": "air system",
    "D": "security",
}

_FLIGHT_COUNT = "count(*) AS flights"
_FLIGHT_KEY_COLUMNS = ("flightdate", "carrier", "origin", "dest")


def slim_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the source calendar columns and replace the 40 diversion columns with the ``diverted_to`` airports."""
    prefixes = [f"div{i}" for i in range(1, 6)]
    diverted_to = concat_ws(
        " ", *(nullif(f"{prefix}airport", lit("")) for prefix in prefixes)
    )
    diversion_cols = (
        name for name in FLIGHTS.schema.names if name.startswith(tuple(prefixes))
    )
    return (
        read_flights(spark, folder)
        .withColumn("diverted_to", diverted_to)
        .drop(*CALENDAR_EXPRESSIONS, *diversion_cols)
    )


def misfiled_calendars(spark: SparkSession, folder: str) -> DataFrame:
    """Count mismatches per year between each source calendar column and the value derived from ``flightdate``."""
    spec = replace(
        FLIGHTS,
        aliases={f"true_{name}": sql for name, sql in CALENDAR_EXPRESSIONS.items()},
    )
    mismatch_counts = (
        expr(f"count_if(NOT {name} <=> true_{name}) AS wrong_{name}")
        for name in CALENDAR_EXPRESSIONS
    )
    flights = spec.with_aliases(read_flights(spark, folder))
    return (
        flights.groupBy("true_year")
        .agg(expr(_FLIGHT_COUNT), *mismatch_counts)
        .withColumnRenamed("true_year", "year")
    )


def load_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Count flights by the ``reason`` a load would reject them. Accepted flights have an empty reason."""
    accepted, rejected = split_by_constraints(
        read_flights(spark, folder), read_source(spark, folder, CARRIERS)
    )
    outcomes = accepted.selectExpr("'' AS reason").union(rejected.select("reason"))
    return outcomes.groupBy("reason").agg(expr(_FLIGHT_COUNT))


def implausible_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Return flights whose times, route or date fail sanity checks."""
    is_implausible = """
        airtime <= 0 OR taxiout < 0 OR taxiin < 0 OR airtime > actualelapsedtime
        OR NOT crsdeptime BETWEEN 1 AND 2400 OR crsdeptime % 100 >= 60
        OR origin = dest OR (cancelled != 0 AND arrtime IS NOT NULL) OR flightdate < '1987-10-01'
    """
    detail_cols = (
        "crsdeptime",
        "arrtime",
        "taxiout",
        "airtime",
        "taxiin",
        "actualelapsedtime",
        "cancelled",
    )
    return (
        read_flights(spark, folder)
        .filter(is_implausible)
        .select("flightdate", carrier_code(), "origin", "dest", *detail_cols)
    )


def unusual_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Count records with an airline or origin code of unexpected length, or an unknown cancellation code."""
    codes = read_flights(spark, folder).select(
        *map(filled, ("reporting_airline", "origin", "cancellationcode"))
    )
    is_unusual = (
        ~col("reporting_airline").like("__")
        | ~col("origin").like("___")
        | ~col("cancellationcode").isin("", *CANCELLATION_CAUSES)
    )
    return codes.filter(is_unusual).groupBy(*codes.columns).agg(expr(_FLIGHT_COUNT))


def city_name_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize origin city names to the first listed city and state, and count spellings and flights for each."""
    raw_name = null_to_empty("origincityname")
    first_city = split_part(split_part(raw_name, lit(","), lit(1)), lit("/"), lit(1))
    normalized_name = concat(
        trim(first_city), lit(", "), trim(split_part(raw_name, lit(","), lit(2)))
    )
    grouped = read_flights(spark, folder).groupBy(normalized_name.alias("city"))
    return grouped.agg(count_distinct(raw_name).alias("spellings"), expr(_FLIGHT_COUNT))


def flight_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Count cancelled, diverted, late, early and on-time flights per year."""
    delay = coalesce("arrdelay", lit(0))
    outcome = (
        when(col("cancelled") == 1, "cancelled")
        .when(col("diverted") == 1, "diverted")
        .when(delay >= 15, "late")
        .when(delay < 0, "early")
        .otherwise("on time")
    )
    grouped = read_flights(spark, folder).groupBy(
        year("flightdate").alias("year"), outcome.alias("outcome")
    )
    return grouped.agg(expr(_FLIGHT_COUNT))


def cancellation_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Count cancellations by carrier and cause."""
    cause = map_values("cancellationcode", CANCELLATION_CAUSES, lit("unknown")).alias(
        "cause"
    )
    return (
        read_flights(spark, folder)
        .filter("cancelled = 1")
        .groupBy(carrier_code(), cause)
        .agg(expr(_FLIGHT_COUNT))
    )


def disruption_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return cancellation and diversion counts and rates by month of the year."""
    agg_exprs = (
        expr(sql)
        for flag in ("cancelled", "diverted")
        for sql in (
            f"count_if({flag} = 1) AS {flag}",
            f"avg(int({flag} <=> 1)) AS {flag}_rate",
        )
    )
    return (
        read_flights(spark, folder)
        .groupBy(month("flightdate").alias("month"))
        .agg(*agg_exprs)
    )


def traffic_by_calendar_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count total flights, weekend flights and years with flights for each calendar day."""
    daily = read_flights(spark, folder).groupBy("flightdate").count()
    date_parts = (
        quarter("flightdate").alias("quarter"),
        month("flightdate").alias("month"),
    )
    return daily.groupBy(*date_parts, dayofmonth("flightdate").alias("dayofmonth")).agg(
        F.sum("count").alias("flights"),
        F.sum(when(day_of_week("flightdate") > 5, col("count")).otherwise(0)).alias(
            "weekend_flights"
        ),
        count(year("flightdate")).alias("years"),
    )


def takeoff_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Count takeoffs by hour of the day. ``wheelsoff`` is an HHMM string; non-numeric values are skipped."""
    takeoff_time = when(
        col("wheelsoff").rlike(r"\A[0-9]{1,4}\z"), col("wheelsoff")
    ).cast("int")
    hours = read_flights(spark, folder).select(
        ((takeoff_time / 100).cast("int") % 24).alias("hour")
    )
    return hours.dropna().groupBy("hour").agg(expr(_FLIGHT_COUNT))


def days_by_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all flight dates by total departure delay in minutes, highest first."""
    grouped = read_flights(spark, folder).groupBy("flightdate")
    delay_minutes = expr("coalesce(sum(depdelayminutes), 0) AS delay_minutes")
    return grouped.agg(expr(_FLIGHT_COUNT), delay_minutes).orderBy(
        desc("delay_minutes"), "flightdate"
    )


def longest_delays(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """Return the ``k`` flights with the longest departure delays."""
    return top_k(
        _read_departure_delays(spark, folder), "depdelay", _FLIGHT_KEY_COLUMNS, k
    )


def longest_delays_per_carrier(
    spark: SparkSession, folder: str, k: int = 3
) -> DataFrame:
    """Return the ``k`` flights with the longest departure delays for each carrier."""
    return limit_per_key(
        _read_departure_delays(spark, folder),
        ["carrier"],
        [desc("depdelay"), *_FLIGHT_KEY_COLUMNS],
        k,
    )


def chronically_late_routes(
    spark: SparkSession, folder: str, min_flights: int = 5
) -> DataFrame:
    """Return routes with at least ``min_flights`` flights and more than 25% of departures delayed."""
    routes = compute_delay_rates(
        read_flights(spark, folder), filled("origin"), filled("dest")
    )
    return routes.filter(
        (col("flights") >= min_flights) & (col("delayed_pct") > 25)
    ).drop("flights", "delayed")


def time_made_up(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minutes of delay each carrier recovered by arrival on flights that departed late."""
    late_departures = read_flights(spark, folder).filter(
        "depdelay > 0 AND arrdelay IS NOT NULL"
    )
    totals = late_departures.groupBy(carrier_code()).agg(
        F.sum("depdelay").alias("left_late"), F.sum("arrdelay").alias("came_late")
    )
    return totals.selectExpr(
        "*",
        "left_late - came_late AS made_up",
        "100 * made_up / left_late AS made_up_pct",
    )


def carrier_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minimum, maximum, total and average flight distance per carrier and year."""
    agg_exprs = (
        expr(f"{function}(distance) AS {function}_miles")
        for function in ("min", "max", "sum", "avg")
    )
    grouped = read_flights(spark, folder).groupBy(
        carrier_code(), year("flightdate").alias("year")
    )
    return grouped.agg(expr(_FLIGHT_COUNT), *agg_exprs)


def cruising_speeds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average airborne speed in mph for each 250-mile distance bucket."""
    valid_flights = read_flights(spark, folder).filter("airtime > 0 AND distance > 0")
    buckets = valid_flights.groupBy(
        expr("distance - distance % 250 AS from_miles")
    ).agg(
        expr(_FLIGHT_COUNT),
        (F.sum("distance") * 60).alias("miles_times_60"),
        F.sum("airtime").alias("minutes"),
    )
    return buckets.select(
        "from_miles",
        "flights",
        rounded_ratio("miles_times_60", "minutes", 2).alias("mph"),
    )


def fleet_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact count of distinct aircraft per carrier and year."""
    with_tail_number = read_flights(spark, folder).filter("tail_number != ''")
    grouped = with_tail_number.groupBy(carrier_code(), year("flightdate").alias("year"))
    return grouped.agg(
        count_distinct_values("tail_number", exact=True).alias("aircraft")
    )


def route_network(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct routes of each carrier."""
    return (
        read_flights(spark, folder)
        .select(carrier_code(), filled("origin"), filled("dest"))
        .distinct()
    )


def airport_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare departure and arrival counts at each airport that has both. A gap suggests missing records."""
    flights = read_flights(spark, folder)
    departures = flights.groupBy(col("origin").alias("airport")).agg(
        count("*").alias("departures")
    )
    arrivals = flights.groupBy(col("dest").alias("airport")).agg(
        count("*").alias("arrivals")
    )
    return departures.join(arrivals, "airport").selectExpr(
        "*", "departures - arrivals AS gap"
    )


def airport_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Count scheduled movements (departures plus arrivals) per airport and time block."""
    flights = read_flights(spark, folder)
    movements = flights.select("origin", "deptimeblk").union(
        flights.select("dest", "arrtimeblk")
    )
    grouped = movements.toDF("airport", "time_block").groupBy(
        filled("airport"), filled("time_block")
    )
    return grouped.agg(count("*").alias("movements"))


def arrivals_by_airport_name(spark: SparkSession, folder: str) -> DataFrame:
    """Count flights per destination and look up the airport name, falling back to 'unlisted <code>'."""
    arrivals = (
        read_flights(spark, folder)
        .groupBy(null_to_empty("dest").alias("code"))
        .agg(expr(_FLIGHT_COUNT))
    )
    airport_names = get_first_per_key(
        read_source(spark, folder, AIRPORTS).filter("code != ''"),
        "code",
        ["airport_id"],
        ["name"],
    )
    return arrivals.join(airport_names, "code", "left").withColumn(
        "name", expr("coalesce(name, 'unlisted ' || code)")
    )


def _read_departure_delays(spark: SparkSession, folder: str) -> DataFrame:
    flights = read_flights(spark, folder).filter("depdelay IS NOT NULL")
    return flights.select(
        "flightdate", carrier_code(), filled("origin"), filled("dest"), "depdelay"
    )
