"""Standard flight jobs. Each reads from a folder containing the raw tables as ``<name>.parquet``.

Jobs that write output use the cluster's shared scratch folder, then read it back to build their result.
"""

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, isnull, lit

from quayside.flights import convert, reports, table
from quayside.flights.model import DelayModel, aggregate_departure_slots
from quayside.flights.reports import REPORT_YEARS, YearRange, carrier_code
from quayside.flights.schema import AIRPORTS, CARRIERS, FLIGHT_ARCHIVES, FLIGHTS
from quayside.functions.dates import date_literal
from quayside.plans.layout import repartition_small_scan
from quayside.plans.scratch import create_scratch_folder
from quayside.sources.archives import infer_schema
from quayside.sources.csv_export import export_csv, compute_export_stats
from quayside.sources.tables import read_source


def read_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw flights table from ``folder``."""
    return read_source(spark, folder, FLIGHTS)


def avg_monthly_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average number of flights per calendar month."""
    return reports.average_monthly_flights(read_flights(spark, folder), "avg_flights")


def avg_monthly_delayed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average monthly number of departures flagged as 15 or more minutes late."""
    return reports.average_monthly_flights(
        read_flights(spark, folder).filter("depdel15 = 1"), "avg_delayed"
    )


def flights_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Count flights by day of the week."""
    return reports.count_by_weekday(read_flights(spark, folder), "flights")


def delays_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Count delayed departures by day of the week from 2000 to 2008."""
    return reports.count_by_weekday(
        reports.filter_delayed_flights(read_flights(spark, folder)), "delayed"
    )


def top_delay_airports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten origin airports with the most delayed departures from 2000 to 2008."""
    return reports.top_k_by_flight_count(
        reports.filter_delayed_flights(read_flights(spark, folder)),
        ["origin"],
        "delayed",
    )


def top_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten (origin city, destination city) pairs with the most flights."""
    return reports.top_k_by_flight_count(
        read_flights(spark, folder), ["origincityname", "destcityname"]
    )


def top_origin_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten cities with the most departures."""
    return reports.top_k_by_flight_count(
        read_flights(spark, folder), ["origincityname"]
    )


def delays_by_carrier(spark: SparkSession, folder: str, year: int = 2007) -> DataFrame:
    """Count delayed departures per carrier in ``year``, sorted by descending count."""
    delayed = reports.filter_delayed_flights(read_flights(spark, folder), (year, year))
    return (
        delayed.groupBy(carrier_code())
        .agg(count("*").alias("delayed"))
        .orderBy(desc("delayed"), "carrier")
    )


def flights_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count flights per year."""
    return (
        read_flights(spark, folder)
        .groupBy(F.year("flightdate").alias("year"))
        .agg(count("*").alias("flights"))
    )


def carrier_delay_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return delay count, flight count and delay percentage for carriers with delays, for 2007 and 2000 to 2008."""
    flights = reports.explode_by_period(
        read_flights(spark, folder), {"2007": (2007, 2007), "2000-2008": REPORT_YEARS}
    )
    delay_rates = reports.compute_delay_rates(flights, "period", carrier_code())
    return delay_rates.filter("delayed > 0").select(
        "period", "carrier", "delayed", "flights", "delayed_pct"
    )


def carrier_delay_pct(spark: SparkSession, folder: str) -> DataFrame:
    """Return each carrier's delay percentage, for all years and for 2000 to 2008."""
    flights = reports.explode_by_period(
        read_flights(spark, folder), {"all": None, "2000-2008": REPORT_YEARS}
    )
    return reports.compute_delay_rates(flights, "period", carrier_code()).select(
        "period", "carrier", "delayed_pct"
    )


def carriers_delayed_in_year(
    spark: SparkSession, folder: str, year: int = 2007
) -> DataFrame:
    """Rank carriers with at least one delay in ``year`` by delay percentage."""
    return carriers_delayed_in_years(spark, folder, (year, year))


def carriers_delayed_in_years(
    spark: SparkSession, folder: str, years: YearRange = REPORT_YEARS
) -> DataFrame:
    """Rank carriers with at least one delay in the given year range by delay percentage."""
    return reports.rank_carriers_by_delay(read_flights(spark, folder), years).filter(
        "delayed > 0"
    )


def all_time_carrier_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all carriers by delay percentage across all years."""
    return reports.rank_carriers_by_delay(read_flights(spark, folder), years=None)


def years_with_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Return the delay percentage for each year with at least one delay."""
    return (
        yearly_delay_pct(spark, folder)
        .filter("delayed > 0")
        .select("year", "delayed_pct")
    )


def yearly_delay_pct(spark: SparkSession, folder: str) -> DataFrame:
    """Return the flight count, delayed departure count and delay percentage per year."""
    return reports.compute_delay_rates(
        read_flights(spark, folder), F.year("flightdate").alias("year")
    ).orderBy("year")


def best_connected_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten destination cities with the most distinct origin cities, for 2000 to 2010 and for all years."""
    return reports.best_connected_cities(
        read_flights(spark, folder), {"2000-2010": (2000, 2010), "all": None}
    )


def all_time_best_connected(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` destination cities by distinct origin city count across all years, highest first."""
    cities = reports.best_connected_cities(
        read_flights(spark, folder), {"all": None}, k
    ).drop("period")
    return cities.orderBy(desc("origin_cities"), "destcityname")


def carrier_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return each carrier's years of service and rate of arrivals over 30 minutes late, before 2010."""
    return reports.carrier_scorecard(read_flights(spark, folder))


def airport_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each origin airport's name, coordinates, flight count, destination count and delay percentage."""
    return reports.airport_delay_profile(
        read_flights(spark, folder), read_source(spark, folder, AIRPORTS)
    )


def flight_delay_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train the delay model on flights before 2008 and score those from 2008 onwards."""
    slots = aggregate_departure_slots(read_flights(spark, folder))
    is_training = col("flightdate") < date_literal(dt.date(2008, 1, 1))
    return DelayModel.fit(slots.filter(is_training)).score(slots.filter(~is_training))


def flights_schema_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw values in each column that need a default or violate a table constraint."""
    return table.count_schema_violations(
        read_flights(spark, folder), read_source(spark, folder, CARRIERS)
    )


def flights_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer a single schema from a full scan of all monthly archives."""
    return infer_schema(
        repartition_small_scan(read_source(spark, folder, FLIGHT_ARCHIVES), "file_name")
    )


def flights_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load raw flights into the target table and read back the columns that show the load's transformations."""
    output_path = create_scratch_folder(spark, "flights")
    load_result = table.load_flights(
        read_flights(spark, folder), read_source(spark, folder, CARRIERS), output_path
    )
    return load_result.accepted.select(
        "flightdate",
        *table.CALENDAR_EXPRESSIONS,
        "reporting_airline",
        "enum_value",
        "tail_number",
        "flight_number_reporting_airline",
        "origin",
        "dest",
        "depdelay",
        "arrdelay",
        "airtime",
        "cancellationcode",
        "div2airport",
        "div2airportid",
        "div2airportnull",
        "div2airportidnull",
    )


def flights_partition_scan(
    spark: SparkSession, folder: str, year: int = 2000, month: int = 1
) -> DataFrame:
    """Write all flights partitioned by month, then count one month's flights by scanning only its partition."""
    output_path = f"{create_scratch_folder(spark, 'months')}/flights"
    convert.write_months(read_flights(spark, folder), output_path)
    return convert.read_month(spark, output_path, year, month).agg(
        lit(year).alias("year"), lit(month).alias("month"), count("*").alias("flights")
    )


def partitioned_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export all flights as gzip CSV partitioned by origin city, and return statistics for each partition."""
    output_path = create_scratch_folder(spark, "export")
    export_spec = replace(FLIGHTS, partition_by="origincityname")
    export_csv(read_flights(spark, folder), output_path, export_spec)
    return compute_export_stats(
        spark,
        output_path,
        export_spec,
        ["tail_number", "flightdate", "depdelay"],
        null_tails=count_if(isnull("tail_number")),
        empty_tails=count_if(col("tail_number") == ""),
        first_date=F.min("flightdate"),
        last_date=F.max("flightdate"),
        depdelay_sum=coalesce(F.sum("depdelay"), lit(0)),
    )
