"""Flight table definition and loading: non-null columns, constraint checks, and sorting by date and carrier."""

from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, year
from pyspark.sql.types import StructType

from quayside.flights.schema import FLIGHTS
from quayside.functions.text import filled
from quayside.operators.lookup import join_lookup_table
from quayside.plans.combine import run_concurrently
from quayside.plans.conform import (
    violates_any_constraint,
    describe_violations,
    conform_to_schema,
    count_violations,
)
from quayside.plans.sizing import estimate_write_tasks
from quayside.plans.spec import (
    BIGINT,
    ColumnConstraint,
    nullable_schema,
    required_schema,
)
from quayside.sources.tables import COMPRESSION, read_table, write_table

# The source calendar columns are occasionally wrong and are cheap to derive.
CALENDAR_EXPRESSIONS = {
    "year": "year(flightdate)",
    "quarter": "quarter(flightdate)",
    "month": "month(flightdate)",
    "dayofmonth": "dayofmonth(flightdate)",
    "dayofweek": "weekday(flightdate) + 1",
}

# Maximum length of each code column, in UTF-8 bytes.
_COLUMN_WIDTHS = {
    "origin": 5,
    "originstate": 2,
    "originstatefips": 2,
    "dest": 5,
    "deststate": 2,
    "deststatefips": 2,
    "cancellationcode": 1,
}

# Numeric columns that allow negative values.
_SIGNED_COLUMNS = {
    "depdelay",
    "departuredelaygroups",
    "arrdelay",
    "arrivaldelaygroups",
    "crselapsedtime",
    "actualelapsedtime",
    "nasdelay",
    "divactualelapsedtime",
    "divarrdelay",
}

# Maps each null-preserving copy to its source column.
_NULLABLE_COPIES = {
    "div2airportnull": "div2airport",
    "div2airportidnull": "div2airportid",
}

_STORED_COLUMN_TYPES = {
    field.name: field.dataType
    for field in FLIGHTS.schema
    if field.name not in CALENDAR_EXPRESSIONS
}
_UNSIGNED_COLUMNS = [
    column
    for column, dtype in _STORED_COLUMN_TYPES.items()
    if dtype == BIGINT and column not in _SIGNED_COLUMNS
]
_NULLABLE_COPY_FIELDS = nullable_schema(
    **{copy: _STORED_COLUMN_TYPES[source] for copy, source in _NULLABLE_COPIES.items()}
)

TARGET_SPEC = replace(
    FLIGHTS,
    schema=StructType(
        [*required_schema(**_STORED_COLUMN_TYPES), *_NULLABLE_COPY_FIELDS]
    ),
    aliases=CALENDAR_EXPRESSIONS,
    limits=(
        *(
            ColumnConstraint(column, "too_long", f"octet_length({column}) > {width}")
            for column, width in _COLUMN_WIDTHS.items()
        ),
        *(
            ColumnConstraint(column, "negative", f"{column} < 0")
            for column in _UNSIGNED_COLUMNS
        ),
    ),
)

# Valid airlines come from a lookup table, so this constraint is checked after ``with_enum_value``.
_UNKNOWN_CARRIER = ColumnConstraint(
    "reporting_airline",
    "unknown_code",
    "reporting_airline IS NOT NULL AND enum_value IS NULL",
)
_CONSTRAINTS = (*TARGET_SPEC.limits, _UNKNOWN_CARRIER)


class LoadedFlights(NamedTuple):
    """Rows accepted into the target table, and raw rows that violate a constraint, with their ``reason``."""

    accepted: DataFrame
    rejected: DataFrame


def with_enum_value(flights_df: DataFrame, carriers_df: DataFrame) -> DataFrame:
    """Add the reporting airline's ``enum_value`` from ``carriers_df``, or null if there is no match."""
    lookup_df = carriers_df.select(col("code").alias("reporting_airline"), "enum_value")
    joined_df = join_lookup_table(
        flights_df, lookup_df, "reporting_airline", lookup_df.count()
    )
    return joined_df.select(*flights_df.columns, "enum_value")


def split_by_constraints(raw_df: DataFrame, carriers_df: DataFrame) -> LoadedFlights:
    """Return accepted rows in the target schema and rejected rows with their raw values, without writing either."""
    # The carrier is the only column whose default value can violate a constraint.
    defaulted_df = raw_df.withColumn("filed", col("reporting_airline")).fillna(
        {"reporting_airline": ""}
    )
    enriched_df = with_enum_value(defaulted_df, carriers_df)
    is_invalid = violates_any_constraint(_CONSTRAINTS)
    with_copies_df = enriched_df.withColumns(
        {copy: col(source) for copy, source in _NULLABLE_COPIES.items()}
    )
    rejection_columns = {
        "reason": describe_violations(_CONSTRAINTS),
        "reporting_airline": col("filed"),
    }
    return LoadedFlights(
        conform_to_schema(with_copies_df.filter(~is_invalid), TARGET_SPEC.schema),
        enriched_df.filter(is_invalid)
        .withColumns(rejection_columns)
        .select(*raw_df.columns, "reason"),
    )


def load_flights(
    raw_df: DataFrame, carriers_df: DataFrame, output_dir: str
) -> LoadedFlights:
    """Write valid flights to ``<output_dir>/flights`` and invalid rows to ``<output_dir>/rejected``."""
    spark = raw_df.sparkSession
    accepted_df, rejected_df = split_by_constraints(raw_df, carriers_df)
    run_concurrently(
        spark,
        [
            partial(
                write_table,
                accepted_df,
                f"{output_dir}/flights",
                TARGET_SPEC,
                tasks=estimate_write_tasks(raw_df),
            ),
            partial(
                rejected_df.hint("rebalance").write.parquet,
                f"{output_dir}/rejected",
                compression=COMPRESSION,
            ),
        ],
    )
    return LoadedFlights(
        with_enum_value(
            read_table(spark, f"{output_dir}/flights", TARGET_SPEC), carriers_df
        ),
        spark.read.schema(rejected_df.schema).parquet(f"{output_dir}/rejected"),
    )


def count_schema_violations(raw_df: DataFrame, carriers_df: DataFrame) -> DataFrame:
    """Count nulls (reported as 'missing') and constraint violations in the raw data, per column and rule."""
    not_null_constraints = [
        ColumnConstraint(column, "missing", f"{column} IS NULL")
        for column in _STORED_COLUMN_TYPES
    ]
    return count_violations(
        with_enum_value(raw_df, carriers_df), [*not_null_constraints, *_CONSTRAINTS]
    )


def compute_yearly_control_totals(flights_df: DataFrame) -> DataFrame:
    """Compute control totals per year and airline to reconcile a table with its source."""
    return flights_df.groupBy(
        year("flightdate").alias("year"), filled("reporting_airline")
    ).agg(
        count("*").alias("flights"),
        F.min("flightdate").alias("first_date"),
        F.max("flightdate").alias("last_date"),
        coalesce(F.sum("depdelay"), lit(0)).alias("depdelay_sum"),
    )
