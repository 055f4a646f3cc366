"""Convert monthly zipped CSV archives from a landing folder to Parquet partitioned by ``year=/month=``.

A run parses each new archive once, into separate files in a staging directory. It keeps the output of valid archives,
writes its log and a ready marker, and only then publishes the files. A run that fails before writing the marker
publishes nothing; one that fails afterwards is completed by the next run.
Progress is tracked per archive, so a late-arriving archive is appended to its month's existing partition.
"""

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    nullif,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StructField, StructType

from quayside.flights.reports import carrier_code, compute_delay_rates
from quayside.flights.schema import FLIGHTS
from quayside.operators.skew import spread_by_key
from quayside.plans.combine import union_all
from quayside.plans.scratch import ScratchStore
from quayside.plans.sizing import estimate_task_count
from quayside.plans.spec import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    STRING,
    nullable_schema,
    quoted,
)
from quayside.sources.archives import (
    BAD_ARCHIVE,
    BAD_CSV,
    NO_CSV,
    infer_columns,
    parse_blocks,
    unpack,
)
from quayside.sources.filesystem import FileSystem
from quayside.sources.raw_files import RawFile, list_files, create_metadata_df
from quayside.sources.tables import COMPRESSION

CONVERTED = "converted"
NO_MONTH = "no_month"
OTHER_MONTH = "other_month"

# Archive names contain a four-digit year followed by the month, e.g. flights_2020_1.zip or 2020-01-late.ZIP.
_MONTH_IN_NAME = re.compile(
    r"(?<![0-9])([0-9]{4})[_-]([0-9]+)(?:[_.-][^/]*)?\.zip\Z", re.IGNORECASE
)

# Rename the source ``year`` and ``month`` columns to avoid colliding with the partition columns.
_RENAMED_SOURCE_COLUMNS = {"year": "filed_year", "month": "filed_month"}
_MONTHLY_SCHEMA = nullable_schema(
    **{_RENAMED_SOURCE_COLUMNS.get(c.name, c.name): c.dataType for c in FLIGHTS.schema},
    year=INT,
    month=INT,
)

_ARCHIVE_MONTH_COLUMNS = ("archive_year", "archive_month")
_INFERRED_TYPES = {
    data_type.simpleString(): data_type for data_type in (BIGINT, DOUBLE, DATE, STRING)
}
_LISTING_SCHEMA = nullable_schema(
    path=STRING,
    name=STRING,
    size=BIGINT,
    number=INT,
    archive_year=INT,
    archive_month=INT,
)
_REJECTION_SCHEMA = nullable_schema(number=INT, status=STRING, detail=STRING)
_LOG_SCHEMA = nullable_schema(
    name=STRING,
    archive_year=INT,
    archive_month=INT,
    status=STRING,
    records=BIGINT,
    detail=STRING,
)


class Months(NamedTuple):
    """An inclusive range of months, with bounds given as (year, month)."""

    first: tuple[int, int]
    last: tuple[int, int]

    def contain(self, year_column: str, month_column: str) -> Column:
        """Return a predicate that is true when the year and month columns form a valid month within the range."""
        return col(month_column).between(1, 12) & expr(
            f"12L * {year_column} + {month_column} - 1"
        ).between(*self._numbers())

    def calendar(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``year`` and ``month`` in the range."""
        first, last = self._numbers()
        months = spark.range(first, last + 1, numPartitions=1)
        return months.selectExpr("int(id DIV 12) AS year", "int(id % 12 + 1) AS month")

    def _numbers(self) -> list[int]:
        return [12 * year + month - 1 for year, month in self]


REPORTED_MONTHS = Months((1987, 1), (2024, 12))


class ConversionResult(NamedTuple):
    """All converted ``flights`` and a report on all source ``archives``. Each archive has a ``records`` count, a
    ``detail`` message and a ``status``: 'converted', 'bad_archive', 'no_csv', 'bad_csv', 'no_month' (no month in the
    file name) or 'other_month' (month out of range)."""

    flights: DataFrame
    archives: DataFrame

    @property
    def left_out(self) -> DataFrame:
        """The archives that were rejected as invalid and produced no rows."""
        return self.archives.filter(~col("status").isin(CONVERTED, OTHER_MONTH))


class DelayReport(NamedTuple):
    """The ``delays`` per year and carrier, and the rejected archives excluded from them (``left_out``)."""

    delays: DataFrame
    left_out: DataFrame


def convert_archives(
    spark: SparkSession,
    source: str,
    target: str,
    months: Months | None = REPORTED_MONTHS,
) -> ConversionResult:
    """Incrementally convert the archives within ``months``, or for all months if it is ``None``.

    Columns are matched to the flights schema by name, case-insensitively; an unknown column makes an archive 'bad_csv'.
    Invalid archives are reported and retried on every run, since a valid copy may have replaced them.
    """
    fs = FileSystem(spark, target)
    target = fs.qualify(target)
    for run_id in set(fs.names(f"{target}/_ready")) - set(
        fs.names(f"{target}/_published")
    ):
        _publish(spark, fs, target, run_id)

    converted_log, (archives, num_tasks) = _read_conversion_log(
        spark, fs, target
    ), _list_archives(spark, source)
    pending, skipped_log = _split_by_month_range(
        archives.join(converted_log, "name", "left_anti"), months
    )
    records = parse_blocks(unpack(pending.repartition(num_tasks)), FLIGHTS.schema)
    columns = [
        col("record")[name].alias(_RENAMED_SOURCE_COLUMNS.get(name, name))
        for name in FLIGHTS.schema.names
    ]
    run_log = _store(fs, target, pending, records, columns, ("year", "month"))
    return ConversionResult(
        read_months(spark, target), union_all([converted_log, run_log, skipped_log])
    )


def convert_with_inferred_schema(
    spark: SparkSession, source: str, target: str
) -> ConversionResult:
    """Convert all source archives to a new table with the union of their columns, using lowercase names.

    Types are inferred from all values, and empty values become null. Partitioning by ``archive_year=/archive_month=``
    lets columns named year and month keep their names. Archives are extracted once, into the shared scratch folder.
    """
    fs = FileSystem(spark, target)
    scratch = ScratchStore(spark, "archives")
    if fs.exists(f"{target}/_ready") or fs.names(target):
        raise FileExistsError(
            f"{target} is not empty, and new archives may need other types than it has"
        )
    archives, num_tasks = _list_archives(spark, source)
    pending, skipped_log = _split_by_month_range(archives, None)
    blocks = scratch.save(unpack(pending.repartition(num_tasks)))
    inferred_columns = infer_columns(blocks.rows).orderBy("column_name").collect()
    schema = nullable_schema(
        **{
            row.column_name: _INFERRED_TYPES[row.inferred_type]
            for row in inferred_columns
        }
    )

    def to_output_column(field: StructField) -> Column:
        value = col("record")[field.name]
        return (nullif(value, lit("")) if field.dataType == STRING else value).alias(
            field.name
        )

    # Parquet requires at least one column, so use a placeholder if the inferred schema is empty.
    schema = schema if schema.names else nullable_schema(empty=STRING)
    records = parse_blocks(blocks.rows, schema)
    run_log = _store(
        fs,
        fs.qualify(target),
        pending,
        records,
        list(map(to_output_column, schema)),
        _ARCHIVE_MONTH_COLUMNS,
    )
    scratch.discard(blocks)
    table_schema = StructType(
        [*schema, *(_LISTING_SCHEMA[name] for name in _ARCHIVE_MONTH_COLUMNS)]
    )
    return ConversionResult(
        read_months(spark, target, table_schema), run_log.union(skipped_log)
    )


def archives_to_delay_report(
    spark: SparkSession, source: str, target: str
) -> DelayReport:
    """Convert the source archives for all months and compute delay rates from the partitioned output."""
    conversion = convert_archives(spark, source, target, months=None)
    return DelayReport(
        compute_delay_rates(conversion.flights, "year", carrier_code()),
        conversion.left_out,
    )


def summarize_months(
    conversion: ConversionResult, months: Months = REPORTED_MONTHS
) -> DataFrame:
    """Return archive counts by status, flight count and total departure delay per month in range, even if empty."""
    statuses = (CONVERTED, BAD_ARCHIVE, NO_CSV, BAD_CSV)
    archive_metrics = conversion.archives.selectExpr(
        "archive_year AS year",
        "archive_month AS month",
        *(f"int(status = '{s}') AS {s}" for s in statuses),
    )
    flight_metrics = conversion.flights.selectExpr(
        "year", "month", "1 AS flights", "depdelay AS depdelay_sum"
    )
    metrics = union_all(
        [months.calendar(flight_metrics.sparkSession), archive_metrics, flight_metrics]
    )
    sums = (
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in (*statuses, "flights", "depdelay_sum")
    )
    return (
        metrics.filter(months.contain("year", "month"))
        .groupBy("year", "month")
        .agg(*sums)
    )


def profile_columns_by_year(df: DataFrame) -> DataFrame:
    """Profile an inferred-schema table per ``year`` and column: type, non-null count (``filled``) and sum (``total``)."""

    def build_column_stats(field: StructField) -> Column:
        value = col(quoted(field.name))
        data_type = field.dataType
        total = (
            F.sum(value.cast("double"))
            if isinstance(data_type, NumericType)
            else lit(None)
        )
        return struct(
            lit(field.name).alias("column_name"),
            lit(data_type.simpleString()).alias("stored_type"),
            count(value).alias("filled"),
            coalesce(total, lit(0.0)).alias("total"),
        )

    column_stats = array(
        *map(build_column_stats, df.drop(*_ARCHIVE_MONTH_COLUMNS).schema)
    ).alias("columns")
    return (
        df.groupBy(col("archive_year").alias("year"))
        .agg(column_stats)
        .select("year", inline("columns"))
    )


def write_months(flights: DataFrame, target: str) -> None:
    """Write raw flights to a new path, partitioned by flight year and month. Large months are split across files."""
    partition_columns = {"year": F.year("flightdate"), "month": F.month("flightdate")}
    repartitioned = spread_by_key(
        flights.withColumnsRenamed(_RENAMED_SOURCE_COLUMNS).withColumns(
            partition_columns
        ),
        list(partition_columns),
    )
    repartitioned.write.parquet(
        target, partitionBy=list(partition_columns), compression=COMPRESSION
    )


def read_months(
    spark: SparkSession, target: str, schema: StructType = _MONTHLY_SCHEMA
) -> DataFrame:
    """Read all monthly flight partitions, deriving the year and month from the partition paths."""
    if not FileSystem(spark, target).names(target):
        return create_metadata_df(spark, [], schema)
    return spark.read.schema(schema).parquet(target)


def read_month(spark: SparkSession, target: str, year: int, month: int) -> DataFrame:
    """Read a single monthly partition without listing the other partitions."""
    partition_path = f"{target}/year={year}/month={month}"
    if not FileSystem(spark, target).exists(partition_path):
        return create_metadata_df(spark, [], _MONTHLY_SCHEMA)
    return (
        spark.read.schema(_MONTHLY_SCHEMA)
        .option("basePath", target)
        .parquet(partition_path)
    )


def _list_archives(spark: SparkSession, source: str) -> tuple[DataFrame, int]:
    """Return a numbered listing of ZIP files under ``source`` with their parsed months, and an estimated task count."""

    def parse_year_month(file: RawFile) -> Sequence[int | None]:
        match = _MONTH_IN_NAME.search(file.name)
        return (
            [int(group) for group in match.groups()]
            if match and len(match[2]) <= 2
            else [None, None]
        )

    zip_files = [
        file for file in list_files(spark, source) if file.name.lower().endswith(".zip")
    ]
    listing = create_metadata_df(
        spark,
        (
            (*file, number, *parse_year_month(file))
            for number, file in enumerate(zip_files)
        ),
        _LISTING_SCHEMA,
    )
    return listing, estimate_task_count(spark, sum(file.work for file in zip_files))


def _split_by_month_range(
    archives: DataFrame, months: Months | None
) -> tuple[DataFrame, DataFrame]:
    """Return the archives within the month range, and log entries for the skipped ones."""
    has_month = isnotnull("archive_year")
    in_range = (
        has_month & months.contain(*_ARCHIVE_MONTH_COLUMNS) if months else has_month
    )
    log_columns = {
        "status": when(has_month, OTHER_MONTH).otherwise(NO_MONTH),
        "records": lit(0).cast("long"),
        "detail": when(has_month, "").otherwise("the name holds no year and month"),
    }
    return archives.filter(in_range), archives.filter(~in_range).withColumns(
        log_columns
    ).select(*_LOG_SCHEMA.names)


def _read_conversion_log(spark: SparkSession, fs: FileSystem, target: str) -> DataFrame:
    log_paths = [
        f"{target}/_runs/{run_id}/log" for run_id in fs.names(f"{target}/_ready")
    ]
    return (
        spark.read.schema(_LOG_SCHEMA).parquet(*log_paths)
        if log_paths
        else create_metadata_df(spark, [], _LOG_SCHEMA)
    )


def _store(
    fs: FileSystem,
    target: str,
    archives: DataFrame,
    records: DataFrame,
    columns: list[Column],
    partition_keys: Sequence[str],
) -> DataFrame:
    """Stage the records' ``columns`` partitioned by ``partition_keys``, publish the output of valid
    archives, and return a log entry for every archive."""
    spark = archives.sparkSession
    run_id = uuid.uuid4().hex
    observation = Observation()
    # Files are moved by name, so the driver needs the rejected archives. They are a subset of the file listing.
    rejections_agg = collect_set(
        when(isnotnull("objection"), struct("number", "objection.*"))
    ).alias("objections")
    partition_columns = dict(
        zip([*partition_keys, "archive_number"], [*_ARCHIVE_MONTH_COLUMNS, "number"])
    )
    valid_records = records.observe(observation, rejections_agg).filter(
        "objection IS NULL"
    )
    with fs.staging(target) as staging_dir:
        output_df = valid_records.select(
            *columns,
            *(col(source).alias(key) for key, source in partition_columns.items()),
        )
        output_df.write.parquet(
            staging_dir, "append", list(partition_columns), COMPRESSION
        )
        rejections = observation.get["objections"]
        staged_df = (
            spark.read.schema(output_df.schema)
            .parquet(staging_dir)
            .selectExpr("archive_number AS number")
        )
        log = ScratchStore(spark, "archives").save(
            _entries(
                archives,
                staged_df,
                create_metadata_df(spark, rejections, _REJECTION_SCHEMA),
            )
        )
        _move_to_month_partitions(
            spark,
            fs,
            staging_dir,
            f"{target}/_runs/{run_id}/data",
            {rejection.number for rejection in rejections},
        )
    if log.size > len({rejection.number for rejection in rejections}):
        log.rows.filter(col("status") == CONVERTED).write.parquet(
            f"{target}/_runs/{run_id}/log"
        )
        fs.write_text(f"{target}/_ready/{run_id}", "")
        _publish(spark, fs, target, run_id)
    return log.rows


def _entries(
    archives: DataFrame, staged_df: DataFrame, rejections: DataFrame
) -> DataFrame:
    rejection_per_archive = rejections.groupBy("number").agg(
        F.min(struct("status", "detail")).alias("objection")
    )
    return (
        archives.join(rejection_per_archive, "number", "left")
        .join(staged_df.groupBy("number").count(), "number", "left")
        .selectExpr(
            "name",
            *_ARCHIVE_MONTH_COLUMNS,
            f"coalesce(objection.status, '{CONVERTED}') AS status",
            "IF(objection IS NULL, coalesce(count, 0), 0) AS records",
            "coalesce(objection.detail, '') AS detail",
        )
    )


def _move_to_month_partitions(
    spark: SparkSession,
    fs: FileSystem,
    staging_dir: str,
    data_dir: str,
    rejected_numbers: set[int],
) -> None:
    """Move staged files from per-archive directories into monthly partitions, skipping rejected archives."""
    moves = {}
    for file in list_files(spark, staging_dir):
        if file.name.endswith(".parquet"):
            month_dir, archive_dir, file_name = file.name.rsplit("/", 2)
            if (
                archive_number := int(archive_dir.partition("=")[2])
            ) not in rejected_numbers:
                moves[file.path] = (
                    f"{data_dir}/{month_dir}/{archive_number}-{file_name}"
                )
    for partition_path in {path.rpartition("/")[0] for path in moves.values()}:
        fs.make_folder(partition_path)
    fs.rename_all(moves.items())


def _publish(spark: SparkSession, fs: FileSystem, target: str, run_id: str) -> None:
    """Move a ready run's remaining files into the target. A new monthly partition is published in a single rename."""
    data_dir = f"{target}/_runs/{run_id}/data"
    pending_paths = [
        file.name
        for file in list_files(spark, data_dir)
        if file.name.endswith(".parquet")
    ]
    # Rename at the highest level missing from the target: year directory, month directory or file.
    for depth in (1, 2, 3):
        prefixes = {"/".join(path.split("/")[:depth]) for path in pending_paths}
        missing_prefixes = {
            prefix for prefix in prefixes if not fs.exists(f"{target}/{prefix}")
        }
        fs.rename_all(
            (f"{data_dir}/{prefix}", f"{target}/{prefix}")
            for prefix in missing_prefixes
        )
        pending_paths = [
            path
            for path in pending_paths
            if "/".join(path.split("/")[:depth]) not in missing_prefixes
        ]
    fs.write_text(f"{target}/_published/{run_id}", "")
