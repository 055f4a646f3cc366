"""Directory-based Parquet tables: sorted writes, reads with computed columns, and storage statistics."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit
from pyspark.sql.types import StructField, StructType

from quayside.functions.dates import date_literal
from quayside.functions.text import readable_size
from quayside.plans.layout import PARTITION, apply_table_layout
from quayside.plans.spec import STRING, TableSpec

COMPRESSION = "zstd"

# Column metadata key that holds the partition expression on a stored table's ``partition_id``.
_PARTITION_EXPR_KEY = "partition_by"


def read_source(spark: SparkSession, source_dir: str, spec: TableSpec) -> DataFrame:
    """Read the raw table ``<source_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(spec.schema).parquet(get_source_path(source_dir, spec))


def get_source_path(source_dir: str, spec: TableSpec) -> str:
    """Return the path of a raw table in the source directory."""
    return f"{source_dir}/{spec.name}.parquet"


def write_table(
    rows: DataFrame,
    path: str,
    spec: TableSpec,
    *,
    shuffle: bool = True,
    tasks: int | None = None,
) -> None:
    """Write rows to a new directory, partitioned and sorted per ``spec``. See ``apply_table_layout`` for options."""
    output_df = apply_table_layout(rows, spec, shuffle=shuffle, tasks=tasks)
    output_df.write.parquet(
        path,
        partitionBy=PARTITION if spec.partition_by else None,
        compression=COMPRESSION,
    )


def get_stored_schema(spec: TableSpec) -> StructType:
    """Return the declared schema, plus ``partition_id`` if the table is partitioned."""
    return (
        StructType([*spec.schema, StructField(PARTITION, STRING)])
        if spec.partition_by
        else spec.schema
    )


def read_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a stored table and add its computed columns."""
    df = spark.read.schema(get_stored_schema(spec)).parquet(path)
    if spec.partition_by:
        df = df.withMetadata(PARTITION, {_PARTITION_EXPR_KEY: spec.partition_by})
    return spec.with_aliases(df)


def filter_date_range(
    rows: DataFrame, date_col: str, start_date: dt.date, end_date: dt.date | None = None
) -> DataFrame:
    """Keep rows from ``start_date`` to ``end_date``, inclusive. Omit ``end_date`` for an open-ended range.

    Spark cannot derive a month filter from a date filter. If the rows come from ``read_table`` and are
    partitioned by the month of ``date_col``, the month filter is added explicitly to enable partition pruning.
    """
    end_date = end_date or dt.date.max
    rows = rows.filter(
        col(date_col).between(date_literal(start_date), date_literal(end_date))
    )
    partition_expr = (
        rows.schema[PARTITION].metadata.get(_PARTITION_EXPR_KEY)
        if PARTITION in rows.columns
        else None
    )
    if partition_expr == f"year({date_col}) * 100 + month({date_col})":
        month_bounds = [
            bound.year * 100 + bound.month for bound in (start_date, end_date)
        ]
        rows = rows.filter(col(PARTITION).try_cast("int").between(*month_bounds))
    return rows


def get_partition_keys(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the sorted, distinct values of the table's partition expression as ``partition_key``."""
    partition_expr = spec.partition_by or "'all'"
    return (
        rows.select(expr(partition_expr).alias("partition_key"))
        .distinct()
        .orderBy("partition_key")
    )


def compute_storage_stats(
    spark: SparkSession, path: str, spec: TableSpec, date_col: str
) -> DataFrame:
    """Compute the row count, ``date_col`` range, data file count and byte size of each partition of a stored table."""
    partition_col = col(PARTITION) if spec.partition_by else lit("all")
    file_stats_df = (
        read_table(spark, path, spec)
        .groupBy(
            partition_col.alias(PARTITION), "_metadata.file_name", "_metadata.file_size"
        )
        .agg(
            count("*").alias("row_count"),
            F.min(date_col).alias("min_date"),
            F.max(date_col).alias("max_date"),
        )
    )
    return (
        file_stats_df.groupBy(lit(spec.name).alias("table_name"), PARTITION)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("min_date").alias("min_date"),
            F.max("max_date").alias("max_date"),
            count("*").alias("files"),
            F.sum("file_size").alias("bytes"),
        )
        .withColumn("readable_size", readable_size("bytes"))
    )
