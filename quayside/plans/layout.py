"""Repartition and sort rows before writing, to produce few, evenly sized files that support data skipping."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    length,
    lit,
    pmod,
    replace,
    spark_partition_id,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType

from quayside.functions.text import encode_file_name
from quayside.plans.sizing import estimate_write_tasks
from quayside.plans.spec import TableSpec, quoted

PARTITION = "partition_id"

# Maximum file or directory name length on common file systems.
MAX_NAME_BYTES = 255

_TIEBREAKER = "_tie"
_TIEBREAKERS_PER_RANGE = 16
_SALT_HASH_COLUMNS = 8


def compute_salt_hash(rows: DataFrame) -> Column:
    """Hash a few columns and the input partition ID to salt rows that share a key.

    The partition ID separates identical rows in different partitions. Unlike a random salt, the result is
    deterministic across task retries.
    """
    # Exclude floats: their sums can differ in the last digit between runs.
    hash_cols = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, IntegralType | StringType)
    ]
    return xxhash64(spark_partition_id(), *map(quoted, hash_cols[:_SALT_HASH_COLUMNS]))


def spread_by_range(
    rows: DataFrame, order: Sequence[Column | str], ranges: int
) -> DataFrame:
    """Range-partition rows by ``order`` into partitions of similar size.

    Equal values cannot span partitions, so a few bits of ``compute_salt_hash`` are added as a final sort key.
    """
    salted = rows.withColumn(
        _TIEBREAKER, pmod(compute_salt_hash(rows), lit(_TIEBREAKERS_PER_RANGE * ranges))
    )
    return salted.repartitionByRange(ranges, *order, _TIEBREAKER).drop(_TIEBREAKER)


def repartition_small_scan(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a small scan whose rows are expensive to process, such as archives. Large scans are not shuffled."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    # Spark creates one split per core even for a small table, but extra splits within a row group are empty.
    return (
        rows.repartition(parallelism, key)
        if rows.rdd.getNumPartitions() < 2 * parallelism
        else rows
    )


def apply_table_layout(
    rows: DataFrame, spec: TableSpec, *, shuffle: bool = True, tasks: int | None = None
) -> DataFrame:
    """Select the table's stored columns and apply its sort order, adding ``partition_id`` if it is partitioned.

    With ``shuffle``, rows are range-partitioned across ``tasks``, so a large table partition is written in parallel.
    Without it, rows are only sorted within their current partitions, which suits input that is already clustered.
    """
    rows = spec.stored_columns(rows)
    sort_cols = [expr(key) for key in spec.sort_by]
    if spec.partition_by:
        rows = rows.withColumn(PARTITION, _build_partition_id(rows, spec.partition_by))
        sort_cols.insert(0, col(PARTITION))
    if not sort_cols:
        return rows.repartition(tasks) if tasks else rows
    if shuffle and spec.merge_by and not tasks:
        # Merged rows are expensive to count, but they are distinct, so sizing partitions by bytes works well.
        rows = rows.repartitionByRange(*sort_cols)
    elif shuffle:
        rows = spread_by_range(rows, sort_cols, tasks or estimate_write_tasks(rows))
    return rows.sortWithinPartitions(*sort_cols)


def _build_partition_id(rows: DataFrame, partition_expr: str) -> Column:
    """Build the partition directory name. The source columns stay in the files, so it need not be unique."""
    value = expr(partition_expr).cast("string")
    if isinstance(rows.selectExpr(partition_expr).schema[0].dataType, IntegralType):
        return value
    encoded = encode_file_name(value)
    max_length = MAX_NAME_BYTES - len(f"{PARTITION}=")
    # Spark escapes each '%' again, so three encoded characters can expand to five.
    within_limit = length(replace(encoded, lit("%"), lit("%25"))) <= max_length
    return when(within_limit, encoded).otherwise(
        substring(encoded, 1, max_length // 5 * 3)
    )
