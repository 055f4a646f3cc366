"""Estimate task counts from data size."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from quayside.plans.spec import quoted

# Bounds on the data size per task, in uncompressed bytes.
MIN_TASK_WORK = 1 << 20
MAX_TASK_WORK = 128 << 20
_BYTES_PER_VALUE = 8
_PARQUET_EXPANSION = 6
# The size Spark reports for a table without statistics.
_UNKNOWN_SIZE = (1 << 63) - 1


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the default parallelism, whichever is larger."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimate_task_count(spark: SparkSession, size_bytes: int) -> int:
    """Return a task count for the data size: up to one per core, or more if tasks would exceed ``MAX_TASK_WORK``."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(size_bytes / MIN_TASK_WORK)
    )
    return max(1, parallelism, math.ceil(size_bytes / MAX_TASK_WORK))


def estimate_write_tasks(df: DataFrame) -> int:
    """Estimate the task count for a sort or write. The count scales with the data, which bounds output file size.

    A plain file scan is estimated from file sizes; any other DataFrame is measured with an aggregation. By default,
    Spark coalesces range partitions by compressed size, which can send any number of identical rows to one task.
    """
    stored_bytes = _estimate_stored_bytes(df)
    if stored_bytes is not None:
        return estimate_task_count(df.sparkSession, stored_bytes * _PARQUET_EXPANSION)
    sizes_df = df.selectExpr(
        *(
            f"sum({_build_size_sql(quoted(field.name), field.dataType)})"
            for field in df.schema
        )
    )
    return estimate_task_count(
        df.sparkSession, sum(size or 0 for size in sizes_df.first())
    )


def _estimate_stored_bytes(df: DataFrame) -> int | None:
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() == "Project":
        plan = plan.child()
    size = (
        int(plan.stats().sizeInBytes())
        if plan.nodeName() == "LogicalRelation"
        else _UNKNOWN_SIZE
    )
    return size if size < _UNKNOWN_SIZE else None


def _build_size_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's in-memory size in bytes, including nested values."""
    if isinstance(data_type, StructType):
        size_exprs = [
            _build_size_sql(f"{expr}.{quoted(field.name)}", field.dataType)
            for field in data_type
        ]
    elif isinstance(data_type, ArrayType):
        size_exprs = [
            f"nvl(aggregate({expr}, 0L, (total, item) -> total + {_build_size_sql('item', data_type.elementType)}), 0)"
        ]
    elif isinstance(data_type, MapType):
        element_types = {
            "map_keys": data_type.keyType,
            "map_values": data_type.valueType,
        }
        size_exprs = [
            _build_size_sql(f"{func}({expr})", ArrayType(element_type))
            for func, element_type in element_types.items()
        ]
    else:
        size_exprs = (
            [f"nvl(octet_length({expr}), 0)"]
            if isinstance(data_type, StringType | BinaryType)
            else []
        )
    return " + ".join([f"{_BYTES_PER_VALUE}L", *size_exprs])
