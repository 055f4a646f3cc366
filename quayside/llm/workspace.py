"""State shared between an operator's steps: intermediate tables and small broadcast objects."""

from collections.abc import Sequence
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession

from quayside.operators.skew import estimate_salt_factor, salted_join
from quayside.plans.scratch import MaterializedResult, ScratchStore

_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


class Workspace(ScratchStore):
    """A scratch store that deletes a table's shuffle files as soon as the table is written.

    By default Spark retains them until the next garbage collection, so shuffle files accumulate across steps.
    Recovery from executor loss starts from the materialized table and does not need them.
    """

    def save(self, rows: DataFrame, **measures: Column) -> MaterializedResult:
        conf = rows.sparkSession.conf
        original_conf = {key: conf.get(key) for key in _SPARK_CONF}
        try:
            for key, value in _SPARK_CONF.items():
                conf.set(key, value)
            return super().save(rows, **measures)
        finally:
            for key, value in original_conf.items():
                conf.set(key, value)


class CachedBroadcast:
    """A broadcast object of bounded size, deserialized once per worker and cached across tasks.

    Unlike a plain broadcast, it includes its class definitions, so executors do not need this package installed.
    """

    def __init__(self, spark: SparkSession, value: Any):
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Any:
        """This process's copy of the object, deserialized on first access."""
        cache = self._broadcast.value
        if "packed" in cache:
            cache["value"] = cloudpickle.loads(cache.pop("packed"))
        return cache["value"]


def look_up(
    table: MaterializedResult,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a materialized table to a lookup with one row per key, salting any hot keys to spread them across tasks."""
    return salted_join(
        table.rows,
        lookup_df,
        keys,
        estimate_salt_factor(table.rows, keys, table.size),
        how,
    )
