"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from quayside.sources.filesystem import FileSystem

# Files can only be split at row group boundaries, and a single task may have written much of the data.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.block.row.count.limit": 250_000,
}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-process session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quayside-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory under the checkpoint directory. It is deleted when the application exits."""
    parent_dir = get_shared_folder(spark)
    return FileSystem(spark, parent_dir).make_temporary(
        parent_dir, f"quayside-{purpose}"
    )


class MaterializedResult(NamedTuple):
    """A materialized DataFrame with its row count, observed metrics and storage path."""

    rows: DataFrame
    size: int
    measures: dict[str, Any]
    folder: str


class ScratchStore:
    """Truncates lineage by writing DataFrames to Parquet, which also gives the planner accurate size statistics."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._prefix = f"quayside-{purpose}"
        self._parent = get_shared_folder(spark)
        self._files = FileSystem(spark, self._parent)

    def save(self, rows: DataFrame, **metrics: Column) -> MaterializedResult:
        """Materialize ``rows``, collecting the row count and aggregate ``metrics`` during the write."""
        path = self._files.make_temporary(self._parent, self._prefix)
        observation = Observation()
        metric_cols = (metric.alias(name) for name, metric in metrics.items())
        observed = rows.observe(observation, count("*").alias("_size"), *metric_cols)
        observed.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(path, mode="append")
        metric_values = dict(observation.get)
        return MaterializedResult(
            self._spark.read.schema(rows.schema).parquet(path),
            metric_values.pop("_size"),
            metric_values,
            path,
        )

    def discard(self, result: MaterializedResult) -> None:
        """Delete the files of a result saved by this store. Call only when nothing will read it again."""
        self._files.remove_own(result.folder)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to shared storage and return a DataFrame that reads the saved copy."""
    return ScratchStore(rows.sparkSession, purpose).save(rows).rows
