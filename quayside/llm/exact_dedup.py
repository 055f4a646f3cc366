"""Sort-based exact deduplication of document text.

Normalised texts are range-partitioned on sampled boundaries, Spark's external sort makes duplicates adjacent,
and a single scan compares consecutive texts byte for byte. The id is the last part of the partition key, so a
large duplicate group is spread across tasks to avoid skew. A split group can only form the first or last run of
a partition, so only those two runs per partition need to be merged.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    regexp_replace,
    sha2,
    spark_partition_id,
    struct,
    substring,
)

from quayside.llm.corpus import select_text_columns
from quayside.llm.workspace import Workspace
from quayside.plans.layout import spread_by_range
from quayside.plans.sizing import get_shuffle_partitions

# Range boundaries are collected on the driver, so they must stay short regardless of text length. Texts that share
# a prefix of this many bytes, such as a common header, are distinguished by their digest.
SPLITTER_BYTES = 32

# Matches any whitespace run except a single space, which is already normalised.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"
_RUN_SCHEMA = "doc_id long, part int, text_sha256 string, keep_id long, group_size long, kept boolean, edge_text binary"


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space and return the UTF-8 bytes."""
    return regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ").cast("binary")


def find_exact_duplicates(docs_df: DataFrame, ranges: int | None = None) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the normalised text) per row.

    Among rows with the same normalised text, the one with the smallest id is kept. Null text is treated as empty.
    Fully identical rows are also duplicates: each counts towards ``group_size``, and at most one is marked ``kept``.
    Rows with a null id are dropped, other columns are ignored, and empty input produces an empty result.
    """
    spark = docs_df.sparkSession
    keyed_df = (
        select_text_columns(docs_df)
        .select("doc_id", normalise_whitespace(col("text")).alias("text"))
        .withColumns(
            {
                "head": substring("text", 1, SPLITTER_BYTES),
                "text_sha256": sha2("text", 256),
            }
        )
    )
    sorted_df = (
        spread_by_range(
            keyed_df,
            ["head", "text_sha256", "doc_id"],
            ranges or get_shuffle_partitions(spark),
        )
        .sortWithinPartitions("head", "text_sha256", "text", "doc_id")
        .select("doc_id", spark_partition_id().alias("part"), "text_sha256", "text")
    )
    runs_df = (
        Workspace(spark, "exact-dedup")
        .save(sorted_df.mapInArrow(_find_duplicate_runs, _RUN_SCHEMA))
        .rows
    )
    # Safe to broadcast: at most two small rows per partition.
    joined_df = runs_df.join(
        broadcast(_merge_boundary_runs(runs_df)),
        ["part", "text_sha256", "keep_id"],
        "left",
    )
    return joined_df.select(
        "doc_id",
        coalesce("first.keep_id", "keep_id").alias("keep_id"),
        coalesce("whole_size", "group_size").alias("group_size"),
        (col("kept") & coalesce(col("first.part") == col("part"), lit(True))).alias(
            "kept"
        ),
        "text_sha256",
    )


def _merge_boundary_runs(runs_df: DataFrame) -> DataFrame:
    """For each run at a partition boundary, return the ``first`` run with the same text and the total group size."""
    text_window = Window.partitionBy("edge_text")
    return runs_df.filter(col("edge_text").isNotNull()).select(
        "part",
        "text_sha256",
        "keep_id",
        F.min(struct("keep_id", "part")).over(text_window).alias("first"),
        F.sum("group_size").over(text_window).alias("whole_size"),
    )


def _find_duplicate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find runs of equal texts in a sorted partition, buffering the current run's ids and one copy of its text."""
    buffer = []
    current_text = None
    is_first_run = True
    for batch in filter(len, batches):
        texts = batch["text"]
        rows = batch.drop_columns("text")
        run_starts = (
            np.flatnonzero(
                pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
            )
            + 1
        )
        if not buffer:
            current_text = texts[0].as_py()
        elif current_text != texts[0].as_py():
            run_starts = np.insert(run_starts, 0, 0)
        if len(run_starts):
            yield _label_runs(
                [*buffer, rows[: run_starts[0]]],
                [0],
                current_text if is_first_run else None,
            )
            if len(run_starts) > 1:
                yield _label_runs(
                    [rows[run_starts[0] : run_starts[-1]]],
                    run_starts[:-1] - run_starts[0],
                    None,
                )
            buffer = [rows[run_starts[-1] :]]
            current_text = texts[-1].as_py()
            is_first_run = False
        else:
            # Copy the rows, since a batch's columns share memory and would keep its texts from being freed.
            buffer.append(rows.take(np.arange(len(rows))))
    if buffer:
        yield _label_runs(buffer, [0], current_text)


def _label_runs(
    batches: list[pa.RecordBatch], run_starts, boundary_text: bytes | None
) -> pa.RecordBatch:
    """Label rows of complete runs with their run's first id and size. Only the first row gets ``boundary_text``."""
    rows = pa.concat_batches(batches)
    run_sizes = np.diff(run_starts, append=len(rows))
    first_indices = np.repeat(run_starts, run_sizes)
    label_columns = {
        "keep_id": rows["doc_id"].take(first_indices),
        "group_size": np.repeat(run_sizes, run_sizes),
        "kept": first_indices == np.arange(len(rows)),
        "edge_text": pa.concat_arrays(
            [
                pa.array([boundary_text], pa.binary()),
                pa.nulls(len(rows) - 1, pa.binary()),
            ]
        ),
    }
    return pa.record_batch(
        {**dict(zip(rows.schema.names, rows.columns)), **label_columns}
    )
