"""Sum values from a distributed lookup table over long lists of 64-bit hashes, without exploding the lists."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from quayside.llm.batches import flatten_bytes, release_free_memory, find_run_starts
from quayside.llm.packed_blocks import (
    Chunk,
    BucketPacker,
    compute_bucket_count,
    iter_buckets,
    repartition_by_bucket,
    coalesce_chunks,
)
from quayside.llm.words import mix64
from quayside.llm.workspace import Workspace
from quayside.plans.combine import union_all

_NUM_PASSES = 4
_KEYS_PER_BUCKET = 1 << 20
_KEYS_AT_ONCE = 1 << 20


def packed_sums(
    workspace: Workspace, key_lists: DataFrame, lookup_table: DataFrame, num_keys: int
) -> DataFrame:
    """For each ``row`` of ``key_lists``, return the ``sum`` of the lookup ``value`` over its packed 8-byte ``keys``.

    A ``key`` missing from the lookup table contributes nothing. ``num_keys`` is the total key count across both sides.
    The join uses buckets of bounded size and runs in sequential passes (waves), so only one pass's shuffle data is on
    disk at a time. The more buckets there are, the more of them a list's keys span, so partial sums are also shuffled
    back in blocks, then aggregated to one row per list and pass.
    """
    waves = max(1, min(_NUM_PASSES, num_keys // _KEYS_PER_BUCKET))
    num_buckets = compute_bucket_count(
        key_lists.sparkSession, num_keys // waves, _KEYS_PER_BUCKET
    )
    key_packer = BucketPacker(
        {"keys": np.int64, "values": np.int64},
        lambda keys, _: keys,
        num_buckets,
        _KEYS_AT_ONCE,
    )
    row_packer = BucketPacker(
        {"rows": np.int64, "sums": np.float64}, _hash_rows, num_buckets, _KEYS_AT_ONCE
    )
    pass_results = []
    for wave in range(waves):
        read_pass = partial(_read_pass_entries, wave=wave, waves=waves)
        build_side = key_packer.blocks(
            lookup_table, partial(read_pass, read=_read_table_entries)
        ).withColumn("asks", lit(0))
        probe_side = key_packer.blocks(
            key_lists, partial(read_pass, read=_read_list_entries)
        ).withColumn("asks", lit(1))
        colocated = repartition_by_bucket(build_side.union(probe_side), "asks")
        partial_sums = row_packer.blocks(
            colocated,
            lambda batches: coalesce_chunks(
                _probe_buckets(batches, key_packer), _KEYS_AT_ONCE
            ),
        )
        sums = repartition_by_bucket(partial_sums).mapInArrow(
            partial(_sum_by_row, packing=row_packer), "row long, sum double"
        )
        pass_results.append(workspace.save(sums).rows)
    return union_all(pass_results).groupBy("row").agg(F.sum("sum").alias("sum"))


def _hash_rows(rows: np.ndarray, _sums: np.ndarray) -> np.ndarray:
    return mix64(rows.view(np.uint64))


def _read_table_entries(batch: pa.RecordBatch) -> Chunk:
    return batch["key"].to_numpy(), batch["value"].to_numpy()


def _read_list_entries(batch: pa.RecordBatch) -> Chunk:
    data, offsets = flatten_bytes(batch["keys"])
    return data.view(np.int64), np.repeat(
        batch["row"].to_numpy(), np.diff(offsets) // 8
    )


def _read_pass_entries(
    batches: Iterable[pa.RecordBatch], read: Callable, wave: int, waves: int
) -> Iterator[Chunk]:
    """Yield the keys assigned to this pass with their values, preserving input order."""

    def filter_batch(batch: pa.RecordBatch) -> Chunk:
        keys, values = read(batch)
        indices = np.flatnonzero(keys % waves == wave)
        return keys[indices], values[indices]

    return coalesce_chunks(map(filter_batch, batches), _KEYS_AT_ONCE)


def _probe_buckets(
    batches: Iterable[pa.RecordBatch], packing: BucketPacker
) -> Iterator[Chunk]:
    """Hash join one bucket at a time: hold its lookup entries in memory and stream the probe-side blocks."""
    for runs in iter_buckets(batches, "asks"):
        build_chunks, lookup = [], None
        for run in runs:
            keys, values = packing.unpack(run)
            if not run["asks"][0].as_py():
                build_chunks.append(pd.Series(values.view(np.float64), keys))
            elif build_chunks:
                lookup = (
                    pd.concat(build_chunks).groupby(level=0, sort=False).sum()
                    if lookup is None
                    else lookup
                )
                indices = lookup.index.get_indexer(keys)
                row_starts = find_run_starts(values)
                matched_values = np.where(indices >= 0, lookup.to_numpy()[indices], 0)
                yield values[row_starts], np.add.reduceat(matched_values, row_starts)


def _sum_by_row(
    batches: Iterable[pa.RecordBatch], packing: BucketPacker
) -> Iterator[pa.RecordBatch]:
    for rows, sums in packing.whole_buckets(batches):
        codes, unique_rows = pd.factorize(rows)
        yield pa.record_batch({"row": unique_rows, "sum": np.bincount(codes, sums)})
    release_free_memory()
