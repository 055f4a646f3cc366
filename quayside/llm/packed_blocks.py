"""Shuffle large numeric columns as packed blocks, so that Spark moves one row per block instead of one per element."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quayside.llm.batches import (
    to_binary_array,
    flatten_bytes,
    release_free_memory,
    find_run_starts,
)
from quayside.llm.hashed_tables import hash_to_slot

# A batch of elements in columnar form, with one array per column.
Chunk = tuple[np.ndarray, ...]

_MAX_BLOCKS_PER_CHUNK = 1 << 11


def compute_bucket_count(
    spark: SparkSession, num_elements: int, bucket_size: int
) -> int:
    """Return the number of buckets needed to bound their size, with at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(num_elements / bucket_size)
    )


@dataclass(frozen=True)
class BucketPacker:
    """Hash-partitions elements into at least ``buckets`` buckets, using the 64-bit ``hash_of`` of their ``columns``."""

    columns: Mapping[str, type]
    hash_of: Callable[..., np.ndarray]
    buckets: int
    chunk_size: int

    def blocks(
        self, df: DataFrame, read: Callable[[Iterable[pa.RecordBatch]], Iterator[Chunk]]
    ) -> DataFrame:
        """Split the chunks that ``read`` yields from ``df`` into blocks by ``bucket``. Blocks preserve element order.

        Chunk and bucket counts both grow with the input, so one block per pair would grow quadratically.
        Large bucket counts therefore use multiple stages, each splitting a chunk into a bounded number of blocks.
        """
        num_stages = next(
            n for n in count(1) if _MAX_BLOCKS_PER_CHUNK**n >= self.buckets
        )
        fanout = math.ceil(self.buckets ** (1 / num_stages))
        schema = ", ".join(
            ["bucket long", *(f"{name} binary" for name in self.columns)]
        )
        blocks = df.mapInArrow(partial(self._pack, read=read, slots=fanout), schema)
        for stage in range(2, num_stages + 1):
            blocks = repartition_by_bucket(blocks).mapInArrow(
                partial(self._pack, read=self._chunks, slots=fanout**stage), schema
            )
        return blocks

    def unpack(self, blocks: pa.RecordBatch) -> Chunk:
        """Unpack the blocks into a single concatenated chunk."""
        return tuple(
            flatten_bytes(blocks[name])[0].view(dtype)
            for name, dtype in self.columns.items()
        )

    def whole_buckets(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Chunk]:
        """Yield one chunk per bucket. The blocks must come from ``repartition_by_bucket``."""
        return (
            self.unpack(pa.concat_batches(list(runs))) for runs in iter_buckets(batches)
        )

    def _chunks(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Chunk]:
        for runs in iter_buckets(batches):
            yield from coalesce_chunks(map(self.unpack, runs), self.chunk_size)

    def _pack(
        self, batches: Iterable[pa.RecordBatch], read: Callable, slots: int
    ) -> Iterator[pa.RecordBatch]:
        yield from map(partial(self._cut, slots=slots), read(batches))
        release_free_memory()

    def _cut(self, chunk: Chunk, slots: int) -> pa.RecordBatch:
        bucket_ids = hash_to_slot(self.hash_of(*chunk), slots).astype(
            np.min_scalar_type(slots)
        )
        order = np.argsort(bucket_ids, kind="stable")
        offsets = np.append(find_run_starts(bucket_ids[order]), len(order))
        blocks = {
            name: to_binary_array(column[order], offsets)
            for name, column in zip(self.columns, chunk, strict=True)
        }
        return pa.record_batch(
            {"bucket": bucket_ids[order[offsets[:-1]]].astype(np.int64), **blocks}
        )


def repartition_by_bucket(blocks: DataFrame, *sort_columns: str) -> DataFrame:
    """Co-locate each bucket's blocks in one partition, sorted by ``sort_columns``."""
    return blocks.repartition("bucket").sortWithinPartitions("bucket", *sort_columns)


def iter_buckets(
    batches: Iterable[pa.RecordBatch], *sort_columns: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield an iterator of blocks for each bucket in a partition, in batches where ``sort_columns`` are constant."""
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            [
                *find_run_starts(
                    *(batch[name].to_numpy() for name in ("bucket", *sort_columns))
                ),
                len(batch),
            ]
        )
    )
    return (bucket for _, bucket in groupby(runs, lambda run: run["bucket"][0].as_py()))


def coalesce_chunks(chunks: Iterable[Chunk], target_size: int) -> Iterator[Chunk]:
    """Concatenate small chunks until they reach ``target_size`` elements. Never yields an empty chunk."""

    def flush(pending: list[Chunk]) -> Chunk:
        chunk = tuple(map(np.concatenate, zip(*pending)))
        pending.clear()
        return chunk

    buffer, num_elements = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_elements += len(chunk[0])
        if num_elements >= target_size:
            yield flush(buffer)
            num_elements = 0
    if num_elements:
        yield flush(buffer)
