"""Plan training sequences with sum-of-squares bin packing (Csirik et al., "On the sum-of-squares algorithm", 2006).

Let N(g) be the number of open sequences with exactly g tokens of remaining capacity. Each chunk is placed to minimise
the sum of N(g)^2 over all g. This keeps a few gaps of every size available, so that later chunks fit exactly.
Only chunk metadata is shuffled; token ids stay in the task that produced them.
"""

import math
import zlib
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from quayside.llm.batches import sizes_to_offsets, release_free_memory
from quayside.llm.corpus import select_text_columns
from quayside.llm.tokens import CachingEncoder, tokenize_and_chunk
from quayside.llm.workspace import CachedBroadcast, Workspace

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_INFEASIBLE_COST = np.iinfo(np.int64).max
_MAX_REPACK_ATTEMPTS = 300
_BINS_PER_REPACK = 8


def pack_by_sum_of_squares(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    capacity: int,
    end_id: int,
    pieces_per_shard: int = 8192,
) -> DataFrame:
    """Assign every token of every document to a sequence of at most ``capacity`` tokens.

    Each document is encoded with the tokenizer at ``tokenizer_path``, terminated with ``end_id``, and split only if
    it exceeds the capacity. The result has one row per chunk: ``doc_id``, zero-based ``piece``, ``start`` in the
    document, ``length``, ``ids_crc32`` (over the token ids as little-endian 32-bit integers), ``sequence_id`` and
    ``offset`` in the sequence. Chunks are hash-partitioned into shards that are packed in parallel, so the plan does
    not depend on the input partitioning.

    Null or empty text yields only the end token. Duplicate rows are each packed. Chunks of equal length are placed
    in id order. Rows with a null id are dropped, other columns are ignored, and empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    spark = docs.sparkSession
    metadata_fn = partial(
        _compute_chunk_metadata,
        encoder=CachedBroadcast(spark, CachingEncoder(tokenizer_path)),
        capacity=capacity,
        end_id=end_id,
    )
    chunks = Workspace(spark, "pieces").save(
        select_text_columns(docs).mapInArrow(metadata_fn, _CHUNK_SCHEMA)
    )
    num_shards = max(1, math.ceil(chunks.size / pieces_per_shard))
    shard_id = pmod(xxhash64("doc_id", "piece"), lit(num_shards)).cast("int")

    def pack_shard(table: pa.Table) -> pa.Table:
        release_free_memory()
        table = table.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        bins, offsets = minimise_bins(table["length"].to_numpy(), capacity)
        packed = table.append_column(
            "sequence_id", pa.array(bins * num_shards + table["shard"][0].as_py())
        )
        return packed.append_column("offset", pa.array(offsets)).drop_columns("shard")

    sharded = chunks.rows.withColumn("shard", shard_id).repartitionById(
        num_shards, "shard"
    )
    return sharded.groupBy("shard").applyInArrow(
        pack_shard, f"{_CHUNK_SCHEMA}, sequence_id long, offset long"
    )


def minimise_bins(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Run ``sum_of_squares_fit``, then repack a few bins at a time until the count is optimal or attempts run out.

    The gaps that the algorithm leaves for future items are wasted once all items are placed. The emptiest bins are
    therefore repacked together with a random sample of others for diversity. A repacking is accepted if it needs no
    extra bins and leaves the free space at least as concentrated.
    """
    bins, offsets = sum_of_squares_fit(lengths.tolist(), capacity)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_REPACK_ATTEMPTS):
        loads = np.bincount(bins, lengths)
        multi_item_bins = np.flatnonzero(np.bincount(bins) > 1)
        used_bins = np.flatnonzero(loads)
        if (len(used_bins) - 1) * capacity < lengths.sum() or not len(multi_item_bins):
            break
        emptiest_bins = used_bins[
            np.argsort(loads[used_bins], kind="stable")[:_BINS_PER_REPACK]
        ]
        repack_bins = np.union1d(
            emptiest_bins, rng.choice(multi_item_bins, _BINS_PER_REPACK)
        )
        items = np.flatnonzero(np.isin(bins, repack_bins))
        new_bins, new_offsets = sum_of_squares_fit(lengths[items].tolist(), capacity)
        new_loads = np.bincount(new_bins, lengths[items])
        if (
            len(new_loads) <= len(repack_bins)
            and new_loads @ new_loads >= loads[repack_bins] @ loads[repack_bins]
        ):
            bins[items], offsets[items] = repack_bins[new_bins], new_offsets
    return bins, offsets


def sum_of_squares_fit(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in the given order and return each item's bin and offset. Ties are broken by tightest fit."""
    bins_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    gap_counts = np.zeros(capacity + 1, np.int64)
    bins, offsets, num_bins = [], [], 0
    for length in lengths:
        # Placing the item shrinks a gap from g to g - length. Full and unopened bins (the two ends) are not in the sum.
        cost_delta = 2 * (gap_counts[: capacity + 1 - length] - gap_counts[length:]) + 2
        cost_delta[0] -= 1
        cost_delta[-1] -= 1
        cost_delta[:-1][gap_counts[length:-1] == 0] = _INFEASIBLE_COST
        gap = length + int(cost_delta.argmin())
        if gap == capacity:
            bin_id, num_bins = num_bins, num_bins + 1
        else:
            bin_id = bins_by_gap[gap].pop()
            gap_counts[gap] -= 1
        if gap > length:
            bins_by_gap[gap - length].append(bin_id)
            gap_counts[gap - length] += 1
        bins.append(bin_id)
        offsets.append(capacity - gap)
    return np.array(bins, np.int64), np.array(offsets, np.int64)


def _compute_chunk_metadata(
    batches, encoder: CachedBroadcast, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    for chunks in tokenize_and_chunk(batches, encoder.value, capacity, end_id):
        ids_per_chunk = np.split(
            chunks.ids.astype("<u4", copy=False), sizes_to_offsets(chunks.length)[1:-1]
        )
        yield pa.record_batch(
            {
                "doc_id": chunks.doc_id,
                "piece": (chunks.start // capacity).astype(np.int32),
                "start": chunks.start,
                "length": chunks.length,
                "ids_crc32": np.fromiter(map(zlib.crc32, ids_per_chunk), np.int64),
            }
        )
