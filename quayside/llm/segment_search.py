"""Exact top-k vector search, pruned using per-segment means and standard deviations.

When two vectors are split into the same segments, their squared distance over a segment of n components is at least
n((mean - mean')^2 + (std - std')^2), and finer segments give a tighter bound (Hwang, Han and Ahn, "A fast nearest
neighbor search algorithm by nonlinear embedding", 2012). The summaries preserve vector norms, so they also give an
upper bound on the inner product. A pair is pruned at the first resolution that shows it cannot beat the query's
current k-th best, and the remaining pairs are scored exactly.

Queries and candidates are hash-partitioned into blocks of bounded size. A task searches one pair of blocks and
returns k rows per query.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from quayside.llm.batches import find_run_starts, spans
from quayside.plans.sizing import get_shuffle_partitions

METRICS = ("inner_product", "squared_distance")
# Factor by which the segment count grows from one resolution to the next.
REFINEMENT_FACTOR = 4

_QUERIES_PER_TILE = 256
_CANDIDATES_PER_TILE = 2048
# Above this fraction of unpruned pairs in a tile, a dense matrix product is faster than gathering individual pairs.
_SPARSE_THRESHOLD = 1 / 64
_VALUES_PER_FETCH = 1 << 20
# Bounds are relaxed by this fraction of the squared norms so that rounding error never prunes a valid pair.
_BOUND_TOLERANCE = 1e-9


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: str = "inner_product",
    block_values: int = 1 << 20,
) -> DataFrame:
    """Return up to ``k`` best candidates per query as ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. Candidates are ranked by highest inner product or lowest
    squared distance, with ties broken by the smaller id. Scores of integer vectors are exact if they fit in 64 bits.
    Each block holds about ``block_values`` components.

    A query never matches its own id or a vector of a different dimension. Rows with a null id are dropped, as are
    vectors that are null, empty, or contain a null or non-finite component. Duplicate rows count once. Other
    columns are ignored, and empty input produces empty output.
    """
    if metric not in METRICS or k < 1:
        raise ValueError(f"a search needs a positive k and one of {METRICS}")
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    )
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, candidates = _select_valid_vectors(
        queries, numeric_type
    ), _select_valid_vectors(candidates, numeric_type)
    spark = queries.sparkSession
    num_candidate_blocks = _compute_block_count(candidates, block_values)
    min_query_blocks = math.ceil(
        spark.sparkContext.defaultParallelism / num_candidate_blocks
    )
    num_query_blocks = max(
        _compute_block_count(queries, block_values), min_query_blocks
    )
    num_partitions = min(
        num_query_blocks * num_candidate_blocks, 4 * get_shuffle_partitions(spark)
    )

    def group_by_cell(
        df: DataFrame,
        num_blocks: int,
        block_stride: int,
        num_replicas: int,
        replica_stride: int,
    ) -> DataFrame:
        first_cell = (pmod(xxhash64("vec_id"), lit(num_blocks)) * block_stride).alias(
            "first"
        )
        cells = explode(
            sequence(
                first_cell,
                first_cell + (num_replicas - 1) * replica_stride,
                lit(replica_stride).cast("long"),
            )
        )
        replicated = df.withColumn("cell", cells).withColumn(
            "task", (col("cell") % num_partitions).cast("int")
        )
        return replicated.repartitionById(num_partitions, "task").groupBy(
            "task", "cell", "width"
        )

    def search_cell(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_blocks(
            query_table, candidate_table, k, metric == "squared_distance", numeric_type
        )

    local_top_k = (
        group_by_cell(
            queries, num_query_blocks, num_candidate_blocks, num_candidate_blocks, 1
        )
        .cogroup(
            group_by_cell(
                candidates,
                num_candidate_blocks,
                1,
                num_query_blocks,
                num_candidate_blocks,
            )
        )
        .applyInArrow(search_cell, f"query_id long, vec_id long, score {numeric_type}")
    )
    score_order = desc("score") if metric == "inner_product" else asc("score")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(score_order, "vec_id")
    )
    return local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Keep rows whose ``embedding`` is not null and has only finite components."""
    return df.filter(forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf))


def _select_valid_vectors(df: DataFrame, numeric_type: str) -> DataFrame:
    vectors = filter_finite_vectors(df).select(
        col("vec_id").cast("long").alias("vec_id"),
        col("embedding").cast(f"array<{numeric_type}>").alias("embedding"),
        F.size("embedding").alias("width"),
    )
    return vectors.filter("vec_id IS NOT NULL AND width > 0")


def _compute_block_count(df: DataFrame, block_values: int) -> int:
    return math.ceil((df.agg(F.sum("width")).first()[0] or 1) / block_values)


def summarise_segments(vectors: np.ndarray, num_segments: int) -> np.ndarray:
    """Return segment means and standard deviations, scaled so that summary distances lower-bound vector distances."""
    bounds = np.linspace(0, vectors.shape[1], num_segments + 1).astype(int)
    sizes = np.diff(bounds)
    means = np.add.reduceat(vectors, bounds[:-1], axis=1) / sizes
    sum_sq_deviations = np.add.reduceat(
        (vectors - np.repeat(means, sizes, axis=1)) ** 2, bounds[:-1], axis=1
    )
    return np.hstack([means * np.sqrt(sizes), np.sqrt(sum_sq_deviations)])


class _Block(NamedTuple):
    """A block of vectors with their ids, squared norms, and segment summaries ordered from coarse to fine."""

    ids: np.ndarray
    vectors: np.ndarray
    squares: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, table: pa.Table) -> "_Block":
        ids = table["vec_id"].to_numpy()
        vectors = (
            table["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(ids), -1)
        )
        dedup_keys = np.column_stack([ids, vectors.view(np.int64)])
        _, unique_indices = np.unique(
            dedup_keys.view(f"V{dedup_keys[0].nbytes}").ravel(), return_index=True
        )
        ids = ids[unique_indices]
        vectors = vectors[unique_indices]
        floats = vectors.astype(np.float64, copy=False)
        segment_counts = (
            REFINEMENT_FACTOR**level
            for level in range(
                1, math.ceil(math.log(floats.shape[1], REFINEMENT_FACTOR))
            )
        )
        # The finest resolution has one component per segment, so the vectors serve as their own summaries.
        return cls(
            ids,
            vectors,
            (floats**2).sum(axis=1),
            [*(summarise_segments(floats, n) for n in segment_counts), floats],
        )

    def tiles(self, size: int, max_size: int) -> Iterator["_Block"]:
        """Yield consecutive tiles that double in size from ``size`` up to ``max_size``."""
        start = 0
        while start < len(self.ids):
            rows = slice(start, start + size)
            yield _Block(
                self.ids[rows],
                self.vectors[rows],
                self.squares[rows],
                [level[rows] for level in self.levels],
            )
            start = start + size
            size = min(2 * size, max_size)


def _search_blocks(
    query_table: pa.Table,
    candidate_table: pa.Table,
    k: int,
    by_distance: bool,
    numeric_type: str,
) -> pa.Table:
    score_type = pa.int64() if numeric_type == "long" else pa.float64()
    results = [
        pa.schema(
            [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", score_type)]
        ).empty_table()
    ]
    if len(query_table) and len(candidate_table):
        candidates = _Block.of(candidate_table)
        for queries in _Block.of(query_table).tiles(
            _QUERIES_PER_TILE, _QUERIES_PER_TILE
        ):
            rows, ids, costs = _find_top_k(queries, candidates, k, by_distance)
            results.append(
                pa.table(
                    [queries.ids[rows], ids, costs if by_distance else -costs],
                    schema=results[0].schema,
                )
            )
    return pa.concat_tables(results)


def _find_top_k(
    queries: _Block, candidates: _Block, k: int, by_distance: bool
) -> list[np.ndarray]:
    """Return the query row indices, candidate ids and costs of each query's top ``k`` matches.

    The cost is the squared distance or the negated inner product. The first tiles are small, so that a pruning
    threshold is established before most candidates are scanned.
    """
    top_k = [
        np.empty(0, np.int64),
        np.empty(0, np.int64),
        np.empty(0, queries.vectors.dtype),
    ]
    thresholds = np.full(len(queries.ids), np.inf)
    for tile in candidates.tiles(
        min(2 * k, _CANDIDATES_PER_TILE), _CANDIDATES_PER_TILE
    ):
        rows, columns = _prune_candidates(queries, tile, thresholds, by_distance)
        scores = _score_pairs(queries.vectors, tile.vectors, rows, columns, by_distance)
        tile_matches = (rows, tile.ids[columns], scores if by_distance else -scores)
        rows, ids, costs = (np.concatenate(pair) for pair in zip(top_k, tile_matches))
        order = np.lexsort((ids, costs, rows))
        ranks = spans(1, np.diff(find_run_starts(rows[order]), append=len(rows)))
        top_k = [values[order[ranks <= k]] for values in (rows, ids, costs)]
        thresholds[rows[order[ranks == k]]] = costs[order[ranks == k]]
    return top_k


def _prune_candidates(
    queries: _Block, tile: _Block, thresholds: np.ndarray, by_distance: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs whose lower bound on cost is within the query's threshold at every resolution."""
    # Since distance^2 = |q|^2 + |x|^2 - 2 q.x, either metric's threshold becomes a minimum summary inner product.
    sq_norm_sums = queries.squares[:, None] + tile.squares
    min_products = (
        (sq_norm_sums - thresholds[:, None]) / 2
        if by_distance
        else -thresholds[:, None]
    ) - _BOUND_TOLERANCE * sq_norm_sums
    keep_mask = queries.ids[:, None] != tile.ids
    for query_level, tile_level in zip(queries.levels, tile.levels):
        if np.count_nonzero(keep_mask) > _SPARSE_THRESHOLD * keep_mask.size:
            keep_mask &= query_level @ tile_level.T >= min_products
        else:
            rows, columns = np.nonzero(keep_mask)
            keep_mask[rows, columns] = (
                _score_pairs(query_level, tile_level, rows, columns, False)
                >= min_products[rows, columns]
            )
    return np.nonzero(keep_mask)


def _score_pairs(
    left: np.ndarray, right: np.ndarray, left_indices, right_indices, by_distance: bool
) -> np.ndarray:
    """Compute the squared distance or inner product for each index pair."""
    scores = np.empty(len(left_indices), left.dtype)
    batch_size = max(1, _VALUES_PER_FETCH // left.shape[1])
    for start in range(0, len(left_indices), batch_size):
        batch = slice(start, start + batch_size)
        a = left[left_indices[batch]]
        b = right[right_indices[batch]]
        if by_distance:
            a = b = a - b
        scores[batch] = np.einsum("ij,ij->i", a, b)
    return scores
