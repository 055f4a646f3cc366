"""A probabilistic suffix tree (Ron, Singer and Tishby, "The power of amnesia", 1996), stored as a distributed table.

Each node is a context made of the most recent symbols. Its parent is the same context without the oldest symbol. A
state has explicit probabilities for its frequent next symbols and backs off to its parent for the remaining mass.

N-grams are identified by a 64-bit hash. A state is stored as log10 factors on its parent's probabilities: a backoff
weight on the context n-gram, and a correction on each n-gram that extends the context by a frequent symbol. Summing
these along a path from the root gives the prediction of the longest matching suffix. The tree's contribution to a
text's log10 probability is therefore the sum of its n-gram weights, each of which can be looked up independently.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, greatest, least, lit, ln

from quayside.llm.batches import release_free_memory, find_run_starts
from quayside.llm.hashed_tables import BlockedBloomFilter
from quayside.llm.packed_blocks import (
    Chunk,
    BucketPacker,
    compute_bucket_count,
    repartition_by_bucket,
    coalesce_chunks,
)
from quayside.llm.words import GOLDEN_GAMMA, mix64
from quayside.llm.workspace import CachedBroadcast, Workspace
from quayside.operators.skew import estimate_salt_factors, salted_join
from quayside.plans.scratch import MaterializedResult

# Terminates a text, and so also serves as the initial context of the next one.
END_SYMBOL = 0

_EPSILON = 1e-12
_GRAMS_AT_ONCE = 1 << 21
_TOKENS_PER_BUCKET = 1 << 20
_BIGRAM_PASSES = 2
# ``context`` is the n-gram without its last symbol; ``suffix`` is the n-gram without its first.
_PACKED_DTYPES = {"context": np.int64, "suffix": np.int64, "count": np.int32}


def iter_ngrams(
    symbols: np.ndarray, max_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length from 1, yield the n-gram ending at each position and a mask of those with no interior END.
    ``symbols`` holds concatenated, END-terminated texts. The first text's context wraps around to the final END.
    """
    ngrams = symbols
    is_valid = np.ones(len(symbols), bool)
    yield ngrams, is_valid
    for length in range(1, max_length):
        ngrams = _combine_hashes(np.roll(ngrams, 1), ngrams)
        is_valid = _candidate_ngram_mask(is_valid, symbols, length)
        yield ngrams, is_valid


def _combine_hashes(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    return mix64(
        ~contexts.view(np.uint64) * GOLDEN_GAMMA + suffixes.view(np.uint64)
    ).view(np.int64)


def _candidate_ngram_mask(
    mask: np.ndarray, symbols: np.ndarray, length: int
) -> np.ndarray:
    """Flag the end of each n-gram whose context and suffix, of ``length`` symbols each, are both set in ``mask``."""
    return mask & np.roll(mask if length == 1 else mask & (symbols != END_SYMBOL), 1)


@dataclass(frozen=True)
class SuffixTreeBuilder:
    """Builds a tree level by level from the ``tokens`` symbols that ``read_symbols`` reads from batches of ``docs``."""

    space: Workspace
    docs: DataFrame
    read_symbols: Callable[[Iterable[pa.RecordBatch]], Iterator[np.ndarray]]
    tokens: int
    min_count: int
    prior_strength: float
    penalty: float

    def tree(self, root: DataFrame, depth: int) -> MaterializedResult:
        """Build the tree from ``root``, which holds each symbol's ``gram``, ``count`` and ``probability``.

        The output columns are ``gram``, ``length``, ``count``, ``weight`` and ``is_state``. Every frequent n-gram is
        a candidate for the next level, even if its own context was pruned.
        """
        level = self.space.save(
            root.filter(col("count") >= self.min_count).selectExpr(
                "*", "double(NULL) AS weight"
            )
        )
        levels, states = [level], []
        while level.size and len(levels) <= depth:
            level_states, level = self._tested(
                self._followers(level, len(levels)), level
            )
            levels.append(level)
            states.append(level_states)
        parts = [
            table.rows.selectExpr(
                "gram",
                f"{length} AS length",
                "count",
                "weight",
                f"{is_state} AS is_state",
            )
            for is_state, tables in ((False, levels), (True, states))
            for length, table in enumerate(tables, start=1)
        ]
        by_ngram = (
            reduce(DataFrame.union, parts)
            .filter("weight IS NOT NULL")
            .groupBy("gram", "length", "count")
        )
        tree = self.space.save(
            by_ngram.agg(
                F.sum("weight").alias("weight"), bool_or("is_state").alias("is_state")
            )
        )
        for table in (*levels, *states):
            self.space.discard(table)
        return tree

    def _followers(self, level: MaterializedResult, length: int) -> MaterializedResult:
        """Return the frequent n-grams that are one symbol longer than those in ``level``, with exact counts.

        Most n-grams are rare, so counts are shuffled in packed blocks and only frequent n-grams become rows.
        Nearly every bigram is a candidate, so bigrams are counted in multiple passes, with one pass on disk at a time.
        """
        spark = self.docs.sparkSession
        bloom_filter = CachedBroadcast(spark, BlockedBloomFilter(level, "gram"))
        count_fn = partial(
            _count_ngrams, read=self.read_symbols, frequent=bloom_filter, length=length
        )
        num_passes = (
            _BIGRAM_PASSES if length == 1 and self.tokens > _TOKENS_PER_BUCKET else 1
        )
        parts = [
            self._frequent(partial(count_fn, wave=pass_index, waves=num_passes))
            for pass_index in range(num_passes)
        ]
        if num_passes == 1:
            return parts[0]
        extensions = self.space.save(
            reduce(DataFrame.union, (part.rows for part in parts))
        )
        for part in parts:
            self.space.discard(part)
        return extensions

    def _frequent(self, count_fn: Callable) -> MaterializedResult:
        num_buckets = compute_bucket_count(
            self.docs.sparkSession, self.tokens, _TOKENS_PER_BUCKET
        )
        packer = BucketPacker(
            _PACKED_DTYPES,
            lambda contexts, suffixes, _: _combine_hashes(contexts, suffixes),
            num_buckets,
            _GRAMS_AT_ONCE,
        )
        partitioned_blocks = repartition_by_bucket(packer.blocks(self.docs, count_fn))
        sum_counts = partial(_sum_buckets, packing=packer, min_count=self.min_count)
        return self.space.save(
            partitioned_blocks.mapInArrow(
                sum_counts, "gram long, context long, suffix long, count long"
            )
        )

    def _tested(
        self, extensions: MaterializedResult, level: MaterializedResult
    ) -> tuple[MaterializedResult, MaterializedResult]:
        """Prune contexts by Kullback-Leibler divergence from their parent. Return those retained and the next level.

        The parent's distribution is the prior. As in Witten-Bell smoothing, its pseudo-count is the largest possible
        number of distinct symbols after the context, capped at ``prior_strength``.
        """
        strength = least(lit(float(self.prior_strength)), expr("listed + total - seen"))
        contexts = self.space.save(
            extensions.rows.groupBy("context")
            .agg(count("*").alias("listed"), F.sum("count").alias("seen"))
            .join(level.rows.selectExpr("gram AS context", "count AS total"), "context")
            .select("context", "total", strength.alias("strength"))
        )
        suffix_salt_factor, context_salt_factor = estimate_salt_factors(
            extensions.rows, [["suffix"], ["context"]], extensions.size
        )
        parent_probs = level.rows.selectExpr("gram AS suffix", "probability AS parent")
        with_parent_probs = salted_join(
            extensions.rows, parent_probs, ["suffix"], suffix_salt_factor
        )
        smoothed = self.space.save(
            salted_join(
                with_parent_probs, contexts.rows, ["context"], context_salt_factor
            ).selectExpr(
                "gram",
                "context",
                "count",
                "total",
                "parent",
                "(count + strength * parent) / (total + strength) AS own",
            )
        )
        residual_mass, parent_residual_mass = (
            greatest(1 - F.sum(name), lit(_EPSILON)) for name in ("own", "parent")
        )
        divergence = expr("sum(own * ln(own / parent))") + residual_mass * ln(
            residual_mass / parent_residual_mass
        )
        states = self.space.save(
            smoothed.rows.groupBy("context", "total")
            .agg(
                divergence.alias("divergence"),
                count("*").alias("listed"),
                (residual_mass / parent_residual_mass).alias("backoff"),
            )
            .filter(col("total") * col("divergence") > self.penalty * col("listed"))
            .selectExpr("context AS gram", "total AS count", "log10(backoff) AS weight")
        )
        backoffs = states.rows.selectExpr("gram AS context", "weight AS backoff")
        next_level = self.space.save(
            salted_join(
                smoothed.rows, backoffs, ["context"], context_salt_factor, "left"
            ).selectExpr(
                "gram",
                "count",
                "nvl2(backoff, own, parent) AS probability",
                "log10(own / parent) - backoff AS weight",
            )
        )
        for table in (extensions, contexts, smoothed):
            self.space.discard(table)
        return states, next_level


def _count_ngrams(
    batches,
    read: Callable,
    frequent: CachedBroadcast,
    length: int,
    wave: int,
    waves: int,
) -> Iterator[Chunk]:
    """Count one pass of n-grams. Only those whose context and suffix both pass the Bloom filter can be frequent."""

    def find_candidates(symbols: np.ndarray) -> Chunk:
        *_, (ngrams, is_valid) = iter_ngrams(symbols, length)
        ends = np.flatnonzero(
            _candidate_ngram_mask(
                is_valid & frequent.value.passes(ngrams), symbols, length
            )
        )
        if waves > 1:
            ends = ends[(ngrams[ends - 1] ^ ngrams[ends]) % waves == wave]
        return ngrams[ends - 1], ngrams[ends]

    def count_candidates(contexts: np.ndarray, suffixes: np.ndarray) -> Chunk:
        return _sum_ngram_counts(
            contexts, suffixes, np.ones(len(contexts), _PACKED_DTYPES["count"])
        )[1:]

    return starmap(
        count_candidates,
        coalesce_chunks(map(find_candidates, read(batches)), _GRAMS_AT_ONCE),
    )


def _sum_buckets(
    batches: Iterable[pa.RecordBatch], packing: BucketPacker, min_count: int
) -> Iterator[pa.RecordBatch]:
    for contexts, suffixes, counts in packing.whole_buckets(batches):
        columns = _sum_ngram_counts(contexts, suffixes, counts.astype(np.int64))
        is_frequent = columns[-1] >= min_count
        yield pa.record_batch(
            [column[is_frequent] for column in columns], names=["gram", *_PACKED_DTYPES]
        )
    release_free_memory()


def _sum_ngram_counts(
    contexts: np.ndarray, suffixes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct n-grams, sorted by unsigned hash, with their contexts, suffixes and total counts."""
    ngrams = _combine_hashes(contexts, suffixes)
    order = np.argsort(ngrams.view(np.uint64))
    starts = find_run_starts(ngrams[order])
    first_indices = order[starts]
    return (
        ngrams[first_indices],
        contexts[first_indices],
        suffixes[first_indices],
        np.add.reduceat(counts[order], starts, dtype=counts.dtype),
    )
