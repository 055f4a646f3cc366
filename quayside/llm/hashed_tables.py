"""Size-bounded summaries of distributed tables keyed by 64-bit hashes. They reduce shuffles without changing results."""

import numpy as np
import pandas as pd
from pyspark.sql.functions import col, count, expr

from quayside.plans.scratch import MaterializedResult

_KEYS_PER_SLOT = 6
_MAX_SLOTS = 1 << 22
_BIT_SHIFTS = (0, 6, 12, 18)


def hash_to_slot(keys: np.ndarray, slots: int) -> np.ndarray:
    """Map each hash to one of ``slots`` equal-width buckets of the unsigned 64-bit range."""
    return ((keys.view(np.uint64) >> 32) * np.uint64(slots) >> 32).view(np.int64)


class BlockedBloomFilter:
    """A blocked Bloom filter over a table's keys. It has no false negatives; false positives increase as it fills."""

    def __init__(self, table: MaterializedResult, key: str):
        self._slots = np.zeros(
            min(table.size // _KEYS_PER_SLOT + 1, _MAX_SLOTS), np.int64
        )
        slot = expr(
            f"int(shiftright(shiftrightunsigned({key}, 32) * {len(self._slots)}, 32)) AS slot"
        )
        bitmask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright({key}, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        slot_masks = (
            table.rows.groupBy(slot)
            .agg(expr(f"bit_or({bitmask_expr}) AS bits"))
            .toArrow()
        )
        self._slots[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that might be in the table."""
        slots = self._slots[hash_to_slot(keys, len(self._slots))]
        might_contain = np.ones(len(keys), np.int64)
        for shift in _BIT_SHIFTS:
            might_contain &= slots >> (keys >> shift & 63)
        return might_contain.astype(bool)


class HotKeyLookup:
    """In-memory lookup of ``value`` for up to ``limit`` keys with the highest ``count``. Other keys require a join."""

    def __init__(self, table: MaterializedResult, key: str, value: str, limit: int):
        df, self._filter = table.rows, None
        if table.size > limit:
            histogram = (
                df.groupBy("count")
                .agg(count("*").alias("size"))
                .toArrow()
                .sort_by([("count", "descending")])
            )
            exceeds_limit = np.cumsum(histogram["size"].to_numpy()) > limit
            df = df.where(
                col("count") > int(histogram["count"].to_numpy()[exceeds_limit][0])
            )
            self._filter = BlockedBloomFilter(table, key)
        hot_entries = df.select(key, value).toArrow()
        self._keys = pd.Index(hot_entries[key].to_numpy())
        self._values = hot_entries[value].to_numpy()

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's cached value (0 on a miss) and the indices of keys that still need a table lookup."""
        candidates = (
            np.flatnonzero(self._filter.passes(keys))
            if self._filter
            else np.arange(len(keys))
        )
        values = np.zeros(len(keys), self._values.dtype)
        cache_indices = self._keys.get_indexer(keys[candidates])
        values[candidates[cache_indices >= 0]] = self._values[
            cache_indices[cache_indices >= 0]
        ]
        return values, candidates[cache_indices < 0] if self._filter else candidates[:0]
