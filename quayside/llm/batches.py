"""NumPy views of Arrow batches, and array utilities shared by operator tasks."""

import ctypes
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are many times larger than the input text. This slice size keeps them cache-friendly.
SLICE_BYTES = 1 << 20


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive index ranges, each totalling at most ``limit`` plus the size of its last item."""
    return pairwise(
        [*find_run_starts(sizes_to_offsets(sizes)[:-1] // limit).tolist(), len(sizes)]
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``limit`` bytes of a string or binary column."""
    for batch in batches:
        for start, end in split_ranges_by_size(
            pc.binary_length(batch[column]).to_numpy(), limit
        ):
            yield batch.slice(start, end - start)
    release_free_memory()


def release_free_memory() -> None:
    """Release unused memory to the OS. Python workers are reused across tasks and would otherwise retain their
    peak allocation while later stages need the executor's memory for the JVM."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and its ``len(values) + 1`` offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per pair of adjacent offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Like ``to_list_array``, but pack each list as raw bytes to avoid per-element overhead in Spark."""
    buffers = [
        None,
        pa.array(offsets * values.itemsize, pa.int32()).buffers()[1],
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def spans(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``start, ..., start + size - 1``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_run_start)


def distinct_per_list(
    values: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each list in a flattened array, returning the values and their new offsets."""
    values = values.copy()
    offsets = sizes_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    distinct_indices = find_run_starts(sizes_to_parent_indices(sizes), values)
    return values[distinct_indices], np.searchsorted(distinct_indices, offsets)


def sum_per_list(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list independently of adjacent lists. Empty lists sum to 0."""
    non_empty_indices = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(len(offsets) - 1, values.dtype)
    sums[non_empty_indices] = np.add.reduceat(values, offsets[non_empty_indices])
    return sums


def preaggregate_counts(
    arrays: Iterable[np.ndarray], key_col: str, limit: int = 1 << 22
) -> Iterator[pa.RecordBatch]:
    """Count 64-bit keys map-side, about ``limit`` at a time, yielding columns ``key_col`` and ``count``."""

    def flush_counts(key_arrays: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.concatenate(key_arrays).view(np.int64)
        key_arrays.clear()
        keys.sort()
        starts = find_run_starts(keys)
        return pa.record_batch(
            {key_col: keys[starts], "count": np.diff(starts, append=len(keys))}
        )

    buffer, num_buffered = [], 0
    for array in arrays:
        buffer.append(array)
        num_buffered += len(array)
        if num_buffered >= limit:
            yield flush_counts(buffer)
            num_buffered = 0
    if num_buffered:
        yield flush_counts(buffer)
