"""Find maximal repeats among segments that share an anchor, using an enhanced suffix array.

Suffixes with a common prefix form an interval of the suffix array. These intervals nest into a tree that can be
traversed with a stack in one pass over the longest common prefix (LCP) array (Abouelhoda, Kurtz and Ohlebusch,
"Replacing suffix trees with enhanced suffix arrays", 2004). An interval's prefix is right-maximal. It is also
left-maximal if its suffixes are not all preceded by the same byte, and the interval then lists all its occurrences.

The suffix array is sparse: matches are aligned at the anchor, so a match can only start as far before the anchor as
two segments agree.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from quayside.llm.batches import (
    split_ranges_by_size,
    flatten_bytes,
    sizes_to_offsets,
    sizes_to_parent_indices,
    find_run_starts,
    spans,
)

_BYTES_PER_SORT = 4 << 20
NO_BYTE = -1


class Occurrences(NamedTuple):
    """Repeat occurrences, each ``length`` bytes at ``offset`` in a ``segment``. Occurrences of the same repeat share
    their ``length`` and the location of the first occurrence (segment ``first``, at ``first_offset``).
    """

    segment: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    first: np.ndarray
    first_offset: np.ndarray


def find_maximal_repeats(
    segments: pa.RecordBatch, shortest: int
) -> Iterator[Occurrences]:
    """Yield the maximal repeats in distinct segments (``anchor``, ``lead``, ``copies``, ``text``) sorted by anchor."""
    data, offsets = flatten_bytes(segments["text"])
    lead = segments["lead"].to_numpy()
    copies = segments["copies"].to_numpy()
    sizes = np.diff(offsets)
    bucket_offsets = np.append(
        find_run_starts(segments["anchor"].to_numpy()), len(segments)
    )
    bucket_ids, distances = _find_match_starts(
        data,
        offsets[:-1] + lead,
        lead,
        sizes_to_parent_indices(np.diff(bucket_offsets)),
        copies > 1,
    )
    counts = np.diff(bucket_offsets)[bucket_ids]
    for low, high in split_ranges_by_size(
        counts, max(1, _BYTES_PER_SORT // sizes.max())
    ):
        group_ids = sizes_to_parent_indices(counts[low:high])
        segment = spans(bucket_offsets[bucket_ids[low:high]], counts[low:high])
        offset = lead[segment] - distances[low:high][group_ids]
        is_valid = (offset >= 0) & (sizes[segment] - offset >= shortest)
        group_ids = group_ids[is_valid]
        segment = segment[is_valid]
        offset = offset[is_valid]
        order, lcp = sort_strings(
            data, offsets[segment] + offset, sizes[segment] - offset, group_ids
        )
        segment, offset = segment[order], offset[order]
        preceding_bytes = np.where(
            offset > 0, data[offsets[segment] + offset - 1].astype(np.int16), NO_BYTE
        )
        lcp_intervals = list(
            find_left_diverse_intervals(lcp, preceding_bytes, shortest)
        )
        # A segment with duplicates represents several identical suffixes, which form an interval of their own.
        is_repeated_leaf = (
            (offset == 0)
            & (copies[segment] > 1)
            & (sizes[segment] > np.maximum(lcp[:-1], lcp[1:]))
        )
        leaves = np.flatnonzero(is_repeated_leaf)
        intervals = [
            np.array(lcp_intervals, np.int64).reshape(-1, 3).T,
            [leaves, leaves + 1, sizes[segment[leaves]]],
        ]
        start, end, length = np.hstack(intervals)
        member_indices = spans(start, end - start)
        first_indices = np.repeat(start, end - start)
        lengths = np.repeat(length, end - start)
        yield Occurrences(
            segment[member_indices],
            offset[member_indices],
            lengths,
            segment[first_indices],
            offset[first_indices],
        )


def sort_strings(
    data: np.ndarray, starts, sizes, group_ids
) -> tuple[np.ndarray, np.ndarray]:
    """Sort substrings of ``data`` by group, then content. Return the sort order and the LCP array: the number of
    leading bytes each string shares with its predecessor, with 0 at group boundaries and at both ends.
    """
    width = int(sizes.max(initial=0)) + 1
    strings = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)[
        starts
    ]
    strings *= np.arange(width) < sizes[:, None]
    group_bytes, size_bytes = (
        values.astype(">u4").view(np.uint8).reshape(-1, 4)
        for values in (group_ids, sizes)
    )
    order = np.argsort(
        np.hstack([group_bytes, strings, size_bytes]).view(f"S{width + 8}").ravel(),
        kind="stable",
    )
    same_group = np.flatnonzero(group_ids[order[1:]] == group_ids[order[:-1]])
    previous = order[same_group]
    current = order[same_group + 1]
    mismatches = strings[previous] != strings[current]
    mismatches[:, -1] = True
    lcp = np.zeros(len(order) + 1, np.int64)
    lcp[same_group + 1] = np.minimum(
        mismatches.argmax(axis=1), np.minimum(sizes[previous], sizes[current])
    )
    return order, lcp


def find_left_diverse_intervals(
    lcp: np.ndarray, preceding_bytes: np.ndarray, shortest: int
) -> Iterator[tuple[int, int, int]]:
    """Yield each LCP interval ``[start, end)`` with a prefix ``length >= shortest`` and differing preceding bytes."""
    lcp = np.where(lcp >= shortest, lcp, 0)
    cumulative_changes = sizes_to_offsets(
        (preceding_bytes[1:] != preceding_bytes[:-1]) | (preceding_bytes[1:] == NO_BYTE)
    ).tolist()
    boundaries = np.flatnonzero(np.diff(lcp)) + 1
    stack = [(0, 0)]
    for end, depth in zip(boundaries.tolist(), lcp[boundaries].tolist()):
        start = end - 1
        while depth < stack[-1][0]:
            length, start = stack.pop()
            if cumulative_changes[end - 1] > cumulative_changes[start]:
                yield start, end, length
        if depth > stack[-1][0]:
            stack.append((depth, start))


def _find_match_starts(
    data, anchor_positions, lead, bucket_ids, has_duplicates
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (bucket, distance before the anchor) pairs at which a match can start. The distances are
    the LCP lengths of the sorted, reversed left contexts, plus the full lead of any segment with duplicates.
    """
    order, lcp = sort_strings(
        data[::-1], len(data) - anchor_positions, lead, bucket_ids
    )
    neighbours = np.flatnonzero(bucket_ids[order[1:]] == bucket_ids[order[:-1]]) + 1
    match_buckets = np.concatenate(
        [bucket_ids[order[neighbours]], bucket_ids[has_duplicates]]
    )
    distances = np.concatenate([lcp[neighbours], lead[has_duplicates]])
    base = int(lead.max()) + 1
    return np.divmod(np.unique(match_buckets * base + distances), base)
