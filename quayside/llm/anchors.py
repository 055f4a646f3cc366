"""Split texts into overlapping segments so that identical byte windows always get the same segment key.

A window's anchor is its fixed-length substring with the minimum hash (Schleimer, Wilkerson and Aiken,
"Winnowing", 2003). Identical windows have the same anchor at the same offset. Adjacent windows usually share
an anchor, and a segment is the byte range covering all windows that share it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from quayside.llm.batches import flatten_bytes, find_run_starts, slice_batches
from quayside.llm.words import GOLDEN_GAMMA, sliding_uint64, mix64

SEGMENT_SCHEMA = "anchor long, start int, length int, lead int"

_POSITION_BITS = 15
_WINDOWS_PER_BATCH = 1 << (_POSITION_BITS - 1)
MAX_WINDOW = _WINDOWS_PER_BATCH


def find_segments(
    batches: Iterator[pa.RecordBatch], window: int, anchor: int
) -> Iterator[pa.RecordBatch]:
    """Explode ``text`` into one row per segment: ``anchor``, ``start``, ``length`` and ``lead`` (anchor offset)."""
    for batch in slice_batches(batches, "text"):
        data, offsets = flatten_bytes(batch["text"])
        num_windows = len(data) - window + 1
        if num_windows < 1:
            continue
        chunks = [
            _find_anchor_runs(data, start, window, anchor)
            for start in range(0, num_windows, _WINDOWS_PER_BATCH)
        ]
        window_starts, anchor_positions, hashes = map(np.concatenate, zip(*chunks))
        run_starts = find_run_starts(anchor_positions)
        window_starts = window_starts[run_starts]
        anchor_positions = anchor_positions[run_starts]
        hashes = hashes[run_starts]
        # Texts are concatenated, so clip each run to the windows within the text that contains its anchor.
        row_indices = np.searchsorted(offsets, anchor_positions, "right") - 1
        ends = np.minimum(
            np.append(window_starts[1:], num_windows) - 1 + window,
            offsets[row_indices + 1],
        )
        starts = np.maximum(window_starts, offsets[row_indices])
        valid_indices = np.flatnonzero(ends - starts >= window)
        segments = (
            batch.drop_columns("text")
            .take(row_indices[valid_indices])
            .append_column("anchor", hashes[valid_indices].view(np.int64))
        )
        for name, values in (
            ("start", starts - offsets[row_indices]),
            ("length", ends - starts),
            ("lead", anchor_positions - starts),
        ):
            segments = segments.append_column(
                name, values[valid_indices].astype(np.int32)
            )
        yield segments


def _find_anchor_runs(
    data: np.ndarray, start: int, window: int, anchor: int
) -> tuple[np.ndarray, ...]:
    """Return the run starts, anchor positions and anchor hashes for one batch of windows beginning at ``start``."""
    hashes = _hash_substrings(
        data[start : start + _WINDOWS_PER_BATCH + window - 1], anchor
    )
    position_mask = np.uint64((1 << _POSITION_BITS) - 1)
    minimizers = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
    for shift in _doubling_shifts(1, window - anchor + 1):
        minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
    run_starts = find_run_starts(minimizers)
    anchor_positions = (minimizers[run_starts] & position_mask).view(np.int64)
    return start + run_starts, start + anchor_positions, hashes[anchor_positions]


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    width = min(length, 8)
    hashes = mix64(
        sliding_uint64(data)[: len(data) - width + 1] & np.uint64((1 << 8 * width) - 1)
    )
    for level, shift in enumerate(_doubling_shifts(width, length)):
        hashes = (
            hashes[:-shift] * np.uint64(pow(int(GOLDEN_GAMMA), 1 << level, 1 << 64))
            + hashes[shift:]
        )
    return hashes


def _doubling_shifts(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding-window aggregate from ``width`` to ``target_width`` by doubling."""
    while width < target_width:
        yield (shift := min(width, target_width - width))
        width += shift
