"""Split a batch of texts into words and hash them without allocating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.batches import flatten_bytes, sizes_to_offsets, spans

# SplitMix64 constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every input bit affects every output bit."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte position, zero-padded past the end of ``data``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | (data - 9 < 5)


def is_punctuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of non-alphanumeric ASCII bytes. The input must already be lowercased."""
    return (data < 128) & (data - ord("a") >= 26) & (data - ord("0") >= 10)


class WordSpans(NamedTuple):
    """Word ``starts`` and ``sizes`` in ``data``. The words of text i are at indices ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_length`` bytes."""
        sizes = (
            self.sizes
            if prefix_length is None
            else np.minimum(self.sizes, prefix_length)
        )
        windows = sliding_uint64(self.data)
        hashes = (
            mix64(windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
            + sizes.view(np.uint64) * GOLDEN_GAMMA
        )
        long_words = np.flatnonzero(sizes > 8)
        if len(long_words):
            extra_blocks = (sizes[long_words] - 1) // 8
            block_offsets = 8 * spans(1, extra_blocks)
            block_sizes = np.minimum(
                np.repeat(sizes[long_words], extra_blocks) - block_offsets, 8
            )
            values = (
                windows[
                    np.repeat(self.starts[long_words], extra_blocks) + block_offsets
                ]
                & _LOW_BYTE_MASKS[block_sizes]
            )
            block_hashes = mix64(
                mix64(values) + block_offsets.view(np.uint64) * GOLDEN_GAMMA
            )
            hashes[long_words] += np.add.reduceat(
                block_hashes, sizes_to_offsets(extra_blocks)[:-1]
            )
        return hashes


def find_words(
    data: np.ndarray, offsets: np.ndarray, separator_mask: np.ndarray
) -> WordSpans:
    """Find the runs of non-separator bytes within each of the concatenated texts."""
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = separator_mask[1:] | separator_mask[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & ~separator_mask)
    inclusive_ends = np.flatnonzero(is_boundary[1:] & ~separator_mask)
    return WordSpans(
        data, starts, inclusive_ends - starts + 1, np.searchsorted(starts, offsets)
    )


def find_lowercase_words(texts: pa.Array, is_separator=is_space) -> WordSpans:
    """Lowercase the ASCII letters of each text and split it into words."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    return find_words(data, offsets, is_separator(data))
