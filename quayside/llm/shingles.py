"""Compute each document's set of word shingles as 64-bit hashes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quayside.llm.batches import (
    distinct_per_list,
    to_list_array,
    slice_batches,
    spans,
    sum_per_list,
)
from quayside.llm.words import GOLDEN_GAMMA, find_lowercase_words, mix64

# Together, these columns form a 128-bit hash of the full shingle set.
FINGERPRINT_COLUMNS = ["set_key", "set_check"]


def with_shingles(
    df: DataFrame, shingle_size: int, sample_fraction: float = 1.0
) -> DataFrame:
    """Replace ``text`` with its ``shingles`` and the fingerprint and ``size`` of the full shingle set.

    A text with fewer than ``shingle_size`` words forms a single shingle; a text with no words has none. If
    ``sample_fraction`` is below 1, ``shingles`` contains only the hashes in that fraction of the hash space, so
    sampling is consistent across texts.
    """
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            shingles, offsets = compute_shingle_sets(batch["text"], shingle_size)
            sample_indices = np.flatnonzero(shingles <= max_hash)
            new_columns = {
                "set_key": sum_per_list(shingles, offsets).view(np.int64),
                "set_check": sum_per_list(mix64(shingles), offsets).view(np.int64),
                "size": np.diff(offsets),
                "shingles": to_list_array(
                    shingles[sample_indices].view(np.int64),
                    np.searchsorted(sample_indices, offsets),
                ),
            }
            yield pa.record_batch(
                {name: batch[name] for name in batch.schema.names if name != "text"}
                | new_columns
            )

    passthrough_schema = df.drop("text").schema.toDDL()
    return df.mapInArrow(
        shingle_batches,
        f"{passthrough_schema}, set_key long, set_check long, size long, shingles array<long>",
    )


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as one flat array, along with the per-text offsets."""
    words = find_lowercase_words(texts)
    word_counts = np.diff(words.offsets)
    # Zero-pad between texts so that a short text still fills one complete shingle.
    starts = words.offsets[:-1] + (shingle_size - 1) * np.arange(len(word_counts))
    num_positions = words.offsets[-1] + (shingle_size - 1) * len(word_counts)
    padded = np.zeros(num_positions + shingle_size, np.uint64)
    padded[spans(starts, word_counts)] = words.hashes()
    hashes = np.full(num_positions, GOLDEN_GAMMA)
    for shift in range(shingle_size):
        hashes = mix64(hashes + padded[shift : shift + num_positions])
    shingle_counts = np.maximum(
        word_counts - shingle_size + 1, np.minimum(word_counts, 1)
    )
    return distinct_per_list(hashes[spans(starts, shingle_counts)], shingle_counts)
