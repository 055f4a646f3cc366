"""Write a corpus as token id matrices using best-fit decreasing bin packing.

Only documents longer than a row are split, and no tokens are dropped (Ding et al., "Fewer truncations improve language
modeling", 2024). Each task packs its own partition, a few million tokens at a time, so there is no shuffle. At that
batch size, padding is only a fraction of a percent.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from quayside.llm.batches import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    sizes_to_offsets,
)
from quayside.llm.corpus import select_text_columns
from quayside.llm.tokens import CachingEncoder, TokenChunks, tokenize_and_chunk
from quayside.llm.workspace import CachedBroadcast

_SEQUENCE_SCHEMA = (
    "n_tokens int, input_ids binary, position_ids binary, cu_seqlens array<int>, doc_ids array<long>, "
    "doc_starts array<long>"
)


class SequenceLayout(NamedTuple):
    """The sequence length, end-of-document token id and padding token id."""

    capacity: int
    end_id: int
    pad_id: int = 0


def pack_matrices(
    docs: DataFrame,
    tokenizer_path: str,
    layout: SequenceLayout,
    tokens_per_matrix: int = 1 << 22,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per training sequence.

    - ``sequence_id`` is unique, and ``n_tokens`` is the token count excluding padding.
    - ``input_ids`` and ``position_ids`` each hold ``capacity`` little-endian integers, as uint16 if the values fit
      and uint32 otherwise. Positions restart at 0 for each segment and are 0 in the padding.
    - ``cu_seqlens`` holds 0 followed by each segment's end offset, as variable-length attention kernels expect.
    - ``doc_ids`` and ``doc_starts`` record each segment's source, so every document can be reconstructed.

    Null or empty text produces only the end token. Rows are not deduplicated. Chunks of equal length are placed in
    ``doc_id`` order. Rows with a null id are dropped, other columns are ignored, and empty input gives empty output.
    """
    if layout.capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    encoder = CachedBroadcast(docs.sparkSession, CachingEncoder(tokenizer_path))
    sequences = select_text_columns(docs).mapInArrow(
        partial(_pack, encoder=encoder, layout=layout, limit=tokens_per_matrix),
        _SEQUENCE_SCHEMA,
    )
    return sequences.select(monotonically_increasing_id().alias("sequence_id"), "*")


def write_matrices(
    docs: DataFrame, path: str, tokenizer_path: str, layout: SequenceLayout
) -> DataFrame:
    """Write the output of ``pack_matrices`` to a new Parquet directory and return a DataFrame that reads it back."""
    sequences = pack_matrices(docs, tokenizer_path, layout)
    options = {"parquet.block.size": 16 << 20, "parquet.enable.dictionary": False}
    sequences.write.options(**options).parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(sequences.schema).parquet(path)


def as_matrix(column: pa.ChunkedArray, capacity: int) -> np.ndarray:
    """Decode ``input_ids`` or ``position_ids`` from a file or row group for a data loader, one row per sequence."""
    data, offsets = flatten_bytes(column.cast(pa.large_binary()).combine_chunks())
    itemsize = offsets[1] // capacity if len(column) else 2
    return data.view(f"<u{itemsize}").reshape(-1, capacity)


class FreeCapacityTree:
    """Segment tree that indexes open bins by free capacity. Each node stores the maximum available in its subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def tightest(self, length: int) -> int | None:
        """Return the smallest free capacity that fits ``length``, or None if no open bin has enough."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._largest[2 * node] >= length else 2 * node + 1
        return node - self._leaves

    def put(self, free_capacity: int, bin_id: int) -> None:
        """Add a bin with the given free capacity."""
        self._bins[free_capacity].append(bin_id)
        self._refresh(free_capacity)

    def take(self, free_capacity: int) -> int:
        """Remove and return a bin with the given free capacity."""
        bin_id = self._bins[free_capacity].pop()
        self._refresh(free_capacity)
        return bin_id

    def _refresh(self, free_capacity: int) -> None:
        node = self._leaves + free_capacity
        self._largest[node] = free_capacity if self._bins[free_capacity] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit(lengths: Sequence[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, in input order, to the fullest bin it fits in. Return each item's bin id and offset."""
    tree = FreeCapacityTree(capacity)
    bin_ids = []
    offsets = []
    num_bins = 0
    for length in lengths:
        free_capacity = tree.tightest(length)
        if free_capacity is None:
            bin_id = num_bins
            free_capacity = capacity
            num_bins = num_bins + 1
        else:
            bin_id = tree.take(free_capacity)
        if free_capacity > length:
            tree.put(free_capacity - length, bin_id)
        bin_ids.append(bin_id)
        offsets.append(capacity - free_capacity)
    return np.array(bin_ids, np.int64), np.array(offsets, np.int64)


def _pack(
    batches, encoder: CachedBroadcast, layout: SequenceLayout, limit: int
) -> Iterator[pa.RecordBatch]:
    id_dtype = _smallest_unsigned_dtype(
        max(encoder.value.vocabulary_size - 1, layout.end_id, layout.pad_id)
    )
    for chunks in _coalesce_token_chunks(
        tokenize_and_chunk(batches, encoder.value, layout.capacity, layout.end_id),
        limit,
    ):
        yield _build_matrix_batch(chunks, layout, id_dtype)


def _coalesce_token_chunks(
    chunk_batches: Iterable[TokenChunks], limit: int
) -> Iterator[TokenChunks]:
    """Concatenate batches of chunks until they reach ``limit`` tokens. The final batch may be smaller."""
    buffer, num_tokens = [], 0
    for chunks in chunk_batches:
        buffer.append(chunks)
        num_tokens += len(chunks.ids)
        if num_tokens >= limit:
            yield TokenChunks(*map(np.concatenate, zip(*buffer)))
            buffer, num_tokens = [], 0
    if buffer:
        yield TokenChunks(*map(np.concatenate, zip(*buffer)))


def _build_matrix_batch(
    chunks: TokenChunks, layout: SequenceLayout, id_dtype: str
) -> pa.RecordBatch:
    order = np.lexsort((chunks.start, chunks.doc_id, -chunks.length))
    lengths = chunks.length[order]
    source_offsets = sizes_to_offsets(chunks.length)[order]
    rows, offsets = best_fit(lengths.tolist(), layout.capacity)

    input_ids = np.full((rows.max() + 1, layout.capacity), layout.pad_id, id_dtype)
    position_range = np.arange(
        layout.capacity, dtype=_smallest_unsigned_dtype(layout.capacity - 1)
    )
    position_ids = np.zeros(input_ids.shape, position_range.dtype)
    for row, offset, length, source_offset in zip(
        rows.tolist(), offsets.tolist(), lengths.tolist(), source_offsets.tolist()
    ):
        input_ids[row, offset : offset + length] = chunks.ids[
            source_offset : source_offset + length
        ]
        position_ids[row, offset : offset + length] = position_range[:length]

    packed_order = np.lexsort((offsets, rows))
    segment_offsets = sizes_to_offsets(np.bincount(rows))
    row_bounds = np.arange(len(input_ids) + 1)
    ends = (offsets + lengths)[packed_order].astype(np.int32)
    return pa.record_batch(
        {
            "n_tokens": ends[segment_offsets[1:] - 1],
            "input_ids": to_binary_array(
                input_ids.ravel(), row_bounds * layout.capacity
            ),
            "position_ids": to_binary_array(
                position_ids.ravel(), row_bounds * layout.capacity
            ),
            "cu_seqlens": to_list_array(
                np.insert(ends, segment_offsets[:-1], 0), segment_offsets + row_bounds
            ),
            "doc_ids": to_list_array(
                chunks.doc_id[order][packed_order], segment_offsets
            ),
            "doc_starts": to_list_array(
                chunks.start[order][packed_order], segment_offsets
            ),
        }
    )


def _smallest_unsigned_dtype(max_value: int) -> str:
    return "<u2" if max_value < 1 << 16 else "<u4"
