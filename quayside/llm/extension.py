"""Extend repeats across segment boundaries using a sparse suffix array of candidate maximal repeat start positions.

Suffixes with the same prefix so far form a node. Each iteration reads the next, larger chunk of every suffix,
deduplicates identical chunks, sorts them in Spark, and scans their longest common prefixes (LCPs). Only suffixes
that still match, and are not all preceded by the same byte, continue to the next iteration.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, count, expr, struct, xxhash64

from quayside.llm.batches import split_ranges_by_size, slice_batches, spans
from quayside.llm.suffix_array import NO_BYTE, find_left_diverse_intervals
from quayside.llm.workspace import Workspace, look_up

_TEXT_KEY_COLUMNS = ["owner", "version"]
_FIRST_PIECE_BYTES = 256
_CHUNK_GROWTH_FACTOR = 4
_ROWS_PER_BATCH = 1 << 18


def extend_repeats(
    workspace: Workspace,
    occurrences_df: DataFrame,
    covered_spans_df: DataFrame,
    documents_df: DataFrame,
    shortest: int,
) -> DataFrame:
    """Return the occurrences (``repeat_id``, ``length``, ``owner``, ``start``) of every maximal repeat.

    Each starts at the same offset as a segment-level occurrence in ``occurrences_df`` and lies within a span in
    ``covered_spans_df``.
    """
    positions_df = occurrences_df.select(
        *_TEXT_KEY_COLUMNS, "start", expr("0L AS node")
    )
    texts = workspace.save(documents_df.join(covered_spans_df, _TEXT_KEY_COLUMNS))
    repeat_dfs = []
    matched_length = 0
    width = _FIRST_PIECE_BYTES
    while True:
        # Start each chunk at the last byte known to match, so that an entire node also forms an LCP interval.
        offset = max(matched_length, shortest) - 1
        node_expr = (
            "place.node"
            if matched_length
            else f"xxhash64(substring(text, int(place.start + 1), {shortest}))"
        )
        chunks = workspace.save(
            _fetch_next_chunks(positions_df, texts.rows, node_expr, offset, width)
        )
        preceding_byte_col = expr(
            f"if(min(before) = max(before), min(before), {NO_BYTE}) AS before"
        )
        leaves = workspace.save(
            chunks.rows.groupBy("node", "leaf", "piece").agg(
                preceding_byte_col, count("*").alias("copies")
            )
        )
        sorted_leaves_df = leaves.rows.repartition("node").sortWithinPartitions(
            "node", "piece"
        )
        members = workspace.save(
            sorted_leaves_df.mapInArrow(
                partial(_scan_nodes, width=width), "leaf long, first long, size long"
            )
        )
        output_exprs = (
            "xxhash64(first, size) AS repeat_id",
            f"{offset} + size AS length",
            "owner",
            "start",
        )
        repeat_dfs.append(
            chunks.rows.join(members.rows, "leaf").selectExpr(*output_exprs)
        )
        unresolved_leaves = workspace.save(
            leaves.rows.filter(
                f"copies > 1 AND before < 0 AND length(piece) = {width}"
            ).select("leaf")
        )
        workspace.discard(leaves)
        if not unresolved_leaves.size:
            workspace.discard(texts)
            return reduce(DataFrame.union, repeat_dfs)
        positions_df = look_up(chunks, unresolved_leaves.rows, ["leaf"]).selectExpr(
            *_TEXT_KEY_COLUMNS, "start", "leaf AS node"
        )
        matched_length = offset + width
        width = width * _CHUNK_GROWTH_FACTOR


def _fetch_next_chunks(
    positions_df: DataFrame,
    texts_df: DataFrame,
    node_expr: str,
    offset: int,
    width: int,
) -> DataFrame:
    """Return each position's preceding byte (``before``) and next chunk (``piece``), truncated at its span's end."""
    positions_by_text_df = positions_df.groupBy(*_TEXT_KEY_COLUMNS).agg(
        collect_set(struct("start", "node")).alias("places")
    )
    remaining_bytes_expr = f"array_min(filter(spans.end, edge -> edge > place.start)) - place.start - {offset}"
    struct_fields = f"""
        place.start AS start,
        {node_expr} AS node,
        if(place.start = 0, {NO_BYTE}, int(conv(hex(substring(text, int(place.start), 1)), 16, 10))) AS before,
        substring(text, int(place.start + {offset + 1}), int(least({width}, {remaining_bytes_expr}))) AS piece
    """
    chunks_df = texts_df.join(positions_by_text_df, _TEXT_KEY_COLUMNS).selectExpr(
        *_TEXT_KEY_COLUMNS,
        f"inline(transform(places, place -> struct({struct_fields})))",
    )
    return chunks_df.withColumn("leaf", xxhash64("node", "piece"))


def _scan_nodes(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches mapping leaves to repeats, each keyed by its ``first`` leaf and its ``size`` within the chunks."""
    rows = (
        row for batch in slice_batches(batches, "piece") for row in batch.to_pylist()
    )
    buffer, buffered_row_count = [], 0
    for _, node_rows in groupby(rows, itemgetter("node")):
        for members in _members(node_rows, width):
            buffer.append(members)
            buffered_row_count += members.shape[1]
            if buffered_row_count >= _ROWS_PER_BATCH:
                yield pa.record_batch(
                    list(np.hstack(buffer)), names=["leaf", "first", "size"]
                )
                buffer, buffered_row_count = [], 0
    if buffered_row_count:
        yield pa.record_batch(list(np.hstack(buffer)), names=["leaf", "first", "size"])


def _members(node_rows: Iterable[dict], width: int) -> Iterator[np.ndarray]:
    leaf_ids, preceding_bytes, occurrence_counts, chunk_lengths, lcp = np.fromiter(
        _with_common_prefix_lengths(node_rows), (np.int64, 5)
    ).T
    lcp = np.append(lcp, 0)
    internal_intervals = (
        np.array(list(find_left_diverse_intervals(lcp, preceding_bytes, 1)), np.int64)
        .reshape(-1, 3)
        .T
    )
    # Identical suffixes that end within their chunk form a single-leaf interval.
    is_terminal = (chunk_lengths < width) & (
        chunk_lengths > np.maximum(lcp[:-1], lcp[1:])
    )
    singleton_indices = np.flatnonzero(
        is_terminal & (occurrence_counts > 1) & (preceding_bytes == NO_BYTE)
    )
    starts, ends, match_lengths = np.hstack(
        [
            internal_intervals,
            [
                singleton_indices,
                singleton_indices + 1,
                chunk_lengths[singleton_indices],
            ],
        ]
    )
    for low, high in split_ranges_by_size(ends - starts, _ROWS_PER_BATCH):
        batch_starts = starts[low:high]
        leaf_counts = ends[low:high] - starts[low:high]
        yield np.stack(
            [
                leaf_ids[spans(batch_starts, leaf_counts)],
                leaf_ids[batch_starts].repeat(leaf_counts),
                match_lengths[low:high].repeat(leaf_counts),
            ]
        )


def _with_common_prefix_lengths(node_rows: Iterable[dict]) -> Iterator[tuple[int, ...]]:
    """Yield the sorted leaves, replacing each chunk with its length and its LCP length with the previous chunk."""
    previous_chunk = np.empty(0, np.uint8)
    for row in node_rows:
        chunk = np.frombuffer(row["piece"], np.uint8)
        lcp_length = np.append(
            chunk[: len(previous_chunk)] != previous_chunk[: len(chunk)], True
        ).argmax()
        yield row["leaf"], row["before"], row["copies"], len(chunk), lcp_length
        previous_chunk = chunk
