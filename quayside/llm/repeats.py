"""Exact substring deduplication: find and remove every passage that occurs more than once in a corpus.

A suffix array of the whole corpus would not fit in one task, so texts are split into segments by anchor (see
``anchors``), which sends all occurrences of a window to the same partition. Segments with a unique anchor are dropped
before their bytes are shuffled, and identical segments are deduplicated before the shuffle. Each task then builds a
suffix array over its anchors' segments (see ``suffix_array``). Segments of a skewed anchor are searched recursively
as a separate corpus with longer anchors, until the anchor spans the whole window.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    floor,
    inline,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from quayside.llm.anchors import MAX_WINDOW, SEGMENT_SCHEMA, find_segments
from quayside.llm.batches import find_run_starts
from quayside.llm.corpus import select_text_columns
from quayside.llm.extension import extend_repeats
from quayside.llm.suffix_array import find_maximal_repeats
from quayside.llm.words import mix64
from quayside.llm.workspace import Workspace
from quayside.plans.scratch import MaterializedResult

# A text is keyed by its owner (a document id or a segment's anchor) and its version (a content hash).
_TEXT_KEY_COLUMNS = ["owner", "version"]
# Segments can overlap in all but one byte, so they are extracted from long texts one chunk at a time.
_CHUNK_BYTES = 1 << 17
_OCCURRENCE_SCHEMA = (
    "anchor long, segment long, offset long, length long, repeat_id long"
)


def find_repeat_groups(
    docs: DataFrame, shortest: int = 200, skew_threshold: int = 2000
) -> DataFrame:
    """Return every occurrence of each maximal repeat of at least ``shortest`` bytes.

    The output columns are ``repeat_id``, ``length``, ``doc_id`` and ``start`` (a zero-based UTF-8 byte offset).
    The occurrences cover exactly the bytes that ``remove_repeats`` removes, and edge cases are handled the same way.
    Every maximal repeat is listed, so the output grows quadratically among near-duplicates.
    """
    workspace = Workspace(docs.sparkSession, "repeats")
    corpus = _documents(docs)
    occurrences = workspace.save(
        _RepeatSearch(workspace, shortest, skew_threshold, merge=False).run(corpus)
    ).rows
    return extend_repeats(
        workspace, occurrences, _merge_spans(occurrences), corpus, shortest
    ).withColumnRenamed("owner", "doc_id")


def remove_repeats(
    docs: DataFrame, shortest: int = 200, skew_threshold: int = 2000
) -> DataFrame:
    """Remove every byte covered by a substring of ``shortest`` bytes that also occurs at another position.

    Returns each row's ``doc_id``, ``n_bytes``, maximal removed ``spans`` (``start`` and ``end``), and ``kept``
    bytes, which may contain partial UTF-8 characters. All occurrences are removed, including overlapping ones within
    a document. Matches never cross document boundaries. Anchors with more than ``skew_threshold`` distinct segments
    are split, which does not affect the result.

    Null text is treated as empty. A duplicate row counts as another occurrence of its text and produces its own
    output row. Rows with a null id are dropped, other columns are ignored, and empty input produces empty output.
    """
    workspace = Workspace(docs.sparkSession, "repeats")
    corpus = _documents(docs)
    spans = workspace.save(
        _merge_spans(
            _RepeatSearch(workspace, shortest, skew_threshold, merge=True).run(corpus)
        )
    ).rows
    joined = corpus.join(spans.hint("shuffle_hash"), _TEXT_KEY_COLUMNS, "left")
    annotated = joined.withColumn("spans", coalesce("spans", array())).withColumn(
        "n_bytes", F.length("text")
    )
    kept_parts = zip_with(
        array_prepend("spans.end", lit(0).cast("long")),
        array_append("spans.start", col("n_bytes").cast("long")),
        lambda start, end: substring(
            "text", (start + 1).cast("int"), (end - start).cast("int")
        ).cast("string"),
    )
    kept_bytes = array_join(kept_parts, "").cast("binary")
    return annotated.select(
        col("owner").alias("doc_id"),
        col("n_bytes").cast("long"),
        "spans",
        kept_bytes.alias("kept"),
    )


def _documents(docs: DataFrame) -> DataFrame:
    columns = [
        "doc_id AS owner",
        "xxhash64(text) AS version",
        "1L AS copies",
        "binary(text) AS text",
    ]
    return select_text_columns(docs).selectExpr(*columns)


def _merge_spans(occurrences: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent occurrences into a sorted array of ``spans``."""
    window_spec = Window.partitionBy(*_TEXT_KEY_COLUMNS).orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        occurrences.select(*_TEXT_KEY_COLUMNS, "start", expr("start + length AS end"))
        .withColumn(
            "opening",
            when(col("start") > coalesce(prev_max_end, lit(-1)), col("start")),
        )
        .withColumn(
            "start",
            F.max("opening").over(
                window_spec.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*_TEXT_KEY_COLUMNS, "start")
        .agg(F.max("end").alias("end"))
        .groupBy(*_TEXT_KEY_COLUMNS)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


@dataclass(frozen=True)
class _RepeatSearch:
    """Distributed repeat search. With ``merge``, tasks emit merged byte ranges per segment instead of repeat groups."""

    space: Workspace
    shortest: int
    crowd: int
    merge: bool

    def run(self, corpus: DataFrame, anchor_slack: int | None = None) -> DataFrame:
        """Find repeat occurrences using anchors of ``shortest - anchor_slack`` bytes.

        Each input row represents ``copies`` identical texts.
        """
        if not 1 <= self.shortest <= MAX_WINDOW:
            raise ValueError(f"the shortest repeat must have 1 to {MAX_WINDOW} bytes")
        anchor_slack = self.shortest // 2 if anchor_slack is None else anchor_slack
        segments = self._shared_segments(corpus, self.shortest - anchor_slack)
        locations = self.space.save(
            segments.rows.select(*_TEXT_KEY_COLUMNS, "start", "anchor", "segment")
        )
        distinct_segments = self.space.save(
            segments.rows.groupBy("anchor", "segment", "lead", "text").agg(
                F.sum("copies").alias("copies")
            )
        )
        self.space.discard(segments)
        occurrences = self.space.save(
            self._search_segments(distinct_segments.rows, anchor_slack)
        )
        self.space.discard(distinct_segments)
        # Both sides are materialized, so AQE can split the skewed partitions of heavily duplicated segments.
        joined = locations.rows.join(occurrences.rows, ["anchor", "segment"])
        return joined.select(
            *_TEXT_KEY_COLUMNS, expr("start + offset AS start"), "length", "repeat_id"
        )

    def _shared_segments(self, corpus: DataFrame, anchor: int) -> MaterializedResult:
        """Return the segments whose anchor occurs more than once, including their text."""
        segment_fn = partial(find_segments, window=self.shortest, anchor=anchor)
        segments = self.space.save(
            corpus.mapInArrow(
                segment_fn, f"owner long, version long, copies long, {SEGMENT_SCHEMA}"
            )
        )
        anchor_counts = segments.rows.groupBy("anchor").agg(
            F.sum("copies").alias("copies")
        )
        shared_anchors = self.space.save(
            anchor_counts.filter("copies > 1").select("anchor")
        )
        segments_by_chunk = self.space.save(
            segments.rows.join(
                shared_anchors.rows.hint("shuffle_hash"), "anchor", "left_semi"
            )
            .groupBy(
                *_TEXT_KEY_COLUMNS, floor(col("start") / _CHUNK_BYTES).alias("stretch")
            )
            .agg(
                collect_set(struct("start", "length", "lead", "anchor")).alias(
                    "segments"
                )
            )
        )
        self.space.discard(segments)
        self.space.discard(shared_anchors)
        segments_with_text = self.space.save(
            corpus.join(segments_by_chunk.rows.hint("shuffle_hash"), _TEXT_KEY_COLUMNS)
            .select(
                *_TEXT_KEY_COLUMNS,
                "copies",
                inline(transform(sort_array("segments"), _with_segment_text)),
            )
            .withColumn("segment", xxhash64("text"))
        )
        self.space.discard(segments_by_chunk)
        return segments_with_text

    def _search_segments(self, segments: DataFrame, anchor_slack: int) -> DataFrame:
        skewed_anchors = self.space.save(
            segments.groupBy("anchor").count().filter(col("count") > self.crowd)
        )
        if not (skewed_anchors.size and anchor_slack):
            return self._scan(segments)
        subcorpus = segments.join(skewed_anchors.rows, "anchor", "left_semi")
        subcorpus = self.space.save(
            subcorpus.selectExpr(
                "anchor AS owner", "segment AS version", "copies", "text"
            )
        ).rows
        return self._scan(
            segments.join(skewed_anchors.rows, "anchor", "left_anti")
        ).union(self.run(subcorpus, anchor_slack // 12))

    def _scan(self, segments: DataFrame) -> DataFrame:
        scan_fn = partial(_scan_anchors, shortest=self.shortest, merge=self.merge)
        return (
            segments.repartition(xxhash64("anchor"))
            .sortWithinPartitions("anchor")
            .mapInArrow(scan_fn, _OCCURRENCE_SCHEMA)
        )


def _with_segment_text(segment):
    return segment.withField(
        "text", substring("text", segment["start"] + 1, segment["length"])
    ).dropFields("length")


def _scan_anchors(
    batches: Iterable[pa.RecordBatch], shortest: int, merge: bool
) -> Iterator[pa.RecordBatch]:
    for segments in _rebatch_by_anchor(batches):
        anchors = segments["anchor"].to_numpy()
        segment_ids = segments["segment"].to_numpy()
        for repeats in find_maximal_repeats(segments, shortest):
            if merge:
                segment, offset, length = _merge_ranges(
                    repeats.segment, repeats.offset, repeats.length
                )
                repeat_ids = pa.nulls(len(segment), pa.int64())
            else:
                segment = repeats.segment
                offset = repeats.offset
                length = repeats.length
                span_hashes = mix64(
                    (repeats.first_offset << 32 | length).view(np.uint64)
                ).view(np.int64)
                repeat_ids = segment_ids[repeats.first] ^ span_hashes
            columns = {
                "anchor": anchors[segment],
                "segment": segment_ids[segment],
                "offset": offset,
                "length": length,
            }
            yield pa.record_batch({**columns, "repeat_id": repeat_ids})


def _rebatch_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by anchor so that no anchor is split across batches."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_run_start = find_run_starts(combined["anchor"].to_numpy())[-1]
        pending = [combined[last_run_start:]]
        if last_run_start:
            yield combined[:last_run_start]
    yield from pending


def _merge_ranges(
    segment: np.ndarray, offset: np.ndarray, length: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent ranges within each segment."""
    starts = segment << 32 | offset
    order = np.argsort(starts)
    starts, max_ends = starts[order], np.maximum.accumulate((starts + length)[order])
    is_start = starts > np.append(-1, max_ends)[:-1]
    return (
        starts[is_start] >> 32,
        starts[is_start] & 0xFFFFFFFF,
        max_ends[np.roll(is_start, -1)] - starts[is_start],
    )
