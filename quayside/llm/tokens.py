"""Encode text with a ``tokenizers`` JSON file and split long documents into chunks."""

import json
import os
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from quayside.llm.batches import (
    flatten_bytes,
    sizes_to_offsets,
    sizes_to_parent_indices,
    slice_batches,
    spans,
)
from quayside.llm.byte_pairs import BytePairEncoder, is_plain_byte_level
from quayside.llm.words import WordSpans, is_space

# Each worker's cache uses 16 bytes per slot and 4 bytes per token id.
CACHE_SLOTS = 1 << 22
CACHE_IDS = 1 << 23

_WORDS_PER_CALL = 4096
# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_PROBE_TEXT = "It's 12345  o'clock.\nSo:\r\n\n\t(Été)   x́ ́y!?\n- end "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


class CachingEncoder:
    """Produces the same ids as the underlying tokenizer, caching them per word.

    Texts are split before the last whitespace character preceding each word. Word-level and byte-level BPE tokenizers
    never merge across this boundary. If a probe text shows that a tokenizer does, whole texts are encoded instead.
    With plain byte-level BPE, most cache misses are encoded in bulk by ``BytePairEncoder``.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._tokenizer = None
        self.vocabulary_size = (
            max(Tokenizer.from_str(self._definition).get_vocab().values()) + 1
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, without special tokens, and the per-text offsets."""
        if self._tokenizer is None:
            self._start()
        return (
            self._encode_by_word(texts)
            if self._by_word
            else self._encode_each(texts.to_pylist())
        )

    def _start(self) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # The tokenizer splits off added tokens first, so whitespace before them stays with the preceding word.
        added_token_lead_bytes = [
            token.content.encode()[0]
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._opens_word = ~is_space(np.arange(256, dtype=np.uint8))
        self._opens_word[[*_UNICODE_SPACE_LEAD_BYTES, *added_token_lead_bytes]] = False
        definition = json.loads(self._tokenizer.to_str())
        self._pairs = (
            BytePairEncoder(definition) if is_plain_byte_level(definition) else None
        )
        self._keys = np.zeros(CACHE_SLOTS, np.uint64)
        self._places = np.zeros((CACHE_SLOTS, 2), np.int32)
        self._ids, self._used = np.empty(CACHE_IDS, np.uint32), 0
        self._by_word = np.array_equal(
            self._encode_by_word(pa.array([_PROBE_TEXT]))[0],
            self._encode_each([_PROBE_TEXT])[0],
        )

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        batches = (
            texts[start : start + _WORDS_PER_CALL]
            for start in range(0, len(texts), _WORDS_PER_CALL)
        )
        ids = [
            encoding.ids
            for batch in batches
            for encoding in self._tokenizer.encode_batch_fast(batch, False, False)
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), sizes_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = _split_before_whitespace(texts, self._opens_word)
        if self._used > CACHE_IDS:
            self._keys[:], self._ids, self._used = 0, np.empty(CACHE_IDS, np.uint32), 0
        hashes = words.hashes()
        slots = (hashes % CACHE_SLOTS).view(np.int64)
        id_spans = self._places.take(slots, axis=0)
        misses = np.flatnonzero(self._keys[slots] != hashes)
        if len(misses):
            _, first_indices, inverse = np.unique(
                hashes[misses], return_index=True, return_inverse=True
            )
            unique_misses = misses[first_indices]
            new_spans = self._learn(words, unique_misses)
            id_spans[misses] = new_spans[inverse]
            target_slots, first_per_slot = np.unique(
                slots[unique_misses], return_index=True
            )
            self._keys[target_slots], self._places[target_slots] = (
                hashes[unique_misses[first_per_slot]],
                new_spans[first_per_slot],
            )
        return (
            self._ids[spans(id_spans[:, 0], id_spans[:, 1])],
            sizes_to_offsets(id_spans[:, 1])[words.offsets],
        )

    def _learn(self, words: WordSpans, indices: np.ndarray) -> np.ndarray:
        """Encode the words at ``indices`` and store their ids. Return each word's (start, count) in the id buffer."""
        sizes = words.sizes[indices]
        id_spans = np.zeros((len(indices), 2), np.int32)
        data = words.data[spans(words.starts[indices], sizes)]
        offsets = sizes_to_offsets(sizes)
        if self._pairs:
            id_spans[:] = self._store(*self._pairs.encode(data, offsets))
        unencoded = np.flatnonzero(id_spans[:, 1] == 0)
        raw_bytes = data.tobytes()
        bounds = zip(offsets[unencoded].tolist(), offsets[unencoded + 1].tolist())
        ids, id_offsets = self._encode_each(
            [raw_bytes[start:end].decode(errors="replace") for start, end in bounds]
        )
        id_spans[unencoded] = self._store(ids, np.diff(id_offsets))
        return id_spans

    def _store(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._ids):
            self._ids = np.resize(self._ids, self._used)
        self._ids[start : self._used] = ids
        return np.column_stack([start + sizes_to_offsets(counts)[:-1], counts])


def _split_before_whitespace(texts: pa.Array, is_word_start: np.ndarray) -> WordSpans:
    """Split texts losslessly before each whitespace byte whose next byte is guaranteed to start a word."""
    data, offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_space(data[:-1]) & is_word_start.take(data[1:])
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return WordSpans(
        data, bounds[:-1], np.diff(bounds), np.searchsorted(bounds, offsets)
    )


class TokenChunks(NamedTuple):
    """Concatenated token ``ids``, with each chunk's ``doc_id``, ``start`` offset in that document and ``length``."""

    ids: np.ndarray
    doc_id: np.ndarray
    start: np.ndarray
    length: np.ndarray


def tokenize_and_chunk(
    batches: Iterable[pa.RecordBatch],
    encoder: CachingEncoder,
    capacity: int,
    end_id: int,
) -> Iterator[TokenChunks]:
    """Encode each document, append ``end_id``, and split it into chunks of ``capacity`` tokens plus any remainder."""
    for batch in slice_batches(batches, "text"):
        ids, offsets = encoder.encode(batch["text"])
        sizes = np.diff(offsets) + 1
        chunk_counts = -(-sizes // capacity)
        doc_indices = sizes_to_parent_indices(chunk_counts)
        starts = capacity * spans(0, chunk_counts)
        lengths = np.minimum(sizes[doc_indices] - starts, capacity)
        yield TokenChunks(
            np.insert(ids, offsets[1:], end_id),
            batch["doc_id"].to_numpy()[doc_indices],
            starts,
            lengths,
        )
