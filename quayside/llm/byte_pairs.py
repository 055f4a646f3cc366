"""Vectorised byte-level BPE for batches of short words. Unseen words keep appearing throughout a corpus, and each
would otherwise cost a tokenizer call and several object allocations."""

import numpy as np
import pandas as pd
from tokenizers.pre_tokenizers import ByteLevel

from quayside.llm.batches import sizes_to_offsets

# Encoding takes one pass per merge, so the tokenizer's heap-based algorithm is better for longer words.
_MAX_WORD_LENGTH = 64
_UNSEEN, _LETTER, _DIGIT, _SIGN, _SPACE = range(5)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _DIGIT: "1", _SIGN: "!"}
_PRE_TOKENIZER_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)

# In the vocabulary, printable bytes map to themselves and the rest to code points starting at 256.
_NON_PRINTABLE_BYTES = [*range(33), *range(127, 161), 173]
_BYTE_TO_UNICODE = [
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
]


def is_plain_byte_level(tokenizer_config: dict) -> bool:
    """Check whether a tokenizer uses only GPT-2 pre-tokenization and rank-ordered byte-level BPE merges."""
    model = tokenizer_config["model"]
    return (
        not tokenizer_config["normalizer"]
        and _PRE_TOKENIZER_CONFIG.items()
        <= (tokenizer_config["pre_tokenizer"] or {}).items()
        and model["type"] == "BPE"
        and not any(map(model.get, _MODEL_OPTIONS))
        and all(token in model["vocab"] for token in _BYTE_TO_UNICODE)
    )


class BytePairEncoder:
    """Vectorised BPE encoder for tokenizers that satisfy ``is_plain_byte_level``."""

    def __init__(self, tokenizer_config: dict):
        vocabulary = tokenizer_config["model"]["vocab"]
        merges = tokenizer_config["model"]["merges"]
        self._pairs = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges],
            np.int64,
        )
        self._results = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )
        self._byte_ids = np.array(
            [vocabulary[token] for token in _BYTE_TO_UNICODE], np.int32
        )
        self._byte_ranks = self._ranks(
            self._byte_ids.repeat(256), np.tile(self._byte_ids, 256)
        )
        self._special = np.zeros(256, bool)
        self._special[
            [
                ord("'"),
                *(
                    token["content"].encode()[0]
                    for token in tokenizer_config["added_tokens"]
                ),
            ]
        ] = True
        self._kinds = np.full(0x110000, _UNSEEN, np.uint8)

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated non-empty words, returning the token ids and the token count per word.

        Words that are too long, have whitespace after the first character, or may contain a contraction or added token
        get no ids and must fall back to the tokenizer. If the input is not valid UTF-8, all words fall back.
        """
        is_lead_byte = data & 0xC0 != 0x80
        text = data.tobytes().decode(errors="replace")
        if text.encode() != data.tobytes() or not is_lead_byte[offsets[:-1]].all():
            return np.empty(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        char_offsets = np.flatnonzero(is_lead_byte)
        char_classes = self._kinds_of(np.frombuffer(text.encode("utf-32-le"), "<u4"))
        is_start = np.zeros(len(data), bool)
        is_start[offsets[:-1]] = True
        needs_fallback = self._special.take(data)
        space_offsets = char_offsets[char_classes == _SPACE]
        needs_fallback[space_offsets] |= ~is_start[space_offsets]
        sizes = np.diff(offsets)
        is_encodable = np.repeat(
            (sizes <= _MAX_WORD_LENGTH)
            & ~np.logical_or.reduceat(needs_fallback, offsets[:-1]),
            sizes,
        )

        # A pre-token is a run of characters of the same class, with an optional leading space.
        is_start[
            char_offsets[1:][
                (char_classes[1:] != char_classes[:-1])
                & (data[char_offsets[:-1]] != ord(" "))
            ]
        ] = True
        starts = np.flatnonzero(is_start)
        ids = self._merged(
            data, starts, np.diff(starts, append=len(data)) * is_encodable[starts]
        )
        has_token = ids >= 0
        return ids[has_token].view(np.uint32), np.diff(
            sizes_to_offsets(has_token)[offsets]
        )

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Return character classes, probing the pre-tokenizer once per code point to match its Unicode version."""
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in np.unique(
            code_points[self._kinds.take(code_points) == _UNSEEN]
        ).tolist():
            matches = (
                char_class
                for char_class, example in _CHAR_CLASS_EXAMPLES.items()
                if len(pre_tokenize(example + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matches, _SPACE)
        return self._kinds.take(code_points)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair. Ranks are unsigned so that pairs with no merge rule sort last."""
        return self._pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.uint32
        )

    def _merged(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Apply BPE merges, returning each pre-token's ids at the start of its byte range, padded with -1.

        Pre-tokens of equal width are processed as a matrix. Each merges its leftmost lowest-rank pair and moves on
        to the next smaller width, until no merge applies.
        """
        output_ids = np.full(len(data), -1, np.int32)
        byte_ids = self._byte_ids.take(data)
        byte_ranks = self._byte_ranks.take(
            data.astype(np.uint16) << 8 | np.roll(data, -1)
        )
        active_starts = starts[:0]
        ids = byte_ids[:0]
        ranks = byte_ranks[:0]
        for width in range(sizes.max(initial=0), 0, -1):
            new_starts = starts[sizes == width]
            columns = np.arange(width)
            byte_indices = (new_starts[:, None] + columns).ravel()
            active_starts = np.append(active_starts, new_starts)
            ids = np.append(ids, byte_ids[byte_indices])
            ranks = np.append(ranks, byte_ranks[byte_indices])
            ranks[width - 1 :: width] = len(self._results)
            merge_indices = ranks.reshape(-1, width).argmin(axis=1) + np.arange(
                0, len(ranks), width
            )
            is_done = ranks[merge_indices] >= len(self._results)
            output_ids[active_starts[is_done, None] + columns] = ids.reshape(-1, width)[
                is_done
            ]

            merge_indices = merge_indices[~is_done]
            keep_mask = np.repeat(~is_done, width)
            ids[merge_indices] = merged_ids = self._results[ranks[merge_indices]]
            ranks[merge_indices - 1] = self._ranks(ids[merge_indices - 1], merged_ids)
            ranks[merge_indices] = self._ranks(
                merged_ids, ids.take(merge_indices + 2, mode="clip")
            )
            keep_mask[merge_indices + 1] = False
            active_starts = active_starts[~is_done]
            ids = ids[keep_mask]
            ranks = ranks[keep_mask]
        return output_ids
