"""Small test corpora and pure-Python reference implementations of the operators. All text is synthetic."""

import random
import re
from collections import defaultdict

import pyarrow as pa

# Extra input columns whose names collide with those the operators use.
CONFLICTING_COLUMNS = "score size anchor part kept version shard row group count start length cell probability topic".split()

_SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "sa", "té", "vo", "wi", "ñu"]


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 5))) for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = rng.choice(
            [[], ["the"], [f"new{rng.random()}"]]
        )
    return " ".join(words)


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "Word"),
    (9005, " word\n"),
    (9006, "ÉCOLE école x y \x00 \x1c 日本語 😀 <|endoftext|>"),
    (9007, generate_text(9007, 60)),
    (9007, generate_text(9007, 60)),
    (None, generate_text(9008, 60)),
    (-5, "a" * 3000),
    (2**62, "so on " * 700),
    (9009, generate_text(9009, 170_000)),
]


def create_documents_df(spark, rows, num_partitions: int = 3):
    """Create a documents DataFrame from (doc_id, text) pairs, plus extra columns with conflicting names."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        **{
            name: pa.array([name] * len(rows), pa.string())
            for name in CONFLICTING_COLUMNS
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(num_partitions)


def normalize_rows(rows) -> list[tuple[int, str]]:
    return [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]


def tokenize_lowercase(text: str) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())


def shingle_set(text: str, shingle_size: int) -> frozenset:
    tokens = tokenize_lowercase(text)
    return frozenset(
        tuple(tokens[i : i + shingle_size])
        for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    )


def find_similar_pairs(
    shingle_sets: dict[int, frozenset], threshold_pct: int
) -> dict[tuple[int, int], int]:
    """Return the intersection size for each pair of IDs whose Jaccard similarity meets the threshold."""
    inverted_index = defaultdict(list)
    for doc_id, shingles in sorted(shingle_sets.items()):
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    candidate_pairs = {
        (a, b)
        for ids in set(map(tuple, inverted_index.values()))
        for a in ids
        for b in ids
        if a < b
    }
    overlaps = {
        (a, b): len(shingle_sets[a] & shingle_sets[b]) for a, b in candidate_pairs
    }
    return {
        (a, b): n
        for (a, b), n in overlaps.items()
        if 100 * n >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    }


def find_connected_components(ids, edges) -> dict[int, int]:
    parents = {doc_id: doc_id for doc_id in ids}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parents[high] = low
    return {doc_id: find_root(doc_id) for doc_id in ids}
