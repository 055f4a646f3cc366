"""Test token ids against the reference tokenizer, and both packing algorithms against their definitions."""

import json
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayside.llm import queries
from quayside.llm.square_packing import (
    minimise_bins,
    pack_by_sum_of_squares,
    sum_of_squares_fit,
)
from quayside.llm.token_matrices import (
    SequenceLayout,
    as_matrix,
    best_fit,
    pack_matrices,
    write_matrices,
)
from quayside.llm.tokens import CachingEncoder, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    normalize_rows,
)
from tests.support import get_physical_plan, collect_sorted_rows

WORD_LEVEL = resolve_tokenizer_path("word_bpe_49k.json")
BYTE_LEVEL = resolve_tokenizer_path("byte_bpe_50k.json")
ROWS = [*((i, generate_text(i, i * i % 131)) for i in range(300)), *EDGE_CASE_ROWS]
EDGE_CASE_FRAGMENTS = [
    *"aZé1's.-Σİ😀日 \t\n\r\x0b\x1c\x00\x85\xa0́ —　",
    "  ",
    "'ll",
    "<|endoftext|>",
]
LENGTHS = st.lists(st.integers(1, 16), max_size=60)


def reference_token_ids(path: str, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]


def encode_texts(encoder: CachingEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


def reference_chunks(path: str, capacity: int, end_id: int) -> list[tuple]:
    doc_ids, texts = zip(*normalize_rows(ROWS))
    docs_with_eos = [
        (doc_id, [*ids, end_id])
        for doc_id, ids in zip(doc_ids, reference_token_ids(path, list(texts)))
    ]
    return sorted(
        (i, start, ids[start : start + capacity])
        for i, ids in docs_with_eos
        for start in range(0, len(ids), capacity)
    )


@pytest.mark.parametrize("path", [WORD_LEVEL, BYTE_LEVEL])
def test_per_word_encoding_matches_tokenizer_on_cache_overflow(path, monkeypatch):
    monkeypatch.setattr("quayside.llm.tokens.CACHE_SLOTS", 64)
    monkeypatch.setattr("quayside.llm.tokens.CACHE_IDS", 5000)
    rng = np.random.default_rng(1)
    texts = [
        "".join(
            EDGE_CASE_FRAGMENTS[i]
            for i in rng.integers(len(EDGE_CASE_FRAGMENTS), size=size % 25)
        )
        for size in range(6000)
    ]
    encoder = CachingEncoder(path)
    assert [
        ids
        for i in range(0, 6000, 100)
        for ids in encode_texts(encoder, texts[i : i + 100])
    ] == reference_token_ids(path, texts)


def test_uncached_words_avoid_per_word_tokenizer_calls(monkeypatch):
    texts = [
        f"{generate_text(i, 40)},\n({i * 7919}) {'a' * (i % 50 + 1)}{'!' * (i % 9)} 日本語{i}😀"
        for i in range(200)
    ]
    encoder = CachingEncoder(BYTE_LEVEL)
    fallback_words = []
    encode_texts(encoder, ["start"])
    original_encode_each = encoder._encode_each
    monkeypatch.setattr(
        encoder,
        "_encode_each",
        lambda words: fallback_words.extend(words) or original_encode_each(words),
    )
    assert encode_texts(encoder, texts) == reference_token_ids(BYTE_LEVEL, texts)
    assert not fallback_words


def test_context_dependent_tokenizer_encodes_whole_texts(tmp_path):
    config = json.loads(Tokenizer.from_file(BYTE_LEVEL).to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixing.json"
    path.write_text(json.dumps(config))
    assert encode_texts(
        CachingEncoder(str(path)), ["one\ntwo three"]
    ) == reference_token_ids(str(path), ["one\ntwo three"])


@settings(deadline=None)
@given(LENGTHS)
def test_each_placement_minimises_sum_of_squares(lengths):
    def sum_of_squares(bin_loads: Counter) -> int:
        return sum(
            count**2 for load, count in Counter(bin_loads.values()).items() if load < 16
        )

    bin_loads = Counter()
    for length, bin_id, offset in zip(lengths, *sum_of_squares_fit(lengths, 16)):
        costs = {
            b: sum_of_squares(bin_loads + Counter({b: length}))
            for b in range(len(bin_loads) + 1)
            if bin_loads[b] + length <= 16
        }
        assert costs[bin_id] == min(costs.values()) and offset == bin_loads[bin_id]
        bin_loads[bin_id] += length


@settings(deadline=None)
@given(LENGTHS)
def test_best_fit_selects_fullest_bin_that_fits(lengths):
    bin_loads = Counter()
    for length, bin_id, offset in zip(lengths, *best_fit(lengths, 16)):
        assert (
            offset
            == bin_loads[bin_id]
            == max(
                (load for load in bin_loads.values() if load + length <= 16), default=0
            )
        )
        bin_loads[bin_id] += length


def test_plan_places_each_chunk_once_without_gaps(spark):
    options = {"capacity": 256, "end_id": 1, "pieces_per_shard": 900}
    plan = collect_sorted_rows(
        pack_by_sum_of_squares(create_documents_df(spark, ROWS), WORD_LEVEL, **options)
    )

    assert [row[:5] for row in plan] == [
        (doc_id, start // 256, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in reference_chunks(WORD_LEVEL, 256, 1)
    ]
    sequence_lengths = defaultdict(int)
    for _, _, _, length, _, sequence_id, offset in sorted(
        plan, key=lambda row: row[5:]
    ):
        assert offset == sequence_lengths[sequence_id] <= 256 - length
        sequence_lengths[sequence_id] += length
    assert (
        collect_sorted_rows(
            pack_by_sum_of_squares(
                create_documents_df(spark, ROWS, 5), WORD_LEVEL, **options
            )
        )
        == plan
    )


def test_repacking_is_no_worse_than_best_fit_and_respects_capacity():
    bins_saved = 0
    for seed in range(8):
        lengths = np.sort(
            np.random.default_rng(seed).lognormal(6.4, 1, 1500).astype(int) % 4096 + 1
        )[::-1]
        bins, offsets = minimise_bins(lengths, 4096)
        assert len(set(bins)) <= len(set(best_fit(lengths.tolist(), 4096)[0]))
        assert (offsets + lengths).max() <= 4096 and len(
            set(zip(bins, offsets))
        ) == len(lengths)
        bins_saved += len(set(sum_of_squares_fit(lengths.tolist(), 4096)[0])) - len(
            set(bins)
        )
    assert bins_saved > 0


def test_job_uses_minimum_number_of_sequences(spark, sample_tables):
    plan_pdf = queries.sequence_plan(spark, sample_tables).toPandas()
    assert plan_pdf.sequence_id.nunique() < plan_pdf.length.sum() / 4096 + 1


def test_written_matrices_round_trip_all_documents(spark, tmp_path):
    write_matrices(
        create_documents_df(spark, ROWS),
        str(tmp_path / "out"),
        BYTE_LEVEL,
        SequenceLayout(256, end_id=50256, pad_id=7),
    )
    table = pq.read_table(tmp_path / "out")
    ids = as_matrix(table["input_ids"], 256)
    positions = as_matrix(table["position_ids"], 256)

    chunks = []
    for row_index, row in enumerate(table.to_pylist()):
        bounds = row["cu_seqlens"]
        assert (
            bounds[0] == 0
            and bounds[-1] == row["n_tokens"]
            and (ids[row_index, bounds[-1] :] == 7).all()
        )
        for doc_id, doc_start, start, end in zip(
            row["doc_ids"], row["doc_starts"], bounds[:-1], bounds[1:], strict=True
        ):
            assert positions[row_index, start:end].tolist() == list(range(end - start))
            chunks.append((doc_id, doc_start, ids[row_index, start:end].tolist()))
    assert sorted(chunks) == reference_chunks(BYTE_LEVEL, 256, 50256)
    assert ids.dtype == np.uint16 and len(set(table["sequence_id"].to_pylist())) == len(
        table
    )
    assert sum(table["n_tokens"].to_pylist()) > 0.99 * ids.size


def test_large_ids_use_32_bits_and_plan_has_no_shuffle(spark):
    docs_df = spark.createDataFrame([(1, "hello")], "doc_id long, text string")
    packed_df = pack_matrices(docs_df, BYTE_LEVEL, SequenceLayout(3, end_id=70_000))
    assert as_matrix(packed_df.toArrow()["input_ids"], 3).tolist() == [
        [*reference_token_ids(BYTE_LEVEL, ["hello"])[0], 70_000, 0]
    ]
    assert "Exchange" not in get_physical_plan(packed_df)


def test_empty_input(spark, tmp_path):
    assert (
        pack_by_sum_of_squares(
            create_documents_df(spark, []), WORD_LEVEL, capacity=8, end_id=1
        ).count()
        == 0
    )
    assert (
        write_matrices(
            create_documents_df(spark, []),
            str(tmp_path / "out"),
            BYTE_LEVEL,
            SequenceLayout(8, 1),
        ).count()
        == 0
    )
