"""Test repeated-passage detection against a brute-force count of every sliding window."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.repeats import remove_repeats, find_repeat_groups
from quayside.llm.suffix_array import find_left_diverse_intervals, sort_strings
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    normalize_rows,
)
from tests.support import setting


def reference_remove_repeats(rows, shortest: int) -> list[tuple]:
    texts = [(doc_id, text.encode()) for doc_id, text in normalize_rows(rows)]
    window_counts = Counter(
        hash(text[i : i + shortest])
        for _, text in texts
        for i in range(len(text) - shortest + 1)
    )
    results = []
    for doc_id, text in texts:
        repeat_mask = np.zeros(len(text), bool)
        for i in range(len(text) - shortest + 1):
            if window_counts[hash(text[i : i + shortest])] > 1:
                repeat_mask[i : i + shortest] = True
        spans = (
            np.flatnonzero(np.diff(repeat_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        results.append(
            (
                doc_id,
                len(text),
                spans,
                np.frombuffer(text, np.uint8)[~repeat_mask].tobytes(),
            )
        )
    return sorted(results)


def run_remove_repeats(docs_df, *args) -> list[tuple]:
    rows = remove_repeats(docs_df, *args).collect()
    return sorted(
        (row.doc_id, row.n_bytes, [list(span) for span in row.spans], bytes(row.kept))
        for row in rows
    )


def generate_small_alphabet_rows(count: int) -> list[tuple]:
    rng = random.Random(1)
    return [
        (i, "".join(rng.choices("ab\0é", [8, 8, 2, 1], k=rng.randrange(90))))
        for i in range(count)
    ]


def test_removes_all_occurrences_of_repeated_passages(spark):
    boilerplate = generate_text(1, 60)
    ascii_text = generate_text(2, 99).encode("ascii", "ignore").decode()
    rows = [
        *(
            (
                i,
                f"{generate_text(100 + i, i % 50)} {boilerplate} {generate_text(200 + i, i % 7)}",
            )
            for i in range(60)
        ),
        *(
            (100 + i, apply_random_edits(generate_text(3, 200), i, i % 4))
            for i in range(40)
        ),
        (200, f"<{ascii_text[:200]}> <{ascii_text[200:399]}>"),
        (201, f"[{ascii_text[:200]}] [{ascii_text[200:399]}]"),
        (202, f"{generate_text(4, 50)} and again {generate_text(4, 50)}"),
        (202, f"the same id with another text, {boilerplate}"),
        (203, generate_text(9009, 50_000) + "!"),
        *EDGE_CASE_ROWS,
    ]
    assert run_remove_repeats(
        create_documents_df(spark, rows)
    ) == reference_remove_repeats(rows, 200)


@pytest.mark.parametrize(("shortest", "crowd"), [(11, 2000), (12, 3), (1, 2000)])
def test_dense_repeats_and_skewed_anchors(spark, shortest, crowd):
    rows = generate_small_alphabet_rows(150)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "40"):
        assert run_remove_repeats(
            create_documents_df(spark, rows), shortest, crowd
        ) == reference_remove_repeats(rows, shortest)


def test_matches_do_not_cross_document_boundaries(spark):
    text = generate_text(1, 99)[:150]
    rows = [(1, text[:75]), (2, text[75:]), (3, text)]
    assert [
        spans
        for _, _, spans, _ in run_remove_repeats(
            create_documents_df(spark, rows).orderBy("doc_id").coalesce(1), 120
        )
    ] == [[]] * 3


def collect_repeat_groups(spark, rows, *args) -> list[tuple[int, list]]:
    groups = defaultdict(list)
    for row in find_repeat_groups(create_documents_df(spark, rows), *args).collect():
        groups[row.repeat_id, row.length].append((row.doc_id, row.start))
    return sorted(
        (length, sorted(occurrences)) for (_, length), occurrences in groups.items()
    )


def test_each_group_is_maximal_and_lists_all_occurrences(spark):
    rows = [
        *generate_small_alphabet_rows(120),
        (200, "x" + "cde" * 40 + "y"),
        (201, "f" * 50),
    ]
    texts = {doc_id: text.encode() for doc_id, text in rows}
    groups = collect_repeat_groups(spark, rows, 10)
    for length, occurrences in groups:
        substring = texts[occurrences[0][0]][occurrences[0][1] :][:length]
        assert occurrences == [
            (i, start)
            for i in texts
            for start in range(len(texts[i]))
            if texts[i].startswith(substring, start)
        ]
        assert len({texts[i][:start][-1:] or i for i, start in occurrences}) > 1
        assert (
            len({texts[i][start + length :][:1] or i for i, start in occurrences}) > 1
        )
    covered = {
        (i, offset)
        for length, occurrences in groups
        for i, start in occurrences
        for offset in range(start, start + length)
    }
    assert covered == {
        (i, offset)
        for i, _, spans, _ in reference_remove_repeats(rows, 10)
        for span in spans
        for offset in range(*span)
    }


def test_long_repeat_is_not_split_by_more_frequent_nested_repeat(spark):
    prefix, boilerplate, suffix = (
        generate_text(seed, 300).encode("ascii", "ignore").decode() for seed in range(3)
    )
    text = f"{prefix}<{boilerplate}>{suffix}"
    assert collect_repeat_groups(
        spark, [(1, text), (2, f"({text})"), (3, boilerplate)], 200
    ) == [
        (len(boilerplate), [(1, len(prefix) + 1), (2, len(prefix) + 2), (3, 0)]),
        (len(text), [(1, 0), (2, 1)]),
    ]


def test_lists_repeat_fully_covered_by_shorter_repeats(spark):
    text = generate_text(1, 900).encode("ascii", "ignore").decode()[:3000]
    assert collect_repeat_groups(
        spark, [(1, text), (2, text), (3, text[:2000]), (4, text[1000:])], 200
    ) == [
        (1000, [(1, 1000), (2, 1000), (3, 1000), (4, 0)]),
        (2000, [(1, 0), (2, 0), (3, 0)]),
        (2000, [(1, 1000), (2, 1000), (4, 0)]),
        (3000, [(1, 0), (2, 0)]),
    ]


@pytest.mark.parametrize(
    ("shortest", "crowd", "piece_bytes"), [(10, 2000, 256), (12, 3, 2), (1, 2000, 8)]
)
def test_lists_all_maximal_repeats(spark, monkeypatch, shortest, crowd, piece_bytes):
    monkeypatch.setattr("quayside.llm.extension._FIRST_PIECE_BYTES", piece_bytes)
    near_duplicates = [
        (100 + i, apply_random_edits(generate_text(3, 20), i, i % 3)) for i in range(15)
    ]
    rows = [
        *generate_small_alphabet_rows(60),
        *near_duplicates,
        (200, "x" + "cde" * 40 + "y"),
        (201, "f" * 50),
        *EDGE_CASE_ROWS[:9],
    ]
    matches_by_substring = defaultdict(list)
    for row_index, (doc_id, text) in enumerate(
        (doc_id, text.encode()) for doc_id, text in normalize_rows(rows)
    ):
        for i in range(len(text)):
            for j in range(i + shortest, len(text) + 1):
                matches_by_substring[text[i:j]].append(
                    (
                        (doc_id, i),
                        text[:i][-1:] or row_index,
                        text[j : j + 1] or row_index,
                    )
                )
    expected = []
    for substring, matches in matches_by_substring.items():
        occurrences, left_contexts, right_contexts = zip(*matches)
        if len(set(left_contexts)) > 1 and len(set(right_contexts)) > 1:
            expected.append((len(substring), sorted(occurrences)))
    assert collect_repeat_groups(spark, rows, shortest, crowd) == sorted(expected)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=25).map(bytes), st.integers(1, 3)
)
def test_stack_scan_finds_exactly_the_maximal_repeats(text, shortest):
    data = np.frombuffer(text, np.uint8)
    starts = np.arange(len(text))
    suffix_array, lcp = sort_strings(
        data, starts, len(text) - starts, np.zeros(len(text), int)
    )
    intervals = find_left_diverse_intervals(
        lcp,
        np.where(suffix_array > 0, data[suffix_array - 1].astype(int), -1),
        shortest,
    )
    actual = {
        text[suffix_array[start] :][:length]: sorted(suffix_array[start:end])
        for start, end, length in intervals
    }

    expected = {}
    for substring in {
        text[i:j] for i in starts for j in range(i + shortest, len(text) + 1)
    }:
        occurrences = [i for i in starts if text.startswith(substring, i)]
        if (
            len({text[:i][-1:] for i in occurrences}) > 1
            and len({text[i + len(substring) :][:1] for i in occurrences}) > 1
        ):
            expected[substring] = occurrences
    assert actual == expected


def test_empty_input(spark):
    assert (
        run_remove_repeats(create_documents_df(spark, []))
        == collect_repeat_groups(spark, [], 200)
        == []
    )
