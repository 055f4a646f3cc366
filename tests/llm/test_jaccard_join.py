"""Test the grouped prefix-filter join against a brute-force, all-pairs comparison."""

import pytest

from quayside.llm.jaccard_join import JaccardJoin
from tests.llm.support import (
    EDGE_CASE_ROWS,
    find_similar_pairs,
    create_documents_df,
    apply_random_edits,
    generate_text,
    shingle_set,
    find_connected_components,
    normalize_rows,
)
from tests.support import collect_sorted_rows


def build_corpus() -> list[tuple]:
    """Build a corpus with near-duplicates, a chain of cumulative edits, boilerplate-heavy texts and short texts."""
    cluster = [
        apply_random_edits(generate_text(1, 90), seed, seed % 5) for seed in range(150)
    ]
    chain = [generate_text(2, 120)]
    for seed in range(25):
        chain.append(apply_random_edits(chain[-1], seed, 2))
    boilerplate = [
        f"{generate_text(3, 80)} {generate_text(100 + seed, seed % 20)}"
        for seed in range(60)
    ]
    short_texts = [generate_text(seed % 7, seed % 6) for seed in range(30)]
    unrelated = [generate_text(500 + seed, 100) for seed in range(20)]
    return [
        *enumerate(
            [
                *boilerplate,
                *cluster,
                *reversed(chain),
                *short_texts,
                *unrelated,
                unrelated[0].upper(),
            ]
        ),
        *EDGE_CASE_ROWS,
    ]


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80), (1, 50)])
def test_links_and_components_match_brute_force(spark, words, percent):
    rows = build_corpus()
    shingle_sets = {
        doc_id: shingle_set(text, words) for doc_id, text in normalize_rows(rows)
    }
    links = find_similar_pairs(shingle_sets, percent)
    component_ids = find_connected_components(shingle_sets, links)
    min_id_by_set = {
        shingles: doc_id
        for doc_id, shingles in sorted(shingle_sets.items(), reverse=True)
    }
    canonical_ids = {
        doc_id: min_id_by_set[shingles] if shingles else doc_id
        for doc_id, shingles in shingle_sets.items()
    }

    join = JaccardJoin(create_documents_df(spark, rows), words, percent / 100)

    assert collect_sorted_rows(join.components()) == sorted(
        (i, len(shingle_sets[i]), component_ids[i]) for i, _ in normalize_rows(rows)
    )
    assert collect_sorted_rows(join.members()) == sorted(
        (i, len(shingle_sets[i]), canonical_ids[i]) for i, _ in normalize_rows(rows)
    )
    expected_links = sorted(
        (a, b, n)
        for (a, b), n in links.items()
        if canonical_ids[a] == a and canonical_ids[b] == b
    )
    assert collect_sorted_rows(join.links().drop("similarity")) == expected_links


def test_similarity_threshold_is_inclusive(spark, hot_keys):
    words = [f"w{i}" for i in range(20)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:17])), (3, " ".join(words[4:]))]
    assert collect_sorted_rows(
        JaccardJoin(create_documents_df(spark, rows), 1, 0.85).components()
    ) == [(1, 20, 1), (2, 17, 1), (3, 16, 3)]


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of candidate pairs in each verification call."""
    counts = []
    original_verify = JaccardJoin._verified
    monkeypatch.setattr(
        JaccardJoin,
        "_verified",
        lambda join, pairs_df: counts.append(pairs_df.count())
        or original_verify(join, pairs_df),
    )
    return counts


def test_large_cluster_avoids_all_pairs_comparison(spark, compared):
    rows = [
        (seed, apply_random_edits(generate_text(1, 200), seed, seed % 4))
        for seed in range(2000)
    ]

    components_df = JaccardJoin(create_documents_df(spark, rows), 4, 0.85).components()

    assert collect_sorted_rows(components_df.groupBy("component_id").count()) == [
        (0, 2000)
    ]
    assert sum(compared) < 10 * len(rows)


def test_two_clusters_just_below_threshold_avoid_all_pairs_comparison(spark, compared):
    footers = [generate_text(2, 18), generate_text(3, 18)]
    clustered_texts = [
        f"{apply_random_edits(generate_text(1, 160), seed, 1)} {footers[seed % 2]}"
        for seed in range(800)
    ]
    singleton_texts = [
        f"{footers[0]} {generate_text(100 + seed, 60)} {footers[1]}"
        for seed in range(1500)
    ]

    components_df = JaccardJoin(
        create_documents_df(spark, list(enumerate(clustered_texts + singleton_texts))),
        4,
        0.85,
    ).components()

    assert collect_sorted_rows(components_df.drop("n_shingles")) == [
        (i, i % 2 if i < 800 else i) for i in range(2300)
    ]
    assert sum(compared) < 10 * len(clustered_texts)


def test_large_group_handling_preserves_components(spark, hot_keys, monkeypatch):
    monkeypatch.setattr("quayside.llm.jaccard_join._CROWD", 1)
    shingle_sets = {
        doc_id: shingle_set(text, 4) for doc_id, text in normalize_rows(build_corpus())
    }

    components_df = JaccardJoin(
        create_documents_df(spark, build_corpus()), 4, 0.85
    ).components()

    assert dict(
        collect_sorted_rows(components_df.drop("n_shingles"))
    ) == find_connected_components(shingle_sets, find_similar_pairs(shingle_sets, 85))


def test_empty_input(spark):
    join = JaccardJoin(create_documents_df(spark, []))
    assert join.components().count() == join.links().count() == 0
