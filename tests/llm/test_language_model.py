"""Test unigram counts and context tree probabilities against reference implementations, and check held-out scores."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import expr

from quayside.llm import queries
from quayside.llm.language_model import TreeSettings, fit_language_model
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    tokenize_lowercase,
    generate_text,
    normalize_rows,
)
from tests.support import get_physical_plan, collect_sorted_rows, setting


def generate_context_dependent_text(seed: int) -> str:
    """Generate random text in which 'x of the' is always followed by 'left' and 'y of the' by 'right'."""
    phrases = ["x of the left", "y of the right", "p", "q", "r", "s"]
    return " ".join(random.Random(seed).choices(phrases, k=60))


@pytest.mark.parametrize(
    "settings", [TreeSettings(), TreeSettings(broadcast_words=50, broadcast_grams=50)]
)
def test_base_scores_match_exact_unigram_counts(spark, settings):
    train_rows = [*((i, generate_text(i, 80)) for i in range(100)), *EDGE_CASE_ROWS]
    eval_rows = [
        *train_rows,
        *((500 + i, generate_text(500 + i, 80) + " Unseen") for i in range(20)),
    ]
    counts = Counter(
        token
        for _, text in normalize_rows(train_rows)
        for token in [*tokenize_lowercase(text), None]
    )

    model = fit_language_model(create_documents_df(spark, train_rows), settings)
    actual = collect_sorted_rows(model.score(create_documents_df(spark, eval_rows)))

    assert model.train_tokens == counts.total()
    for row, (doc_id, text) in zip(
        actual, sorted(normalize_rows(eval_rows)), strict=True
    ):
        token_counts = [counts[token] for token in [*tokenize_lowercase(text), None]]
        base_score = sum(math.log10(count + 1) for count in token_counts) - len(
            token_counts
        ) * math.log10(counts.total() + len(counts) + 1)
        assert row[:4] == (
            doc_id,
            len(token_counts),
            np.count_nonzero(token_counts),
            pytest.approx(base_score, rel=1e-11),
        )
        assert -math.inf < row[4] < 0


def get_context_token_pairs(text: str) -> list[tuple[tuple, bytes | None]]:
    """Pair each token with up to four preceding tokens. None marks the start and end of the text."""
    tokens = [None, *tokenize_lowercase(text), None]
    return [
        (tuple(tokens[max(0, i - 4) : i]), tokens[i]) for i in range(1, len(tokens))
    ]


class ReferenceContextTree:
    """Dictionary-based reference implementation of the context tree with default settings."""

    def __init__(self, rows):
        self.states = {}
        self.followers = defaultdict(Counter)
        for history, token in (
            pair
            for _, text in normalize_rows(rows)
            for pair in get_context_token_pairs(text)
        ):
            for start in range(len(history) + 1):
                self.followers[history[start:]][token] += 1
        self.denominator = self.followers[()].total() + len(self.followers[()]) + 1
        for context in sorted(self.followers, key=len)[1:]:
            frequent_tokens = {
                token: count
                for token, count in self.followers[context].items()
                if count >= 4
            }
            counts = np.array(list(frequent_tokens.values()))
            total = self.followers[context].total()
            prior_strength = min(200, len(frequent_tokens) + total - counts.sum())
            parent_probs = np.array(
                [self.probability(context[1:], token) for token in frequent_tokens]
            )
            probs = (counts + prior_strength * parent_probs) / (total + prior_strength)
            backoff = max(1 - probs.sum(), 1e-12) / max(1 - parent_probs.sum(), 1e-12)
            if total * (
                probs @ np.log(probs / parent_probs)
                + (1 - probs.sum()) * math.log(backoff)
            ) > 2 * len(frequent_tokens):
                self.states[context] = dict(zip(frequent_tokens, probs)), backoff

    def probability(self, history: tuple, token) -> float:
        if not history:
            return (self.followers[()][token] + 1) / self.denominator
        token_probs, backoff = self.states.get(history, ({}, 1.0))
        return token_probs.get(token) or backoff * self.probability(history[1:], token)

    def scores(self, rows) -> list[float]:
        return [
            sum(
                math.log10(self.probability(*pair))
                for pair in get_context_token_pairs(text)
            )
            for _, text in sorted(normalize_rows(rows))
        ]


def score_documents(spark, model, rows) -> list[float]:
    return [
        row.score
        for row in sorted(model.score(create_documents_df(spark, rows)).collect())
    ]


def test_learns_required_context_lengths_and_probabilities_sum_to_one(spark):
    train_rows = [(i, generate_context_dependent_text(i)) for i in range(300)]
    model = fit_language_model(create_documents_df(spark, train_rows))
    reference = ReferenceContextTree(train_rows)
    length_counts = Counter(
        row.length for row in model.tree.rows.filter("is_state").collect()
    )
    left_score, right_score = score_documents(
        spark, model, [(1, "p x of the left"), (2, "p x of the right")]
    )

    assert left_score > right_score + 1
    assert (
        length_counts[3] >= 2
        and length_counts.total() < 40
        and length_counts == Counter(map(len, reference.states))
    )
    contexts = [(), *reference.states]
    tokens = [*reference.followers[()], b"unseen"]
    assert np.allclose(
        [
            sum(reference.probability(context, token) for token in tokens)
            for context in contexts
        ],
        1,
    )
    eval_rows = list(
        enumerate(
            b" ".join(filter(None, (*c, token))).decode()
            for c in contexts
            for token in tokens
        )
    )
    assert np.allclose(
        score_documents(spark, model, eval_rows), reference.scores(eval_rows)
    )


@pytest.mark.parametrize(
    ("broadcast", "filter_slots"), [(1 << 19, 1 << 22), (40, 1 << 22), (0, 1)]
)
def test_scoring_uses_longest_matching_suffix(
    spark, hot_keys, monkeypatch, broadcast, filter_slots
):
    monkeypatch.setattr("quayside.llm.hashed_tables._MAX_SLOTS", filter_slots)
    rng = random.Random(1)
    phrases = ["a", "b", "a b c", "c b a d", "d a b c e", "e a b c a"]
    rows = [
        (i, " ".join(rng.choices([*phrases, generate_text(i % 150, 2)], k=i % 9)))
        for i in range(600)
    ]
    train_rows = [*rows[:500], *EDGE_CASE_ROWS[:-1]]
    eval_rows = [*rows, *EDGE_CASE_ROWS[:-1]]
    settings = TreeSettings(broadcast_words=broadcast, broadcast_grams=broadcast)
    reference = ReferenceContextTree(train_rows)

    model = fit_language_model(create_documents_df(spark, train_rows), settings)

    assert set(map(len, reference.states)) == {1, 2, 3, 4}
    assert score_documents(spark, model, eval_rows) == pytest.approx(
        reference.scores(eval_rows), rel=1e-9
    )


def test_multi_pass_scoring_matches_reference_without_exploding_ngrams(
    spark, monkeypatch
):
    monkeypatch.setattr("quayside.llm.suffix_tree._TOKENS_PER_BUCKET", 1000)
    monkeypatch.setattr("quayside.llm.packed_sums._KEYS_PER_BUCKET", 1000)
    monkeypatch.setattr("quayside.llm.packed_sums._KEYS_AT_ONCE", 10)
    rows = [
        *((i, generate_context_dependent_text(i)) for i in range(200)),
        *EDGE_CASE_ROWS[:-1],
    ]

    model = fit_language_model(
        create_documents_df(spark, rows), TreeSettings(broadcast_grams=0)
    )
    scores_df = model.score(create_documents_df(spark, rows))

    assert [row.score for row in sorted(scores_df.collect())] == pytest.approx(
        ReferenceContextTree(rows).scores(rows), rel=1e-9
    )
    assert "explode(grams" not in get_physical_plan(scores_df)


@pytest.fixture
def rows_made(spark, monkeypatch):
    """Return accumulators that count ``mapInArrow`` output rows, keyed by output schema."""
    accumulators = defaultdict(lambda: spark.sparkContext.accumulator(0))
    df_class = type(spark.range(0))
    original_map_in_arrow = df_class.mapInArrow

    def map_in_arrow_spy(rows, func, schema):
        row_count = accumulators[schema]

        def count_output_rows(batches):
            for batch in func(batches):
                row_count.add(len(batch))
                yield batch

        return original_map_in_arrow(rows, count_output_rows, schema)

    monkeypatch.setattr(df_class, "mapInArrow", map_in_arrow_spy)
    return accumulators


def test_block_count_is_independent_of_shuffle_partitions(spark, rows_made):
    docs_df = create_documents_df(
        spark, [(i, generate_text(i % 20, 80)) for i in range(100)]
    )
    block_counts = []
    for num_partitions in ("4", "200"):
        with setting(spark, "spark.sql.shuffle.partitions", num_partitions):
            fit_language_model(docs_df, TreeSettings(depth=1))
        block_counts.append(
            rows_made.pop(
                "bucket long, context binary, suffix binary, count binary"
            ).value
        )
    assert block_counts[0] == block_counts[1] > 0


def test_one_partial_sum_per_document_per_pass_regardless_of_bucket_count(
    spark, monkeypatch, rows_made
):
    monkeypatch.setattr("quayside.llm.packed_sums._KEYS_PER_BUCKET", 100)
    docs_df = create_documents_df(
        spark, [(i, generate_text(i % 10, 80)) for i in range(100)]
    )

    scores = (
        fit_language_model(docs_df, TreeSettings(depth=1, broadcast_grams=0))
        .score(docs_df)
        .collect()
    )

    assert len(scores) == 100 <= rows_made["row long, sum double"].value <= 4 * 100


def test_multi_stage_bucketing_preserves_scores(spark, monkeypatch):
    monkeypatch.setattr("quayside.llm.packed_blocks._MAX_BLOCKS_PER_CHUNK", 5)
    monkeypatch.setattr("quayside.llm.suffix_tree._TOKENS_PER_BUCKET", 1000)
    monkeypatch.setattr("quayside.llm.suffix_tree._GRAMS_AT_ONCE", 50)
    monkeypatch.setattr("quayside.llm.packed_sums._KEYS_PER_BUCKET", 500)
    rows = [
        *((i, generate_context_dependent_text(i)) for i in range(100)),
        *EDGE_CASE_ROWS[:-1],
    ]

    model = fit_language_model(
        create_documents_df(spark, rows), TreeSettings(broadcast_grams=0)
    )

    assert score_documents(spark, model, rows) == pytest.approx(
        ReferenceContextTree(rows).scores(rows), rel=1e-9
    )


def test_learns_rare_phrase_in_large_corpus(spark):
    phrases = ["x of the left", "y of the right"] * 12
    model = fit_language_model(
        create_documents_df(
            spark, list(enumerate([*phrases, *["so on " * 5000] * 150]))
        )
    )
    left_score, right_score = score_documents(
        spark, model, [(1, "x of the left"), (2, "x of the right")]
    )
    assert left_score > right_score + 1


def test_context_tree_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_tables
):
    held_out_df = queries.language_model_scores(spark, sample_tables).filter("held_out")
    gain, improved_fraction = held_out_df.agg(
        expr("sum(score - base_score)"), expr("avg(int(score > base_score))")
    ).first()
    assert gain > 0 and improved_fraction > 0.9


def test_empty_input(spark):
    model = fit_language_model(create_documents_df(spark, []))
    assert collect_sorted_rows(
        model.score(create_documents_df(spark, [(1, "a b")]))
    ) == [(1, 3, 0, 0.0, 0.0)]
    assert model.score(create_documents_df(spark, [])).count() == 0
