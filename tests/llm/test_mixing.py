"""Test raking against a NumPy reference implementation, and check that samples match their target marginals."""

import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from quayside.llm import queries
from quayside.llm.mixing import fit_mixture, infer_topic, word_count
from quayside.llm.workspace import Workspace
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    tokenize_lowercase,
    normalize_rows,
)
from tests.support import get_physical_plan, collect_sorted_rows

TARGETS = {
    "source": {"hot": 4, "b": 3, None: 3},
    "lang": {"en": 0.6, "fr": 0.4},
    "topic": {"0": 1, "1": 1},
}


@pytest.fixture(scope="module")
def corpus(spark):
    return spark.range(40_000).selectExpr(
        "id AS doc_id",
        "repeat('word ', int(1 + id % 17)) AS text",
        "CASE WHEN id % 10 < 6 THEN 'hot' WHEN id % 10 < 8 THEN 'b' END AS source",
        "IF(pmod(hash(id), 10) < 2 + id % 10 / 3, 'fr', 'en') AS lang",
        "int(id % 7 < 3) AS topic",
    )


@pytest.mark.parametrize("few_cells", [100_000, 0])
def test_sampling_rates_match_reference_raking(corpus, monkeypatch, few_cells):
    monkeypatch.setattr("quayside.llm.mixing.FEW_CELLS", few_cells)
    mixture = fit_mixture(corpus, TARGETS, keep=0.3, tolerance=1e-6)
    cells = mixture.cells.rows.select("cell.*", "tokens", "rate").toPandas()

    weights = cells.tokens.astype(float)
    for index, shares in list(enumerate(TARGETS.values())) * 100:
        target_shares = np.array([shares[value] for value in cells[f"v{index}"]]) / sum(
            shares.values()
        )
        weights *= (
            0.3
            * cells.tokens.sum()
            * target_shares
            / weights.groupby(cells[f"v{index}"].fillna("")).transform("sum")
        )
    assert mixture.error < 1e-6 and np.allclose(
        cells.rate, weights / cells.tokens, rtol=1e-4
    )

    sample_df = mixture.sample(corpus)
    for column, shares in TARGETS.items():
        sampled_tokens = dict(
            sample_df.groupBy(col(column).cast("string")).sum("n_tokens").collect()
        )
        tokens_per_share = 0.3 * cells.tokens.sum() / sum(shares.values())
        assert sampled_tokens == pytest.approx(
            {value: tokens_per_share * share for value, share in shares.items()},
            rel=0.04,
        )


def test_fully_samples_underrepresented_value_and_excludes_zero_weight_value(corpus):
    mixture = fit_mixture(
        corpus, {"source": {"hot": 1, "b": 9}, "lang": 1.0}, keep=0.5, tokens=lit(1)
    )
    source_marginals = {
        row.value: row
        for row in mixture.marginals().where("dimension = 'source'").collect()
    }
    assert {
        value: row.target for value, row in source_marginals.items()
    } == pytest.approx({"hot": 12_000, "b": 8000, None: 0})
    sampled_counts = dict(mixture.sample(corpus).groupBy("source").count().collect())
    assert sampled_counts == pytest.approx({"hot": 12_000, "b": 8000}, rel=0.02)


def test_high_cardinality_raking_avoids_single_partition(corpus, hot_keys, monkeypatch):
    plans, original_save = [], Workspace.save

    def save_spy(workspace, df, **metrics):
        plans.append(get_physical_plan(df))
        return original_save(workspace, df, **metrics)

    monkeypatch.setattr(Workspace, "save", save_spy)
    monkeypatch.setattr("quayside.llm.mixing.FEW_CELLS", 1000)
    monkeypatch.setattr("quayside.llm.mixing._SWEEPS_PER_JOB", 2)
    skewed_df = corpus.withColumn(
        "source", expr("IF(doc_id % 3 = 0, NULL, doc_id % 5000)")
    )

    mixture = fit_mixture(skewed_df, {"source": 0.5, "topic": 1.0}, keep=0.3)

    assert mixture.cells.size > 1000 and mixture.error < 1e-3
    sampling_rates_df = (
        mixture.marginals()
        .groupBy("dimension")
        .agg(F.sum("expected") / F.sum("available"))
    )
    assert dict(sampling_rates_df.collect()) == pytest.approx(
        {"source": 0.3, "topic": 0.3}
    )
    assert not re.search(
        r"Window|SinglePartition|Coalesce", "".join(plans)
    ) and "_salt" in "".join(plans)


def test_high_cardinality_sampling_does_not_shuffle_skewed_cell(
    corpus, hot_keys, monkeypatch
):
    monkeypatch.setattr("quayside.llm.mixing.FEW_CELLS", 100)
    monkeypatch.setattr("quayside.llm.mixing._SWEEPS_PER_JOB", 1)
    skewed_df = corpus.withColumn(
        "source", expr("IF(doc_id % 3 = 0, NULL, doc_id % 5000)")
    )

    mixture = fit_mixture(skewed_df, {"source": 0.5}, keep=0.3)
    sample_df = mixture.sample(skewed_df)

    assert collect_sorted_rows(mixture.cells.rows.where("large").select("cell.*")) == [
        (None,)
    ]
    assert re.search(
        r"- Exchange .*\n.*Project .*\n.*BroadcastHashJoin LeftAnti",
        get_physical_plan(sample_df),
    )
    monkeypatch.setattr("quayside.llm.mixing.FEW_CELLS", 100_000)
    assert collect_sorted_rows(sample_df) == collect_sorted_rows(
        mixture.sample(skewed_df)
    )


def test_preserves_input_columns_for_edge_case_rows(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS).withColumn(
        "source", when(col("doc_id") > 9003, "web")
    )
    sample_df = fit_mixture(docs_df, {"source": 1.0}, keep=1).sample(docs_df)
    assert set(sample_df.columns) == {*docs_df.columns, "n_tokens"}
    assert collect_sorted_rows(
        sample_df.select("doc_id", "n_tokens", "cell")
    ) == sorted(
        (doc_id, len(tokenize_lowercase(text)), "cell")
        for doc_id, text in normalize_rows(EDGE_CASE_ROWS)
    )


def test_word_count_splits_on_ascii_whitespace(spark):
    rows = list(
        enumerate(
            map("".join, itertools.product(["", "é", "\x1c", *" \t\n\v\f\r"], repeat=4))
        )
    )
    counts_df = create_documents_df(spark, rows).select("doc_id", word_count())
    assert collect_sorted_rows(counts_df) == [
        (doc_id, len(tokenize_lowercase(text))) for doc_id, text in rows
    ]


def test_infer_topic_returns_first_match(spark):
    docs_df = create_documents_df(
        spark,
        [(1, "x = 1. All rights reserved."), (2, "x = 1"), (3, "plain"), (4, None)],
    )
    assert collect_sorted_rows(docs_df.select("doc_id", infer_topic())) == [
        (1, "legal"),
        (2, "code"),
        (3, "prose"),
        (4, "prose"),
    ]


def test_job_avoids_python_udfs_and_document_shuffles(spark, sample_tables):
    assert not re.search(
        r"Python|Arrow|Pandas|\bExchange",
        get_physical_plan(queries.balanced_sample(spark, sample_tables)),
    )


def test_empty_input(corpus):
    assert fit_mixture(corpus.limit(0), TARGETS, 0.5).sample(corpus).count() == 0
