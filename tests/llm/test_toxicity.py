"""Test the toxicity classifier's accuracy on unlabelled and held-out documents."""

import numpy as np
import pytest
from pyspark.sql.functions import avg

from quayside.llm import queries
from quayside.llm.corpus import read_table
from quayside.llm.positive_unlabelled import compute_risk_gradients
from quayside.llm.toxicity import estimate_class_prior, fit_toxicity
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    normalize_rows,
)
from tests.support import collect_sorted_rows

# Made-up insults.
INSULTS = ["Grumbwit!", "grumbwits", "zorknoodle,", "(blarg)"]
ROWS = [
    (
        i,
        f"{generate_text(i, 30)} {INSULTS[i // 5 % 4] * (i % 5 == 0)} {generate_text(i + 5000, i % 40)}",
    )
    for i in range(1000)
]


def create_confirmed_ids_df(spark, ids):
    return spark.createDataFrame([(doc_id,) for doc_id in ids], "doc_id long")


def test_detects_unlabelled_toxic_documents(spark):
    rows = [*ROWS, *EDGE_CASE_ROWS, (7000, generate_text(1, 150_000) + " zorknoodles")]
    docs_df = create_documents_df(spark, rows)
    model = fit_toxicity(
        docs_df,
        create_confirmed_ids_df(spark, [*range(0, 400, 5), 0, None, 123_456]),
        prior=0.2,
    )
    predictions = collect_sorted_rows(model.classify(docs_df))

    toxic_ids = {*range(0, 1000, 5), 7000}
    assert [(doc_id, predicted) for doc_id, _, predicted in predictions] == sorted(
        (i, i in toxic_ids) for i, _ in normalize_rows(rows)
    )
    assert all(0 <= score <= 1 for _, score, _ in predictions)


def test_bounded_sample_is_independent_of_partitioning(spark):
    confirmed_ids_df = create_confirmed_ids_df(spark, range(0, 1000, 5))
    a, b = (
        fit_toxicity(
            create_documents_df(spark, ROWS, n),
            confirmed_ids_df,
            0.2,
            max_confirmed=120,
            max_unlabelled=600,
        )
        for n in (1, 4)
    )
    assert (
        len(a.features)
        and np.array_equal(a.features, b.features)
        and np.array_equal(a.weights, b.weights)
    )


def test_gradients_reverse_when_risk_is_negative():
    is_positive = np.arange(10) < 2
    assert (
        compute_risk_gradients(np.zeros(10), is_positive, ~is_positive, 0.3)[
            is_positive
        ]
        < 0
    ).all()
    overfit_gradients = compute_risk_gradients(
        np.where(is_positive, 5.0, -5.0), is_positive, ~is_positive, 0.3
    )
    assert (overfit_gradients[is_positive] > 0).all() and (
        overfit_gradients[~is_positive] < 0
    ).all()


def test_held_out_accuracy(spark, sample_tables):
    scores_df = queries.toxicity_scores(spark, sample_tables).filter("held_out")
    labelled_df = scores_df.join(read_table(spark, sample_tables, "labels"), "doc_id")
    positive_rate_by_label = dict(
        labelled_df.groupBy("toxic").agg(avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] > 0.6 and positive_rate_by_label[0] < 0.03


def test_empty_input_and_missing_labels(spark):
    labels_df = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    model = fit_toxicity(
        create_documents_df(spark, ROWS[:9]),
        create_confirmed_ids_df(spark, []),
        estimate_class_prior(labels_df),
    )
    assert collect_sorted_rows(
        model.classify(create_documents_df(spark, ROWS[:1]))
    ) == [(0, pytest.approx(0, abs=1e-5), 0)]
    empty_df = create_documents_df(spark, [])
    assert (
        fit_toxicity(empty_df, create_confirmed_ids_df(spark, [1]), 0.1)
        .classify(empty_df)
        .count()
        == 0
    )
