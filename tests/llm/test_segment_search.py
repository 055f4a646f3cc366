"""Test the pruned top-k search against brute-force scoring of all pairs."""

import math

import numpy as np
import pytest

from quayside.llm import queries, sql
from quayside.llm.segment_search import summarise_segments, top_k_search
from tests.support import assert_matches_sql, collect_sorted_rows


def vectors(spark, rows, element_type: str):
    return spark.createDataFrame(
        rows, f"vec_id long, embedding array<{element_type}>"
    ).selectExpr("*", "1 cell", "2 score")


def brute_force_search(rows, k: int, metric: str) -> list[tuple]:
    valid_rows = {
        (i, tuple(v))
        for i, v in rows
        if i is not None and v and None not in v and all(map(math.isfinite, v))
    }
    sign = -1 if metric == "inner_product" else 1
    results = []
    for query_id, query in valid_rows:
        candidates = [
            (i, np.array(v))
            for i, v in valid_rows
            if i != query_id and len(v) == len(query)
        ]
        costs = sorted(
            (-(v @ query) if sign < 0 else ((v - query) ** 2).sum(), i)
            for i, v in candidates
        )
        results += [
            (query_id, rank, i, sign * cost)
            for rank, (cost, i) in enumerate(costs[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize("metric", ["inner_product", "squared_distance"])
@pytest.mark.parametrize("kind", ["long", "double"])
def test_top_k_matches_brute_force(spark, metric, kind):
    rng = np.random.default_rng(1)
    python_type = int if kind == "long" else float
    smooth_vectors = np.repeat(
        rng.integers(-40, 40, (250, 3)), 7, axis=1
    ) + rng.integers(-1, 2, (250, 21))
    tied_vectors = (
        [smooth_vectors[0]] * 40 + [np.zeros(21)] * 3 + [[1], [2], [3], [5, 5]]
    )
    rows = [
        (i, list(map(python_type, vector)))
        for i, vector in enumerate([*smooth_vectors, *tied_vectors])
    ]
    rows += [rows[3], (None, rows[4][1]), (900, None), (901, []), (902, [None] * 21)]
    rows += [(903, [math.nan] * 21), (904, [-math.inf] * 21)] * (kind == "double")
    vectors_df = vectors(spark, rows, kind)
    assert collect_sorted_rows(
        top_k_search(vectors_df, vectors_df, 5, metric, block_values=2500)
    ) == brute_force_search(rows, 5, metric)


def test_scores_beyond_double_precision_are_exact(spark):
    rows = [(0, [2**30, 1]), *((i, [2**30, i]) for i in range(1, 30))]
    vectors_df = vectors(spark, rows, "long")
    assert collect_sorted_rows(
        top_k_search(vectors_df.filter("vec_id = 0"), vectors_df, 1)
    ) == [(0, 1, 29, 2**60 + 29)]


def test_finer_summaries_give_tighter_lower_bounds():
    a, b = np.random.default_rng(2).normal(size=(2, 500, 64))
    bounds = [
        ((summarise_segments(a, n) - summarise_segments(b, n)) ** 2).sum(axis=1)
        for n in (1, 4, 16, 64)
    ]
    assert (np.diff(bounds, axis=0) > -1e-9).all() and np.allclose(
        bounds[-1], ((a - b) ** 2).sum(axis=1)
    )


def test_job_matches_reference_sql(spark, sample_tables):
    assert_matches_sql(
        queries.highest_inner_products(spark, sample_tables),
        sql.HIGHEST_INNER_PRODUCTS,
        sample_tables,
    )


def test_empty_input(spark):
    empty_df = vectors(spark, [], "float")
    single_row_df = vectors(spark, [(1, [1.0])], "float")
    assert (
        top_k_search(empty_df, single_row_df, 3).count()
        == top_k_search(single_row_df, empty_df, 3).count()
        == 0
    )
