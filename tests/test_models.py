"""Evaluate the models on held-out data or against ground-truth labels."""

import datetime as dt

import pytest

from quayside.flights import model
from quayside.flights.queries import flight_delay_model
from quayside.samples.models import classify, assign_clusters
from quayside.samples.queries import flower_clusters, wine_class_model
from quayside.samples.schema import FLOWER_MEASUREMENTS
from tests.support import collect_sorted_rows, run_sql

SLOT_SCHEMA = "flightdate date, carrier string, origin string, hour long, flights long, delayed long"


def test_wine_classifier_is_accurate_on_held_out_data(spark, sample_tables):
    predictions = wine_class_model(spark, sample_tables).toPandas()
    held_out = run_sql(
        "SELECT sample_id FROM wine_samples WHERE sample_id % 5 = 0", sample_tables
    )
    assert sorted(predictions.sample_id) == sorted(held_out["sample_id"].to_pylist())
    assert (predictions["class"] == predictions.predicted_class).mean() >= 0.85


@pytest.mark.parametrize(
    "labels, expected",
    [([-4, -4, 90, 90], [-4, 90]), ([7] * 4, [7, 7]), ([None] * 4, [None, None])],
)
def test_classify_handles_arbitrary_labels_and_constant_feature(
    spark, labels, expected
):
    train_df = spark.createDataFrame(
        zip(labels, [0.0, 1.0, 9.0, 10.0], [3.0] * 4), "kind int, x double, y double"
    )
    test_df = spark.createDataFrame([(0.5, 3.0), (9.5, 3.0)], "x double, y double")
    assert [
        row[-1]
        for row in collect_sorted_rows(classify(train_df, test_df, "kind", ["x", "y"]))
    ] == expected


def test_flower_cluster_inertia_does_not_exceed_species_inertia(spark, sample_tables):
    flowers = run_sql("FROM flower_samples", sample_tables).to_pandas()
    flowers = flowers.merge(
        flower_clusters(spark, sample_tables).toPandas(), how="outer", validate="1:1"
    )
    features = flowers[list(FLOWER_MEASUREMENTS)]

    def compute_inertia(group_col: str) -> float:
        return (
            ((features - features.groupby(flowers[group_col]).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    mean_petal_lengths = flowers.groupby("cluster").petal_length.mean()
    assert (
        list(mean_petal_lengths.index) == [0, 1, 2]
        and mean_petal_lengths.is_monotonic_increasing
    )
    assert compute_inertia("cluster") <= compute_inertia("species")


@pytest.mark.parametrize(
    "values, expected",
    [([], []), ([2.0, 2.0], [0, 0]), ([0.0] * 50 + [0.001, 0.002], [0] * 50 + [1, 2])],
)
def test_clustering_handles_few_distinct_points(spark, values, expected):
    points_df = spark.createDataFrame([(value,) for value in values], "x double")
    assert [
        label
        for _, label in collect_sorted_rows(
            assign_clusters(points_df, ["x"], k=3, number_by="x")
        )
    ] == expected


def test_delay_model_auc_exceeds_chance_on_held_out_years(spark, sample_tables):
    predictions = flight_delay_model(spark, sample_tables).toPandas()
    held_out = run_sql(
        "SELECT count(*) AS n FROM flights WHERE year(flightdate) >= 2008",
        sample_tables,
    )
    assert (
        predictions.flights.sum() == held_out["n"][0].as_py()
        and predictions.probability.between(0, 1).all()
    )

    counts_by_score = predictions.groupby("probability")[["flights", "delayed"]].sum()
    on_time = counts_by_score.flights - counts_by_score.delayed
    concordant_pairs = (
        counts_by_score.delayed * (on_time.cumsum() - on_time / 2)
    ).sum()
    roc_auc = concordant_pairs / (counts_by_score.delayed.sum() * on_time.sum())
    assert roc_auc >= 0.65


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_unseen_categories_fall_back_to_base_rate(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(model, "MAX_BROADCAST_EFFECTS", broadcast_limit)
    train_rows = [
        (dt.date(2000, 1, 3), "A", "X", 6, 49, 0),
        (dt.date(2000, 1, 3), "A", "X", 22, 49, 19),
    ]
    slots_df = spark.createDataFrame(
        [*train_rows, (dt.date(2010, 7, 4), "new", "", -1, 1, 0)], SLOT_SCHEMA
    )
    fitted_model = model.DelayModel.fit(slots_df.where("carrier = 'A'"))
    early_prob, late_prob, unseen_prob = (
        row[-1] for row in collect_sorted_rows(fitted_model.score(slots_df))
    )
    assert 0 < early_prob < unseen_prob < late_prob and unseen_prob == pytest.approx(
        0.2
    )
    assert {
        row.probability
        for row in model.DelayModel.fit(slots_df.limit(0)).score(slots_df).collect()
    } == {0.5}
