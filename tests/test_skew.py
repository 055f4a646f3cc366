"""Test that partitions stay balanced when one hot key accounts for a third of all rows."""

from collections import Counter
from functools import partial

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from quayside.operators.lookup import look_up, collect_as_dict, map_values
from quayside.operators.ordering import number_events
from quayside.operators.selection import limit_per_key, sample_by_key
from quayside.operators.skew import (
    estimate_salt_factor,
    estimate_salt_factors,
    salted_join,
    spread_by_key,
)
from quayside.plans.layout import apply_table_layout, spread_by_range
from quayside.plans.spec import TableSpec
from tests.support import get_physical_plan, collect_sorted_rows, setting

ROW_COUNT = 96_000


@pytest.fixture
def skewed(spark, hot_keys):
    """Yield a DataFrame in which a third of the rows are duplicates with key 0 and the rest have unique keys."""
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield spark.range(1, ROW_COUNT + 1, numPartitions=48).selectExpr(
            "IF(id % 3 = 0, 0, id) AS key", "1 AS time"
        )


def assert_complete_and_balanced(df):
    partition_sizes = Counter(
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    ).values()
    assert sum(partition_sizes) == ROW_COUNT
    assert max(partition_sizes) < 0.22 * ROW_COUNT


def test_only_hot_keys_are_salted(skewed):
    assert collect_sorted_rows(
        skewed.filter(estimate_salt_factor(skewed, ["key"]) > 1).distinct()
    ) == [(0, 1)]
    assert estimate_salt_factor(skewed.filter("key > 0"), ["key"]) is None
    assert estimate_salt_factor(skewed.limit(0), ["key"]) is None


def test_salt_factors_are_estimated_independently_per_key_set(skewed):
    df = skewed.selectExpr(
        "key", "IF(key = 0, 1, -key) AS hash", "monotonically_increasing_id() AS id"
    )
    key_factor, hash_factor, id_factor = estimate_salt_factors(
        df, [["key"], ["hash"], ["id"]]
    )
    assert collect_sorted_rows(df.filter(key_factor > 1).select("key").distinct()) == [
        (0,)
    ]
    assert collect_sorted_rows(
        df.filter(hash_factor > 1).select("hash").distinct()
    ) == [(1,)]
    assert (
        id_factor is None
        and df.filter(key_factor != estimate_salt_factor(df, ["key"])).isEmpty()
    )


def test_spread_by_key_balances_partitions(skewed):
    assert_complete_and_balanced(spread_by_key(skewed, ["key"]))


def test_partition_assignment_is_stable_when_retry_reorders_rows(skewed):
    def count_partition_assignments(df):
        return Counter(
            spread_by_key(df, ["key"])
            .withColumn("task", spark_partition_id())
            .collect()
        )

    assert count_partition_assignments(skewed) == count_partition_assignments(
        skewed.sortWithinPartitions(desc("key"))
    )


@pytest.mark.parametrize(
    "spread", [spread_by_key, partial(spread_by_range, ranges=8)], ids=["key", "range"]
)
def test_recomputing_lost_shuffle_output_preserves_rows(spark, hot_keys, spread):
    df = spark.range(ROW_COUNT, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )
    rdd = spread(df.repartition(16, "id"), ["key"]).rdd
    sc = spark.sparkContext
    rows_before_loss = sc.runJob(rdd, list, [0, 2, 4, 6])
    spark_env = sc._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    rows_after_loss = sc.runJob(rdd, list, [1, 3, 5, 7])
    assert sorted(row.id for row in rows_before_loss + rows_after_loss) == list(
        range(ROW_COUNT)
    )


def test_spread_by_range_balances_partitions(skewed):
    assert_complete_and_balanced(spread_by_range(skewed, ["key"], 8))


def test_table_layout_balances_highly_compressible_duplicates(spark):
    keys_df = spark.range(1, ROW_COUNT + 1, numPartitions=48).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key"
    )
    df = keys_df.selectExpr(
        "key", *(f"xxhash64(key, {n}) AS noise{n}" for n in range(12))
    )
    assert_complete_and_balanced(
        apply_table_layout(df, TableSpec("t", df.schema, sort_by=("key",)))
    )


def test_number_events_balances_partitions(skewed):
    assert_complete_and_balanced(
        number_events(
            skewed, ["key"], ["time"], estimate_salt_factor(skewed, ["key"])
        ).filter("eventnumber > 0")
    )


def test_lookup_balances_partitions(spark, skewed):
    joined_df = look_up(
        skewed,
        spark.range(10).selectExpr("id AS key", "id + 1 AS value"),
        "key",
        {"value": lit(-1)},
    )
    assert_complete_and_balanced(joined_df.filter("value = IF(key < 10, key + 1, -1)"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    right_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (1, "c"), (None, "d"), (-5, "e")], "key long, value string"
    )
    salted_df = salted_join(
        skewed, right_df, ["key"], estimate_salt_factor(skewed, ["key"]), how
    )
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        skewed.join(right_df, "key", how)
    )


def test_salted_join_rejects_full_join_and_mismatched_key_types(spark, skewed):
    salt_factor = estimate_salt_factor(skewed, ["key"])
    with pytest.raises(ValueError):
        salted_join(skewed, skewed, ["key"], salt_factor, "full")
    with pytest.raises(TypeError):
        salted_join(skewed, spark.sql("SELECT 0 AS key"), ["key"], salt_factor)


@pytest.mark.parametrize("n", [2, 1500])
def test_limit_per_key_applies_partial_limit(skewed, n):
    limited_df = limit_per_key(skewed, ["key"], ["time"], n)
    assert limited_df.count() == 2 * ROW_COUNT // 3 + n
    assert "Partial" in get_physical_plan(limited_df) or "_origin" in get_physical_plan(
        limited_df
    )


def test_larger_samples_contain_smaller_ones(spark):
    keys_df = spark.range(20_000)
    empty, small, large, full = (
        set(sample_by_key(keys_df, "id", fraction).collect())
        for fraction in (0, 0.1, 0.3, 1)
    )
    assert not empty and small < large and len(full) == 20_000
    assert len(small) == pytest.approx(2_000, rel=0.1)


def test_lookup_dicts_enforce_size_limit_and_apply_default(spark):
    assert collect_as_dict(spark.range(3), "id", col("id") * 2, most=3) == {
        0: 0,
        1: 2,
        2: 4,
    }
    with pytest.raises(ValueError):
        collect_as_dict(spark.range(4), "id", "id", most=3)
    mapped_df = spark.range(2).select(
        map_values("id", {1: "one"}, lit("?")), map_values("id", {}, lit("?"))
    )
    assert collect_sorted_rows(mapped_df) == [("?", "?"), ("one", "?")]
