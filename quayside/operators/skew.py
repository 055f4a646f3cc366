"""Detect hot keys and salt them to mitigate data skew in shuffles and joins."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from quayside.plans.layout import compute_salt_hash
from quayside.plans.sizing import get_shuffle_partitions

MIN_ROWS_SETTING = "spark.quayside.hotKey.minRows"

_DEFAULT_MIN_ROWS = 20_000
_MIN_BUCKETS = 256
_BUCKETS_PER_TASK = 8
# Salted groups are assigned to tasks by hash, so they must be small to keep the tasks balanced.
_PARTS_PER_THRESHOLD = 8
_SALT = "_salt"


def estimate_salt_factor(
    rows: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> Column | None:
    """Return an expression for the number of salt values each row's key needs, or ``None`` if no key is hot.

    A key is hot if it exceeds both half the average rows per task and ``spark.quayside.hotKey.minRows``, so there
    are fewer than two hot keys per task. Rows are first counted by hash bucket, which reads only the key columns
    and shuffles only counts. Individual keys are counted only in buckets above the threshold. Passing a known
    ``row_count`` skips both passes when the input is too small to have hot keys.
    """
    return estimate_salt_factors(rows, [keys], row_count)[0]


def estimate_salt_factors(
    rows: DataFrame, keys: Sequence[Sequence[str]], row_count: int | None = None
) -> list[Column | None]:
    """Compute ``estimate_salt_factor`` for several sets of key columns, with no extra passes over the data."""
    spark = rows.sparkSession
    min_rows = int(spark.conf.get(MIN_ROWS_SETTING, str(_DEFAULT_MIN_ROWS)))
    if row_count is not None and row_count <= min_rows:
        return [None] * len(keys)
    num_partitions = get_shuffle_partitions(spark)
    hashes = [xxhash64(*columns) for columns in keys]
    hashed = rows.select(posexplode(array(*hashes)).alias("key", "hash"))
    num_buckets = max(_MIN_BUCKETS, _BUCKETS_PER_TASK * num_partitions)
    bucket = col("key") * num_buckets + pmod("hash", lit(num_buckets))
    bucket_counts = hashed.groupBy(bucket.alias("index")).count()
    threshold, hot_buckets = bucket_counts.selectExpr(
        f"greatest({min_rows}, sum(count) / {2 * num_partitions * len(keys)}) AS threshold",
        "filter(collect_list(struct(index, count)), bucket -> bucket.count > threshold).index",
    ).first()
    if not hot_buckets:
        return [None] * len(keys)

    hot_keys = (
        hashed.filter(bucket.isin(hot_buckets))
        .groupBy("key", "hash")
        .count()
        .filter(col("count") > threshold)
    )
    salt_factors = [{} for _ in keys]
    for key_index, key_hash, count in hot_keys.collect():
        salt_factors[key_index][key_hash] = math.ceil(
            _PARTS_PER_THRESHOLD * count / threshold
        )
    return list(map(_lookup_salt_factor, hashes, salt_factors))


def _lookup_salt_factor(key: Column, parts: dict[int, int]) -> Column | None:
    # Map lookup is a linear scan, so put the hottest keys first.
    entries = ", ".join(
        f"{key_hash}L, {parts[key_hash]}"
        for key_hash in sorted(parts, key=parts.get, reverse=True)
    )
    return (
        when(key.isin(list(parts)), expr(f"map({entries})")[key]).otherwise(1)
        if parts
        else None
    )


def spread_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by key, salting hot keys, so that a write partitioned by key produces few files."""
    salt_factor = estimate_salt_factor(rows, keys)
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    if salt_factor is None:
        return rows.repartition(num_partitions, *keys)
    return (
        _add_salt(rows, salt_factor)
        .repartition(num_partitions, *keys, _SALT)
        .drop(_SALT)
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    parts: Column | None,
    how: str = "inner",
) -> DataFrame:
    """Run an inner, left, semi or anti join, splitting each hot key of ``left`` across ``parts`` salt values.

    ``parts`` comes from ``estimate_salt_factor``. Only rows of ``right`` with a hot key are replicated.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the copied rows")
    if parts is None:
        return left.join(right, list(keys), how)
    if left.select(*keys).dtypes != right.select(*keys).dtypes:
        raise TypeError(
            "hot keys are recognised by their hash, so both sides need the same key types"
        )
    replicated = right.withColumn(_SALT, explode(sequence(lit(0), parts - 1)))
    return _add_salt(left, parts).join(replicated, [*keys, _SALT], how).drop(_SALT)


def _add_salt(rows: DataFrame, parts: Column) -> DataFrame:
    return rows.withColumn(
        _SALT,
        when(parts > 1, pmod(compute_salt_hash(rows), parts).cast("int")).otherwise(0),
    )
