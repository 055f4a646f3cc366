"""Distinct counts and rates."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    isnotnull,
    rint,
    try_divide,
    when,
    xxhash64,
)

# 2**14 registers: 16 KiB per sketch at most, and a standard error of 0.8%.
_SKETCH_BITS = 14


def distinct_sketch(column: Column | str) -> Column:
    """Aggregate the non-null values of any type into a HyperLogLog sketch that ``hll_union_agg`` can merge.

    Values are hashed first because the sketch supports only a few types and ignores empty strings.
    """
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _SKETCH_BITS)


def estimate_cardinality(sketch: Column) -> Column:
    """Estimate the distinct count from a HyperLogLog sketch.

    An unmerged sketch uses an estimator that depends on input order. Merging it with itself
    selects the order-independent estimator, which makes the result deterministic.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))


def count_distinct_values(column: Column | str, exact: bool = False) -> Column:
    """Count distinct non-null values. The default approximate count avoids shuffling the values."""
    return (
        count_distinct(column)
        if exact
        else estimate_cardinality(distinct_sketch(column))
    )


def percent(numerator: str, denominator: str) -> Column:
    """Return ``100 * numerator / denominator``, or null if the denominator is 0."""
    return try_divide(col(numerator) * 100.0, denominator)


def rounded_ratio(numerator: str, denominator: str, decimals: int) -> Column:
    """Return the ratio of two counts, rounded half to even.

    Scaling before dividing preserves exact ties; dividing first would introduce floating-point error.
    """
    scale = 10**decimals
    return rint(try_divide(col(numerator) * scale, denominator)) / scale
