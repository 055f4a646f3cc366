"""Retention analysis: per-key retention flags, element-wise sums and cohort retention curves."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    unix_date,
    when,
)

# Number of days that fit in a bigint bitmask, excluding the sign bit.
_MASK_DAYS = 63


def retention_flags(*conditions: Column) -> Column:
    """Aggregate to an array of flags: 1 for each condition met by any row, or all 0 if the first is never met."""
    flags = [F.max(when(condition, 1).otherwise(0)) for condition in conditions]
    return array(*(flags[0] * flag for flag in flags))


def sum_arrays_elementwise(
    df: DataFrame, array_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Sum arrays element-wise per key. The result has the length of the key's longest array."""
    sums = (
        df.select(*keys, posexplode_outer(array_col).alias("_place", "_value"))
        .groupBy(*keys, "_place")
        .agg(F.sum("_value").alias("_value"))
    )
    sorted_sums = sort_array(
        collect_list(when(isnotnull("_place"), struct("_place", "_value")))
    )
    return sums.groupBy(*keys).agg(sorted_sums["_value"].alias(array_col))


def compute_cohort_curves(
    events: DataFrame, key: str, date_col: str, num_days: int
) -> DataFrame:
    """Return a retention ``curve`` per ``cohort_date``: how many of that day's keys are active 0, 1, ... days later.

    Each key's activity is aggregated into bitmasks per block of cohort dates. There is one mask per span of the
    curve, covering that span for every date in the block. This needs a single shuffle of a few masks per key
    instead of a self-join on active days.
    """
    if num_days < 1:
        raise ValueError(f"a curve has at least one day, not {num_days}")
    span_days = min(num_days, (_MASK_DAYS + 1) // 2)
    block_days = _MASK_DAYS - (span_days - 1)
    offsets = range(0, num_days, span_days)
    bit = f"pmod(_day - _start, {block_days})"
    masks = (
        events.select(
            key,
            unix_date(date_col).alias("_day"),
            explode(lit(list(offsets))).alias("_start"),
        )
        .selectExpr(
            "*",
            f"explode(IF({bit} < {span_days - 1}, array({bit}, {bit} + {block_days}), array({bit}))) AS _bit",
        )
        .groupBy(key, expr("_day - _start - _bit").alias("_first_day"))
        .agg(
            *(
                expr(
                    f"bit_or(IF(_start = {offset}, shiftleft(1L, _bit), 0)) AS _mask{offset}"
                )
                for offset in offsets
            )
        )
    )
    # Many keys have identical masks, so group them and unpack each distinct combination only once.
    active_days = (
        masks.groupBy("_first_day", *(f"_mask{offset}" for offset in offsets))
        .agg(count("*").alias("_keys"))
        .selectExpr("*", f"explode(sequence(0, {block_days - 1})) AS _bit")
        .filter("getbit(_mask0, _bit) = 1")
    )
    curve_sql = ", ".join(
        f"sum(_keys * getbit(_mask{n - n % span_days}, _bit + {n % span_days}))"
        for n in range(num_days)
    )
    cohort_date = expr("date_from_unix_date(_first_day + _bit)").alias("cohort_date")
    return active_days.groupBy(cohort_date).agg(
        expr(f"array({curve_sql})").alias("curve")
    )
