"""Exact or approximate quantiles per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    isnotnull,
    lit,
    percentile,
    percentile_approx,
)

# Approximate quantiles have a relative rank error of at most 1 / _ACCURACY.
_ACCURACY = 1_000


def compute_quantiles(
    df: DataFrame,
    value_col: str,
    levels: Sequence[float],
    keys: Sequence[str] = (),
    exact: bool = True,
) -> DataFrame:
    """Return each key's non-null count (``values``) and one column per quantile level, e.g. ``p05`` for 0.05.

    Exact quantiles use linear interpolation. They are computed from a histogram, so a task holds a key's distinct
    values rather than all its rows; use them for counts, minutes and seconds. Approximate quantiles are always
    values from the input, and use bounded memory regardless of cardinality.
    """
    df = df.filter(isnotnull(value_col))
    if exact:
        histogram = df.groupBy(*keys, value_col).agg(count("*").alias("_weight"))
        summary = histogram.groupBy(*keys).agg(
            coalesce(F.sum("_weight"), lit(0)).alias("values"),
            percentile(value_col, list(levels), col("_weight")).alias("_found"),
        )
    else:
        summary = df.groupBy(*keys).agg(
            count("*").alias("values"),
            percentile_approx(value_col, list(levels), _ACCURACY).alias("_found"),
        )
    quantile_cols = (
        get("_found", index).alias(_format_quantile_name(level))
        for index, level in enumerate(levels)
    )
    return summary.select(*keys, "values", *quantile_cols)


def _format_quantile_name(level: float) -> str:
    return f"p{level * 100:02g}".replace(".", "_")
