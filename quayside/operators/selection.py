"""Row selection: global top-k, per-key limits and deterministic sampling by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    row_number,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

_RANK = "_rank"
_ORIGIN = "_origin"


def top_k(
    df: DataFrame, metric_col: str, tiebreakers: Sequence[str], k: int
) -> DataFrame:
    """Return the top ``k`` rows, ordered by ``metric_col`` descending and then ``tiebreakers`` ascending.

    Each task keeps only ``k`` rows, which avoids a full sort.
    """
    return df.orderBy(desc(metric_col), *tiebreakers).limit(k)


def limit_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows for each key.

    Each task keeps at most ``n`` rows per key before the shuffle, so hot keys do not cause skew. Spark does this
    automatically up to its window group limit threshold; above that, it is done explicitly.
    """

    def apply_limit(input_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return input_df.withColumn(_RANK, rank).filter(col(_RANK) <= n).drop(_RANK)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = apply_limit(
            df.withColumn(_ORIGIN, spark_partition_id()), [*keys, _ORIGIN]
        ).drop(_ORIGIN)
    return apply_limit(df, keys)


def sample_by_key(df: DataFrame, key: str, fraction: float) -> DataFrame:
    """Sample approximately ``fraction`` of the keys and return all their rows.

    Sampling depends only on the key's hash, so it is consistent across runs and tables, and a larger sample is
    a superset of every smaller one.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"not a fraction: {fraction}")
    # Use the top 53 bits of the hash, which a double can represent exactly.
    return df.filter(shiftrightunsigned(xxhash64(key), 11) < fraction * 2**53)
