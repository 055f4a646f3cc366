"""Compute the peak number of concurrent intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, inline, timestamp_seconds

from quayside.functions.dates import SECONDS_PER_DAY

# Carries the open interval count across days and keeps the earliest day with the highest peak.
_PEAK_ACROSS_DAYS_SQL = """
    aggregate(
        sort_array(collect_list(struct(_day, _net, _best))),
        struct(0L AS open, 0L AS peak, CAST(NULL AS bigint) AS second),
        (so_far, day) -> struct(
            so_far.open + day._net AS open,
            greatest(so_far.peak, so_far.open + day._best.open) AS peak,
            IF(so_far.open + day._best.open > so_far.peak, -day._best.earliness, so_far.second) AS second))
"""


def compute_peak_overlap(
    intervals: DataFrame, start_col: str, end_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return each key's ``peak`` concurrency, earliest ``peak_time``, and time range ``first_time`` to ``last_time``.

    Intervals are half-open, ``[start_col, end_col)``, in whole seconds. Adjacent intervals therefore do not
    overlap and empty ones are never open; ``peak_time`` is null if no interval is ever open. Intervals with a
    null endpoint, or that end before they start, are ignored.

    Start and end deltas are summed per second before the shuffle, and the running sum is partitioned by day, so
    a window partition has at most one row per second of the day.
    """
    endpoints_sql = f"array(struct(unix_seconds({start_col}) AS s, 1 AS c), struct(unix_seconds({end_col}) AS s, -1 AS c))"
    per_second = (
        intervals.filter(col(start_col) <= col(end_col))
        .select(*keys, inline(expr(endpoints_sql)).alias("_second", "_change"))
        .groupBy(*keys, "_second")
        .agg(F.sum("_change").alias("_change"))
        .withColumn("_day", floor(col("_second") / SECONDS_PER_DAY))
    )
    running_window = (
        Window.partitionBy(*keys, "_day")
        .orderBy("_second")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    per_day = (
        per_second.withColumn("_open", F.sum("_change").over(running_window))
        .groupBy(*keys, "_day")
        .agg(
            F.sum("_change").alias("_net"),
            expr("max(struct(_open AS open, -_second AS earliness))").alias("_best"),
            F.min("_second").alias("_first"),
            F.max("_second").alias("_last"),
        )
    )
    overall = per_day.groupBy(*keys).agg(
        expr(_PEAK_ACROSS_DAYS_SQL).alias("_overall"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
    )
    return overall.select(
        *keys,
        "_overall.peak",
        timestamp_seconds("_overall.second").alias("peak_time"),
        timestamp_seconds("_first").alias("first_time"),
        timestamp_seconds("_last").alias("last_time"),
    )
