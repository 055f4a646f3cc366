"""Funnel analysis: count the ordered steps that each key completes within a time window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from quayside.operators.timeline import TIMELINE, build_timelines
from quayside.operators.totals import AggregateSpecs, build_aggregate_exprs


def window_funnel(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    steps: Sequence[Column],
    window_seconds: int,
    aggregates: AggregateSpecs | None = None,
) -> DataFrame:
    """Return one row per key with its funnel ``depth`` and the requested ``aggregates``.

    The depth is the largest k for which the key has events for steps 1 to k at times t1 <= ... <= tk, with
    tk at most ``window_seconds`` after t1, or 0 if the first step never occurs. Time slices overlap by the window
    length, so every matching sequence fits in one slice and a hot key's slices can be evaluated independently.
    """
    if not steps or window_seconds < 0:
        raise ValueError(
            "a funnel needs at least one step and a window that is not negative"
        )
    aggregates = aggregates or {}
    symbols = [when(condition, step) for step, condition in enumerate(steps)]
    timelines = build_timelines(
        events, keys, time_col, symbols, len(steps), aggregates, overlap=window_seconds
    )
    depths = timelines.withColumn(
        "depth", expr(_build_depth_sql(len(steps), window_seconds))
    )
    return depths.groupBy(*keys).agg(
        F.max("depth").alias("depth"), *build_aggregate_exprs(aggregates)
    )


def _build_depth_sql(num_steps: int, window_seconds: int) -> str:
    """Build SQL for a timeline's funnel depth, tracking the latest start of any sequence that reaches each step."""

    def build_update_sql(step: int, start_expr: str) -> str:
        return f"array({', '.join(start_expr if index == step else f'starts[{index}]' for index in range(num_steps))})"

    # Events are encoded as second * num_steps + step, so convert the window to the same units.
    encoded_window = (window_seconds + 1) * num_steps
    when_clauses = " ".join(
        f"WHEN {step} THEN IF(event - starts[{step - 1}] < {encoded_window}, {build_update_sql(step, f'starts[{step - 1}]')}, starts)"
        for step in range(1, num_steps)
    )
    return f"""
        aggregate(
            {TIMELINE},
            array_repeat(CAST(NULL AS bigint), {num_steps}),
            (starts, event) -> CASE event % {num_steps} WHEN 0 THEN {build_update_sql(0, "event")} {when_clauses} END,
            starts -> size(array_compact(starts)))
    """
