"""Number each key's events in time order, with support for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from quayside.operators.totals import AggregateSpecs
from quayside.plans.layout import spread_by_range
from quayside.plans.scratch import materialize
from quayside.plans.sizing import get_shuffle_partitions

_SLICE = "_slice"
_POSITION = "_place"
_CONTEXT = "_context"
_SLICES_PER_TASK = 2


def number_events(
    events: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    salt_factor: Column | None,
    aggregates: AggregateSpecs | None = None,
) -> DataFrame:
    """Add a 1-based ``eventnumber``, ``next_time`` (null for a key's last event) and per-key ``aggregates``.

    ``order_by`` is the non-null time column followed by any tiebreaker columns. ``salt_factor`` comes from
    ``estimate_salt_factor``. Non-skewed keys need one window and one shuffle; hot keys are numbered in slices.
    """
    aggregates = aggregates or {}
    if salt_factor is None:
        return _number_events_by_window(events, keys, order_by, aggregates)
    non_skewed = _number_events_by_window(
        events.filter(salt_factor == 1), keys, order_by, aggregates
    )
    return non_skewed.unionByName(
        _number_events_by_slice(
            events.filter(salt_factor > 1), keys, order_by, aggregates
        )
    )


def _number_events_by_window(
    events: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: AggregateSpecs,
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return events.select(
        "*",
        row_number().over(window).cast("long").alias("eventnumber"),
        lead(order_by[0]).over(window).alias("next_time"),
        *(
            spec.combine(spec.value).over(full_window).alias(name)
            for name, spec in aggregates.items()
        ),
    )


def _number_events_by_slice(
    events: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: AggregateSpecs,
) -> DataFrame:
    """Range-partition events into balanced slices, number each slice, then adjust for the key's other slices."""
    num_slices = _SLICES_PER_TASK * get_shuffle_partitions(events.sparkSession)
    partitioned = spread_by_range(events, [*keys, *order_by], num_slices).withColumn(
        _SLICE, spark_partition_id()
    )
    # Range boundaries are non-deterministic, so both uses below must read the same materialized result.
    sliced = materialize(partitioned, "slices")

    join_key = struct(*keys, _SLICE).alias(_POSITION)
    context = _compute_slice_context(sliced, keys, order_by[0], aggregates).select(
        join_key, _CONTEXT
    )
    numbered = _number_events_by_window(
        sliced.repartitionById(num_slices, _SLICE),
        [*keys, _SLICE],
        order_by,
        aggregates,
    )
    # Only keys that span a slice boundary have context, and at most one spans each: at most two rows per slice.
    joined = numbered.select("*", join_key).join(broadcast(context), _POSITION, "left")
    adjusted_cols = {
        "eventnumber": col("eventnumber")
        + coalesce(f"{_CONTEXT}.earlier_events", lit(0)),
        "next_time": coalesce("next_time", f"{_CONTEXT}.next_time"),
        **{name: coalesce(f"{_CONTEXT}.{name}", name) for name in aggregates},
    }
    return joined.withColumns(adjusted_cols).drop(_POSITION, _SLICE, _CONTEXT)


def _compute_slice_context(
    sliced: DataFrame, keys: Sequence[str], time_col: str, aggregates: AggregateSpecs
) -> DataFrame:
    """For each slice of a multi-slice key, compute the row offset, next slice's start time and per-key aggregates."""
    summaries = sliced.groupBy(*keys, _SLICE).agg(
        count("*").alias("_events"),
        F.min(time_col).alias("_first_time"),
        *(spec.combine(spec.value).alias(name) for name, spec in aggregates.items()),
    )
    window = Window.partitionBy(*keys).orderBy(_SLICE)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    context = struct(
        F.sum("_events").over(preceding_window).alias("earlier_events"),
        lead("_first_time").over(window).alias("next_time"),
        *(
            spec.combine(name).over(full_window).alias(name)
            for name, spec in aggregates.items()
        ),
    )
    with_context = summaries.withColumns(
        {_CONTEXT: context, "_slices": count("*").over(full_window)}
    )
    return with_context.filter("_slices > 1")
