"""Compact, bounded event timelines for evaluating funnels and sequence patterns.

Each event is encoded as ``second * alphabet_size + symbol``, where the symbol identifies the event type. A timeline
is the sorted set of encoded events for one key and time slice. The set is built and deduplicated before the shuffle,
so its size is bounded by the slice duration regardless of how many rows the key has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    floor,
    lit,
    pmod,
    sort_array,
    unix_seconds,
)

from quayside.functions.dates import SECONDS_PER_DAY
from quayside.operators.totals import (
    AggregateSpecs,
    build_aggregate_exprs,
    build_aggregate_inputs,
)

SLICE = "_slice"
TIMELINE = "_timeline"


def build_timelines(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    symbols: Sequence[Column],
    alphabet_size: int,
    aggregates: AggregateSpecs,
    overlap: int = 0,
) -> DataFrame:
    """Return one row per key and time slice, with its timeline and partial aggregates.

    Each input row emits one event per non-null value in ``symbols``, and contributes to the aggregates even if
    it emits none. Each timeline extends ``overlap`` seconds into the next slice.
    """
    slice_seconds = max(SECONDS_PER_DAY, 4 * overlap)
    symbol_names = [f"_symbol{index}" for index in range(len(symbols))]
    sliced = df.select(
        *keys,
        floor(unix_seconds(time_col) / slice_seconds).alias(SLICE),
        pmod(unix_seconds(time_col), lit(slice_seconds)).alias("_second"),
        *(
            symbol.alias(name)
            for symbol, name in zip(symbols, symbol_names, strict=True)
        ),
        *build_aggregate_inputs(aggregates),
    )

    event_exprs = [f"_second * {alphabet_size} + {name}" for name in symbol_names]
    if overlap:
        event_exprs += [
            f"IF(_second < {overlap}, {expr} + {slice_seconds * alphabet_size}L, NULL)"
            for expr in event_exprs
        ]
    exploded = sliced.selectExpr(
        "*", f"posexplode(array({', '.join(event_exprs)})) AS (_copy, _event)"
    )
    exploded = exploded.filter("_copy = 0 OR _event IS NOT NULL").withColumns(
        {
            SLICE: F.expr(f"IF(_copy < {len(symbols)}, {SLICE}, {SLICE} - 1)"),
            **{name: F.expr(f"IF(_copy = 0, {name}, NULL)") for name in aggregates},
        }
    )
    timeline = sort_array(collect_set("_event")).alias(TIMELINE)
    return exploded.groupBy(*keys, SLICE).agg(
        timeline, *build_aggregate_exprs(aggregates)
    )
