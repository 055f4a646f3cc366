"""Extra aggregates that an operator computes in the same pass, saving the caller a second scan and a join."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column


class AggregateSpec(NamedTuple):
    """A per-key aggregate of ``value``. Keys are processed in slices, so ``combine`` must also be able to merge
    its own partial results, as ``sum``, ``min`` and ``max`` can."""

    combine: Callable[[Column | str], Column]
    value: Column


AggregateSpecs = Mapping[str, AggregateSpec]


def build_aggregate_inputs(aggregates: AggregateSpecs) -> list[Column]:
    """Return each aggregate's input expression, aliased to the aggregate's name."""
    return [spec.value.alias(name) for name, spec in aggregates.items()]


def build_aggregate_exprs(aggregates: AggregateSpecs) -> list[Column]:
    """Return expressions that apply each aggregate to the column of the same name."""
    return [spec.combine(name).alias(name) for name, spec in aggregates.items()]
