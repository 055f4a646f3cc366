"""Match and count patterns in the ordered events of each key."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, nullif, when

from quayside.operators.timeline import SLICE, TIMELINE, build_timelines
from quayside.operators.totals import AggregateSpecs, build_aggregate_exprs

_MAX_TRANSITIONS = 1 << 16
# Slices with more events than this are pre-aggregated; smaller ones are cheaper to pass through unchanged.
_BUSY_EVENT_THRESHOLD = 64


class PatternStep(NamedTuple):
    """A step that matches an event satisfying the condition at index ``condition``. Other events may occur
    between it and the previous step unless ``directly`` is set."""

    condition: int
    directly: bool = False


def count_sequence_matches(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    conditions: Sequence[Column],
    pattern: Sequence[PatternStep],
    aggregates: AggregateSpecs | None = None,
) -> DataFrame:
    """Return one row per key with its number of non-overlapping ``matches`` and its ``aggregates``.

    Events that meet no condition are ignored for matching. Within one second, events follow the order of their
    conditions, and rows that meet the same conditions are deduplicated into one event.

    A time slice with many events is evaluated independently, once for each possible starting state. It then
    costs a single lookup when the key's slices are combined, so the final aggregation stays cheap for hot keys.
    """
    aggregates = aggregates or {}
    transitions = _build_transition_table(pattern, len(conditions))
    alphabet_size = 1 << len(conditions)
    num_states = len(transitions) // alphabet_size
    condition_mask = sum(
        when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(conditions)
    )

    # Progress is encoded as matches * num_states + state; each transition is the delta that an event adds to it.
    delta_sql = f"array({', '.join(map(str, transitions))})[int(progress % {num_states} * {alphabet_size} + event % {alphabet_size})]"
    advance_sql = f"(progress, event) -> progress + {delta_sql}"
    outcomes_sql = f"transform(sequence(0L, {num_states - 1}L), state -> aggregate({TIMELINE}, state, {advance_sql}) - state)"
    summary_sql = f"""
        CASE WHEN size({TIMELINE}) > {_BUSY_EVENT_THRESHOLD} THEN struct({SLICE}, true AS busy, {outcomes_sql} AS content)
             WHEN size({TIMELINE}) > 0 THEN struct({SLICE}, false AS busy, {TIMELINE} AS content) END
    """
    progress_sql = f"""
        aggregate(sort_array(collect_list({summary_sql})), 0L, (so_far, slice) ->
            IF(slice.busy, so_far + slice.content[int(so_far % {num_states})], aggregate(slice.content, so_far, {advance_sql})))
    """
    timelines = build_timelines(
        events,
        keys,
        time_col,
        [nullif(condition_mask, lit(0))],
        alphabet_size,
        aggregates,
    )
    return timelines.groupBy(*keys).agg(
        expr(f"{progress_sql} DIV {num_states} AS matches"),
        *build_aggregate_exprs(aggregates),
    )


def find_sequence_matches(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    conditions: Sequence[Column],
    pattern: Sequence[PatternStep],
    aggregates: AggregateSpecs | None = None,
) -> DataFrame:
    """Return the keys whose events match the pattern, with their ``aggregates``. See ``count_sequence_matches``."""
    return (
        count_sequence_matches(events, keys, time_col, conditions, pattern, aggregates)
        .filter("matches > 0")
        .drop("matches")
    )


def _build_transition_table(
    pattern: Sequence[PatternStep], num_conditions: int
) -> list[int]:
    """Build a flat table of progress deltas, indexed by state and condition bitmask.

    A state is the set of pattern steps that the next event can match. State 0 is the initial state, and a
    complete match resets to it.
    """
    if not pattern or not all(0 <= step.condition < num_conditions for step in pattern):
        raise ValueError(
            "a pattern needs at least one step, and each must name a condition"
        )
    initial = frozenset({0})
    states, transitions = [initial], []
    for state_index, state in enumerate(states):
        if len(states) << num_conditions > _MAX_TRANSITIONS:
            raise ValueError("the pattern has too many conditions or steps")
        for condition_mask in range(1 << num_conditions):
            next_steps = {
                step + 1
                for step in state
                if condition_mask >> pattern[step].condition & 1
            }
            matched = len(pattern) in next_steps
            next_state = (
                initial
                if matched
                else initial
                | next_steps
                | {s for s in state if not pattern[s].directly}
            )
            if next_state not in states:
                states.append(next_state)
            transitions.append((matched, states.index(next_state) - state_index))
    return [matched * len(states) + state_delta for matched, state_delta in transitions]
