"""Tests comparing the funnel, sequence, overlap, retention and numbering operators with brute-force results.

Many small random cases are batched into one DataFrame, each under its own key.
"""

import datetime as dt
import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, timestamp_seconds, unix_seconds

from quayside.functions.dates import SECONDS_PER_DAY
from quayside.operators.funnel import window_funnel
from quayside.operators.ordering import number_events
from quayside.operators.overlap import compute_peak_overlap
from quayside.operators.quantiles import compute_quantiles
from quayside.operators.retention import (
    compute_cohort_curves,
    retention_flags,
    sum_arrays_elementwise,
)
from quayside.operators.sequences import (
    PatternStep,
    count_sequence_matches,
    find_sequence_matches,
)
from quayside.operators.skew import estimate_salt_factor
from quayside.operators.totals import AggregateSpec
from tests.support import sort_rows, collect_sorted_rows


def create_events_df(spark, cases):
    """Build an events DataFrame. Each case is a list of (letters, second); each letter is a condition the event meets."""
    rows = [
        (key, letters, second)
        for key, case in enumerate(cases)
        for letters, second in case
    ]
    df = spark.createDataFrame(rows, "key int, letters string, second long")
    return df.withColumn("time", timestamp_seconds("second"))


def build_conditions(letters="abc"):
    return [col("letters").contains(letter) for letter in letters]


def parse(text):
    return [
        (letters, int(second))
        for letters, second in (event.split("@") for event in text.split())
    ]


def generate_random_cases(
    seed, num_cases, max_events, seconds, letters=("a", "a", "b", "c", "x", "ac", "ab")
):
    rng = random.Random(seed)
    return [
        [
            (rng.choice(letters), rng.choice(seconds))
            for _ in range(rng.randint(1, max_events))
        ]
        for _ in range(num_cases)
    ]


def funnel_by_brute_force(case, window):
    step_times = [
        [second for letters, second in case if step in letters] for step in "abc"
    ]
    chains = (
        chain
        for depth in range(1, 4)
        for chain in itertools.product(*step_times[:depth])
    )
    return max(
        (len(c) for c in chains if list(c) == sorted(c) and c[-1] - c[0] <= window),
        default=0,
    )


def matches_by_brute_force(case, pattern):
    event_masks = {
        (second, sum(1 << "abc".index(c) for c in letters if c != "x"))
        for letters, second in case
    }
    text = "".join(str(mask) for _, mask in sorted(event_masks) if mask)
    char_classes = [
        "["
        + "".join(str(mask) for mask in range(8) if mask >> step.condition & 1)
        + "]"
        for step in pattern
    ]
    regex = re.compile(
        char_classes[0]
        + "".join(
            ("" if s.directly else ".*") + c
            for s, c in zip(pattern[1:], char_classes[1:])
        )
    )
    count = start = 0
    for end in range(1, len(text) + 1):
        if regex.search(text[start:end]):
            count, start = count + 1, end
    return count


def test_funnel_returns_expected_depths(spark):
    expected_depths = {
        "a@0 b@5 c@10": 3,
        "a@0 b@5 c@11": 2,
        "a@0 a@8 b@9 c@17": 3,
        "b@0": 0,
        "x@0": 0,
        "c@4 b@4 a@4": 3,
    }
    result_df = window_funnel(
        create_events_df(spark, map(parse, expected_depths)),
        ["key"],
        "time",
        build_conditions(),
        10,
    )
    assert collect_sorted_rows(result_df) == list(enumerate(expected_depths.values()))


@pytest.mark.parametrize(
    "window, unit", [(0, 1), (3, 1), (6, 1), (3 * SECONDS_PER_DAY, SECONDS_PER_DAY)]
)
def test_funnel_across_time_buckets(spark, window, unit):
    seconds = [
        boundary + offset * unit
        for boundary in (0, SECONDS_PER_DAY)
        for offset in range(-5, 6)
    ]
    cases = generate_random_cases(window, 1500, 12, seconds)
    aggregates = {"rows": AggregateSpec(F.sum, lit(1))}
    result_df = window_funnel(
        create_events_df(spark, cases),
        ["key"],
        "time",
        build_conditions(),
        window,
        aggregates,
    )
    assert collect_sorted_rows(result_df) == [
        (key, funnel_by_brute_force(c, window), len(c)) for key, c in enumerate(cases)
    ]


def test_single_step_funnel(spark):
    result_df = window_funnel(
        create_events_df(spark, map(parse, ["a@1", "b@1"])),
        ["key"],
        "time",
        build_conditions("a"),
        5,
    )
    assert collect_sorted_rows(result_df) == [(0, 1), (1, 0)]


def test_sequences_ignore_events_matching_no_condition(spark):
    events_df = create_events_df(
        spark, [parse("a@1 x@2 b@3 a@4 a@5 b@6"), parse("x@1")]
    )
    pattern = [PatternStep(0), PatternStep(1, directly=True)]
    assert collect_sorted_rows(
        count_sequence_matches(
            events_df, ["key"], "time", build_conditions("ab"), pattern
        )
    ) == [(0, 2), (1, 0)]
    assert collect_sorted_rows(
        find_sequence_matches(
            events_df, ["key"], "time", build_conditions("ab"), pattern
        )
    ) == [(0,)]


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    pattern=st.lists(
        st.builds(PatternStep, st.integers(0, 2), st.booleans()), min_size=1, max_size=4
    )
)
def test_sequence_counts_for_any_pattern(spark, pattern):
    small_cases = generate_random_cases(
        1,
        200,
        12,
        [
            day * SECONDS_PER_DAY + second
            for day in (-1, 0, 2)
            for second in range(-2, 3)
        ],
    )
    large_cases = generate_random_cases(
        2, 20, 500, [*range(-150, 150), 5 * SECONDS_PER_DAY]
    )
    result_df = count_sequence_matches(
        create_events_df(spark, small_cases + large_cases),
        ["key"],
        "time",
        build_conditions(),
        pattern,
    )
    assert collect_sorted_rows(result_df) == [
        (key, matches_by_brute_force(case, pattern))
        for key, case in enumerate(small_cases + large_cases)
    ]


@pytest.mark.parametrize("pattern", [[], [PatternStep(3)]])
def test_rejects_invalid_patterns(spark, pattern):
    with pytest.raises(ValueError):
        count_sequence_matches(
            create_events_df(spark, [parse("a@0")]),
            ["key"],
            "time",
            build_conditions(),
            pattern,
        )


def test_peak_overlap(spark):
    rng = random.Random(3)
    timestamps = [
        day * SECONDS_PER_DAY + second for day in (-1, 0, 1, 4) for second in (-1, 0, 1)
    ]
    cases = [[(1, 3), (1, 6), (2, 5), (3, 7)], [(5, 5)], [(1, 2), (2, 3)]]
    cases += [
        [tuple(sorted(rng.choices(timestamps, k=2))) for _ in range(rng.randint(1, 9))]
        for _ in range(400)
    ]

    def compute_expected(intervals):
        peak, negated_time = max(
            (sum(a <= t < b for a, b in intervals), -t) for t, _ in intervals
        )
        return (
            peak,
            -negated_time if peak else None,
            min(intervals)[0],
            max(b for _, b in intervals),
        )

    rows = [
        (key, *interval)
        for key, intervals in enumerate(cases)
        for interval in [*intervals, (9, 2), (None, 1)]
    ]
    intervals_df = spark.createDataFrame(rows, "key int, a long, b long").selectExpr(
        "key", "timestamp(a) a", "timestamp(b) b"
    )
    result_df = compute_peak_overlap(intervals_df, "a", "b", ["key"])
    epoch_seconds_df = result_df.select(
        "key", "peak", *map(unix_seconds, ("peak_time", "first_time", "last_time"))
    )
    assert compute_expected(cases[0])[:2] == (3, 2)
    assert collect_sorted_rows(epoch_seconds_df) == [
        (key, *compute_expected(intervals)) for key, intervals in enumerate(cases)
    ]
    assert collect_sorted_rows(
        compute_peak_overlap(intervals_df.limit(0), "a", "b")
    ) == [(0, None, None, None)]


def test_retention_requires_first_condition(spark):
    visits_df = spark.createDataFrame(
        [(1, 1), (1, 3), (1, None), (2, 2), (2, 3)], "user int, day int"
    )
    flags_df = visits_df.groupBy("user").agg(
        retention_flags(*(col("day") == day for day in (1, 2, 3))).alias("flags")
    )
    assert collect_sorted_rows(flags_df) == [(1, [1, 0, 1]), (2, [0, 0, 0])]
    assert collect_sorted_rows(sum_arrays_elementwise(flags_df, "flags")) == [
        ([1, 0, 1],)
    ]


def test_elementwise_sum_handles_variable_length_arrays(spark):
    rows = [("a", [1]), ("a", [1, 2, 3]), ("a", None), ("b", []), (None, [4])]
    sums_df = sum_arrays_elementwise(
        spark.createDataFrame(rows, "key string, v array<int>"), "v", ["key"]
    )
    assert collect_sorted_rows(sums_df) == [(None, [4]), ("a", [2, 2, 3]), ("b", [])]


@pytest.mark.parametrize("days", [1, 8, 31, 32, 33, 90])
def test_cohort_curves(spark, days):
    rng = random.Random(days)
    visits = [
        (rng.randrange(12), dt.date(1969, 10, 1) + dt.timedelta(rng.randrange(200)))
        for _ in range(900)
    ]
    users_by_day = defaultdict(set)
    for user, day in visits:
        users_by_day[day].add(user)
    expected = [
        (
            day,
            [
                len(users_by_day[day] & users_by_day[day + dt.timedelta(n)])
                for n in range(days)
            ],
        )
        for day in sorted(users_by_day)
    ]
    assert (
        collect_sorted_rows(
            compute_cohort_curves(
                spark.createDataFrame(visits, "u int, d date"), "u", "d", days
            )
        )
        == expected
    )


def test_exact_quantiles_interpolate(spark):
    values = [-7, 0, 0, 0, 3, 3, 50]
    df = spark.createDataFrame([(value,) for value in [*values, None]], "v long")
    result = compute_quantiles(df, "v", (0.05, 0.5, 0.95, 0.999)).first().asDict()
    assert list(result) == ["values", "p05", "p50", "p95", "p99_9"]
    assert list(result.values()) == pytest.approx(
        [7, *np.quantile(values, (0.05, 0.5, 0.95, 0.999))]
    )
    assert collect_sorted_rows(compute_quantiles(df.limit(0), "v", [0.5])) == [
        (0, None)
    ]


def test_number_events_handles_hot_key_with_duplicate_rows(spark, hot_keys):
    rng = random.Random(5)
    rows = [
        (rng.choice(["hot", None, *"abcdefghijklmnop"]), rng.randrange(9))
        for _ in range(600)
    ]
    rows += [("hot", 5)] * 900
    rows += [(None, second) for second in range(400)]
    rng.shuffle(rows)
    events_df = spark.createDataFrame(rows, "key string, second int")
    aggregates = {
        "size": AggregateSpec(F.sum, lit(1)),
        "first_odd": AggregateSpec(F.min, expr("IF(second % 2 = 1, second, NULL)")),
    }
    salt_factor = estimate_salt_factor(events_df, ["key"])
    assert collect_sorted_rows(
        events_df.filter(salt_factor > 1).select("key").distinct()
    ) == [(None,), ("hot",)]

    expected = []
    for key, size in Counter(key for key, _ in rows).items():
        seconds = sorted(second for row_key, second in rows if row_key == key)
        first_odd = next((second for second in seconds if second % 2), None)
        next_seconds = [*seconds[1:], None]
        expected += [
            (key, seconds[n], n + 1, next_seconds[n], size, first_odd)
            for n in range(size)
        ]
    assert collect_sorted_rows(
        number_events(events_df, ["key"], ["second"], salt_factor, aggregates)
    ) == sort_rows(expected)
