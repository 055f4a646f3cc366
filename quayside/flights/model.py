"""Predict departure delays from the month, weekday, carrier, origin and hour of a flight.

The model adds one effect per feature to the baseline log odds of a delay. Each effect is the change in log odds
for that feature value, shrunk towards zero for rare values. This is naive Bayes with a beta prior: training
needs a single aggregation, whereas logistic regression would scan the flights once per iteration.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, floor, lit, log

from quayside.flights.reports import carrier_code, compute_delay_rates
from quayside.functions.text import filled
from quayside.operators.lookup import look_up
from quayside.plans.scratch import MaterializedResult, ScratchStore

_FEATURES = {
    "month": "month(flightdate)",
    "weekday": "weekday(flightdate)",
    "carrier": "carrier",
    "origin": "origin",
    "hour": "hour",
}

# Smoothing pseudo-count: each feature value gets this many extra flights at the overall delay rate.
_PRIOR_FLIGHTS = 50
MAX_BROADCAST_EFFECTS = 100_000


def aggregate_departure_slots(flights: DataFrame) -> DataFrame:
    """Build the model input: ``flights`` and ``delayed`` counts per date, carrier, origin and scheduled hour."""
    hour = coalesce(floor(col("crsdeptime") / 100), lit(0)).alias("hour")
    return compute_delay_rates(
        flights, "flightdate", carrier_code(), filled("origin"), hour
    ).drop("delayed_pct")


@dataclass(frozen=True)
class DelayModel:
    """A fitted model holding the overall delay ``rate`` and the flight and delay ``counts`` per feature value."""

    rate: float
    counts: MaterializedResult

    @classmethod
    def fit(cls, slots: DataFrame) -> "DelayModel":
        """Fit the model on the output of ``aggregate_departure_slots``."""
        stack_args = ", ".join(
            f"'{name}', string({expr})" for name, expr in _FEATURES.items()
        )
        feature_counts = (
            slots.selectExpr(
                f"stack({len(_FEATURES)}, {stack_args}) AS (feature, value)",
                "flights",
                "delayed",
            )
            .groupBy("feature", "value")
            .agg(F.sum("flights").alias("flights"), F.sum("delayed").alias("delayed"))
        )
        counts = ScratchStore(slots.sparkSession, "delay-model").save(
            feature_counts, flights=F.sum("flights"), delayed=F.sum("delayed")
        )
        flight_count, delayed_count = (
            (counts.measures[name] or 0) / len(_FEATURES)
            for name in ("flights", "delayed")
        )
        return cls((delayed_count + 1) / (flight_count + 2), counts)

    def score(self, slots: DataFrame) -> DataFrame:
        """Add the predicted delay ``probability`` to each departure slot. Unseen feature values have no effect."""
        baseline_log_odds = math.log(self.rate / (1 - self.rate))
        scored = slots.withColumn("_log_odds", lit(baseline_log_odds))
        for name, expr in _FEATURES.items():
            effects = self.counts.rows.filter(col("feature") == name)
            effects = effects.select(
                "value", (self._log_odds() - baseline_log_odds).alias("_effect")
            )
            with_join_key = scored.withColumn("value", F.expr(f"string({expr})"))
            if self.counts.size <= MAX_BROADCAST_EFFECTS:
                joined = with_join_key.join(broadcast(effects), "value", "left")
            else:
                joined = look_up(with_join_key, effects, "value")
            scored = joined.selectExpr(
                *slots.columns, "_log_odds + coalesce(_effect, 0) AS _log_odds"
            )
        return scored.selectExpr(
            *slots.columns, "1 / (1 + exp(-_log_odds)) AS probability"
        )

    def _log_odds(self) -> Column:
        smoothed_delayed = col("delayed") + _PRIOR_FLIGHTS * self.rate
        smoothed_on_time = (
            col("flights") - col("delayed") + _PRIOR_FLIGHTS * (1 - self.rate)
        )
        return log(smoothed_delayed / smoothed_on_time)
