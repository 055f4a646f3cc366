"""Sample a corpus to match target token proportions across several columns at once, using only Spark SQL.

Documents are aggregated into cells, one per combination of values. Iterative proportional fitting (Deming and Stephan,
1940) then scales each cell's sampling rate, one column at a time, until the expected token counts meet every
column's targets. Sampling is without replacement, so a cell whose rate exceeds 1 is included in full and the other
cells cover the shortfall.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from quayside.llm.corpus import WORD_PATTERN, text_or_empty
from quayside.llm.workspace import Workspace, look_up
from quayside.plans.combine import union_all
from quayside.plans.scratch import MaterializedResult

# Either a weight for each value of a column, or an exponent applied to each value's token count:
# 1 preserves the original proportions, and 0 makes them uniform.
Target = Mapping[str | None, float] | float

# Substrings that identify a document's topic. The first matching topic is used.
TOPIC_MARKERS = {
    "legal": ("Licensed under", "licensed under", "rights reserved", "Copyright"),
    "code": (" = ", "();", "#include", "</"),
    "tables": (" | ",),
    "contacts": ("@", "+1 ("),
}

# Maximum number of cells to rake without a shuffle, and the maximum ever broadcast.
FEW_CELLS = 100_000
_SWEEPS_PER_JOB = 5
# Cap the rate, which would otherwise grow without bound when its target is unreachable.
_MAX_RATE = 1e9
# Upper bound on the relative variation of floating-point sums between runs.
_ROUNDING_TOLERANCE = 1e-12
_CELL_COLUMN = "_mixture_cell"


def word_count() -> Column:
    """Count the words in the ``text`` column."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def infer_topic(
    markers: Mapping[str, Sequence[str]] = TOPIC_MARKERS, default: str = "prose"
) -> Column:
    """Infer a coarse topic for corpora that lack one: the first topic with a marker in the ``text`` column."""
    matches = (
        when(reduce(or_, map(text_or_empty().contains, substrings)), topic)
        for topic, substrings in markers.items()
    )
    return coalesce(*matches, lit(default))


@dataclass(frozen=True)
class Mixture:
    """Calibrated sampling rates for the cells of a corpus. ``error`` is the maximum relative error over all targets."""

    columns: Sequence[str]
    tokens: Column
    cells: MaterializedResult
    error: float

    def marginals(self) -> DataFrame:
        """Return the ``available``, ``target`` and ``expected`` tokens for each ``value`` of each ``dimension``."""
        return union_all(
            self.cells.rows.groupBy(
                lit(name).alias("dimension"), col(f"cell.v{index}").alias("value")
            ).agg(
                F.sum("tokens").alias("available"),
                F.max(f"target{index}").alias("target"),
                F.sum(_expected_tokens()).alias("expected"),
            )
            for index, name in enumerate(self.columns)
        )

    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return the sampled rows with all their columns, adding or replacing ``n_tokens`` and ``probability``.

        Sampling uses a hash of ``doc_id`` and ``seed``, so it is deterministic across task retries and duplicate rows
        are sampled together. Rows with a null id, or in cells not seen during fitting, are dropped.
        """
        with_rates = self._rated(
            _drop_null_ids(docs)
            .drop("probability")
            .withColumn(_CELL_COLUMN, _cell_key(self.columns))
        )
        # Use the top 53 bits of the hash, which a double represents exactly.
        uniform = shiftrightunsigned(
            xxhash64(lit(seed), col("doc_id").cast("long")), 11
        ) / float(2**53)
        return (
            with_rates.filter(uniform < col("probability"))
            .withColumn("n_tokens", self.tokens)
            .drop(_CELL_COLUMN)
        )

    def _rated(self, docs: DataFrame) -> DataFrame:
        """Add each row's sampling ``probability``. With many cells, only the ``large`` ones are broadcast. The rest
        use a shuffle join, as none of them is big enough to overload a task."""

        def select_rates(cells: DataFrame) -> DataFrame:
            return cells.select(
                col("cell").alias(_CELL_COLUMN),
                least("rate", lit(1.0)).alias("probability"),
            )

        if self.cells.size <= FEW_CELLS:
            return docs.join(broadcast(select_rates(self.cells.rows)), _CELL_COLUMN)
        large = broadcast(select_rates(self.cells.rows.filter("large")))
        small = select_rates(self.cells.rows.filter("NOT large"))
        return docs.join(large, _CELL_COLUMN).union(
            docs.join(large, _CELL_COLUMN, "left_anti").join(small, _CELL_COLUMN)
        )


def fit_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target],
    keep: float,
    tokens: Column | None = None,
    tolerance: float = 1e-3,
    max_sweeps: int = 40,
) -> Mixture:
    """Fit rates that sample the fraction ``keep`` of all ``tokens`` (words by default) to meet per-column ``targets``.

    A value with fewer tokens than its target is included in full, and the shortfall is redistributed proportionally
    to the column's other values. A value without a weight is not sampled. If targets conflict, fitting stops after
    ``max_sweeps``, and ``error`` and ``marginals`` report the remaining deviation.

    Null is treated as a regular value, null text has no tokens, and duplicate rows are each counted. A document without
    tokens is sampled at its cell's rate. Other columns are ignored, and empty input produces an empty sample.
    """
    if not 0 < keep <= 1 or not targets:
        raise ValueError(
            "a mixture needs a target, and a share to keep above 0 and up to 1"
        )
    columns = list(targets)
    tokens = coalesce((word_count() if tokens is None else tokens).cast("long"), lit(0))
    workspace = Workspace(docs.sparkSession, "mixture")
    by_cell = _drop_null_ids(docs).groupBy(_cell_key(columns).alias("cell"))
    cell_totals = by_cell.agg(
        F.sum(tokens).alias("tokens"), count("*").alias("documents")
    )
    cells = workspace.save(
        cell_totals, tokens=F.sum("tokens"), documents=F.sum("documents")
    )
    budget = keep * (cells.measures["tokens"] or 0)
    marginals = _MarginalTotals(workspace, cells.size)
    # Fewer than FEW_CELLS cells can each hold more than 1 / FEW_CELLS of all documents.
    is_large = col("documents") * FEW_CELLS > (cells.measures["documents"] or 0)
    state = marginals.read(cells).withColumns(
        {"rate": lit(float(keep)), "large": is_large}
    )
    for index, target in enumerate(targets.values()):
        level = _solve_water_filling_level(marginals.read(cells), index, target, budget)
        target_tokens = least(
            "total", level * _target_weight(_cell_value(index), target)
        )
        state = marginals.add(
            state, index, col("tokens"), {f"target{index}": target_tokens}
        )
    for _ in range(0, max(max_sweeps, 1), _SWEEPS_PER_JOB):
        previous = cells
        cells = workspace.save(
            _rake(state, len(columns), marginals), error=F.max("error")
        )
        workspace.discard(previous)
        state = marginals.read(cells)
        error = cells.measures["error"] or 0.0
        if error <= tolerance:
            break
    return Mixture(columns, tokens, cells, error)


def _drop_null_ids(docs: DataFrame) -> DataFrame:
    return docs.filter(col("doc_id").isNotNull())


def _cell_key(columns: Sequence[str]) -> Column:
    """Build a null-safe join key: structs compare equal even when their fields are null."""
    return struct(
        *(
            col(name).cast("string").alias(f"v{index}")
            for index, name in enumerate(columns)
        )
    )


def _cell_value(index: int) -> Column:
    return col(f"cell.v{index}")


def _expected_tokens() -> Column:
    return col("tokens") * least("rate", lit(1.0))


class _MarginalTotals:
    """Computes marginal totals over the cells that share a value.

    A small number of cells is summed with window functions in one task. With more, as when every host is a source, a
    single language may account for most cells. Totals are then pre-aggregated before the shuffle and added back with
    a salted join.
    """

    def __init__(self, workspace: Workspace, num_cells: int):
        self._space = workspace
        self._few = num_cells <= FEW_CELLS
        self._written: MaterializedResult | None = None

    def read(self, cells: MaterializedResult) -> DataFrame:
        return cells.rows.coalesce(1) if self._few else cells.rows

    def add(
        self,
        cells: DataFrame,
        index: int,
        amount: Column,
        derived_columns: dict[str, Column],
    ) -> DataFrame:
        """Add or replace ``derived_columns``, computed from the marginal ``total`` of ``amount`` for each cell's value.

        Each call invalidates the previous result, which can no longer be read.
        """
        if self._few:
            with_totals = cells.withColumn(
                "total", F.sum(amount).over(Window.partitionBy(_cell_value(index)))
            )
        else:
            previous, self._written = self._written, self._space.save(
                cells.withColumn("value", struct(_cell_value(index)))
            )
            if previous:
                self._space.discard(previous)
            totals = self._written.rows.groupBy("value").agg(
                F.sum(amount).alias("total")
            )
            with_totals = look_up(self._written, totals, ["value"])
        return with_totals.withColumns(derived_columns).drop("value", "total")


def _target_weight(value: Column, target: Target) -> Column:
    """Return the target weight of a value with ``total`` tokens."""
    if isinstance(target, Mapping):
        cases = (
            when(value.eqNullSafe(name), float(weight))
            for name, weight in target.items()
        )
        weight = coalesce(*cases, lit(0.0))
    else:
        weight = F.pow("total", lit(float(target)))
    return when(col("total") > 0, weight).otherwise(0.0)


def _solve_water_filling_level(
    cells: DataFrame, index: int, target: Target, budget: float
) -> float:
    """Find the level at which one column's per-value targets, min(tokens, level x weight), sum to the budget.

    Including saturated values in full and splitting the remaining budget by weight raises the level without
    overshooting. This repeats until no more values saturate, which takes a few iterations.
    """
    totals = cells.groupBy(_cell_value(index).alias("value")).agg(
        F.sum("tokens").alias("total")
    )
    weight = _target_weight(col("value"), target)
    level = 0.0
    while True:
        is_saturated = col("total") <= level * weight
        allocated, remaining_weight = totals.agg(
            F.sum(when(is_saturated, col("total"))), F.sum(when(~is_saturated, weight))
        ).first()
        next_level = (
            (budget - (allocated or 0)) / remaining_weight
            if remaining_weight
            else level
        )
        if next_level <= level * (1 + _ROUNDING_TOLERANCE):
            return level
        level = next_level


def _rake(cells: DataFrame, num_columns: int, marginals: _MarginalTotals) -> DataFrame:
    """Run ``_SWEEPS_PER_JOB`` raking sweeps over all columns, and compute the residual ``error``."""
    for index in list(range(num_columns)) * _SWEEPS_PER_JOB:
        correction = coalesce(try_divide(f"target{index}", "total"), lit(1.0))
        cells = marginals.add(
            cells,
            index,
            _expected_tokens(),
            {"rate": least(col("rate") * correction, lit(_MAX_RATE))},
        )
    cells = cells.withColumn("error", lit(0.0))
    for index in range(num_columns):
        relative_error = F.abs(try_divide("total", f"target{index}") - 1)
        cells = marginals.add(
            cells,
            index,
            _expected_tokens(),
            {"error": greatest("error", relative_error)},
        )
    return cells
