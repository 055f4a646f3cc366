"""Table definitions. Expressions are Spark SQL strings so that definitions can be serialized to JSON."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    call_function,
    coalesce,
    col,
    collect_set,
    expr,
    posexplode_outer,
    sort_array,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
FLOAT = FloatType()
INT = IntegerType()
SMALLINT = ShortType()
STRING = StringType()
TIMESTAMP = TimestampType()

UNION = "union"
# Only these functions give the same result when reapplied to their own partial aggregates.
MERGE_FUNCTIONS = frozenset(
    {"sum", "min", "max", "bool_and", "bool_or", "bit_and", "bit_or", "bit_xor", UNION}
)


def required_schema(**columns: DataType) -> StructType:
    """Build a schema of non-nullable columns, which store their type's default value instead of null."""
    return StructType(
        [
            StructField(name, data_type, nullable=False)
            for name, data_type in columns.items()
        ]
    )


def nullable_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def quoted(*parts: str) -> str:
    """Quote a column, table or database name as a SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


class ColumnConstraint(NamedTuple):
    """A constraint on one column. A row violates it when the SQL predicate ``broken_if`` is true."""

    column: str
    rule: str
    broken_if: str


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and storage layout.

    ``partition_by`` is the partition expression, with one folder per value; ``sort_by`` orders each partition.
    ``aliases`` are virtual columns, computed on read and never stored. ``limits`` are constraints that stored rows
    must satisfy. A table with ``merge_by`` keys stores partial aggregates: rows with the same key form one logical
    row, with each remaining column combined by its aggregate function in ``merge_with``. The 'union' function
    treats arrays as sets and returns their sorted, distinct, non-null elements.
    """

    name: str
    schema: StructType
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()
    aliases: Mapping[str, str] = field(default_factory=dict)
    limits: tuple[ColumnConstraint, ...] = ()
    merge_by: tuple[str, ...] = ()
    merge_with: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for name, function in self.merge_with.items():
            if function not in MERGE_FUNCTIONS:
                raise ValueError(
                    f"{function} cannot merge its own results; use one of {sorted(MERGE_FUNCTIONS)}"
                )
            if function == UNION and not isinstance(
                self.schema[name].dataType, ArrayType
            ):
                raise ValueError(f"{name} must be a list to be merged by union")

    def renamed(self, name: str) -> TableSpec:
        """Return a copy of this spec with a different table name."""
        return replace(self, name=name)

    def stored_columns(self, df: DataFrame) -> DataFrame:
        """Select the stored columns in schema order."""
        return df.selectExpr(*map(quoted, self.schema.names))

    def with_aliases(self, df: DataFrame) -> DataFrame:
        """Add the columns that are computed on read."""
        return df.withColumns({name: expr(sql) for name, sql in self.aliases.items()})

    def merged(self, df: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Aggregate to one row per merge key, including any ``extra_aggs``. No-op for tables without merge keys."""
        if not self.merge_by:
            return df
        if not (self.merge_with or extra_aggs):
            return df.select(*self.merge_by).distinct()
        set_columns = [
            name for name, function in self.merge_with.items() if function == UNION
        ]
        if set_columns:
            df = _explode_sets(df, set_columns, self.merge_by)
        aggs = {
            name: (
                sort_array(collect_set(name))
                if name in set_columns
                else call_function(function, name)
            )
            for name, function in self.merge_with.items()
        }
        typed_aggs = (
            agg.cast(self.schema[name].dataType).alias(name)
            for name, agg in aggs.items()
        )
        return df.groupBy(*self.merge_by).agg(*typed_aggs, *extra_aggs)

    def to_json(self) -> str:
        """Serialize the spec to JSON. The output includes no database or location."""
        return json.dumps({**vars(self), "schema": self.schema.jsonValue()}, indent=2)

    @classmethod
    def from_json(cls, text: str) -> TableSpec:
        """Deserialize a spec from JSON. Only ``name`` and ``schema`` are required."""
        fields = json.loads(text)
        fields["schema"] = StructType.fromJson(fields["schema"])
        fields["limits"] = tuple(
            ColumnConstraint(*constraint) for constraint in fields.get("limits", ())
        )
        for name in ("sort_by", "merge_by"):
            fields[name] = tuple(fields.get(name, ()))
        return cls(**fields)


def _explode_sets(
    df: DataFrame, set_columns: Sequence[str], merge_keys: Sequence[str]
) -> DataFrame:
    """Zip and explode the set columns, so aggregation buffers a key's distinct elements rather than all its arrays.

    Other non-key values are kept only on the first exploded row to avoid double counting.
    """
    zipped = arrays_zip(*(coalesce(name, array()).alias(name) for name in set_columns))
    exploded_df = df.select("*", posexplode_outer(zipped).alias("_line", "_elements"))
    first_row_values = {
        name: when(expr("nvl(_line, 0) = 0"), col(name))
        for name in df.columns
        if name not in merge_keys
    }
    return exploded_df.withColumns(
        first_row_values | {name: col("_elements")[name] for name in set_columns}
    )
