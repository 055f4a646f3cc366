"""Conform DataFrames to a table definition: cast types, fill nulls with defaults and check constraints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, inline
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from quayside.plans.combine import union_all
from quayside.plans.spec import ColumnConstraint, quoted

_CONSTRAINTS_PER_SCAN = 48

# Default values that replace null in non-nullable columns.
_DEFAULTS = (
    (NumericType, "0"),
    (StringType, "''"),
    (BinaryType, "X''"),
    (BooleanType, "false"),
    (DateType, "DATE '1970-01-01'"),
    (TimestampType, "timestamp_seconds(0)"),
    (TimestampNTZType, "TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
    (ArrayType, "array()"),
    (MapType, "map()"),
)


def get_default_sql(data_type: DataType) -> str:
    """Return the SQL constant that replaces null in a column of this type."""
    if isinstance(data_type, StructType):
        return f"struct({', '.join(f'{get_default_sql(f.dataType)} AS {quoted(f.name)}' for f in data_type)})"
    for type_class, default_sql in _DEFAULTS:
        if isinstance(data_type, type_class):
            return f"CAST({default_sql} AS {type_to_sql(data_type)})"
    raise TypeError(
        f"{data_type.simpleString()} has no default; declare the column nullable"
    )


def type_to_sql(data_type: DataType) -> str:
    """Format a data type as a DDL string, quoting nested field names."""
    if isinstance(data_type, StructType):
        return f"struct<{', '.join(f'{quoted(f.name)}: {type_to_sql(f.dataType)}' for f in data_type)}>"
    if isinstance(data_type, ArrayType):
        return f"array<{type_to_sql(data_type.elementType)}>"
    if isinstance(data_type, MapType):
        return (
            f"map<{type_to_sql(data_type.keyType)}, {type_to_sql(data_type.valueType)}>"
        )
    return data_type.simpleString()


def coalesce_with_default(value: Column, data_type: DataType) -> Column:
    """Replace nulls in ``value`` with the default for its data type."""
    return coalesce(value, F.expr(get_default_sql(data_type)))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns, filling nulls in non-nullable columns with defaults."""
    source_types = {field.name: field.dataType for field in df.schema}

    def build_column_sql(field: StructField) -> str:
        expr = quoted(field.name)
        if source_types.get(field.name) != field.dataType:
            expr = f"CAST({expr} AS {type_to_sql(field.dataType)})"
        if not field.nullable:
            expr = f"coalesce({expr}, {get_default_sql(field.dataType)})"
        return f"{expr} AS {quoted(field.name)}"

    return df.selectExpr(*map(build_column_sql, schema))


def violates_any_constraint(constraints: Sequence[ColumnConstraint]) -> Column:
    """Return a non-null boolean column that is true if the row violates any constraint."""
    return F.expr(
        " OR ".join(f"({constraint.broken_if}) IS TRUE" for constraint in constraints)
        or "false"
    )


def describe_violations(constraints: Sequence[ColumnConstraint]) -> Column:
    """The limits that the row breaks, as text such as 'airtime: negative; origin: too_long'."""
    reasons = (
        f"IF({c.broken_if}, {text_sql(f'{c.column}: {c.rule}')}, NULL)"
        for c in sorted(constraints)
    )
    return F.expr(f"concat_ws('; ', {', '.join(reasons) or 'NULL'})")


def count_violations(
    df: DataFrame, constraints: Sequence[ColumnConstraint]
) -> DataFrame:
    """Return ``column_name``, ``rule`` and ``row_count`` for each violated constraint.

    Spark skips code generation for very wide rows, so columns are checked in batches. Each is still read once.
    """

    def count_batch(batch: Sequence[ColumnConstraint]) -> DataFrame:
        counts_sql = ", ".join(
            f"struct({text_sql(constraint.column)} AS column_name, {text_sql(constraint.rule)} AS rule, "
            f"count(IF({constraint.broken_if}, 1, NULL)) AS row_count)"
            for constraint in batch
        )
        return df.selectExpr(f"array({counts_sql}) AS counts")

    by_column = sorted(constraints)
    batches = (
        by_column[start : start + _CONSTRAINTS_PER_SCAN]
        for start in range(0, len(constraints), _CONSTRAINTS_PER_SCAN)
    )
    return (
        union_all(map(count_batch, batches))
        .select(inline("counts"))
        .filter("row_count > 0")
    )


def text_sql(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )
