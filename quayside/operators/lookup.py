"""Lookup table helpers: map literals for small tables and skew-safe joins for larger ones."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    lit,
    map_from_arrays,
    struct,
    try_element_at,
)

from quayside.operators.skew import estimate_salt_factor, salted_join

# Maximum row count for broadcasting a lookup table, assuming narrow rows.
FEW_ENTRIES = 100_000


def collect_as_dict(
    df: DataFrame, key: Column | str, value: Column | str, most: int
) -> dict:
    """Collect key-value pairs to the driver for use as a literal. Raises if there are more than ``most`` rows."""
    entries = df.select(key, value).take(most + 1)
    if len(entries) > most:
        raise ValueError(f"expected a dictionary of at most {most} entries")
    return dict(sorted(entries))


def map_values(key: Column | str, mapping: Mapping, default: Column) -> Column:
    """Look up ``key`` in a mapping of literals, falling back to ``default``."""
    if not mapping:
        return default
    map_expr = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return coalesce(try_element_at(map_expr, key), default)


def get_first_per_key(
    lookup_df: DataFrame, key: str, order_by: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the ``value_cols`` of the row that sorts first by ``order_by``."""
    first_entry = F.min(struct(*dict.fromkeys([*order_by, *value_cols]))).alias(
        "_entry"
    )
    return (
        lookup_df.groupBy(key)
        .agg(first_entry)
        .select(key, *(f"_entry.{name}" for name in value_cols))
    )


def join_lookup_table(
    df: DataFrame, lookup_df: DataFrame, key: str, num_entries: int, how: str = "left"
) -> DataFrame:
    """Join a lookup table of ``num_entries`` rows, broadcasting it if it is small and salting hot keys otherwise."""
    if num_entries <= FEW_ENTRIES:
        return df.join(broadcast(lookup_df), key, how)
    return salted_join(df, lookup_df, [key], estimate_salt_factor(df, [key]), how)


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    defaults: Mapping[str, Column] | None = None,
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Left join a lookup table with unique keys, filling in ``defaults`` for unmatched rows.

    If given, ``skew_of`` is used to detect hot keys. It can be a cheaper DataFrame with the same keys as ``df``.
    """
    salt_factor = estimate_salt_factor(df if skew_of is None else skew_of, [key])
    joined = salted_join(df, lookup_df, [key], salt_factor, "left")
    return joined.withColumns(
        {name: coalesce(name, default) for name, default in (defaults or {}).items()}
    )
