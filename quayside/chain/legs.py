"""Helpers for exploding transaction legs, and column expressions shared by the jobs that process them."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    expr,
    inline,
    length,
    lit,
    lower,
    octet_length,
    translate,
    when,
)

from quayside.chain.schema import UNITS_PER_COIN
from quayside.functions.dates import utc_day

SIDES = ("inputs", "outputs")


def explode_legs(
    transactions: DataFrame, side: str, *fields: str, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Explode inputs or outputs into one row per leg. Only ``fields`` are read, to avoid scanning the large scripts."""
    zipped_fields = arrays_zip(*(col(f"{side}.{name}").alias(name) for name in fields))
    # Select the ``keep`` columns before exploding so they are evaluated once per transaction.
    return (
        transactions.select(*keep, side).select("*", inline(zipped_fields)).drop(side)
    )


def to_units(value_col: str = "value") -> Column:
    """Convert coins to whole base units, treating null as 0. The result is a decimal so that sums do not overflow."""
    return expr(
        f"CAST(bigint(rint(coalesce({value_col}, 0) * {UNITS_PER_COIN})) AS decimal(18, 0))"
    )


def to_coins(total_units: Column) -> Column:
    """Convert base units to coins."""
    return total_units.cast("double") / UNITS_PER_COIN


def block_day() -> Column:
    """Return the UTC date of a raw transaction's block, or 1970-01-01 if the timestamp is null."""
    return utc_day(expr("coalesce(block_timestamp, timestamp_seconds(0))"))


def normalize_hash(hash_col: str) -> Column:
    """Lowercase only the ASCII letters in a transaction hash. Null becomes ''."""
    is_ascii = octet_length(hash_col) == length(hash_col)
    ascii_lowercased = translate(
        hash_col, string.ascii_uppercase, string.ascii_lowercase
    )
    return coalesce(when(is_ascii, lower(hash_col)), ascii_lowercased, lit(""))
