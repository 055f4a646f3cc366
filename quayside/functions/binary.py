"""Hex encoding, binary decoding and surrogate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    conv,
    lit,
    lower,
    octet_length,
    substring,
    unhex,
    when,
    xxhash64,
)


def from_hex(text: Column | str) -> Column:
    """Decode a case-insensitive hex string. Return empty bytes for null, odd-length or non-hex input."""
    return coalesce(when(octet_length(text) % 2 == 0, unhex(text)), lit(b""))


def digest_from_hex(text: Column | str, num_bytes: int = 32) -> Column:
    """Decode a hex digest to ``num_bytes`` bytes. Return all zeros unless the input is ``2 * num_bytes`` hex digits."""
    return coalesce(
        when(octet_length(text) == 2 * num_bytes, unhex(text)), lit(bytes(num_bytes))
    )


def to_hex(data: Column | str) -> Column:
    """Encode bytes as a lowercase hex string."""
    return lower(F.hex(data))


def decode_little_endian(data: Column | str, width: int) -> Column:
    """Decode the first ``width`` bytes as an unsigned little-endian integer. Missing bytes count as 0."""
    if not 1 <= width <= 7:
        raise ValueError(f"an unsigned number of {width} bytes does not fit a bigint")
    big_endian = concat(
        *(substring(data, position, 1) for position in range(width, 0, -1))
    )
    return conv(concat(lit("0"), F.hex(big_endian)), 16, 10).cast("long")


def hash_id(column: Column | str) -> Column:
    """Hash a string or binary column to a 64-bit surrogate key (0 if null or empty), with no lookup or shuffle."""
    return when(octet_length(column) > 0, xxhash64(column)).otherwise(0)
