"""String formatting for reports and file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    floor,
    get,
    greatest,
    least,
    lit,
    repeat,
    replace,
    translate,
    url_encode,
)

# Unit names, smallest first.
_SIZE_UNITS = (" B", " KiB", " MiB", " GiB", " TiB")
_QUANTITY_UNITS = ("", " thousand", " million", " billion", " trillion")


def null_to_empty(text: Column | str) -> Column:
    """Replace nulls with empty strings."""
    return coalesce(text, lit(""))


def filled(name: str) -> Column:
    """Replace nulls with empty strings, preserving the column name."""
    return null_to_empty(name).alias(name)


def text_bar(value_col: str, min_value: int, max_value: int, width: int = 80) -> Column:
    """Render a text bar, clamped between 0 blocks at ``min_value`` and ``width`` blocks at ``max_value``."""
    num_blocks = floor((col(value_col) - min_value) * width / (max_value - min_value))
    return repeat(
        lit("\N{FULL BLOCK}"),
        greatest(lit(0), least(lit(width), num_blocks)).cast("int"),
    )


def readable_size(size_col: str) -> Column:
    """Format a byte count as a human-readable string, e.g. '1.50 MiB'."""
    return _format_with_unit(size_col, 1024, _SIZE_UNITS)


def format_quantity(count_col: str) -> Column:
    """Format a count as a human-readable string, e.g. '1.25 thousand'."""
    return _format_with_unit(count_col, 1000, _QUANTITY_UNITS)


def _format_with_unit(name: str, base: int, units: tuple[str, ...]) -> Column:
    value = col(name)
    unit_index = sum(
        (value >= base**exponent).cast("int") for exponent in range(1, len(units))
    )
    # Use decimal arithmetic to preserve exact ties for half-up rounding.
    scaled = value.cast("decimal(19,0)") / F.pow(lit(base), unit_index).cast(
        "decimal(13,0)"
    )
    return concat(F.round(scaled, 2).cast("string"), get(lit(list(units)), unit_index))


def encode_file_name(text: Column | str) -> Column:
    """Encode a safe file name: replace '/' with '_' and percent-encode other bytes outside ``A-Za-z0-9_.-~``."""
    encoded = url_encode(translate(text, "/", "_"))
    # Spark uses HTML form encoding, which differs from URL encoding for these three characters.
    for form_encoded, url_encoded in (("+", "%20"), ("*", "%2A"), ("%7E", "~")):
        encoded = replace(encoded, lit(form_encoded), lit(url_encoded))
    return encoded
