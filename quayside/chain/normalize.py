"""Normalize exported transactions into the four stored tables, and denormalize them again.

Long values are replaced by hash ids. An id depends only on its value, so the tables stay consistent without
joins, and none of the four transformations needs a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    lit,
    posexplode,
    sha1,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from quayside.chain.legs import SIDES, explode_legs, to_units
from quayside.chain.schema import STORED_INPUT, STORED_OUTPUT, TRANSACTIONS
from quayside.functions.binary import digest_from_hex, from_hex, hash_id, to_hex
from quayside.functions.text import filled
from quayside.operators.lookup import look_up
from quayside.operators.skew import estimate_salt_factors, salted_join
from quayside.plans.combine import union_all
from quayside.plans.conform import conform_to_schema, coalesce_with_default

# Derived leg fields. All other stored fields are copied from the raw field of the same name.
_LEG_FIELDS = {
    "address_id": lambda leg: hash_id(leg["address"]),
    "script_id": lambda leg: hash_id(from_hex(leg["script_hex"])),
    "spent_transaction_hash": lambda leg: digest_from_hex(
        leg["spent_transaction_hash"]
    ),
    "witness_ids": lambda leg: transform(
        leg["txinwitness"], lambda item: hash_id(from_hex(item))
    ),
}


def transaction_rows(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fill nulls with defaults, decode hashes to bytes, and replace addresses, scripts and witness items with ids."""
    normalized_columns = {
        "hash": digest_from_hex("hash"),
        "block_hash": digest_from_hex("block_hash"),
        "inputs": transform("inputs", lambda leg: _normalize_leg(leg, STORED_INPUT)),
        "outputs": transform("outputs", lambda leg: _normalize_leg(leg, STORED_OUTPUT)),
    }
    return conform_to_schema(
        raw.withColumns(normalized_columns),
        StructType([*TRANSACTIONS.schema, *(raw.schema[name] for name in keep)]),
    )


def wallet_rows(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Return one row of partial wallet totals per leg. Legs without an address get address '' and id 0."""
    input_count = coalesce(array_size("inputs.value"), lit(0)).alias("inputs")
    zipped_df = raw.select(
        *keep,
        input_count,
        arrays_zip(_concat_leg_field("address"), _concat_leg_field("value")).alias(
            "legs"
        ),
    )
    legs = zipped_df.select("*", posexplode("legs").alias("place", "leg")).select(
        *keep, "inputs", "place", "leg.*"
    )
    totals = {}
    for side, matches_side in {
        "input": expr("place < inputs"),
        "output": expr("place >= inputs"),
    }.items():
        totals |= {
            f"{side}_units": when(matches_side, to_units()).otherwise(0),
            f"{side}_count": matches_side.cast("int"),
        }
    return legs.withColumns(totals).select(
        *keep, hash_id("address").alias("id"), filled("address"), *totals
    )


def script_rows(raw: DataFrame) -> DataFrame:
    """Return the ``id`` and bytes of every leg's script."""
    return _build_dictionary_rows(
        raw.select(explode(_concat_leg_field("script_hex")).alias("hex"))
    )


def witness_rows(raw: DataFrame) -> DataFrame:
    """Return the ``id`` and bytes of every witness item."""
    witnesses = raw.select(explode("inputs.txinwitness").alias("items"))
    return _build_dictionary_rows(witnesses.select(explode("items").alias("hex")))


def resolve_legs(
    transactions: DataFrame,
    wallets: DataFrame,
    scripts: DataFrame,
    witnesses: DataFrame,
) -> DataFrame:
    """Return one row per stored transaction leg, with its address, script and witness ids resolved to values.

    The three lookup tables may contain unmerged rows. On an id collision the smallest value is used, so the joins
    never fan out. Skewed keys, such as an exchange's address or the empty script, are salted.
    """
    legs = union_all(_flatten_legs(transactions, side) for side in SIDES)
    lookup_tables = {
        "address_id": _deduplicate_by_id(wallets, "address").toDF(
            "address_id", "address"
        ),
        "script_id": _deduplicate_by_id(scripts, "bin").toDF("script_id", "script"),
        "witness_key": _resolve_witness_lists(
            transactions, _deduplicate_by_id(witnesses, "bin")
        ),
    }
    salt_factors_per_join = estimate_salt_factors(
        legs, [[join_key] for join_key in lookup_tables]
    )
    resolved_legs = legs
    for (join_key, lookup_df), salt_factors in zip(
        lookup_tables.items(), salt_factors_per_join, strict=True
    ):
        resolved_legs = salted_join(
            resolved_legs, lookup_df, [join_key], salt_factors, "left"
        )
    return resolved_legs.select(
        to_hex("hash").alias("hash"),
        "side",
        "place",
        "address",
        "type",
        "value",
        to_hex("script").alias("script_hex"),
        "witness_items",
        filled("witness"),
    )


def _concat_leg_field(field: str) -> Column:
    """Concatenate a field's values from the inputs and then the outputs, so both are exploded in a single scan."""
    return concat(*(coalesce(f"{side}.{field}", array()) for side in SIDES)).alias(
        field
    )


def _normalize_leg(leg: Column, schema: StructType) -> Column:
    def get_field_value(name: str) -> Column:
        return _LEG_FIELDS[name](leg) if name in _LEG_FIELDS else leg[name]

    return struct(
        *(
            coalesce_with_default(get_field_value(field.name), field.dataType).alias(
                field.name
            )
            for field in schema
        )
    )


def _build_dictionary_rows(hex_values: DataFrame) -> DataFrame:
    return hex_values.select(from_hex("hex").alias("bin")).select(
        hash_id("bin").alias("id"), "bin"
    )


def _deduplicate_by_id(df: DataFrame, value_col: str) -> DataFrame:
    return df.groupBy("id").agg(F.min(value_col).alias(value_col))


def _witness_key(witness_ids: Column) -> Column:
    """Hash an id array into a compact join key, so a long array is not repeated on every exploded row."""
    return when(
        size(witness_ids) > 0, unhex(sha1(witness_ids.cast("string")))
    ).otherwise(lit(b""))


def _flatten_legs(transactions: DataFrame, side: str) -> DataFrame:
    witness_ids = col("leg.witness_ids") if side == "inputs" else array()
    return transactions.select(
        "hash", posexplode(side).alias("position", "leg")
    ).select(
        "hash",
        lit(side[0]).alias("side"),
        (col("position") + 1).alias("place"),
        *(f"leg.{name}" for name in ("address_id", "type", "value", "script_id")),
        size(witness_ids).alias("witness_items"),
        _witness_key(witness_ids).alias("witness_key"),
    )


def _resolve_witness_lists(transactions: DataFrame, witnesses: DataFrame) -> DataFrame:
    """Resolve each distinct list of witness ids to a comma-separated string of hex-encoded items."""
    id_lists = (
        explode_legs(transactions, "inputs", "witness_ids")
        .filter("size(witness_ids) > 0")
        .distinct()
    )
    keyed_lists = id_lists.withColumn("witness_key", _witness_key(col("witness_ids")))
    items = keyed_lists.select(
        "witness_key", posexplode("witness_ids").alias("position", "id")
    )
    sorted_items = sort_array(collect_list(struct("position", "bin")))
    witness_hex = array_join(
        transform(sorted_items, lambda item: to_hex(item["bin"])), ","
    )
    all_ids = transactions.select(explode(flatten("inputs.witness_ids")).alias("id"))
    return (
        look_up(items, witnesses, "id", skew_of=all_ids)
        .groupBy("witness_key")
        .agg(witness_hex.alias("witness"))
    )
