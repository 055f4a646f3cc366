"""Schemas and table specs for the exported transactions and the four tables that store them."""

from pyspark.sql.types import ArrayType, DecimalType, StructField, StructType

from quayside.plans.spec import (
    BIGINT,
    BINARY,
    BOOLEAN,
    DATE,
    DOUBLE,
    STRING,
    TIMESTAMP,
    TableSpec,
    nullable_schema,
    required_schema,
)

# Amounts are summed as whole base units, so totals do not depend on row order.
UNITS_PER_COIN = 100_000_000

_COMMON_LEG_FIELDS = {
    "address": STRING,
    "index": BIGINT,
    "required_signatures": BIGINT,
    "script_asm": STRING,
    "script_hex": STRING,
}
_INPUT_ONLY_FIELDS = {
    "sequence": BIGINT,
    "spent_output_index": BIGINT,
    "spent_transaction_hash": STRING,
    "txinwitness": ArrayType(STRING),
}

CHAIN_TXS = TableSpec(
    "chain_txs",
    nullable_schema(
        hash=STRING,
        version=BIGINT,
        size=BIGINT,
        block_hash=STRING,
        block_number=BIGINT,
        index=BIGINT,
        virtual_size=BIGINT,
        lock_time=BIGINT,
        input_count=BIGINT,
        output_count=BIGINT,
        is_coinbase=BOOLEAN,
        output_value=DOUBLE,
        outputs=ArrayType(
            nullable_schema(**_COMMON_LEG_FIELDS, type=STRING, value=DOUBLE)
        ),
        block_timestamp=TIMESTAMP,
        date=STRING,
        last_modified=TIMESTAMP,
        fee=DOUBLE,
        input_value=DOUBLE,
        inputs=ArrayType(
            nullable_schema(
                **_COMMON_LEG_FIELDS, **_INPUT_ONLY_FIELDS, type=STRING, value=DOUBLE
            )
        ),
    ),
)


def _drop_script_asm(column: StructField) -> StructField:
    if not isinstance(column.dataType, ArrayType):
        return column
    used_fields = [
        field for field in column.dataType.elementType if field.name != "script_asm"
    ]
    return StructField(column.name, ArrayType(StructType(used_fields)))


# Read schema for exports. It omits ``script_asm``, which duplicates every script as text, because Spark cannot prune
# nested fields from an array passed to a higher-order function.
USED_FIELDS = TableSpec(
    CHAIN_TXS.name, StructType(list(map(_drop_script_asm, CHAIN_TXS.schema)))
)

OPCODES = TableSpec("opcodes", nullable_schema(hex=STRING, code=STRING))

_STORED_LEG_FIELDS = {
    "address_id": BIGINT,
    "index": BIGINT,
    "required_signatures": BIGINT,
    "script_id": BIGINT,
}

STORED_OUTPUT = nullable_schema(**_STORED_LEG_FIELDS, type=STRING, value=DOUBLE)
STORED_INPUT = nullable_schema(
    **_STORED_LEG_FIELDS,
    sequence=BIGINT,
    spent_output_index=BIGINT,
    spent_transaction_hash=BINARY,
    witness_ids=ArrayType(BIGINT),
    type=STRING,
    value=DOUBLE,
)

_BLOCK_DAY_SQL = (
    "date_from_unix_date(int(floor(unix_seconds(block_timestamp) / 86400)))"
)

TRANSACTIONS = TableSpec(
    "transactions",
    required_schema(
        hash=BINARY,
        block_hash=BINARY,
        block_number=BIGINT,
        index=BIGINT,
        block_timestamp=TIMESTAMP,
        lock_time=BIGINT,
        version=BIGINT,
        is_coinbase=BOOLEAN,
        size=BIGINT,
        virtual_size=BIGINT,
        input_value=DOUBLE,
        output_value=DOUBLE,
        fee=DOUBLE,
        last_modified=TIMESTAMP,
        inputs=ArrayType(STORED_INPUT),
        outputs=ArrayType(STORED_OUTPUT),
    ),
    partition_by=f"year({_BLOCK_DAY_SQL}) * 100 + month({_BLOCK_DAY_SQL})",
    sort_by=(_BLOCK_DAY_SQL, "block_hash", "hash"),
    # Count legs using a single nested field so Spark can prune the others.
    aliases={
        "date": _BLOCK_DAY_SQL,
        "input_count": "size(inputs.index)",
        "output_count": "size(outputs.index)",
    },
)

_UNITS_TYPE = DecimalType(28, 0)

# Each id has one row per original address. The address is part of the merge key, so addresses with colliding ids
# keep separate totals.
WALLETS = TableSpec(
    "wallets",
    required_schema(
        id=BIGINT,
        address=STRING,
        input_units=_UNITS_TYPE,
        input_count=BIGINT,
        output_units=_UNITS_TYPE,
        output_count=BIGINT,
    ),
    sort_by=("id",),
    aliases={
        f"{side}_value": f"double({side}_units) / {UNITS_PER_COIN}"
        for side in ("input", "output")
    },
    merge_by=("id", "address"),
    merge_with=dict.fromkeys(
        ("input_units", "input_count", "output_units", "output_count"), "sum"
    ),
)

BALANCE_HISTORY = TableSpec(
    "balance_history",
    required_schema(
        address=STRING,
        day=DATE,
        legs=BIGINT,
        received_units=BIGINT,
        spent_units=BIGINT,
        balance=BIGINT,
    ),
    sort_by=("address", "day"),
)

SCRIPTS = TableSpec(
    "scripts",
    required_schema(id=BIGINT, bin=BINARY),
    sort_by=("id",),
    merge_by=("id", "bin"),
)
WITNESSES = SCRIPTS.renamed("witnesses")
