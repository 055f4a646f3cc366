"""SQL lookups by address and script against tables that store only their hash ids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside.chain.legs import explode_legs
from quayside.functions.binary import from_hex, to_hex
from quayside.functions.text import filled
from quayside.plans.conform import text_sql


def register_functions(spark: SparkSession, opcode_names: Sequence[str]) -> None:
    """Register ``hash_id(text or bytes)``, which returns a value's stored id, and ``opcode_name(number)``.

    Both are SQL functions that Spark inlines, so ``WHERE id = hash_id('...')`` is pushed down to the file scan.
    """
    spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION hash_id(value BINARY) RETURNS BIGINT
        RETURN IF(length(value) > 0, xxhash64(value), 0)
    """)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION opcode_name(opcode INT) RETURNS STRING
        RETURN get(array({", ".join(map(text_sql, opcode_names))}), opcode)
    """)


def get_address_script_pairs(raw: DataFrame) -> DataFrame:
    """Return the distinct (``address``, ``script_hex``) pairs in the outputs of raw transactions."""
    outputs = explode_legs(raw, "outputs", "address", "script_hex")
    return outputs.select(
        filled("address"), to_hex(from_hex("script_hex")).alias("script_hex")
    ).distinct()


def count_outputs(transactions: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count stored ``outputs`` for each (``address``, ``script_hex``) pair, and include its ids and ``first_op``.

    Call ``register_functions`` first. Outputs are aggregated before the join, so hot addresses do not skew it.
    """
    query = """
        SELECT address, script_hex, address_id, script_id, coalesce(outputs, 0) AS outputs,
            opcode_name(int(conv(nullif(left(script_hex, 2), ''), 16, 10))) AS first_op
        FROM (SELECT *, hash_id(address) AS address_id, hash_id(unhex(script_hex)) AS script_id FROM {pairs})
        LEFT JOIN (SELECT address_id, script_id, count(*) AS outputs FROM {stored} GROUP BY ALL)
        USING (address_id, script_id)
    """
    stored_outputs = explode_legs(transactions, "outputs", "address_id", "script_id")
    return pairs.sparkSession.sql(query, pairs=pairs, stored=stored_outputs)
