"""Disassemble scripts into operations, and report on opcode and template usage.

Parsing is sequential because each operation's offset depends on the preceding ones. A SQL ``aggregate`` would have to
visit every byte and copy its accumulator at each operation, so parsing uses an Arrow UDF instead. The UDF runs once per
distinct script; decoding, name lookup and aggregation use native Spark functions.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, expr, year
from pyspark.sql.types import ArrayType

from quayside.chain.legs import block_day, to_coins, explode_legs, to_units
from quayside.functions.binary import from_hex, to_hex
from quayside.operators.lookup import collect_as_dict
from quayside.plans.conform import text_sql
from quayside.plans.spec import BINARY, INT, nullable_schema

# Opcodes 1 to 75 push that many bytes. The three PUSHDATA opcodes map to the byte width of the length that follows them.
_LAST_DIRECT_PUSH = 75
_PUSHDATA_LENGTH_BYTES = {76: 1, 77: 2, 78: 4}

_OPERATIONS_TYPE = ArrayType(nullable_schema(opcode=INT, data=BINARY))


def collect_opcode_names(opcodes: DataFrame) -> list[str]:
    """Collect the names of all 256 opcodes from a table with ``hex`` (two lowercase digits) and ``code`` columns.

    Direct pushes get an empty name, and opcodes missing from the table are named OP_UNKNOWN_<n>.
    """
    names_by_hex = collect_as_dict(
        opcodes.filter(col("hex").rlike(r"\A[0-9a-f]{2}\z")), "hex", "code", most=256
    )
    return [
        (
            ""
            if 1 <= opcode <= _LAST_DIRECT_PUSH
            else names_by_hex.get(f"{opcode:02x}", f"OP_UNKNOWN_{opcode}")
        )
        for opcode in range(256)
    ]


def lookup_opcode_name(opcode_col: str, opcode_names: Sequence[str]) -> Column:
    """Look up the name of the opcode in ``opcode_col``."""
    return expr(f"{_array_sql(opcode_names)}[{opcode_col}]")


def parse_operations(script: Column | str) -> Column:
    """Parse script bytes into ordered (``opcode``, ``data``) pairs. A push that overruns the script is truncated."""
    return arrow_udf(_parse_scripts, _OPERATIONS_TYPE)(script)


def disassemble(scripts: DataFrame, opcode_names: Sequence[str]) -> DataFrame:
    """Disassemble each script in ``bin`` into ``script_hex``, ``operations``, ``op_count`` and readable ``tokens``."""
    parsed_scripts = scripts.select(
        to_hex("bin").alias("script_hex"), parse_operations("bin").alias("operations")
    )
    return parsed_scripts.selectExpr(
        "*",
        "size(operations) AS op_count",
        f"array_join({_tokens_sql(opcode_names)}, ' ') AS tokens",
    )


def register_disassembler(spark: SparkSession, opcode_names: Sequence[str]) -> None:
    """Offer ``SELECT * FROM disassemble(array('76a9...', ...))``, which gives each script's operations and tokens."""
    spark.udf.register("script_operations", arrow_udf(_parse_scripts, _OPERATIONS_TYPE))
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION disassemble(scripts ARRAY<STRING>) RETURNS TABLE
        RETURN SELECT script_hex, operations, {_tokens_sql(opcode_names)} AS tokens
        FROM (
            SELECT script_hex, script_operations(IF(length(script_hex) % 2 = 0, unhex(script_hex), NULL)) AS operations
            FROM (SELECT explode(scripts) AS script_hex))
    """)


def compute_opcode_usage(scripts: DataFrame, opcode_names: Sequence[str]) -> DataFrame:
    """Count each opcode's ``uses``, containing ``scripts`` and ``data_bytes`` over the distinct scripts in ``bin``."""
    # Deduplicate opcodes within each script to avoid shuffling the scripts for a distinct count.
    counts_sql = """
        inline(concat(
            transform(operations, op ->
                struct(op.opcode AS opcode, 1 AS uses, 0 AS scripts, length(op.data) AS data_bytes)),
            transform(array_distinct(operations.opcode), code ->
                struct(code AS opcode, 0 AS uses, 1 AS scripts, 0 AS data_bytes))))
    """
    measures = ("uses", "scripts", "data_bytes")
    by_opcode = (
        scripts.select(parse_operations("bin").alias("operations"))
        .selectExpr(counts_sql)
        .groupBy("opcode")
    )
    totals = by_opcode.agg(*(F.sum(name).alias(name) for name in measures))
    return totals.select(
        "opcode", lookup_opcode_name("opcode", opcode_names).alias("name"), *measures
    )


def summarize_script_templates(raw: DataFrame) -> DataFrame:
    """Aggregate outputs, distinct scripts and value by year and ``template`` (a script's opcodes without data)."""
    outputs = explode_legs(
        raw, "outputs", "script_hex", "value", keep=[year(block_day()).alias("year")]
    )
    script_totals = outputs.groupBy("year", from_hex("script_hex").alias("bin")).agg(
        count("*").alias("outputs"), F.sum(to_units()).alias("units")
    )
    opcode_hex_sql = _array_sql([f"{opcode:02x}" for opcode in range(256)])
    template = expr(
        f"array_join(transform(operations, op -> {opcode_hex_sql}[op.opcode]), '')"
    ).alias("template")
    return (
        script_totals.withColumn("operations", parse_operations("bin"))
        .groupBy("year", template)
        .agg(
            F.sum("outputs").alias("outputs"),
            count("*").alias("scripts"),
            to_coins(F.sum("units")).alias("total_value"),
        )
    )


def _array_sql(values: Sequence[str]) -> str:
    return f"array({', '.join(map(text_sql, values))})"


def _tokens_sql(opcode_names: Sequence[str]) -> str:
    return f"transform(operations, op -> {_array_sql(opcode_names)}[op.opcode] || lower(hex(op.data)))"


def _parse_scripts(scripts: pa.Array) -> pa.Array:
    offsets, opcodes, data = [0], [], []
    for script in scripts.fill_null(b"").to_numpy(zero_copy_only=False):
        end = 0
        while end < len(script):
            opcode, start = script[end], end + 1
            size = opcode if opcode <= _LAST_DIRECT_PUSH else 0
            if opcode in _PUSHDATA_LENGTH_BYTES:
                start += _PUSHDATA_LENGTH_BYTES[opcode]
                size = int.from_bytes(script[end + 1 : start], "little")
            end = start + size
            opcodes.append(opcode)
            data.append(script[start:end])
        offsets.append(len(opcodes))
    operations = pa.StructArray.from_arrays(
        [pa.array(opcodes, pa.int32()), pa.array(data, pa.binary())], ["opcode", "data"]
    )
    return pa.ListArray.from_arrays(offsets, operations)
