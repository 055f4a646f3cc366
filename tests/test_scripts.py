"""Test script disassembly using synthetic scripts."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.chain.queries import read_opcode_names
from quayside.chain.scripts import (
    disassemble,
    collect_opcode_names,
    compute_opcode_usage,
    parse_operations,
    register_disassembler,
)
from tests.support import collect_sorted_rows

KEY = "5e" * 20
TOKENS = {
    f"76a914{KEY}88ac": ["OP_DUP", "OP_HASH160", KEY, "OP_EQUALVERIFY", "OP_CHECKSIG"],
    "6a10686921": ["OP_RETURN", "686921"],
    "4c02aabb": ["OP_PUSHDATA1aabb"],
    "4d0200aabb51": ["OP_PUSHDATA2aabb", "OP_1"],
    "4e02000000aabbff": ["OP_PUSHDATA4aabb", "OP_UNKNOWN_255"],
    "4effffffffaa": ["OP_PUSHDATA4aa"],
    "004d05": ["OP_0", "OP_PUSHDATA2"],
    "5105": ["OP_1", ""],
    "": [],
}

OPERATION = st.one_of(
    st.tuples(st.sampled_from([0, *range(79, 256)]), st.just(b"")),
    st.binary(min_size=1, max_size=75).map(lambda data: (len(data), data)),
    st.tuples(st.sampled_from([76, 77, 78]), st.binary(max_size=255)),
)


def assemble(pairs):
    lengths = (
        len(data).to_bytes(1 << opcode - 76, "little") if 76 <= opcode <= 78 else b""
        for opcode, data in pairs
    )
    return b"".join(
        bytes([opcode]) + length + data
        for (opcode, data), length in zip(pairs, lengths)
    )


def create_scripts_df(spark, scripts):
    return spark.createDataFrame(
        [(script,) for script in scripts], "bin binary"
    ).coalesce(1)


@pytest.fixture
def names(spark, sample_tables):
    return read_opcode_names(spark, sample_tables)


def test_disassemble_returns_expected_tokens(spark, names):
    df = disassemble(create_scripts_df(spark, map(bytes.fromhex, TOKENS)), names).drop(
        "operations"
    )
    assert collect_sorted_rows(df) == sorted(
        (script, len(tokens), " ".join(tokens)) for script, tokens in TOKENS.items()
    )


def test_disassembler_is_callable_from_sql(spark, names):
    register_disassembler(spark, names)
    sql_literals = ", ".join(f"'{script}'" for script in [*TOKENS, "abc", "zz"])
    df = spark.sql(
        f"SELECT script_hex, tokens FROM disassemble(array({sql_literals}, NULL))"
    )
    assert dict(df.collect()) == TOKENS | {"abc": [], "zz": [], None: []}


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(scripts=st.lists(st.lists(OPERATION, max_size=8), min_size=5, max_size=20))
def test_assemble_and_parse_round_trip(spark, scripts):
    scripts = [*scripts, [(81, b"")] * 20_000 + [(78, bytes(70_000))]]
    parsed_rows = (
        create_scripts_df(spark, map(assemble, scripts))
        .select(parse_operations("bin"))
        .collect()
    )
    assert [
        [tuple(operation) for operation in row[0]] for row in parsed_rows
    ] == scripts


def test_opcode_usage_accepts_custom_opcode_names(spark):
    names = collect_opcode_names(
        spark.createDataFrame(
            [("51", "ONE"), ("02", "ignored")], "hex string, code string"
        )
    )
    usage_df = compute_opcode_usage(
        create_scripts_df(spark, [b"\x51\x51\x02a", b"\x51\x00"]), names
    )
    assert collect_sorted_rows(usage_df) == [
        (0, "OP_UNKNOWN_0", 1, 1, 0),
        (2, "", 1, 1, 1),
        (81, "ONE", 3, 2, 0),
    ]
