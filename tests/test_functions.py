"""Edge-case tests for column expressions."""

import datetime as dt
from urllib.parse import quote

import pytest
from pyspark.sql.functions import length, timestamp_seconds, unix_seconds

from quayside.functions.aggregates import count_distinct_values, rounded_ratio
from quayside.functions.binary import (
    digest_from_hex,
    from_hex,
    hash_id,
    decode_little_endian,
)
from quayside.functions.dates import parse_timestamp, utc_day, utc_hour
from quayside.functions.text import (
    encode_file_name,
    format_quantity,
    readable_size,
    text_bar,
)
from quayside.plans.conform import text_sql
from tests.odd_tables import TEXTS

LEAP_DAY = 1_582_934_400


def assert_maps(spark, dtype, expression, expected):
    """Assert that ``expression``, evaluated on column ``x``, maps each key in ``expected`` to its value."""
    df = spark.createDataFrame([(value,) for value in expected], f"x {dtype}")
    assert dict(df.select("x", expression).collect()) == expected


def test_parse_timestamp(spark):
    valid_inputs = {
        **dict.fromkeys(
            [
                "2020-02-29",
                " 2020/02/29  ",
                "20200229",
                "2020-02-29T00:00:00Z",
                "1582934400",
            ],
            LEAP_DAY,
        ),
        "2020-02-29 23:59:59": LEAP_DAY + 86_399,
        "2020-02-29T05:45:00+05:45": LEAP_DAY,
        "2020-02-28 23:30:00-00:30": LEAP_DAY,
        "0000000000": 0,
        "1969-12-31": -86_400,
        "1582-10-10": -12_219_724_800,
    }
    invalid_inputs = [
        None,
        "",
        "n/a",
        "2021-02-29",
        "2020-02/29",
        "2020-2-29",
        "2020-02-29\n",
        "\t20200229",
        "0000-01-01",
    ]
    invalid_inputs += [
        "2020/02/29 00:00:00",
        "2020-02-29T24:00:00",
        "2020-02-29 00:00:60",
        "2020-02-29Z",
        "158293440",
    ]
    invalid_inputs += [
        "2020-02-29T00:00:00.5",
        "2020-02-29T00:00:00+0530",
        "2020-02-29t00:00:00",
        "２０２００２２９",
    ]
    assert_maps(
        spark,
        "string",
        unix_seconds(parse_timestamp("x")),
        valid_inputs | dict.fromkeys(invalid_inputs),
    )


def test_time_buckets_round_down_in_utc(spark):
    timestamp = timestamp_seconds("x")
    assert_maps(
        spark,
        "long",
        utc_day(timestamp),
        {-1: dt.date(1969, 12, 31), 86_399: dt.date(1970, 1, 1), None: None},
    )
    assert_maps(
        spark,
        "long",
        unix_seconds(utc_hour(timestamp)),
        {-1: -3_600, 3_599: 0, 3_600: 3_600},
    )


def test_hex_decoding(spark):
    invalid_inputs = [None, "", "abc", "0x", "é", " 1", "+1"]
    assert_maps(
        spark,
        "string",
        from_hex("x"),
        {"00fF": b"\0\xff"} | dict.fromkeys(invalid_inputs, b""),
    )
    zero_digests = dict.fromkeys([*invalid_inputs, "ab", "abzz"], bytes(2))
    assert_maps(
        spark, "string", digest_from_hex("x", 2), {"AbCd": b"\xab\xcd"} | zero_digests
    )


def test_decode_little_endian(spark):
    expected = {
        b"": 0,
        b"\x01": 1,
        b"\x00\x01": 256,
        b"\xff" * 4: 2**32 - 1,
        b"\x01\0\0\0\x09": 1,
        None: None,
    }
    assert_maps(spark, "binary", decode_little_endian("x", 4), expected)


def test_hash_id_is_zero_only_for_null_or_empty(spark):
    assert_maps(
        spark,
        "string",
        hash_id("x") == 0,
        {None: True, "": True, " ": False, "\0": False},
    )


def test_format_quantity_and_size(spark):
    quantities = {
        0: "0.00",
        999: "999.00",
        1_005: "1.01 thousand",
        999_999: "1000.00 thousand",
        10**6: "1.00 million",
    }
    assert_maps(
        spark,
        "long",
        format_quantity("x"),
        quantities | {2**63 - 1: "9223372.04 trillion"},
    )
    sizes = {
        1: "1.00 B",
        1_023: "1023.00 B",
        1_536: "1.50 KiB",
        2**30: "1.00 GiB",
        2**51: "2048.00 TiB",
    }
    assert_maps(spark, "long", readable_size("x"), sizes)


def test_text_bar(spark):
    lengths = {0: 0, 21: 0, 22: 1, 99: 8, 899: 79, 900: 80, 10**12: 80}
    assert_maps(spark, "long", length(text_bar("x", 10, 900)), lengths)


def test_encode_file_name(spark):
    texts = [*TEXTS, *map(chr, range(128)), "%7E", "%20"]
    assert_maps(
        spark,
        "string",
        encode_file_name("x"),
        {text: quote(text.replace("/", "_")) for text in texts},
    )


def test_strings_round_trip_as_sql_literals(spark):
    texts = [*TEXTS, "it's", "\\", "${spark.app.name}", "\\%"]
    assert list(spark.sql(f"SELECT {', '.join(map(text_sql, texts))}").first()) == texts


def test_ratios_round_half_to_even(spark):
    df = spark.createDataFrame(
        [(1, 8), (3, 8), (1, 200), (57, 200), (115, 200), (1, 0)], "a long, b long"
    )
    assert [row[0] for row in df.select(rounded_ratio("a", "b", 2)).collect()] == [
        0.12,
        0.38,
        0,
        0.28,
        0.58,
        None,
    ]


@pytest.mark.parametrize("distinct", [0, 1, 1_600, 60_000])
def test_approx_distinct_count_is_independent_of_duplicates_and_partitioning(
    spark, distinct
):
    def estimate_cardinality(num_copies: int, num_partitions: int) -> int:
        numbers_df = spark.range(
            0, distinct * num_copies, 1, num_partitions
        ).selectExpr(f"id % {distinct} AS n")
        values_df = numbers_df.selectExpr("IF(n = 0, '', string(n)) AS x")
        return (
            values_df.union(spark.sql("SELECT NULL"))
            .coalesce(num_partitions)
            .agg(count_distinct_values("x"))
            .first()[0]
        )

    assert (
        estimate_cardinality(1, 1)
        == estimate_cardinality(3, 7)
        == pytest.approx(distinct, rel=0.03)
    )
