"""Test that pseudonymisation is format-preserving, consistent and reversible. All values and keys are synthetic."""

import datetime as dt
import random
import re

import pytest

from quayside.llm import queries
from quayside.llm.corpus import read_table
from quayside.llm.pseudonyms import feistel_permute, pseudonymise
from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, normalize_rows
from tests.support import collect_sorted_rows, setting

KEY = b"a key for the tests"
VALID = {
    "4111 1111 1111 1111": "card",
    "4111111111111111": "card",
    "3782-822463-10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "123-45-6789": "ssn",
    "+1 (212) 555-0100": "phone",
    "+1 (012) 155-0100": "phone",
    "212.555.0100": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ipv4",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "02/29/1984": "date",
    "29/02/1984": "date",
    "29-02-1984": "date",
    "1984/02/29": "date",
    "29 Feb 1984": "date",
    "Some.One42@mail.example.com": "email",
}
INVALID = "4111111111111112 1983-02-29 300.1.1.1 1.2.3.4.5 666-45-6789 (112) 555-0100 f4111111111111111e 3.14 me@home"


def pseudonymise_texts(spark, texts, key: bytes = KEY, reverse: bool = False) -> list:
    return (
        pseudonymise(
            create_documents_df(spark, list(enumerate(texts))), key, reverse=reverse
        )
        .orderBy("doc_id")
        .collect()
    )


def shape(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", text)))


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_feistel_network_is_invertible_permutation(size):
    permuted = [feistel_permute(number, size, KEY) for number in range(size)]
    assert (
        sorted(permuted)
        == [feistel_permute(value, size, KEY, reverse=True) for value in permuted]
        == list(range(size))
    )


def test_each_pii_type_maps_to_valid_value_with_same_format(spark):
    texts = [f"é: {value}, then" for value in VALID]
    first_pass = pseudonymise_texts(spark, texts)
    second_pass = pseudonymise_texts(spark, [row.text for row in first_pass])
    for (value, pii_type), text, first, second in zip(
        VALID.items(), texts, first_pass, second_pass
    ):
        assert (
            first.text != text
            and shape(first.text) == shape(text)
            and first.text.endswith(", then")
        )
        assert first.findings == second.findings == [(pii_type, 3, len(value))]


def test_pseudonyms_are_consistent_across_formats_and_differ_by_key(spark):
    pseudonyms = dict(
        zip(
            VALID,
            (re.sub(r"\D", "", row.text) for row in pseudonymise_texts(spark, VALID)),
        )
    )
    assert pseudonyms["4111 1111 1111 1111"] == pseudonyms["4111111111111111"]
    assert pseudonyms["+1 (212) 555-0100"] == "1" + pseudonyms["212.555.0100"]
    assert (
        pseudonyms["29.02.1984"]
        == pseudonyms["1984-02-29"][6:]
        + pseudonyms["1984-02-29"][4:6]
        + pseudonyms["1984-02-29"][:4]
    )
    assert (
        pseudonyms["1984/02/29"] == pseudonyms["1984-02-29"]
        and pseudonyms["29 Feb 1984"][2:] == pseudonyms["1984-02-29"][:4]
    )
    assert (
        pseudonymise_texts(spark, ["4111111111111111"], b"another key")[0].text
        != pseudonyms["4111111111111111"]
    )


def test_day_first_dates_are_consistent_with_other_formats(spark):
    days = [
        dt.date(1984, month, day) for month in range(1, 13) for day in range(13, 30)
    ]
    for row in pseudonymise_texts(
        spark, [f"{day} {day:%d/%m/%Y %m/%d/%Y %m.%d.%Y}" for day in days]
    ):
        pseudonym = dt.date.fromisoformat(row.text[:10])
        assert (
            row.text == f"{pseudonym} {pseudonym:%d/%m/%Y %m/%d/%Y %m.%d.%Y}"
            and len(row.findings) == 4
        )


def test_invalid_values_are_unchanged(spark):
    assert pseudonymise_texts(spark, [INVALID]) == [(0, INVALID, [])]


def test_randomly_concatenated_values_round_trip(spark):
    rng = random.Random(1)
    fragments = [*VALID, *INVALID.split(), *"    \n.,-/+(@x7"]
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(3000)]
    assert [
        row.text
        for row in pseudonymise_texts(
            spark, [row.text for row in pseudonymise_texts(spark, texts)], reverse=True
        )
    ] == texts


def test_edge_case_rows_and_empty_input(spark):
    assert collect_sorted_rows(
        pseudonymise(create_documents_df(spark, EDGE_CASE_ROWS), KEY).drop("findings")
    ) == sorted(normalize_rows(EDGE_CASE_ROWS))
    assert pseudonymise_texts(spark, []) == []
    assert (
        pseudonymise(spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text"), KEY)
        .first()
        .text
        == "a\ufffd"
    )


def test_job_uses_configured_key(spark, sample_tables):
    with setting(spark, queries.SECRET_CONFIG_KEY, KEY.decode()):
        result_df = queries.pseudonymised_documents(spark, sample_tables)
    original = collect_sorted_rows(
        read_table(spark, sample_tables, "documents").select("doc_id", "text")
    )
    assert collect_sorted_rows(result_df.select("doc_id", "text")) != original
    assert (
        collect_sorted_rows(pseudonymise(result_df, KEY, reverse=True).drop("findings"))
        == original
    )
