"""Format-preserving pseudonymisation of PII such as ID numbers, dates and email addresses.

Each value that passes validation is encoded as an index into the set of all valid values of the same format.
A keyed Feistel network permutes that set (Black and Rogaway, "Ciphers with arbitrary finite domains", 2002). The
mapping is deterministic across documents and collision-free, and needs no lookup table or shuffle. Anyone with the
key can reverse it.
"""

import datetime as dt
import hashlib
import math
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from string import ascii_lowercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from quayside.llm.batches import slice_batches
from quayside.llm.corpus import select_text_columns

FEISTEL_ROUNDS = 10
FIRST_DAY = dt.date(1900, 1, 1)
LAST_DAY = dt.date(2099, 12, 31)

# Takes a tweak naming the domain, the field values, and the allowed values per field. Returns the permuted values.
Permute = Callable[[str, Sequence, Sequence[Sequence]], list]

_FINDING_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("length", pa.int32())]
)
_OUTPUT_SCHEMA = "doc_id long, text string, findings array<struct<kind string, start int, length int>>"


def pseudonymise(docs: DataFrame, key: bytes, *, reverse: bool = False) -> DataFrame:
    """Return each row's ``doc_id``, pseudonymised ``text`` and ``findings`` (kind, zero-based start and length).

    Supported kinds are card, iban, ssn, phone, ipv4, date and email. Lengths and separators are preserved, and check
    digits are recomputed. Values that fail validation, such as February 30, are left unchanged. Pass ``reverse``
    with the same key to restore the original text.

    Null text is treated as empty, invalid UTF-8 becomes U+FFFD, and duplicate rows produce duplicate output. Rows
    with a null id are dropped, other columns are ignored, and empty input produces empty output.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    permute = partial(
        _permute_fields, key=hashlib.blake2b(key).digest(), reverse=reverse
    )

    def pseudonymise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            texts, findings = zip(
                *(
                    _pseudonymise_text(text, permute)
                    for text in batch["text"].to_pylist()
                )
            )
            findings_array = pa.array(findings, pa.list_(_FINDING_TYPE))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": pa.array(texts),
                    "findings": findings_array,
                }
            )

    return (
        select_text_columns(docs)
        .withColumn("text", make_valid_utf8("text"))
        .mapInArrow(pseudonymise_batches, _OUTPUT_SCHEMA)
    )


def feistel_permute(
    number: int, domain_size: int, key: bytes, tweak: str = "", reverse: bool = False
) -> int:
    """Apply a keyed permutation of ``range(domain_size)`` by cycle walking over the next perfect square."""
    modulus = math.isqrt(domain_size - 1) + 1

    def round_function(round_index: int, half: int) -> int:
        message = f"{tweak}|{domain_size}|{round_index}|{half}".encode()
        return int.from_bytes(hashlib.blake2b(message, key=key).digest())

    while True:
        left, right = divmod(number, modulus)
        for round_index in range(FEISTEL_ROUNDS):
            if reverse:
                left, right = (
                    right - round_function(FEISTEL_ROUNDS - 1 - round_index, left)
                ) % modulus, left
            else:
                left, right = (
                    right,
                    (left + round_function(round_index, right)) % modulus,
                )
        number = left * modulus + right
        if number < domain_size:
            return number


def _permute_fields(
    tweak: str, values: Sequence, choices: Sequence[Sequence], key: bytes, reverse: bool
) -> list:
    """Permute the values as one mixed-radix number. Raise ``ValueError`` if a value is not among its choices."""
    number = 0
    for value, allowed in zip(values, choices, strict=True):
        number = number * len(allowed) + allowed.index(value)
    number = feistel_permute(number, math.prod(map(len, choices)), key, tweak, reverse)
    permuted = []
    for allowed in reversed(choices):
        number, index = divmod(number, len(allowed))
        permuted.append(allowed[index])
    return permuted[::-1]


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _replace_digits(text: str, new_digits: Iterable[str]) -> str:
    new_digits = iter(new_digits)
    return "".join(next(new_digits) if char.isdigit() else char for char in text)


def _luhn_check_digit(payload: str) -> str:
    total = sum(
        sum(divmod(int(digit) * (2 - index % 2), 10))
        for index, digit in enumerate(reversed(payload))
    )
    return str(-total % 10)


def _pseudonymise_card(text: str, permute: Permute) -> str:
    """Pseudonymise a card number, preserving the first digit, which identifies the card network."""
    number = _extract_digits(text)
    if _luhn_check_digit(number[:-1]) != number[-1]:
        raise ValueError("wrong check digit")
    payload = number[0] + "".join(
        permute(f"card {number[0]}", number[1:-1], [digits] * (len(number) - 2))
    )
    return _replace_digits(text, payload + _luhn_check_digit(payload))


def _iban_check_digits(text: str) -> str:
    rotated = (text[4:] + text[:2] + "00").replace(" ", "")
    return f"{98 - int(''.join(str(int(char, 36)) for char in rotated)) % 97:02}"


def _pseudonymise_iban(text: str, permute: Permute) -> str:
    """Pseudonymise an IBAN, preserving the country code and any other letters, such as the bank code."""
    if _iban_check_digits(text) != text[2:4]:
        raise ValueError("wrong check digits")
    number = _extract_digits(text[4:])
    account = _replace_digits(
        text[4:], permute(f"iban {text[:2]}", number, [digits] * len(number))
    )
    return text[:2] + _iban_check_digits(text[:4] + account) + account


_SSN_AREAS = [area for area in range(1, 900) if area != 666]


def _pseudonymise_ssn(text: str, permute: Permute) -> str:
    fields = [int(field) for field in text.split("-")]
    return "{:03}-{:02}-{:04}".format(
        *permute("ssn", fields, [_SSN_AREAS, range(1, 100), range(1, 10_000)])
    )


def _pseudonymise_phone(text: str, permute: Permute) -> str:
    """Pseudonymise a phone number, preserving the first two digits of numbers outside North America.

    North American area and exchange codes start with 2 to 9. After "+1", ten digits are accepted even if a code
    starts with 0 or 1, so that a single typo does not expose the other nine digits. Such a code maps to another
    that starts with 0 or 1.
    """
    number = _extract_digits(text)
    is_international = text.startswith("+")
    if is_international and not text.startswith("+1"):
        prefix_len = 2
        choices = [digits] * (len(number) - 2)
        region = number[:2]
    elif len(number) != 10 + is_international:
        raise ValueError("wrong length")
    else:
        area, exchange = (
            digits[:2] if is_international and number[i] < "2" else digits[2:]
            for i in (-10, -7)
        )
        prefix_len = len(number) - 10
        choices = [area, digits, digits, exchange, *[digits] * 6]
        region = "1"
    return _replace_digits(
        text,
        [
            *number[:prefix_len],
            *permute(f"phone {region}", number[prefix_len:], choices),
        ],
    )


_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}


def _pseudonymise_ipv4(text: str, permute: Permute) -> str:
    octets = text.split(".")
    choices = [_OCTETS_BY_WIDTH[len(octet)] for octet in octets]
    return ".".join(
        map(str, permute("ipv4", [int(octet) for octet in octets], choices))
    )


# Supported date formats. Each is fixed-width, so replacing a date never changes the text length.
_DATE_FORMATS = {
    r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
    r"\d{4}/\d\d/\d\d": "%Y/%m/%d",
    r"\d\d\.\d\d\.\d{4}": "%d.%m.%Y",
    r"\d\d/\d\d/\d{4}": "%m/%d/%Y",
    r"\d\d-\d\d-\d{4}": "%m-%d-%Y",
    r"\d\d (?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d{4}": "%d %b %Y",
}
_SWAP_DAY_MONTH = str.maketrans("dm", "md")
_MONTHS = 12


def _pseudonymise_date(text: str, permute: Permute) -> str:
    """Pseudonymise a date consistently across all supported formats.

    When the year comes last, the day/month order is ambiguous unless the day is greater than 12. Those dates are
    therefore permuted among themselves, so a pseudonym is always parsed in the same order as the original.
    """
    date_format = next(
        date_format
        for pattern, date_format in _DATE_FORMATS.items()
        if re.fullmatch(pattern, text)
    )
    fields = dict(
        zip(re.findall(r"%(\w)", date_format), re.findall(r"\w+", text), strict=True)
    )
    if date_format.endswith("%Y") and int(fields.get("m", 0)) > _MONTHS:
        date_format = date_format.translate(_SWAP_DAY_MONTH)
    ordinals = range(FIRST_DAY.toordinal(), LAST_DAY.toordinal() + 1)
    original = permuted = dt.datetime.strptime(text, date_format)
    while True:
        permuted = dt.date.fromordinal(
            *permute("date", [permuted.toordinal()], [ordinals])
        )
        if (permuted.day > _MONTHS) == (original.day > _MONTHS):
            return permuted.strftime(date_format)


def _pseudonymise_email(text: str, permute: Permute) -> str:
    """Pseudonymise the local part only, mapping letters to letters of the same case and digits to digits."""
    local_part, domain = text.split("@")
    chars = list(filter(str.isalnum, local_part.lower()))
    choices = [digits if char.isdigit() else ascii_lowercase for char in chars]
    permuted = iter(permute(f"email {domain.lower()}", chars, choices))
    replaced = (
        next(permuted).upper() if c.isupper() else next(permuted) if c.isalnum() else c
        for c in local_part
    )
    return f"{''.join(replaced)}@{domain}"


# Maps each PII kind to its regex and the function that validates and replaces it. No pattern depends on the value
# of a replaced character, so a pseudonym matches at exactly the same position as the original.
_PII_RULES = {
    "email": (
        r"[\w.%+-]{1,64}@[A-Za-z\d-]{1,63}(?:\.[A-Za-z\d-]{1,63}){1,8}",
        _pseudonymise_email,
    ),
    "iban": (
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)",
        _pseudonymise_iban,
    ),
    "ipv4": (r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymise_ipv4),
    "date": ("|".join(_DATE_FORMATS), _pseudonymise_date),
    "ssn": (r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    "phone": (
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ -]?\d){7,14}",
        _pseudonymise_phone,
    ),
    "card": (
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
        _pseudonymise_card,
    ),
}
_ANY_PII_PATTERN = "|".join(
    f"(?P<{kind}>{pattern})" for kind, (pattern, _) in _PII_RULES.items()
)
_PII_REGEX = re.compile(
    rf"(?<!\w)(?<!\d\.)(?:{_ANY_PII_PATTERN})(?:(?!\w|\.\d)|(?=T\d\d:))", re.ASCII
)
# Prefilter: every match has a digit or "@" in its first 65 characters, and these are much faster to search for.
_PII_HINT_REGEX = re.compile(r"[0-9@]")
_HINT_LOOKBACK_CHARS = 64


def _find_pii_matches(text: str) -> Iterator[re.Match]:
    """Yield the same matches as ``_PII_REGEX.finditer``, trying only positions at or shortly before a hint."""
    pos = 0
    while hint := _PII_HINT_REGEX.search(text, pos):
        min_start = max(pos, hint.start() - _HINT_LOOKBACK_CHARS)
        min_start = max(min_start, text.rfind(" ", min_start, hint.start()) + 1)
        match = next(
            filter(
                None,
                (
                    _PII_REGEX.match(text, start)
                    for start in range(min_start, hint.end())
                ),
            ),
            None,
        )
        if match:
            yield match
        pos = (match or hint).end()


def _pseudonymise_text(
    text: str, permute: Permute
) -> tuple[str, list[tuple[str, int, int]]]:
    parts, findings, pos = [], [], 0
    for match in _find_pii_matches(text):
        try:
            pseudonym = _PII_RULES[match.lastgroup][1](match[0], permute)
        except ValueError:
            continue
        parts += [text[pos : match.start()], pseudonym]
        findings.append((match.lastgroup, match.start(), len(pseudonym)))
        pos = match.end()
    return "".join([*parts, text[pos:]]), findings
