"""Generate small edge-case tables with nulls, duplicates, ties, cycles, special characters and one hot key each.

All data is synthetic.
"""

import datetime as dt
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from quayside.chain.schema import CHAIN_TXS, OPCODES
from quayside.clickstream.schema import PAGE_HITS
from quayside.flights.schema import AIRPORTS, CARRIERS, FLIGHT_ARCHIVES, FLIGHTS
from quayside.plans.spec import BIGINT, TableSpec
from quayside.samples.schema import (
    FLOWER_MEASUREMENTS,
    FLOWER_SAMPLES,
    WEATHER_OBS,
    WINE_MEASUREMENTS,
    WINE_SAMPLES,
)

# The last two sort differently in UTF-8 and in UTF-16.
TEXTS = [
    "",
    " ",
    "a/b",
    "a_b",
    "A/B",
    ' say "hi", ',
    "two\nlines",
    "dos\r\nline",
    "\\N",
    "50%*~+",
    "é",
    "！",
    "🎁",
]

NEW_YEAR = dt.datetime(2017, 1, 1, tzinfo=dt.UTC)

SCRIPTS = [
    *(
        None,
        "",
        "abc",
        "zz",
        "é1",
        "00",
        "4c",
        "4d01",
        "4effffffff01",
        "4c00",
        "4D0200AABB51",
        "4d0200aabb51",
    ),
    *(
        "6a",
        "6a0401020304",
        "6a10aabb",
        "76a914" + "ab" * 20 + "88ac",
        "51" * 700,
        "fe50",
    ),
]
DATE_TEXTS = [
    *(
        None,
        "",
        "n/a",
        "2020-02-29",
        "2021-02-29",
        " 2020/02/29 ",
        "20200229",
        "2020-02/29",
        "2020-2-9",
        "1582934400",
    ),
    *(
        "2020-02-29 23:59:59",
        "2020-02-29T00:00:00Z",
        "2020-02-29T01:00:00+05:45",
        "2020-02-29T23:00:00-09:30",
    ),
    *(
        "2020-02-29T25:00:00",
        "2020-02-29T10:61:00",
        "2020-02-29\n",
        "\t2020-02-29",
        "２０２０-02-29",
        "2020-13-01",
    ),
]


def write_table(
    folder: Path, spec: TableSpec, rows: list[dict], num_files: int = 3
) -> None:
    """Write rows as a multi-file raw table, so that Spark reads it in multiple partitions."""
    (folder / f"{spec.name}.parquet").mkdir(parents=True)
    schema = to_arrow_schema(spec.schema.toNullable())
    for file_index in range(num_files):
        table = pa.Table.from_pylist(rows[file_index::num_files], schema)
        pq.write_table(
            table, folder / f"{spec.name}.parquet" / f"part-{file_index}.parquet"
        )


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    tables = [
        (PAGE_HITS, _inject_duplicates(rng, _make_hits(rng))),
        (FLIGHTS, _inject_duplicates(rng, [_make_flight(rng) for _ in range(300)])),
        (
            CHAIN_TXS,
            _inject_duplicates(
                rng, [make_transaction(rng, tx_index) for tx_index in range(90)]
            ),
        ),
        (
            WEATHER_OBS,
            _inject_duplicates(
                rng, [_make_weather_reading(rng, name) for name in TEXTS * 3]
            ),
        ),
        (
            WINE_SAMPLES,
            [
                _make_sample(rng, n, WINE_MEASUREMENTS) | {"class": n % 3 - 1}
                for n in range(20)
            ],
        ),
        (
            FLOWER_SAMPLES,
            [
                _make_sample(rng, n, FLOWER_MEASUREMENTS) | {"species": s}
                for n, s in enumerate(TEXTS * 2)
            ],
        ),
        (
            AIRPORTS,
            [
                _make_airport(rng, n, code)
                for n, code in enumerate(["HUB", None, "", "hub", "AAA", "HUB"])
            ],
        ),
        (
            CARRIERS,
            [
                {"code": code, "enum_value": n}
                for n, code in enumerate(["A1", "B2 (1)", "it's"], start=1)
            ],
        ),
        (
            FLIGHT_ARCHIVES,
            [
                {
                    "file_name": "empty",
                    "archive_year": 2001,
                    "archive_month": 13,
                    "content": b"",
                }
            ],
        ),
        (
            OPCODES,
            [
                {"hex": digits, "code": f"OP_{digits}"}
                for digits in ("00", "14", "4c", "4d", "51", "6A", "zz")
            ],
        ),
    ]
    for spec, rows in tables:
        write_table(folder, spec, rows)
    return str(folder)


def make_hit(
    user_id: int, session_id: int, offset_seconds: int, page: str, **overrides
) -> dict:
    """Build a page hit that occurs ``offset_seconds`` after ``NEW_YEAR``."""
    hit_time = NEW_YEAR + dt.timedelta(seconds=offset_seconds)
    defaults = {
        column.name: 0 if column.dataType == BIGINT else ""
        for column in PAGE_HITS.schema
    }
    ids = {"counterid": 1, "userid": user_id, "sessionid": session_id}
    return (
        defaults
        | ids
        | {
            "date": hit_time.date(),
            "timestamp": hit_time,
            "path1": page,
            "products": [],
        }
        | overrides
    )


def make_transaction(rng: random.Random, tx_index: int) -> dict:
    """Build a transaction that may spend the outputs of any transaction, including itself. Any field may be null."""

    def make_hash(index: int) -> str | None:
        digits = f"{index * 0xABCDEF:064x}"
        return rng.choice(
            [digits] * 8 + [digits.upper(), None, "", "É", "é", digits[:-2] + "zz"]
        )

    def make_input_or_output(index: int) -> dict:
        address = rng.choice(["exchange"] * 12 + TEXTS + [f"w{n}" for n in range(40)])
        fields = {
            "address": address,
            "index": index,
            "required_signatures": 1,
            "script_hex": rng.choice(SCRIPTS),
        }
        outpoint = {
            "spent_transaction_hash": make_hash(rng.randrange(100)),
            "spent_output_index": rng.randrange(2),
        }
        witness = {
            "txinwitness": rng.choices(SCRIPTS, k=rng.randrange(3)),
            "sequence": 2**32 - 1,
        }
        value = {
            "type": rng.choice(["", "key", "script"]),
            "value": rng.choice([0, 1, 33, 21 * 10**14]) / 1e8,
        }
        return _inject_nulls(rng, fields | outpoint | witness | value)

    year_starts = [
        dt.datetime(year, 1, 1, tzinfo=dt.UTC) for year in (2009, 2010, 2018, 2024)
    ]
    block_time = rng.choice(year_starts) + dt.timedelta(
        microseconds=rng.choice([-1, 0, 10**11])
    )
    int_fields = dict.fromkeys(
        ("version", "block_number", "index", "input_count", "output_count"),
        rng.randrange(3),
    )
    row = int_fields | {
        "hash": make_hash(tx_index),
        "block_hash": make_hash(tx_index // 9),
        "size": rng.randrange(3000),
        "virtual_size": rng.randrange(3000),
        "lock_time": rng.choice([0, 1_400_000_000]),
        "is_coinbase": tx_index % 15 == 0,
        "block_timestamp": block_time,
        "last_modified": block_time + dt.timedelta(days=rng.randrange(12)),
        "date": rng.choice(DATE_TEXTS),
        **{
            name: rng.randrange(3) / 1e8
            for name in ("fee", "input_value", "output_value")
        },
        **{
            side: [make_input_or_output(index) for index in range(rng.randrange(4))]
            for side in ("inputs", "outputs")
        },
    }
    return _inject_nulls(rng, row)


def _inject_nulls(rng: random.Random, row: dict) -> dict:
    return {name: None if rng.random() < 0.08 else value for name, value in row.items()}


def _inject_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 3)
    rng.shuffle(rows)
    return rows


def _make_hits(rng: random.Random) -> list[dict]:
    """Generate bursts of hits near midnight, with gaps at and around the funnel window durations."""
    pages = ["product", "basket", "checkout", "purchase"] * 3 + [
        "category",
        "category",
        "search",
        "",
        "Purchase",
    ]
    hits = []
    for session_id in [1] * 25 + list(range(-20, 60)):
        offset_seconds = rng.choice(
            [-31, -8, -1, 0, 0, 0, 1, 1, 2, 3, 8, 11, 12, 20]
        ) * 86_400 - rng.choice([0, 3, 200])
        gaps = rng.choice([[0, 0, 0, 1, 5, 10], [0, 1, 100, 150, 299, 300]])
        for _ in range(rng.randrange(1, 22)):
            offset_seconds += rng.choice(gaps)
            user_id = session_id % 17 if rng.random() < 0.95 else -(2**63)
            line_items = [
                {
                    "id": rng.randrange(9),
                    "price": rng.randrange(3),
                    "quantity": 2,
                    "category": rng.randrange(25),
                }
                for _ in range(rng.randrange(3))
            ]
            text_fields = {
                name: rng.choice(TEXTS)
                for name in ("path2", "utm_medium", "utm_source", "ref_domain")
            }
            device = rng.choice(["", "c", "m"])
            hits.append(
                make_hit(
                    user_id,
                    session_id,
                    offset_seconds,
                    rng.choice(pages),
                    products=line_items,
                    device_type=device,
                    **text_fields,
                )
            )
    return hits


def _make_flight(rng: random.Random) -> dict:
    row = {
        column.name: rng.randrange(3) if column.dataType == BIGINT else ""
        for column in FLIGHTS.schema
    }
    row |= {
        name: rng.choice(TEXTS)
        for name in ("origincityname", "destcityname", "tail_number")
    }
    row |= {
        name: rng.choice(["HUB"] * 5 + ["hub", "", "AAA", "ééé"])
        for name in ("origin", "dest", "div2airport")
    }
    row |= {
        name: rng.choice(["QB"] * 9 + ["AK", "ak", "VI", "QBX"])
        for name in ("originstate", "deststate")
    }
    row |= {
        "reporting_airline": rng.choice(
            ["A1"] * 6 + ["B2 (1)", "it's", "a1", "A1 ", ""]
        ),
        "iata_code_reporting_airline": rng.choice(["A1", "a1", "", "！", "🎁"]),
        "cancellationcode": rng.choice(["", "", "", "A", "D", "X", "é"]),
        "wheelsoff": rng.choice(["2400", "0005", "930", "9:30", ""]),
        "depdelay": rng.choice([-5, 10, 11, 600]),
        "arrdelay": rng.choice([-1, 0, 14, 15]),
        "arrdelayminutes": rng.choice([0, 30, 31]),
        "crsdeptime": rng.choice([5, 1260, 2400]),
        "airtime": rng.choice([40] * 9 + [0, -3]),
        "distance": rng.choice([249, 250, 1000]),
    }
    year_start = dt.date(
        rng.choice([1990, 1991, 2000, 2007, 2008, 2009, 2010, 2011]), 1, 1
    )
    return _inject_nulls(rng, row) | {
        "flightdate": year_start + dt.timedelta(rng.randrange(-2, 3))
    }


def _make_weather_reading(rng: random.Random, station_name: str) -> dict:
    measurements = {
        column: rng.choice([0.0, -0.1, 1e-7, 3e38, 16777217.0])
        for column in WEATHER_OBS.schema.names
    }
    day = rng.choice([dt.date(2016, 2, 29), dt.date(1969, 12, 31), dt.date(1500, 3, 1)])
    return measurements | {
        "station_id": rng.choice(TEXTS),
        "station_name": station_name,
        "weather_date": day,
        "snowfall": -(2**31),
    }


def _make_sample(
    rng: random.Random, sample_id: int, measurement_columns: tuple[str, ...]
) -> dict:
    return {"sample_id": sample_id} | {
        name: rng.random() for name in measurement_columns
    }


def _make_airport(rng: random.Random, index: int, code: str | None) -> dict:
    coordinates = {
        "latitude": rng.choice([None, 1.5]),
        "longitude": rng.choice([None, -2.5]),
    }
    return {
        "airport_id": -index,
        "code": code,
        "name": rng.choice(TEXTS),
        "city": None,
        "state": "",
    } | coordinates
