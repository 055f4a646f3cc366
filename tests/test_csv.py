"""Tests for reading and writing CSV. The malformed files are synthetic."""

import csv
import datetime as dt
import gzip
import io
import itertools
import random
from decimal import Decimal
from pathlib import Path
from urllib.parse import quote

import pytest
from pyspark.sql.functions import spark_partition_id, unix_seconds
from pyspark.sql.types import ArrayType, StructType

from quayside.plans.spec import (
    DATE,
    FLOAT,
    INT,
    STRING,
    TIMESTAMP,
    TableSpec,
    nullable_schema,
    required_schema,
)
from quayside.sources.csv_export import export_csv, compute_export_stats
from quayside.sources.csv_pieces import SPLIT_BYTES_SETTING, plan_splits
from quayside.sources.csv_records import (
    MalformedCsvError,
    RecordTooLargeError,
    read_header,
    iter_record_blocks,
)
from quayside.sources.csv_scan import read_csv, scan_csv_folder
from quayside.sources.raw_files import list_files
from tests.odd_tables import TEXTS
from tests.support import sort_rows, collect_sorted_rows, setting

SCHEMA = required_schema(name=STRING, n=INT, x=FLOAT, day=DATE)
EPOCH = dt.date(1970, 1, 1)
LARGE_CSV = b"name,n\n" + b"".join(b"row %d,%d\n" % (n * n, n) for n in range(5_000))

VALID_FILES = {
    "plain.csv": (
        b"name,n,x,day\na,1,0.5,2016-02-29\n",
        [("a", 1, 0.5, dt.date(2016, 2, 29))],
    ),
    "reordered.csv.gz": (
        gzip.compress(b'"n","name"\r\n"2"," b\\ "\r\n'),
        [(" b\\ ", 2, 0, EPOCH)],
    ),
    "quoted.csv": (b'name,n\r\n"c,""\r\n\n\nd",-3', [('c,"\r\n\n\nd', -3, 0, EPOCH)]),
    "gaps.csv": (b'name,n,x,day\n,,,\n"","","",""\n', [("", 0, 0, EPOCH)] * 2),
    "_odd [name] 50%: é.csv": (
        b"\xef\xbb\xbfname,n\nNULL,+4\n",
        [("NULL", 4, 0, EPOCH)],
    ),
    "deeper/one column.csv": (b"n\n5\n\n", [("", 5, 0, EPOCH), ("", 0, 0, EPOCH)]),
    "two members.csv.gz": (
        gzip.compress(b"name,n\n") + gzip.compress(b"e,6\n"),
        [("e", 6, 0, EPOCH)],
    ),
    "mark.csv": (b"name,n\n\xef\xbb\xbf,7\n", [("\ufeff", 7, 0, EPOCH)]),
    "header.csv": (b"name,n", []),
    "empty.csv": (b"", []),
    "empty.csv.gz": (gzip.compress(b""), []),
}
MALFORMED_FILES = {
    "cut.csv.gz": gzip.compress(LARGE_CSV)[:-5],
    "checksum.csv.gz": gzip.compress(LARGE_CSV)[:-8] + bytes(8),
    "not gzip.csv.gz": LARGE_CSV,
    "unknown.csv": b"name,colour\n",
    "twice.csv": b"n,n\n1,2\n",
    "short.csv": LARGE_CSV + b"z\n",
    "long.csv": LARGE_CSV + b"z,1,2\n",
    "blank line.csv": b"name,n\r\na,1\r\n\r\nb,2\r\n",
    "open quote.csv": b'n,name\n1,"a',
    "word.csv": b"x\n1\ntrace\n",
    "fraction.csv": b"n\n1.5\n",
    "hex.csv": b"n\n0x10\n",
    "overflow.csv": b"n\n2147483648\n",
    "huge.csv": b"x\n1e39\n",
    "date.csv": b"day\n2015-02-29\n",
    "latin.csv": b"name,n\n\xe9,1\n",
}


def write_files(folder, contents):
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def read_gzip_csv(path):
    with gzip.open(path, "rt", newline="") as file:
        return list(csv.DictReader(file))


def test_scan_skips_malformed_files_and_loads_valid_files(spark, tmp_path):
    contents = (
        {name: content for name, (content, _) in VALID_FILES.items()}
        | MALFORMED_FILES
        | {"notes.txt": b"n\n1\n"}
    )
    scan = scan_csv_folder(spark, write_files(tmp_path, contents), SCHEMA)
    assert {
        row.file: (row.status, row.row_count, bool(row.error))
        for row in scan.report.collect()
    } == {
        **{
            name: ("loaded", len(rows), False)
            for name, (_, rows) in VALID_FILES.items()
        },
        **dict.fromkeys(MALFORMED_FILES, ("failed", 0, True)),
    }
    assert scan.failed == len(MALFORMED_FILES)
    assert collect_sorted_rows(scan.rows) == sort_rows(
        row for _, rows in VALID_FILES.values() for row in rows
    )


def test_missing_folder_returns_no_rows(spark, tmp_path):
    scan = scan_csv_folder(spark, str(tmp_path / "none"), SCHEMA)
    assert (scan.rows.count(), scan.failed, scan.report.count()) == (0, 0, 0)


def test_strict_reader_raises_on_malformed_file(spark, tmp_path):
    files = list_files(
        spark, write_files(tmp_path, {"short.csv": MALFORMED_FILES["short.csv"]})
    )
    with pytest.raises(Exception, match="short.csv"):
        read_csv(spark, files, SCHEMA, []).count()


def test_parses_external_null_markers_and_timestamps(spark, tmp_path):
    folder = write_files(
        tmp_path, {"a.csv": b'n,at\n\\N,"1970-01-01 00:01:00"\n1,\\N\n'}
    )
    df = scan_csv_folder(spark, folder, nullable_schema(n=INT, at=TIMESTAMP)).rows
    assert collect_sorted_rows(df.select("n", unix_seconds("at"))) == [
        (None, 60),
        (1, None),
    ]


def test_rejects_files_with_malformed_or_mistyped_json_arrays(spark, tmp_path):
    contents = {
        "good.csv": b'v\n"[1,2]"\n[]\n',
        "cut.csv": b"v\n[1\n",
        "type.csv": b'v\n"[""a""]"\n',
    }
    scan = scan_csv_folder(
        spark, write_files(tmp_path, contents), required_schema(v=ArrayType(INT))
    )
    assert (collect_sorted_rows(scan.rows), scan.failed) == ([([],), ([1, 2],)], 2)


@pytest.mark.parametrize("piece_bytes", [16, 300])
def test_large_file_is_split_on_record_boundaries(spark, tmp_path, piece_bytes):
    rng = random.Random(piece_bytes)
    rows = [
        ("".join(rng.choices('"\n\n,ab', k=rng.randrange(60))), n) for n in range(200)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("name", "n"), *rows])
    folder = write_files(
        tmp_path,
        {
            "large.csv": buffer.getvalue().encode(),
            "bad end.csv": LARGE_CSV[:900] + b",,\n",
        },
    )
    with setting(spark, SPLIT_BYTES_SETTING, str(piece_bytes)):
        assert plan_splits(spark, list_files(spark, folder)).count() > 20
        scan = scan_csv_folder(spark, folder, SCHEMA)
    assert (collect_sorted_rows(scan.rows.select("name", "n")), scan.failed) == (
        sorted(rows),
        1,
    )


@pytest.mark.parametrize("piece_bytes", [1 << 20, 1 << 30])
def test_rejects_unescaped_quotes_regardless_of_count_or_file_size(
    spark, tmp_path, monkeypatch, piece_bytes
):
    monkeypatch.setattr("quayside.sources.csv_pieces.MIN_TASK_WORK", piece_bytes)
    contents = {
        f"{row_count}-{quote_count}.csv": b"name,n\n"
        + (b'"a\n%050d",1\n' % 0 * (row_count // quote_count) + b'5" gauge,2\n')
        * quote_count
        for row_count in (20, 110_000)
        for quote_count in (1, 2)
    }
    with setting(spark, SPLIT_BYTES_SETTING, str(piece_bytes)):
        scan = scan_csv_folder(
            spark,
            write_files(tmp_path, contents | {"closed early.csv": b'name\n"a"b\n'}),
            SCHEMA,
        )
    assert (scan.failed, scan.rows.count()) == (5, 0)


def test_oversized_record_is_not_reported_as_malformed(monkeypatch):
    monkeypatch.setattr("quayside.sources.csv_records.BLOCK_BYTES", 8)
    monkeypatch.setattr("quayside.sources.csv_records.MAX_RECORD_BYTES", 50)
    assert read_header(io.BytesIO(b'a long name,"with a\nbreak"\n1,2\n')) == [
        "a long name",
        "with a\nbreak",
    ]
    with pytest.raises(RecordTooLargeError):
        list(iter_record_blocks(io.BytesIO(b'"' + b"x" * 99 + b'"\n')))
    with pytest.raises(MalformedCsvError, match="never closed"):
        list(iter_record_blocks(io.BytesIO(b'"' + b"x" * 99)))


def test_release_deletes_staged_files_but_keeps_report(spark, tmp_path):
    scan = scan_csv_folder(spark, write_files(tmp_path, {"a.csv": LARGE_CSV}), SCHEMA)
    staged_files = [Path(uri.removeprefix("file://")) for uri in scan.rows.inputFiles()]
    scan.release()
    assert (
        staged_files
        and not any(map(Path.exists, staged_files))
        and collect_sorted_rows(scan.report) == [("a.csv", "loaded", 5000, "")]
    )


def test_large_gzip_file_is_split_across_tasks(spark, tmp_path):
    row_count = 200_000
    content = b"name,n\n" + b"".join(
        b'"\n%0120d",%d\n' % (n, n) for n in range(row_count)
    )
    files = list_files(
        spark, write_files(tmp_path, {"huge.csv.gz": gzip.compress(content, 1)})
    )
    with setting(spark, SPLIT_BYTES_SETTING, "1000000"):
        arrow_table = (
            read_csv(spark, files, SCHEMA, ["n"])
            .withColumn("task", spark_partition_id())
            .toArrow()
        )
    assert sorted(arrow_table["n"].to_pylist()) == list(range(row_count))
    assert len(arrow_table["task"].unique()) >= 3


@pytest.mark.parametrize("compress", [False, True])
def test_export_round_trips_all_types(spark, tmp_path, compress):
    schema = StructType.fromDDL(
        "n long, `odd.name` string, f float, d double, m decimal(20, 3), b boolean, day date, at timestamp,"
        " local timestamp_ntz, raw binary, list array<struct<`a b`: string, at: timestamp>>, pairs map<string, double>"
    )
    timestamp = dt.datetime(1883, 11, 18, 12, 0, 0, 1)
    values = (
        1e-7,
        -1e300,
        Decimal("-0.001"),
        True,
        EPOCH,
        timestamp,
        timestamp,
        b"\0\xff",
    )
    rows = [
        (n, text, *values, [(text, timestamp), None, (None, None)], {text: 1.5})
        for n, text in enumerate(TEXTS)
    ]
    rows += [
        (-1, "", float("inf"), float("-inf"), *values[2:-1], b"", [], {}),
        (None,) * len(schema),
    ] * 2
    source_df = spark.createDataFrame(rows, schema)
    assert export_csv(
        source_df, str(tmp_path), TableSpec("t", schema, sort_by=("n",)), compress
    ) == len(rows)
    scan = scan_csv_folder(spark, str(tmp_path), schema)
    assert scan.report.filter("error != ''").collect() == []
    assert scan.rows.orderBy("n").collect() == source_df.orderBy("n").collect()


def test_export_round_trips_special_characters(spark, tmp_path):
    special_chars = '",\\\r\n\0\t #N\ufeff\u2028\x1a'
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product(special_chars, repeat=length)
    ]
    rows = [(text, n, [text], text) for n, text in enumerate([*texts, "long " * 10**6])]
    spec = TableSpec(
        "t", nullable_schema(first=STRING, n=INT, listed=ArrayType(STRING), last=STRING)
    )
    export_csv(spark.createDataFrame(rows, spec.schema), str(tmp_path), spec)
    scan = scan_csv_folder(spark, str(tmp_path), spec.schema)
    assert scan.report.filter("error != ''").collect() == []
    assert [
        row
        for row, actual in zip(rows, scan.rows.orderBy("n").collect(), strict=True)
        if row != actual
    ][:5] == []


def test_export_writes_sorted_files_named_by_partition(spark, tmp_path, many_tasks):
    cities = ["a/b", "a_b", "O'x y", "", None, "山" * 200, "山" * 201] + ["hub"] * 7
    rows = [
        (city, n) for n in random.Random(1).sample(range(200), 200) for city in cities
    ]
    spec = TableSpec(
        "t", nullable_schema(city=STRING, n=INT), partition_by="city", sort_by=("n",)
    )
    export_csv(spark.createDataFrame(rows, spec.schema), str(tmp_path), spec)

    files_by_city = {}
    for path in sorted(
        path for path in tmp_path.iterdir() if not path.name.startswith(".")
    ):
        (city,) = {record["city"] for record in read_gzip_csv(path)}
        files_by_city.setdefault(city, []).append(path)
    for city, paths in files_by_city.items():
        stored_values = [
            int(record["n"]) for path in paths for record in read_gzip_csv(path)
        ]
        assert stored_values == sorted(
            n for row_city, n in rows if (row_city or "") == city
        )
    assert files_by_city["O'x y"][0].name == "data-O%27x%20y-000000.csv.gz"
    assert all(
        path.name.startswith("data-a_b")
        for path in files_by_city["a/b"] + files_by_city["a_b"]
    )
    assert len(files_by_city["hub"]) > 1
    assert ("", "", 400) in collect_sorted_rows(
        compute_export_stats(spark, str(tmp_path), spec)
    )


def test_long_partition_value_is_not_truncated_in_file_name(spark, tmp_path):
    city = "Петропавловск-Камчатский"
    spec = TableSpec("t", nullable_schema(city=STRING, n=INT), partition_by="city")
    export_csv(spark.createDataFrame([(city, 1)], spec.schema), str(tmp_path), spec)
    assert (tmp_path / f"data-{quote(city)}-000000.csv.gz").exists()


def test_export_rejects_single_column_nulls_and_existing_output(spark, tmp_path):
    spec = TableSpec("t", nullable_schema(name=STRING))
    with pytest.raises(Exception, match="cannot hold a null"):
        export_csv(
            spark.createDataFrame([("a",), (None,)], spec.schema), str(tmp_path), spec
        )
    assert (
        export_csv(
            spark.createDataFrame([("a",), ("",)], spec.schema), str(tmp_path), spec
        )
        == 2
    )
    with pytest.raises(FileExistsError):
        export_csv(spark.createDataFrame([("b",)], spec.schema), str(tmp_path), spec)
    assert collect_sorted_rows(
        scan_csv_folder(spark, str(tmp_path), spec.schema).rows
    ) == [("",), ("a",)]
