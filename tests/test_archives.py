"""Tests for monthly ZIP archive conversion, restarts and schema inference. The corrupt archives are synthetic."""

import datetime as dt
import io
import re
import zipfile
from collections import defaultdict

import pytest
from pyspark.sql.functions import raise_error

from quayside.flights import convert
from quayside.flights.queries import flights_schema_inference
from quayside.flights.schema import FLIGHTS
from quayside.sources.archives import _blocks, check_archives, infer_schema
from quayside.sources.csv_pieces import SPLIT_BYTES_SETTING
from quayside.sources.filesystem import FileSystem
from tests.plain_readers import unpack_archives
from tests.support import parquet_files, collect_sorted_rows, setting

HEADER = '"depdelay","iata_code_reporting_airline","flightdate","year"\n'
RECORDS = '11,"A1",2001-02-03,1999\n,"A1",2001-02-04,2001\n'


def make_archive(members: dict[str, str], compression=zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


VALID_ARCHIVE = make_archive({"readme.html": "notes", "a.csv": HEADER + RECORDS})
LANDED_ARCHIVES = {
    "f_2001_2.zip": VALID_ARCHIVE,
    "f_2001_02_again.zip": make_archive(
        {"a.csv": 'iata_code_reporting_airline,depdelay\r\n"",-4\r\n'}
    ),
    "f_2001_3.zip": make_archive({"a.csv": HEADER}),
    "f_2001_4_cut.zip": VALID_ARCHIVE[:-30],
    "f_2001_4_empty.zip": b"",
    "f_2001_4_readme.zip": make_archive(
        {"a.csv": HEADER, "b": "notes"}, zipfile.ZIP_STORED
    ).replace(b"notes", b"nodes"),
    "f_2001_4_both.zip": make_archive(
        {"a.csv": HEADER + RECORDS}, zipfile.ZIP_STORED
    ).replace(b"11,", b"11;"),
    "f_2001_5_none.zip": make_archive({"a.CSV": HEADER}),
    "f_2001_5_two.zip": make_archive({"a.csv": HEADER, "b.csv": HEADER}),
    "f_2001_6_short.zip": make_archive({"a.csv": HEADER + RECORDS + "1,2\n"}),
    "f_2001_6_word.zip": make_archive({"a.csv": "depdelay\nlate\n"}),
    "f_2002_1.zip": VALID_ARCHIVE,
    "f_2000_14.zip": VALID_ARCHIVE,
    "notes.txt": b"",
}
MONTH_RANGE = convert.Months((2001, 1), (2001, 6))
EXPECTED_SUMMARY = [
    (2001, 1, 0, 0, 0, 0, 0, 0),
    (2001, 2, 2, 0, 0, 0, 3, 7),
    (2001, 3, 1, 0, 0, 0, 0, 0),
    (2001, 4, 0, 4, 0, 0, 0, 0),
    (2001, 5, 0, 0, 2, 0, 0, 0),
    (2001, 6, 0, 0, 0, 2, 0, 0),
]


@pytest.fixture
def source(tmp_path):
    folder = tmp_path / "landed"
    folder.mkdir()
    for name, content in LANDED_ARCHIVES.items():
        (folder / name).write_bytes(content)
    return folder


@pytest.fixture
def run(spark, tmp_path, source):
    def convert_and_summarize():
        conversion = convert.convert_archives(
            spark, str(source), str(tmp_path / "months"), MONTH_RANGE
        )
        return collect_sorted_rows(convert.summarize_months(conversion, MONTH_RANGE))

    return convert_and_summarize


def test_conversion_skips_invalid_archives(spark, tmp_path, run):
    assert run() == EXPECTED_SUMMARY
    flights_df = convert.read_month(spark, str(tmp_path / "months"), 2001, 2)
    assert len(flights_df.columns) == len(FLIGHTS.schema) + 2
    assert collect_sorted_rows(
        flights_df.filter("depdelay = 11").select(
            "flightdate", "filed_year", "year", "month"
        )
    ) == [(dt.date(2001, 2, 3), 1999, 2001, 2)]
    assert convert.read_month(spark, str(tmp_path / "months"), 2002, 1).count() == 0


def test_rerun_is_idempotent_and_ingests_late_archives(tmp_path, source, run):
    def get_mtimes():
        return {
            file: file.stat().st_mtime_ns for file in parquet_files(tmp_path / "months")
        }

    run()
    initial_mtimes = get_mtimes()
    assert (run(), get_mtimes()) == (EXPECTED_SUMMARY, initial_mtimes)

    (source / "f_2001_2_late.zip").write_bytes(VALID_ARCHIVE)
    (source / "f_2001_4_cut.zip").write_bytes(VALID_ARCHIVE)
    assert run()[1:4] == [
        (2001, 2, 3, 0, 0, 0, 5, 18),
        EXPECTED_SUMMARY[2],
        (2001, 4, 1, 3, 0, 0, 2, 11),
    ]
    assert initial_mtimes.items() < get_mtimes().items()


@pytest.mark.parametrize(
    "step, stop_at",
    [
        ("write_text", "/_ready/"),
        ("rename", "/year=2001"),
        ("write_text", "/_published/"),
    ],
)
def test_rerun_recovers_from_failure_at_any_step(
    spark, tmp_path, run, monkeypatch, step, stop_at
):
    original = getattr(FileSystem, step)

    def inject_failure(self, path, arg):
        if stop_at in path:
            raise OSError("stop")
        original(self, path, arg)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stop"):
        patch.setattr(FileSystem, step, inject_failure)
        run()
    assert convert.read_months(spark, str(tmp_path / "months")).count() in (0, 3)
    assert run() == EXPECTED_SUMMARY


def test_large_archive_is_split_across_tasks(spark, tmp_path, source):
    row_count = 200_000
    text = "depdelay,tail_number\n" + "".join(
        f'{n},"\n{n:0120d}"\n' for n in range(row_count)
    )
    (source / "f_2001_1.zip").write_bytes(make_archive({"a.csv": text}))
    (source / "f_2001_1_bad_end.zip").write_bytes(
        make_archive({"a.csv": text + "late,\n"})
    )
    with setting(spark, SPLIT_BYTES_SETTING, "500000"):
        conversion = convert.convert_archives(
            spark, str(source), str(tmp_path / "months"), MONTH_RANGE
        )
    expected_january = (2001, 1, 1, 0, 0, 1, row_count, sum(range(row_count)))
    assert collect_sorted_rows(convert.summarize_months(conversion, MONTH_RANGE)) == [
        expected_january,
        *EXPECTED_SUMMARY[1:],
    ]
    assert len(parquet_files(tmp_path / "months/year=2001/month=1")) >= 3


def test_no_archive_or_column_is_silently_dropped(spark, tmp_path):
    cases = {
        "2020_2.zip": ("converted", VALID_ARCHIVE),
        "f_2020_3.ZIP": (
            "converted",
            make_archive({"a.csv": "FlightDate,DepDelay\n2020-03-01,7\n"}),
        ),
        "f_1_2020_4.zip": ("converted", VALID_ARCHIVE),
        "f_2020_5.zip": (
            "bad_csv",
            make_archive({"a.csv": "DepDelay,NewColumn\n1,2\n"}),
        ),
        "f_1900_1.zip": ("other_month", VALID_ARCHIVE),
        "latest.zip": ("no_month", VALID_ARCHIVE),
    }
    (tmp_path / "landed").mkdir()
    for name, (_, content) in cases.items():
        (tmp_path / "landed" / name).write_bytes(content)

    conversion = convert.convert_archives(
        spark, str(tmp_path / "landed"), str(tmp_path / "months")
    )
    assert dict(conversion.archives.select("name", "status").collect()) == {
        n: s for n, (s, _) in cases.items()
    }
    assert collect_sorted_rows(conversion.left_out.select("name")) == [
        ("f_2020_5.zip",),
        ("latest.zip",),
    ]
    assert collect_sorted_rows(
        conversion.flights.select("month", "depdelay").dropna()
    ) == [(2, 11), (3, 7), (4, 11)]

    inferred = convert.convert_with_inferred_schema(
        spark, str(tmp_path / "landed"), str(tmp_path / "own")
    )
    assert collect_sorted_rows(inferred.left_out.select("name")) == [("latest.zip",)]
    assert collect_sorted_rows(
        inferred.flights.select("archive_month", "depdelay", "newcolumn").dropna()
    ) == [(5, 1, 2)]


def test_delay_report_end_to_end(spark, tmp_path, source):
    report = convert.archives_to_delay_report(
        spark, str(source), str(tmp_path / "months")
    )
    assert collect_sorted_rows(report.delays) == sorted(
        [(2001, "", 1, 0, 0), *((y, "A1", 2, 1, 50) for y in (2000, 2001, 2002))]
    )
    assert report.left_out.filter("detail != ''").count() == 8


def test_single_byte_corruption_never_fails_task_or_changes_record_count(spark):
    mutations = [
        (offset, bytes([VALID_ARCHIVE[offset] ^ mask]))
        for offset in range(len(VALID_ARCHIVE))
        for mask in (1, 4, 6, 255)
    ]
    corrupted = [
        VALID_ARCHIVE[:offset] + byte + VALID_ARCHIVE[offset + 1 :]
        for offset, byte in mutations
    ]
    archives_df = spark.createDataFrame(
        [(content,) for content in corrupted], "content binary"
    )
    statuses_df = (
        check_archives(archives_df, FLIGHTS.schema)
        .select("status", "records")
        .distinct()
    )
    assert set(collect_sorted_rows(statuses_df)) <= {
        ("usable", 2),
        ("bad_archive", 0),
        ("no_csv", 0),
    }


def test_schema_inference_scans_all_values(spark):
    columns = {
        "whole": (["0", "-" + "9" * 18, ""], "bigint"),
        "fraction": (["1", "-0.50", '"2"'], "double"),
        "code": (["1", "0930", "2"], "string"),
        "long": (["1", "1" * 19, "2"], "string"),
        "spaced": (["1", '"2\n"', "3"], "string"),
        "day": (["2016-02-29", '""', ""], "date"),
        "no_day": (["2016-02-29", "2015-02-29", ""], "string"),
        "mixed": (["2016-02-29", "1", ""], "string"),
        "blank": (["", '""', ""], "string"),
    }
    csv_texts = [
        ",".join(names) + "\n" + ",".join(columns[name][0][row_index] for name in names)
        for row_index, names in enumerate(
            [list(columns), sorted(columns), list(reversed(columns))]
        )
    ]
    contents = [
        make_archive({"a.csv": text})
        for text in [*csv_texts, "unused,whole\n", "", "whole,ignored\nx\n"]
    ] + [b"junk"]
    inferred_df = infer_schema(
        spark.createDataFrame([(content,) for content in contents], "content binary")
    )
    empty_counts = {
        name: sum(value in ("", '""') for value in values)
        for name, (values, _) in columns.items()
    }
    expected = [
        (name, dtype, 3 - empty_counts[name], empty_counts[name])
        for name, (_, dtype) in columns.items()
    ]
    assert collect_sorted_rows(inferred_df) == sorted(
        [*expected, ("unused", "string", 0, 0)]
    )


def test_small_archive_contents_are_not_shuffled(spark, monkeypatch):
    error_expr = raise_error("unpacked text has left its worker").cast("binary")
    monkeypatch.setattr(
        "quayside.sources.archives._blocks",
        lambda df: _blocks(df).withColumn("block", error_expr),
    )
    archives_df = spark.createDataFrame(
        [(make_archive({"a.csv": "a,b\n1,\n"}),)] * 20 + [(b"junk",)], "content binary"
    )
    assert collect_sorted_rows(infer_schema(archives_df)) == [
        ("a", "bigint", 20, 0),
        ("b", "string", 0, 20),
    ]


def test_infers_schema_of_sample_archives(spark, sample_tables):
    column_values = defaultdict(list)
    for _, _, header, records in unpack_archives(sample_tables):
        for name in header:
            column_values[name] += [record[name] for record in records]
    integer_pattern = r"-?(0|[1-9]\d{0,17})"
    type_patterns = {
        "bigint": integer_pattern,
        "double": integer_pattern + r"(\.\d+)?",
        "date": r"\d{4}-\d\d-\d\d",
    }

    def profile_column(name: str) -> tuple:
        non_empty = list(filter(None, column_values[name]))
        matching_types = (
            dtype
            for dtype, pattern in type_patterns.items()
            if non_empty and all(re.fullmatch(pattern, v) for v in non_empty)
        )
        return (
            name,
            next(matching_types, "string"),
            len(non_empty),
            column_values[name].count(""),
        )

    assert collect_sorted_rows(
        flights_schema_inference(spark, sample_tables)
    ) == sorted(map(profile_column, column_values))
