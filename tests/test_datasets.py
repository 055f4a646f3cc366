"""Tests for loading and dumping datasets."""

import datetime as dt
import uuid

import pytest

from quayside.datasets.catalog import Database
from quayside.datasets.dump import REPLACED, dump_dataset
from quayside.datasets.load import load_dataset, load_repository
from quayside.datasets.repository import DatasetFolder, find_datasets
from quayside.plans.spec import (
    DATE,
    INT,
    STRING,
    ColumnConstraint,
    TableSpec,
    required_schema,
)
from tests.support import parquet_files, collect_sorted_rows, read_stored_values

VISITS = TableSpec(
    "visits",
    required_schema(url=STRING, day=DATE, n=INT),
    partition_by="year(day)",
    sort_by=("n",),
    aliases={"twice": "2 * n"},
    limits=(ColumnConstraint("n", "negative", "n < 0"),),
)
TAGS = TableSpec("tags", required_schema(tag=STRING, n=INT), partition_by="tag")

VISIT_ROWS = [
    ("a", dt.date(2020, 1, 1), 2, 4),
    ("b", dt.date(2020, 5, 1), 1, 2),
    ("c", dt.date(2021, 1, 1), 3, 6),
]


@pytest.fixture
def name():
    return f"shop_{uuid.uuid4().hex}"


@pytest.fixture
def repository(spark, tmp_path, name):
    dataset = DatasetFolder(spark, str(tmp_path / "repository"), name)
    dataset.write_definition(VISITS)
    dataset.write_definition(TAGS)
    for path, text in {
        "visits/1.csv": "url,day,n\na,2020-01-01,2\nb,2020-05-01,1\n",
        "visits/2.csv": "n,day,url\n3,2021-01-01,c\n",
        "visits/3.csv": "url,n\nd,1\ne,many\n",
        "visits/4.csv": "url,n\nf,1\ng,-1\n",
        "visits/notes.txt": "",
        "tags/1.csv": "tag,n\n,1\na/é,2\n",
        "undefined/1.csv": "n\n1\n",
    }.items():
        file = tmp_path / "repository" / name / "data" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(text)
    return str(tmp_path / "repository")


def snapshot(folder):
    return sorted(str(path) for path in folder.rglob("*"))


def test_load_reports_every_file(spark, tmp_path, repository, name):
    result = load_dataset(spark, name, repository, location=str(tmp_path / "tables"))
    assert (result.database.name, result.succeeded, result.failed) == (name, 3, 2)
    assert [
        (path.removeprefix(f"{name}/data/"), *rest)
        for path, *rest in collect_sorted_rows(result.report.drop("error"))
    ] == [
        ("tags/1.csv", "loaded", 2),
        ("undefined/1.csv", "ignored", 0),
        ("visits/1.csv", "loaded", 2),
        ("visits/2.csv", "loaded", 1),
        ("visits/3.csv", "failed", 0),
        ("visits/4.csv", "failed", 0),
        ("visits/notes.txt", "ignored", 0),
    ]
    assert collect_sorted_rows(result.database.read("visits")) == VISIT_ROWS
    assert collect_sorted_rows(result.database.read("tags")) == [("", 1), ("a/é", 2)]
    partition_files = [
        file
        for file in parquet_files(tmp_path / "tables")
        if file.parent.name == "partition_id=2020"
    ]
    assert read_stored_values(partition_files, "n") == [(1,), (2,)]


def test_default_load_appends_and_clean_load_recreates_database(
    spark, tmp_path, repository, name
):
    location = str(tmp_path / "tables")
    load_dataset(spark, name, repository, location=location)
    database = load_dataset(spark, name, repository, location=location).database
    spark.range(1).write.saveAsTable(f"{name}.unrelated")
    expected_counts = [("(total)", 11), ("tags", 4), ("unrelated", 1), ("visits", 6)]
    assert collect_sorted_rows(database.row_counts()) == expected_counts

    paths_before = snapshot(tmp_path)
    dry_run_result = load_dataset(
        spark, name, repository, clean=True, dry_run=True, location=location
    )
    assert {row.status for row in dry_run_result.report.collect()} == {
        "planned",
        "ignored",
    }
    assert (snapshot(tmp_path), collect_sorted_rows(database.row_counts())) == (
        paths_before,
        expected_counts,
    )

    load_dataset(spark, name, repository, clean=True, location=location)
    assert collect_sorted_rows(database.row_counts()) == [
        ("(total)", 5),
        ("tags", 2),
        ("visits", 3),
    ]


def test_load_repository_creates_one_database_per_dataset(spark, repository, name):
    DatasetFolder(spark, repository, "no data").write_definition(TAGS)
    assert load_repository(spark, repository, prefix=f"{name}_").count() == 7
    assert Database(spark, f"{name}_no_20data").tables() == ["tags"]
    assert (
        collect_sorted_rows(Database(spark, f"{name}_{name}").read("visits"))
        == VISIT_ROWS
    )


def test_dry_run_does_not_create_database(spark, repository, name):
    load_dataset(spark, name, repository, dry_run=True)
    assert not spark.catalog.databaseExists(name)


def test_load_raises_on_unknown_or_invalid_dataset_name(spark, repository):
    with pytest.raises(FileNotFoundError):
        load_dataset(spark, "nothing", repository)
    with pytest.raises(ValueError):
        load_dataset(spark, "..", repository)


def test_row_counts_exclude_views_and_hidden_tables(spark, repository, name):
    database = load_dataset(spark, name, repository).database
    database.create_table(TAGS.renamed("_hidden_visits"))
    database.create_table(TAGS.renamed("no_visits"))
    spark.sql(f"CREATE VIEW {name}.all_visits AS SELECT * FROM {name}.visits")
    spark.range(1).createOrReplaceTempView("temporary_visits")
    assert collect_sorted_rows(database.row_counts("visits$")) == [
        ("(total)", 3),
        ("no_visits", 0),
        ("visits", 3),
    ]
    assert collect_sorted_rows(database.row_counts("^x")) == [("(total)", 0)]


def test_dump_can_be_reloaded_under_different_name(spark, tmp_path, repository, name):
    load_dataset(spark, name, repository)
    dump = dump_dataset(spark, "copy", repository, name, table_pattern="^vis")
    assert dump.rows == {"visits": 3}
    assert dump.dataset.manifest().keys() == {"title", "description", "size", "sources"}
    assert dump.dataset.manifest()["size"] == "3 rows"
    assert name not in (tmp_path / "repository/copy/ddl/visits.json").read_text()
    file_names = sorted(
        path.name for path in (tmp_path / "repository/copy/data/visits").glob("[!.]*")
    )
    assert file_names == ["data-2020-000000.csv.gz", "data-2021-000000.csv.gz"]
    assert [dataset.name for dataset in find_datasets(spark, repository)] == [
        "copy",
        name,
    ]

    restored_db = load_dataset(spark, "copy", repository, f"{name}_copy").database
    assert (
        restored_db.tables(),
        restored_db.spec("visits"),
        collect_sorted_rows(restored_db.read("visits")),
    ) == (["visits"], VISITS, VISIT_ROWS)


def test_dump_supports_tables_created_without_spec(spark, tmp_path, name):
    Database(spark, name).create()
    df = spark.createDataFrame(
        [(1, "a", None), (None, "b", 2)], "n int, x string, y int"
    )
    df.write.partitionBy("x", "y").saveAsTable(f"{name}.full")
    df.limit(0).write.saveAsTable(f"{name}.empty")
    assert dump_dataset(spark, name, str(tmp_path)).rows == {"empty": 0, "full": 2}
    restored_db = load_dataset(spark, name, str(tmp_path), f"{name}_copy").database
    assert (
        collect_sorted_rows(restored_db.read("full")),
        restored_db.read("empty").count(),
    ) == (collect_sorted_rows(df), 0)


def test_replacing_dump_requires_overwrite_and_leaves_no_stale_files(
    spark, tmp_path, repository, name
):
    load_dataset(spark, name, repository)
    dump_dir = tmp_path / "dumps"
    assert dump_dataset(spark, name, str(dump_dir), dry_run=True).rows == {
        "tags": 2,
        "visits": 3,
    }
    with pytest.raises(LookupError):
        dump_dataset(spark, name, str(dump_dir), table_pattern="^x")
    assert not dump_dir.exists()

    dump_dataset(spark, name, str(dump_dir))
    with pytest.raises(FileExistsError):
        dump_dataset(spark, name, str(dump_dir))
    dump_dataset(
        spark, name, str(dump_dir), table_pattern="tags", compress=False, overwrite=True
    )
    assert {
        (path.parent.name, path.suffix)
        for path in (dump_dir / name / "data").rglob("data-*")
    } == {("tags", ".csv")}
    assert list((dump_dir / REPLACED).rglob("*.csv.gz"))
