"""End-to-end tests for the CLI commands."""

import random
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from quayside.chain.ingest import create_chain_ingest
from quayside.chain.schema import CHAIN_TXS
from quayside.cli import main
from quayside.datasets.repository import DatasetFolder
from quayside.plans.spec import INT, TableSpec, required_schema
from tests.odd_tables import make_transaction


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


def test_load_dump_and_list(spark, tmp_path, run, capsys):
    name = f"numbers_{uuid.uuid4().hex}"
    DatasetFolder(spark, str(tmp_path), name).write_definition(
        TableSpec("t", required_schema(n=INT))
    )
    data_dir = tmp_path / name / "data" / "t"
    data_dir.mkdir(parents=True)
    (data_dir / "good.csv").write_text("n\n1\n2\n")
    assert run("load", name, tmp_path) == 0
    (data_dir / "bad.csv").write_text("n\nthree\n")
    assert run("load", name, tmp_path, "--clean") == 1
    assert (
        run("dump", "copy", tmp_path, "--database", name, "--no-compress")
        == run("list", tmp_path)
        == 0
    )
    stdout = capsys.readouterr().out
    assert "bad.csv" in stdout and "copy\tcopy\t2 rows" in stdout


def test_convert_reports_invalid_archives(tmp_path, run):
    (tmp_path / "landed").mkdir()
    (tmp_path / "landed" / "f_2001_2.zip").touch()
    assert run("convert", tmp_path / "landed", tmp_path / "months") == 1
    assert (
        run("convert", tmp_path / "landed", tmp_path / "months", "--first", "2001-03")
        == 0
    )


def test_backfill_stream_and_compact(spark, tmp_path, run):
    source = tmp_path / "source"
    target = tmp_path / "tables"
    for year in (2010, 2020):
        (source / f"date={year}-01-01").mkdir(parents=True)
        arrow_table = pa.Table.from_pylist(
            [make_transaction(random.Random(year), 1)],
            to_arrow_schema(CHAIN_TXS.schema),
        )
        pq.write_table(
            arrow_table, source / f"date={year}-01-01" / "part-00000-a.parquet"
        )
    store = create_chain_ingest(spark, str(target)).store
    assert run("backfill", source, target, "--years", 2009, 2019) == 0
    assert store.read("transactions").count() == 1
    assert (
        run("stream", source, tmp_path / "progress", target, "--poll-seconds", 0) == 0
    )
    assert run("compact", target, "transactions", "wallets") == 0
    assert store.read("transactions").count() == 2 and len(store.unused_folders()) == 4


def test_reports_are_listed_and_written(tmp_path, odd_tables, run, capsys):
    with pytest.raises(SystemExit):
        run("report", "--help")
    assert "purchase_funnel" in capsys.readouterr().out
    assert (
        run("report", "hits_by_device", odd_tables, "--output", tmp_path / "out") == 0
    )
    assert pq.read_table(tmp_path / "out").num_rows == 3
