"""Test table storage: layout, batch commits, compaction, path patterns and externally written Parquet files."""

import datetime as dt
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, inline, unix_micros
from pyspark.sql.types import ArrayType

from quayside.chain.ingest import store_transactions
from quayside.chain.queries import read_transactions
from quayside.clickstream.queries import read_hits
from quayside.clickstream.schema import PAGE_HITS
from quayside.clickstream.table import load_hits
from quayside.flights.queries import read_flights
from quayside.flights.schema import CARRIERS
from quayside.flights.table import (
    CALENDAR_EXPRESSIONS,
    load_flights,
    split_by_constraints,
)
from quayside.plans.scratch import create_scratch_folder, get_shared_folder
from quayside.plans.sizing import estimate_write_tasks
from quayside.plans.spec import BIGINT, DATE, STRING, UNION, TableSpec, nullable_schema
from quayside.sources.batch_store import BatchStore
from quayside.sources.filesystem import FileSystem
from quayside.sources.parquet_files import (
    SOURCE_FILE,
    build_file_inventory,
    scan_pattern,
)
from quayside.sources.patterns import PathPattern
from quayside.sources.tables import (
    filter_date_range,
    read_table,
    compute_storage_stats,
    write_table,
)
from tests.support import (
    parquet_files,
    get_physical_plan,
    collect_sorted_rows,
    read_stored_values,
)

EVENTS = TableSpec(
    "events",
    nullable_schema(key=STRING, n=BIGINT),
    partition_by="n % 2",
    sort_by=("n",),
)
SUMS = TableSpec(
    "sums", EVENTS.schema, sort_by=("key",), merge_by=("key",), merge_with={"n": "sum"}
)


@pytest.fixture
def store(spark, tmp_path):
    return BatchStore(spark, str(tmp_path), [EVENTS, SUMS])


def make_batch(spark, *rows):
    return dict.fromkeys(
        ("events", "sums"), spark.createDataFrame(list(rows), EVENTS.schema)
    )


def is_sorted(values):
    return values == sorted(values)


def test_stored_hits_are_complete_partitioned_by_month_and_sorted(
    spark, tmp_path, odd_tables, many_tasks
):
    stored_df = load_hits(
        spark,
        f"{odd_tables}/page_hits.parquet/part-{{0..2}}.parquet",
        str(tmp_path / "hits"),
    )
    assert collect_sorted_rows(
        PAGE_HITS.stored_columns(stored_df)
    ) == collect_sorted_rows(read_hits(spark, odd_tables))
    stats = {
        row.partition_id: row
        for row in compute_storage_stats(
            spark, str(tmp_path / "hits"), PAGE_HITS, "date"
        ).collect()
    }
    assert set(stats) == {"201611", "201612", "201701"}
    for month, row in stats.items():
        files = parquet_files(tmp_path / "hits" / f"partition_id={month}")
        assert is_sorted(read_stored_values(files, *PAGE_HITS.sort_by))
        assert (row.files, row.bytes) == (
            len(files),
            sum(file.stat().st_size for file in files),
        )

    january_df = filter_date_range(
        stored_df, "date", dt.date(2017, 1, 2), dt.date(2017, 1, 3)
    )
    assert "201701" in next(
        line
        for line in get_physical_plan(january_df).splitlines()
        if line.startswith("PartitionFilters")
    )


def test_partition_columns_are_discovered_and_used_for_pruning(
    spark, tmp_path, odd_tables
):
    hits_df = read_hits(spark, odd_tables)
    hits_df.coalesce(1).write.parquet(
        str(tmp_path / "hits"), partitionBy=["counterid", "date"]
    )
    stored_df = load_hits(spark, str(tmp_path / "hits"), str(tmp_path / "stored"))
    assert collect_sorted_rows(
        PAGE_HITS.stored_columns(stored_df)
    ) == collect_sorted_rows(hits_df)

    date_filter = col("date") == hits_df.first().date
    scanned_df = scan_pattern(
        spark,
        f"{tmp_path}/hits/counterid=1/date=*/*.parquet",
        PAGE_HITS.schema,
        date_filter,
    )
    assert collect_sorted_rows(
        PAGE_HITS.stored_columns(scanned_df)
    ) == collect_sorted_rows(hits_df.filter(date_filter).filter("counterid = 1"))
    assert "date#" in next(
        line
        for line in get_physical_plan(scanned_df).splitlines()
        if line.startswith("PartitionFilters")
    )


def test_date_filter_supports_non_monthly_partitioning(spark, tmp_path):
    spec = TableSpec("t", nullable_schema(day=DATE), partition_by="year(day)")
    day = dt.date(2016, 3, 5)
    write_table(spark.createDataFrame([(day,)], spec.schema), str(tmp_path / "t"), spec)
    assert (
        filter_date_range(
            read_table(spark, str(tmp_path / "t"), spec), "day", day, day
        ).count()
        == 1
    )


def test_write_tasks_scale_with_row_count_and_width(spark, monkeypatch):
    monkeypatch.setattr("quayside.plans.sizing.MAX_TASK_WORK", 800)
    assert estimate_write_tasks(spark.range(100_000)) == 1000
    assert (
        estimate_write_tasks(
            spark.range(100).selectExpr(
                "array(struct(repeat('x', 7976) AS text)) AS nested"
            )
        )
        == 1000
    )


@pytest.mark.parametrize("few", [0, 100_000])
def test_validation_handles_many_carriers_and_preserves_rejected_rows(
    spark, odd_tables, monkeypatch, few
):
    monkeypatch.setattr("quayside.operators.lookup.FEW_ENTRIES", few)
    raw_df = read_flights(spark, odd_tables)
    carriers_df = spark.range(1001).selectExpr(
        "concat('A', id) AS code", "int(id) AS enum_value"
    )
    accepted_df, rejected_df = split_by_constraints(raw_df, carriers_df)
    assert collect_sorted_rows(accepted_df.select("reporting_airline").distinct()) == [
        ("A1",)
    ]
    assert (
        rejected_df.filter("reporting_airline IS NULL").count()
        == raw_df.filter("reporting_airline IS NULL").count()
        > 0
    )


def test_load_flights_sorts_output_and_accounts_for_all_rows(
    spark, tmp_path, odd_tables, many_tasks
):
    raw_df = read_flights(spark, odd_tables)
    result = load_flights(
        raw_df,
        spark.read.parquet(f"{odd_tables}/{CARRIERS.name}.parquet"),
        str(tmp_path),
    )
    files = parquet_files(tmp_path / "flights")
    column_names = pq.read_schema(files[0]).names
    assert len(column_names) == 106 and not set(column_names) & set(
        CALENDAR_EXPRESSIONS
    )
    assert len(files) > 1 and is_sorted(
        read_stored_values(files, "flightdate", "reporting_airline")
    )
    assert (
        result.accepted.count() + result.rejected.filter("reason != ''").count()
        == raw_df.count()
    )
    assert {"airtime: negative", "origin: too_long"} <= {
        row.reason for row in result.rejected.collect()
    }


def test_stored_transactions_are_sorted_and_preserve_inputs(
    spark, tmp_path, odd_tables
):
    raw_df = read_transactions(spark, odd_tables)
    stored_df = store_transactions(raw_df, str(tmp_path)).read("transactions")
    for file in parquet_files(tmp_path / "generation-0" / "transactions"):
        rows = read_stored_values([file], "block_timestamp", "block_hash", "hash")
        assert is_sorted([(timestamp.date(), *hashes) for timestamp, *hashes in rows])
        assert {f"partition_id={timestamp:%Y%m}" for timestamp, *_ in rows} == {
            file.parent.name
        }
        assert not {"date", "input_count", "output_count"} & set(
            pq.read_schema(file).names
        )
    assert (
        dict(stored_df.select(inline("inputs")).dtypes)["spent_transaction_hash"]
        == "binary"
    )
    raw_sequences_df = raw_df.selectExpr(
        "transform(coalesce(inputs.sequence, array()), n -> coalesce(n, 0))"
    )
    assert collect_sorted_rows(
        stored_df.select("inputs.sequence")
    ) == collect_sorted_rows(raw_sequences_df)


def test_batch_is_visible_only_after_commit(spark, store):
    assert store.read("events").count() == store.read("sums").count() == 0
    store.write(store.begin(0), "sums", make_batch(spark, ("a", 100))["sums"])
    assert store.read("sums").count() == 0
    for _ in range(2):
        store.append(make_batch(spark, ("a", 1), (None, 2)), number=0)
    store.append(make_batch(spark))
    store.append({"sums": make_batch(spark, ("a", 4))["sums"]})
    assert collect_sorted_rows(store.read("sums")) == [(None, 2), ("a", 5)]
    assert collect_sorted_rows(store.read("events")) == [(None, 2, "0"), ("a", 1, "1")]
    assert len(store.unused_folders()) == 1


def test_out_of_order_batch_is_stored_or_rejected_not_silently_dropped(spark, store):
    for batch_id in (3, 0, 3, 0):
        store.append(make_batch(spark, ("a", 1 + batch_id)), batch_id)
    store.compact("sums")
    store.append(make_batch(spark, ("a", 1)), 0)
    assert collect_sorted_rows(store.read("sums")) == [("a", 5)]
    with pytest.raises(ValueError, match="never stored"):
        store.append(make_batch(spark, ("a", 1)), 1)


def test_sets_are_unioned_across_batches_and_compactions(spark, tmp_path):
    schema = nullable_schema(
        key=STRING, n=BIGINT, tags=ArrayType(STRING), ids=ArrayType(BIGINT)
    )
    spec = TableSpec(
        "t",
        schema,
        merge_by=("key",),
        merge_with={"n": "sum", "tags": UNION, "ids": UNION},
    )
    store = BatchStore(spark, str(tmp_path), [spec])
    store.append(
        {
            "t": spark.createDataFrame(
                [("k", 1, ["b", "a", None], None), ("none", 1, None, [])], schema
            )
        }
    )
    store.compact("t")
    store.append(
        {"t": spark.createDataFrame([("k", 2, ["b", "c"], [10, 9, 9])], schema)}
    )
    assert collect_sorted_rows(store.read("t")) == [
        ("k", 3, ["a", "b", "c"], [9, 10]),
        ("none", 1, [], []),
    ]
    with pytest.raises(ValueError, match="cannot merge"):
        TableSpec("t", schema, merge_by=("key",), merge_with={"tags": "collect_set"})


def test_compaction_does_not_lose_or_duplicate_rows(spark, store, monkeypatch):
    for n in (3, 1, 5):
        store.append(make_batch(spark, ("a", n), ("b", n), ("b", n)))
    pre_compaction_df = store.read("sums")

    def fail_write(*_):
        raise OSError("stop")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FileSystem, "write_text", fail_write)
        store.compact("sums")
    assert store.stored_rows("sums").count() == 9

    for _ in range(2):
        store.compact("sums", partition_by="key")
        store.compact("events")
    assert (
        collect_sorted_rows(store.stored_rows("sums"))
        == collect_sorted_rows(pre_compaction_df)
        == [("a", 9), ("b", 18)]
    )
    (file,) = store.data_files("events")
    assert (
        read_stored_values([file.path.removeprefix("file:")], "n")
        == [(1,)] * 3 + [(3,)] * 3 + [(5,)] * 3
    )

    store.append(make_batch(spark, ("a", 1)))
    assert (
        store.stored_rows("sums").count(),
        collect_sorted_rows(store.read("sums")),
    ) == (3, [("a", 10), ("b", 18)])


def test_incremental_compaction_preserves_previously_compacted_files(spark, store):
    compacted_files = []
    for _ in range(3):
        for n in (1, 2):
            store.append(make_batch(spark, ("a", n)))
        store.compact("sums", recent_only=True)
        assert store.data_files("sums")[:-1] == compacted_files
        compacted_files = store.data_files("sums")
    store.append(make_batch(spark, ("a", 1)))
    assert collect_sorted_rows(store.stored_rows("sums")) == [
        ("a", 1),
        ("a", 3),
        ("a", 3),
        ("a", 3),
    ]
    store.compact("sums")
    assert collect_sorted_rows(store.stored_rows("sums")) == [("a", 10)]


def test_reset_empties_tables_for_all_readers(spark, tmp_path, store):
    other_store = BatchStore(spark, str(tmp_path), [SUMS])
    store.append(make_batch(spark, ("a", 1)))
    store.reset()
    assert other_store.read("sums").count() == 0 and store.last_batch() == -1
    assert [Path(folder).name for folder in store.unused_folders()] == ["generation-0"]


@pytest.mark.parametrize(
    "pattern, expected",
    [
        ("d={2009..2010}-*/a.bin", ["d=2009-1/a.bin", "d=2010-1/a.bin"]),
        ("d=2011-1/{08..10}.bin", ["d=2011-1/09.bin"]),
        ("d=2009-1/*", ["d=2009-1/a.bin"]),
        ("d=2009**.bin", ["d=2009-1/a.bin", "d=2009-1/x y/[%41].bin"]),
        ("**/{a,b}.?in", ["b.bin", "d=2009-1/a.bin", "d=2010-1/a.bin"]),
        ("d=2009-1/x y/[%41].bin", ["d=2009-1/x y/[%41].bin"]),
        ("d=2011-1", ["d=2011-1/09.bin", "d=2011-1/9.bin"]),
        ("none/*", []),
    ],
)
def test_path_pattern_matches_expected_files(spark, tmp_path, pattern, expected):
    names = [
        "b.bin",
        "d=2009-1/a.bin",
        "d=2009-1/x y/[%41].bin",
        "d=2010-1/a.bin",
        "d=2011-1/09.bin",
        "d=2011-1/9.bin",
    ]
    for name in names:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).touch()
    assert PathPattern(spark, f"{tmp_path}/{pattern}").files() == [
        f"file:{tmp_path}/{name}" for name in expected
    ]


def test_scan_pattern_handles_schema_evolution(spark, tmp_path):
    micros = pa.array([1_500], pa.timestamp("us", "UTC"))
    nanos = pa.array([2_500_999], pa.timestamp("ns"))
    pq.write_table(pa.table({"at": micros}), tmp_path / "1 [old].parquet")
    pq.write_table(
        pa.table({"at": micros, "legs": [[{"a": 1}]]}), tmp_path / "2.parquet"
    )
    latest_schema = pa.schema(
        [
            pa.field("at", nanos.type, False),
            ("legs", pa.list_(pa.struct([("a", "i8"), ("b", "str")]))),
        ]
    )
    pq.write_table(
        pa.table({"at": nanos, "legs": [[{"a": 2, "b": "x"}]]}, latest_schema),
        tmp_path / "3.parquet",
    )

    df = scan_pattern(spark, f"{tmp_path}/*.parquet").drop(SOURCE_FILE)
    assert all(field.nullable for field in df.schema)
    expected = [(1_500, None), (1_500, [(1, None)]), (2_500, [(2, "x")])]
    assert collect_sorted_rows(df.select(unix_micros("at"), "legs")) == expected
    with pytest.raises(FileNotFoundError):
        scan_pattern(spark, f"{tmp_path}/*.none")


def test_file_inventory_handles_many_files(spark, tmp_path):
    for n in range(130):
        pq.write_table(
            pa.table({"n": pa.array(range(n), pa.int64())}),
            tmp_path / f"{n:03d}.parquet",
        )
    (tmp_path / "junk.parquet").write_text("not Parquet")
    rows = (
        build_file_inventory(spark, f"{tmp_path}/*.parquet").orderBy("path").collect()
    )
    assert [(row.row_count, row.is_first) for row in rows] == [
        *((n, n == 0) for n in range(130)),
        (None, False),
    ]
    assert rows[0].modified.timestamp() == pytest.approx(
        (tmp_path / "000.parquet").stat().st_mtime, abs=0.01
    )


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first = create_scratch_folder(spark, "test")
    second = create_scratch_folder(spark, "test")
    assert first != second and first.startswith(
        FileSystem(spark, first).qualify(get_shared_folder(spark))
    )


def test_only_owned_folders_can_be_removed(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    with fs.staging(str(tmp_path)), pytest.raises(PermissionError):
        fs.remove_own(str(tmp_path))
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_folder(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=sc))
