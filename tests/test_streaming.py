"""Test exactly-once streaming ingestion across restarts, replays, late-arriving files and corrupt files.

The transactions and file corruption are synthetic.
"""

import datetime as dt
import random
import re
import threading
import time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, unix_seconds
from pyspark.sql.pandas.types import to_arrow_schema

from quayside.chain.ingest import (
    FEEDS,
    backfill_transactions,
    create_chain_ingest,
    compact,
    build_daily_file_glob,
    stream_transactions,
)
from quayside.chain.intraday import INTRADAY_OF, CurrentTables
from quayside.chain.schema import CHAIN_TXS
from quayside.chain.wallets import aggregate_by_id
from quayside.clickstream.schema import PAGE_HITS
from quayside.clickstream.table import SessionTable
from quayside.sources.batch_store import BatchStore
from quayside.sources.patterns import PathPattern
from quayside.sources.raw_files import StorageError
from quayside.streaming.fan_out import fan_out
from quayside.streaming.file_ingest import FileIngest
from tests.odd_tables import make_hit, make_transaction
from tests.support import (
    parquet_files,
    get_physical_plan,
    collect_sorted_rows,
    read_stored_values,
)

DAYS = ["2009-01-01", "2015-01-01", "2023-12-31", "2024-01-01"]


class ExportFixture:
    """A source directory of daily files, with checkpoint and target table paths."""

    def __init__(self, spark, folder: Path):
        self.spark, self.source = spark, folder / "source"
        self.pattern = build_daily_file_glob(self.source)
        self.checkpoint = f"{folder}/progress"
        self.target = f"{folder}/tables"

    def deliver(self, day: str, filename: str = "part-00000-a.parquet") -> Path:
        rng = random.Random(day)
        path = self.source / f"date={day}" / filename
        path.parent.mkdir(parents=True, exist_ok=True)
        rows = [make_transaction(rng, index) for index in range(12)]
        pq.write_table(
            pa.Table.from_pylist(rows + rows[:2], to_arrow_schema(CHAIN_TXS.schema)),
            path,
        )
        return path

    def stream(self, ingest: FileIngest | None = None) -> FileIngest:
        ingest = ingest or create_chain_ingest(
            self.spark, self.target, retries=2, retry_seconds=0
        )
        ingest.start(
            self.pattern, self.checkpoint, files_per_batch=2
        ).awaitTermination()
        return ingest

    def assert_stored(self, paths) -> None:
        """Assert that each table matches a single batch run over the given files."""
        store = create_chain_ingest(self.spark, self.target).store
        raw_df = self.spark.read.schema(CHAIN_TXS.schema).parquet(*map(str, paths))
        for name, feed in FEEDS.items():
            assert collect_sorted_rows(
                feed.spec.stored_columns(store.read(name))
            ) == collect_sorted_rows(feed.rows(raw_df))


@pytest.fixture
def export(spark, tmp_path):
    return ExportFixture(spark, tmp_path)


def get_file_statuses(ingest):
    return [
        (row.status, row.attempts, bool(row.error))
        for row in ingest.file_status().orderBy("path").collect()
    ]


def fail_after(monkeypatch, method: str, calls: int):
    """Patch a BatchStore method to raise once, after completing the given number of calls."""
    original = getattr(BatchStore, method)
    remaining_calls = iter(range(calls - 1))

    def call_and_maybe_fail(*args):
        original(*args)
        if next(remaining_calls, None) is None:
            monkeypatch.setattr(BatchStore, method, original)
            raise OSError("stop")

    monkeypatch.setattr(BatchStore, method, call_and_maybe_fail)


@pytest.mark.parametrize("method, calls", [("write", 7), ("commit", 2)])
def test_restarts_after_failure_with_late_file(export, monkeypatch, method, calls):
    paths = [export.deliver(day) for day in DAYS[1:]]
    export.deliver(DAYS[1], "123.snappy.parquet")
    fail_after(monkeypatch, method, calls)
    with pytest.raises(StreamingQueryException, match="stop"):
        export.stream()

    paths.append(export.deliver(DAYS[0]))
    ingest = export.stream()
    export.assert_stored(paths)
    assert [status for status, *_ in get_file_statuses(ingest)] == ["processed"] * 4
    assert ingest.log().where("status = 'processed'").count() == 4 * len(FEEDS)
    failed_attempts = (
        ingest.log().where("status = 'retrying' AND error = 'stop'").count()
    )
    assert failed_attempts == (len(FEEDS) if method == "write" else 0)


def test_unreadable_files_are_retried_then_marked_failed(export):
    truncated_path, valid_path, corrupt_path, other_valid_path = (
        export.deliver(day) for day in DAYS
    )
    truncated_path.write_bytes(truncated_path.read_bytes()[:500])
    content = corrupt_path.read_bytes()
    corrupt_path.write_bytes(content[:4] + b"\xff" * 400 + content[404:])
    export.deliver("2025-01-01").write_bytes(b"")

    ingest = export.stream()
    export.assert_stored([valid_path, other_valid_path])
    failed = ("failed", 3, True)
    processed = ("processed", 1, False)
    assert get_file_statuses(ingest) == [failed, processed, failed, processed, failed]

    repaired_paths = [export.deliver(day) for day in [*DAYS, "2025-01-01"]]
    ingest.backfill(export.pattern)
    export.assert_stored(repaired_paths)


def test_partially_written_file_is_ingested_on_retry(export, monkeypatch):
    path = export.deliver(DAYS[0])
    path.write_bytes(path.read_bytes()[:500])
    ingest = create_chain_ingest(export.spark, export.target, retry_seconds=0.125)
    original_sleep = time.sleep
    monkeypatch.setattr(
        time,
        "sleep",
        lambda seconds: (
            export.deliver(DAYS[0]) if seconds == 0.125 else original_sleep(seconds)
        ),
    )
    ingest.backfill(export.pattern)
    export.assert_stored([path])
    assert get_file_statuses(ingest) == [("processed", 2, False)]


@pytest.mark.parametrize("files_per_batch", [1_000, 1])
def test_valid_files_are_committed_before_retry_delay(
    export, monkeypatch, files_per_batch
):
    for corrupt_path in [export.deliver(day) for day in DAYS[:3]][::2]:
        corrupt_path.write_bytes(b"cut")
    ingest = create_chain_ingest(
        export.spark, export.target, retries=2, retry_seconds=777
    )
    original_sleep = time.sleep
    row_counts = []

    def fake_sleep(seconds: float) -> None:
        (
            row_counts.append(ingest.store.read("transactions").count())
            if seconds == 777
            else original_sleep(seconds)
        )

    monkeypatch.setattr(time, "sleep", fake_sleep)
    ingest.backfill(export.pattern, files_per_batch)
    assert row_counts == [14, 14]


def test_storage_outage_does_not_mark_files_failed(export, monkeypatch):
    def raise_storage_error(*_, **__):
        raise StorageError("unreachable")

    paths = [export.deliver(day) for day in DAYS[:2]]
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="unreachable"
    ):
        patch.setattr("quayside.sources.parquet_files.open_file", raise_storage_error)
        export.stream()
    export.stream()
    export.assert_stored(paths)


def test_skips_file_with_incompatible_schema(export):
    incompatible_path = export.deliver(DAYS[0])
    valid_path = export.deliver(DAYS[1])
    pq.write_table(pa.table({"size": ["large"]}), incompatible_path)
    ingest = export.stream(create_chain_ingest(export.spark, export.target, retries=0))
    export.assert_stored([valid_path])
    assert get_file_statuses(ingest) == [("failed", 1, True), ("processed", 1, False)]


def test_partial_batch_scans_only_its_own_files_once_per_table(export, monkeypatch):
    plans, original_write = {}, BatchStore.write
    monkeypatch.setattr(
        BatchStore,
        "write",
        lambda *args: plans.update({args[2]: get_physical_plan(args[3])})
        or original_write(*args),
    )
    monkeypatch.setattr(
        PathPattern, "files", lambda _: pytest.fail("the whole source was taken")
    )
    export.deliver(DAYS[0])
    export.stream()
    for table in FEEDS:
        (read_schema,) = re.findall("ReadSchema: .*", plans[table])
        assert "script_asm" not in read_schema


def test_daily_files_replace_intraday_files_atomically(spark, export, monkeypatch):
    tables = CurrentTables(spark, export.target)

    def check_and_count_rows() -> list[tuple]:
        day_counts_df = (
            tables.read("transactions").groupBy(col(INTRADAY_OF).cast("string")).count()
        )
        io_total_dfs = (
            tables.read(name).selectExpr("sum(input_count + output_count)")
            for name in ("transactions", "wallets")
        )
        assert len({total_df.first()[0] for total_df in io_total_dfs}) == 1
        return collect_sorted_rows(day_counts_df)

    def run_stream() -> None:
        tables.follow(str(export.source), export.checkpoint).awaitTermination()

    for day, block in [(DAYS[0], 1), (DAYS[0], 2), (DAYS[1], 3)]:
        export.deliver(day, f"{block}.snappy.parquet")
    run_stream()
    export.deliver(DAYS[0])
    fail_after(monkeypatch, "write", 2)
    with pytest.raises(StreamingQueryException, match="stop"):
        run_stream()
    assert check_and_count_rows() == [(DAYS[0], 28), (DAYS[1], 14)]
    run_stream()
    assert check_and_count_rows() == [(None, 14), (DAYS[1], 14)]


def test_failed_write_is_retried_and_logged_for_affected_table(export, monkeypatch):
    path = export.deliver(DAYS[0])
    fail_after(monkeypatch, "write", 1)
    ingest = export.stream(
        create_chain_ingest(
            export.spark, export.target, retry_seconds=0, write_retries=1
        )
    )
    export.assert_stored([path])
    assert set(
        collect_sorted_rows(ingest.target_health().select("failed_writes", "error"))
    ) - {(0, "")} == {(1, "stop")}


def test_backfills_and_stream_share_progress(spark, export, monkeypatch):
    monkeypatch.setattr("quayside.streaming.file_ingest.BATCHES_PER_LOG_COMPACTION", 2)
    paths = [export.deliver(day) for day in DAYS]
    for years in [(2009, 2015), (2009, 2015), (2010, 2023)]:
        store = backfill_transactions(
            spark, build_daily_file_glob(export.source, years), export.target
        )
    export.assert_stored(paths[:3])
    assert len(store.data_files("ingest_log")) == 1

    for table in ("wallets", "scripts"):
        compact(store, table)
    stream_transactions(
        spark, export.pattern, export.checkpoint, export.target, poll_seconds=None
    ).awaitTermination()
    export.assert_stored(paths)
    for file in parquet_files(f"{export.target}/generation-0/wallets"):
        ids = [id_ for (id_,) in read_stored_values([file], "id")]
        assert ids == sorted(ids)
        if not file.parent.name.startswith("batch="):
            assert {f"partition_id={id_ % 32}" for id_ in ids} == {file.parent.name}


def test_polling_stream_runs_until_stopped(spark, export):
    first_path = export.deliver(DAYS[1])
    query = stream_transactions(
        spark, export.pattern, export.checkpoint, export.target, poll_seconds=1
    )
    query.processAllAvailable()
    second_path = export.deliver(DAYS[0])
    query.processAllAvailable()
    query.stop()
    export.deliver(DAYS[2])
    export.assert_stored([first_path, second_path])


def test_stream_resumes_after_mid_batch_stop(spark, export):
    path = export.deliver(DAYS[0])
    batch_started = threading.Event()

    def slow_transform(raw_df):
        batch_started.set()
        return (
            FEEDS["scripts"]
            .transform(raw_df)
            .where("reflect('java.lang.Thread', 'sleep', 100L) IS NOT NULL")
        )

    feeds = FEEDS | {"scripts": FEEDS["scripts"]._replace(transform=slow_transform)}
    ingest = FileIngest(spark, export.target, CHAIN_TXS.schema, list(feeds.values()))
    query = ingest.start(export.pattern, export.checkpoint)
    assert batch_started.wait(60)
    time.sleep(0.5)
    query.stop()
    assert len({ingest.store.read(table).isEmpty() for table in FEEDS}) == 1
    export.stream()
    export.assert_stored([path])


def test_ingest_log_and_reset(export):
    first_path = export.deliver(DAYS[0])
    export.stream()
    cutoff = dt.datetime.now(dt.UTC)
    second_path = export.deliver(DAYS[1])
    ingest = export.stream()
    assert [row.path for row in ingest.log().collect()] == [
        f"file:{second_path}"
    ] * 4 + [f"file:{first_path}"] * 4
    assert {
        (row.path, row.read_rows) for row in ingest.log(since=cutoff).collect()
    } == {(f"file:{second_path}", 14)}

    ingest.reset()
    assert [ingest.store.read(table).count() for table in ingest.store.specs] == [0] * 5
    export.stream()
    export.assert_stored([first_path, second_path])


def test_id_collision_preserves_all_addresses(spark):
    values_sql = (
        "VALUES (7L, 'b', 1, 1, 0, 0), (7L, 'a', 2, 1, 0, 0), (7L, 'a', 0, 0, 5, 1)"
    )
    wallets_df = spark.sql(values_sql).toDF(*FEEDS["wallets"].spec.schema.names)
    assert collect_sorted_rows(FEEDS["wallets"].spec.merged(wallets_df)) == [
        (7, "a", 2, 1, 5, 1),
        (7, "b", 1, 1, 0, 0),
    ]
    assert collect_sorted_rows(
        aggregate_by_id(wallets_df).select("id", "input_count", "addresses")
    ) == [(7, 2, ["a", "b"])]


def test_fan_out_writes_stream_to_multiple_tables(spark, export):
    paths = [export.deliver(day) for day in DAYS[:2]]
    stream_df = (
        spark.readStream.schema(CHAIN_TXS.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(export.pattern)
    )
    transforms = {name: feed.transform for name, feed in FEEDS.items()}
    store = create_chain_ingest(spark, export.target).store
    fan_out(stream_df, store, transforms, export.checkpoint).awaitTermination()
    export.assert_stored(paths)
    with pytest.raises(ValueError, match="another checkpoint"):
        fan_out(stream_df, store, transforms, f"{export.checkpoint}-other")


def test_sessions_handle_late_hits_and_batch_replay(spark, tmp_path, monkeypatch):
    sessions = SessionTable(spark, str(tmp_path / "table"))
    (tmp_path / "hits").mkdir()

    def ingest_hits(*hits):
        if hits:
            table = pa.Table.from_pylist(list(hits), to_arrow_schema(PAGE_HITS.schema))
            pq.write_table(table, tmp_path / "hits" / f"{len(hits)}.parquet")
        stream_df = spark.readStream.schema(PAGE_HITS.schema).parquet(
            str(tmp_path / "hits")
        )
        sessions.follow(stream_df, str(tmp_path / "progress")).awaitTermination()

    ingest_hits(
        make_hit(1, 1, 50, "purchase"),
        make_hit(1, 1, 50, "purchase"),
        make_hit(1, 2, 9, "home"),
    )
    sessions.compact()
    fail_after(monkeypatch, "commit", 1)
    with pytest.raises(StreamingQueryException, match="stop"):
        ingest_hits(
            make_hit(2, 1, -(10**7), "search", path2="x"), make_hit(1, 1, 50, "basket")
        )
    ingest_hits()
    summary_df = sessions.read().withColumns(
        {name: unix_seconds(name) % 1000 for name in ("first_time", "last_time")}
    )
    assert collect_sorted_rows(summary_df) == [
        (1, 800, 850, 4, 2, "search/x", "purchase/"),
        (2, 809, 809, 1, 0, "home/", "home/"),
    ]


def test_small_files_are_packed_into_fewer_tasks_and_scanned_once(spark, export):
    paths = [
        export.deliver(DAYS[0], f"part-00000-{index}.parquet") for index in range(130)
    ]
    plans = []
    tracker = spark.sparkContext.statusTracker()

    def with_plan_capture(feed):
        return feed._replace(
            transform=lambda raw_df: plans.append(get_physical_plan(raw_df.select("*")))
            or feed.transform(raw_df)
        )

    ingest = FileIngest(
        spark,
        export.target,
        CHAIN_TXS.schema,
        list(map(with_plan_capture, FEEDS.values())),
    )
    query = ingest.start(export.pattern, export.checkpoint, files_per_batch=len(paths))
    query.awaitTermination()

    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert max(stage.numTasks for stage in stages) < len(paths)
    assert len(plans) == len(FEEDS) and all(
        "InMemoryRelation" in plan for plan in plans
    )
    export.assert_stored(paths)
