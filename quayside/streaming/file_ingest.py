"""Ingest Parquet files into multiple tables exactly once, with retries and a log of every attempt."""

import datetime as dt
import itertools
import time
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, max_by, struct
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from quayside.plans.combine import run_concurrently
from quayside.plans.spec import STRING, TableSpec, nullable_schema
from quayside.sources.batch_store import Batch, BatchStore
from quayside.sources.parquet_files import (
    SOURCE_FILE,
    Footer,
    read_files,
    read_footers,
    verify_content,
)
from quayside.sources.patterns import PathPattern, path_of_uri
from quayside.sources.raw_files import create_metadata_df
from quayside.streaming.fan_out import Transform, start_batch_stream
from quayside.streaming.ingest_log import (
    FAILED,
    INGEST_LOG,
    PROCESSED,
    RETRYING,
    BatchLog,
    get_error_message,
)

# Every batch reads the log, so compact it periodically to avoid accumulating one file per batch.
BATCHES_PER_LOG_COMPACTION = 30
# Spark marks files that are still empty as seen and never emits them, so periodically rescan the whole source.
BATCHES_PER_CLEANUP = 100

STREAM = "stream"
BACKFILL = "backfill"

# With this many files and this few rows per file, caching the rows is cheaper than reopening the files per table.
_MANY_FILES_THRESHOLD = 64
_FEW_ROWS_THRESHOLD = 1_000


class Feed(NamedTuple):
    """A target table, its transform, and a SQL expression for the number of output rows per source row."""

    spec: TableSpec
    transform: Transform
    yields: str = "1"

    def rows(self, source_df: DataFrame) -> DataFrame:
        """Transform the source rows and merge the output rows according to the table spec."""
        return self.spec.merged(self.transform(source_df))


class FileIngest:
    """Ingests files with the given ``schema`` into the feeds' tables under the ``target`` directory.

    The log is committed atomically with the data, and files logged as processed are never ingested again.
    Replaying a batch, rerunning a backfill, or streaming after a backfill therefore produces no duplicates.

    The readable files in a trigger or backfill are committed first. Unreadable files are retried up to ``retries``
    times, ``retry_seconds`` apart if they may still be uploading, and then marked as failed. The stream skips failed
    files; a backfill retries them. Write failures not caused by a file are retried ``write_retries`` times. After
    that, or if the source is unreachable, the error is raised without marking files as failed, so a restart picks
    them all up.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        schema: StructType,
        feeds: Sequence[Feed],
        retries: int = 60,
        retry_seconds: float = 1.0,
        write_retries: int = 0,
    ):
        self.store = BatchStore(
            spark, target, [*(feed.spec for feed in feeds), INGEST_LOG]
        )
        self._spark = spark
        self._schema = schema
        self._feeds = {feed.spec.name: feed for feed in feeds}
        self._retries = retries
        self._retry_seconds = retry_seconds
        self._write_retries = write_retries

    def start(
        self,
        pattern: str,
        checkpoint: str,
        files_per_batch: int = 64,
        poll_seconds: int | None = None,
    ) -> StreamingQuery:
        """Stream the files matching a ``PathPattern``, including late and out-of-order arrivals.

        Stopping the returned query stops ingestion for all tables. The stream carries only file paths, and each
        micro-batch reads its own files, which allows skipping bad files and pruning columns per table.
        """
        path_pattern = PathPattern(self._spark, pattern)
        batch_counter = itertools.count()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            paths = [row.path for row in batch_df.collect()]
            self._take_new(
                list(filter(path_pattern.matches, paths)), files_per_batch, STREAM
            )
            if (batch_id + 1) % BATCHES_PER_CLEANUP == 0:
                self._take_new(path_pattern.files(), files_per_batch, STREAM)
            elif next(batch_counter) == 0 or not paths:
                self._take_new(path_pattern.empty_files(), files_per_batch, STREAM)

        return start_batch_stream(
            path_pattern.arrivals(files_per_batch),
            self.store,
            process_batch,
            checkpoint,
            poll_seconds,
        )

    def backfill(self, pattern: str, files_per_batch: int = 1_000) -> None:
        """Ingest the files currently matching a ``PathPattern`` without starting a stream."""
        self._take_new(
            PathPattern(self._spark, pattern).files(), files_per_batch, BACKFILL
        )

    def log(self, since: dt.datetime | None = None) -> DataFrame:
        """Return one log row per attempt and target, newest first, optionally starting at ``since``."""
        log_df = self.store.read(INGEST_LOG.name)
        if since is not None:
            log_df = log_df.filter(col("logged_at") >= since)
        return log_df.orderBy(desc("logged_at"), "path", "target")

    def file_status(self) -> DataFrame:
        """Return the latest ``status`` and ``error`` per ``path``, with the number of ``attempts`` in that batch."""
        latest_attempt = F.max(struct("logged_at", "attempt", "status", "error")).alias(
            "last"
        )
        latest_df = self.store.read(INGEST_LOG.name).groupBy("path").agg(latest_attempt)
        return latest_df.selectExpr(
            "path", "last.status", "last.error", "last.attempt AS attempts"
        )

    def throughput(self, since: dt.datetime | None = None) -> DataFrame:
        """Return rows read, rows produced and failed attempts per ``target``, optionally starting at ``since``."""
        row_totals = (
            F.sum(name).alias(name) for name in ("read_rows", "produced_rows")
        )
        failed_attempts = count_if(col("status") != PROCESSED).alias("failed_attempts")
        return self.log(since).groupBy("target").agg(*row_totals, failed_attempts)

    def target_health(self, since: dt.datetime | None = None) -> DataFrame:
        """Return ``produced_rows``, ``failed_writes``, the latest write ``error`` and total write time per target."""
        writes_df = (
            self.log(since)
            .groupBy("target", "written_as", "write_error", "duration_ms")
            .sum("produced_rows")
        )
        is_failed = col("write_error") != ""
        return writes_df.groupBy("target").agg(
            F.sum("sum(produced_rows)").alias("produced_rows"),
            count_if(is_failed).alias("failed_writes"),
            max_by("write_error", struct(is_failed, "written_as")).alias("error"),
            F.sum("duration_ms").alias("duration_ms"),
        )

    def reset(self) -> None:
        """Reset the tables, the log and the stream's progress. Stop the stream first."""
        self.store.reset()

    def _take_new(self, paths: list[str], files_per_batch: int, loaded_by: str) -> None:
        """Ingest the files not yet logged as processed. Streams also skip files logged as failed."""
        if paths and self.store.last_batch() >= 0:
            should_skip = col("status").isin(
                [PROCESSED, FAILED] if loaded_by == STREAM else [PROCESSED]
            )
            log_df = self.store.stored_rows(INGEST_LOG.name).filter(
                should_skip & col("path").between(min(paths), max(paths))
            )
            candidates_df = create_metadata_df(
                self._spark, zip(paths), nullable_schema(path=STRING)
            )
            paths = [
                row.path
                for row in candidates_df.join(log_df, "path", "left_anti").collect()
            ]
        self._take(
            sorted(paths), files_per_batch, BatchLog(list(self._feeds), loaded_by)
        )

    def _take(self, paths: Sequence[str], files_per_batch: int, log: BatchLog) -> None:
        """Ingest files in batches, attempting every file before retrying any, with at most one delay per round."""
        for retries_left in range(self._retries, -1, -1):
            batches, failure_status = itertools.batched(paths, files_per_batch), (
                RETRYING if retries_left else FAILED
            )
            failed_files = [
                file
                for batch_paths in batches
                for file in self._attempt(batch_paths, log, failure_status)
            ]
            if not (failed_files and retries_left):
                break
            if any(map(self._may_be_arriving, failed_files)):
                time.sleep(self._retry_seconds)
            paths = [file.path for file in failed_files]
        if log.has_entries():
            self._commit(self.store.begin(), log)

    def _attempt(
        self, paths: Sequence[str], log: BatchLog, failure_status: str
    ) -> list[Footer]:
        """Commit the readable files, then log and return the rest. Reading footers detects truncation cheaply."""
        files = read_footers(self._spark, paths)
        errors = {file.path: file.error for file in files if file.error}
        errors |= self._store([file for file in files if not file.error], log)
        for path, error in errors.items():
            log.add(path, failure_status, error)
        return [file for file in files if file.path in errors]

    def _may_be_arriving(self, file: Footer) -> bool:
        """Return whether the file may still be uploading. Waiting won't help if it is older than the retry window."""
        retry_window = dt.timedelta(seconds=self._retries * self._retry_seconds)
        return (
            file.modified is None
            or dt.datetime.now(dt.UTC) - file.modified < retry_window
        )

    def _store(self, files: list[Footer], log: BatchLog) -> dict[str, str]:
        """Write and commit the files, excluding any that prove unreadable, and return their errors by path."""
        file_errors = {}
        retries_left = self._write_retries
        while files:
            batch = self.store.begin()
            try:
                self._write_tables(batch, files, log)
            except Exception as error:
                new_errors = self._damaged_among(files, error)
                file_errors, files = file_errors | new_errors, [
                    file for file in files if file.path not in new_errors
                ]
                if not new_errors:
                    for file in files:
                        log.add(
                            file.path, RETRYING, get_error_message(error), batch.name
                        )
                    self._commit(self.store.begin(), log)
                    if (retries_left := retries_left - 1) < 0:
                        raise
                    time.sleep(self._retry_seconds)
            else:
                self._commit(batch, log)
                break
        return file_errors

    def _damaged_among(self, files: list[Footer], error: Exception) -> dict[str, str]:
        """Return errors by path for the files that caused the failure.

        Spark reports corrupt files and storage failures the same way, so each file is re-read to tell them apart.
        A file with mismatched column types is not corrupt and can only be identified from Spark's error message.
        """
        message = get_error_message(error)
        if "PARQUET_COLUMN_DATA_TYPE_MISMATCH" in message:
            return {
                file.path: message
                for file in files
                if file.path in path_of_uri(message)
            }
        return (
            verify_content(self._spark, [file.path for file in files])
            if "FAILED_READ_FILE" in str(error)
            else {}
        )

    def _write_tables(
        self, batch: Batch, files: Sequence[Footer], log: BatchLog
    ) -> None:
        """Write all tables concurrently and log the output row count for each file and table."""
        source_df = read_files(self._spark, files, self._schema)
        should_cache = len(files) > _MANY_FILES_THRESHOLD and sum(
            file.row_count for file in files
        ) < _FEW_ROWS_THRESHOLD * len(files)
        if should_cache:
            source_df = source_df.coalesce(
                self._spark.sparkContext.defaultParallelism
            ).persist()

        def write_table(table: str) -> None:
            with log.timing(batch.name, table):
                self.store.write(batch, table, self._feeds[table].rows(source_df))

        count_exprs = (
            expr(f"sum({feed.yields})").alias(table)
            for table, feed in self._feeds.items()
        )
        collect_counts = source_df.groupBy(SOURCE_FILE).agg(*count_exprs).collect
        write_jobs = [partial(write_table, table) for table in self._feeds]
        if should_cache:
            try:
                counts = collect_counts()
                run_concurrently(self._spark, write_jobs)
            finally:
                source_df.unpersist()
        else:
            *_, counts = run_concurrently(self._spark, [*write_jobs, collect_counts])
        counts_by_path = {path_of_uri(row[SOURCE_FILE]): row.asDict() for row in counts}
        for file in files:
            log.add(
                file.path,
                PROCESSED,
                "",
                batch.name,
                file.row_count,
                counts_by_path.get(file.path),
            )

    def _commit(self, batch: Batch, log: BatchLog) -> None:
        self.store.write(batch, INGEST_LOG.name, log.drain(self._spark))
        self.store.commit(batch)
        if (self.store.last_batch() + 1) % BATCHES_PER_LOG_COMPACTION == 0:
            self.store.compact(INGEST_LOG.name)
