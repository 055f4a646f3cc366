"""Audit log table that records every ingestion attempt for every file."""

import datetime as dt
import time
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quayside.plans.spec import (
    BIGINT,
    INT,
    STRING,
    TIMESTAMP,
    TableSpec,
    required_schema,
)
from quayside.sources.raw_files import create_metadata_df

PROCESSED = "processed"
RETRYING = "retrying"
FAILED = "failed"

# ``error`` is the reason the attempt failed. ``write_error`` and ``duration_ms`` describe the write to the target
# table and are shared by all files with the same ``written_as``.
INGEST_LOG = TableSpec(
    "ingest_log",
    required_schema(
        path=STRING,
        target=STRING,
        status=STRING,
        attempt=INT,
        read_rows=BIGINT,
        produced_rows=BIGINT,
        error=STRING,
        logged_at=TIMESTAMP,
        duration_ms=BIGINT,
        write_error=STRING,
        written_as=STRING,
        loaded_by=STRING,
    ),
    sort_by=("path", "attempt", "target"),
)


class BatchLog:
    """Buffers uncommitted log entries, one per attempt and target, for files that are ingested together."""

    def __init__(self, targets: Sequence[str], loaded_by: str):
        self._targets = targets
        self._loaded_by = loaded_by
        self._attempts: Counter[str] = Counter()
        self._writes: dict[tuple[str, str], tuple[int, str]] = {}
        self._entries: list[tuple] = []

    @contextmanager
    def timing(self, batch_name: str, target: str) -> Iterator[None]:
        """Record the duration of a table write and its error message, if any."""
        start_time, error = time.monotonic(), ""
        try:
            yield
        except Exception as exc:
            error = get_error_message(exc)
            raise
        finally:
            self._writes[batch_name, target] = (
                int((time.monotonic() - start_time) * 1_000),
                error,
            )

    def add(
        self,
        path: str,
        status: str,
        error: str = "",
        batch_name: str = "",
        read_rows: int = 0,
        produced_rows: Mapping[str, int] | None = None,
    ) -> None:
        """Record the outcome of an attempt to ingest a file."""
        self._attempts[path] += 1
        now = dt.datetime.now(dt.UTC)
        for target in self._targets:
            outcome = (
                status,
                self._attempts[path],
                read_rows,
                (produced_rows or {}).get(target, 0),
                error,
                now,
            )
            write_result = self._writes.get((batch_name, target), (0, ""))
            self._entries.append(
                (path, target, *outcome, *write_result, batch_name, self._loaded_by)
            )

    def has_entries(self) -> bool:
        """Return whether any entries are waiting to be committed."""
        return bool(self._entries)

    def drain(self, spark: SparkSession) -> DataFrame:
        """Clear the buffer and return its entries as a DataFrame with the log table's schema."""
        entries, self._entries = self._entries, []
        return create_metadata_df(spark, entries, INGEST_LOG.schema).coalesce(1)


def get_error_message(error: Exception) -> str:
    """Return the exception message without the JVM stack trace that Spark appends."""
    return str(error).partition("\n\tat ")[0] or type(error).__name__
