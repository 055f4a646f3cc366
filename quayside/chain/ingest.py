"""Ingest daily transaction files into the transactions, wallets, scripts and witnesses tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract
from pyspark.sql.streaming import StreamingQuery

from quayside.chain.legs import block_day
from quayside.chain.normalize import (
    script_rows,
    transaction_rows,
    wallet_rows,
    witness_rows,
)
from quayside.chain.schema import SCRIPTS, TRANSACTIONS, USED_FIELDS, WALLETS, WITNESSES
from quayside.operators.skew import spread_by_key
from quayside.sources.batch_store import BatchStore
from quayside.streaming.file_ingest import Feed, FileIngest

_LEG_COUNT_SQL = (
    "coalesce(array_size(inputs.index), 0) + coalesce(array_size(outputs.index), 0)"
)
_WITNESS_ITEM_COUNT_SQL = "coalesce(aggregate(inputs.txinwitness, 0, (n, items) -> n + coalesce(array_size(items), 0)), 0)"

FEEDS = {
    feed.spec.name: feed
    for feed in (
        Feed(TRANSACTIONS, transaction_rows),
        Feed(WALLETS, wallet_rows, yields=_LEG_COUNT_SQL),
        Feed(SCRIPTS, script_rows, yields=_LEG_COUNT_SQL),
        Feed(WITNESSES, witness_rows, yields=_WITNESS_ITEM_COUNT_SQL),
    )
}


def build_daily_file_glob(source: str, years: tuple[int, int] | None = None) -> str:
    """Build the glob for an export's daily files. Intraday files are excluded because they duplicate the daily rows."""
    date_glob = "*" if years is None else f"{{{years[0]}..{years[1]}}}-*"
    return f"{source}/date={date_glob}/part-00000-*.parquet"


def extract_file_date(path_col: str = "path") -> Column:
    """Extract the date from the ``date=`` partition directory in a file path."""
    return regexp_extract(path_col, r"/date=([^/]*)/[^/]*\z", 1).try_cast("date")


def create_chain_ingest(
    spark: SparkSession,
    target: str,
    tables: Sequence[str] = tuple(FEEDS),
    **retry_options,
) -> FileIngest:
    """Create a ``FileIngest`` for ``tables`` under ``target``. It also provides reads, compaction and the ingest log."""
    return FileIngest(
        spark,
        target,
        USED_FIELDS.schema,
        [FEEDS[table] for table in tables],
        **retry_options,
    )


def stream_transactions(
    spark: SparkSession,
    pattern: str,
    checkpoint: str,
    target: str,
    files_per_batch: int = 64,
    poll_seconds: int | None = 600,
) -> StreamingQuery:
    """Start a single stream that writes to all four tables. If ``poll_seconds`` is None, it stops once caught up.

    A failed write is retried a few times before the stream fails.
    """
    return create_chain_ingest(spark, target, write_retries=3).start(
        pattern, checkpoint, files_per_batch, poll_seconds
    )


def backfill_transactions(spark: SparkSession, pattern: str, target: str) -> BatchStore:
    """Backfill the four tables in batch mode, with the same result as the stream. Already ingested files are skipped."""
    ingest = create_chain_ingest(spark, target)
    ingest.backfill(pattern)
    return ingest.store


def store_transactions(
    raw: DataFrame, target: str, tables: Sequence[str] = tuple(FEEDS)
) -> BatchStore:
    """Append raw transactions to the tables as a single batch, for data that does not arrive as daily files."""
    store = BatchStore(
        raw.sparkSession, target, (FEEDS[table].spec for table in tables)
    )
    batch = {table: FEEDS[table].rows(raw) for table in tables}
    if TRANSACTIONS.name in batch:
        batch[TRANSACTIONS.name] = spread_by_key(
            batch[TRANSACTIONS.name].withColumn("day", block_day()), ["day"]
        )
    store.append(batch)
    return store


def compact(store: BatchStore, table: str, recent_only: bool = False) -> None:
    """Compact a table's batches. Wallets, scripts and witnesses get 32 partitions by id, each sorted by id."""
    store.compact(
        table, None if table == TRANSACTIONS.name else "pmod(id, 32)", recent_only
    )
