"""Keep the tables up to date from intraday block files until the daily file supersedes them.

Transactions and wallet totals from an intraday file are tagged with the file's date. Reads exclude the tagged rows for
any date that has a daily file in the ingest log. The log entry is committed together with the daily rows, so the switch
from intraday to daily data is atomic and needs no rewrite. Scripts and witnesses are deduplicated, so ingesting them
again is idempotent.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, expr, isnull, when
from pyspark.sql.types import StructField, StructType
from pyspark.sql.streaming import StreamingQuery

from quayside.chain.ingest import FEEDS, extract_file_date
from quayside.chain.schema import TRANSACTIONS, USED_FIELDS, WALLETS
from quayside.plans.spec import DATE
from quayside.sources.parquet_files import SOURCE_FILE
from quayside.streaming.file_ingest import Feed, FileIngest
from quayside.streaming.ingest_log import INGEST_LOG, PROCESSED

INTRADAY_OF = "intraday_of"

_REPLACEABLE_TABLES = (TRANSACTIONS.name, WALLETS.name)


class CurrentTables:
    """The four tables under ``target``, loaded from daily and intraday files. Options are passed to ``FileIngest``."""

    def __init__(self, spark: SparkSession, target: str, **retry_options):
        feeds = [
            _with_intraday_marker(feed) if name in _REPLACEABLE_TABLES else feed
            for name, feed in FEEDS.items()
        ]
        self.ingest = FileIngest(
            spark, target, USED_FIELDS.schema, feeds, **retry_options
        )

    def follow(self, source: str, checkpoint: str, **options) -> StreamingQuery:
        """Stream daily and intraday files from an export's ``date=`` partitions using ``FileIngest.start``."""
        return self.ingest.start(f"{source}/date=*/*.parquet", checkpoint, **options)

    def read(self, table: str) -> DataFrame:
        """Read a fully merged table, using daily data where available and intraday data for the remaining days."""
        store, spec = self.ingest.store, FEEDS[table].spec
        if table not in _REPLACEABLE_TABLES:
            return store.read(table)
        # Retry until the table and the log are read from the same commit.
        latest_batch = None
        while latest_batch != (latest_batch := store.last_batch()):
            table_df = store.stored_rows(table)
            log_df = store.stored_rows(INGEST_LOG.name)
        daily_files = log_df.filter(
            (col("status") == PROCESSED) & _is_daily_file("path")
        )
        # Small enough to broadcast: one row per calendar day.
        finalized_days = broadcast(
            daily_files.select(extract_file_date().alias(INTRADAY_OF)).distinct()
        )
        return spec.with_aliases(
            spec.merged(table_df.join(finalized_days, INTRADAY_OF, "left_anti"))
        )

    def daily_state(self) -> DataFrame:
        """Return the active ``source`` and transaction and leg counts per ``day``, plus the total wallet leg count."""
        source = (
            when(isnull(INTRADAY_OF), "daily").otherwise("intraday").alias("source")
        )
        leg_count = expr("coalesce(sum(input_count + output_count), 0)")
        by_day = self.read(TRANSACTIONS.name).groupBy(col("date").alias("day"), source)
        daily_counts = by_day.agg(
            count("*").alias("transactions"), leg_count.alias("legs")
        )
        return daily_counts.withColumn(
            "wallet_legs", self.read(WALLETS.name).select(leg_count).scalar()
        )


def _is_daily_file(path_col: str) -> Column:
    return col(path_col).rlike(r"/part-00000-[^/]*\z")


def _with_intraday_marker(feed: Feed) -> Feed:
    """Return a copy of the feed with the intraday file date (null for daily files) as an extra column and merge key."""
    schema = StructType([*feed.spec.schema, StructField(INTRADAY_OF, DATE)])
    spec = replace(
        feed.spec,
        schema=schema,
        merge_by=feed.spec.merge_by and (*feed.spec.merge_by, INTRADAY_OF),
    )

    def transform(raw: DataFrame) -> DataFrame:
        tagged_df = raw.withColumn(
            INTRADAY_OF,
            when(~_is_daily_file(SOURCE_FILE), extract_file_date(SOURCE_FILE)),
        )
        return feed.transform(tagged_df, keep=(INTRADAY_OF,))

    return feed._replace(spec=spec, transform=transform)
