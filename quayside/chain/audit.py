"""Audit and reconciliation reports for the raw export and the stored tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    length,
    lit,
)

from quayside.chain.ingest import extract_file_date
from quayside.chain.legs import to_coins, to_units
from quayside.chain.schema import SCRIPTS, TRANSACTIONS, WALLETS, WITNESSES
from quayside.chain.wallets import aggregate_by_id
from quayside.functions.binary import to_hex
from quayside.functions.text import format_quantity
from quayside.plans.combine import union_all
from quayside.plans.layout import PARTITION
from quayside.sources.batch_store import BatchStore
from quayside.streaming.file_ingest import FileIngest
from quayside.streaming.ingest_log import PROCESSED


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's ``row_count``, with a human-readable version in ``readable``."""
    counts = (
        df.selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")
        for name, df in tables.items()
    )
    return union_all(counts).withColumn("readable", format_quantity("row_count"))


def compute_control_totals(store: BatchStore) -> DataFrame:
    """Compute each merged table's ``row_count`` and control ``total``. The total is a byte count for scripts and
    witnesses, and a leg count for transactions and wallets. The two leg counts must match.
    """
    controls = {
        TRANSACTIONS.name: (
            store.read(TRANSACTIONS.name),
            "1",
            "input_count + output_count",
        ),
        WALLETS.name: (
            aggregate_by_id(store.stored_rows(WALLETS.name)),
            "size(addresses)",
            "input_count + output_count",
        ),
        SCRIPTS.name: (store.read(SCRIPTS.name), "1", "length(bin)"),
        WITNESSES.name: (store.read(WITNESSES.name), "1", "length(bin)"),
    }
    return union_all(
        df.selectExpr(
            f"'{name}' AS table_name",
            f"coalesce(sum({count_sql}), 0) AS row_count",
            f"coalesce(sum({total_sql}), 0) AS total",
        )
        for name, (df, count_sql, total_sql) in controls.items()
    )


def summarize_activity(transactions: DataFrame, period: Column) -> DataFrame:
    """Aggregate stored transactions per period into transaction, block, coinbase and leg counts, and total fees."""
    return transactions.groupBy(period).agg(
        count("*").alias("transactions"),
        count_distinct("block_number").alias("blocks"),
        count_if("is_coinbase").alias("coinbases"),
        F.sum("input_count").alias("inputs"),
        F.sum("output_count").alias("outputs"),
        to_coins(F.sum(to_units("fee"))).alias("fee_sum"),
    )


def reconcile_daily_counts(store: BatchStore) -> DataFrame:
    """Count stored transactions and legs per ``day``. The leg counts across all days must sum to ``wallet_legs``."""
    daily_activity = summarize_activity(
        store.read(TRANSACTIONS.name), col("date").alias("day")
    )
    wallet_legs = (
        store.read(WALLETS.name)
        .selectExpr("coalesce(sum(input_count + output_count), 0)")
        .scalar()
    )
    return daily_activity.select(
        "day", "transactions", "inputs", "outputs", wallet_legs.alias("wallet_legs")
    )


def reconcile_with_load_source(ingest: FileIngest) -> DataFrame:
    """Extend ``reconcile_daily_counts`` with each day's ``loaded_by`` (backfill or stream) from the ingest log."""
    processed_log = ingest.log().filter(col("status") == PROCESSED)
    load_sources = processed_log.groupBy(extract_file_date().alias("day")).agg(
        F.min("loaded_by").alias("loaded_by")
    )
    return load_sources.join(reconcile_daily_counts(ingest.store), "day", "right")


def count_by_block_timestamp(store: BatchStore) -> DataFrame:
    """Count ``transactions`` by ``block_timestamp`` and partition ``month``."""
    grouped = store.read(TRANSACTIONS.name).groupBy(
        "block_timestamp", col(PARTITION).cast("int").alias("month")
    )
    return grouped.agg(count("*").alias("transactions"))


def get_daily_file_status(ingest: FileIngest) -> DataFrame:
    """Return each daily file's ``day``, ``status`` and ``error``, with that day's stored ``transactions`` count."""
    file_status = ingest.file_status().withColumn("day", extract_file_date())
    daily_counts = (
        ingest.store.read(TRANSACTIONS.name).groupBy(col("date").alias("day")).count()
    )
    return file_status.join(daily_counts, "day", "left").selectExpr(
        "day", "status", "coalesce(count, 0) AS transactions", "error"
    )


def get_daily_success_log(ingest: FileIngest) -> DataFrame:
    """Return the ingest log entries for successful attempts, with each file's ``day``."""
    log_columns = (
        "target",
        "read_rows",
        "produced_rows",
        "error",
        "logged_at",
        "duration_ms",
    )
    return (
        ingest.log()
        .filter(col("status") == PROCESSED)
        .select(extract_file_date().alias("day"), *log_columns)
    )


def format_transactions(transactions: DataFrame) -> DataFrame:
    """Format stored transactions with hex-encoded hashes and counts in place of the leg arrays."""
    return transactions.select(
        to_hex("hash").alias("hash"),
        to_hex("block_hash").alias("block_hash"),
        "block_number",
        "index",
        "block_timestamp",
        "date",
        "lock_time",
        "version",
        "is_coinbase",
        "size",
        "virtual_size",
        "input_value",
        "output_value",
        "fee",
        "last_modified",
        "input_count",
        "output_count",
        expr(
            "size(filter(concat(inputs.address_id, outputs.address_id), id -> id = 0)) AS zero_addresses"
        ),
        expr("size(flatten(inputs.witness_ids)) AS witness_ids"),
    )


def format_dictionary(dictionary: DataFrame) -> DataFrame:
    """Format the scripts or witnesses table with hex-encoded values and their byte lengths."""
    return dictionary.select(
        to_hex("bin").alias("bin_hex"), length("bin").alias("bytes"), "id"
    )


def get_dictionary_entries(store: BatchStore) -> DataFrame:
    """Return the ``dictionary`` name, hex value and id of each distinct stored script and witness item."""
    return union_all(
        format_dictionary(store.read(spec.name)).select(
            lit(spec.name).alias("dictionary"), "bin_hex", "id"
        )
        for spec in (SCRIPTS, WITNESSES)
    )


def compute_field_coverage(raw: DataFrame, *keep: Column | str) -> DataFrame:
    """Compute coverage counts per raw transaction for fields that older exports lack. Missing arrays have null size."""
    witnesses_sql = "coalesce(inputs.txinwitness, array())"
    return raw.select(
        *keep,
        array_size("inputs.index").alias("inputs"),
        array_size("outputs.index").alias("outputs"),
        expr(
            f"size(filter({witnesses_sql}, items -> items IS NULL)) AS inputs_without_witness"
        ),
        expr(
            f"aggregate({witnesses_sql}, 0, (n, items) -> n + coalesce(array_size(items), 0)) AS witness_items"
        ),
    )
