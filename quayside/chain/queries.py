"""Standard transaction jobs that read from a folder containing ``chain_txs.parquet`` and ``opcodes.parquet``.

Jobs that write tables use the cluster's shared scratch folder and return the data read back from it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, unix_seconds

from quayside.chain import audit, lookups, normalize, scripts, spending, wallets
from quayside.chain.ingest import FEEDS, store_transactions
from quayside.chain.schema import (
    BALANCE_HISTORY,
    OPCODES,
    SCRIPTS,
    TRANSACTIONS,
    USED_FIELDS,
    WALLETS,
    WITNESSES,
)
from quayside.functions.dates import parse_timestamp
from quayside.functions.text import null_to_empty
from quayside.plans.scratch import create_scratch_folder
from quayside.plans.spec import TableSpec
from quayside.sources.tables import read_source, read_table, write_table


def read_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw transactions from ``folder``."""
    return read_source(spark, folder, USED_FIELDS)


def _merged(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    return FEEDS[spec.name].rows(read_transactions(spark, folder))


def _read_source_table(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    path = f"{create_scratch_folder(spark, 'chain')}/{spec.name}"
    write_table(_merged(spark, folder, spec), path, spec)
    return read_table(spark, path, spec)


def read_opcode_names(spark: SparkSession, folder: str) -> list[str]:
    """Read the opcode names from ``folder``."""
    return scripts.collect_opcode_names(read_source(spark, folder, OPCODES))


def normalize_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Build the transactions table."""
    store = store_transactions(
        read_transactions(spark, folder),
        create_scratch_folder(spark, "chain"),
        [TRANSACTIONS.name],
    )
    return audit.format_transactions(store.read(TRANSACTIONS.name))


def wallet_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Build the wallets table: the total value and count of inputs and outputs per address."""
    return wallets.convert_to_coins(_read_source_table(spark, folder, WALLETS))


def wallet_balance_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the balance history table: amounts received and spent, and closing balance, per address and active day."""
    path = f"{create_scratch_folder(spark, 'chain')}/{BALANCE_HISTORY.name}"
    write_table(
        wallets.compute_balance_history(read_transactions(spark, folder)),
        path,
        BALANCE_HISTORY,
        shuffle=False,
    )
    return read_table(spark, path, BALANCE_HISTORY)


def outputs_looked_up(spark: SparkSession, folder: str) -> DataFrame:
    """Store the transactions, then count the outputs for each (address, script) pair using the SQL lookups."""
    raw = read_transactions(spark, folder)
    transactions = store_transactions(
        raw, create_scratch_folder(spark, "chain"), [TRANSACTIONS.name]
    ).read(TRANSACTIONS.name)
    lookups.register_functions(spark, read_opcode_names(spark, folder))
    return lookups.count_outputs(transactions, lookups.get_address_script_pairs(raw))


def script_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Build the table of distinct scripts."""
    return audit.format_dictionary(_read_source_table(spark, folder, SCRIPTS))


def witness_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Build the table of distinct witness items."""
    return audit.format_dictionary(_read_source_table(spark, folder, WITNESSES))


def resolved_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Build all four tables, then resolve each leg's address, script and witness from their ids."""
    store = store_transactions(
        read_transactions(spark, folder), create_scratch_folder(spark, "chain")
    )
    tables = (
        store.stored_rows(spec.name)
        for spec in (TRANSACTIONS, WALLETS, SCRIPTS, WITNESSES)
    )
    return normalize.resolve_legs(*tables)


def table_size_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report row counts for the merged transactions, wallets and scripts tables."""
    merged_tables = {
        spec.name: _merged(spark, folder, spec) for spec in (WALLETS, SCRIPTS)
    }
    return audit.count_table_rows(
        {TRANSACTIONS.name: read_transactions(spark, folder), **merged_tables}
    )


def top_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 wallets by net outflow (spent minus received) and the top 100 by balance."""
    return wallets.get_top_balances(_merged(spark, folder, WALLETS))


def disassemble_scripts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the operation count and human-readable tokens for each distinct script."""
    return scripts.disassemble(
        _merged(spark, folder, SCRIPTS), read_opcode_names(spark, folder)
    ).drop("operations")


def opcode_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute usage statistics for each opcode across the distinct scripts."""
    return scripts.compute_opcode_usage(
        _merged(spark, folder, SCRIPTS), read_opcode_names(spark, folder)
    )


def script_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize output counts and locked value by opcode sequence and year."""
    return scripts.summarize_script_templates(read_transactions(spark, folder))


def latest_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record for each transaction."""
    return spending.get_latest_transactions(read_transactions(spark, folder))


def unspent_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unspent transaction outputs (UTXOs)."""
    return spending.find_unspent_outputs(read_transactions(spark, folder))


def coin_spend_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each transaction's distance from the nearest coinbase transaction in the spending graph."""
    return spending.compute_spend_depths(read_transactions(spark, folder))


def address_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster addresses that likely belong to the same wallet."""
    return spending.cluster_addresses(read_transactions(spark, folder))


def date_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct ``date`` string with its parsed timestamp (null if invalid) and transaction count."""
    raw = read_transactions(spark, folder)
    date_counts = raw.groupBy(null_to_empty("date").alias("raw_date")).agg(
        count("*").alias("transactions")
    )
    parsed_dates = date_counts.withColumn("parsed", parse_timestamp("raw_date"))
    return parsed_dates.select(
        "raw_date",
        "parsed",
        unix_seconds("parsed").alias("epoch_seconds"),
        "transactions",
    )
