"""Wallet totals, balance history and balance rankings."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    expr,
    lit,
    row_number,
    sort_array,
)

from quayside.chain.legs import block_day
from quayside.chain.normalize import wallet_rows
from quayside.chain.schema import WALLETS
from quayside.operators.selection import top_k
from quayside.plans.combine import union_all


def convert_to_coins(wallets_df: DataFrame, *keep: str) -> DataFrame:
    """Return each merged wallet's address, id, input and output counts, and values in coins."""
    columns = (
        "address",
        "id",
        "input_value",
        "input_count",
        "output_value",
        "output_count",
    )
    return WALLETS.with_aliases(wallets_df).select(*columns, *keep)


def compute_daily_totals(raw_df: DataFrame) -> DataFrame:
    """Aggregate raw transactions into one wallet row per address and ``day``."""
    daily_spec = replace(WALLETS, merge_by=(*WALLETS.merge_by, "day"))
    return daily_spec.merged(
        wallet_rows(raw_df.withColumn("day", block_day()), keep=("day",))
    )


def compute_balance_history(raw_df: DataFrame) -> DataFrame:
    """Compute the leg count, units received and spent, and closing ``balance`` per address and active ``day``.

    The running sum uses daily totals, so even a hot key such as an exchange address has only one row per day.
    """
    running_window = Window.partitionBy("address").orderBy("day")
    return compute_daily_totals(raw_df).select(
        "address",
        "day",
        expr("input_count + output_count AS legs"),
        expr("bigint(output_units) AS received_units"),
        expr("bigint(input_units) AS spent_units"),
        F.sum(expr("output_units - input_units"))
        .over(running_window)
        .cast("long")
        .alias("balance"),
    )


def measure_fragmentation(stored_df: DataFrame) -> DataFrame:
    """Return each address's totals and its ``stored_rows`` count, which compaction reduces to one."""
    return convert_to_coins(
        WALLETS.merged(stored_df, count("*").alias("stored_rows")), "stored_rows"
    ).drop("id")


def aggregate_by_id(wallets_df: DataFrame) -> DataFrame:
    """Return one row per wallet id, with its totals and the sorted set of its original ``addresses``."""
    sum_exprs = (F.sum(name).alias(name) for name in WALLETS.merge_with)
    addresses = sort_array(collect_set("address")).alias("addresses")
    return WALLETS.with_aliases(wallets_df.groupBy("id").agg(*sum_exprs, addresses))


def get_top_balances(wallets_df: DataFrame, k: int = 100) -> DataFrame:
    """Return two top-``k`` rankings of merged wallets, in units: ``d`` (net spent) and ``balance`` (net received)."""
    totals_df = wallets_df.selectExpr(
        "address",
        "bigint(input_units) AS input_units",
        "bigint(output_units) AS output_units",
    )
    balances_df = totals_df.selectExpr(
        "*", "input_units - output_units AS d", "output_units - input_units AS balance"
    )
    top_wallets_df = union_all(
        top_k(balances_df, ranking, ["address"], k).withColumns(
            {"ranking": lit(ranking), "score": col(ranking)}
        )
        for ranking in ("d", "balance")
    )
    rank = row_number().over(
        Window.partitionBy("ranking").orderBy(desc("score"), "address")
    )
    return top_wallets_df.select("ranking", rank.alias("place"), *balances_df.columns)
