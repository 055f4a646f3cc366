"""Trace spending from transaction outputs to the inputs that spend them. All functions take raw transactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    col,
    count,
    explode,
    monotonically_increasing_id,
    struct,
)

from quayside.chain.legs import normalize_hash, explode_legs
from quayside.operators.graph import connected_components, distances_to_roots
from quayside.operators.lookup import look_up
from quayside.operators.skew import estimate_salt_factor, salted_join
from quayside.plans.scratch import ScratchStore, materialize


def get_latest_transactions(raw_df: DataFrame) -> DataFrame:
    """Return the latest export of each transaction, with the number of ``copies`` left by retries and re-exports."""
    order_cols = ("last_modified", "block_number", "index", "fee")
    by_hash = raw_df.filter("hash != ''").groupBy(normalize_hash("hash").alias("hash"))
    latest_df = by_hash.agg(
        F.max(struct(*order_cols)).alias("newest"), count("*").alias("copies")
    )
    return latest_df.select("hash", "newest.*", "copies")


def find_unspent_outputs(raw_df: DataFrame) -> DataFrame:
    """Return the distinct unspent outputs (UTXOs) as ``hash``, ``output_index``, ``address`` and ``value``."""
    join_keys = ["hash", "output_index"]
    normalized_df = raw_df.filter("hash IS NOT NULL").withColumn(
        "hash", normalize_hash("hash")
    )

    def explode_outputs(*fields: str) -> DataFrame:
        indexed_df = explode_legs(
            normalized_df, "outputs", "index", *fields, keep=["hash"]
        ).filter("index IS NOT NULL")
        return indexed_df.withColumnRenamed("index", "output_index")

    inputs_df = explode_legs(
        raw_df, "inputs", "spent_transaction_hash", "spent_output_index"
    ).dropna()
    spent_df = (
        inputs_df.select(normalize_hash("spent_transaction_hash"), "spent_output_index")
        .toDF(*join_keys)
        .distinct()
    )
    outputs_df = explode_outputs("address", "value").fillna(
        {"address": "", "value": 0.0}
    )
    return salted_join(
        outputs_df,
        spent_df,
        join_keys,
        estimate_salt_factor(explode_outputs(), join_keys),
        "left_anti",
    ).distinct()


def compute_spend_depths(
    raw_df: DataFrame, is_origin: Column | str = "is_coinbase"
) -> DataFrame:
    """Compute each transaction's ``depth``: its shortest spend-graph distance to an origin, or null if unreachable.

    Origins are the transactions matching ``is_origin``, which defaults to coinbase transactions.
    """
    normalized_df = raw_df.filter("hash != ''").withColumn(
        "hash", normalize_hash("hash")
    )
    # Every search iteration shuffles the edges, so use compact numeric node ids instead of hashes.
    deduplicated_df = normalized_df.groupBy("hash").agg(
        bool_or(is_origin).alias("is_origin")
    )
    nodes_df = materialize(
        deduplicated_df.withColumn("node", monotonically_increasing_id()),
        "transactions",
    )

    inputs_df = explode_legs(
        normalized_df, "inputs", "spent_transaction_hash", keep=["hash"]
    ).filter("spent_transaction_hash != ''")
    inputs_df = inputs_df.select(
        "hash", normalize_hash("spent_transaction_hash").alias("spent")
    )
    edges_df = look_up(inputs_df, nodes_df.select("hash", "node"), "hash")
    edges_df = look_up(
        edges_df,
        nodes_df.selectExpr("hash AS spent", "node AS parent"),
        "spent",
        skew_of=inputs_df,
    )
    distances_df = distances_to_roots(
        edges_df.select("node", "parent"), nodes_df.filter("is_origin").select("node")
    )
    return nodes_df.join(distances_df, "node", "left").selectExpr(
        "hash", "int(distance) AS depth"
    )


def cluster_addresses(raw_df: DataFrame) -> DataFrame:
    """Cluster co-spent input addresses into likely wallets, each labelled with its smallest address.

    Each transaction links its addresses to just one of them, which gives the same connected components as all pairs.
    """
    addresses_df = raw_df.selectExpr(
        "filter(inputs.address, address -> address != '') AS addresses"
    )
    edges_df = addresses_df.withColumn("a", array_min("addresses")).select(
        "a", explode("addresses").alias("b")
    )
    components = ScratchStore(raw_df.sparkSession, "clusters").save(
        connected_components(edges_df)
    )
    clusters_df = components.rows.groupBy("component").agg(
        F.min("node").alias("cluster"), count("*").alias("cluster_size")
    )
    labelled_df = salted_join(
        components.rows,
        clusters_df,
        ["component"],
        estimate_salt_factor(components.rows, ["component"], components.size),
    )
    return labelled_df.select(col("node").alias("address"), "cluster", "cluster_size")
