"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage consumes the full output of the previous one. All stages except the last are filters that return the retained
rows unchanged, with all columns. Every stage treats null text as empty, drops rows with a null id, and returns an empty
result for empty input.
"""

import sys

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, struct

from quayside.llm.corpus import read_table, text_or_empty
from quayside.llm.exact_dedup import find_exact_duplicates, normalise_whitespace
from quayside.llm.jaccard_join import JaccardJoin
from quayside.llm.queries import sample_balanced_mixture, planned, train_toxicity_model
from quayside.llm.workspace import Workspace
from quayside.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a toxicity score below 0.5, using a classifier trained on the ``labels`` table."""
    model = train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(col("doc_id").isNotNull()).filter(model.score() < 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping a single row with the smallest id for each text."""
    retained_keys = (
        find_exact_duplicates(docs).filter("kept").select("doc_id", "text_sha256")
    )
    return _deduplicate_by_key(
        _pack_rows(docs).withColumn(
            "text_sha256", sha2(normalise_whitespace(text_or_empty()), 256)
        ),
        retained_keys,
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each connected component of near-duplicates (Jaccard >= 0.8 on five-word shingles)."""
    components = JaccardJoin(docs, words=5, threshold=0.8).components()
    return _deduplicate_by_key(
        _pack_rows(docs), components.filter("doc_id = component_id").select("doc_id")
    )


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to balance the distribution of sources, languages and topics."""
    return sample_balanced_mixture(
        _pack_rows(docs).select("*", "row.source", "row.lang")
    ).select("row.*")


def plan_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a 4,096-token sequence."""
    return planned(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("mixing", mix_to_targets),
    ("packing", plan_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet."""
    workspace = Workspace(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for _, stage in STAGES:
        stage_output = workspace.save(stage(spark, docs, sf_dir))
        if previous_output:
            workspace.discard(previous_output)
        docs = stage_output.rows
        previous_output = stage_output
    return docs


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, and nest all columns in a ``row`` struct to avoid name collisions."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def _deduplicate_by_key(packed_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row per key in ``keys_df``, keeping the row whose text sorts first."""
    row_number = F.row_number().over(
        Window.partitionBy(*keys_df.columns).orderBy("row.text")
    )
    matched_df = packed_df.join(
        keys_df.hint("shuffle_hash"), keys_df.columns, "left_semi"
    )
    return (
        matched_df.withColumn("place", row_number).filter("place = 1").select("row.*")
    )


if __name__ == "__main__":
    folder, output = sys.argv[1:]
    run(build_session("corpus-pipeline"), folder).write.parquet(output)
