"""Common input schema for text operators: documents with an integer ``doc_id`` and a ``text`` column."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read the table at ``<input_dir>/<table_name>.parquet``."""
    return spark.read.parquet(f"{input_dir}/{table_name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_text_columns(docs_df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_columns`` to avoid collisions with an operator's own columns.

    Null text becomes an empty string. Rows with a null id are dropped because results cannot reference them.
    """
    valid_df = docs_df.filter(col("doc_id").isNotNull())
    return valid_df.select(
        col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_columns,
    )


def assign_fold(num_folds: int) -> Column:
    """Assign a fold from 0 to ``num_folds - 1`` using the CRC-32 of the id string, which any tool can reproduce."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
