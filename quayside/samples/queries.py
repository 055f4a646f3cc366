"""Jobs that read the sample tables from a folder of ``<name>.parquet`` files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from quayside.plans.layout import PARTITION
from quayside.plans.scratch import create_scratch_folder
from quayside.samples import models
from quayside.samples.schema import (
    FLOWER_MEASUREMENTS,
    FLOWER_SAMPLES,
    WEATHER_OBS,
    WINE_MEASUREMENTS,
    WINE_SAMPLES,
)
from quayside.sources.tables import read_source, read_table, write_table


def monthly_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Write readings to shared scratch storage, partitioned by month and sorted by station, then aggregate by month."""
    path = f"{create_scratch_folder(spark, 'weather')}/{WEATHER_OBS.name}"
    write_table(read_source(spark, folder, WEATHER_OBS), path, WEATHER_OBS)
    by_month = read_table(spark, path, WEATHER_OBS).groupBy(
        col(PARTITION).cast("int").alias("month")
    )
    return by_month.agg(
        count("*").alias("readings"),
        count_distinct("station_id").alias("stations"),
        F.min("min_temperature").alias("coldest"),
        F.max("max_temperature").alias("warmest"),
    )


def wine_class_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train a cultivar classifier on 80% of the wine samples and return predictions for the 20% holdout set."""
    wines_df = read_source(spark, folder, WINE_SAMPLES)
    is_holdout = col("sample_id") % 5 == 0
    predictions_df = models.classify(
        wines_df.filter(~is_holdout),
        wines_df.filter(is_holdout),
        "class",
        WINE_MEASUREMENTS,
    )
    return predictions_df.select("sample_id", "class", "predicted_class")


def flower_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group the flowers into three clusters using only their measurements, for comparison with their species."""
    flowers_df = read_source(spark, folder, FLOWER_SAMPLES)
    clustered_df = models.assign_clusters(
        flowers_df, FLOWER_MEASUREMENTS, k=3, number_by="petal_length"
    )
    return clustered_df.select("sample_id", "species", "cluster")
