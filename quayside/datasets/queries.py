"""Standard dump and copy jobs over a folder of raw tables stored as ``<name>.parquet``.

Each job writes to the cluster's shared scratch folder and reads its result back from there. Databases get
random names and exist for the lifetime of the session catalog.
"""

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, posexplode_outer

from quayside.clickstream.schema import PAGE_HITS
from quayside.datasets.catalog import Database, register_external_tables
from quayside.datasets.dump import dump_dataset
from quayside.datasets.load import load_dataset
from quayside.flights.schema import AIRPORTS, FLIGHTS
from quayside.plans.combine import run_concurrently, union_all
from quayside.plans.scratch import create_scratch_folder
from quayside.plans.spec import TableSpec
from quayside.samples.schema import FLOWER_SAMPLES, WEATHER_OBS, WINE_SAMPLES
from quayside.sources.csv_export import compute_export_stats
from quayside.sources.tables import read_source, compute_storage_stats, write_table


def dataset_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Dump the sample and airport tables as one dataset and count the exported records per partition."""
    repository = create_scratch_folder(spark, "dump")
    source_db = register_external_tables(
        spark, folder, [WEATHER_OBS, WINE_SAMPLES, FLOWER_SAMPLES, AIRPORTS], repository
    )
    dataset = dump_dataset(spark, "samples", repository, source_db.name).dataset
    return union_all(
        compute_export_stats(spark, dataset.data_folder(spec.name), spec).select(
            lit(spec.name).alias("table_name"), "*"
        )
        for spec in dataset.definitions()
    )


def dataset_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Copy only the weather tables to a second database via a gzipped CSV dataset."""
    return _copy(spark, folder, [WEATHER_OBS, AIRPORTS], "^weather").read(
        WEATHER_OBS.name
    )


def nested_table_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the hits through CSV and explode their product lines. A hit with no products yields one row."""
    hits = _copy(spark, folder, [PAGE_HITS]).read(PAGE_HITS.name)
    hit_columns = ["timestamp", "userid", "sessionid", "path1", "path2", "ref_domain"]
    product_lines = hits.select(
        *hit_columns, posexplode_outer("products").alias("place", "product")
    )
    product_columns = [
        "product.id AS product_id",
        "product.price",
        "product.quantity",
        "product.category",
    ]
    return product_lines.selectExpr(*hit_columns, "place + 1 AS line", *product_columns)


def table_storage_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Write the hits, weather and flights tables and report rows, files and bytes per partition."""
    target = create_scratch_folder(spark, "tables")

    def write_and_compute_stats(spec: TableSpec, date_column: str) -> DataFrame:
        write_table(read_source(spark, folder, spec), f"{target}/{spec.name}", spec)
        return compute_storage_stats(spark, f"{target}/{spec.name}", spec, date_column)

    tables = [
        (PAGE_HITS, "date"),
        (WEATHER_OBS, "weather_date"),
        (FLIGHTS, "flightdate"),
    ]
    return union_all(
        run_concurrently(
            spark, (partial(write_and_compute_stats, *table) for table in tables)
        )
    )


def _copy(
    spark: SparkSession,
    folder: str,
    specs: Sequence[TableSpec],
    pattern: str | None = None,
) -> Database:
    repository = create_scratch_folder(spark, "copy")
    source_db = register_external_tables(spark, folder, specs, repository)
    dataset_name = f"copy_{uuid.uuid4().hex}"
    dump_dataset(spark, dataset_name, repository, source_db.name, table_pattern=pattern)
    load_result = load_dataset(
        spark, dataset_name, repository, clean=True, location=repository
    )
    if load_result.failed:
        raise RuntimeError(
            f"{load_result.failed} dumped files could not be loaded again"
        )
    return load_result.database
