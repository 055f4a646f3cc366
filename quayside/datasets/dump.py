"""Dump database tables to a dataset folder that ``load_dataset`` can load under any name."""

import time
from functools import partial
from typing import NamedTuple

from pyspark.sql import SparkSession

from quayside.datasets.catalog import Database
from quayside.datasets.repository import DatasetFolder, to_database_name
from quayside.plans.combine import run_concurrently
from quayside.sources.csv_export import stage_csv
from quayside.sources.filesystem import FileSystem

REPLACED = "_replaced"


class DumpResult(NamedTuple):
    """The output ``dataset`` folder and the row count per table (``rows``)."""

    dataset: DatasetFolder
    rows: dict[str, int]


def dump_dataset(
    spark: SparkSession,
    name: str,
    repository: str,
    database: str | None = None,
    *,
    table_pattern: str | None = None,
    overwrite: bool = False,
    compress: bool = True,
    dry_run: bool = False,
) -> DumpResult:
    """Write the definition and sorted CSV files of each table matching ``table_pattern``, plus a manifest.

    ``database`` defaults to the database named after the dataset. ``dry_run`` only counts rows.

    All tables are written to a staging directory first, so a failure at that point leaves no partial output. Each file
    is then moved once, and definitions are written last so that only a complete dump can be loaded. An existing
    dataset raises an error unless ``overwrite`` is set, in which case it is moved to ``<repository>/_replaced``.
    """
    source_db = Database(spark, database or to_database_name(name))
    tables = source_db.tables(table_pattern)
    if not tables:
        raise LookupError(
            f"database {source_db.name} has no table to dump (pattern: {table_pattern!r})"
        )
    fs = FileSystem(spark, repository)
    dataset = DatasetFolder(spark, repository, name)
    if fs.exists(dataset.path) and not overwrite:
        raise FileExistsError(f"{dataset.path} exists; set overwrite to replace it")
    if dry_run:
        row_counts = run_concurrently(
            spark, (source_db.read(table).count for table in tables)
        )
        return DumpResult(dataset, dict(zip(tables, row_counts, strict=True)))

    specs = [source_db.spec(table) for table in tables]
    with fs.staging(repository) as staging_dir:
        write_tasks = (
            partial(
                stage_csv,
                source_db.read(s.name),
                f"{staging_dir}/{s.name}",
                s,
                compress,
            )
            for s in specs
        )
        exports = dict(zip(tables, run_concurrently(spark, write_tasks), strict=True))
        if overwrite and fs.exists(dataset.path):
            fs.make_folder(f"{repository}/{REPLACED}")
            fs.rename(dataset.path, f"{repository}/{REPLACED}/{name}-{time.time_ns()}")
        for table, export in exports.items():
            export.publish(fs, dataset.data_folder(table))
    row_counts = {table: export.rows for table, export in exports.items()}
    for spec in specs:
        dataset.write_definition(spec)
    dataset.write_manifest(
        {
            "title": name,
            "description": f"Tables {', '.join(tables)} of the database {source_db.name}",
            "size": f"{sum(row_counts.values())} rows",
            "sources": [f"{source_db.name}.{table}" for table in tables],
        }
    )
    return DumpResult(dataset, row_counts)
