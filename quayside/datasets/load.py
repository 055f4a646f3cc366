"""Load a dataset folder into a database."""

import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from quayside.datasets.catalog import Database
from quayside.datasets.repository import DatasetFolder, to_database_name, find_datasets
from quayside.plans.combine import run_concurrently, union_all
from quayside.plans.spec import BIGINT, STRING, TableSpec, nullable_schema
from quayside.sources.csv_scan import CsvScanResult, is_csv, scan_csv
from quayside.sources.raw_files import RawFile, list_files, create_metadata_df

_log = logging.getLogger(__name__)

_REPORT_SCHEMA = nullable_schema(
    file=STRING, status=STRING, row_count=BIGINT, error=STRING
)


class LoadResult(NamedTuple):
    """Counts of data files that ``succeeded`` and ``failed``, and a ``report`` with one row per file.

    The report contains each file's ``path`` relative to the repository, its ``status`` ('loaded', 'failed',
    'ignored', or 'planned' in a dry run), the loaded ``row_count`` and any ``error``.
    """

    database: Database
    report: DataFrame
    succeeded: int
    failed: int


def load_dataset(
    spark: SparkSession,
    name: str,
    repository: str,
    database: str | None = None,
    *,
    clean: bool = False,
    dry_run: bool = False,
    specs: Sequence[TableSpec] | None = None,
    location: str | None = None,
) -> LoadResult:
    """Create any missing tables and append the records from the dataset's valid CSV files.

    The database is named after the dataset unless ``database`` is given. ``clean`` first drops the entire
    database, including unrelated tables. ``dry_run`` only lists the files. ``specs`` overrides the dataset's
    table definitions, and ``location`` sets the storage path for new tables.

    An invalid file loads no rows and does not block other files; check ``failed`` in the result.
    """
    dataset = DatasetFolder(spark, repository, name)
    if not dataset.exists():
        raise FileNotFoundError(f"no dataset {name!r} in {repository}")
    target_db = Database(spark, database or to_database_name(name), location)
    specs = dataset.definitions() if specs is None else specs

    files = list_files(spark, dataset.data_folder())
    files_by_table = {
        spec.name: [
            f for f in files if is_csv(f) and f.name.startswith(f"{spec.name}/")
        ]
        for spec in specs
    }
    data_files = {
        file for table_files in files_by_table.values() for file in table_files
    }
    ignored_report = _report_unread_files(
        spark, [file for file in files if file not in data_files], "ignored"
    )
    if dry_run:
        return LoadResult(
            target_db,
            _build_report(
                name,
                [
                    ignored_report,
                    _report_unread_files(spark, sorted(data_files), "planned"),
                ],
            ),
            0,
            0,
        )

    # Parse all files before dropping anything, so a load that aborts while reading leaves the database unchanged.
    scan_tasks = (
        partial(scan_csv, spark, files_by_table[spec.name], spec.schema, spec.limits)
        for spec in specs
    )
    scans = run_concurrently(spark, scan_tasks)
    if clean:
        target_db.drop()
    target_db.create()
    run_concurrently(
        spark,
        (
            partial(_load_table, target_db, spec, scan)
            for spec, scan in zip(specs, scans, strict=True)
        ),
    )

    failed = sum(scan.failed for scan in scans)
    succeeded = len(data_files) - failed
    level = logging.WARNING if failed else logging.INFO
    _log.log(
        level,
        "loaded %s into %s: %d files succeeded, %d failed",
        name,
        target_db.name,
        succeeded,
        failed,
    )
    return LoadResult(
        target_db,
        _build_report(name, [ignored_report, *(scan.report for scan in scans)]),
        succeeded,
        failed,
    )


def load_repository(
    spark: SparkSession, repository: str, prefix: str = "", **options
) -> DataFrame:
    """Load each dataset into its own database and return a combined per-file report.

    Each database is named ``prefix`` followed by the dataset name. ``options`` are passed to ``load_dataset``.
    """
    names = [dataset.name for dataset in find_datasets(spark, repository)]
    load_tasks = (
        partial(
            load_dataset,
            spark,
            name,
            repository,
            prefix + to_database_name(name),
            **options,
        )
        for name in names
    )
    empty_report = _build_report("", [_report_unread_files(spark, [], "ignored")])
    return union_all(
        [
            empty_report,
            *(result.report for result in run_concurrently(spark, load_tasks)),
        ]
    )


def _load_table(database: Database, spec: TableSpec, scan: CsvScanResult) -> None:
    database.create_table(spec)
    database.append(spec.name, scan.rows)
    scan.release()


def _report_unread_files(
    spark: SparkSession, files: Sequence[RawFile], status: str
) -> DataFrame:
    return create_metadata_df(
        spark, ((file.name, status, 0, "") for file in files), _REPORT_SCHEMA
    )


def _build_report(dataset_name: str, reports: Sequence[DataFrame]) -> DataFrame:
    path = concat(lit(f"{dataset_name}/data/"), "file")
    return union_all(reports).select(path.alias("path"), "status", "row_count", "error")
