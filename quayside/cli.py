"""Run the jobs from a shell, as ``python -m quayside``, or hand this file to ``spark-submit``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside.chain import ingest
from quayside.chain import queries as chain_queries
from quayside.chain import studies as chain_studies
from quayside.clickstream import queries as clickstream_queries
from quayside.clickstream import studies as clickstream_studies
from quayside.datasets import queries as dataset_queries
from quayside.datasets.dump import dump_dataset
from quayside.datasets.load import load_dataset
from quayside.datasets.repository import find_datasets
from quayside.flights import convert
from quayside.flights import queries as flight_queries
from quayside.flights import studies as flight_studies
from quayside.samples import queries as sample_queries
from quayside.session import build_session

_REPORT_MODULES = (
    flight_queries,
    flight_studies,
    clickstream_queries,
    clickstream_studies,
    chain_queries,
    chain_studies,
    dataset_queries,
    sample_queries,
)


def discover_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """All reports over a folder of raw tables, by name."""
    return {
        name: function
        for module in _REPORT_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith(("_", "read_"))
    }


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command. The exit code is 1 if it had to leave out a file."""
    options = vars(_build_parser().parse_args(arguments))
    logging.basicConfig()
    logging.getLogger("quayside").setLevel(logging.INFO)
    return int(bool(options.pop("command")(spark or build_session(), **options)))


def _list(spark: SparkSession, repository: str) -> None:
    """List the datasets of a repository."""
    for dataset in find_datasets(spark, repository):
        manifest = dataset.manifest()
        print(
            dataset.name,
            *(manifest.get(key, "") for key in ("title", "size", "description")),
            sep="\t",
        )


def _load(spark: SparkSession, **options) -> int:
    """Load a dataset folder of CSV files into a database."""
    result = load_dataset(spark, **options)
    result.report.filter("status != 'loaded'").show(truncate=False)
    return result.failed


def _dump(spark: SparkSession, **options) -> None:
    """Dump the tables of a database as a dataset folder."""
    for table, rows in dump_dataset(spark, **options).rows.items():
        print(table, f"{rows} rows", sep="\t")


def _convert(
    spark: SparkSession,
    source: str,
    target: str,
    first: tuple[int, int],
    last: tuple[int, int],
) -> int:
    """Convert new monthly flight archives to Parquet."""
    left_out = convert.convert_archives(
        spark, source, target, convert.Months(first, last)
    ).left_out
    left_out.show(truncate=False)
    return left_out.count()


def _stream(spark: SparkSession, source: str, **options) -> None:
    """Stream daily transaction files into the four normalised tables."""
    ingest.stream_transactions(
        spark, ingest.build_daily_file_glob(source), **options
    ).awaitTermination()


def _backfill(
    spark: SparkSession, source: str, target: str, years: tuple[int, int] | None
) -> int:
    """Fill the four normalised tables from daily transaction files, in batch."""
    ingest.backfill_transactions(
        spark, ingest.build_daily_file_glob(source, years), target
    )
    failed = (
        ingest.create_chain_ingest(spark, target).file_status().filter("error != ''")
    )
    failed.show(truncate=False)
    return failed.count()


def _compact(
    spark: SparkSession, target: str, tables: Sequence[str], recent_only: bool
) -> None:
    """Merge the batches of normalised tables into few sorted files."""
    store = ingest.create_chain_ingest(spark, target).store
    for table in tables:
        ingest.compact(store, table, recent_only)


def _report(spark: SparkSession, name: str, folder: str, output: str | None) -> None:
    """Run a report over a folder of raw Parquet tables."""
    result = discover_reports()[name](spark, folder)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=80)


def _month(text: str) -> tuple[int, int]:
    year, month = text.split("-")
    return int(year), int(month)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quayside")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(function: Callable, *positional: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            function.__name__.lstrip("_"),
            help=function.__doc__,
            description=function.__doc__,
        )
        added.set_defaults(command=function)
        for name in positional:
            added.add_argument(name)
        return added

    command(_list, "repository")

    load = command(_load, "name", "repository")
    load.add_argument("--database", help="default: the dataset's name")
    load.add_argument(
        "--location", help="folder for the tables' files; default: the warehouse"
    )
    load.add_argument(
        "--clean",
        action="store_true",
        help="drop the whole database first, other tables included",
    )
    load.add_argument("--dry-run", action="store_true", help="only list the files")

    dump = command(_dump, "name", "repository")
    dump.add_argument("--database", help="default: the dataset's name")
    dump.add_argument(
        "--table-pattern", help="regular expression that picks the tables"
    )
    dump.add_argument(
        "--overwrite", action="store_true", help="replace an existing dataset"
    )
    dump.add_argument(
        "--compress",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="gzip the files",
    )
    dump.add_argument("--dry-run", action="store_true", help="only count the rows")

    conversion = command(_convert, "source", "target")
    conversion.add_argument(
        "--first", type=_month, default=convert.REPORTED_MONTHS.first, metavar="YYYY-MM"
    )
    conversion.add_argument(
        "--last", type=_month, default=convert.REPORTED_MONTHS.last, metavar="YYYY-MM"
    )

    stream = command(_stream, "source", "checkpoint", "target")
    stream.add_argument("--files-per-batch", type=int, default=64)
    stream.add_argument(
        "--poll-seconds",
        type=int,
        default=600,
        help="0 to stop once all files are taken",
    )

    command(_backfill, "source", "target").add_argument(
        "--years", type=int, nargs=2, metavar=("FIRST", "LAST")
    )

    compaction = command(_compact, "target")
    compaction.add_argument("tables", nargs="+", choices=ingest.FEEDS)
    compaction.add_argument(
        "--recent-only",
        action="store_true",
        help="leave alone what is compacted already",
    )

    names = command(_report).add_subparsers(dest="name", required=True, metavar="name")
    for name, function in discover_reports().items():
        report = names.add_parser(
            name, help=function.__doc__.splitlines()[0], description=function.__doc__
        )
        report.add_argument("folder")
        report.add_argument(
            "--output",
            help="new folder for the whole result as Parquet; default: show some rows",
        )
    return parser


if __name__ == "__main__":
    sys.exit(main())
