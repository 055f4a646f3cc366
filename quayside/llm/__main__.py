"""Run a built-in corpus job from the command line."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from quayside.llm import queries
from quayside.session import build_session


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Apply the named job to a folder of tables, and write its result as Parquet to a new folder."""
    parser = argparse.ArgumentParser(
        prog="python -m quayside.llm", description=main.__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in inspect.getmembers(queries, inspect.isfunction):
        if list(inspect.signature(job).parameters) == ["spark", "sf_dir"]:
            job_parser = subparsers.add_parser(
                name, help=job.__doc__.replace("%", "%%")
            )
            job_parser.set_defaults(job=job)
            job_parser.add_argument("folder")
            job_parser.add_argument("output")
    options = parser.parse_args(arguments)
    options.job(spark or build_session(), options.folder).write.parquet(options.output)


if __name__ == "__main__":
    main()
