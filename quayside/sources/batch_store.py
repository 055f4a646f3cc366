"""Append-only Parquet tables with atomic batch commits across tables.

Each write goes to a uniquely named folder and becomes visible only once its empty marker file exists::

    <root>/generation-<g>/
        <table>/batch=<name>/                              data files
        commits/<number>-<time>                            marks the batch as committed in every table
        compactions/<table>/<last>-<time>-from-<first>     marks a compaction that supersedes those batches

Nothing is overwritten or deleted, so a crash at any point cannot lose or duplicate rows, and active readers keep
access to their files. Only one writer process is supported at a time.
"""

import math
import time
from collections.abc import Iterable, Mapping
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from quayside.plans.combine import run_concurrently
from quayside.plans.spec import TableSpec
from quayside.sources.filesystem import FileSystem
from quayside.sources.patterns import literally
from quayside.sources.raw_files import RawFile, list_files, create_metadata_df
from quayside.sources.tables import get_stored_schema, write_table

_GENERATION_PREFIX = "generation-"
_RANGE_SEPARATOR = "-from-"
_MAX_FILE_BYTES = 256 << 20
_MIN_FILE_BYTES = 4 << 20


class Batch(NamedTuple):
    """A write attempt, identified by its generation folder (``home``) and its name."""

    home: str
    name: str

    def folder(self, table: str) -> str:
        """Return this batch's data folder for a table."""
        return f"{self.home}/{table}/batch={self.name}"


class BatchStore:
    """A store for the tables defined by ``specs``, located under ``root``."""

    def __init__(self, spark: SparkSession, root: str, specs: Iterable[TableSpec]):
        self.spark = spark
        self.specs = {spec.name: spec for spec in specs}
        self._files = FileSystem(spark, root)
        self._root = self._files.qualify(root)

    def read(self, table: str) -> DataFrame:
        """Read a table, merging partial aggregates and adding computed columns."""
        spec = self.specs[table]
        return spec.with_aliases(spec.merged(self.stored_rows(table)))

    def stored_rows(self, table: str) -> DataFrame:
        """Read committed rows as stored, without merging partial aggregates."""
        return self._scan(table, self._live(table))

    def data_files(self, table: str) -> list[RawFile]:
        """List the data files scanned when reading the table."""
        return self._files_of(table, self._live(table))

    def generation(self) -> int:
        """Return the current generation, which is the number of times the store has been reset."""
        names = (
            name
            for name in self._files.names(self._root)
            if name.startswith(_GENERATION_PREFIX)
        )
        return max(
            (int(name.removeprefix(_GENERATION_PREFIX)) for name in names), default=0
        )

    def last_batch(self) -> int:
        """Return the highest committed batch number, or -1 if there is none."""
        return max(self._numbers("commits"), default=-1)

    def append(
        self, tables: Mapping[str, DataFrame], number: int | None = None
    ) -> None:
        """Append one batch to the given tables. No-op if batch ``number`` is already committed.

        Batches may arrive out of order, but new ones behind a compaction are rejected, as readers would never see them.
        """
        if number is not None:
            if number in self._numbers("commits"):
                return
            if any(
                number <= last_compacted
                for table in tables
                for last_compacted in self._numbers(f"compactions/{table}")
            ):
                raise ValueError(
                    f"batch {number} was never stored, and later ones are compacted already"
                )
        batch = self.begin(number)
        run_concurrently(
            self.spark,
            (partial(self.write, batch, table, df) for table, df in tables.items()),
        )
        self.commit(batch)

    def begin(self, number: int | None = None) -> Batch:
        """Create a batch attempt to pass to ``write`` and ``commit``. Defaults to the next batch number."""
        return Batch(
            self._home(),
            _generate_batch_name(self.last_batch() + 1 if number is None else number),
        )

    def write(self, batch: Batch, table: str, df: DataFrame) -> None:
        """Write one table's rows for a batch, sorting within each file without a shuffle."""
        write_table(df, batch.folder(table), self.specs[table], shuffle=False)

    def commit(self, batch: Batch) -> None:
        """Atomically make all of the batch's writes visible."""
        self._files.write_text(f"{batch.home}/commits/{batch.name}", "")

    def compact(
        self, table: str, partition_by: str | None = None, recent_only: bool = False
    ) -> None:
        """Compact a table into a few large files, fully merged and sorted.

        ``partition_by`` partitions the output for a table whose individual batches are too small to partition.
        ``recent_only`` skips already compacted data, so the cost scales with new data rather than table size.
        """
        spec = self.specs[table]
        batches = [
            batch
            for batch in self._live(table)
            if not (recent_only and _RANGE_SEPARATOR in batch.name)
        ]
        if not batches:
            return
        name = f"{_generate_batch_name(_parse_last_batch_number(batches[-1].name))}{_RANGE_SEPARATOR}{_parse_first_batch_number(batches[0].name)}"
        compacted = Batch(batches[0].home, name)
        output_spec = replace(spec, partition_by=spec.partition_by or partition_by)
        num_tasks = self._compacted_file_count(self._files_of(table, batches))
        write_table(
            spec.merged(self._scan(table, batches)),
            compacted.folder(table),
            output_spec,
            tasks=num_tasks,
        )
        self._files.write_text(f"{compacted.home}/compactions/{table}/{name}", "")

    def reset(self) -> None:
        """Start a new generation with empty tables. The previous generation is retained but no longer read."""
        self._files.make_folder(
            f"{self._root}/{_GENERATION_PREFIX}{self.generation() + 1}"
        )

    def unused_folders(self) -> list[str]:
        """List folders that new readers never scan: old generations, superseded batches and uncommitted attempts.

        Intended for a retention job. The folders are only safe to delete while no writer is active.
        """
        generation_path = self._home()
        unused = [
            f"{self._root}/{_GENERATION_PREFIX}{generation}"
            for generation in range(self.generation())
        ]
        for table in self.specs:
            batch_folders = {
                f"{generation_path}/{table}/{name}"
                for name in self._files.names(f"{generation_path}/{table}")
            }
            unused += sorted(
                batch_folders - {batch.folder(table) for batch in self._live(table)}
            )
        return [folder for folder in unused if self._files.exists(folder)]

    def _home(self) -> str:
        return f"{self._root}/{_GENERATION_PREFIX}{self.generation()}"

    def _numbers(self, marker_folder: str) -> set[int]:
        return set(
            map(
                _parse_last_batch_number,
                self._files.names(f"{self._home()}/{marker_folder}"),
            )
        )

    def _live(self, table: str) -> list[Batch]:
        """Return the table's active batches in order: compactions not yet superseded, then later committed batches."""
        generation_path, compactions = self._home(), []
        for name in self._files.names(f"{generation_path}/compactions/{table}"):
            compactions = [
                previous
                for previous in compactions
                if _parse_last_batch_number(previous) < _parse_first_batch_number(name)
            ] + [name]
        last_compacted = max(map(_parse_last_batch_number, compactions), default=-1)
        recent_commits = [
            name
            for name in self._files.names(f"{generation_path}/commits")
            if _parse_last_batch_number(name) > last_compacted
        ]
        batch_folders = set(self._files.names(f"{generation_path}/{table}"))
        return [
            Batch(generation_path, name)
            for name in compactions + recent_commits
            if f"batch={name}" in batch_folders
        ]

    def _scan(self, table: str, batches: list[Batch]) -> DataFrame:
        spec = self.specs[table]
        if not batches:
            return create_metadata_df(self.spark, [], get_stored_schema(spec))
        reader = self.spark.read.schema(get_stored_schema(spec))
        folders = [literally(batch.folder(table)) for batch in batches]
        if spec.partition_by:
            return (
                reader.option("basePath", f"{batches[0].home}/{table}")
                .parquet(*folders)
                .drop("batch")
            )
        return reader.parquet(*folders, recursiveFileLookup=True)

    def _files_of(self, table: str, batches: list[Batch]) -> list[RawFile]:
        files = (
            file
            for batch in batches
            for file in list_files(self.spark, batch.folder(table))
        )
        return [file for file in files if file.name.endswith(".parquet")]

    def _compacted_file_count(self, files: list[RawFile]) -> int:
        """Choose a file count that favors large files but splits small tables across cores, up to the input count."""
        sizes = [file.size for file in files]
        bytes_per_core = sum(sizes) / self.spark.sparkContext.defaultParallelism
        target_file_bytes = min(_MAX_FILE_BYTES, max(_MIN_FILE_BYTES, bytes_per_core))
        return max(1, min(len(sizes), math.ceil(sum(sizes) / target_file_bytes)))


def _generate_batch_name(number: int) -> str:
    """Generate a name that sorts by batch number, then by attempt timestamp."""
    return f"{number:012d}-{time.time_ns():x}"


def _parse_first_batch_number(name: str) -> int:
    """Return the first batch number covered by a batch or compaction name."""
    return int(name.partition(_RANGE_SEPARATOR)[2] or _parse_last_batch_number(name))


def _parse_last_batch_number(name: str) -> int:
    return int(name.partition("-")[0])
