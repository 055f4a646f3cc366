"""Read external Parquet files, handling schema evolution, timestamp encodings, partition columns and corruption."""

import datetime as dt
from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import ArrayType, DataType, StructField, StructType
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from quayside.functions.dates import parse_timestamp
from quayside.plans.combine import union_all
from quayside.plans.spec import BIGINT, STRING, TIMESTAMP, nullable_schema, quoted
from quayside.sources.patterns import PathPattern, listing_per_core, literally
from quayside.sources.raw_files import (
    StorageError,
    resolve_arrow_path,
    iter_rows,
    create_metadata_df,
    open_file,
)

SOURCE_FILE = "source_file"

_FOOTERS_PER_TASK = 64
_FOOTER_BYTES = 64 << 10
_VERIFY_BATCH_ROWS = 1024
_NAMES_TYPE = ArrayType(STRING)
_COLUMNS_SCHEMA = nullable_schema(
    names=_NAMES_TYPE, in_nanoseconds=_NAMES_TYPE, in_text=_NAMES_TYPE
)
_FOOTER_SCHEMA = nullable_schema(
    path=STRING,
    modified=TIMESTAMP,
    row_count=BIGINT,
    columns=_COLUMNS_SCHEMA,
    error=STRING,
)


class FileColumns(NamedTuple):
    """A file's column ``names``, and which columns are stored as nanosecond timestamps or as strings."""

    names: Sequence[str] = ()
    in_nanoseconds: Sequence[str] = ()
    in_text: Sequence[str] = ()

    def odd_times(self, schema: StructType) -> frozenset[tuple[str, DataType]]:
        """Return (name, physical type) for each timestamp in the schema that Spark cannot read directly."""
        physical_types = dict.fromkeys(self.in_nanoseconds, BIGINT) | dict.fromkeys(
            self.in_text, STRING
        )
        return frozenset(
            (c.name, physical_types[c.name])
            for c in schema
            if c.dataType == TIMESTAMP and c.name in physical_types
        )


class Footer(NamedTuple):
    """A Parquet file's footer metadata, or the ``error`` that prevented reading it."""

    path: str
    modified: dt.datetime | None = None
    row_count: int | None = None
    columns: FileColumns = FileColumns()
    error: str = ""


def read_footers(spark: SparkSession, paths: Sequence[str]) -> list[Footer]:
    """Return the files' footers, sorted by path. As in Spark's own listing, small batches run on the driver.

    A storage failure does not mean a file is corrupt, so it raises ``StorageError``.
    """
    if len(paths) <= _FOOTERS_PER_TASK:
        return [_read_footer(path) for path in sorted(paths)]
    rows = _scan_footers(spark, paths).collect()
    return sorted(
        Footer(*row)._replace(columns=FileColumns(*row.columns)) for row in rows
    )


def _scan_footers(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    output_schema = to_arrow_schema(_FOOTER_SCHEMA)

    def read_footer_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            footers = [
                _read_footer(path)._asdict() for path in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(footers, output_schema)

    paths_df = create_metadata_df(spark, zip(paths), nullable_schema(path=STRING))
    return paths_df.repartition(1 + len(paths) // _FOOTERS_PER_TASK, "path").mapInArrow(
        read_footer_batches, _FOOTER_SCHEMA
    )


def _read_footer(path: str) -> Footer:
    fs, fs_path = resolve_arrow_path(path)
    try:
        file_info = fs.get_file_info(fs_path)
    except OSError as error:
        raise StorageError(str(error)) from error
    if not file_info.is_file:
        return Footer(path, error="the file is gone")
    try:
        with open_file(path, buffer_bytes=_FOOTER_BYTES) as file:
            footer = pq.read_metadata(file)
    except (OSError, pa.ArrowException) as error:
        return Footer(path, file_info.mtime, error=str(error))
    logical_types = {column.path: str(column.logical_type) for column in footer.schema}
    columns = FileColumns(
        sorted({name.partition(".")[0] for name in logical_types}),
        [
            name
            for name, logical_type in logical_types.items()
            if "nanoseconds" in logical_type
        ],
        [
            name
            for name, logical_type in logical_types.items()
            if logical_type == "String"
        ],
    )
    return Footer(path, file_info.mtime, footer.num_rows, columns)


def verify_content(spark: SparkSession, paths: Sequence[str]) -> dict[str, str]:
    """Fully decode the files on executors and return the error for each corrupt file, keyed by path.

    A storage failure fails the job instead.
    """

    def find_corrupt_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for path in (row["path"] for row in iter_rows(batches)):
            try:
                with open_file(path) as file:
                    parquet_file = pq.ParquetFile(file, page_checksum_verification=True)
                    deque(
                        parquet_file.iter_batches(
                            _VERIFY_BATCH_ROWS, use_threads=False
                        ),
                        maxlen=0,
                    )
            except (OSError, pa.ArrowException) as error:
                yield pa.record_batch({"path": [path], "error": [str(error)]})

    paths_df = create_metadata_df(spark, zip(paths), nullable_schema(path=STRING))
    return dict(
        paths_df.mapInArrow(
            find_corrupt_files, nullable_schema(path=STRING, error=STRING)
        ).collect()
    )


def read_file_schema(path: str) -> StructType:
    """Read the schema of the file at a qualified path, making all columns and nested fields nullable."""
    with open_file(path) as file:
        return from_arrow_schema(pq.read_schema(file)).toNullable()


def read_files(
    spark: SparkSession, footers: Sequence[Footer], schema: StructType
) -> DataFrame:
    """Read files with a common schema, adding each row's ``source_file`` URI.

    Columns and nested fields missing from a file are null. Nanosecond timestamps are truncated to microseconds, and
    timestamps stored as strings are parsed with ``parse_timestamp``.
    """
    path_groups = defaultdict(list)
    for footer in footers:
        path_groups[footer.columns.odd_times(schema)].append(footer.path)
    if not path_groups:
        return create_metadata_df(
            spark, [], StructType([*schema, StructField(SOURCE_FILE, STRING)])
        )
    return union_all(
        _read_file_group(spark, paths, schema, dict(type_overrides))
        for type_overrides, paths in path_groups.items()
    )


def _read_file_group(
    spark: SparkSession,
    paths: list[str],
    schema: StructType,
    type_overrides: dict,
    **options,
) -> DataFrame:
    physical_schema = StructType(
        [
            (
                StructField(c.name, type_overrides[c.name])
                if c.name in type_overrides
                else c
            )
            for c in schema
        ]
    )
    with listing_per_core(spark):
        df = (
            spark.read.schema(physical_schema)
            .options(**options)
            .parquet(*map(literally, paths))
        )
    timestamp_columns = {
        name: (
            parse_timestamp(quoted(name))
            if data_type == STRING
            else expr(f"timestamp_micros({quoted(name)} DIV 1000)")
        )
        for name, data_type in type_overrides.items()
    }
    return df.withColumns(
        {**timestamp_columns, SOURCE_FILE: col("_metadata.file_path")}
    )


def scan_pattern(
    spark: SparkSession,
    pattern: str,
    schema: StructType | None = None,
    where: Column | str = "true",
) -> DataFrame:
    """Read all files matching a ``PathPattern``, as ``read_files`` does. Raises if no file matches.

    Directories named ``<column>=<value>`` become partition columns, unless the files already contain all of them.
    Filtering on these columns, via ``where`` or on the result, prunes partitions. If no schema is given, it is read
    from the last path, which is the newest file in a date-partitioned layout.
    """
    path_pattern = PathPattern(spark, pattern)
    paths = path_pattern.files()
    if not paths:
        raise FileNotFoundError(f"no file matches {pattern}")
    schema = read_file_schema(paths[-1]) if schema is None else schema
    column_sets = _get_distinct_column_sets(spark, paths)
    partition_keys = {
        directory.partition("=")[0]
        for directory in paths[-1][len(path_pattern.base) :].split("/")[:-1]
        if "=" in directory
    }
    discover_partitions = any(
        not partition_keys.issubset(columns.names)
        for columns in column_sets
        if columns.names
    )
    options = (
        {"basePath": path_pattern.base}
        if discover_partitions
        else {"recursiveFileLookup": True}
    )

    path_groups = {
        columns.odd_times(schema): (
            [path_pattern.literal] if path_pattern.literal else paths
        )
        for columns in column_sets
    }
    if len(path_groups) > 1:
        footers = read_footers(spark, paths)
        path_groups = {
            type_overrides: [
                footer.path
                for footer in footers
                if footer.columns.odd_times(schema) == type_overrides
            ]
            for type_overrides in path_groups
        }
    group_dfs = (
        _read_file_group(spark, group_paths, schema, dict(type_overrides), **options)
        for type_overrides, group_paths in path_groups.items()
    )
    return union_all(group_dfs).where(where)


def _get_distinct_column_sets(
    spark: SparkSession, paths: Sequence[str]
) -> list[FileColumns]:
    """Return the column sets found in the files. The result stays small regardless of the file count."""
    if len(paths) <= _FOOTERS_PER_TASK:
        return [footer.columns for footer in read_footers(spark, paths)]
    return [
        FileColumns(*row)
        for row in _scan_footers(spark, paths).select("columns.*").distinct().collect()
    ]


def build_file_inventory(spark: SparkSession, pattern: str) -> DataFrame:
    """Return each matching file's ``path``, ``modified`` and ``row_count``; ``is_first`` flags the smallest path.

    Metadata that cannot be read is null.
    """
    paths = PathPattern(spark, pattern).files()
    is_first = col("path") == min(paths, default="")
    return _scan_footers(spark, paths).select(
        "path", "modified", "row_count", is_first.alias("is_first")
    )
