"""Export a table as sorted CSV files per partition value, in the format that ``csv_scan`` reads.

Nulls are written as empty fields and empty strings are quoted, so no null sentinel is needed.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    md5,
    raise_error,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StructField, StructType

from quayside.functions.text import encode_file_name, null_to_empty
from quayside.plans.layout import MAX_NAME_BYTES, spread_by_range
from quayside.plans.sizing import estimate_write_tasks
from quayside.plans.spec import BINARY, TableSpec, quoted
from quayside.sources.csv_scan import is_csv, is_json_field, read_csv
from quayside.sources.filesystem import FileSystem
from quayside.sources.raw_files import RawFile, list_files

_PARTITION_VALUE = "_partition_value"
_DIGEST = "value_digest_"
# Leave room for the longer name of the checksum sidecar that the local file system writes for each file.
_MAX_FILE_NAME = MAX_NAME_BYTES - len("..crc")

_TIME_FORMATS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class StagedExport(NamedTuple):
    """A staged export's row count (``rows``) and its mapping of staged paths to final file names (``names``)."""

    rows: int
    names: Mapping[str, str]

    def publish(self, fs: FileSystem, folder: str) -> None:
        """Move the staged files into ``folder`` under their final names."""
        fs.make_folder(folder)
        fs.rename_all((path, f"{folder}/{name}") for path, name in self.names.items())


def export_csv(
    rows: DataFrame, folder: str, spec: TableSpec, compress: bool = True
) -> int:
    """Write ``data-<tag>-<n>.csv[.gz]`` files into an empty folder and return the row count.

    The tag is ``encode_file_name`` of the partition value: 'all' for an unpartitioned table, '' for null. Each file
    holds one partition value and retains the columns it is derived from. All partitions share a single shuffle.
    A large partition is written by multiple tasks, with file names that follow the sort order.
    """
    fs = FileSystem(rows.sparkSession, folder)
    if fs.names(folder):
        raise FileExistsError(f"{folder} is not empty")
    with fs.staging(folder) as staging:
        staged = stage_csv(rows, f"{staging}/parts", spec, compress)
        staged.publish(fs, folder)
    return staged.rows


def stage_csv(
    rows: DataFrame, staging: str, spec: TableSpec, compress: bool
) -> StagedExport:
    """Write the files for ``export_csv`` to a new staging folder, partitioned by a hash of the partition value."""
    sort_keys = [expr(key) for key in spec.sort_by]
    keyed_df = spec.stored_columns(rows).withColumn(
        _PARTITION_VALUE, build_partition_value(spec)
    )
    if spec.partition_by or sort_keys:
        keyed_df = spread_by_range(
            keyed_df, [_PARTITION_VALUE, *sort_keys], estimate_write_tasks(rows)
        )
    observation = Observation()
    observed_df = keyed_df.observe(
        observation,
        count("*").alias("rows"),
        transform(collect_set(_PARTITION_VALUE), _build_naming_info).alias("tags"),
    )
    sorted_df = observed_df.withColumn(
        _DIGEST, md5(_PARTITION_VALUE)
    ).sortWithinPartitions(_DIGEST, *sort_keys)
    writer = (
        sorted_df.drop(_PARTITION_VALUE)
        .withColumns(_encode_special_fields(spec.schema))
        .write.options(**_DIALECT, **_TIME_FORMATS)
    )
    writer.partitionBy(_DIGEST).csv(staging, compression="gzip" if compress else "none")
    tags_by_digest = {info.digest: info for info in observation.get["tags"]}
    return StagedExport(
        observation.get["rows"],
        dict(
            _resolve_file_names(list_files(rows.sparkSession, staging), tags_by_digest)
        ),
    )


def build_partition_value(spec: TableSpec) -> Column:
    """Build the string expression that assigns each row to an export partition."""
    return (
        null_to_empty(expr(spec.partition_by).cast("string"))
        if spec.partition_by
        else lit("all")
    )


def compute_export_stats(
    spark: SparkSession,
    folder: str,
    spec: TableSpec,
    columns: Sequence[str] = (),
    **aggs: Column,
) -> DataFrame:
    """Read an export and return ``tag``, ``row_count`` and any aggregates over ``columns`` per ``partition_value``."""
    # Prune to the columns that are aggregated or that the partition expression may reference.
    partition_expr = (spec.partition_by or "").lower()
    required_columns = [
        name
        for name in spec.schema.names
        if name in columns or name.lower() in partition_expr
    ]
    export_df = read_csv(
        spark,
        list(filter(is_csv, list_files(spark, folder))),
        spec.schema,
        required_columns,
    )
    stats_df = export_df.groupBy(
        build_partition_value(spec).alias("partition_value")
    ).agg(
        count("*").alias("row_count"), *(agg.alias(name) for name, agg in aggs.items())
    )
    return stats_df.select(
        "partition_value",
        encode_file_name("partition_value").alias("tag"),
        "row_count",
        *aggs,
    )


def _build_naming_info(value: Column) -> Column:
    """Build a struct with a partition value's digest, its file name tag and a flag for possible tag collisions."""
    return struct(
        md5(value).alias("digest"),
        encode_file_name(value).alias("tag"),
        value.contains("/").alias("ambiguous"),
    )


def _encode_special_fields(schema: StructType) -> dict[str, Column]:
    """Return replacement expressions for columns that Spark's CSV writer cannot handle directly."""
    encoded_columns = {
        field.name: _to_json_field(field)
        for field in schema
        if is_json_field(field.dataType)
    }
    if len(schema) == 1 and schema[0].nullable:
        # A null in a single-column table would be a blank line, which the writer silently drops.
        name = schema[0].name
        null_error = raise_error(
            f"CSV cannot hold a null in a table whose only column is {name}"
        )
        encoded_columns[name] = coalesce(
            encoded_columns.get(name, col(quoted(name))), null_error
        )
    return encoded_columns


def _to_json_field(field: StructField) -> Column:
    value = col(quoted(field.name))
    if field.dataType != BINARY:
        return to_json(value, _TIME_FORMATS)
    return when(value.isNotNull(), btrim(to_json(array(value)), lit("[]")))


def _resolve_file_names(
    part_files: Sequence[RawFile], tags_by_digest: Mapping[str, Row]
) -> Iterator[tuple[str, str]]:
    """Map Spark's ``<column>=<digest>/part-<task>-...`` files to final names. Task order matches the sort order.

    Tags are truncated only if the name would be too long. Truncated or ambiguous tags get a short digest suffix.
    """

    def get_sort_key(part_file: RawFile) -> tuple:
        folder, name = part_file.name.split("/")
        return folder, int(name.split("-")[1]), name

    file_counts: Counter[str] = Counter()
    for part_file in sorted(filter(is_csv, part_files), key=get_sort_key):
        digest, tag, is_ambiguous = tags_by_digest[
            part_file.name.partition("/")[0].partition("=")[2]
        ]
        stem = f"data-{tag}"
        suffix = f"-{file_counts[digest]:06d}{'.csv.gz' if part_file.name.endswith('.gz') else '.csv'}"
        if is_ambiguous or len(stem + suffix) > _MAX_FILE_NAME:
            suffix = f"@{digest[:16]}{suffix}"
        file_counts[digest] += 1
        yield part_file.path, stem[: _MAX_FILE_NAME - len(suffix)] + suffix
