"""Read plain and gzip CSV files as typed rows, mapping each file's columns by its header.

Files are UTF-8 and follow RFC 4180. Empty fields and missing columns are null, or the type's default for
non-nullable columns. Array, map, struct and binary values are JSON-encoded in a single field.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    from_json,
    isnotnull,
    isnull,
    lit,
    nullif,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, MapType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from quayside.operators.lookup import join_lookup_table
from quayside.plans.conform import describe_violations, conform_to_schema
from quayside.plans.scratch import ScratchStore
from quayside.plans.spec import STRING, ColumnConstraint, nullable_schema, quoted
from quayside.sources.csv_pieces import (
    CORRUPTION_ERRORS,
    read_split_blocks,
    plan_splits,
)
from quayside.sources.csv_records import (
    parse_block,
    coalesce_batches,
    reject_unknown_columns,
    cast_columns,
    append_constant_columns,
)
from quayside.sources.raw_files import (
    RawFile,
    iter_rows,
    list_files,
    create_metadata_df,
)

_log = logging.getLogger(__name__)

FILE = "_file"

_ERROR = "_error"
_PROVENANCE_SCHEMA = nullable_schema(**{FILE: STRING, _ERROR: STRING})


class CsvScanResult(NamedTuple):
    """The ``rows`` from valid files, the number of ``failed`` files, and a ``report`` listing each ``file`` with
    its ``status`` ('loaded' or 'failed'), ``row_count`` and ``error``. After writing the rows, call
    ``release`` to delete their copy in scratch storage; the report remains readable."""

    rows: DataFrame
    failed: int
    report: DataFrame
    release: Callable[[], None]


def is_csv(file: RawFile) -> bool:
    """Return whether the file has a plain or gzip CSV extension."""
    return file.name.endswith((".csv", ".csv.gz"))


def is_json_field(data_type: DataType) -> bool:
    """Return whether values of this type are JSON-encoded because CSV cannot represent them natively."""
    return isinstance(data_type, ArrayType | MapType | StructType | BinaryType)


def scan_csv_folder(
    spark: SparkSession, directory: str, schema: StructType
) -> CsvScanResult:
    """Run ``scan_csv`` on all .csv and .csv.gz files under a directory."""
    return scan_csv(spark, list(filter(is_csv, list_files(spark, directory))), schema)


def scan_csv(
    spark: SparkSession,
    files: Sequence[RawFile],
    schema: StructType,
    limits: Sequence[ColumnConstraint] = (),
) -> CsvScanResult:
    """Read CSV files, rejecting each invalid file in full without affecting the others.

    A file is invalid if it has corrupt gzip data, an unknown column, a stray quote, a record whose field count
    differs from the header's, or a value that violates its type or the ``limits``. Validity is only known after the
    last record, so records are parsed once into scratch storage, and those from invalid files are filtered on read.
    """
    records_df = conform_to_schema(
        _read_records(spark, files, schema, schema.names),
        StructType([*schema, *_PROVENANCE_SCHEMA]),
    )
    records_df = records_df.withColumn(
        _ERROR, coalesce(_ERROR, nullif(describe_violations(limits), lit("")))
    )
    scratch = ScratchStore(spark, "csv")
    parsed = scratch.save(records_df)
    files_df = create_metadata_df(
        spark, ((file.name,) for file in files), nullable_schema(**{FILE: STRING})
    )
    counts_df = parsed.rows.selectExpr(FILE, _ERROR, "1 AS records").union(
        files_df.selectExpr(FILE, "NULL", "0")
    )
    file_stats_df = counts_df.groupBy(FILE).agg(
        F.min(_ERROR).alias("error"), F.sum("records").alias("records")
    )
    is_failed = col("status") == "failed"
    report = scratch.save(
        file_stats_df.selectExpr(
            f"{FILE} AS file",
            "IF(error IS NULL, 'loaded', 'failed') AS status",
            "IF(error IS NULL, records, 0) AS row_count",
            "coalesce(error, '') AS error",
        ),
        failed=count_if(is_failed),
    )
    valid_df = parsed.rows
    failed_count = report.measures["failed"]
    if failed_count:
        _log.warning(
            "left out %d of %d files; see the scan's report for the reasons",
            failed_count,
            len(files),
        )
        failed_files_df = report.rows.where(is_failed).select(col("file").alias(FILE))
        valid_df = join_lookup_table(
            valid_df, failed_files_df, FILE, failed_count, "left_anti"
        )
    return CsvScanResult(
        conform_to_schema(valid_df, schema),
        failed_count,
        report.rows,
        partial(scratch.discard, parsed),
    )


def read_csv(
    spark: SparkSession,
    files: Sequence[RawFile],
    schema: StructType,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read the selected ``columns`` from CSV files, adding ``_file``. Any invalid file fails the job."""
    columns = schema.names if columns is None else list(columns)
    error_message = concat_ws(": ", FILE, _ERROR)
    records_df = _read_records(spark, files, schema, columns).where(
        assert_true(isnull(_ERROR), error_message).isNull()
    )
    return conform_to_schema(
        records_df,
        StructType([*(schema[name] for name in columns), _PROVENANCE_SCHEMA[FILE]]),
    )


def _read_records(
    spark: SparkSession,
    files: Sequence[RawFile],
    schema: StructType,
    columns: list[str],
) -> DataFrame:
    """Read each record's ``columns`` and source file name. Malformed input produces a row with ``_error`` set."""
    column_types = {name: schema[name].dataType for name in columns}
    json_columns = {
        name: data_type
        for name, data_type in column_types.items()
        if is_json_field(data_type)
    }
    flat_schema = nullable_schema(
        **{**column_types, **dict.fromkeys([*json_columns, FILE, _ERROR], STRING)}
    )
    parse = partial(
        _parse_splits,
        known=frozenset(schema.names),
        output=to_arrow_schema(flat_schema),
    )
    records_df = plan_splits(spark, files).mapInArrow(
        lambda pieces: coalesce_batches(parse(pieces)), flat_schema
    )
    if not json_columns:
        return records_df
    decoded_df = records_df.withColumns(
        {
            name: _from_json_field(name, data_type)
            for name, data_type in json_columns.items()
        }
    )
    json_errors = [
        when(isnotnull(quoted(name, "misfit")), f"{name}: not JSON of its type")
        for name in json_columns
    ]
    values = {name: col(quoted(name, "value")) for name in json_columns}
    return decoded_df.withColumns({_ERROR: coalesce(_ERROR, *json_errors), **values})


def _from_json_field(name: str, data_type: DataType) -> Column:
    """Parse a JSON field wrapped in an object, because Spark cannot otherwise distinguish corrupt values from nulls."""
    wrapped = concat(lit('{"value":'), col(quoted(name)), lit("}"))
    return from_json(
        wrapped,
        nullable_schema(value=data_type, misfit=STRING),
        {"columnNameOfCorruptRecord": "misfit"},
    )


def _parse_splits(
    pieces: Iterator[pa.RecordBatch], known: frozenset[str], output: pa.Schema
) -> Iterator[pa.RecordBatch]:
    data_schema = pa.schema(list(output)[:-2])
    for split in iter_rows(pieces):
        try:
            for header, block in read_split_blocks(split):
                reject_unknown_columns(header, known)
                for batch in parse_block(block, header, data_schema.names):
                    yield append_constant_columns(
                        cast_columns(batch, data_schema),
                        batch.num_rows,
                        [split["name"], None],
                        output,
                    )
        except CORRUPTION_ERRORS as error:
            yield append_constant_columns(
                [], 1, [*[None] * len(data_schema), split["name"], str(error)], output
            )
