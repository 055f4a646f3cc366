"""Read ZIP archives containing one CSV file each: extract once, then parse the records or infer the schema.

``archives_df`` has one row per archive, with either its bytes in ``content`` or its fully qualified ``path`` and
``size``. Other columns are passed through to the output.

An archive is only fully validated after its last byte is read, so errors are emitted with the records, in
``objection``. The error ``status`` is the first that applies: 'bad_archive' if the ZIP is corrupt or fails a checksum;
'no_csv' unless exactly one member's name ends in .csv; 'bad_csv' if a record's field count differs from the header's,
or a column or value does not match the schema. If an archive has several errors, the one that sorts first is reported.
"""

import io
import lzma
import struct
import zipfile
import zlib
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import ArrayType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from quayside.plans.sizing import get_shuffle_partitions
from quayside.plans.spec import BIGINT, BINARY, STRING, nullable_schema
from quayside.sources.csv_pieces import piece_bytes
from quayside.sources.csv_records import (
    MalformedCsvError,
    parse_block,
    read_header,
    coalesce_batches,
    iter_record_blocks,
    reject_unknown_columns,
    cast_columns,
    append_constant_columns,
)
from quayside.sources.raw_files import iter_rows, open_file

USABLE = "usable"
BAD_ARCHIVE = "bad_archive"
NO_CSV = "no_csv"
BAD_CSV = "bad_csv"

_ERROR_SCHEMA = nullable_schema(status=STRING, detail=STRING)
_BLOCK_SCHEMA = nullable_schema(
    header=ArrayType(STRING), block=BINARY, objection=_ERROR_SCHEMA
)
_VALUE_COUNTS_SCHEMA = nullable_schema(
    column_name=STRING, value=STRING, archive=BIGINT, times=BIGINT
)

# Exceptions the standard library raises for different kinds of archive corruption.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_INTEGER_PATTERN = "-?(?:0|[1-9][0-9]{0,17})"


def unpack(archives_df: DataFrame) -> DataFrame:
    """Extract archives into blocks of complete records, each with a lowercase ``header`` and an ``archive`` ID.

    Each archive is streamed by a single task. Blocks from large archives are then repartitioned across all tasks.
    """
    small_archives_df, large_archive_blocks_df = _distribute_large_archives(archives_df)
    return _blocks(small_archives_df).union(large_archive_blocks_df)


def _distribute_large_archives(archives_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign archive IDs, then return the unextracted small archives and the repartitioned blocks of large ones."""
    indexed_df = archives_df.withColumn("archive", monotonically_increasing_id())
    size = length("content") if "content" in archives_df.columns else col("size")
    is_large = size > piece_bytes(archives_df.sparkSession)
    blocks_df = _blocks(
        indexed_df.where(is_large).withColumn("archive", -1 - col("archive"))
    )
    return indexed_df.where(~is_large), blocks_df.repartition(
        get_shuffle_partitions(archives_df.sparkSession)
    )


def _blocks(indexed_df: DataFrame) -> DataFrame:
    output_schema = StructType(
        [*indexed_df.drop("content", "path", "size").schema, *_BLOCK_SCHEMA]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def extract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return coalesce_batches(
            pa.RecordBatch.from_pylist([part], arrow_schema)
            for part in _extract_archives(batches)
        )

    return indexed_df.mapInArrow(extract_blocks, output_schema)


def parse_blocks(blocks_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse blocks into ``record`` structs, matching column names case-insensitively. Missing columns are null.

    A row with an error in ``objection`` holds no record, and all other rows from that archive must be discarded.
    """
    passthrough_schema = blocks_df.drop(*_BLOCK_SCHEMA.names).schema
    output_schema = StructType(
        [
            *nullable_schema(record=schema.toNullable(), objection=_ERROR_SCHEMA),
            *passthrough_schema,
        ]
    )
    arrow_schema = to_arrow_schema(output_schema)
    fields = list(arrow_schema.field("record").type)
    csv_schema = pa.schema(field.with_name(field.name.lower()) for field in fields)

    def parse_records(part: dict) -> list[tuple[pa.Array, dict | None]]:
        error = part["objection"]
        if not error:
            try:
                reject_unknown_columns(part["header"], csv_schema.names)
                raw_batches = parse_block(
                    part["block"], part["header"], csv_schema.names
                )
                return [
                    (
                        pa.StructArray.from_arrays(
                            cast_columns(batch, csv_schema), fields=fields
                        ),
                        None,
                    )
                    for batch in raw_batches
                ]
            except MalformedCsvError as exc:
                error = _make_error(BAD_CSV, exc)
        return [(pa.nulls(1, pa.struct(fields)), error)]

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in iter_rows(batches):
            for records, error in parse_records(part):
                yield append_constant_columns(
                    [records],
                    len(records),
                    [error, *map(part.get, passthrough_schema.names)],
                    arrow_schema,
                )

    return blocks_df.mapInArrow(
        lambda batches: coalesce_batches(parse_batches(batches)), output_schema
    )


def check_archives(archives_df: DataFrame, schema: StructType) -> DataFrame:
    """Validate archives without writing, returning ``status`` with a ``records`` count or an error ``detail``.

    Usable archives with no records are omitted.
    """
    parsed_df = parse_blocks(unpack(archives_df), schema).drop("record")
    by_archive = parsed_df.groupBy(parsed_df.drop("objection").columns)
    summary_df = by_archive.agg(
        F.min("objection").alias("objection"), count("*").alias("records")
    )
    return summary_df.select(
        *parsed_df.drop("objection", "archive").columns,
        coalesce("objection.status", lit(USABLE)).alias("status"),
        when(isnull("objection"), col("records")).otherwise(0).alias("records"),
        coalesce("objection.detail", lit("")).alias("detail"),
    )


def infer_schema(archives_df: DataFrame) -> DataFrame:
    """Infer column types directly from archives, with the same output as ``infer_columns``.

    The worker that extracts a small archive also counts its values, one block at a time. A separate worker would
    receive the uncompressed text of thousands of archives at once.
    """
    small_archives_df, large_archive_blocks_df = _distribute_large_archives(archives_df)
    small_archive_counts_df = small_archives_df.mapInArrow(
        lambda batches: _count_values(_extract_archives(batches)), _VALUE_COUNTS_SCHEMA
    )
    return _infer_column_types(
        small_archive_counts_df.union(_compute_value_counts(large_archive_blocks_df))
    )


def infer_columns(blocks_df: DataFrame) -> DataFrame:
    """Return the ``inferred_type`` and the ``filled`` and ``blank`` counts per ``column_name`` in usable archives.

    The type is the first of bigint, double, date and string that matches every non-empty value, without sampling.
    Numbers with a leading zero are treated as codes, such as clock times, and remain strings.
    """
    return _infer_column_types(_compute_value_counts(blocks_df))


def _compute_value_counts(blocks_df: DataFrame) -> DataFrame:
    projected_df = blocks_df.select("archive", *_BLOCK_SCHEMA.names)
    return projected_df.mapInArrow(
        lambda batches: _count_values(iter_rows(batches)), _VALUE_COUNTS_SCHEMA
    )


def _infer_column_types(value_counts_df: DataFrame) -> DataFrame:
    value = col("value")
    is_non_empty = coalesce(value != "", lit(False))
    is_date = value.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    type_checks = {
        "bigint": value.rlike(rf"\A{_INTEGER_PATTERN}\z"),
        "double": value.rlike(rf"\A{_INTEGER_PATTERN}(?:\.[0-9]+)?\z"),
        "date": when(is_date, value.try_cast("date")).isNotNull(),
    }
    archive_stats_df = value_counts_df.groupBy("archive", "column_name").agg(
        F.sum(when(is_non_empty, col("times")).otherwise(0)).alias("filled"),
        F.sum(when(is_non_empty, 0).otherwise(col("times"))).alias("blank"),
        *(
            bool_and(when(is_non_empty, check)).alias(type_name)
            for type_name, check in type_checks.items()
        ),
    )
    is_usable = bool_and(isnotnull("column_name")).over(Window.partitionBy("archive"))
    column_stats_df = (
        archive_stats_df.withColumn("usable", is_usable)
        .where("usable")
        .groupBy("column_name")
        .agg(
            *(F.sum(name).alias(name) for name in ("filled", "blank")),
            *(bool_and(t).alias(t) for t in type_checks),
        )
    )
    inferred_type = coalesce(
        *(when(col(type_name), type_name) for type_name in type_checks), lit("string")
    )
    return column_stats_df.select(
        "column_name", inferred_type.alias("inferred_type"), "filled", "blank"
    )


def _make_error(status: str, reason: Exception | str) -> dict:
    return {"status": status, "detail": str(reason) or type(reason).__name__}


def _extract_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    defaults = dict.fromkeys(_BLOCK_SCHEMA.names)
    return (
        archive | defaults | part
        for archive in iter_rows(batches)
        for part in _extract_archive(archive)
    )


def _extract_archive(archive: dict) -> Iterator[dict]:
    """Yield an archive's blocks and errors. Every member is read in full because checksums are verified at EOF."""
    try:
        with (
            io.BytesIO(archive["content"])
            if "content" in archive
            else open_file(archive["path"])
        ) as file:
            zip_file = zipfile.ZipFile(file)
            csv_members = [
                member
                for member in zip_file.infolist()
                if member.filename.endswith(".csv")
            ]
            for member in zip_file.infolist():
                with zip_file.open(member) as stream:
                    if csv_members == [member]:
                        yield from _read_csv_blocks(stream)
                    deque(iter(lambda: stream.read(1 << 20), b""), maxlen=0)
            if len(csv_members) != 1:
                yield {
                    "objection": _make_error(
                        NO_CSV, f"{len(csv_members)} members end in .csv"
                    )
                }
    except _CORRUPTION_ERRORS as exc:
        yield {"objection": _make_error(BAD_ARCHIVE, exc)}


def _read_csv_blocks(stream: io.BufferedIOBase) -> Iterator[dict]:
    try:
        header = [name.lower() for name in read_header(stream)]
        for block in iter_record_blocks(stream):
            yield {"header": header, "block": block}
    except MalformedCsvError as exc:
        yield {"objection": _make_error(BAD_CSV, exc)}


def _count_values(parts: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate records into value counts. Most columns have low cardinality, so few values need type checks."""
    for batch in coalesce_batches(map(_unpivot_block, parts)):
        counts = (
            pa.table(batch)
            .group_by(_VALUE_COUNTS_SCHEMA.names[:-1], use_threads=False)
            .aggregate([("times", "sum")])
        )
        yield from counts.rename_columns(_VALUE_COUNTS_SCHEMA.names).to_batches()


def _unpivot_block(part: dict) -> pa.RecordBatch:
    """Unpivot a block to one row per field, plus a zero-count row per column. A null column name marks an error."""
    try:
        raw_batches = (
            [] if part["objection"] else parse_block(part["block"], part["header"])
        )
        header = [None] if part["objection"] else part["header"]
    except MalformedCsvError:
        raw_batches, header = [], [None]
    column_indices = np.concatenate(
        [
            np.repeat(np.arange(len(header)), num_rows)
            for num_rows in [1, *map(len, raw_batches)]
        ]
    )
    values = pa.concat_arrays(
        [
            pa.nulls(len(header), pa.string()),
            *(c for batch in raw_batches for c in batch.columns),
        ]
    )
    counts = (np.arange(len(column_indices)) >= len(header)).astype(np.int64)
    columns = [
        pa.array(header, pa.string()).take(column_indices),
        values,
        np.full(len(column_indices), part["archive"]),
        counts,
    ]
    return pa.record_batch(columns, _VALUE_COUNTS_SCHEMA.names)
