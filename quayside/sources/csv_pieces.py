"""Split large CSV files at record boundaries so that Spark can parse them in parallel.

Quoted fields may contain newlines, so Spark reads multiline CSV one file per task. In RFC 4180, however, a newline
ends a record if and only if an even number of quotes precede it. One cheap parallel pass counts the quotes in each
byte range of a file, and a cumulative sum over the ranges locates the first record in each.

Gzip is not splittable. A large gzip file is decompressed once, and each of its record blocks becomes a split.
"""

import gzip
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lead, least, when
from pyspark.sql.types import ArrayType
from pyspark.sql.pandas.types import to_arrow_schema

from quayside.plans.combine import union_all
from quayside.plans.sizing import MIN_TASK_WORK, estimate_task_count
from quayside.plans.spec import BIGINT, BINARY, STRING, nullable_schema
from quayside.sources.csv_records import (
    MalformedCsvError,
    read_header,
    iter_record_blocks,
)
from quayside.sources.raw_files import RawFile, iter_rows, create_metadata_df, open_file

SPLIT_BYTES_SETTING = "spark.quayside.csv.pieceBytes"
CORRUPTION_ERRORS = (MalformedCsvError, gzip.BadGzipFile, EOFError, zlib.error)

_DEFAULT_SPLIT_BYTES = 32 << 20

_BYTE_RANGE_FIELDS = {"path": STRING, "name": STRING, "start": BIGINT, "end": BIGINT}
_QUOTE_COUNTS_SCHEMA = nullable_schema(
    **_BYTE_RANGE_FIELDS, quotes=BIGINT, cut_if_even=BIGINT, cut_if_odd=BIGINT
)
_DECOMPRESSED_SCHEMA = nullable_schema(
    name=STRING, header=ArrayType(STRING), block=BINARY, error=STRING
)


def piece_bytes(spark: SparkSession) -> int:
    """Return the size in bytes above which a file is always split across tasks."""
    return int(spark.conf.get(SPLIT_BYTES_SETTING, str(_DEFAULT_SPLIT_BYTES)))


def plan_splits(spark: SparkSession, files: Sequence[RawFile]) -> DataFrame:
    """Return splits for ``read_split_blocks`` that cover every record exactly once, each with its file's ``name``."""
    total_work = sum(file.work for file in files)
    num_tasks = estimate_task_count(spark, total_work)
    split_bytes = min(piece_bytes(spark), max(MIN_TASK_WORK, total_work // num_tasks))

    def create_file_splits(subset: list[RawFile]) -> DataFrame:
        return create_metadata_df(
            spark,
            ((file.path, file.name, 0, file.size) for file in subset),
            nullable_schema(**_BYTE_RANGE_FIELDS),
        )

    split_dfs = [
        create_file_splits([file for file in files if file.size <= split_bytes])
    ]
    if plain_files := [
        file
        for file in files
        if file.size > split_bytes and not file.name.endswith(".gz")
    ]:
        split_dfs.append(
            _cut(
                _split_byte_ranges(create_file_splits(plain_files), split_bytes)
                .repartition(num_tasks)
                .mapInArrow(_count_quotes, _QUOTE_COUNTS_SCHEMA)
            )
        )
    if gzip_files := [
        file for file in files if file.size > split_bytes and file.name.endswith(".gz")
    ]:
        split_dfs.append(
            create_file_splits(gzip_files).mapInArrow(
                _decompress_files, _DECOMPRESSED_SCHEMA
            )
        )
    return union_all(split_dfs).repartition(num_tasks)


def read_split_blocks(split: dict) -> Iterator[tuple[list[str], bytes]]:
    """Yield a (file header, record block) pair for each block in a split."""
    if split.get("error"):
        raise MalformedCsvError(split["error"])
    if split.get("block"):
        yield split["header"], split["block"]
        return
    with open_file(split["path"], split["start"], split["end"]) as raw_stream:
        stream = (
            gzip.GzipFile(fileobj=raw_stream)
            if split["name"].endswith(".gz")
            else raw_stream
        )
        if split["start"]:
            with open_file(split["path"], 0, split["start"]) as header_stream:
                header = read_header(header_stream)
        else:
            header = read_header(stream)
        for block in iter_record_blocks(stream):
            yield header, block


def _decompress_files(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    output_schema = to_arrow_schema(_DECOMPRESSED_SCHEMA)
    for file in iter_rows(files):
        try:
            for header, block in read_split_blocks(file):
                yield pa.RecordBatch.from_pylist(
                    [file | {"header": header, "block": block}], output_schema
                )
        except CORRUPTION_ERRORS as error:
            yield pa.RecordBatch.from_pylist(
                [file | {"error": str(error)}], output_schema
            )


def _split_byte_ranges(files: DataFrame, split_bytes: int) -> DataFrame:
    offsets_df = files.withColumn(
        "start", expr(f"explode(sequence(0L, `end` - 1, {split_bytes}L))")
    )
    return offsets_df.withColumn("end", least("end", col("start") + split_bytes))


def _cut(stretches: DataFrame) -> DataFrame:
    offset_window = Window.partitionBy("path").orderBy("start")
    preceding_quotes = F.sum("quotes").over(offset_window) - col("quotes")
    record_start = (
        when(col("start") == 0, 0)
        .when(preceding_quotes % 2 == 0, col("cut_if_even"))
        .otherwise(col("cut_if_odd"))
    )
    file_size = F.max("end").over(Window.partitionBy("path"))
    boundaries_df = stretches.withColumns(
        {"start": record_start, "end": file_size}
    ).where("start IS NOT NULL")
    return boundaries_df.withColumn(
        "end", coalesce(lead("start").over(offset_window), "end")
    ).select(*_BYTE_RANGE_FIELDS)


def _count_quotes(stretches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the quotes in each byte range and find its first record boundary for both parities of preceding quotes."""
    for byte_range in iter_rows(stretches):
        with open_file(
            byte_range["path"], byte_range["start"], byte_range["end"]
        ) as stream:
            data = np.frombuffer(stream.read(), np.uint8)
        quote_offsets = np.flatnonzero(data == ord('"'))
        newline_offsets = np.flatnonzero(data == ord("\n"))
        parity = np.searchsorted(quote_offsets, newline_offsets) % 2
        for name, record_ends in (
            ("cut_if_even", newline_offsets[parity == 0]),
            ("cut_if_odd", newline_offsets[parity == 1]),
        ):
            byte_range[name] = (
                byte_range["start"] + int(record_ends[0]) + 1
                if len(record_ends)
                else None
            )
        yield pa.RecordBatch.from_pylist(
            [{**byte_range, "quotes": len(quote_offsets)}],
            to_arrow_schema(_QUOTE_COUNTS_SCHEMA),
        )
