"""Parse a CSV stream into typed Arrow batches. This code runs on executors.

Spark's CSV reader maps columns by position and handles malformed data row by row. Files from many sources need
their columns mapped by each file's own header, and must be accepted or rejected as a whole.
"""

import codecs
import csv
import io
import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv as arrow_csv

BLOCK_BYTES = 4 << 20
# Neither Arrow nor Spark can hold a value of twice this size.
MAX_RECORD_BYTES = 1 << 30

_QUOTE = ord('"')
_VALID_QUOTE_NEIGHBORS = list(b',\r\n"')


class MalformedCsvError(ValueError):
    """The file's content is invalid, so retrying the read will not help."""


class RecordTooLargeError(Exception):
    """A record is too large for a task. It may still be valid, so this fails the job instead of rejecting the file."""


def read_header(stream: io.BufferedIOBase) -> list[str]:
    """Consume the entire header and return its column names, or an empty list if the stream is empty."""
    record = _read_to_record_boundary(
        stream.readline(BLOCK_BYTES).removeprefix(codecs.BOM_UTF8), stream
    )[1:]
    try:
        return next(csv.reader([record.decode()]))
    except (UnicodeDecodeError, csv.Error) as error:
        raise MalformedCsvError(f"unreadable header: {error}") from error


def iter_record_blocks(stream: io.BufferedIOBase) -> Iterator[bytes]:
    """Yield the rest of a stream as blocks of complete records for ``parse_block``. Always yields at least one."""
    yield _read_to_record_boundary(stream.read(BLOCK_BYTES), stream)
    while chunk := stream.read(BLOCK_BYTES):
        yield _read_to_record_boundary(chunk, stream)


def parse_block(
    block: bytes, header: Sequence[str], selected_columns: Sequence[str] | None = None
) -> list[pa.RecordBatch]:
    """Parse a block into batches of string columns. An empty field is null if unquoted and '' if quoted.

    Only ``selected_columns`` are returned, in that order; any missing from the header are null.
    """
    if len(set(header)) < len(header):
        raise MalformedCsvError("the header names a column twice")
    if len(block) == 1:
        return []
    if not header or (len(header) > 1 and _has_blank_line(block)):
        raise MalformedCsvError("a line is blank")
    columns = list(header if selected_columns is None else selected_columns) or list(
        header[:1]
    )
    read_options = arrow_csv.ReadOptions(
        column_names=header, block_size=len(block) + 1, use_threads=False, skip_rows=1
    )
    parse_options = arrow_csv.ParseOptions(
        newlines_in_values=True, ignore_empty_lines=False
    )
    convert_options = arrow_csv.ConvertOptions(
        column_types=dict.fromkeys(columns, pa.string()),
        include_columns=columns,
        include_missing_columns=True,
        null_values=[""],
        strings_can_be_null=True,
        quoted_strings_can_be_null=False,
    )
    try:
        return arrow_csv.read_csv(
            pa.py_buffer(block), read_options, parse_options, convert_options
        ).to_batches()
    except pa.ArrowInvalid as error:
        raise MalformedCsvError(str(error)) from error


def reject_unknown_columns(header: Iterable[str], known: Iterable[str]) -> None:
    """Raise if the header has columns that are not in the table, because their values would be lost."""
    if unknown := set(header).difference(known):
        raise MalformedCsvError(f"unknown columns: {', '.join(sorted(unknown))}")


def _read_to_record_boundary(prefix: bytes, stream: io.BufferedIOBase) -> bytes:
    """Extend ``prefix`` by reading up to the next unquoted newline.

    A newline is prepended to the result so that Arrow does not mistake the leading data bytes for a byte order mark.
    """
    chunks = [b"\n", prefix]
    quote_count = prefix.count(b'"')
    bytes_read = 0
    chunk = prefix
    while (quote_count % 2 or not chunk.endswith(b"\n")) and (
        chunk := stream.readline(BLOCK_BYTES)
    ):
        quote_count = quote_count + chunk.count(b'"')
        bytes_read = bytes_read + len(chunk)
        if bytes_read <= MAX_RECORD_BYTES:
            chunks.append(chunk)
    block = b"".join(chunks)
    if quote_count and _has_stray_quote(block):
        raise MalformedCsvError("a quote stands inside a field")
    if quote_count % 2:
        raise MalformedCsvError("a quote is never closed")
    if bytes_read > MAX_RECORD_BYTES:
        raise RecordTooLargeError(
            f"a record has over {bytes_read} bytes, and at most {MAX_RECORD_BYTES} can be read"
        )
    return block


def _has_stray_quote(block: bytes) -> bool:
    """Check for an opening or closing quote that is neither at a field boundary nor part of an escaped pair. Arrow
    would treat it as literal text, while record boundary detection would count it."""
    data = np.frombuffer(block, np.uint8)
    quote_offsets = np.flatnonzero(data == _QUOTE)
    neighbor_offsets = np.concatenate([quote_offsets[::2] - 1, quote_offsets[1::2] + 1])
    return not np.isin(
        data.take(neighbor_offsets, mode="clip"), _VALID_QUOTE_NEIGHBORS
    ).all()


def _has_blank_line(block: bytes) -> bool:
    """Check for an unquoted blank line. It is a single-field record, but Arrow would pad it to the column count."""
    quote_count = position = 0
    for match in re.finditer(rb"\n\r?\n", block):
        quote_count += block.count(b'"', position, match.start())
        position = match.start()
        if quote_count % 2 == 0:
            return True
    return False


def cast_columns(batch: pa.RecordBatch, schema: pa.Schema) -> list[pa.Array]:
    """Select the schema's columns from a batch of strings and cast them to their declared types."""
    return [_cast_column(batch[field.name], field) for field in schema]


def _cast_column(strings: pa.Array, field: pa.Field) -> pa.Array:
    if field.type == pa.string():
        return strings
    if strings.null_count == len(strings):
        return pa.nulls(len(strings), field.type)
    try:
        try:
            values = strings.cast(field.type)
        except pa.ArrowInvalid:
            values = _normalize_text(strings, field.type).cast(field.type)
    except pa.ArrowInvalid as error:
        raise MalformedCsvError(f"{field.name}: {error}") from error
    if (
        pa.types.is_integer(field.type)
        and b"x" in strings.buffers()[-1].to_pybytes().lower()
    ):
        raise MalformedCsvError(f"{field.name}: a number is not decimal")
    if pa.types.is_floating(field.type):
        inf_strings = strings.filter(pc.is_inf(values))
        if (
            len(inf_strings)
            and pc.any(pc.match_substring_regex(inf_strings, "[0-9]")).as_py()
        ):
            raise MalformedCsvError(
                f"{field.name}: a number is too large for {field.type}"
            )
    return values


def _normalize_text(strings: pa.Array, data_type: pa.DataType) -> pa.Array:
    """Normalize formats that Arrow rejects: alternative null markers, a leading plus, UTC timestamps without 'Z'."""
    strings = pc.if_else(pc.is_in(strings, pa.array(["", "\\N"])), None, strings)
    if pa.types.is_timestamp(data_type) and data_type.tz:
        return pc.replace_substring_regex(strings, "^(.{10}[ T][0-9:.]+)$", r"\1Z")
    return pc.replace_substring_regex(strings, r"^\+([0-9])", r"\1")


def append_constant_columns(
    columns: Sequence[pa.Array], num_rows: int, constants: Sequence, schema: pa.Schema
) -> pa.RecordBatch:
    """Build a batch from ``columns``, followed by one constant column for each value in ``constants``."""
    constant_types = schema.types[len(columns) :]
    constant_columns = [
        pa.repeat(pa.scalar(value, data_type), num_rows)
        for value, data_type in zip(constants, constant_types, strict=True)
    ]
    return pa.RecordBatch.from_arrays([*columns, *constant_columns], schema=schema)


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate tiny batches from small files, since each batch has a fixed conversion and transfer overhead."""
    buffered_batches, buffered_bytes = [], 0
    for batch in batches:
        buffered_batches.append(batch)
        buffered_bytes += batch.get_total_buffer_size()
        if buffered_bytes >= BLOCK_BYTES:
            yield pa.concat_batches(buffered_batches)
            buffered_batches, buffered_bytes = [], 0
    if buffered_batches:
        yield pa.concat_batches(buffered_batches)
