"""Byte-level file access on executors, for formats that Spark's readers cannot validate per file.

Spark's ``binaryFile`` source skips empty and hidden files and loads each file into memory, with a 2 GiB limit.
Arrow's file systems list every file and support streaming reads.
"""

import io
import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from quayside.sources.filesystem import FileSystem

_QUALIFIED_PATH = re.compile(r"(\w+):(?://([^/]*))?(.*)", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_BUFFER_BYTES = 1 << 20
_WORK_PER_FILE = 16 << 10
_COMPRESSION_RATIO = 5

# Cache remote store connections to avoid repeating network calls for every file.
_connections: dict[str, tuple[arrow_fs.FileSystem, str]] = {}


class StorageError(Exception):
    """A storage operation failed. Unlike corrupt content, this should fail the task so that Spark retries it."""


class RawFile(NamedTuple):
    """A file's full path, its path relative to the listed directory, and its size."""

    path: str
    name: str
    size: int

    @property
    def work(self) -> int:
        """Estimated cost of parsing the file, in bytes of uncompressed text."""
        return _WORK_PER_FILE + self.size * (
            _COMPRESSION_RATIO if self.name.endswith((".gz", ".zip")) else 1
        )


def resolve_arrow_path(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and the path within it."""
    scheme, authority, fs_path = _QUALIFIED_PATH.fullmatch(path).groups()
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), fs_path
    store_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    if store_uri not in _connections:
        _connections[store_uri] = arrow_fs.FileSystem.from_uri(store_uri)
    fs, root = _connections[store_uri]
    return fs, root.rstrip("/") + fs_path


def open_file(
    path: str, start: int = 0, end: int | None = None, buffer_bytes: int = _BUFFER_BYTES
) -> io.BufferedReader:
    """Open a qualified path, optionally limited to the byte range ``[start, end)``. Failures raise ``StorageError``."""
    return io.BufferedReader(_ByteRangeReader(path, start, end), buffer_bytes)


class _ByteRangeReader(io.RawIOBase):
    def __init__(self, path: str, start: int, end: int | None):
        fs, fs_path = resolve_arrow_path(path)
        self._file = self._from_storage(fs.open_input_file, fs_path)
        self._start = start
        self._size = (self._file.size() if end is None else end) - start
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("seek before the start")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        bytes_to_read = min(len(buffer), self._size - self._position)
        data = (
            self._from_storage(
                self._file.read_at, bytes_to_read, self._start + self._position
            )
            if bytes_to_read > 0
            else b""
        )
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    @staticmethod
    def _from_storage(func: Callable, *args):
        try:
            return func(*args)
        except OSError as error:
            raise StorageError(str(error)) from error


def list_files(spark: SparkSession, directory: str) -> list[RawFile]:
    """Recursively list the files in a directory, sorted by path. Returns an empty list if it does not exist."""
    directory = FileSystem(spark, directory).qualify(directory)
    fs, fs_path = resolve_arrow_path(directory)
    file_infos = fs.get_file_info(
        arrow_fs.FileSelector(fs_path, allow_not_found=True, recursive=True)
    )
    sizes = {
        info.path[len(fs_path) :].lstrip("/"): info.size
        for info in file_infos
        if info.is_file
    }
    return sorted(
        RawFile(f"{directory}/{name}", name, size) for name, size in sizes.items()
    )


def create_metadata_df(
    spark: SparkSession, entries: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame of file metadata via Arrow, so that reading it does not start a Python worker."""
    rows = [dict(zip(schema.names, entry, strict=True)) for entry in entries]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield input rows as dicts, one at a time, for tasks in which each row represents a whole file."""
    for batch in batches:
        for row_index in range(batch.num_rows):
            yield from batch.slice(row_index, 1).to_pylist()
