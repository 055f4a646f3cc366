"""Manage directories, renames and small metadata files on any file system that Spark is configured for."""

import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

# Object store calls are slow but independent, so large batches run in a thread pool.
_MAX_THREADS = 16
_CALLS_PER_THREAD = 32


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self._made: set[str] = set()

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        """Return whether the path is a directory."""
        return self._fs.isDirectory(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, excluding those Spark hides. A missing directory is empty."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        with closing(self._fs.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, path: str, text: str) -> None:
        """Write text to a new file, creating parent directories. Fails if the file already exists."""
        with closing(self._fs.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Move a file or directory. The target must not exist, but its parent directory must."""
        destination = self._path(target)
        if self._fs.exists(destination):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    def rename_all(self, moves: Iterable[tuple[str, str]]) -> None:
        """Call ``rename`` for each (source, target) pair."""
        moves = list(moves)
        with ThreadPoolExecutor(
            min(_MAX_THREADS, 1 + len(moves) // _CALLS_PER_THREAD)
        ) as pool:
            list(pool.map(lambda move: self.rename(*move), moves))

    def make_temporary(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        temp_dir = self._make_new(parent, prefix)
        self._fs.deleteOnExit(self._path(temp_dir))
        return temp_dir

    @contextmanager
    def staging(self, parent: str) -> Iterator[str]:
        """Yield a new hidden staging directory, then delete it along with any remaining contents."""
        staging_dir = self._make_new(parent, "_staging")
        try:
            yield staging_dir
        finally:
            self.remove_own(staging_dir)

    def remove_own(self, directory: str) -> None:
        """Delete a temporary or staging directory created by this instance. Other paths raise ``PermissionError``."""
        if directory not in self._made:
            raise PermissionError(f"{directory} was not made here")
        self._fs.delete(self._path(directory), True)

    def _make_new(self, parent: str, prefix: str) -> str:
        directory = self.qualify(f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder(directory)
        self._made.add(directory)
        return directory
