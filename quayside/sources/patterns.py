"""Glob patterns: ``*`` and ``?`` within a name, ``**`` across directories, ``{a,b}`` and ``{2009..2023}``."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from quayside.plans.spec import BIGINT, BINARY, STRING, TIMESTAMP, nullable_schema
from quayside.sources.filesystem import FileSystem
from quayside.sources.raw_files import create_metadata_df

_NUMBER_RANGE = re.compile(r"\{([0-9]+)\.\.([0-9]+)\}")
_WILDCARD = re.compile(r"(\*\*/|\*\*|\*|\?|\{[^{}]*\})")
_WILDCARD_REGEX = {"**/": "(?:.*/)?", "**": ".*", "*": "[^/]*", "?": "[^/]"}
_BINARY_FILE_SCHEMA = nullable_schema(
    path=STRING, modificationTime=TIMESTAMP, length=BIGINT, content=BINARY
)
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


class PathPattern:
    """A path pattern, compiled into a glob for Spark to list and a regex that filters the listed files.

    Directories excluded by the prefix before the first ``**`` are never listed. A path without wildcards refers to
    a single file or a whole directory, and is stored as ``literal``. ``base`` is the table root: the last directory
    before any wildcard that is not a ``<column>=<value>`` partition.
    """

    def __init__(self, spark: SparkSession, pattern: str):
        self._spark = spark
        pattern = _NUMBER_RANGE.sub(
            _expand_number_range, FileSystem(spark, pattern).qualify(pattern)
        )
        glob_prefix, globstar, _ = pattern.partition("**")
        self.glob = re.sub(r"[\[\]\\]", r"\\\g<0>", glob_prefix) + (
            "*" if globstar else ""
        )
        literal_prefix, *wildcard_parts = _WILDCARD.split(pattern)
        self.literal = None if wildcard_parts else pattern
        self.base = re.sub(
            r"(?:/[^/]*=[^/]*)+\Z",
            "",
            literal_prefix.rpartition("/")[0] if wildcard_parts else literal_prefix,
        )
        subpath_regex = "" if wildcard_parts else "(?:/.*)?"
        self._regex = re.compile(
            "".join(map(_glob_to_regex, _WILDCARD.split(pattern))) + subpath_regex,
            re.DOTALL,
        )

    def matches(self, path: str) -> bool:
        """Return whether a qualified path matches the full pattern."""
        return self._regex.fullmatch(path) is not None

    def files(self) -> list[str]:
        """Return the sorted, qualified paths of matching files. Spark lists large directory trees in parallel."""
        listing_df = self._listing()
        return (
            []
            if listing_df is None
            else sorted(filter(self.matches, map(path_of_uri, listing_df.inputFiles())))
        )

    def empty_files(self) -> list[str]:
        """Return the matching zero-byte files, which Spark lists but produces no rows for."""
        listing_df = self._listing()
        if listing_df is None:
            return []
        paths = filter(self.matches, map(path_of_uri, listing_df.inputFiles()))
        matched_df = create_metadata_df(
            self._spark, zip(paths), nullable_schema(path=STRING)
        )
        return sorted(
            row.path
            for row in matched_df.join(
                listing_df.select("path"), "path", "left_anti"
            ).collect()
        )

    def arrivals(self, files_per_batch: int) -> DataFrame:
        """Return a streaming DataFrame with the ``path`` of each file matching the glob, including late arrivals.

        Files are relisted for every micro-batch using the config of the session that created the source. The source
        is therefore created in a copy of the caller's session, capped at one listing task per core, and passed back
        through a global temp view.
        """
        listing_session = self._spark.newSession()
        view_name = f"arrivals_{uuid.uuid4().hex}"
        with listing_per_core(self._spark):
            for key, value in (
                self._spark.conf.getAll.items() - listing_session.conf.getAll.items()
            ):
                listing_session.conf.set(key, value)
        listing_session.readStream.load(
            self.glob,
            format="binaryFile",
            schema=_BINARY_FILE_SCHEMA,
            recursiveFileLookup=True,
            maxFilesPerTrigger=files_per_batch,
            maxFileAge="36500d",
        ).createGlobalTempView(view_name)
        try:
            return self._spark.table(
                f"{listing_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
            ).select("path")
        finally:
            listing_session.catalog.dropGlobalTempView(view_name)

    def _listing(self) -> DataFrame | None:
        try:
            with listing_per_core(self._spark):
                return self._spark.read.load(
                    self.glob, format="binaryFile", recursiveFileLookup=True
                )
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise


@contextmanager
def listing_per_core(spark: SparkSession) -> Iterator[None]:
    """Cap file listing at one task per core for readers created in this context. Spark defaults to one per path."""
    original_parallelism = spark.conf.get(_LISTING_PARALLELISM_SETTING)
    num_cores = spark.sparkContext.defaultParallelism
    if int(original_parallelism) <= num_cores:
        yield
        return
    spark.conf.set(_LISTING_PARALLELISM_SETTING, num_cores)
    try:
        yield
    finally:
        spark.conf.set(_LISTING_PARALLELISM_SETTING, original_parallelism)


def path_of_uri(uri: str) -> str:
    """Convert a percent-encoded input file URI reported by Spark to a qualified path."""
    return unquote(uri).replace(":///", ":/", 1)


def literally(path: str) -> str:
    """Escape glob characters in a path so that Spark's readers do not treat them as wildcards."""
    return re.sub(r"[{}\[\]*?\\]", r"\\\g<0>", path)


def _expand_number_range(number_range: re.Match) -> str:
    low, high = sorted(number_range.groups(), key=int)
    width = len(low) if low.startswith("0") else 0
    return (
        "{"
        + ",".join(
            str(number).zfill(width) for number in range(int(low), int(high) + 1)
        )
        + "}"
    )


def _glob_to_regex(part: str) -> str:
    if part.startswith("{") and part.endswith("}"):
        return "(?:" + "|".join(map(re.escape, part[1:-1].split(","))) + ")"
    return _WILDCARD_REGEX.get(part) or re.escape(part)
