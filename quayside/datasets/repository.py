"""Directory layout of a dataset repository::

<repository>/<dataset>/manifest.yaml                title, description, size, sources; optional
<repository>/<dataset>/ddl/<table>.json             the table's ``TableSpec``
<repository>/<dataset>/data/<table>/*.csv[.gz]      the table's data files
"""

import re
from collections.abc import Mapping

import yaml
from pyspark.sql import SparkSession

from quayside.plans.spec import TableSpec
from quayside.sources.filesystem import FileSystem


class DatasetFolder:
    """A dataset folder within a repository. The folder may not exist yet."""

    def __init__(self, spark: SparkSession, repository: str, name: str):
        if name in ("", ".", "..") or "/" in name:
            raise ValueError(f"not a dataset name: {name!r}")
        self._files = FileSystem(spark, repository)
        self.name = name
        self.path = f"{self._files.qualify(repository)}/{name}"

    def exists(self) -> bool:
        """Return whether the dataset folder exists."""
        return self._files.is_folder(self.path)

    def data_folder(self, table: str = "") -> str:
        """Return the data path for ``table``, or the root data path if no table is given."""
        return f"{self.path}/data/{table}".rstrip("/")

    def manifest(self) -> dict:
        """Return the parsed manifest, or an empty dict if it is missing."""
        path = f"{self.path}/manifest.yaml"
        return (
            (yaml.safe_load(self._files.read_text(path)) or {})
            if self._files.exists(path)
            else {}
        )

    def write_manifest(self, manifest: Mapping[str, object]) -> None:
        """Write the manifest. The dataset must not already have one."""
        self._files.write_text(
            f"{self.path}/manifest.yaml",
            yaml.safe_dump(dict(manifest), sort_keys=False),
        )

    def definitions(self) -> list[TableSpec]:
        """Return all table definitions, sorted by name."""
        file_names = (
            name
            for name in self._files.names(f"{self.path}/ddl")
            if name.endswith(".json")
        )
        return [
            TableSpec.from_json(self._files.read_text(f"{self.path}/ddl/{name}"))
            for name in file_names
        ]

    def write_definition(self, spec: TableSpec) -> None:
        """Write a table definition as JSON."""
        self._files.write_text(
            f"{self.path}/ddl/{spec.name}.json", spec.to_json() + "\n"
        )


def find_datasets(spark: SparkSession, repository: str) -> list[DatasetFolder]:
    """Return all datasets in a repository, sorted by name."""
    folders = (
        DatasetFolder(spark, repository, name)
        for name in FileSystem(spark, repository).names(repository)
    )
    return [folder for folder in folders if folder.exists()]


def to_database_name(dataset_name: str) -> str:
    """Convert a dataset name to a database name, escaping each invalid character as '_' plus its hex code."""
    return re.sub(r"[^A-Za-z0-9_]", lambda match: f"_{ord(match[0]):x}", dataset_name)
