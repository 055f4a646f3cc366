"""Catalog tables that store their ``TableSpec`` in a table property."""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from quayside.plans.combine import union_all
from quayside.plans.conform import text_sql, type_to_sql
from quayside.plans.layout import PARTITION, apply_table_layout
from quayside.plans.spec import TableSpec, quoted
from quayside.sources.filesystem import FileSystem
from quayside.sources.tables import COMPRESSION, get_source_path, get_stored_schema

TOTAL_LABEL = "(total)"

# The value is hex-encoded because Spark redacts displayed properties that contain a word like "url".
_SPEC_PROPERTY = "quayside.spec"


class Database:
    """A database in the session catalog, with its files under ``location`` (default: the warehouse directory).

    Each table gets a new directory alongside the database directory. Tables are external, so dropping a table or
    the database leaves the files for the storage retention policy to clean up.
    """

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark = spark
        self.name = name
        self._location = location or spark.conf.get("spark.sql.warehouse.dir")

    def create(self) -> None:
        """Create the database if it does not exist."""
        location_sql = text_sql(f"{self._location}/{self.name}.db")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.name)} LOCATION {location_sql}"
        )

    def drop(self) -> None:
        """Drop the database and all its tables, including those created by other tools."""
        self.spark.sql(f"DROP DATABASE IF EXISTS {quoted(self.name)} CASCADE")

    def tables(self, pattern: str | None = None) -> list[str]:
        """List table names containing a match for the regex ``pattern``, excluding views and hidden tables."""
        return sorted(
            table.name
            for table in self.spark.catalog.listTables(quoted(self.name))
            if table.tableType in ("MANAGED", "EXTERNAL")
            and not table.name.startswith(("_", "."))
            and re.search(pattern or "", table.name)
        )

    def create_table(self, spec: TableSpec) -> None:
        """Create an empty Parquet table with the declared partitioning if it does not exist."""
        table_path = (
            f"{self._location}/{self.name}.tables/{spec.name}-{uuid.uuid4().hex}"
        )
        self._define(spec, table_path, partitioned=bool(spec.partition_by))

    def attach_table(self, spec: TableSpec, path: str) -> None:
        """Register existing unpartitioned Parquet files as a table for reading. ``spec`` defines the dump layout."""
        if not FileSystem(self.spark, path).exists(path):
            raise FileNotFoundError(path)
        self._define(spec, path, partitioned=False)

    def spec(self, table: str) -> TableSpec:
        """Return the table's stored spec, or derive one from catalog metadata if it was created elsewhere."""
        name = quoted(self.name, table)
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
        if _SPEC_PROPERTY in properties:
            return TableSpec.from_json(
                bytes.fromhex(properties[_SPEC_PROPERTY]).decode()
            ).renamed(table)
        partition_keys = [
            quoted(column.name)
            for column in self.spark.catalog.listColumns(name)
            if column.isPartition
        ]
        partition_by = (
            f"concat_ws('-', {', '.join(partition_keys)})"
            if len(partition_keys) > 1
            else next(iter(partition_keys), None)
        )
        return TableSpec(table, self.spark.table(name).schema, partition_by)

    def read(self, table: str) -> DataFrame:
        """Read the table with its declared and computed columns."""
        spec = self.spec(table)
        return spec.with_aliases(
            spec.stored_columns(self.spark.table(quoted(self.name, table)))
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows, matching columns by name and applying the table's layout."""
        target_df = self.spark.table(quoted(self.name, table))
        output_df = apply_table_layout(df, self.spec(table))
        output_df.selectExpr(*map(quoted, target_df.columns)).write.insertInto(
            quoted(self.name, table)
        )

    def row_counts(self, pattern: str | None = None) -> DataFrame:
        """Return ``table_name`` and ``row_count`` for each table in ``tables(pattern)``, plus a '(total)' row."""
        counts = [
            self.spark.table(quoted(self.name, table)).agg(
                count("*").alias("rows"), lit(table).alias("name")
            )
            for table in self.tables(pattern)
        ]
        if not counts:
            return self.spark.sql(
                f"SELECT {text_sql(TOTAL_LABEL)} AS table_name, 0L AS row_count"
            )
        counts_with_total = (
            union_all(counts).rollup("name").agg(F.sum("rows").alias("row_count"))
        )
        return counts_with_total.select(
            coalesce("name", lit(TOTAL_LABEL)).alias("table_name"), "row_count"
        )

    def _define(self, spec: TableSpec, path: str, partitioned: bool) -> None:
        schema = get_stored_schema(spec) if partitioned else spec.schema
        columns_ddl = ", ".join(
            f"{quoted(field.name)} {type_to_sql(field.dataType)}" for field in schema
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {quoted(self.name, spec.name)} ({columns_ddl})"
            f" USING parquet OPTIONS (compression '{COMPRESSION}')"
            f" {f'PARTITIONED BY ({PARTITION})' if partitioned else ''}"
            f" LOCATION {text_sql(path)}"
            f" TBLPROPERTIES ('{_SPEC_PROPERTY}' = '{spec.to_json().encode().hex()}')"
        )


def register_external_tables(
    spark: SparkSession, folder: str, specs: Sequence[TableSpec], location: str
) -> Database:
    """Register the raw tables in ``folder`` as external tables in a new database, without copying data."""
    database = Database(spark, f"sources_{uuid.uuid4().hex}", location)
    database.create()
    for spec in specs:
        database.attach_table(spec, get_source_path(folder, spec))
    return database
