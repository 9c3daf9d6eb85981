"""A directory of tables, optionally registered as a Spark catalog namespace for SQL users."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from trackmart.functions.sql_text import sql_literal, sql_name
from trackmart.session import create_literal_df
from trackmart.storage.files import Folder
from trackmart.storage.table import COMMIT_MARKER_GLOB, Table, TableSpec

_log = logging.getLogger(__name__)

_DESCRIPTION_COLUMNS = {
    "table_name": "string",
    "position": "int",
    "column_name": "string",
    "data_type": "string",
    "row_count": "bigint",
}


def _get_catalog_details(spark: SparkSession, identifier: str) -> dict[str, str]:
    return {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE EXTENDED {identifier}").collect()
    }


class _CatalogTable(Table):
    """A table that keeps its catalog entry pointing at the current version."""

    def __init__(
        self, spark: SparkSession, location: str, spec: TableSpec, identifier: str
    ):
        super().__init__(spark, location, spec)
        self._identifier = identifier
        if spark.catalog.tableExists(identifier):
            return
        # Register existing files as an external table: the catalog did not create them, so it must not delete them.
        location_clause = (
            f"LOCATION {sql_literal(self.location)}" if self._home.glob("*") else ""
        )
        partition_col = spec.partition_by
        layout = (
            f"PARTITIONED BY ({sql_name(partition_col)})"
            if partition_col
            else "OPTIONS (recursiveFileLookup 'true')"
        )
        spark.sql(
            f"CREATE TABLE {identifier} ({spec.ddl}) USING parquet {layout} {location_clause}"
        )
        if location_clause:
            self._published()

    def _published(self) -> None:
        spark = self.spark
        identifier = self._identifier
        folder = self.data_folder()
        partition_col = self.spec.partition_by
        if (
            partition_col
            and _get_catalog_details(spark, identifier)["Location"] != folder
        ):
            for (partition,) in spark.sql(f"SHOW PARTITIONS {identifier}").collect():
                value = sql_literal(unquote(partition.partition("=")[2]))
                new_path = sql_literal(f"{folder}/{partition}")
                spark.sql(
                    f"ALTER TABLE {identifier} PARTITION ({sql_name(partition_col)} = {value}) SET LOCATION {new_path}"
                )
        spark.sql(f"ALTER TABLE {identifier} SET LOCATION {sql_literal(folder)}")
        if partition_col:
            spark.sql(f"REPAIR TABLE {identifier} SYNC PARTITIONS")


class Warehouse:
    """The tables under one root location. With a `namespace`, each can also be queried as `namespace.table`."""

    def __init__(
        self, spark: SparkSession, location: str, namespace: str | None = None
    ):
        self.spark = spark
        self.namespace = namespace
        self._home = Folder(spark, location)
        self.location = self._home.location
        if namespace:
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {sql_name(namespace)} LOCATION {sql_literal(self.location)}"
            )
            # Guard against a mistyped namespace, which would let `reset` drop another warehouse's tables.
            database_details = dict(
                spark.sql(f"DESCRIBE DATABASE {sql_name(namespace)}").collect()
            )
            actual_location = Folder(
                spark, unquote(database_details["Location"])
            ).location
            if actual_location != self.location:
                raise ValueError(
                    f"the namespace {namespace} belongs to {actual_location}, not to {self.location}"
                )

    def table(self, spec: TableSpec) -> Table:
        """Open a table, creating an empty one if it does not exist."""
        location = self._home.path(spec.name)
        if self.namespace:
            return _CatalogTable(
                self.spark, location, spec, self._identifier(spec.name)
            )
        return Table(self.spark, location, spec)

    def drop(self, names: Iterable[str]) -> list[str]:
        """Drop tables if they exist, then log and return the directories whose files were not deleted.

        The catalog deletes the files of managed tables. Any other table is truncated but keeps its old files, because
        neither the catalog nor this run owns them.
        """
        names = set(names)
        for name in sorted(names & self._published_names()):
            identifier = self._identifier(name)
            table_root = self._home.path(name)
            details = _get_catalog_details(self.spark, identifier)
            if details["Type"] == "MANAGED" and details["Location"].startswith(
                f"{table_root}/"
            ):
                # Reset the location to the table root, so that the drop also deletes earlier versions.
                self.spark.sql(
                    f"ALTER TABLE {identifier} SET LOCATION {sql_literal(table_root)}"
                )
            self.spark.sql(
                f"DROP {'VIEW' if details['Type'] == 'VIEW' else 'TABLE'} {identifier}"
            )
        remaining_dirs = []
        for name in sorted(names & self._stored_names()):
            table = Table(self.spark, self._home.path(name), TableSpec(name, {}))
            table.clear()
            remaining_dirs += table.purge()
        if remaining_dirs:
            _log.warning(
                "the tables are empty, but the files of earlier runs remain in: %s",
                ", ".join(remaining_dirs),
            )
        return remaining_dirs

    def reset(self, specs: Iterable[TableSpec]) -> list[str]:
        """Drop all tables and create empty ones from `specs`. Return the directories that `drop` did not delete."""
        remaining_dirs = self.drop(self._published_names() | self._stored_names())
        for spec in specs:
            self.table(spec)
        return remaining_dirs

    def describe(self) -> DataFrame:
        """Return one row per column of each catalog table in the namespace, with the table's row count."""
        description_dfs = [create_literal_df(self.spark, [], _DESCRIPTION_COLUMNS)]
        for name in sorted(self._published_names()):
            df = self.spark.table(self._identifier(name))
            column_structs = ", ".join(
                f"struct({position}, {sql_literal(column)}, {sql_literal(data_type)})"
                for position, (column, data_type) in enumerate(df.dtypes, start=1)
            )
            count_df = df.selectExpr("count(*) AS row_count")
            description_dfs.append(
                count_df.selectExpr(
                    sql_literal(name), f"inline(array({column_structs}))", "row_count"
                )
            )
        return reduce(DataFrame.union, description_dfs)

    def _identifier(self, name: str) -> str:
        return f"{sql_name(self.namespace)}.{sql_name(name)}"

    def _published_names(self) -> set[str]:
        if not self.namespace:
            return set()
        tables = self.spark.sql(f"SHOW TABLES IN {sql_name(self.namespace)}").collect()
        return {row.tableName for row in tables if not row.isTemporary}

    def _stored_names(self) -> set[str]:
        return {
            marker.split("/")[0]
            for marker in self._home.glob(f"*/{COMMIT_MARKER_GLOB}")
        }
