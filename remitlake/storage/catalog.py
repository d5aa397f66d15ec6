"""Register tables and views in the Spark catalog, one database per layer, for SQL users and BI tools."""

import threading

from pyspark.sql.types import StructType

from remitlake.storage.store import Table, TableStore


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Catalog:
    """Manages a store's `<prefix>_<layer>` databases, which contain only metadata."""

    def __init__(self, store: TableStore, prefix: str):
        self._store = store
        self._spark = store.spark
        self.prefix = prefix
        self._created: set[str] = set()
        self._lock = threading.Lock()

    def name_of(self, layer: str, name: str) -> str:
        return f"{self._database(layer)}.{quote_identifier(name)}"

    def define_view(self, layer: str, name: str, query: str) -> str:
        """Create or replace a view, and return its qualified name."""
        self._create_database(layer)
        view = self.name_of(layer, name)
        self._spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")
        return view

    def define_external(self, layer: str, name: str, schema: str, path: str) -> str:
        """Register Parquet files as an external table with the given schema, and return its qualified name."""
        self._create_database(layer)
        table = self.name_of(layer, name)
        location = _quote_literal(path)
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({schema}) USING parquet LOCATION {location}"
        )
        # Update the location in case the files have moved. This also invalidates Spark's cached file listing.
        self._spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
        return table

    def external_paths(self, layer: str) -> set[str]:
        """Return the locations of the layer's external tables, as registered by `define_external`."""
        self._create_database(layer)
        tables = self._spark.sql(
            f"SHOW TABLE EXTENDED IN {self._database(layer)} LIKE '*'"
        ).collect()
        lines = (line for table in tables for line in table.information.splitlines())
        return {
            line.removeprefix("Location: ")
            for line in lines
            if line.startswith("Location: ")
        }

    def expose(self, table: Table) -> str:
        """Create or replace a view over the table's current version, with the same rows as `TableStore.read`."""
        version = self._store.published()[table.path]
        # Spark runs a schema inference job for every path reference, so reference each path once, in a CTE.
        paths = {
            f"folder_{i}": quote_identifier(self._store.root.path(folder))
            for i, folder in enumerate(version.folders)
        }
        ctes = ", ".join(
            f"{name} AS (SELECT * FROM parquet.{path})" for name, path in paths.items()
        )
        cte_names = list(paths)
        join_condition = " AND ".join(
            f"older.{name} <=> newer.{name}" for name in table.key
        )
        selects = []
        for i, cte_name in enumerate(cte_names, 1):
            newer_keys = " UNION ".join(
                f"SELECT {', '.join(table.key)} FROM {newer_cte}"
                for newer_cte in cte_names[i:]
            )
            anti_join = (
                f"ANTI JOIN ({newer_keys}) newer ON {join_condition}"
                if table.key and newer_keys
                else ""
            )
            selects.append(f"SELECT * FROM {cte_name} older {anti_join}")
        column_names = StructType.fromDDL(version.schema).names
        columns = ", ".join(
            f"{version.derived.get(name, quote_identifier(name))} AS {quote_identifier(name)}"
            for name in column_names
        )
        query = f"WITH {ctes} SELECT {columns} FROM ({' UNION ALL '.join(selects)})"
        return self.define_view(table.layer, table.name, query)

    def _database(self, layer: str) -> str:
        return quote_identifier(f"{self.prefix}_{layer}")

    def _create_database(self, layer: str) -> None:
        with self._lock:
            if layer not in self._created:
                # Use a dedicated location so that dropping the database cannot delete table data.
                location = _quote_literal(self._store.root.path(f"_databases/{layer}"))
                self._spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS {self._database(layer)} LOCATION {location}"
                )
                self._created.add(layer)
