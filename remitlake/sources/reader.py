"""Locate the raw tables and read them with their declared schemas."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from remitlake.session import apply_default_conf
from remitlake.sources.schemas import (
    TABLE_SCHEMAS,
    LOADED_AT,
    LOOKUP_SCHEMAS,
    SOURCE_SCHEMAS,
    schema_of,
)
from remitlake.storage.catalog import Catalog, quote_identifier
from remitlake.storage.files import Folder, to_glob_pattern
from remitlake.storage.store import Table, TableStore, TableVersion

RAW_LAYER = "raw"
LOOKUP_LAYER = "lookups"
SOURCE_NAMES_LAYER = "sources"


@dataclass(frozen=True)
class Sources:
    """Raw table locations, with an optional load-date cutoff for point-in-time reads.

    Every job accepts an instance in place of its source directory.

    Attributes:
        locations: the Parquet paths of each table, or its qualified name if `in_catalog` is set.
        names: the physical name of each table in the source system.
        cutoff: if set, source rows loaded on or after this date are excluded. Lookup tables are not filtered.
        built_models: published models that jobs read instead of recomputing them from the raw tables.
    """

    spark: SparkSession
    locations: Mapping[str, Sequence[str]]
    names: Mapping[str, str] = field(default_factory=dict)
    in_catalog: bool = False
    cutoff: date | None = None
    built_models: Mapping[str, DataFrame] = field(default_factory=dict)

    def __post_init__(self) -> None:
        apply_default_conf(self.spark)

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str | Self,
        prefix: str = "",
        names: Mapping[str, str] | None = None,
    ) -> Self:
        """Create sources from `<folder>/<prefix><name>.parquet` paths, each a file or a directory.

        `names` overrides the physical name of any table that differs from its declared name.
        """
        if isinstance(folder, cls):
            return folder
        base_dir, names = Folder(spark, folder), _resolve_site_table_names(
            prefix, names
        )
        return cls(
            spark,
            {
                table: [base_dir.path(f"{name}.parquet")]
                for table, name in names.items()
            },
            names,
        )

    @classmethod
    def from_database(
        cls,
        spark: SparkSession,
        database: str,
        prefix: str = "",
        names: Mapping[str, str] | None = None,
    ) -> Self:
        """Create sources from tables or views `<database>.<prefix><name>` of any format, cast to the declared types."""
        names = _resolve_site_table_names(prefix, names)
        relations = {
            table: [f"{database}.{quote_identifier(name)}"]
            for table, name in names.items()
        }
        return cls(spark, relations, names, in_catalog=True)

    @classmethod
    def from_store(cls, store: TableStore, layer: str = RAW_LAYER) -> Self:
        """Create sources from the tables that load jobs have published to the store."""
        published = store.published()
        versions = {
            table.name: published[table.path]
            for table in _list_stored_tables(layer)
            if table.path in published
        }
        return cls(
            store.spark,
            {
                name: [*map(store.root.path, version.folders)]
                for name, version in versions.items()
            },
        )

    def register_in(self, store: TableStore) -> None:
        """Register these files for any raw tables missing from the store, without copying or modifying them."""
        missing_tables = (
            table
            for table in _list_stored_tables(RAW_LAYER)
            if not store.current(table)
        )
        store.publish(
            *(
                TableVersion(
                    t.path, schema_of(t.name), [], list(self._locations(t.name))
                )
                for t in missing_tables
            )
        )

    def loaded_before(self, cutoff: date | None) -> Self:
        """Return the sources as of the start of the `cutoff` date."""
        return replace(self, cutoff=cutoff)

    def read(self, table: str) -> DataFrame:
        locations = self._locations(table)
        if self.in_catalog:
            return self.spark.sql(self._select(table, *locations))
        df = self.spark.read.schema(schema_of(table)).parquet(*locations)
        return df.filter(self._visible(table)) if self.cutoff else df

    def read_undeclared(self, table: str) -> DataFrame:
        """Read a table with its actual schema instead of the declared one."""
        locations = self._locations(table)
        return (
            self.spark.table(*locations)
            if self.in_catalog
            else self.spark.read.parquet(*locations)
        )

    def pattern(self, table: str) -> str:
        """Return a glob pattern for reading the table as a file stream."""
        location, *extra_locations = self._locations(table)
        if extra_locations or self.in_catalog:
            raise ValueError(
                f"only a single Parquet file or folder can be streamed, and {table} is neither"
            )
        return to_glob_pattern(location)

    def as_sql(self, table: str, catalog: Catalog) -> str:
        """Return the SQL equivalent of `read` for use in a view, registering files as external tables in `catalog`."""
        relations = self._locations(table)
        if not self.in_catalog:
            relations = [
                catalog.define_external(
                    SOURCE_NAMES_LAYER,
                    f"{table}_{i}" if i else table,
                    schema_of(table),
                    path,
                )
                for i, path in enumerate(relations)
            ]
        return " UNION ALL ".join(
            self._select(table, relation) for relation in relations
        )

    def _locations(self, table: str) -> Sequence[str]:
        if table not in self.locations:
            raise LookupError(f"the raw table {table} has not been loaded")
        return self.locations[table]

    def _select(self, table: str, relation: str) -> str:
        columns = ", ".join(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in TABLE_SCHEMAS[table].items()
        )
        return f"SELECT * FROM (SELECT {columns} FROM {relation}) WHERE {self._visible(table)}"

    def _visible(self, table: str) -> str:
        return (
            f"{LOADED_AT} < TIMESTAMP_NTZ '{self.cutoff}'"
            if self.cutoff and table in SOURCE_SCHEMAS
            else "true"
        )


def _resolve_site_table_names(
    prefix: str, names: Mapping[str, str] | None
) -> dict[str, str]:
    """Map each raw table to its site-specific physical name."""
    if unknown_tables := set(names or ()).difference(TABLE_SCHEMAS):
        raise ValueError(
            f"there is no raw table called {', '.join(sorted(unknown_tables))}"
        )
    return {table: prefix + (names or {}).get(table, table) for table in TABLE_SCHEMAS}


def _list_stored_tables(layer: str) -> list[Table]:
    return [
        *(Table(layer, name) for name in SOURCE_SCHEMAS),
        *(Table(LOOKUP_LAYER, name) for name in LOOKUP_SCHEMAS),
    ]
