"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder exposes a partially written table, and loses the old data if the job
fails. Instead, Spark always writes to a new folder, and a small numbered manifest lists the folders
that make up each table. Creating the next manifest is the only step that readers can observe.

A store supports one writing job at a time. Nothing is deleted, as a reader may still be using a
superseded version; `unused_paths` lists the paths that a retention job may remove.
"""

import json
import threading
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from pathlib import PurePosixPath
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from remitlake.operators.bitmaps import build_bitmaps, filter_by_bitmap
from remitlake.operators.joins import join_on_key, semi_join
from remitlake.operators.key_set import KeySet
from remitlake.operators.stack import union_by_name
from remitlake.session import run_concurrently, apply_default_conf
from remitlake.storage.files import Folder
from remitlake.storage.scratch import scratch_dir

_MANIFEST_GLOB = "_published/*.json"
# Keep Parquet pages small: a lookup reads at least one page of every column per key range.
_SORTED_WRITE_OPTIONS = {"parquet.page.row.count.limit": "2000"}
_ROW_POSITION_COLUMNS = ("_metadata.file_name AS _file", "_metadata.row_index AS _row")
# Readers broadcast the deletion vectors. This many bitmaps cover half a billion rows in about 125 MB.
_MAX_BITMAPS = 500_000


@dataclass(frozen=True)
class Table:
    """A table's layer, name and merge `key` columns. Key matching is null-safe.

    Tables used for lookups are sorted on write by the string column `sorted_by`.
    """

    layer: str
    name: str
    key: tuple[str, ...] = ()
    sorted_by: str | None = None

    @property
    def path(self) -> str:
        return f"{self.layer}/{self.name}"

    @property
    def order(self) -> list[str]:
        """The sort columns of a sorted table. Including the full key splits a skewed value across several files."""
        return list(dict.fromkeys([self.sorted_by, *self.key]))


@dataclass(frozen=True)
class TableVersion:
    """An immutable snapshot of a table.

    Attributes:
        folders: data folders, oldest first. A key's current rows are in the newest folder that contains it.
        progress: the writing job's progress markers, committed atomically with the data.
        derived: SQL expressions for columns that are computed on read, overriding the stored values.
        settled: the number of folders, counting from the oldest, that `replaced_rows` covers.
        replaced_rows: a folder of deletion vectors that mark, by file and row index, the rows superseded
            within the `settled` folders.
    """

    table: str
    schema: str
    key: list[str]
    folders: list[str]
    progress: Mapping[str, str | int] = field(default_factory=dict)
    derived: Mapping[str, str] = field(default_factory=dict)
    settled: int = 1
    replaced_rows: str | None = None

    @staticmethod
    def schema_of(rows: DataFrame) -> str:
        return ", ".join(f"`{name}` {data_type}" for name, data_type in rows.dtypes)

    def with_folders(self, folders: Sequence[str]) -> Self:
        if list(folders[: self.settled]) == self.folders[: self.settled]:
            return replace(self, folders=list(folders))
        return replace(self, folders=list(folders), settled=1, replaced_rows=None)

    def with_progress(self, **progress: str | int) -> Self:
        return replace(self, progress={**self.progress, **progress})


class TableStore:
    """Reads and writes the tables under a root folder, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = apply_default_conf(spark)
        self.root = Folder(spark, root or scratch_dir(spark, "tables"))
        self._publishing = threading.Lock()
        self._last_seen = 0

    def write(
        self, table: Table, rows: DataFrame, *, bulk: bool = False, ranged: bool = False
    ) -> TableVersion:
        """Write rows to a new folder, which is not visible to readers until it is published.

        A sorted table is also range-partitioned on its initial write and on a `bulk` rewrite.
        Set `ranged` if the rows are already range-partitioned.
        """
        folder = f"{table.path}/{uuid4().hex[:12]}"
        writer = rows.write
        if table.sorted_by:
            needs_repartition = not ranged and (bulk or not self.current(table))
            partitioned_df = (
                rows.repartitionByRange(*table.order) if needs_repartition else rows
            )
            writer = partitioned_df.sortWithinPartitions(*table.order).write.options(
                **_SORTED_WRITE_OPTIONS
            )
        # Snappy, the default codec, cannot compress the hexadecimal keys that make up much of each fact table.
        writer.parquet(self.root.path(folder), compression="zstd")
        return TableVersion(
            table.path, TableVersion.schema_of(rows), list(table.key), [folder]
        )

    def publish(self, *versions: TableVersion) -> None:
        """Make all of the versions current in a single atomic commit."""
        with self._publishing:
            latest_number = self._latest_number()
            snapshot = {
                **self._listed_in(latest_number),
                **{version.table: version for version in versions},
            }
            manifest = json.dumps(
                [asdict(version) for version in snapshot.values()], indent=1
            )
            self.root.create_text(_get_manifest_path(latest_number + 1), manifest)

    def replace(self, tables: Mapping[Table, DataFrame]) -> None:
        """Write the tables concurrently, then publish them atomically."""
        self.publish(
            *run_concurrently(
                self.spark, (partial(self.write, *entry) for entry in tables.items())
            )
        )

    def published(self) -> Mapping[str, TableVersion]:
        """Return the current version of every table, keyed by table path."""
        return self._listed_in(self._latest_number())

    def current(self, table: Table) -> TableVersion | None:
        return self.published().get(table.path)

    def read(self, table: Table) -> DataFrame:
        """Read the table's current version. Later commits do not affect the returned DataFrame."""
        return self.read_together(table)[0]

    def read_together(self, *tables: Table) -> list[DataFrame]:
        """Read several tables from one consistent snapshot."""
        snapshot = self.published()
        if missing := [table.path for table in tables if table.path not in snapshot]:
            raise LookupError(
                f"not published under {self.root.location}: {', '.join(missing)}"
            )
        return [self.scan(snapshot[table.path]) for table in tables]

    def scan(self, version: TableVersion) -> DataFrame:
        """Read a version, published or not, excluding superseded rows."""
        df = all_rows_df = self.all_written(version)
        if version.replaced_rows:
            indexed_df = self.all_written(version, *_ROW_POSITION_COLUMNS)
            bitmaps_df = self._bitmaps_in(version.replaced_rows)
            df = filter_by_bitmap(
                indexed_df, bitmaps_df, col("_row"), "_file", is_set=False
            ).drop("_file", "_row")
        return _drop_superseded_rows(df, all_rows_df, version, version.settled)

    def settle(self, table: Table, version: TableVersion) -> TableVersion:
        """Build deletion vectors from the key columns alone, so readers can skip superseded rows without a shuffle."""
        indexed_df = self.all_written(version, *_ROW_POSITION_COLUMNS)
        older_df = indexed_df.filter(col("_folder_no") < len(version.folders) - 1)
        superseded_df = _add_newest_folder(older_df, indexed_df, version.key, 1).filter(
            "_folder_no < _newest"
        )
        (folder,) = self.write(
            replace(table, sorted_by=None),
            build_bitmaps(superseded_df, col("_row"), "_file"),
        ).folders
        if self._bitmaps_in(folder).count() > _MAX_BITMAPS:
            return version
        return replace(version, settled=len(version.folders), replaced_rows=folder)

    def look_up(
        self, table: Table, lookup_keys: KeySet, *, unique_keys: bool = False
    ) -> DataFrame | None:
        """Return rows matching `lookup_keys` on key or non-key columns, or None if the table does not exist yet.

        A table with `unique_keys` has no key skew, so a window can drop superseded rows without a second scan.
        """
        if not (version := self.current(table)):
            return None
        all_rows_df = self.all_written(version)
        matched_df = lookup_keys.keep(all_rows_df)
        # A lookup on key columns also matches every newer row of the same key. Other columns may have changed.
        if set(lookup_keys.key) <= set(table.key):
            return _drop_superseded_rows(
                matched_df, None if unique_keys else matched_df, version
            )
        candidates_df = (
            semi_join(all_rows_df, matched_df, table.key, nulls_match=True)
            if lookup_keys.is_small
            else all_rows_df
        )
        return _drop_superseded_rows(matched_df, candidates_df, version)

    def all_written(self, version: TableVersion, *extra_columns: str) -> DataFrame:
        """Scan all of a version's folders, including superseded rows, and tag each row with its `_folder_no`."""
        scans = (
            self.spark.read.schema(version.schema).parquet(self.root.path(name))
            for name in version.folders
        )
        return union_by_name(
            scan.selectExpr("*", f"{i} AS _folder_no", *extra_columns)
            for i, scan in enumerate(scans)
        )

    def unused_paths(self) -> list[str]:
        """List the data folders and manifests that no current version needs. Call only while no job is writing."""
        folders = [
            folder
            for table, version in self.published().items()
            for folder in self.root.find(f"{table}/*")
            if folder not in (*version.folders, version.replaced_rows)
        ]
        return [
            self.root.path(name)
            for name in folders + self.root.find(_MANIFEST_GLOB)[:-1]
        ]

    def _bitmaps_in(self, folder: str) -> DataFrame:
        return self.spark.read.schema(
            "_file string, _block long, _words array<long>"
        ).parquet(self.root.path(folder))

    def _latest_number(self) -> int:
        """Find the latest manifest number, probing from the last one seen so long-running jobs avoid repeated listings."""
        number = self._last_seen
        if not self.root.exists(_get_manifest_path(number)):
            latest_path = self.root.last(_MANIFEST_GLOB)
            number = int(PurePosixPath(latest_path).stem) if latest_path else 0
        while self.root.exists(_get_manifest_path(number + 1)):
            number += 1
        self._last_seen = number
        return number

    def _listed_in(self, number: int) -> dict[str, TableVersion]:
        entries = (
            json.loads(self.root.read_text(_get_manifest_path(number)))
            if number
            else []
        )
        return {entry["table"]: TableVersion(**entry) for entry in entries}


def _get_manifest_path(number: int) -> str:
    return _MANIFEST_GLOB.replace("*", f"{number:012d}")


def _add_newest_folder(
    rows: DataFrame,
    candidates_df: DataFrame | None,
    key: Sequence[str],
    min_folder_no: int,
) -> DataFrame:
    """Add `_newest`, each key's highest folder number >= `min_folder_no` in `candidates_df`, or in `rows` if None."""
    folder_no = col("_folder_no")
    if candidates_df is None:
        return rows.withColumn(
            "_newest",
            F.max(when(folder_no >= min_folder_no, folder_no)).over(
                Window.partitionBy(*key)
            ),
        )
    newest_df = (
        candidates_df.filter(folder_no >= min_folder_no)
        .groupBy(*key)
        .agg(F.max(folder_no).alias("_newest"))
    )
    return join_on_key(rows, newest_df, key, nulls_match=True)


def _drop_superseded_rows(
    rows: DataFrame,
    candidates_df: DataFrame | None,
    version: TableVersion,
    min_folder_no: int = 1,
) -> DataFrame:
    """Drop rows whose key appears in `candidates_df` in a newer folder numbered `min_folder_no` or higher."""
    if version.key and len(version.folders) > min_folder_no:
        rows = _add_newest_folder(
            rows, candidates_df, version.key, min_folder_no
        ).filter("_folder_no >= ifnull(_newest, 0)")
    return rows.drop("_folder_no", "_newest").withColumns(
        {name: expr(sql) for name, sql in version.derived.items()}
    )
