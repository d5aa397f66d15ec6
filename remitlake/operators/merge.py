"""Merge-on-read upserts, which write only the incoming batch.

Corrections span many months, so nearly every file of a large table contains a row that a batch
updates, and copy-on-write would rewrite the whole table. Instead, each batch is added as a new folder
whose keys supersede older rows at read time, and folders are compacted periodically.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from remitlake.operators.joins import anti_join
from remitlake.operators.latest import latest_loads, latest_loads_in_place
from remitlake.operators.sizes import is_small
from remitlake.operators.skew import find_hot_groups
from remitlake.storage.store import Table, TableStore, TableVersion

MAX_FOLDERS = 8
# Below this many bytes of merged batches, the read overhead of filtering superseded rows is negligible.
NEGLIGIBLE_BYTES = 256 << 20


def merge(store: TableStore, table: Table, batch: TableVersion) -> TableVersion:
    """Upsert a batch written with `store.write` and return the table's next version, unpublished.

    Batch rows replace all stored rows with the same key, and the rest are inserted; a table without
    a key is append-only. The table adopts the batch's schema: removed columns are dropped and added
    ones are null in existing rows. A schema change rewrites the table, so dropped values do not persist.
    """
    current_version = store.current(table)
    if current_version is None:
        return batch
    if current_version.schema == batch.schema:
        merged = replace(
            batch,
            folders=current_version.folders + batch.folders,
            derived=current_version.derived,
        )
        if current_version.key == batch.key:
            merged = replace(
                merged,
                settled=current_version.settled,
                replaced_rows=current_version.replaced_rows,
            )
        return _write_deletion_vectors_if_needed(
            store, table, _compact_if_needed(store, table, merged)
        )
    batch_df = store.scan(batch)
    existing_df = _conform_to_schema(store.scan(current_version), batch_df.schema)
    if table.key:
        existing_df = anti_join(existing_df, batch_df, table.key, nulls_match=True)
    return store.write(table, existing_df.unionByName(batch_df), bulk=True)


def write_current(store: TableStore, table: Table, loads: DataFrame) -> TableVersion:
    """Rewrite a sorted table, unpublished, with the latest of `loads` per key. Most inputs need only one shuffle."""
    if table.sorted_by not in table.key:
        return store.write(table, latest_loads_in_place(loads, table.key), bulk=True)
    if is_small(loads) or find_hot_groups(loads, table.key):
        return store.write(table, latest_loads(loads, table.key), bulk=True)
    partitioned_df = loads.sortWithinPartitions(*table.order).repartitionByRange(
        *table.order
    )
    return store.write(table, latest_loads(partitioned_df, table.key), ranged=True)


def _compact_if_needed(
    store: TableStore, table: Table, version: TableVersion
) -> TableVersion:
    """Compact the newest folders into one if there are too many, or if half the rows may be superseded.

    Compaction is size-tiered: an older folder is included only once the newer ones together match its
    size. The bulk of a table is thus rewritten after an equal volume is merged, not every few batches.
    """
    sizes = [store.root.size(folder) for folder in version.folders]
    deltas_too_large = version.key and sum(sizes[1:]) >= max(sizes[0], NEGLIGIBLE_BYTES)
    if len(sizes) <= MAX_FOLDERS and not deltas_too_large:
        return version
    start = next(
        (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
        len(sizes) - 2,
    )
    compacted = store.write(
        table, store.scan(version.with_folders(version.folders[start:])), bulk=True
    )
    return version.with_folders(version.folders[:start] + compacted.folders)


def _write_deletion_vectors_if_needed(
    store: TableStore, table: Table, version: TableVersion
) -> TableVersion:
    """Write deletion vectors for superseded rows once the newer keys are too large for readers to broadcast.

    Sorted tables are skipped, because their lookups prune the data before filtering superseded rows.
    """
    pending_folders = version.folders[version.settled :]
    if table.sorted_by or not (version.key and pending_folders):
        return version
    pending_keys_df = store.all_written(version.with_folders(pending_folders)).select(
        *version.key
    )
    return version if is_small(pending_keys_df) else store.settle(table, version)


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    missing_cols = {name: lit(None) for name in schema.names if name not in df.columns}
    return df.withColumns(missing_cols).select(
        *(col(field.name).cast(field.dataType) for field in schema)
    )
