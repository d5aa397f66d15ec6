"""An index of the latest load timestamp in each source file, used to skip files with no new data.

Parquet statistics cannot be used for this because Spark does not push down filters on TIMESTAMP_NTZ columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from remitlake.operators.marks import filter_after_watermark
from remitlake.operators.merge import merge
from remitlake.sources.reader import Sources
from remitlake.sources.schemas import LOADED_AT
from remitlake.storage.store import Table, TableStore

_FILE_IDENTITY_COLUMNS = ("file_path", "file_size", "file_modification_time")


def build_file_index(store: TableStore, sources: Sources, source: str) -> DataFrame:
    """Update and return the index, one row per file. Load timestamps are read only from new or modified files."""
    table = Table("state", f"{source}_files", ("file_path",))
    all_files = store.spark.read.format("binaryFile").load(
        list(sources.locations[source])
    )
    new_files = all_files.select(
        *(f"_metadata.{name}" for name in _FILE_IDENTITY_COLUMNS)
    )
    source_df = sources.loaded_before(None).read(source)
    if store.current(table):
        new_files = new_files.join(
            store.read(table), list(_FILE_IDENTITY_COLUMNS), "left_anti"
        )
        source_df = source_df.filter(_build_file_path_filter(new_files))
    latest_loads = source_df.groupBy("_metadata.file_path").agg(
        F.max(LOADED_AT).alias(LOADED_AT)
    )
    store.publish(
        merge(
            store,
            table,
            store.write(table, new_files.join(latest_loads, "file_path", "left")),
        )
    )
    return store.read(table)


def build_new_files_filter(file_index: DataFrame, watermark: str) -> Column:
    """Build a predicate that lets Spark prune source files with no loads after the watermark."""
    return _build_file_path_filter(filter_after_watermark(file_index, watermark))


def _build_file_path_filter(files: DataFrame) -> Column:
    return col("_metadata.file_path").isin(
        [row.file_path for row in files.select("file_path").collect()]
    )
