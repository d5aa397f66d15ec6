"""High-water marks: the maximum load timestamp among a table's stored rows, as a string."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from remitlake.functions.dates import timestamp_literal
from remitlake.operators.merge import merge
from remitlake.sources.schemas import LOADED_AT
from remitlake.storage.store import Table, TableStore, TableVersion

HIGH_WATER_MARK = "high_water_mark"


def high_water_mark(store: TableStore, version: TableVersion | None) -> str:
    """Return a version's watermark, or an empty string if the version is missing or has no rows.

    The data is scanned unless a merge has recorded the watermark in the version's metadata.
    """
    if version is None:
        return ""
    if HIGH_WATER_MARK in version.progress:
        return version.progress[HIGH_WATER_MARK]
    return (
        store.all_written(version).agg(F.max(LOADED_AT).cast("string")).first()[0] or ""
    )


def filter_after_watermark(
    df: DataFrame, watermark: datetime | str | None
) -> DataFrame:
    """Return rows loaded after the watermark, or all rows if it is unset. Using a literal enables predicate pushdown."""
    return df.filter(col(LOADED_AT) > timestamp_literal(watermark)) if watermark else df


def merge_with_watermark(
    store: TableStore, table: Table, batch_df: DataFrame, watermark: str
) -> TableVersion:
    """Upsert a batch and return the new, unpublished table version, with `watermark` advanced in its metadata."""
    batch_version = store.write(table, batch_df)
    return merge(store, table, batch_version).with_progress(
        **{HIGH_WATER_MARK: max(watermark, high_water_mark(store, batch_version))}
    )
