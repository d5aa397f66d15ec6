"""Deduplication of append-only tables to the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from remitlake.operators.bitmaps import BloomFilter
from remitlake.operators.sizes import is_small
from remitlake.sources.schemas import LOADED_AT
from remitlake.storage.scratch import materialize


def get_first_per_key(
    rows: DataFrame, key: Sequence[str], *order_by: Column
) -> DataFrame:
    """Return the first row per key in the given order. Null is treated as a regular key value.

    Spark plans the filter as a window group limit on both sides of the shuffle, so each map task
    emits at most one row per key, however many duplicates it reads. The output is sorted by key,
    so adjacent rows are similar and compress well.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def latest_loads(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest record per key. Rows that tie on load time are duplicates, so any one may be kept."""
    return get_first_per_key(rows, key, desc(LOADED_AT))


def get_latest_loads_by_group(
    rows: DataFrame, key: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record per key, partitioned and sorted by `group_cols`, which must be a prefix of `key`.

    A subsequent join on those columns needs no shuffle or sort. The data must not contain hot groups.
    """
    # Versions of a record are nearly identical, so once sorted they compress to little more than a single row.
    return latest_loads(rows.sortWithinPartitions(*key).repartition(*group_cols), key)


def latest_loads_in_place(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest record per key from a plain table scan.

    A key-only pass finds the duplicate keys, so that most other rows can skip the shuffle.
    """
    if is_small(rows):
        return latest_loads(rows, key)
    duplicate_filter = BloomFilter(
        materialize(rows.groupBy(*key).count().filter("count > 1").select(*key)), key
    )
    return duplicate_filter.others(rows).unionByName(
        latest_loads(duplicate_filter.candidates(rows), key)
    )
