"""DataFrame helpers shared by the corpus operators."""

import pickle
from collections.abc import Sequence

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    lit,
    lpad,
    monotonically_increasing_id,
    shiftright,
    struct,
    unhex,
    xxhash64,
)

from remitlake.storage.scratch import materialize

MAX_BROADCAST_ROWS = 500_000
# Rows with the same sort key go to one task, unless the key has at least this many rows.
HOT_KEY_MIN_ROWS = 1_000


def text_or_empty(column: str = "text") -> Column:
    return coalesce(column, lit(""))


def fingerprint(*columns: Column | str) -> Column:
    """Hash the columns to a 16-byte key, so that joins and aggregations need not shuffle the full values."""
    halves = (lpad(F.hex(xxhash64(lit(seed), *columns)), 16, "0") for seed in (0, 1))
    return unhex(concat(*halves))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow DataFrame and add a broadcast hint if it is small. Larger inputs use a shuffle join."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size, using cloudpickle to ship its class definition to the executors."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def with_cumulative_offset(
    rows: DataFrame,
    group_col: str,
    hash_col: str,
    tiebreakers: Sequence[str],
    amount: Column,
) -> DataFrame:
    """Add `offset`: the sum of `amount` over the group's preceding rows, ordered by `hash_col` then `tiebreakers`.

    `hash_col` must be a 64-bit hash. Its leading bits split each group into even buckets that are summed
    separately and then combined, so a group of any size is distributed across all tasks. Null is treated
    as a regular group, and the result does not depend on the number of buckets.
    Equal hashes share a bucket; use `DuplicateKeyIndexer` to number duplicate rows so that their hashes differ.
    """
    bucket_bits = (
        4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ).bit_length()
    bucket = struct(
        col(group_col).alias("group"),
        shiftright(hash_col, 64 - bucket_bits).alias("range"),
    )
    bucketed_df = rows.withColumns({"_cell": bucket, "_amount": amount.cast("long")})

    def sum_preceding(partition_col: str, *order_cols: str) -> Column:
        window = (
            Window.partitionBy(partition_col)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("_amount").over(window) - col("_amount")

    bucket_totals = bucketed_df.groupBy("_cell").agg(F.sum("_amount").alias("_amount"))
    bucket_offsets = bucket_totals.select(
        "_cell", sum_preceding("_cell.group", "_cell.range").alias("_start")
    )
    offset = col("_start") + sum_preceding("_cell", hash_col, *tiebreakers)
    return (
        bucketed_df.join(bucket_offsets, "_cell")
        .withColumn("offset", offset)
        .drop("_cell", "_amount", "_start")
    )


class DuplicateKeyIndexer:
    """Numbers the rows within each `key` value that occurs at least `least` times. `key` must not be null.

    Only those rows are shuffled, and each key's rows are distributed across all tasks.
    """

    def __init__(self, rows: DataFrame, key: str, least: int = 2):
        duplicate_keys = materialize(
            rows.groupBy(key).count().filter(col("count") >= least).select(key)
        )
        self._key = key
        self._shared = (
            None if duplicate_keys.isEmpty() else broadcast_if_small(duplicate_keys)
        )

    def numbered(self, rows: DataFrame) -> DataFrame:
        """Add `twin`: 0, 1, ... in arbitrary order within each duplicate key, and 0 for all other rows.

        `rows` must have the same keys as the DataFrame the indexer was built from.
        """
        if self._shared is None:
            return rows.withColumn("twin", lit(0).cast("long"))
        other_df, duplicates_df = (
            rows.join(self._shared, self._key, how)
            for how in ("left_anti", "left_semi")
        )
        duplicates_df = materialize(
            duplicates_df.withColumn("_serial", monotonically_increasing_id())
        )
        indexed_df = with_cumulative_offset(
            duplicates_df.withColumn("_lot", xxhash64("_serial")),
            self._key,
            "_lot",
            ["_serial"],
            lit(1),
        )
        indexed_df = indexed_df.select(*rows.columns, col("offset").alias("twin"))
        return other_df.withColumn("twin", lit(0).cast("long")).unionByName(indexed_df)
