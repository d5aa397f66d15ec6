"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so there is no lookup table to store or broadcast.
When shards are appended, only the new shards' proportional share of the rows moves.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, floor, lit, struct, xxhash64

from remitlake.llm.frames import (
    HOT_KEY_MIN_ROWS,
    DuplicateKeyIndexer,
    with_cumulative_offset,
)

# The multiplier of the linear congruential generator in the published algorithm.
_LCG_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard of each unsigned 64-bit key: its last pseudo-random jump target below `num_shards`."""
    shard_ids = np.zeros(len(keys), np.int32)
    active, state = np.arange(len(keys)), keys
    while len(active):
        state = state * _LCG_MULTIPLIER + np.uint64(1)
        next_shard = (shard_ids[active] + 1.0) * (
            2.0**31 / ((state >> np.uint64(33)) + 1.0)
        )
        in_range = next_shard < num_shards
        active, state = active[in_range], state[in_range]
        shard_ids[active] = next_shard[in_range]
    return shard_ids


def shard_for_key(key: Column, num_shards: int) -> Column:
    """Return a key's shard. Keys are hashed as strings, so changing their type moves no rows; all nulls share a shard."""
    if num_shards < 1:
        raise ValueError("there must be at least one shard")

    @arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), num_shards))

    return jump_hash_udf(xxhash64(key.cast("string")))


def assign_shards(
    df: DataFrame, num_shards: int, key_col: str = "doc_id", ties: Sequence[str] = ()
) -> DataFrame:
    """Add `shard` and `slot`, the row's position in its shard (contiguous from 0, in deterministic pseudo-random order).

    No rows are dropped. Rows with the same key, including nulls and duplicate rows, share a shard and get
    distinct slots; the `ties` columns are tie-breakers for their order, and hot keys are spread across tasks.
    Existing `shard` and `slot` columns are replaced, and empty input returns no rows.
    """
    keyed = df.select(struct("*").alias("row"), struct(key_col, *ties).alias("tie"))
    salted = (
        DuplicateKeyIndexer(keyed, "tie", HOT_KEY_MIN_ROWS)
        .numbered(keyed)
        .withColumn("draw", xxhash64("tie", "twin"))
    )
    sharded = salted.withColumn("shard", shard_for_key(col("tie")[key_col], num_shards))
    ranked = with_cumulative_offset(sharded, "shard", "draw", ["tie"], lit(1))
    passthrough_cols = (
        col("row")[name].alias(name) for name in df.drop("shard", "slot").columns
    )
    return ranked.select(*passthrough_cols, "shard", col("offset").alias("slot"))


def find_rows_to_reshard(
    df: DataFrame, num_shards: int, new_num_shards: int, key_col: str = "doc_id"
) -> DataFrame:
    """Return only the rows that change shard when shards are appended, with their new `shard`."""
    if new_num_shards < num_shards:
        raise ValueError("shards can only be appended")
    return df.withColumn("shard", shard_for_key(col(key_col), new_num_shards)).filter(
        col("shard") >= num_shards
    )


def write_shards(
    sharded: DataFrame, output_dir: str, rows_per_run: int = 100_000
) -> None:
    """Write Parquet to a new directory, partitioned by `shard`. Ranges of consecutive slots are spread across tasks."""
    repartitioned = sharded.repartition("shard", floor(col("slot") / rows_per_run))
    repartitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_dir)
