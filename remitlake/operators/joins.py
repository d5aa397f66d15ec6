"""Equi-joins structured so that adaptive query execution (AQE) can split skewed partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pmod, xxhash64


def join_on_key(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    narrows: bool = False,
) -> DataFrame:
    """Join on the `key` columns, keeping only the left side's copy of them.

    Spark splits a skewed join only if both sides come directly from a shuffle. A side that was
    just aggregated by the join key is already partitioned by it and would skip its shuffle, leaving
    all rows of a hot key in one task. Adding the key's hash to the condition makes the join require
    a different partitioning. No join strategy is forced: Spark still broadcasts a small side,
    and eliminates a left join to an aggregate whose columns are unused.
    """
    right_aliases = {name: f"_right_{name}" for name in key}
    equality_op = "<=>" if nulls_match else "="
    # Filtering joins use a different hash so that a later join on the same key cannot reuse their partitioning.
    hash_salt = ", 'narrowed'" if narrows or how in ("left_semi", "left_anti") else ""
    conditions = [
        f"xxhash64({', '.join(right_aliases)}{hash_salt}) = xxhash64({', '.join(right_aliases.values())}{hash_salt})",
        *(f"{name} {equality_op} {alias}" for name, alias in right_aliases.items()),
    ]
    joined_df = left.join(
        right.withColumnsRenamed(right_aliases), expr(" AND ".join(conditions)), how
    )
    return joined_df.drop(*right_aliases.values())


def semi_join(
    df: DataFrame, other: DataFrame, key: Sequence[str], *, nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose key exists in `other`."""
    return join_on_key(
        df, other.select(*key).distinct(), key, "left_semi", nulls_match=nulls_match
    )


def anti_join(
    df: DataFrame, other: DataFrame, key: Sequence[str], *, nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose key does not exist in `other`."""
    return join_on_key(
        df, other.select(*key).distinct(), key, "left_anti", nulls_match=nulls_match
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    high_fanout_keys: DataFrame | None,
    how: str = "left",
) -> DataFrame:
    """Join to a right side with many rows per key, salting the high-fanout keys.

    Spark sizes tasks by their input, so one task would produce all output rows of a key. The `slices` column
    of `high_fanout_keys` gives each key's number of salt buckets: right rows are hashed into the buckets and
    left rows are replicated to all of them. In a left join, every high-fanout key must exist on the right.
    """
    if high_fanout_keys is None:
        return join_on_key(left, right, key, how)
    non_skewed_df = join_on_key(
        anti_join(left, high_fanout_keys, key),
        anti_join(right, high_fanout_keys, key),
        key,
        how,
    )
    replicated_left = join_on_key(left, high_fanout_keys, key, "inner").withColumn(
        "_slice", expr("explode(sequence(0, slices - 1))")
    )
    salted_right = join_on_key(right, high_fanout_keys, key, "inner").withColumn(
        "_slice", pmod(xxhash64(*right.columns), "slices")
    )
    # An explicit partition count prevents AQE from coalescing these small partitions.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_key = [*key, "_slice"]
    skewed_df = (
        replicated_left.drop("slices")
        .repartition(num_partitions, *salted_key)
        .join(salted_right.repartition(num_partitions, *salted_key), salted_key)
    )
    return non_skewed_df.unionByName(skewed_df.select(*non_skewed_df.columns))
