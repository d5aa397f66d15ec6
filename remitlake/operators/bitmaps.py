"""Bitmaps of non-negative integers and a Bloom filter, for membership tests without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, expr, lit, pmod, xxhash64

from remitlake.storage.scratch import materialize

_FILTER_BITS_PER_KEY = 16
# About 25 MB when broadcast. Beyond this cap, more keys raise the false positive rate instead of the filter size.
_MAX_FILTER_BITS = 1 << 27

_WORDS_PER_BLOCK = 16
_BLOCK_INDEX_SQL = f"_number div {64 * _WORDS_PER_BLOCK}"
_WORD_INDEX_SQL = f"int(_number div 64 % {_WORDS_PER_BLOCK})"
_BIT_INDEX_SQL = "int(_number % 64)"


def build_bitmaps(df: DataFrame, bit_position: Column, *group_cols: str) -> DataFrame:
    """Build a sparse bitmap of `bit_position` values per group, with one row per non-empty 1,024-bit block."""
    words = (
        expr(
            f"bit_or(if({_WORD_INDEX_SQL} = {i}, shiftleft(1L, {_BIT_INDEX_SQL}), 0L))"
        )
        for i in range(_WORDS_PER_BLOCK)
    )
    blocks = df.withColumn("_number", bit_position).groupBy(
        *group_cols, expr(_BLOCK_INDEX_SQL).alias("_block")
    )
    return blocks.agg(array(*words).alias("_words"))


def filter_by_bitmap(
    df: DataFrame,
    bitmaps: DataFrame,
    bit_position: Column,
    *group_cols: str,
    is_set: bool,
) -> DataFrame:
    """Return rows whose bit in `bitmaps` equals `is_set`. The bitmaps are broadcast, so callers must bound their size."""
    indexed_df = df.withColumn("_number", bit_position).withColumn(
        "_block", expr(_BLOCK_INDEX_SQL)
    )
    joined_df = indexed_df.join(broadcast(bitmaps), [*group_cols, "_block"], "left")
    filtered_df = joined_df.filter(
        f"ifnull(bit_get(_words[{_WORD_INDEX_SQL}], {_BIT_INDEX_SQL}), 0) = {int(is_set)}"
    )
    return filtered_df.drop("_number", "_block", "_words")


class BloomFilter:
    """Splits rows into possible matches and definite non-matches for a set of keys, without a shuffle.

    Rows with equal keys get the same result, and null is treated as a regular key value. `keys` is
    scanned twice unless `num_keys` is given.
    """

    def __init__(
        self, keys: DataFrame, key: Sequence[str], num_keys: int | None = None
    ):
        num_bits = min(
            _FILTER_BITS_PER_KEY * (keys.count() if num_keys is None else num_keys) + 1,
            _MAX_FILTER_BITS,
        )
        self._number = pmod(xxhash64(*key), lit(num_bits))
        self._maps = materialize(build_bitmaps(keys, self._number))

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows that match one of the keys, plus any false positives."""
        return filter_by_bitmap(df, self._maps, self._number, is_set=True)

    def others(self, df: DataFrame) -> DataFrame:
        return filter_by_bitmap(df, self._maps, self._number, is_set=False)
