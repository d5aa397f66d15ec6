"""Filtering large tables by a set of keys."""

from collections.abc import Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, left, lit

from remitlake.operators.bitmaps import BloomFilter
from remitlake.operators.joins import join_on_key
from remitlake.operators.sizes import is_small
from remitlake.storage.scratch import materialize

MAX_KEY_RANGES = 32
_PREFIX_LENGTHS = range(25)


class KeySet:
    """The distinct keys of a DataFrame, computed once.

    Spark estimates a filtered table at its unfiltered size, and would shuffle whatever is joined
    to it. Materializing the keys gives accurate size statistics, so a small set is broadcast and a
    large one shuffled. Input that is `cached` already has accurate statistics.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: Sequence[str],
        *,
        nulls_match: bool = False,
        cached: bool = False,
    ):
        keys = rows.select(*key).distinct()
        self.key = key
        self._keys = keys if cached else materialize(keys)
        self._cached = cached
        self._nulls_match = nulls_match
        self._ranges = lit(True)
        self._count: int | None = None

    @cached_property
    def is_small(self) -> bool:
        return is_small(self._keys)

    @cached_property
    def _sieve(self) -> BloomFilter:
        return BloomFilter(self._keys, self.key, self._count)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set. A large materialized set applies a Bloom filter before the shuffle."""
        rows = rows.filter(self._ranges)
        if self._cached or self.is_small:
            return join_on_key(
                rows, self._keys, self.key, "left_semi", nulls_match=self._nulls_match
            )
        # The keys are distinct, so an inner join equals a semi join, which Spark would push below the Bloom filter.
        candidates_df = self._sieve.candidates(rows)
        return join_on_key(
            candidates_df,
            self._keys,
            self.key,
            "inner",
            nulls_match=self._nulls_match,
            narrows=True,
        )

    def drop(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set."""
        return join_on_key(
            rows, self._keys, self.key, "left_anti", nulls_match=self._nulls_match
        )

    def with_ranges(self) -> Self:
        """Add range predicates on the first key column, which must be a string, for data skipping in sorted files.

        Keys are grouped into ranges by the longest prefix that yields at most roughly `MAX_KEY_RANGES` groups.
        A few keys thus become point lookups, and many recent ids plus some old ones skip the years in between.
        """
        column = self.key[0]
        count_exprs = (
            f"approx_count_distinct(left({column}, {length}), 0.2)"
            for length in _PREFIX_LENGTHS
        )
        prefix_counts = self._keys.selectExpr(*count_exprs).first()
        prefix_length = max(
            length
            for length in _PREFIX_LENGTHS
            if prefix_counts[length] <= MAX_KEY_RANGES
        )
        prefix_groups = self._keys.groupBy(left(column, lit(prefix_length)))
        range_stats = prefix_groups.agg(
            F.min(column), F.max(column), F.count("*")
        ).collect()
        self._count = sum(count for *_, count in range_stats)
        non_null_ranges = sorted(
            (low, high) for _, low, high, _ in range_stats if low is not None
        )
        include_nulls = len(non_null_ranges) < len(range_stats) and self._nulls_match
        self._ranges = expr(_build_range_predicate(column, non_null_ranges)) | isnull(
            column
        ) & lit(include_nulls)
        return self


def _build_range_predicate(column: str, ranges: Sequence[tuple[str, str]]) -> str:
    """Build a SQL predicate matching any of the sorted, inclusive ranges, nested like a binary search."""
    if not ranges:
        return "false"
    low, high = (
        f"string(X'{bound.encode().hex()}')" for bound in (ranges[0][0], ranges[-1][1])
    )
    bounds_sql = f"{column} >= {low} AND {column} <= {high}"
    mid = len(ranges) // 2
    return (
        f"{bounds_sql} AND ({_build_range_predicate(column, ranges[:mid])} OR {_build_range_predicate(column, ranges[mid:])})"
        if mid
        else bounds_sql
    )
