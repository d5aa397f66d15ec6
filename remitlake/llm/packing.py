"""Best-fit decreasing packing of pieces into training sequences (Ding et al., 2024).

Pieces of each length are distributed round-robin across groups of bounded size. Every group therefore has
the same length distribution as the corpus, and packing the groups independently loses almost no efficiency.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from remitlake.llm.frames import (
    HOT_KEY_MIN_ROWS,
    DuplicateKeyIndexer,
    with_cumulative_offset,
)
from remitlake.storage.scratch import materialize

PIECES_PER_GROUP = 100_000


class CapacityTree:
    """Segment tree of open bins indexed by remaining capacity. Leaf `c` stores `c` if some bin has exactly that
    capacity left, and internal nodes store their subtree's maximum. Insertion and removal take O(log capacity).
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def add(self, bin_id: int, remaining: int) -> None:
        self._bins[remaining].append(bin_id)
        self._set_leaf(remaining, remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for `length` and return its id and remaining capacity, or None if no bin fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        remaining = node - self._leaves
        bin_id = self._bins[remaining].pop()
        if not self._bins[remaining]:
            self._set_leaf(remaining, 0)
        return bin_id, remaining

    def _set_leaf(self, remaining: int, value: int) -> None:
        node = self._leaves + remaining
        while node and self._most_room[node] != value:
            self._most_room[node] = value
            value = max(value, self._most_room[node ^ 1])
            node //= 2


def assign_bins_best_fit(
    lengths: Iterable[int], capacity: int
) -> Iterator[tuple[int, int]]:
    """Yield the bin id and offset within the bin for each length. A new bin is opened only if no open bin fits."""
    open_bins, num_bins = CapacityTree(capacity), 0
    for length in lengths:
        if length is None or not 0 < length <= capacity:
            raise ValueError(
                f"a piece of length {length} cannot be packed into {capacity} tokens"
            )
        bin_id, remaining = open_bins.take_tightest(length) or (num_bins, capacity)
        num_bins = max(num_bins, bin_id + 1)
        if remaining > length:
            open_bins.add(bin_id, remaining - length)
        yield bin_id, capacity - remaining


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    key_cols: Sequence[str] = ("doc_id", "piece"),
    group_size: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Add `sequence_id` and `offset` (contiguous from 0) to rows whose `length` is between 1 and `capacity`.

    Only lengths are shuffled for packing; the other columns are joined back once. Ties on length are broken
    by a hash of `key_cols`, so the result does not depend on partitioning. Duplicate rows are all packed,
    existing `sequence_id` and `offset` columns are replaced, and empty input returns no rows.
    """
    indexed = materialize(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("row"),
            xxhash64(*key_cols).alias("draw"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    num_groups = max(1, math.ceil(indexed.count() / group_size))
    lengths = indexed.select(
        "serial", "row.length", xxhash64("draw", "row.length").alias("draw")
    )
    salted = (
        DuplicateKeyIndexer(lengths, "draw", HOT_KEY_MIN_ROWS)
        .numbered(lengths)
        .withColumn("draw", xxhash64("draw", "twin"))
    )
    ranked = with_cumulative_offset(
        salted.drop("twin"), "length", "draw", ["serial"], lit(1)
    )
    grouped = ranked.withColumn(
        "group", pmod(col("offset") + F.hash("length"), lit(num_groups))
    )

    def pack_group(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("offset", "ascending")])
        bin_ids, offsets = np.array(
            list(assign_bins_best_fit(table["length"].to_pylist(), capacity)), np.int64
        ).T
        sequence_ids = bin_ids * num_groups + table["group"][0].as_py()
        return pa.table(
            {"serial": table["serial"], "sequence_id": sequence_ids, "offset": offsets}
        )

    assignments = grouped.groupBy("group").applyInArrow(
        pack_group, "serial long, sequence_id long, offset long"
    )
    return indexed.join(assignments, "serial").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence: `ids`, plus the pieces' `doc_ids` and `offsets` for masking."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
