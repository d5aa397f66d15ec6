"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

Each source's documents are concatenated in a seeded random order and treated as a circular sequence
(a ring) that is read in blocks. The highest-quotient method allocates each source an integer number
of blocks per shard. The seed selects the source's starting block, and shards take their quotas
consecutively from there. Reading contiguous blocks of a randomly ordered ring gives a uniform sample
that keeps almost all documents intact, and no word repeats until a full epoch has been read. It also
means two offsets per ring define the whole selection, so the text can be mixed without a shuffle.
"""

import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, cycle, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_repeat,
    col,
    concat,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    regexp_count,
    struct,
    transform,
    when,
    xxhash64,
)

from remitlake.llm.apportionment import allocate_capped_shares, compute_shard_quotas
from remitlake.llm.frames import (
    DuplicateKeyIndexer,
    broadcast_if_small,
    fingerprint,
    text_or_empty,
    with_cumulative_offset,
)
from remitlake.session import create_local_df
from remitlake.storage.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_QUOTA_SCHEMA = """
    source string, source_size long, target double, runs array<struct<shard int, blocks long, start long, end long>>
"""


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for mixing sources.

    Attributes:
        weights: Weight per source name, with None for the null source. Unlisted sources are excluded.
        volume: Output word count as a multiple of the corpus word count.
        max_repeats: Maximum times a word can be sampled. A source's shortfall is redistributed by weight.
        block_words: Words per block, the unit of apportionment. A source misses its target by about half a block.
    """

    weights: Mapping[str | None, float]
    volume: float = 1.0
    max_repeats: int = 2
    block_words: int = 32
    shards: int = 16
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min([self.volume, *self.weights.values()]) < 0
            or min(self.max_repeats, self.block_words, self.shards) < 1
        ):
            raise ValueError(
                "weights and volume cannot be negative, and repeats, blocks and shards start at 1"
            )


def assign_cyclic_weights(
    documents_df: DataFrame, weights: Sequence[float]
) -> dict[str | None, float]:
    """Assign `weights` round-robin to the sources, sorted by code point with the null source last."""
    sources = [row.source for row in documents_df.select("source").distinct().collect()]
    return dict(zip(sorted(sources, key=_source_sort_key), cycle(weights)))


def select_blocks(documents_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Select word spans from each document (`doc_id`, `source`, `text`) and assign them to shards.

    Returns one row per input row: `doc_id`, `source`, `row_key`, `size` in words, the source's
    `source_size` and `target`, `spans` (`shard`, `first_word`, `words`) and their total word count, `taken`.

    Null or empty text has size 0 and no spans, and text longer than a block covers multiple blocks.
    Null IDs and duplicate rows are treated like any other row. Other columns are ignored, and empty
    input returns no rows. The result is deterministic for the same rows and seed under any partitioning.
    """
    sizes_df = _compute_document_sizes(documents_df)
    return (
        _with_ring_offsets(sizes_df, DuplicateKeyIndexer(sizes_df, "row_key"), config)
        .select(
            "doc_id",
            "source",
            "row_key",
            "size",
            "source_size",
            "target",
            _selected_spans(config).alias("spans"),
        )
        .withColumn(
            "taken",
            aggregate("spans", lit(0).cast("long"), lambda acc, span: acc + span.words),
        )
    )


def compute_block_quotas(sizes_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each source's size and target, with the block quota and ring offset range for each shard."""
    source_sizes = dict(sizes_df.groupBy("source").agg(F.sum("size")).collect())
    sources = sorted(source_sizes, key=_source_sort_key)
    block_size = config.block_words
    capacities = [config.max_repeats * source_sizes[source] for source in sources]
    weights = [config.weights.get(source, 0) for source in sources]
    targets = allocate_capped_shares(
        config.volume * sum(source_sizes.values()), weights, capacities
    )
    block_limits = [math.ceil(capacity / block_size) for capacity in capacities]
    quotas = compute_shard_quotas(
        targets, round(sum(targets) / block_size), block_limits, config.shards
    )

    rows = []
    for source, capacity, target, shard_quotas in zip(
        sources, capacities, targets, quotas, strict=True
    ):
        start_block = random.Random(f"{config.seed}/{source!r}").randrange(
            max(1, source_sizes[source] // block_size)
        )
        # A block is partial only when it exhausts the source's capacity.
        bounds = [
            start_block * block_size + min(count * block_size, capacity)
            for count in accumulate(shard_quotas, initial=0)
        ]
        runs = [
            (shard, shard_quotas[shard], *run)
            for shard, run in enumerate(pairwise(bounds))
            if shard_quotas[shard]
        ]
        rows.append((source, source_sizes[source], target, runs))
    return create_local_df(sizes_df.sparkSession, rows, _QUOTA_SCHEMA)


def mix_documents(documents_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return the sampled documents with all their columns, one row for each time a document is selected.

    A document is selected each time `select_blocks` selects its middle word, so the two documents at
    the boundaries of a source's selection are rounded to whole copies. Documents with no words are never
    selected, and duplicate rows are sampled individually. Only duplicate rows are shuffled.
    """
    sizes_df = _compute_document_sizes(documents_df)
    indexer = DuplicateKeyIndexer(sizes_df, "row_key")
    offsets_df = _with_ring_offsets(sizes_df, indexer, config).filter(
        "size > 0 AND size(runs) > 0"
    )
    bounds_df = offsets_df.withColumns(
        {"start": array_min("runs.start"), "end": array_max("runs.end")}
    )

    def max_sort_key_before(word_offset: Column) -> Column:
        return F.max(when(expr("offset + size div 2") < word_offset, _place(config)))

    def within_cutoff(cutoff_col: str) -> Column:
        return when(_place(config) <= col(cutoff_col), 1).otherwise(0)

    cutoffs_df = bounds_df.groupBy("source").agg(
        F.max(expr("end div source_size")).cast("int").alias("laps"),
        max_sort_key_before(col("start")).alias("last_skipped"),
        max_sort_key_before(col("end") % col("source_size")).alias("last_taken"),
    )
    non_empty_df = documents_df.filter(col("text").rlike(_WORD_PATTERN))
    indexed_df = indexer.numbered(
        non_empty_df.select(struct("*").alias("row"), _row_key().alias("row_key"))
    )
    joined_df = indexed_df.join(
        broadcast_if_small(materialize(cutoffs_df)),
        col("row.source").eqNullSafe(col("source")),
    )
    return joined_df.select(
        inline(
            array_repeat(
                "row",
                col("laps")
                + within_cutoff("last_taken")
                - within_cutoff("last_skipped"),
            )
        )
    )


def _compute_document_sizes(documents_df: DataFrame) -> DataFrame:
    word_count = regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("long")
    return materialize(
        documents_df.select(
            "doc_id", "source", _row_key().alias("row_key"), word_count.alias("size")
        )
    )


def _with_ring_offsets(
    sizes_df: DataFrame, indexer: DuplicateKeyIndexer, config: MixtureConfig
) -> DataFrame:
    """Add each document's word `offset` within its source's ring, and join that source's quotas."""
    hashed_df = indexer.numbered(sizes_df).withColumn("draw", _place(config)["draw"])
    offsets_df = with_cumulative_offset(
        hashed_df, "source", "draw", ["row_key", "twin"], col("size")
    )
    quotas_df = compute_block_quotas(sizes_df, config).withColumnRenamed(
        "source", "quota_source"
    )
    return offsets_df.join(quotas_df, col("source").eqNullSafe(col("quota_source")))


def _place(config: MixtureConfig) -> Column:
    """Return the seeded sort key that orders documents within a source's ring."""
    return struct(
        xxhash64(lit(config.seed), "row_key", "twin").alias("draw"), "row_key", "twin"
    )


def _selected_spans(config: MixtureConfig) -> Column:
    """Return the spans where a document overlaps the shards' offset ranges, across all epochs."""

    def spans_for_epoch(epoch: int) -> Column:
        start = col("offset") + epoch * col("source_size")
        end = start + col("size")
        overlapping_runs = F.filter(
            "runs", lambda run: greatest(run.start, start) < least(run.end, end)
        )
        return transform(
            overlapping_runs,
            lambda run: struct(
                run.shard.alias("shard"),
                (greatest(run.start, start) - start).alias("first_word"),
                (least(run.end, end) - greatest(run.start, start)).alias("words"),
            ),
        )

    return concat(*(spans_for_epoch(epoch) for epoch in range(config.max_repeats + 1)))


def _row_key() -> Column:
    return fingerprint("doc_id", isnull("source"), "source", text_or_empty())


def _source_sort_key(source: str | None) -> tuple[bool, str]:
    return source is None, source or ""
