"""Exact ranks and medians of a rounded score, without sorting a peer group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, desc, floor, when

from remitlake.operators.joins import join_on_key
from remitlake.storage.scratch import materialize


def add_peer_stats(
    df: DataFrame, score_col: str, peers: Sequence[str] = ()
) -> DataFrame:
    """Add `peer_count`, `peer_rank` (descending, ties share a rank) and `peer_median` for a non-null score.

    The window functions run over a histogram of the scores, whose size depends on the rounding
    precision rather than on the row count.
    """
    df = materialize(df)
    rank_window = Window.partitionBy(*peers).orderBy(desc(score_col))
    peer_window = Window.partitionBy(*peers)
    histogram_df = (
        df.groupBy(*peers, score_col)
        .agg(count("*").alias("tied"))
        .withColumns(
            {
                "last_place": F.sum("tied").over(rank_window),
                "peer_count": F.sum("tied").over(peer_window),
            }
        )
    )

    def get_score_at(position: Column) -> Column:
        return F.max(when(col("last_place") >= position, col(score_col))).over(
            peer_window
        )

    median_position = (col("peer_count") + 1) / 2
    peer_stats_df = histogram_df.select(
        *peers,
        score_col,
        "peer_count",
        (col("last_place") - col("tied") + 1).alias("peer_rank"),
        (
            (get_score_at(floor(median_position)) + get_score_at(ceil(median_position)))
            / 2
        ).alias("peer_median"),
    )
    return join_on_key(df, peer_stats_df, [*peers, score_col], nulls_match=True)
