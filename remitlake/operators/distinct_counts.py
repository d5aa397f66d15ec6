"""Three equivalent strategies for an aggregation with distinct counts over several columns.

Each returns the `grain` columns, a distinct count for each entry in `counted` (alias to column), and the `measures`.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, count_distinct, size

from remitlake.operators.joins import join_on_key
from remitlake.operators.skew import find_hot_groups

Aggregation = Callable[..., DataFrame]


def in_one_pass(
    rows: DataFrame, grain: Sequence[str], counted: Mapping[str, str], *measures: Column
) -> DataFrame:
    """Aggregate in a single scan, for input that is expensive to reread.

    Each row is shuffled once per distinct count, with aggregation buffers for all measures.
    """
    return rows.groupBy(*grain).agg(
        *(count_distinct(column).alias(name) for name, column in counted.items()),
        *measures
    )


def of_few_groups(
    rows: DataFrame, grain: Sequence[str], counted: Mapping[str, str], *measures: Column
) -> DataFrame:
    """Aggregate at a low-cardinality grain. Measures combine map-side, so only the counted values are shuffled."""
    measures_df = rows.groupBy(*grain).agg(*measures)
    return join_on_key(
        in_one_pass(rows, grain, counted), measures_df, grain, "inner", nulls_match=True
    )


def of_many_groups(
    rows: DataFrame, grain: Sequence[str], counted: Mapping[str, str], *measures: Column
) -> DataFrame:
    """Aggregate at a high-cardinality grain, where map-side aggregation would help little.

    Each row is shuffled once, by `grain`. Hot groups are aggregated separately across tasks to avoid skew.
    """
    hot_groups = find_hot_groups(rows, grain)
    # Sorting makes the rows of a group adjacent, which improves shuffle compression.
    partitioned_df = (
        (hot_groups.drop(rows) if hot_groups else rows)
        .sortWithinPartitions(*grain)
        .repartition(*grain)
    )
    distinct_counts = (
        size(collect_set(column)).cast("long").alias(name)
        for name, column in counted.items()
    )
    non_skewed_df = partitioned_df.groupBy(*grain).agg(*distinct_counts, *measures)
    return (
        non_skewed_df.unionByName(
            in_one_pass(hot_groups.keep(rows), grain, counted, *measures)
        )
        if hot_groups
        else non_skewed_df
    )
