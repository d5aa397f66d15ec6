"""Data skew detection: find groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count

from remitlake.operators.key_set import KeySet
from remitlake.storage.scratch import materialize

HOT_GROUP_ROWS_SETTING = "spark.remitlake.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 200_000
ROWS_PER_SALT_BUCKET = 1_000

# Expected sample size for a group right at the threshold, which gives a sampling error of about 10%.
_SAMPLE_ROWS_PER_GROUP = 100


def find_hot_groups(df: DataFrame, group_cols: Sequence[str]) -> KeySet | None:
    """Return the groups above the hot group threshold, estimated from a small sample, or None if there are none.

    The result only selects between two equivalent plans, so it need not be exact.
    Pass a plain scan rather than a DataFrame that requires a shuffle.
    """
    hot_groups_df = _find_groups_larger_than(
        df, group_cols, _get_hot_group_threshold(df)
    )
    return (
        None
        if hot_groups_df is None
        else KeySet(hot_groups_df, group_cols, nulls_match=True)
    )


def find_high_fanout_groups(
    df: DataFrame, group_cols: Sequence[str]
) -> DataFrame | None:
    """Return the groups that would cause excessive join fan-out, with each one's salt bucket count in `slices`."""
    rows_per_bucket = min(ROWS_PER_SALT_BUCKET, _get_hot_group_threshold(df))
    high_fanout_df = _find_groups_larger_than(df, group_cols, rows_per_bucket)
    if high_fanout_df is None:
        return None
    return materialize(
        high_fanout_df.select(
            *group_cols, ceil(col("size") / rows_per_bucket).alias("slices")
        )
    )


def _get_hot_group_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(HOT_GROUP_ROWS_SETTING, str(DEFAULT_HOT_GROUP_ROWS))
    )


def _find_groups_larger_than(
    df: DataFrame, group_cols: Sequence[str], threshold: int
) -> DataFrame | None:
    fraction = min(1.0, _SAMPLE_ROWS_PER_GROUP / threshold)
    sizes_df = (
        df.select(*group_cols)
        .sample(fraction, seed=0)
        .groupBy(*group_cols)
        .agg((count("*") / fraction).alias("size"))
    )
    large_groups_df = sizes_df.filter(col("size") > threshold)
    return None if large_groups_df.isEmpty() else large_groups_df
