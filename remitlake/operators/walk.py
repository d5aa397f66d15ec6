"""Skew-tolerant window functions: row numbers, lag/lead and running sums over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from remitlake.operators.joins import join_on_key
from remitlake.operators.key_set import KeySet
from remitlake.storage.scratch import materialize


def add_window_columns(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    *,
    hot: KeySet | None,
    show: Sequence[str] = (),
    sums: Sequence[str] = (),
) -> DataFrame:
    """Add row number, first/lag/lead and running sum columns within each ordered group.

    `order_cols` sort ascending with nulls first and must be unique within a group. The following
    columns are added, and Spark prunes any that are unused:

    * `position`: the 1-based row number;
    * `first`, `previous`, `following`: a struct of the `order_cols` and `show` columns of that row,
      or null if there is no such row;
    * `<name>_so_far`, `<name>_total`: running sum and group total of each non-null column in `sums`.

    Most groups use a single window. The `hot` groups are range-partitioned, windowed per partition
    and then corrected at the partition boundaries, so that no task holds an entire hot group.
    """
    row_struct = struct(*order_cols, *show)

    def apply_window(input_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        return input_df.withColumns(
            _steps(
                Window.partitionBy(*partition_cols).orderBy(*order_cols),
                row_struct,
                sums,
            )
        )

    if hot is None:
        return apply_window(df, group_cols)
    df = materialize(df)
    # Materialize so that both consumers below see the same range boundaries.
    ranged_df = materialize(
        hot.keep(df)
        .repartitionByRange(*group_cols, *order_cols)
        .withColumn("_range", spark_partition_id())
    )
    range_key = [*group_cols, "_range"]
    hot_df = join_on_key(
        apply_window(ranged_df, range_key),
        materialize(_compute_boundary_state(ranged_df, group_cols, row_struct, sums)),
        range_key,
        nulls_match=True,
    )
    return apply_window(hot.drop(df), group_cols).unionByName(
        hot_df.withColumns(_build_boundary_corrections(sums)).drop("_range", "_seam")
    )


def _steps(
    window: WindowSpec, row_struct: Column, sums: Sequence[str]
) -> dict[str, Column]:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        "position": row_number().over(window).cast("long"),
        "first": first(row_struct).over(running_window),
        "previous": lag(row_struct).over(window),
        "following": lead(row_struct).over(window),
        **{f"{name}_so_far": F.sum(name).over(running_window) for name in sums},
        **{f"{name}_total": F.sum(name).over(full_window) for name in sums},
    }


def _compute_boundary_state(
    ranged_df: DataFrame,
    group_cols: Sequence[str],
    row_struct: Column,
    sums: Sequence[str],
) -> DataFrame:
    """Compute offsets, totals and boundary rows for groups that span ranges. Returns at most two rows per range."""
    range_stats_df = ranged_df.groupBy(*group_cols, "_range").agg(
        count("*").alias("_rows"),
        F.min(row_struct).alias("_head"),
        F.max(row_struct).alias("_tail"),
        *(F.sum(name).alias(name) for name in sums),
    )
    window = Window.partitionBy(*group_cols).orderBy("_range")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    boundary_state = struct(
        F.sum("_rows").over(preceding_window).alias("rows_before"),
        first("_head").over(full_window).alias("first"),
        lag("_tail").over(window).alias("previous"),
        lead("_head").over(window).alias("following"),
        *(F.sum(name).over(preceding_window).alias(f"{name}_before") for name in sums),
        *(F.sum(name).over(full_window).alias(f"{name}_total") for name in sums),
    )
    boundaries_df = range_stats_df.select(
        *group_cols, "_range", boundary_state.alias("_seam")
    )
    return boundaries_df.filter(
        "_seam.previous IS NOT NULL OR _seam.following IS NOT NULL"
    )


def _build_boundary_corrections(sums: Sequence[str]) -> dict[str, Column]:
    def get_offset(field: str) -> Column:
        return coalesce(f"_seam.{field}", lit(0))

    return {
        "position": col("position") + get_offset("rows_before"),
        "first": coalesce("_seam.first", "first"),
        "previous": coalesce("previous", "_seam.previous"),
        "following": coalesce("following", "_seam.following"),
        **{
            f"{name}_so_far": col(f"{name}_so_far") + get_offset(f"{name}_before")
            for name in sums
        },
        **{
            f"{name}_total": coalesce(f"_seam.{name}_total", f"{name}_total")
            for name in sums
        },
    }
