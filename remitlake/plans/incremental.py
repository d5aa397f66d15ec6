"""Incremental upsert of newly loaded rows into a stored fact table.

A fact's high-water mark is the maximum load time of its own stored rows, and is published with
them. This assumes that a load is complete before a run reads it, and that later loads have later times.
Rows without a new load of their own are not updated, even if related records have arrived since;
use `remitlake.plans.catch_up` to pick up those changes too.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, lit, struct, when

from remitlake.functions.decimals import round_decimal
from remitlake.functions.keys import encode_key, surrogate_key
from remitlake.models.current_rows import REBUILT_AT
from remitlake.models.facts import DIMENSION_KEYS, LINE_DATE_COLUMNS
from remitlake.models.star import DIMENSION_SOURCES
from remitlake.models.tables import FCT_CLAIMS, FCT_DENIALS, FCT_PAYMENTS
from remitlake.models.warehouse import RUN_NO, BuildRun
from remitlake.operators.joins import join_on_key
from remitlake.operators.latest import latest_loads, get_latest_loads_by_group
from remitlake.operators.marks import (
    HIGH_WATER_MARK,
    high_water_mark,
    filter_after_watermark,
    merge_with_watermark,
)
from remitlake.operators.sizes import is_small
from remitlake.operators.skew import find_high_fanout_groups, find_hot_groups
from remitlake.sources.schemas import CLAIM_KEY, DENIAL_KEY, LINE_KEY, PAYMENT_KEY
from remitlake.storage.scratch import materialize
from remitlake.storage.store import Table, TableStore, TableVersion


def merge_new_loads(store: TableStore, table: Table, staged_df: DataFrame) -> None:
    """Upsert new loads into a table of current rows, evolving its schema to match `staged_df`."""
    watermark = high_water_mark(store, store.current(table))
    store.publish(
        merge_with_watermark(
            store,
            table,
            latest_loads(filter_after_watermark(staged_df, watermark), table.key),
            watermark,
        )
    )


def merge_fact(build: BuildRun, fact: Table) -> TableVersion:
    """Write the next version of the claim, denial or payment fact, unpublished."""
    current_version = build.store.current(fact)
    if not (watermark := high_water_mark(build.store, current_version)):
        return build.write(fact)
    staging_model, build_fact_rows = _FACT_INPUTS[fact]
    loads = build.current.new_loads(staging_model, watermark)
    if loads.isEmpty() and build.has_model_columns(fact):
        return current_version.with_progress(
            run_no=build.run_no(fact), **{HIGH_WATER_MARK: watermark}
        )
    latest_df = build.current.stored_batch(staging_model, watermark)
    batch_df = (
        build_fact_rows(build, loads)
        if latest_df is None
        else build_fact_rows(build, latest_df, are_latest=True)
    )
    return merge_batch(build, fact, batch_df, watermark)


def merge_batch(
    build: BuildRun, fact: Table, batch_df: DataFrame, watermark: str
) -> TableVersion:
    rebuilt_at = build.store.current(fact).progress.get(REBUILT_AT, "")
    merged = merge_with_watermark(
        build.store, fact, build.stamp(fact, batch_df), watermark
    )
    return merged.with_progress(run_no=build.run_no(fact), **{REBUILT_AT: rebuilt_at})


def claim_rows_for(
    build: BuildRun, loads: DataFrame, *, are_latest: bool = False
) -> DataFrame:
    """Build claim fact rows for the staged `loads`, reading only the payments and denials of their claims.

    Set `are_latest` if `loads` is already deduplicated to one row per key.
    """
    event_dfs = build.current.of_claims(lambda: loads, "stg_payments", "stg_denials")
    return build_claim_rows(build, loads, *event_dfs, are_latest=are_latest)


def build_claim_rows(
    build: BuildRun,
    loads: DataFrame,
    payments_df: DataFrame,
    denials_df: DataFrame,
    *,
    are_latest: bool = False,
) -> DataFrame:
    """Build claim fact rows. A large batch with no hot claims is shuffled once for deduplication and both joins."""
    by_claim = not is_small(loads) and find_hot_groups(loads, CLAIM_KEY) is None
    if by_claim:
        lines_df = get_latest_loads_by_group(loads, LINE_KEY, CLAIM_KEY)
    else:
        lines_df = loads if are_latest else latest_loads(loads, LINE_KEY)
    return build.star.claim_rows(lines_df, payments_df, denials_df, loads, by_claim)


def denial_rows_for(
    build: BuildRun, loads: DataFrame, *, are_latest: bool = False
) -> DataFrame:
    lines_df, high_fanout_claims_df = _get_referenced_lines(
        build, loads, *DIMENSION_SOURCES
    )
    denials_df = loads if are_latest else latest_loads(loads, DENIAL_KEY)
    return build.star.denial_rows(
        denials_df, lines_df, high_fanout_claims_df, loads=lines_df
    )


def payment_rows_for(
    build: BuildRun, loads: DataFrame, *, are_latest: bool = False
) -> DataFrame:
    lines_df, high_fanout_claims_df = _get_referenced_lines(build, loads, "provider_id")
    payments_df = loads if are_latest else latest_loads(loads, PAYMENT_KEY)
    return build.star.payment_rows(
        payments_df, lines_df, high_fanout_claims_df, loads=lines_df
    )


def find_drifted_lines(
    stored_df: DataFrame, rebuilt_df: DataFrame, *, by_claim: bool = False
) -> DataFrame:
    """Return the lines whose stored claim fact row differs from the rebuilt one, with the columns that differ.

    With `by_claim`, the join uses only the claim key, so the rebuilt lines are not reshuffled. Every line must then
    have a claim id and no claim may have very many lines, because the join is quadratic within each claim.
    """
    compare_cols = sorted(set(rebuilt_df.columns).difference(LINE_KEY))
    # Keys make up most of a row's size, so shuffle compact encodings that differ exactly when the keys do.
    claim_key = col("claim_key")
    encoded_keys = {name: encode_key(col(name)) for name in DIMENSION_KEYS}
    encoded_keys["claim_key"] = when(
        claim_key == surrogate_key(*LINE_KEY), lit(b"")
    ).otherwise(encode_key(claim_key))
    values = struct(
        *(encoded_keys.get(name, col(name)).alias(name) for name in compare_cols)
    )
    old_df = stored_df.select(*LINE_KEY, RUN_NO, values.alias("stored"))
    new_df = rebuilt_df.select(*LINE_KEY, values.alias("rebuilt"))
    if by_claim:
        # Avoid <=> here: it would make the line id a join key and force a shuffle of the rebuilt lines.
        is_same_line = "ifnull(claim_line_id = _line_id, claim_line_id IS NULL AND _line_id IS NULL)"
        joined_df = old_df.join(
            new_df.withColumnRenamed("claim_line_id", "_line_id"), list(CLAIM_KEY)
        ).filter(is_same_line)
    else:
        joined_df = join_on_key(old_df, new_df, LINE_KEY, "inner", nulls_match=True)
    changed_cols = (
        expr(f"if(stored.{name} <=> rebuilt.{name}, NULL, '{name}')")
        for name in compare_cols
    )
    return joined_df.select(
        *LINE_KEY,
        concat_ws(",", *changed_cols).alias("changed_columns"),
        RUN_NO,
        round_decimal(col("rebuilt.paid_amount") - col("stored.paid_amount")).alias(
            "paid_gap"
        ),
        round_decimal(col("rebuilt.denied_amount") - col("stored.denied_amount")).alias(
            "denied_gap"
        ),
    ).filter(col("changed_columns") != "")


def _get_referenced_lines(
    build: BuildRun, loads: DataFrame, *natural_ids: str
) -> tuple[DataFrame, DataFrame | None]:
    """Return the current lines of the claims referenced by `loads`, and the high-fanout claims among them."""
    (referenced_df,) = build.current.of_claims(lambda: loads, "stg_claims")
    lines_df = materialize(
        referenced_df.select(
            *LINE_KEY, *natural_ids, *LINE_DATE_COLUMNS, "billed_amount"
        )
    )
    return lines_df, find_high_fanout_groups(lines_df, CLAIM_KEY)


# Maps each fact to its source staging model and the function that builds fact rows from new loads.
_FACT_INPUTS = {
    FCT_CLAIMS: ("stg_claims", claim_rows_for),
    FCT_DENIALS: ("stg_denials", denial_rows_for),
    FCT_PAYMENTS: ("stg_payments", payment_rows_for),
}
