"""Backfill a delivery of records, or apply a new version of the denial codes, in an existing warehouse."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if

from remitlake.functions.decimals import total_or_zero
from remitlake.models.current_rows import CURRENT_TABLES
from remitlake.models.facts import get_recategorized_denials, apply_category_overrides
from remitlake.models.staging import STAGING_MODELS, StagingModel
from remitlake.models.star import StarSchema
from remitlake.models.tables import FCT_DENIALS, MART_DENIAL_SUMMARY
from remitlake.models.warehouse import BuildRun, Warehouse
from remitlake.operators.joins import join_on_key
from remitlake.operators.key_set import KeySet
from remitlake.operators.marks import high_water_mark
from remitlake.plans.incremental import merge_batch
from remitlake.plans.refresh import RefreshMode, refresh
from remitlake.session import run_concurrently
from remitlake.settings import DEFAULT_SETTINGS, Settings
from remitlake.sources import loads
from remitlake.sources.reader import Sources
from remitlake.sources.schemas import DENIAL_KEY
from remitlake.storage.scratch import materialize


def backfill_delivery(
    warehouse: Warehouse, lines_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Append delivered CSV lines to the stored sources and update every model, regardless of load time.

    The facts are updated from all records in the delivery, not only the newly appended ones. The call is
    therefore idempotent, and a retry completes an interrupted run. Returns the line counts by source.
    """
    delivery = loads.ValidatedLines(lines_df, loads.APPEND_LAYOUTS)
    counts_df = loads.append_sources(delivery, warehouse.store)
    sources = Sources.from_store(warehouse.store)

    def stage_backfill_loads(model: StagingModel) -> tuple[str, DataFrame]:
        records_df = delivery.accepted(model.source)
        if table := CURRENT_TABLES.get(model.name):
            # A backdated load may not be the latest for its key, so include all other loads of that key.
            records_df = KeySet(records_df, table.key, nulls_match=True).keep(
                sources.read(model.source)
            )
        return model.name, materialize(model.clean(records_df, settings.as_of))

    backdated_loads = run_concurrently(
        warehouse.spark,
        (partial(stage_backfill_loads, model) for model in STAGING_MODELS),
    )
    refresh(warehouse, sources, settings, RefreshMode.CATCH_UP, dict(backdated_loads))
    return counts_df


def restate_denial_codes(
    warehouse: Warehouse, lines_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Replace the denial code lookup with the given CSV lines, and restate the denial fact and mart.

    Only fact rows whose denial reason changes are written, no raw denials are read, and all tables are
    published in one step. Returns a summary of the category changes.
    """
    store = warehouse.store
    before_df = warehouse.model(FCT_DENIALS.name)
    codes_version, rejected_version = (
        store.write(*table_and_df)
        for table_and_df in loads.parse_denial_codes(lines_df).items()
    )
    recategorized_df = get_recategorized_denials(
        before_df,
        apply_category_overrides(
            store.scan(codes_version), settings.denial_category_overrides
        ),
    )
    build = BuildRun(warehouse, StarSchema(Sources.from_store(store), settings))
    current_version = store.current(FCT_DENIALS)
    merged = merge_batch(
        build, FCT_DENIALS, recategorized_df, high_water_mark(store, current_version)
    )
    fact_version = merged.with_progress(
        **{**current_version.progress, **merged.progress}
    )
    build.use(FCT_DENIALS, fact_version)
    warehouse.publish(
        codes_version, rejected_version, fact_version, build.write(MART_DENIAL_SUMMARY)
    )
    return summarize_category_changes(before_df, warehouse.model(FCT_DENIALS.name))


def summarize_category_changes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Aggregate rows, denials and amounts by payer, old category and new category across two denial fact versions."""
    join_key = [*DENIAL_KEY, "claim_line_id"]
    old_categories_df = before_df.selectExpr(
        *join_key,
        "denial_category AS old_category",
        "denial_description AS old_description",
    )
    return (
        join_on_key(after_df, old_categories_df, join_key, "inner", nulls_match=True)
        .groupBy(
            "payer_key", "old_category", col("denial_category").alias("new_category")
        )
        .agg(
            count("*").alias("fact_rows"),
            count_distinct("denial_id").alias("denial_count"),
            count_if(col("denial_description") != col("old_description")).alias(
                "redescribed_rows"
            ),
            total_or_zero("denied_amount").alias("denied_amount"),
        )
    )
