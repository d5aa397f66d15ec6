"""Warehouse jobs that run on a directory of Parquet sources.

The sources retain every load, so scheduled runs can be replayed: one per date in `cutoffs`, using
only the data loaded before that date, followed by a final run on all data. With `cutoffs=()` and
a persistent `output_dir`, each of these jobs performs a single scheduled run.
"""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from remitlake.models.star import StarSchema
from remitlake.models.tables import (
    FCT_CLAIMS,
    FCT_DENIALS,
    FCT_PAYMENTS,
    MART_DENIAL_SUMMARY,
    MODEL_TABLES,
)
from remitlake.models.warehouse import BUILT_AT, RUN_NO, BuildRun, Warehouse
from remitlake.operators.stack import union_by_name
from remitlake.plans import history
from remitlake.plans.deliveries import backfill_delivery, restate_denial_codes
from remitlake.plans.drill import run_interrupted_refresh
from remitlake.plans.gated import run_gated_build
from remitlake.plans.incremental import find_drifted_lines, merge_new_loads
from remitlake.plans.refresh import RefreshMode, next_version, iter_replay_runs, refresh
from remitlake.settings import DEFAULT_CUTOFFS, DEFAULT_SETTINGS, Settings
from remitlake.sources.freshness import get_source_volumes
from remitlake.sources.reader import Sources
from remitlake.sources.schemas import LOADED_AT, PAYMENT_KEY
from remitlake.storage.store import Table, TableStore

PAYMENT_EXTRACT = Table("facts", "payment_extract", PAYMENT_KEY)


def warehouse_full_build(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    source_prefix: str = "",
    database: str | None = None,
) -> DataFrame:
    """Rebuild all 18 models from scratch and return the row count and control total of each."""
    warehouse = Warehouse.at(spark, output_dir, database)
    refresh(
        warehouse,
        Sources.from_folder(spark, source_dir, source_prefix),
        settings,
        RefreshMode.FULL,
    )
    return warehouse.control_totals()


def warehouse_incremental_run(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    cutoffs: Sequence[date] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Replay the scheduled refreshes and return the control totals after each run."""
    warehouse = Warehouse.at(spark, output_dir)
    totals = []
    for run_no, run in enumerate(
        iter_replay_runs(Sources.from_folder(spark, source_dir), settings, cutoffs), 1
    ):
        refresh(warehouse, *run)
        totals.append(warehouse.control_totals().select(lit(run_no).alias(RUN_NO), "*"))
    return union_by_name(totals)


def warehouse_restart(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    cutoffs: Sequence[date] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Interrupt the last refresh, then rerun it twice to test recovery; return the totals after each rerun."""
    warehouse = Warehouse.at(spark, output_dir)
    *earlier_runs, last_run = iter_replay_runs(
        Sources.from_folder(spark, source_dir), settings, cutoffs
    )
    for run in earlier_runs:
        refresh(warehouse, *run)
    run_interrupted_refresh(warehouse, *last_run, stop_at=FCT_PAYMENTS)
    totals = []
    for stage in ("recovered", "repeated"):
        reopened = Warehouse.at(spark, warehouse.store.root.location)
        refresh(reopened, *last_run)
        totals.append(reopened.control_totals().select(lit(stage).alias("stage"), "*"))
    return union_by_name(totals)


def warehouse_gated_build(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build and test each model, skipping those downstream of a failure; return each model's status."""
    report = run_gated_build(
        Warehouse.at(spark, output_dir),
        Sources.from_folder(spark, source_dir),
        settings,
    ).report
    row_count_expr = "if(status = 'skipped', NULL, row_count) AS row_count"
    return report.selectExpr(
        "model_name", "status", row_count_expr, "blocking_tests AS failed_tests"
    )


def warehouse_gated_refresh(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    cutoffs: Sequence[date] = DEFAULT_CUTOFFS,
    allowances_pct: Sequence[Decimal | int] = (10, 0, 3),
) -> DataFrame:
    """Replay the scheduled refreshes with tests and a per-run failure tolerance; return each model's status."""
    warehouse = Warehouse.at(spark, output_dir)
    reports = []
    runs = list(
        zip(
            iter_replay_runs(Sources.from_folder(spark, source_dir), settings, cutoffs),
            allowances_pct,
            strict=True,
        )
    )
    for run_no, (run, tolerance_pct) in enumerate(runs, 1):
        result = run_gated_build(
            warehouse, *run, RefreshMode.INCREMENTAL, tolerance_pct
        )
        reports.append(result.report.select(lit(run_no).alias(RUN_NO), "*"))
    return union_by_name(reports)


def warehouse_delivery_backfill(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Backfill the delivered CSV lines, building the warehouse first if needed; return the totals of all tables."""
    warehouse = Warehouse.at(spark, output_dir)
    input_sources = Sources.from_folder(spark, source_dir)
    if not all(map(warehouse.store.current, MODEL_TABLES)):
        input_sources.register_in(warehouse.store)
        refresh(
            warehouse, Sources.from_store(warehouse.store), settings, RefreshMode.FULL
        )
    backfill_counts = backfill_delivery(
        warehouse, input_sources.read("extract_lines"), settings
    )
    row_counts = get_source_volumes(Sources.from_store(warehouse.store)).select(
        "source_name", "row_count"
    )
    source_totals = row_counts.join(backfill_counts, "source_name").withColumn(
        "layer", lit("sources")
    )
    model_totals = warehouse.control_totals().withColumnRenamed(
        "model_name", "table_name"
    )
    return union_by_name(
        [model_totals, source_totals.withColumnRenamed("source_name", "table_name")]
    )


def denial_code_restatement(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the denial fact and mart, restate them with the delivered denial codes, and report the changes."""
    warehouse = Warehouse.at(spark, output_dir)
    star = StarSchema.over(spark, source_dir, settings)
    build = BuildRun(warehouse, star)
    warehouse.publish(build.write(FCT_DENIALS), build.write(MART_DENIAL_SUMMARY))
    return restate_denial_codes(warehouse, star.sources.read("lookup_lines"), settings)


def fct_claims_incremental(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    cutoffs: Sequence[date] = DEFAULT_CUTOFFS,
    mode: RefreshMode = RefreshMode.INCREMENTAL,
) -> DataFrame:
    """Upsert claim lines loaded after the high-water mark; return the claim fact with each row's run number."""
    return _replay_fact(
        StarSchema.over(spark, source_dir, settings),
        output_dir,
        FCT_CLAIMS,
        cutoffs,
        mode,
    )


def fct_denials_incremental(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    cutoffs: Sequence[date] = DEFAULT_CUTOFFS,
    mode: RefreshMode = RefreshMode.INCREMENTAL,
) -> DataFrame:
    """Upsert new denials and appeal updates; return the denial fact with each row's run number."""
    return _replay_fact(
        StarSchema.over(spark, source_dir, settings),
        output_dir,
        FCT_DENIALS,
        cutoffs,
        mode,
    )


def fct_payments_incremental(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = DEFAULT_CUTOFFS,
    mode: RefreshMode = RefreshMode.INCREMENTAL,
) -> DataFrame:
    """Upsert new and corrected payments; return the payment fact with each row's run number."""
    return _replay_fact(
        StarSchema.over(spark, source_dir), output_dir, FCT_PAYMENTS, cutoffs, mode
    )


def fct_claims_catch_up(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    cutoffs: Sequence[date] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Update the claim fact, also applying late-arriving payments, denials and master data to existing rows."""
    star = StarSchema.over(spark, source_dir, settings)
    return _replay_fact(
        star, output_dir, FCT_CLAIMS, cutoffs, RefreshMode.CATCH_UP
    ).drop(RUN_NO)


def fct_denials_catch_up(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    cutoffs: Sequence[date] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Update the denial fact, also applying late claim lines, master data and new categories to existing rows."""
    star = StarSchema.over(spark, source_dir, settings)
    return _replay_fact(
        star, output_dir, FCT_DENIALS, cutoffs, RefreshMode.CATCH_UP
    ).drop(RUN_NO)


def fct_payments_catch_up(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Update the payment fact, also applying late claim lines and contracted rate changes to existing rows."""
    star = StarSchema.over(spark, source_dir)
    return _replay_fact(
        star, output_dir, FCT_PAYMENTS, cutoffs, RefreshMode.CATCH_UP
    ).drop(RUN_NO)


def stale_claim_audit(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    cutoffs: Sequence[date] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """List the claim lines where the incrementally maintained fact differs from a full rebuild."""
    star = StarSchema.over(spark, source_dir, settings)
    star.whole_rows = True
    incremental_df = _replay_fact(
        star, output_dir, FCT_CLAIMS, cutoffs, RefreshMode.INCREMENTAL
    )
    return find_drifted_lines(
        incremental_df, star.fct_claims, by_claim=star.heavy_claims is None
    )


def fact_schema_sync(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    changed_on: date = DEFAULT_CUTOFFS[0],
    old_columns: Sequence[str] = ("claim_id", "paid_amount", "check_eft_number"),
    new_columns: Sequence[str] = (
        "claim_id",
        "paid_amount",
        "payment_method",
        "allowed_amount",
    ),
) -> DataFrame:
    """Evolve the schema of an incremental payments table without a full rebuild."""
    sources = Sources.from_folder(spark, source_dir)
    store = TableStore(spark, output_dir)
    for run_sources, columns in (
        (sources.loaded_before(changed_on), old_columns),
        (sources, new_columns),
    ):
        merge_new_loads(
            store,
            PAYMENT_EXTRACT,
            StarSchema(run_sources).stg_payments.select(
                *PAYMENT_KEY, *columns, LOADED_AT
            ),
        )
    return store.read(PAYMENT_EXTRACT)


def claim_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the status history of each claim line, with validity intervals, from its successive loads."""
    return history.build_status_periods(StarSchema.over(spark, source_dir).stg_claims)


def aging_month_end_backfill(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    months: int = 24,
) -> DataFrame:
    """Backfill point-in-time aging snapshots for recent month ends and return the history table."""
    star = StarSchema.over(spark, source_dir, settings)
    store = TableStore(spark, output_dir)
    month_ends = history.get_previous_month_ends(settings.as_of, months)
    snapshots = history.build_month_end_aging(
        star.stg_claims, star.stg_payments, settings.aging, month_ends
    )
    history.overwrite_snapshots(store, snapshots, month_ends)
    return store.read(history.AGING_HISTORY)


def _replay_fact(
    star: StarSchema,
    output_dir: str | None,
    fact: Table,
    cutoffs: Sequence[date],
    mode: RefreshMode,
) -> DataFrame:
    warehouse = Warehouse.at(star.sources.spark, output_dir)
    for run in iter_replay_runs(star.sources, star.settings, cutoffs):
        warehouse.publish(
            next_version(BuildRun(warehouse, StarSchema(*run)), fact, mode)
        )
    return warehouse.store.read(fact).drop(BUILT_AT)
