from datetime import date, datetime
from decimal import Decimal

import pytest

from remitlake.models import tables
from remitlake.models.staging import STG_CLAIMS
from remitlake.models.star import StarSchema
from remitlake.models.warehouse import (
    BUILT_AT,
    LAYER_BY_MODEL,
    RUN_NO,
    BuildRun,
    Warehouse,
)
from remitlake.plans import jobs
from remitlake.plans.deliveries import backfill_delivery
from remitlake.plans.drill import run_interrupted_refresh
from remitlake.plans.gated import run_gated_build
from remitlake.plans.refresh import RefreshMode, next_version, iter_replay_runs, refresh
from remitlake.settings import DEFAULT_CUTOFFS, DEFAULT_SETTINGS, Settings
from remitlake.sources import loads
from remitlake.sources.reader import RAW_LAYER, Sources
from remitlake.sources.schemas import LOADED_AT
from remitlake.storage.store import Table
from tests.awkward import generate_edge_case_tables
from tests.support import (
    EARLY,
    LATE,
    assert_same_rows,
    run_sql_definition,
    line,
    make_payment,
    collect_sorted_tuples,
    write_rows,
    write_tables,
)


def update(warehouse, run, mode, fact=tables.FCT_CLAIMS):
    warehouse.publish(next_version(BuildRun(warehouse, StarSchema(*run)), fact, mode))


def test_failed_run_hides_partial_writes_and_restart_or_full_refresh_recovers(
    spark, store, awkward_dir
):
    warehouse = Warehouse(store, "recovery")
    *earlier_runs, last_run = iter_replay_runs(
        Sources.from_folder(spark, awkward_dir), DEFAULT_SETTINGS, DEFAULT_CUTOFFS
    )
    for run in earlier_runs:
        refresh(warehouse, *run)
    versions_before = dict(store.published())
    unused_before = set(store.unused_paths())

    run_interrupted_refresh(warehouse, *last_run, stop_at=tables.FCT_PAYMENTS)
    assert store.current(tables.FCT_CLAIMS) != versions_before[tables.FCT_CLAIMS.path]
    for table in (tables.FCT_PAYMENTS, tables.FCT_AGING, *tables.MARTS):
        assert store.current(table) == versions_before[table.path]
    assert any(
        tables.FCT_PAYMENTS.path in folder
        for folder in set(store.unused_paths()) - unused_before
    )

    restarted_warehouse = Warehouse.at(spark, store.root.location, "recovery")
    refresh(restarted_warehouse, *last_run)
    for fact in tables.MERGED_FACTS:
        expected = run_sql_definition(f"{fact.name}_incremental", awkward_dir)
        assert_same_rows(store.read(fact).drop(BUILT_AT).toArrow(), expected)

    folders_before = [store.current(fact).folders for fact in tables.MERGED_FACTS]
    refresh(restarted_warehouse, *last_run)
    assert [
        store.current(fact).folders for fact in tables.MERGED_FACTS
    ] == folders_before

    refresh(restarted_warehouse, *last_run, "full")
    for name, layer in LAYER_BY_MODEL.items():
        published_df = spark.table(f"recovery_{layer}.{name}")
        assert_same_rows(
            published_df.drop(RUN_NO, BUILT_AT).toArrow(),
            run_sql_definition(name, awkward_dir),
        )
    assert (
        len({store.read(table).first()[BUILT_AT] for table in tables.MODEL_TABLES}) == 1
    )


@pytest.mark.parametrize("max_folders", [1, 8], ids=["compacted", "appended"])
def test_incremental_refresh_after_skipped_run_merges_exactly_the_unprocessed_rows(
    spark, store, tmp_path, monkeypatch, max_folders
):
    monkeypatch.setattr("remitlake.operators.merge.MAX_FOLDERS", max_folders)
    missed_load_time = datetime(2025, 2, 1)
    # Every row is duplicated, some have null IDs, and there are no denials.
    claims = [
        line("old"),
        line(None),
        line("missed", missed_load_time, claim_line_id=None),
        line("new", LATE),
    ]
    payments = [
        make_payment("1", "old"),
        make_payment("2", None, missed_load_time),
        make_payment("3", "missed", LATE),
        make_payment(None, "new"),
    ]
    sources = Sources.from_folder(
        spark, write_tables(tmp_path, claims=claims * 2, payments=payments * 2)
    )
    warehouse, (first_run, second_run, third_run) = Warehouse(store), iter_replay_runs(
        sources, DEFAULT_SETTINGS, DEFAULT_CUTOFFS
    )
    refresh(warehouse, *first_run)
    for run, fact in (
        (second_run, tables.FCT_PAYMENTS),
        (third_run, tables.FCT_PAYMENTS),
        (third_run, tables.FCT_CLAIMS),
    ):
        update(warehouse, run, RefreshMode.INCREMENTAL, fact)
    claims_df = store.read(tables.FCT_CLAIMS).select("claim_id", "paid_amount", RUN_NO)
    assert collect_sorted_tuples(claims_df) == [
        ("missed", 40, 2),
        ("new", 0, 2),
        ("old", 40, 1),
    ]
    payments_df = store.read(tables.FCT_PAYMENTS).select(
        "payment_id", "billed_amount", RUN_NO
    )
    assert collect_sorted_tuples(payments_df) == [
        ("1", 100, 1),
        ("2", None, 2),
        ("3", 100, 3),
    ]


def test_catch_up_matches_full_rebuild_at_every_cutoff(spark, store, awkward_dir):
    warehouse = Warehouse(store)
    cutoffs = [
        date(2020, 1, 1),
        date(2024, 3, 11),
        date(2025, 2, 15),
        date(2025, 2, 15),
    ]
    for sources, settings in iter_replay_runs(
        Sources.from_folder(spark, awkward_dir), DEFAULT_SETTINGS, cutoffs
    ):
        update(warehouse, (sources, settings), RefreshMode.CATCH_UP)
        definition_name = (
            f"fct_claims_on_{sources.cutoff:%Y_%m_%d}"
            if sources.cutoff
            else "fct_claims"
        )
        assert_same_rows(
            warehouse.model("fct_claims").toArrow(),
            run_sql_definition(definition_name, awkward_dir),
        )


def test_catch_up_rewrites_only_affected_claim_lines(spark, store, tmp_path):
    reassigned_payments = [make_payment("3", "loses"), make_payment("3", "gains", LATE)]
    source_dir = write_tables(
        tmp_path,
        claims=[
            line("settled"),
            line("unpaid"),
            line("loses"),
            line("gains"),
            line("enrolled", provider_id="V"),
        ],
        payments=[
            make_payment("1", "settled"),
            make_payment("2", "enrolled"),
            *reassigned_payments,
        ],
        providers=[{"provider_id": "V", LOADED_AT: LATE}],
    )
    for run in iter_replay_runs(
        Sources.from_folder(spark, source_dir), DEFAULT_SETTINGS, [date(2025, 1, 1)]
    ):
        update(Warehouse(store), run, RefreshMode.CATCH_UP)
    fact_df = store.read(tables.FCT_CLAIMS)
    assert_same_rows(
        fact_df.drop(RUN_NO, BUILT_AT).toArrow(),
        run_sql_definition("fct_claims", source_dir),
    )
    assert collect_sorted_tuples(fact_df.where("run_no = 1").select("claim_id")) == [
        ("settled",),
        ("unpaid",),
    ]


@pytest.mark.parametrize(
    "fact", [tables.FCT_DENIALS, tables.FCT_PAYMENTS], ids=lambda fact: fact.name
)
def test_catch_up_rewrites_only_affected_events(spark, store, tmp_path, fact):
    claims = [
        line("quiet"),
        line("late", LATE),
        line("enrolled", provider_id="V"),
        line("retermed"),
    ]
    # Each claim has one payment and one denial, which reuse the claim ID as payer ID and reason code.
    events = [
        {
            **make_payment(claim_id, claim_id),
            "denial_id": claim_id,
            "payer_id": claim_id,
            "denial_reason_code": claim_id,
        }
        for claim_id in ("quiet", "late", "enrolled", "retermed")
    ]
    rates = [(EARLY, Decimal(50)), (LATE, Decimal(60))]
    source_tables = {
        "claims": claims,
        "payments": events,
        "denials": events,
        "providers": [{"provider_id": "V", LOADED_AT: LATE}],
        "payers": [
            {"payer_id": "retermed", LOADED_AT: loaded_at, "contracted_rate_pct": rate}
            for loaded_at, rate in rates
        ],
    }
    initial_sources = Sources.from_folder(
        spark, write_tables(tmp_path / "then", **source_tables)
    ).loaded_before(date(2025, 1, 1))
    current_dir = write_tables(
        tmp_path / "now",
        **source_tables,
        denial_codes=[{"denial_code": "RETERMED", "denial_category": "New"}],
    )
    for sources in (initial_sources, Sources.from_folder(spark, current_dir)):
        update(
            Warehouse(store), (sources, DEFAULT_SETTINGS), RefreshMode.CATCH_UP, fact
        )
    assert_same_rows(
        Warehouse(store).model(fact.name).toArrow(),
        run_sql_definition(fact.name, current_dir),
    )
    assert collect_sorted_tuples(
        store.read(fact).where("run_no = 1").select("claim_id")
    ) == [("quiet",)]


def test_catch_up_repairs_stale_lines_after_incremental_merge(
    spark, store, awkward_dir
):
    runs = iter_replay_runs(
        Sources.from_folder(spark, awkward_dir), DEFAULT_SETTINGS, DEFAULT_CUTOFFS
    )
    for run, mode in zip(
        runs,
        (RefreshMode.CATCH_UP, RefreshMode.INCREMENTAL, RefreshMode.CATCH_UP),
        strict=True,
    ):
        update(Warehouse(store), run, mode)
    assert_same_rows(
        Warehouse(store).model("fct_claims").toArrow(),
        run_sql_definition("fct_claims", awkward_dir),
    )


def test_fact_schema_evolves_without_new_rows(spark, store, tmp_path):
    run = (
        Sources.from_folder(spark, write_tables(tmp_path, claims=[line("A")])),
        DEFAULT_SETTINGS,
    )
    old_star_schema = StarSchema(*run)
    old_star_schema.use(
        "fct_claims",
        old_star_schema.fct_claims.withColumnRenamed("is_pending", "is_waiting"),
    )
    BuildRun(Warehouse(store), old_star_schema).replace(tables.FCT_CLAIMS)
    update(Warehouse(store), run, RefreshMode.INCREMENTAL)
    fact_df = store.read(tables.FCT_CLAIMS)
    assert "is_waiting" not in fact_df.columns
    assert collect_sorted_tuples(fact_df.select("claim_id", "is_pending", RUN_NO)) == [
        ("A", None, 1)
    ]


def test_republished_views_include_new_files(spark, store, tmp_path):
    warehouse = Warehouse(store)
    sources = Sources.from_folder(spark, str(tmp_path), prefix="site_")
    for expected_count, claim_id in enumerate("AB", 1):
        write_rows(
            tmp_path / "site_claims.parquet" / f"{claim_id}.parquet",
            "claims",
            [line(claim_id)],
        )
        warehouse.publish_views(StarSchema(sources), [STG_CLAIMS])
        assert warehouse.model("stg_claims").count() == expected_count


def test_failed_model_skips_only_downstream_models(spark, store, tmp_path):
    # One payment joins to two claim lines, producing a duplicate key in the payment fact.
    source_dir = write_tables(
        tmp_path,
        claims=[line("A"), line("A", claim_line_id="2")],
        payments=[make_payment("1", "A")],
    )
    result = run_gated_build(Warehouse(store), Sources.from_folder(spark, source_dir))
    not_passed_df = result.report.where("status <> 'passed'").select(
        "model_name", "status", "row_count", "blocking_tests"
    )
    assert collect_sorted_tuples(not_passed_df) == [
        ("fct_payments", "failed", 2, 1),
        ("mart_payer_performance", "skipped", None, None),
    ]
    assert (result.ok, result.passed) == (False, 9)
    assert store.read(tables.FCT_PAYMENTS).count() == 2
    assert not store.root.exists(tables.MART_PAYER_PERFORMANCE.path)


@pytest.mark.parametrize("months", [1, 8])
def test_backfill_overwrites_only_requested_month_ends(
    spark, store, awkward_dir, months
):
    options = {"output_dir": store.root.location}
    jobs.aging_month_end_backfill(
        spark, awkward_dir, settings=Settings(date(2025, 6, 15)), months=23, **options
    )
    history_df = jobs.aging_month_end_backfill(
        spark, awkward_dir, months=months, **options
    )
    assert_same_rows(
        history_df.toArrow(),
        run_sql_definition("aging_month_end_backfill", awkward_dir),
    )


def assert_views_match_tables(warehouse):
    unused_prefixes = tuple(
        f"{path.removeprefix('file:')}/" for path in warehouse.store.unused_paths()
    )
    for table in filter(warehouse.store.current, tables.MODEL_TABLES):
        view_df = warehouse.spark.table(
            warehouse.catalog.name_of(table.layer, table.name)
        )
        assert_same_rows(view_df.toArrow(), warehouse.store.read(table).toArrow())
        assert not any(
            file.removeprefix("file://").startswith(unused_prefixes)
            for file in view_df.inputFiles()
        )


def test_catalog_views_match_tables_in_every_refresh_mode(spark, store, awkward_dir):
    warehouse = Warehouse(store)
    cutoffs = [date(2024, 6, 1), *DEFAULT_CUTOFFS]
    runs = iter_replay_runs(
        Sources.from_folder(spark, awkward_dir), DEFAULT_SETTINGS, cutoffs
    )
    for run, mode in zip(
        runs,
        (
            RefreshMode.CATCH_UP,
            RefreshMode.CATCH_UP,
            RefreshMode.INCREMENTAL,
            RefreshMode.FULL,
        ),
        strict=True,
    ):
        refresh(warehouse, *run, mode)
        assert_views_match_tables(warehouse)


def test_invalid_merged_batch_blocks_downstream_marts_until_within_tolerance(
    spark, store, tmp_path
):
    overrides = {"service_date": date(2024, 1, 1)}
    claims = [
        *(line(claim_id, **overrides) for claim_id in "ABC"),
        line("bad", LATE, billed_amount=Decimal(-1), **overrides),
    ]
    warehouse = Warehouse(store)
    sources = Sources.from_folder(spark, write_tables(tmp_path, claims=claims))
    assert run_gated_build(
        warehouse, sources.loaded_before(date(2025, 1, 1)), mode=RefreshMode.INCREMENTAL
    ).ok
    mart_version = store.current(tables.MART_REVENUE_KPIS)

    blocked_result = run_gated_build(
        warehouse, sources, mode=RefreshMode.INCREMENTAL, allowance_pct=Decimal("24.9")
    )
    assert collect_sorted_tuples(blocked_result.report.where("status <> 'passed'")) == [
        ("fct_aging", "skipped", 3, 300, None, None),
        ("fct_claims", "failed", 4, 0, 1, 1),
        ("mart_payer_performance", "skipped", 1, 0, None, None),
        ("mart_revenue_kpis", "skipped", 1, 0, None, None),
    ]
    assert (
        not blocked_result.ok
        and store.current(tables.MART_REVENUE_KPIS) == mart_version
    )
    assert len(store.current(tables.FCT_CLAIMS).folders) == 2
    assert_views_match_tables(warehouse)

    assert run_gated_build(
        warehouse, sources, mode=RefreshMode.INCREMENTAL, allowance_pct=25
    ).ok
    assert warehouse.model("mart_revenue_kpis").first().gross_charges == 299


def test_gated_refresh_with_full_tolerance_matches_ungated_refresh(spark, awkward_dir):
    actual_df = jobs.warehouse_gated_refresh(
        spark, awkward_dir, allowances_pct=[100] * 3
    )
    expected = run_sql_definition("warehouse_incremental_run", awkward_dir)
    expected = expected.filter(
        [layer != "staging" for layer in expected["layer"].to_pylist()]
    ).drop("layer")
    assert_same_rows(actual_df.select(*expected.column_names).toArrow(), expected)


def assert_matches_full_rebuild(warehouse, *model_names):
    rebuilt = StarSchema(Sources.from_store(warehouse.store))
    for name in model_names:
        assert_same_rows(warehouse.model(name).toArrow(), rebuilt.model(name).toArrow())


def test_backdated_delivery_is_appended_once_and_merged_into_facts(
    spark, store, tmp_path
):
    source_dir = write_tables(
        tmp_path,
        **{
            **generate_edge_case_tables(seed=1),
            "extract_lines": generate_edge_case_tables(2)["extract_lines"],
        },
    )
    warehouse = Warehouse(store)
    file_sources = Sources.from_folder(spark, source_dir)
    first_report, rerun_report = (
        jobs.warehouse_delivery_backfill(
            spark, source_dir, output_dir=store.root.location
        ).toPandas()
        for _ in range(2)
    )
    assert_matches_full_rebuild(warehouse, *LAYER_BY_MODEL)
    assert all(len(store.current(fact).folders) > 1 for fact in tables.MERGED_FACTS)
    assert (
        Sources.from_store(store).locations["claims"][0]
        == file_sources.locations["claims"][0]
    )

    first_report, rerun_report = (
        report.set_index("table_name").sort_index()
        for report in (first_report, rerun_report)
    )
    assert first_report[["row_count", "control_total"]].equals(
        rerun_report[["row_count", "control_total"]]
    )
    assert (
        len(first_report) == 25
        and rerun_report["appended_rows"].sum()
        == 0
        < first_report["appended_rows"].min()
    )
    for load_stats in run_sql_definition("source_extract_load", source_dir).to_pylist():
        counts = first_report.loc[load_stats["source_name"]]
        assert (
            counts["row_count"]
            == file_sources.read(load_stats["source_name"]).count()
            + counts["appended_rows"]
        )
        assert (
            counts["appended_rows":].sum()
            == load_stats["loaded_rows"] + load_stats["rejected_rows"]
        )
    assert (
        store.read(Table(RAW_LAYER, loads.REJECTED_LINES))
        .where("reject_reason = 'unknown source'")
        .count()
        == 1
    )


def test_backfill_completes_delivery_interrupted_after_append(spark, store, sample_dir):
    warehouse = Warehouse(store)
    file_sources = Sources.from_folder(spark, sample_dir)
    file_sources.register_in(store)
    refresh(warehouse, Sources.from_store(store))
    loads.append_sources(
        loads.ValidatedLines(file_sources.read("extract_lines"), loads.APPEND_LAYOUTS),
        store,
    )
    backfill_delivery(warehouse, file_sources.read("extract_lines"))
    assert_matches_full_rebuild(warehouse, *(fact.name for fact in tables.MERGED_FACTS))


def test_redelivered_then_reverted_rate_propagates_to_stored_payments(
    spark, store, tmp_path
):
    rates = [(EARLY, 50), (LATE, 60), (LATE.replace(month=6), 50)]
    delivery_lines = (f"Y,,,,,,{rate},{loaded_at}" for loaded_at, rate in rates[1:])
    source_dir = write_tables(
        tmp_path,
        claims=[line("A")],
        payments=[make_payment("1", "A", LATE, payer_id="Y")],
        payers=[
            {
                "payer_id": "Y",
                LOADED_AT: loaded_at,
                "contracted_rate_pct": Decimal(rate),
            }
            for loaded_at, rate in rates[:2]
        ],
        extract_lines=[
            {"line_id": line_id, "source_name": "payers", "line": text}
            for line_id, text in enumerate(delivery_lines)
        ],
    )
    jobs.warehouse_delivery_backfill(spark, source_dir, output_dir=store.root.location)
    assert store.read(tables.FCT_PAYMENTS).first().contract_variance_pct == 40 - 50


def test_new_denial_code_version_restates_fact_and_mart(spark, store, sample_dir):
    jobs.denial_code_restatement(spark, sample_dir, output_dir=store.root.location)
    Sources.from_folder(spark, sample_dir).register_in(store)
    assert_matches_full_rebuild(Warehouse(store), "fct_denials", "mart_denial_summary")
    assert collect_sorted_tuples(
        store.read(tables.FCT_DENIALS).select(RUN_NO).distinct()
    ) == [(1,), (2,)]
