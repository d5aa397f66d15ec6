"""A build with data quality gates: when a model fails its tests, all downstream models are skipped."""

from decimal import Decimal
from functools import partial
from graphlib import TopologicalSorter
from typing import NamedTuple

from remitlake.models import tables
from remitlake.models.star import StarSchema
from remitlake.models.warehouse import BuildRun, Warehouse
from remitlake.outcome import CheckResult
from remitlake.plans.refresh import RefreshMode, next_version, prepare_facts
from remitlake.quality.declared import MODEL_TESTS
from remitlake.quality.rules import run_tests
from remitlake.session import create_local_df, run_concurrently
from remitlake.settings import DEFAULT_SETTINGS, Settings
from remitlake.sources.reader import Sources
from remitlake.storage.store import Table

# The upstream models that must pass their tests before each model is built.
MODEL_DEPENDENCIES = {
    **dict.fromkeys(tables.DIMENSIONS, ()),
    tables.FCT_CLAIMS: tables.DIMENSIONS,
    tables.FCT_DENIALS: tables.DIMENSIONS,
    tables.FCT_PAYMENTS: (tables.DIM_PAYERS, tables.DIM_PROVIDERS),
    tables.FCT_AGING: (tables.FCT_CLAIMS,),
    tables.MART_DENIAL_SUMMARY: (tables.FCT_DENIALS,),
    tables.MART_PAYER_PERFORMANCE: (tables.FCT_CLAIMS, tables.FCT_PAYMENTS),
    tables.MART_REVENUE_KPIS: (tables.FCT_CLAIMS, tables.FCT_AGING),
}
_REPORT_SCHEMA = """
    model_name string, status string, row_count bigint, control_total decimal(18,2), failures bigint, blocking_tests int
"""


class _ModelResult(NamedTuple):
    model_name: str
    status: str
    row_count: int | None
    control_total: Decimal | None
    failures: int | None = None
    blocking_tests: int | None = None


def run_gated_build(
    warehouse: Warehouse,
    sources: Sources,
    settings: Settings = DEFAULT_SETTINGS,
    mode: RefreshMode = RefreshMode.FULL,
    allowance_pct: Decimal | int = 0,
) -> CheckResult:
    """Update and test each model whose dependencies passed, and report every model as passed, failed or skipped.

    A test is blocking when its failures exceed `allowance_pct` of the table's rows. A failed model keeps
    its new rows so that the invalid ones can be inspected. A skipped model keeps its existing rows and
    high-water mark, so its next update processes all the loads it missed.
    """
    build = BuildRun(warehouse, StarSchema(sources, settings))
    warehouse.publish_views(build.star)

    def update_and_test(table: Table) -> _ModelResult:
        warehouse.publish(
            next_version(
                build, table, mode if table in tables.MERGED_FACTS else RefreshMode.FULL
            )
        )
        tests_df = run_tests({table.name: MODEL_TESTS[table.name]}, warehouse.model)
        actions = partial(_get_stored_totals, warehouse, table), tests_df.collect
        (row_count, control_total), test_results = run_concurrently(
            warehouse.spark, actions
        )
        blocking_tests = sum(
            100 * result.failures > allowance_pct * row_count for result in test_results
        )
        failures = sum(result.failures for result in test_results)
        return _ModelResult(
            table.name,
            "failed" if blocking_tests else "passed",
            row_count,
            control_total,
            failures,
            blocking_tests,
        )

    model_results: dict[Table, _ModelResult] = {}
    sorter = TopologicalSorter(MODEL_DEPENDENCIES)
    sorter.prepare()
    while ready := sorter.get_ready():
        if tables.FCT_CLAIMS in ready:
            prepare_facts(build, mode)
        # Rebuild the claim fact first, so that the other two facts can read their claim lines from it.
        rebuilds_claims = (
            mode == RefreshMode.FULL
            or warehouse.store.current(tables.FCT_CLAIMS) is None
        )
        priority_tables = [
            table for table in ready if rebuilds_claims and table == tables.FCT_CLAIMS
        ]
        for group in (
            priority_tables,
            [table for table in ready if table not in priority_tables],
        ):
            group_results = run_concurrently(
                warehouse.spark, (partial(update_and_test, table) for table in group)
            )
            model_results.update(zip(group, group_results, strict=True))
        for fact in set(ready).intersection(tables.MERGED_FACTS):
            build.use(fact, warehouse.store.current(fact))
        sorter.done(
            *(table for table in ready if model_results[table].status == "passed")
        )
    for table in MODEL_DEPENDENCIES.keys() - model_results.keys():
        model_results[table] = _ModelResult(
            table.name, "skipped", *_get_stored_totals(warehouse, table)
        )
        warehouse.expose_tables([table])
    report_df = create_local_df(
        warehouse.spark,
        (model_results[table] for table in MODEL_DEPENDENCIES),
        _REPORT_SCHEMA,
    )
    return CheckResult.of(
        "gated build", report_df, lambda row: row["status"] == "passed"
    )


def _get_stored_totals(
    warehouse: Warehouse, table: Table
) -> tuple[int | None, Decimal | None]:
    if not warehouse.store.current(table):
        return None, None
    return tuple(
        warehouse.control_total(table.name).select("row_count", "control_total").first()
    )
