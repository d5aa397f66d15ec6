"""Warehouse refresh: the single entry point for initial, scheduled, restarted and full runs."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from datetime import date
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame

from remitlake.models import tables
from remitlake.models.star import StarSchema
from remitlake.models.warehouse import BuildRun, Warehouse
from remitlake.plans.catch_up import catch_up_fact
from remitlake.plans.incremental import merge_fact
from remitlake.session import run_concurrently
from remitlake.settings import DEFAULT_SETTINGS, Settings
from remitlake.sources.reader import Sources
from remitlake.storage.store import Table, TableVersion

# Models rebuilt from the facts on every run. Each model depends on the previous one in its chain.
_REBUILT_CHAINS = (
    (tables.FCT_AGING, tables.MART_REVENUE_KPIS),
    (tables.MART_PAYER_PERFORMANCE,),
    (tables.MART_DENIAL_SUMMARY,),
)


class RefreshMode(StrEnum):
    """Refresh strategy for the claim, denial and payment facts."""

    INCREMENTAL = "incremental"
    CATCH_UP = "catch-up"
    FULL = "full"


def refresh(
    warehouse: Warehouse,
    sources: Sources,
    settings: Settings = DEFAULT_SETTINGS,
    mode: RefreshMode = RefreshMode.INCREMENTAL,
    back_dated: Mapping[str, DataFrame] | None = None,
) -> None:
    """Publish staging, dimensions, facts, aging and marts, in that order.

    Tables are published atomically and each fact tracks its own high-water mark, so an interrupted
    run can be resumed by calling this again. Aging and the marts are published together, so reports
    never mix data from two runs. Catch-up mode also processes the staged loads in `back_dated`.
    """
    build = BuildRun(warehouse, StarSchema(sources, settings), back_dated)
    initial_tasks = partial(warehouse.publish_views, build.star), partial(
        build.replace, *tables.DIMENSIONS
    )
    run_concurrently(warehouse.spark, initial_tasks)
    _refresh_facts(build, mode)
    versions_by_chain = run_concurrently(
        warehouse.spark,
        (partial(_write_in_order, build, chain) for chain in _REBUILT_CHAINS),
    )
    warehouse.publish(*(version for chain in versions_by_chain for version in chain))


def prepare_facts(build: BuildRun, mode: RefreshMode) -> None:
    """Materialize the current rows on the first incremental run, so it and later runs share one deduplication."""
    if mode == RefreshMode.INCREMENTAL and not any(
        map(build.store.current, tables.MERGED_FACTS)
    ):
        build.store_current_rows()


def next_version(build: BuildRun, fact: Table, mode: RefreshMode) -> TableVersion:
    """Write the next version of a merged fact in the given mode, without publishing it."""
    match RefreshMode(mode):
        case RefreshMode.FULL:
            return build.write(fact)
        case RefreshMode.CATCH_UP:
            return catch_up_fact(build, fact)
        case RefreshMode.INCREMENTAL:
            return merge_fact(build, fact)


def iter_replay_runs(
    sources: Sources, settings: Settings, cutoffs: Sequence[date]
) -> Iterator[tuple[Sources, Settings]]:
    """Yield the sources and settings as of each cutoff date, followed by those of the current run."""
    for cutoff in cutoffs:
        yield sources.loaded_before(cutoff), replace(settings, as_of=cutoff)
    yield sources, settings


def _refresh_facts(build: BuildRun, mode: RefreshMode) -> None:
    prepare_facts(build, mode)
    claim_fact, *event_facts = tables.MERGED_FACTS
    # When the claim fact is rebuilt, write it first so the other two facts can read claim lines from it.
    # An incrementally merged claim fact may have stale keys, so they must not read from it in that case.
    rebuilds_claims = (
        mode == RefreshMode.FULL or build.store.current(claim_fact) is None
    )
    for facts in (
        ([claim_fact], event_facts) if rebuilds_claims else (tables.MERGED_FACTS,)
    ):
        for version in run_concurrently(
            build.store.spark,
            (partial(next_version, build, fact, mode) for fact in facts),
        ):
            build.warehouse.publish(version)
    for fact in tables.MERGED_FACTS:
        build.use(fact, build.store.current(fact))


def _write_in_order(build: BuildRun, chain: Sequence[Table]) -> list[TableVersion]:
    return [build.write(table) for table in chain]
