"""Recovery drill: inject a failure between the write and publish steps of a refresh to test the restart."""

from remitlake.models.warehouse import Warehouse
from remitlake.plans.refresh import refresh
from remitlake.settings import Settings
from remitlake.sources.reader import Sources
from remitlake.storage.store import Table, TableStore, TableVersion


class _SimulatedFailure(Exception):
    """The failure injected by the recovery drill."""


class _FailingStore(TableStore):
    """A view of a store that raises just before the given table is published."""

    def __init__(self, store: TableStore, table: Table):
        super().__init__(store.spark, store.root.location)
        self._doomed = table.path

    def publish(self, *versions: TableVersion) -> None:
        if any(version.table == self._doomed for version in versions):
            raise _SimulatedFailure(self._doomed)
        super().publish(*versions)


def run_interrupted_refresh(
    warehouse: Warehouse, sources: Sources, settings: Settings, stop_at: Table
) -> None:
    """Run a refresh that fails after writing the new rows of `stop_at` but before publishing them."""
    try:
        refresh(
            Warehouse(
                _FailingStore(warehouse.store, stop_at), warehouse.catalog.prefix
            ),
            sources,
            settings,
        )
    except _SimulatedFailure:
        return
    raise ValueError(f"a refresh never publishes {stop_at.path}")
