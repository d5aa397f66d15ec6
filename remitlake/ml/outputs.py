"""Storage for model artifacts: fitted parameters, scores and evaluation metrics."""

import logging

from pyspark.sql import DataFrame

from remitlake.storage.store import Table, TableStore

log = logging.getLogger(__name__)


class ModelOutputs:
    """Reads and writes a model's `ml/<name>_<artifact>` tables, such as `model`, `scores` and `quality`."""

    def __init__(self, store: TableStore, name: str):
        self._store = store
        self._name = name

    def save(self, artifact: str, df: DataFrame) -> DataFrame:
        """Overwrite an artifact's table and return the stored rows."""
        self._store.replace({self._table(artifact): df})
        return self.load(artifact)

    def load(self, artifact: str) -> DataFrame:
        return self._store.read(self._table(artifact))

    def report(self, metrics: DataFrame) -> None:
        """Save and log a single-row evaluation report."""
        saved = self.save("quality", metrics)
        if log.isEnabledFor(logging.INFO):
            log.info("%s on held-out rows: %s", self._name, saved.first().asDict())

    def _table(self, artifact: str) -> Table:
        return Table("ml", f"{self._name}_{artifact}")
