"""Current-state tables for claim lines, payments and denials, sorted by claim id and stored alongside the facts.

An incremental run needs all records of the few claims referenced by its batch. Reading them from the raw
sources would require a full scan; these tables let the scan skip the files and pages of other claims.
"""

import threading
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame

from remitlake.models.staging import STAGING_MODELS
from remitlake.models.star import StarSchema
from remitlake.models.tables import MERGED_FACTS
from remitlake.operators.key_set import KeySet
from remitlake.operators.latest import latest_loads
from remitlake.operators.marks import (
    HIGH_WATER_MARK,
    high_water_mark,
    filter_after_watermark,
    merge_with_watermark,
)
from remitlake.operators.merge import write_current
from remitlake.session import run_concurrently
from remitlake.sources.file_index import build_new_files_filter, build_file_index
from remitlake.sources.schemas import (
    CLAIM_KEY,
    DENIAL_KEY,
    LINE_KEY,
    LOADED_AT,
    PAYMENT_KEY,
)
from remitlake.storage.store import Table, TableStore, TableVersion

REBUILT_AT = "rebuilt_at"
# Progress key, set only while a table's newest folder holds exactly the deduplicated rows loaded after this watermark.
_BATCH_AFTER = "batch_after"

# Keyed by upstream staging model name.
CURRENT_TABLES = {
    "stg_claims": Table("state", "current_lines", LINE_KEY, sorted_by="claim_id"),
    "stg_payments": Table(
        "state", "current_payments", PAYMENT_KEY, sorted_by="claim_id"
    ),
    "stg_denials": Table("state", "current_denials", DENIAL_KEY, sorted_by="claim_id"),
}
# Map each payment and denial to every claim it has ever referenced, sorted by payment or denial id.
_CLAIM_MAPPING_TABLES = {
    "stg_payments": Table(
        "state", "payment_claims", (*PAYMENT_KEY, *CLAIM_KEY), sorted_by="payment_id"
    ),
    "stg_denials": Table(
        "state", "denial_claims", (*DENIAL_KEY, *CLAIM_KEY), sorted_by="denial_id"
    ),
}


class CurrentStateTables:
    """Lazily creates or updates each current-state table on first access in a run.

    `back_dated` maps staging model names to late-arriving rows that must be treated as new regardless of load time.
    """

    def __init__(
        self, store: TableStore, star: StarSchema, back_dated: Mapping[str, DataFrame]
    ):
        self._store = store
        self._star = star
        self.back_dated = back_dated
        self._locks = defaultdict(threading.Lock)
        self._file_indexes: dict[str, DataFrame] = {}
        self._file_filters: dict[tuple[str, str], Column] = {}
        self._updated: set[Table] = set()

    def write_anew(self, model: str, rebuilt_at: str) -> DataFrame:
        """Write and return all current rows of a model before the facts are built with the same `rebuilt_at`."""
        return self._store.read(
            self._up_to_date(model, CURRENT_TABLES[model], ["*"], rebuilt_at)
        )

    def new_loads(self, model: str, watermark: str) -> DataFrame:
        """Return a staging model's rows loaded after the watermark, skipping files that contain none."""
        new_rows = filter_after_watermark(self._star.model(model), watermark)
        if not self._star.sources.in_catalog and len(new_rows.inputFiles()) > 1:
            new_rows = new_rows.filter(self._in_new_files(model, watermark))
        return (
            new_rows.unionByName(self.back_dated[model])
            if model in self.back_dated
            else new_rows
        )

    def stored_batch(self, model: str, watermark: str) -> DataFrame | None:
        """Return the deduplicated rows after the watermark if they are exactly the table's last batch, else None."""
        table = CURRENT_TABLES[model]
        if not self._store.current(table):
            return None
        version = self._store.current(self._up_to_date(model, table, ["*"]))
        if version.progress.get(_BATCH_AFTER) != watermark:
            return None
        return self._store.scan(version.with_folders(version.folders[-1:]))

    def of_claims(
        self, find_claims: Callable[[], DataFrame], *models: str
    ) -> list[DataFrame]:
        """Return each model's rows for the claims from `find_claims`, which runs concurrently with the table updates."""

        def build_claim_keys() -> KeySet:
            return KeySet(find_claims(), CLAIM_KEY).with_ranges()

        update_tasks = (
            partial(self._up_to_date, model, CURRENT_TABLES[model], ["*"])
            for model in models
        )
        claim_keys, *tables = run_concurrently(
            self._store.spark, [build_claim_keys, *update_tasks]
        )
        return [
            self._store.look_up(table, claim_keys, unique_keys=True) for table in tables
        ]

    def look_up(self, model: str, keys: KeySet) -> DataFrame:
        return self._store.look_up(
            self._up_to_date(model, CURRENT_TABLES[model], ["*"]), keys
        )

    def claims_ever_named(self, model: str, event_keys: KeySet) -> DataFrame:
        table = _CLAIM_MAPPING_TABLES[model]
        return self._store.look_up(
            self._up_to_date(model, table, [*table.key, LOADED_AT]),
            event_keys.with_ranges(),
        )

    def _in_new_files(self, model: str, watermark: str) -> Column:
        with self._locks[model, watermark]:
            if (model, watermark) not in self._file_filters:
                self._file_filters[model, watermark] = build_new_files_filter(
                    self._file_index(model), watermark
                )
        return self._file_filters[model, watermark]

    def _file_index(self, model: str) -> DataFrame:
        with self._locks[model]:
            if model not in self._file_indexes:
                source = next(
                    staging.source
                    for staging in STAGING_MODELS
                    if staging.name == model
                )
                self._file_indexes[model] = build_file_index(
                    self._store, self._star.sources, source
                )
        return self._file_indexes[model]

    def _up_to_date(
        self, model: str, table: Table, columns: Sequence[str], rebuilt_at: str = ""
    ) -> Table:
        with self._locks[table]:
            if table not in self._updated:
                self._store.publish(
                    self._next_version(model, table, columns, rebuilt_at)
                )
                self._updated.add(table)
        return table

    def _next_version(
        self, model: str, table: Table, columns: Sequence[str], rebuilt_at: str
    ) -> TableVersion:
        """Upsert new rows or rebuild the table. A full refresh of a fact invalidates stored history, forcing a rebuild."""
        current_version, *fact_versions = map(
            self._store.current, (table, *MERGED_FACTS)
        )
        is_first_run = bool(rebuilt_at)
        rebuilt_at = rebuilt_at or max(
            (fact.progress.get(REBUILT_AT, "") for fact in fact_versions if fact),
            default="",
        )
        schema = TableVersion.schema_of(self._star.model(model).select(*columns))

        def read_new_rows(watermark: str) -> DataFrame:
            return self.new_loads(model, watermark).select(*columns)

        if (
            current_version
            and current_version.progress[REBUILT_AT] == rebuilt_at
            and current_version.schema == schema
        ):
            watermark = current_version.progress[HIGH_WATER_MARK]
            version = merge_with_watermark(
                self._store,
                table,
                latest_loads(read_new_rows(watermark), table.key),
                watermark,
            )
            is_append_only = (
                version.folders[:-1] == current_version.folders
                and model not in self.back_dated
            )
            if is_append_only:
                # Skip an empty batch so that a restarted run can still find the previous batch.
                version = (
                    version.with_progress(**{_BATCH_AFTER: watermark})
                    if version.progress[HIGH_WATER_MARK] > watermark
                    else current_version
                )
        else:
            # The first run reads every file and defers building the file index to the second run.
            version = write_current(
                self._store,
                table,
                self._star.model(model) if is_first_run else read_new_rows(""),
            )
        return version.with_progress(
            **{
                REBUILT_AT: rebuilt_at,
                HIGH_WATER_MARK: high_water_mark(self._store, version),
            }
        )
