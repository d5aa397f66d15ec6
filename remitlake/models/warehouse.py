"""Publishes staging models as catalog views and all other models as tables in a table store."""

from collections.abc import Iterable, Mapping
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial
from typing import Self
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from remitlake.functions.dates import timestamp_literal
from remitlake.functions.decimals import round_decimal, total_or_zero
from remitlake.models.current_rows import CURRENT_TABLES, REBUILT_AT, CurrentStateTables
from remitlake.models.staging import STAGING_LAYER, STAGING_MODELS, StagingModel
from remitlake.models.star import StarSchema
from remitlake.models.tables import MODEL_TABLES
from remitlake.operators.stack import union_by_name
from remitlake.session import run_concurrently
from remitlake.settings import DEFAULT_SETTINGS, Settings
from remitlake.sources.reader import SOURCE_NAMES_LAYER, Sources
from remitlake.storage.catalog import Catalog
from remitlake.storage.store import Table, TableStore, TableVersion

RUN_NO = "run_no"
BUILT_AT = "built_at"

# The column summed for each model's control total, used to reconcile it with upstream and downstream models.
CONTROL_COLUMNS = {
    "stg_claims": "billed_amount",
    "stg_denials": "denied_amount",
    "stg_payments": "paid_amount",
    "fct_claims": "paid_amount",
    "fct_denials": "denied_amount",
    "fct_payments": "paid_amount",
    "fct_aging": "outstanding_balance",
    "mart_denial_summary": "total_denied_amount",
    "mart_payer_performance": "total_paid",
    "mart_revenue_kpis": "net_collections",
}

LAYER_BY_MODEL = {
    **{model.name: STAGING_LAYER for model in STAGING_MODELS},
    **{table.name: table.layer for table in MODEL_TABLES},
}


class Warehouse:
    """A store of model tables, and the `<database>_<layer>` catalog databases that expose them.

    If `database` is omitted, the prefix is derived from the store's location, so that a trial build
    can never redefine the views of another warehouse.
    """

    def __init__(self, store: TableStore, database: str | None = None):
        self.spark = store.spark
        self.store = store
        self.catalog = Catalog(
            store,
            database
            or f"remitlake_{uuid5(NAMESPACE_URL, store.root.location).hex[:12]}",
        )

    @classmethod
    def at(
        cls, spark: SparkSession, root: str | None = None, database: str | None = None
    ) -> Self:
        return cls(TableStore(spark, root), database)

    def model(self, name: str) -> DataFrame:
        """Read a published model without its audit columns."""
        layer = LAYER_BY_MODEL[name]
        if layer == STAGING_LAYER:
            return self.spark.table(self.catalog.name_of(layer, name))
        return self.store.read(Table(layer, name)).drop(RUN_NO, BUILT_AT)

    def star(
        self, sources: Sources, settings: Settings = DEFAULT_SETTINGS
    ) -> StarSchema:
        """Return a star schema backed by a consistent snapshot of the published tables, avoiding recomputation."""
        return StarSchema.over(self.spark, self.as_input(sources), settings)

    def as_input(self, sources: Sources) -> Sources:
        """Return `sources` with the published tables attached, to pass to a job in place of a source directory."""
        published = zip(
            MODEL_TABLES, self.store.read_together(*MODEL_TABLES), strict=True
        )
        return replace(
            sources,
            built_models={
                table.name: df.drop(RUN_NO, BUILT_AT) for table, df in published
            },
        )

    def publish_views(
        self, star: StarSchema, models: Iterable[StagingModel] = STAGING_MODELS
    ) -> None:
        run_concurrently(
            self.spark,
            (
                partial(m.publish, star.sources, self.catalog, star.settings.as_of)
                for m in models
            ),
        )

    def publish(self, *versions: TableVersion) -> None:
        """Atomically publish the table versions, then update their catalog entries."""
        self.store.publish(*versions)
        paths = {version.table for version in versions}
        self.expose_tables(table for table in MODEL_TABLES if table.path in paths)

    def expose_tables(self, tables: Iterable[Table] = MODEL_TABLES) -> None:
        """Register the current version of each published table in the catalog for SQL access."""
        published_tables = (table for table in tables if self.store.current(table))
        run_concurrently(
            self.spark,
            (partial(self.catalog.expose, table) for table in published_tables),
        )

    def unused_paths(self) -> list[str]:
        """Return paths a retention job may delete, first refreshing catalog entries a crashed run may have left stale."""
        self.expose_tables()
        referenced_paths = self.catalog.external_paths(SOURCE_NAMES_LAYER)
        return [
            path for path in self.store.unused_paths() if path not in referenced_paths
        ]

    def control_totals(self) -> DataFrame:
        """Return the row count and control total of each of the 18 models as currently published."""
        return union_by_name(
            run_concurrently(
                self.spark,
                (partial(self.control_total, name) for name in LAYER_BY_MODEL),
            )
        )

    def control_total(self, name: str) -> DataFrame:
        amount = (
            total_or_zero(CONTROL_COLUMNS[name])
            if name in CONTROL_COLUMNS
            else round_decimal(lit(None))
        )
        return self.model(name).select(
            lit(name).alias("model_name"),
            lit(LAYER_BY_MODEL[name]).alias("layer"),
            count("*").alias("row_count"),
            amount.alias("control_total"),
        )


class BuildRun:
    """A run that writes star schema models to a warehouse, all with the same build timestamp."""

    def __init__(
        self,
        warehouse: Warehouse,
        star: StarSchema,
        backdated_rows: Mapping[str, DataFrame] | None = None,
    ):
        self.warehouse = warehouse
        self.store = warehouse.store
        self.star = star
        star.whole_rows = True
        self.current = CurrentStateTables(self.store, star, backdated_rows or {})
        self._started = datetime.now(UTC).replace(tzinfo=None)

    def run_no(self, table: Table) -> int:
        """Return the table's last published run number plus one, or 1 if it has never been published."""
        current_version = self.store.current(table)
        return current_version.progress[RUN_NO] + 1 if current_version else 1

    def stamp(self, table: Table, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                RUN_NO: lit(self.run_no(table)),
                BUILT_AT: timestamp_literal(self._started),
            }
        )

    def has_model_columns(self, table: Table) -> bool:
        """Check whether the stored table's schema matches the model's current schema, without reading data."""
        schema_only_star = StarSchema(self.star.sources, self.star.settings)
        schema_only_star.hot_claims = schema_only_star.heavy_claims = None
        return self.store.current(table).schema == TableVersion.schema_of(
            self.stamp(table, schema_only_star.model(table.name))
        )

    def store_current_rows(self) -> None:
        """Persist the current lines, payments and denials, and use them as input for this run's facts.

        Superseded records do not affect any fact, so these rows also replace the corresponding staging models.
        """
        writes = (
            partial(self.current.write_anew, model, str(self._started))
            for model in CURRENT_TABLES
        )
        for (model, table), df in zip(
            CURRENT_TABLES.items(),
            run_concurrently(self.store.spark, writes),
            strict=True,
        ):
            self.star.use(table.name, df)
            self.star.use(model, df)

    def write(self, table: Table) -> TableVersion:
        """Fully recompute a model and write it without publishing. Downstream models in this run read the output."""
        version = self.store.write(
            table, self.stamp(table, self.star.model(table.name))
        )
        self.use(table, version)
        return version.with_progress(
            run_no=self.run_no(table), **{REBUILT_AT: str(self._started)}
        )

    def use(self, table: Table, version: TableVersion) -> None:
        self.star.use(table.name, self.store.scan(version).drop(RUN_NO, BUILT_AT))

    def replace(self, *tables: Table) -> None:
        """Write mutually independent models concurrently and publish them atomically."""
        self.warehouse.publish(
            *run_concurrently(
                self.store.spark, (partial(self.write, table) for table in tables)
            )
        )
