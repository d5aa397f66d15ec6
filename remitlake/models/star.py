"""Lazily evaluated dependency graph of all models over one set of sources."""

import threading
from collections import defaultdict
from functools import cached_property
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from remitlake.models import aging, dimensions, facts, marts, staging
from remitlake.operators.bitmaps import BloomFilter
from remitlake.operators.distinct_counts import (
    Aggregation,
    in_one_pass,
    of_few_groups,
    of_many_groups,
)
from remitlake.operators.joins import join_on_key, semi_join
from remitlake.operators.key_set import KeySet
from remitlake.operators.latest import (
    latest_loads,
    get_latest_loads_by_group,
    latest_loads_in_place,
)
from remitlake.operators.sizes import is_small
from remitlake.operators.skew import find_high_fanout_groups, find_hot_groups
from remitlake.settings import DEFAULT_SETTINGS, Settings
from remitlake.sources.reader import Sources
from remitlake.sources.schemas import CLAIM_KEY, DENIAL_KEY, LINE_KEY, PAYMENT_KEY


class DimensionSource(NamedTuple):
    staged: str
    dimension: str


# The staging and dimension models for each natural key on a claim line.
DIMENSION_SOURCES = {
    "patient_id": DimensionSource("stg_patients", "dim_patients"),
    "provider_id": DimensionSource("stg_providers", "dim_providers"),
    "procedure_code": DimensionSource("stg_procedures", "dim_procedures"),
    "payer_id": DimensionSource("stg_payers", "dim_payers"),
}


class _locked_cached_property(cached_property):
    """Thread-safe `cached_property`, computed only once so that concurrently built models see the same files."""

    def __get__(self, star, owner=None):
        if star is None:
            return self
        with star._locks[self.attrname]:
            return super().__get__(star, owner)


class StarSchema:
    """Exposes each model's DataFrame as a lazily evaluated attribute.

    Models are not persisted, and Spark prunes unused columns and joins, so a report run directly
    on the sources computes only what it needs. A build calls `use` after writing a model, so that
    downstream models read the table instead of recomputing it. It also sets `whole_rows`: no
    column will be pruned, so extra scans of a few columns are worthwhile to avoid shuffling wide rows.
    """

    def __init__(self, sources: Sources, settings: Settings = DEFAULT_SETTINGS):
        self.sources = sources
        self.settings = settings
        self.whole_rows = False
        self._stored: set[str] = set()
        self._locks = defaultdict(threading.Lock)

    @classmethod
    def over(
        cls, spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
    ) -> Self:
        """Create the star schema for a job's input, reusing any prebuilt models it includes."""
        star = cls(Sources.from_folder(spark, source_dir), settings)
        for name, df in star.sources.built_models.items():
            star.use(name, df)
        return star

    def model(self, name: str) -> DataFrame:
        return getattr(self, name)

    def use(self, name: str, stored_df: DataFrame) -> None:
        setattr(self, name, stored_df)
        self._stored.add(name)

    @_locked_cached_property
    def stg_claims(self) -> DataFrame:
        return self._stage(staging.STG_CLAIMS)

    @_locked_cached_property
    def stg_denials(self) -> DataFrame:
        return self._stage(staging.STG_DENIALS)

    @_locked_cached_property
    def stg_payments(self) -> DataFrame:
        return self._stage(staging.STG_PAYMENTS)

    @_locked_cached_property
    def stg_providers(self) -> DataFrame:
        return self._stage(staging.STG_PROVIDERS)

    @_locked_cached_property
    def stg_payers(self) -> DataFrame:
        return self._stage(staging.STG_PAYERS)

    @_locked_cached_property
    def stg_patients(self) -> DataFrame:
        return self._stage(staging.STG_PATIENTS)

    @_locked_cached_property
    def stg_procedures(self) -> DataFrame:
        return self._stage(staging.STG_PROCEDURES)

    @_locked_cached_property
    def denial_codes(self) -> DataFrame:
        return facts.apply_category_overrides(
            self.sources.read("denial_codes"), self.settings.denial_category_overrides
        )

    @_locked_cached_property
    def current_lines(self) -> DataFrame:
        return latest_loads(self.stg_claims, LINE_KEY)

    @_locked_cached_property
    def current_payments(self) -> DataFrame:
        return (latest_loads_in_place if self.whole_rows else latest_loads)(
            self.stg_payments, PAYMENT_KEY
        )

    @_locked_cached_property
    def current_denials(self) -> DataFrame:
        return latest_loads(self.stg_denials, DENIAL_KEY)

    @_locked_cached_property
    def hot_claims(self) -> KeySet | None:
        return find_hot_groups(self.stg_claims, CLAIM_KEY)

    @_locked_cached_property
    def heavy_claims(self) -> DataFrame | None:
        return find_high_fanout_groups(self.stg_claims, CLAIM_KEY)

    @_locked_cached_property
    def lines_with_denials(self) -> DataFrame:
        """Current lines of claims referenced by any staged denial. Filtering first avoids sorting most lines."""
        return latest_loads(
            semi_join(self.stg_claims, self.stg_denials, CLAIM_KEY), LINE_KEY
        )

    @_locked_cached_property
    def dim_providers(self) -> DataFrame:
        return dimensions.build_provider_dimension(self.stg_providers)

    @_locked_cached_property
    def dim_payers(self) -> DataFrame:
        return dimensions.build_payer_dimension(self.stg_payers)

    @_locked_cached_property
    def dim_patients(self) -> DataFrame:
        return dimensions.build_patient_dimension(
            self.stg_patients, self.settings.as_of
        )

    @_locked_cached_property
    def dim_procedures(self) -> DataFrame:
        return dimensions.build_procedure_dimension(self.stg_procedures)

    def with_dimensions(self, lines: DataFrame, *natural_keys: str) -> DataFrame:
        """Left join the dimension for each natural key. Its columns are null for unmatched keys."""
        for natural_key in natural_keys:
            lines = join_on_key(
                lines,
                self.model(DIMENSION_SOURCES[natural_key].dimension),
                [natural_key],
            )
        return lines

    def members(self, *natural_keys: str) -> dict[str, DataFrame]:
        """Return a key lookup per dimension. Until a dimension is stored, its staging model is the cheaper source."""
        lookups = {}
        for natural_key in natural_keys:
            staging_name, dimension_name = DIMENSION_SOURCES[natural_key]
            df = self.model(
                dimension_name if dimension_name in self._stored else staging_name
            )
            lookups[natural_key] = dimensions.build_key_lookup(df, natural_key)
        return lookups

    def claim_rows(
        self,
        lines: DataFrame,
        payments: DataFrame,
        denials: DataFrame,
        loads: DataFrame | None,
        by_claim: bool = False,
    ) -> DataFrame:
        return facts.build_claim_fact(
            lines,
            payments,
            denials,
            self.members(*DIMENSION_SOURCES),
            self.settings.as_of,
            loads,
            by_claim,
        )

    def denial_rows(
        self,
        denials: DataFrame,
        lines: DataFrame,
        high_fanout_claims: DataFrame | None,
        loads: DataFrame | None,
    ) -> DataFrame:
        keyed_lines = facts.add_dimension_keys(
            lines, self.members(*DIMENSION_SOURCES), loads
        )
        return facts.build_denial_fact(
            denials, keyed_lines, self.denial_codes, high_fanout_claims
        )

    def payment_rows(
        self,
        payments: DataFrame,
        lines: DataFrame,
        high_fanout_claims: DataFrame | None,
        loads: DataFrame | None,
    ) -> DataFrame:
        keyed_lines = facts.add_dimension_keys(
            lines, self.members("provider_id"), loads
        )
        return facts.build_payment_fact(
            payments, keyed_lines, self.dim_payers, high_fanout_claims
        )

    @property
    def _line_loads(self) -> DataFrame | None:
        return self.stg_claims if self.whole_rows else None

    @_locked_cached_property
    def fct_claims(self) -> DataFrame:
        """The claim fact. Without hot claims, deduplication and both joins share one shuffle and sort of the lines."""
        lines = (
            self.current_lines
            if self.hot_claims
            else get_latest_loads_by_group(self.stg_claims, LINE_KEY, CLAIM_KEY)
        )
        events = self.current_payments, self.current_denials
        return self.claim_rows(
            lines, *events, self._line_loads, by_claim=self.hot_claims is None
        )

    @_locked_cached_property
    def fct_denials(self) -> DataFrame:
        if "fct_claims" not in self._stored:
            return self.denial_rows(
                self.current_denials,
                self.lines_with_denials,
                self.heavy_claims,
                self._line_loads,
            )
        if is_small(self.stg_denials.select(*CLAIM_KEY)):
            keyed_lines = semi_join(self.fct_claims, self.stg_denials, CLAIM_KEY)
        else:
            keyed_lines = BloomFilter(self.stg_denials, CLAIM_KEY).candidates(
                self.fct_claims
            )
        return facts.build_denial_fact(
            self.current_denials, keyed_lines, self.denial_codes, self.heavy_claims
        )

    @_locked_cached_property
    def fct_payments(self) -> DataFrame:
        if "fct_claims" not in self._stored:
            return self.payment_rows(
                self.current_payments,
                self.current_lines,
                self.heavy_claims,
                self._line_loads,
            )
        return facts.build_payment_fact(
            self.current_payments, self.fct_claims, self.dim_payers, self.heavy_claims
        )

    @_locked_cached_property
    def fct_aging(self) -> DataFrame:
        return aging.build_aging_fact(
            self.fct_claims, self.settings.aging, self.settings.as_of
        )

    @_locked_cached_property
    def mart_denial_summary(self) -> DataFrame:
        return marts.build_denial_summary(self.fct_denials)

    @_locked_cached_property
    def mart_payer_performance(self) -> DataFrame:
        return marts.build_payer_performance(
            self.fct_claims, self.dim_payers, self._aggregation(of_few_groups)
        )

    @_locked_cached_property
    def mart_revenue_kpis(self) -> DataFrame:
        aggregate = self._aggregation(of_many_groups)
        return marts.build_revenue_kpis(
            self.fct_claims, self.fct_aging, self.dim_providers, aggregate
        )

    def _aggregation(self, multi_pass_strategy: Aggregation) -> Aggregation:
        """Choose the aggregation strategy. Multiple scans pay off only if the claim fact is stored and large."""
        return (
            multi_pass_strategy
            if "fct_claims" in self._stored and not is_small(self.fct_claims)
            else in_one_pass
        )

    def _stage(self, model: staging.StagingModel) -> DataFrame:
        return model.clean(self.sources.read(model.source), self.settings.as_of)
