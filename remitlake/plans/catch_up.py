"""Incremental refresh of the fact tables that always produces the same result as a full rebuild.

In addition to a fact's own new loads, it tracks changes to every other input: related records that
were inserted, updated or reassigned, late-arriving master records, changed rates and denial reason
categories, and the aging of unpaid lines. The watermark of each source is published together with
the fact.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    greatest,
    lit,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from remitlake.models.current_rows import CURRENT_TABLES
from remitlake.models.facts import get_recategorized_denials
from remitlake.models.star import DIMENSION_SOURCES
from remitlake.models.tables import FCT_CLAIMS, FCT_DENIALS, FCT_PAYMENTS
from remitlake.models.warehouse import RUN_NO, BuildRun
from remitlake.operators.joins import anti_join
from remitlake.operators.key_set import KeySet
from remitlake.operators.latest import latest_loads
from remitlake.operators.marks import high_water_mark
from remitlake.operators.stack import union_by_name
from remitlake.plans import incremental
from remitlake.session import run_concurrently
from remitlake.sources.schemas import CLAIM_KEY, DENIAL_KEY, LOADED_AT
from remitlake.storage.scratch import materialize
from remitlake.storage.store import Table, TableVersion

_EVENT_MODELS = ("stg_payments", "stg_denials")
_NATURAL_ID_BY_MODEL = {
    master.staged: natural_id for natural_id, master in DIMENSION_SOURCES.items()
}
_DENIAL_CODES = "denial_codes"


def catch_up_fact(build: BuildRun, fact: Table) -> TableVersion:
    """Write the next version of the claim, denial or payment fact, unpublished.

    A table last written by another refresh mode has no source watermarks and any row may be stale, so it
    is rebuilt once. So is a table whose schema no longer matches the model. Backdated loads, however, are
    always merged; without source watermarks, the table is assumed complete up to its own high-water mark.
    """
    input_models, build_updates = _FACT_UPDATE_SPECS[fact]
    current_version = build.store.current(fact)
    has_watermarks = current_version and current_version.progress.keys() >= set(
        input_models
    )
    if not (
        current_version
        and (has_watermarks or build.current.back_dated)
        and build.has_model_columns(fact)
    ):
        return build.write(fact).with_progress(
            **_get_source_watermarks(build, input_models, {})
        )
    watermarks = _get_source_watermarks(build, input_models, current_version.progress)
    fact_watermark = high_water_mark(build.store, current_version)
    changes = _SourceChanges(
        build,
        (
            current_version.progress
            if has_watermarks
            else dict.fromkeys(input_models, fact_watermark)
        ),
        watermarks,
    )
    merged = incremental.merge_batch(
        build, fact, build_updates(build, changes), fact_watermark
    )
    if fact == FCT_CLAIMS:
        merged = _defer_unpaid_days(merged, build)
    return merged.with_progress(**watermarks) if has_watermarks else merged


def _defer_unpaid_days(claims_version: TableVersion, build: BuildRun) -> TableVersion:
    """Derive `days_to_first_payment` for unpaid lines at read time, to avoid rewriting them all every day."""
    unpaid_condition = (
        f"first_payment_date IS NULL AND {RUN_NO} <= {claims_version.progress[RUN_NO]}"
    )
    days_unpaid_expr = f"datediff(DATE '{build.star.settings.as_of}', submission_date)"
    return replace(
        claims_version,
        derived={
            "days_to_first_payment": f"if({unpaid_condition}, {days_unpaid_expr}, days_to_first_payment)"
        },
    )


def _get_source_watermarks(
    build: BuildRun, models: Sequence[str], previous_watermarks: Mapping[str, str]
) -> dict[str, str]:
    """Return each model's latest load time as a string, empty if it has no rows. Denial codes use a checksum."""

    def get_watermark(name: str) -> DataFrame:
        if name == _DENIAL_CODES:
            df = build.star.denial_codes
            watermark = zeroifnull(bit_xor(xxhash64(to_json(struct("*")))))
        else:
            previous = previous_watermarks.get(name, "")
            df = build.current.new_loads(name, previous)
            watermark = greatest(F.max(LOADED_AT).cast("string"), lit(previous))
        return df.select(
            lit(name).alias("model"), watermark.cast("string").alias("mark")
        )

    return dict(
        union_by_name(
            run_concurrently(
                build.store.spark, (partial(get_watermark, name) for name in models)
            )
        ).collect()
    )


class _SourceChanges:
    """Changes to the staging models between the previous and the latest watermarks."""

    def __init__(
        self,
        build: BuildRun,
        previous_watermarks: Mapping[str, str],
        latest_watermarks: Mapping[str, str],
    ):
        self._star = build.star
        self._current = build.current
        self._processed = previous_watermarks
        self.changed = {
            model
            for model, watermark in latest_watermarks.items()
            if watermark != previous_watermarks[model]
        }
        self.changed.update(build.current.back_dated)

    def loads(self, model: str) -> DataFrame:
        return self._current.new_loads(model, self._processed[model])

    def earlier_loads(self, master_model: str) -> DataFrame:
        return anti_join(
            self._star.model(master_model),
            self.loads(master_model),
            [_NATURAL_ID_BY_MODEL[master_model], LOADED_AT],
        )

    def claims(
        self, event_models: Sequence[str], master_models: Sequence[str]
    ) -> DataFrame:
        """Return the keys of claims that have new lines or are affected by changes to the given models."""
        lookups = [
            partial(self._moves, model)
            for model in event_models
            if model in self.changed
        ]
        if changed_masters := [
            model for model in master_models if model in self.changed
        ]:
            lookups.append(partial(self._lines_of_newcomers, changed_masters))
        affected_dfs = [
            self.loads("stg_claims"),
            *run_concurrently(self._star.sources.spark, lookups),
        ]
        return union_by_name(df.select(*CLAIM_KEY) for df in affected_dfs)

    def _moves(self, event_model: str) -> DataFrame:
        """Return every claim a changed event has ever referenced, so a reassigned event's old claim is refreshed too."""
        return self._current.claims_ever_named(
            event_model,
            KeySet(self.loads(event_model), CURRENT_TABLES[event_model].key),
        )

    def _lines_of_newcomers(self, master_models: Sequence[str]) -> DataFrame:
        """Find lines that reference new master records, in one scan. Lines use only the key, so only first loads matter."""
        id_cols = [_NATURAL_ID_BY_MODEL[model] for model in master_models]
        unpivot_cols = ("master", "member")
        new_members_df = union_by_name(
            anti_join(
                self.loads(model), self.earlier_loads(model), [natural_id]
            ).unpivot([], natural_id, *unpivot_cols)
            for model, natural_id in zip(master_models, id_cols, strict=True)
        )
        return KeySet(new_members_df, unpivot_cols).keep(
            self._star.stg_claims.unpivot(list(CLAIM_KEY), id_cols, *unpivot_cols)
        )


def _build_claim_updates(build: BuildRun, news: _SourceChanges) -> DataFrame:
    get_affected_claims = partial(
        news.claims, _EVENT_MODELS, list(_NATURAL_ID_BY_MODEL)
    )
    lines_df, *event_dfs = build.current.of_claims(
        get_affected_claims, "stg_claims", *_EVENT_MODELS
    )
    return incremental.build_claim_rows(build, materialize(lines_df), *event_dfs)


def _build_denial_updates(build: BuildRun, news: _SourceChanges) -> DataFrame:
    get_affected_claims = partial(news.claims, [], list(_NATURAL_ID_BY_MODEL))
    affected_dfs = [
        news.loads("stg_denials"),
        *build.current.of_claims(get_affected_claims, "stg_denials"),
    ]
    if _DENIAL_CODES in news.changed:
        recategorized_df = get_recategorized_denials(
            build.store.read(FCT_DENIALS), build.star.denial_codes
        )
        affected_dfs.append(
            build.current.look_up("stg_denials", KeySet(recategorized_df, DENIAL_KEY))
        )
    return incremental.denial_rows_for(build, materialize(union_by_name(affected_dfs)))


def _build_payment_updates(build: BuildRun, news: _SourceChanges) -> DataFrame:
    get_affected_claims = partial(news.claims, [], ["stg_providers"])
    affected_dfs = [
        news.loads("stg_payments"),
        *build.current.of_claims(get_affected_claims, "stg_payments"),
    ]
    if "stg_payers" in news.changed:
        previous_payers_df = latest_loads(
            news.earlier_loads("stg_payers"), ["payer_id"]
        )
        rate_changes_df = anti_join(
            news.loads("stg_payers"),
            previous_payers_df,
            ["payer_id", "contracted_rate_pct"],
            nulls_match=True,
        )
        affected_dfs.append(
            build.current.look_up("stg_payments", KeySet(rate_changes_df, ["payer_id"]))
        )
    return incremental.payment_rows_for(build, materialize(union_by_name(affected_dfs)))


# Maps each fact to its input models and the function that finds and recomputes its stale rows.
_FACT_UPDATE_SPECS = {
    FCT_CLAIMS: (
        ("stg_claims", *_EVENT_MODELS, *_NATURAL_ID_BY_MODEL),
        _build_claim_updates,
    ),
    FCT_DENIALS: (
        ("stg_claims", "stg_denials", _DENIAL_CODES, *_NATURAL_ID_BY_MODEL),
        _build_denial_updates,
    ),
    FCT_PAYMENTS: (
        ("stg_claims", "stg_payments", "stg_providers", "stg_payers"),
        _build_payment_updates,
    ),
}
