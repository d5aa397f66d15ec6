"""Incrementally maintained streaming aggregates that support corrections.

A correction must retract the previous row from the aggregate it contributed to, which a built-in
streaming aggregation cannot do. Instead, a ledger (state table) stores the latest row per key, and
totals are updated by the delta between the affected rows before and after each micro-batch. The
ledger and totals are published together, and reprocessing a batch is idempotent.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit

from remitlake.functions.aging import is_open_status
from remitlake.functions.dates import days_between
from remitlake.functions.decimals import round_or_zero, total, total_or_zero
from remitlake.models.staging import STG_CLAIMS, STG_PAYMENTS
from remitlake.operators.joins import join_on_key
from remitlake.operators.key_set import KeySet
from remitlake.operators.latest import latest_loads
from remitlake.operators.merge import merge, write_current
from remitlake.operators.stack import union_by_name
from remitlake.session import run_concurrently
from remitlake.settings import DEFAULT_SETTINGS, Settings
from remitlake.sources.schemas import CLAIM_KEY, LINE_KEY, LOADED_AT, PAYMENT_KEY
from remitlake.storage.store import Table, TableStore, TableVersion
from remitlake.streaming.base import StreamJob


class DailyCash(StreamJob):
    """Maintain payment counts, reversal counts and total amounts per payer and payment date."""

    feeds = ("payments",)
    table = Table("live", "daily_cash", ("payer_id", "payment_date"))
    _ledger = Table("live_state", "cash_payments", PAYMENT_KEY, sorted_by="payment_id")

    def transform(self, payments: DataFrame) -> DataFrame:
        cleaned_df = STG_PAYMENTS.clean(payments)
        return cleaned_df.select(
            *PAYMENT_KEY, *self.table.key, "paid_amount", "allowed_amount", LOADED_AT
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        changes = _merge_into_ledger(
            self.store, self._ledger, batch, _keys(batch, PAYMENT_KEY)
        )
        totals_version = _update_running_totals(
            self.store,
            self.table,
            self._cash(changes.after),
            self._cash(changes.before),
        )
        self.store.publish(changes.version, totals_version)

    def _cash(self, payments: DataFrame) -> DataFrame:
        return payments.groupBy(*self.table.key).agg(
            count("*").alias("payment_count"),
            count_if(col("paid_amount") < 0).alias("reversal_count"),
            total_or_zero("paid_amount").alias("total_paid"),
            total_or_zero("allowed_amount").alias("total_allowed"),
        )


class OpenReceivables(StreamJob):
    """Maintain the count and balance of open claim lines per payer and aging bucket.

    Running totals are stored per submission date, so they remain valid when the as-of date advances.
    """

    feeds = ("claims", "payments")
    table = Table("live", "open_receivables")
    _lines = Table("live_state", "receivable_lines", LINE_KEY, sorted_by="claim_id")
    _payments = Table(
        "live_state", "receivable_payments", PAYMENT_KEY, sorted_by="claim_id"
    )
    _payments_by_id = Table(
        "live_state", "receivable_payments_by_id", PAYMENT_KEY, sorted_by="payment_id"
    )
    _by_day = Table("live_state", "receivables_by_day", ("payer_id", "submission_date"))
    _line_columns = (
        *LINE_KEY,
        "payer_id",
        "submission_date",
        "billed_amount",
        "claim_status",
        LOADED_AT,
    )
    _payment_columns = (*PAYMENT_KEY, *CLAIM_KEY, "paid_amount", LOADED_AT)

    def __init__(self, store: TableStore, settings: Settings = DEFAULT_SETTINGS):
        super().__init__(store)
        self._settings = settings

    def transform(self, claims: DataFrame, payments: DataFrame) -> DataFrame:
        lines = STG_CLAIMS.clean(claims).select(*self._line_columns)
        return union_by_name(
            [lines, STG_PAYMENTS.clean(payments).select(*self._payment_columns)]
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        new_lines = batch.filter(isnull("payment_id")).select(*self._line_columns)
        new_payments = batch.filter(isnotnull("payment_id")).select(
            *self._payment_columns
        )
        write_ledgers = (
            self._update_ledgers
            if self.store.current(self._lines)
            else self._start_ledgers
        )
        lines, payments, payments_by_id = write_ledgers(new_lines, new_payments)
        after_df = self._open_by_day(lines.after, payments.after)
        before_df = self._open_by_day(lines.before, payments.before)
        daily_version = _update_running_totals(
            self.store, self._by_day, after_df, before_df
        )
        aging_version = self.store.write(
            self.table, self._by_bucket(self.store.scan(daily_version))
        )
        self.store.publish(
            lines.version,
            payments_by_id.version,
            payments.version,
            daily_version,
            aging_version,
        )

    def _start_ledgers(
        self, new_lines: DataFrame, new_payments: DataFrame
    ) -> list["_Posting"]:
        """Initialize the ledgers from the first batch, which is often the full history.

        There is no existing state to look up, so lines and payments are written concurrently.
        """

        def write_payments() -> tuple[TableVersion, TableVersion]:
            by_id_version = write_current(
                self.store, self._payments_by_id, new_payments
            )
            return (
                self.store.write(self._payments, self.store.scan(by_id_version)),
                by_id_version,
            )

        write_lines = partial(write_current, self.store, self._lines, new_lines)
        lines_version, payment_versions = run_concurrently(
            self.spark, [write_lines, write_payments]
        )
        ledgers = (
            (version, self.store.scan(version))
            for version in (lines_version, *payment_versions)
        )
        return [_Posting(version, df.filter(lit(False)), df) for version, df in ledgers]

    def _update_ledgers(
        self, new_lines: DataFrame, new_payments: DataFrame
    ) -> list["_Posting"]:
        # A corrected payment also affects the balance of the claim it previously referenced.
        payments_by_id = _merge_into_ledger(
            self.store,
            self._payments_by_id,
            new_payments,
            _keys(new_payments, PAYMENT_KEY),
        )
        claim_keys = _keys(
            union_by_name([new_lines, payments_by_id.before, payments_by_id.after]),
            CLAIM_KEY,
        )
        updates = {self._lines: new_lines, self._payments: payments_by_id.after}
        merge_tasks = (
            partial(_merge_into_ledger, self.store, *update, claim_keys)
            for update in updates.items()
        )
        return [*run_concurrently(self.spark, merge_tasks), payments_by_id]

    def _open_by_day(self, lines: DataFrame, payments: DataFrame) -> DataFrame:
        paid_by_claim = payments.groupBy(*CLAIM_KEY).agg(
            total("paid_amount").alias("paid_amount")
        )
        balance = col("billed_amount") - round_or_zero("paid_amount")
        return (
            join_on_key(
                lines.filter(is_open_status(col("claim_status"))),
                paid_by_claim,
                CLAIM_KEY,
            )
            .filter(balance > 0)
            .groupBy(*self._by_day.key)
            .agg(count("*").alias("line_count"), total(balance).alias("balance"))
        )

    def _by_bucket(self, daily_df: DataFrame) -> DataFrame:
        bucket = self._settings.aging.bucket(
            days_between("submission_date", lit(self._settings.as_of))
        )
        return daily_df.groupBy("payer_id", bucket.alias("aging_bucket")).agg(
            F.sum("line_count").alias("line_count"), total("balance").alias("balance")
        )


class _Posting(NamedTuple):
    version: TableVersion
    before: DataFrame
    after: DataFrame


def _keys(df: DataFrame, key_columns: Sequence[str]) -> KeySet:
    return KeySet(df, key_columns, cached=True).with_ranges()


def _merge_into_ledger(
    store: TableStore, ledger: Table, loads: DataFrame, scope: KeySet
) -> _Posting:
    """Upsert `loads` into a ledger and return the new version with the rows in `scope` before and after the merge."""
    existing_df = store.look_up(ledger, scope)
    before_df = (
        loads.filter(lit(False))
        if existing_df is None
        else _materialize_in_store(store, ledger, existing_df)
    )
    staged_version = store.write(
        ledger, latest_loads(before_df.unionByName(loads), ledger.key)
    )
    return _Posting(
        merge(store, ledger, staged_version), before_df, store.scan(staged_version)
    )


def _materialize_in_store(store: TableStore, ledger: Table, df: DataFrame) -> DataFrame:
    """Materialize lookup results for reuse.

    A stream may run for months, so the rows are written to the store, where retention cleans them up.
    """
    return store.scan(store.write(replace(ledger, sorted_by=None), df))


def _update_running_totals(
    store: TableStore, table: Table, added_df: DataFrame, retracted_df: DataFrame
) -> TableVersion:
    """Write the stored totals plus `added_df` minus `retracted_df`, dropping empty groups.

    The first measure must be the group's row count.
    """
    measures = {
        name: data_type for name, data_type in added_df.dtypes if name not in table.key
    }
    dfs = [added_df, retracted_df.withColumns({name: -col(name) for name in measures})]
    if store.current(table):
        dfs.append(store.read(table))
    sum_exprs = (
        F.sum(name).cast(data_type).alias(name) for name, data_type in measures.items()
    )
    totals_df = union_by_name(dfs).groupBy(*table.key).agg(*sum_exprs)
    return store.write(table, totals_df.filter(col(next(iter(measures))) > 0))
