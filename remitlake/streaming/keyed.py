"""Streaming upsert jobs that maintain one row per claim, claim line or denial.

Each job combines a key's existing and incoming rows with an order-independent, idempotent reduction,
so late, duplicate and replayed rows all produce the correct result.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, isnotnull

from remitlake.functions.dates import days_between
from remitlake.functions.denials import IMPACT_TIERS
from remitlake.functions.labels import first_match
from remitlake.models.facts import add_denial_reason
from remitlake.models.staging import STG_CLAIMS, STG_DENIALS, STG_PAYMENTS
from remitlake.operators.key_set import KeySet
from remitlake.operators.latest import get_first_per_key, latest_loads
from remitlake.operators.merge import merge
from remitlake.operators.stack import union_by_name
from remitlake.sources.schemas import CLAIM_KEY, DENIAL_KEY, LINE_KEY, LOADED_AT
from remitlake.storage.store import Table, TableStore
from remitlake.streaming.base import StreamJob


class _KeyedJob(StreamJob):
    @abstractmethod
    def combine(self, df: DataFrame) -> DataFrame:
        """Reduce the input to one row per table key."""

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        keys = KeySet(batch_df, self.table.key, nulls_match=True, cached=True)
        existing_df = self.store.look_up(self.table, keys.with_ranges())
        combined_df = self.combine(
            batch_df if existing_df is None else union_by_name([existing_df, batch_df])
        )
        self.store.publish(
            merge(self.store, self.table, self.store.write(self.table, combined_df))
        )


class CurrentClaimLines(_KeyedJob):
    """Maintains the latest cleaned record for each claim line."""

    feeds = ("claims",)
    table = Table("live", "claim_lines", LINE_KEY, sorted_by="claim_id")

    def transform(self, claims_df: DataFrame) -> DataFrame:
        return STG_CLAIMS.clean(claims_df)

    def combine(self, df: DataFrame) -> DataFrame:
        return latest_loads(df, LINE_KEY)


class DenialAlerts(_KeyedJob):
    """Emits one alert per denial, based on its earliest load with high or critical impact."""

    feeds = ("denials",)
    table = Table("live", "denial_alerts", DENIAL_KEY, sorted_by="denial_id")

    def __init__(self, store: TableStore, denial_codes: DataFrame):
        super().__init__(store)
        self._denial_codes = denial_codes

    def transform(self, denials_df: DataFrame) -> DataFrame:
        amount = col("denied_amount")
        high_impact_df = STG_DENIALS.clean(denials_df).filter(
            amount >= IMPACT_TIERS.bounds["high"]
        )
        return add_denial_reason(high_impact_df, self._denial_codes).select(
            *DENIAL_KEY,
            *CLAIM_KEY,
            "denial_reason_code",
            "denial_category",
            amount,
            IMPACT_TIERS.of(amount).alias("denial_impact_tier"),
            col(LOADED_AT).alias("alerted_at"),
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return get_first_per_key(df, DENIAL_KEY, asc("alerted_at"))


class ClaimPaymentMatch(_KeyedJob):
    """Tracks when each claim ID first appeared in the claim and payment feeds, and its match state.

    A stream-stream outer join would not work here: it emits an unmatched row only after the
    watermark has passed.
    """

    feeds = ("claims", "payments")
    table = Table("live", "claim_payment_match", CLAIM_KEY, sorted_by="claim_id")

    def transform(self, claims_df: DataFrame, payments_df: DataFrame) -> DataFrame:
        event_dfs = [
            STG_CLAIMS.clean(claims_df).select(
                *CLAIM_KEY, col(LOADED_AT).alias("claim_seen_at")
            ),
            STG_PAYMENTS.clean(payments_df).select(
                *CLAIM_KEY, col(LOADED_AT).alias("payment_seen_at")
            ),
        ]
        return union_by_name(event_dfs).filter(isnotnull("claim_id"))

    def combine(self, df: DataFrame) -> DataFrame:
        claim_seen_at = F.min("claim_seen_at")
        payment_seen_at = F.min("payment_seen_at")
        match_state_rules = [
            (payment_seen_at.isNull(), "awaiting_payment"),
            (claim_seen_at.isNull(), "awaiting_claim"),
            (payment_seen_at < claim_seen_at, "payment_first"),
        ]
        return df.groupBy(*CLAIM_KEY).agg(
            claim_seen_at.alias("claim_seen_at"),
            payment_seen_at.alias("payment_seen_at"),
            first_match(match_state_rules, "matched").alias("match_state"),
            days_between(
                claim_seen_at.cast("date"), payment_seen_at.cast("date")
            ).alias("wait_days"),
        )
