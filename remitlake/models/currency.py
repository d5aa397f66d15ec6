"""Conversion of remittance amounts to dollars."""

from pyspark.sql import DataFrame

from remitlake.functions.decimals import to_dollars
from remitlake.models.facts import PAYMENT_AMOUNTS
from remitlake.sources.schemas import LOADED_AT


def convert_remittances_to_dollars(
    remittances: DataFrame, unit: str, scale: int = 2
) -> DataFrame:
    """Convert remittance amounts to dollars, replacing nulls with 0, and add the paid amount in whole dollars.

    Whole dollars are computed from the source amount to avoid double rounding.
    """
    return remittances.select(
        "payment_id",
        *(to_dollars(name, unit, scale).alias(name) for name in PAYMENT_AMOUNTS),
        to_dollars("paid_amount", unit, 0).alias("paid_whole_dollars"),
        LOADED_AT,
    )
