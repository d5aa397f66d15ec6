"""Business rules that span columns or facts. Each returns the violating rows; an empty result means it passes."""

from collections.abc import Callable
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from remitlake.functions.dates import days_between
from remitlake.functions.decimals import percent
from remitlake.operators.joins import salted_join, join_on_key, anti_join
from remitlake.sources.schemas import CLAIM_KEY, LINE_KEY

OVERPAYMENT_FACTOR = Decimal("1.05")


def overpaid_lines(claims: DataFrame) -> DataFrame:
    billed = col("billed_amount")
    paid = col("paid_amount")
    overpaid_df = claims.filter((billed > 0) & (paid > billed * OVERPAYMENT_FACTOR))
    overpayment_pct = percent(paid - billed, billed)
    return overpaid_df.select(
        "claim_key", *LINE_KEY, billed, paid, overpayment_pct.alias("overpayment_pct")
    )


def lines_submitted_before_service(claims: DataFrame) -> DataFrame:
    return _find_out_of_order_dates(
        claims, ["claim_key", *LINE_KEY], "service_date", "submission_date"
    )


def denials_before_submission(denials: DataFrame) -> DataFrame:
    return _find_out_of_order_dates(
        denials,
        ["denial_key", "denial_id", *LINE_KEY],
        "submission_date",
        "denial_date",
    )


def denied_lines_without_denial(claims: DataFrame, denials: DataFrame) -> DataFrame:
    denied_df = claims.filter("is_denied").select(
        "claim_key", *LINE_KEY, "claim_status"
    )
    return anti_join(denied_df, denials, CLAIM_KEY)


def find_closed_claims_in_aging(
    aging: DataFrame, claims: DataFrame, heavy_claims: DataFrame | None
) -> DataFrame:
    """Join each aging row to every paid or denied line of the same claim."""
    return salted_join(
        aging.select("aging_key", *LINE_KEY),
        _get_closed_lines(claims),
        CLAIM_KEY,
        heavy_claims,
        "inner",
    )


def closed_lines_per_aging_row(aging: DataFrame, claims: DataFrame) -> DataFrame:
    """Like `find_closed_claims_in_aging`, but count the closed lines per aging row instead of listing them."""
    closed_line_counts = (
        _get_closed_lines(claims)
        .groupBy(*CLAIM_KEY)
        .agg(count("*").alias("closed_lines"))
    )
    return join_on_key(
        aging.select("aging_key", *LINE_KEY), closed_line_counts, CLAIM_KEY, "inner"
    )


def _get_closed_lines(claims: DataFrame) -> DataFrame:
    return claims.filter("is_paid OR is_denied").select(
        *CLAIM_KEY,
        col("claim_line_id").alias("closed_line_id"),
        "claim_status",
        "is_paid",
        "is_denied"
    )


def _find_out_of_order_dates(
    df: DataFrame, id_cols: list[str], start_col: str, end_col: str
) -> DataFrame:
    out_of_order_df = df.filter(col(start_col) > col(end_col))
    return out_of_order_df.select(
        *id_cols,
        start_col,
        end_col,
        days_between(start_col, end_col).alias("days_diff")
    )


class CrossCheck(NamedTuple):
    """A business rule in the test suite. It reads `models` and is reported under the first of them."""

    offenders: Callable[..., DataFrame]
    models: tuple[str, ...]
    failures: str = "count(*)"


CROSS_CHECKS = {
    "overpaid_claims": CrossCheck(overpaid_lines, ("fct_claims",)),
    "service_after_submission": CrossCheck(
        lines_submitted_before_service, ("fct_claims",)
    ),
    "denial_before_submission": CrossCheck(denials_before_submission, ("fct_denials",)),
    "denied_without_denial": CrossCheck(
        denied_lines_without_denial, ("fct_claims", "fct_denials")
    ),
    "closed_claims_in_aging": CrossCheck(
        closed_lines_per_aging_row,
        ("fct_aging", "fct_claims"),
        "ifnull(sum(closed_lines), 0)",
    ),
}
