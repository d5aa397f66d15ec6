"""Provider peer benchmarking and billing group resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, when

from remitlake.functions.dates import month_number
from remitlake.functions.decimals import round_decimal, total, total_or_zero
from remitlake.operators.components import label_connected_components
from remitlake.operators.joins import join_on_key
from remitlake.operators.standings import add_peer_stats
from remitlake.storage.scratch import materialize

TRAILING_MONTHS = 3


def rank_providers_against_peers(revenue_kpis: DataFrame) -> DataFrame:
    """Rank each provider's monthly health score within its specialty category and add trend metrics."""
    score_col = "revenue_health_score"
    base_cols = ("provider_key", "revenue_month", "specialty_category", score_col)
    provider_window = Window.partitionBy("provider_key").orderBy(
        month_number("revenue_month")
    )
    previous_month_window = provider_window.rangeBetween(-1, -1)
    trailing_window = provider_window.rangeBetween(1 - TRAILING_MONTHS, 0)
    monthly_scores = revenue_kpis.dropna(
        subset=["provider_key", "revenue_month"]
    ).select(
        *base_cols,
        round_decimal(
            col(score_col) - F.max(score_col).over(previous_month_window), 1
        ).alias("score_change"),
        round_decimal(F.sum("net_collections").over(trailing_window)).alias(
            "trailing_collections"
        ),
    )
    return add_peer_stats(
        monthly_scores, score_col, peers=["revenue_month", "specialty_category"]
    ).select(
        *base_cols,
        "peer_count",
        "peer_rank",
        round_decimal("peer_median").alias("peer_median"),
        "score_change",
        "trailing_collections",
    )


def build_billing_groups(providers: DataFrame, lines: DataFrame) -> DataFrame:
    """Group current providers that are transitively linked by a shared NPI or tax id, and total their charges.

    Providers with the same tax id are first collapsed into one practice. This leaves a much smaller graph
    for connected components, in which two practices are linked only if they share an NPI.
    """
    practice_id = when(col("tax_id") != "", concat(lit("tax:"), "tax_id")).otherwise(
        concat(lit("solo:"), "provider_id")
    )
    provider_practices = materialize(
        providers.select("provider_id", "npi", practice_id.alias("practice"))
    )
    providers_with_npi = provider_practices.filter(col("npi") != "")
    min_practice_per_npi = providers_with_npi.groupBy("npi").agg(
        F.min("practice").alias("target")
    )
    edges = join_on_key(providers_with_npi, min_practice_per_npi, ["npi"]).selectExpr(
        "practice AS source", "target"
    )

    charges = lines.groupBy("provider_id").agg(
        total("billed_amount").alias("billed_amount")
    )
    labeled_providers = label_connected_components(
        provider_practices.drop("npi"), "practice", edges
    )
    members = materialize(join_on_key(labeled_providers, charges, ["provider_id"]))
    groups = members.groupBy("practice").agg(
        F.min("provider_id").alias("group_id"),
        count("*").alias("group_size"),
        total_or_zero("billed_amount").alias("group_billed"),
    )
    return join_on_key(members, groups, ["practice"]).drop("practice", "billed_amount")
