"""Report datasets built from the marts and the aging snapshot.

Rates are unweighted means of the marts' rounded rates, so low-volume providers and months have the
same weight as high-volume ones. The unpartitioned windows below only run on small aggregates (months,
denial categories or payers); providers grow with the data, so they are ranked without one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    desc,
    isnotnull,
    lit,
    rank,
    row_number,
)

from remitlake.functions.dates import month_label, month_start
from remitlake.functions.decimals import (
    mean,
    ratio,
    round_decimal,
    total,
    total_or_zero,
)
from remitlake.functions.labels import LowerBoundTiers
from remitlake.operators.joins import semi_join
from remitlake.operators.stack import union_by_name
from remitlake.operators.standings import add_peer_stats

# Minimum provider and payer score for each colour band.
PROVIDER_BANDS = LowerBoundTiers({"green": 70, "amber": 50}, otherwise="red")
PAYER_BANDS = LowerBoundTiers({"green": 65, "amber": 40}, otherwise="red")

_PAYER_COLUMNS = ("payer_name", "plan_type", "payer_category")


def revenue_trend(revenue_kpis: DataFrame) -> DataFrame:
    """Aggregate charges, collections and mean rates by month."""
    monthly = revenue_kpis.groupBy(month_label("revenue_month").alias("month")).agg(
        *_sum_columns("gross_charges", "net_collections"),
        *_mean_columns(
            collection_rate="gross_collection_rate",
            denial_rate="denial_rate",
            avg_days_in_ar="avg_days_in_ar",
            health_score="revenue_health_score",
        ),
    )
    return _add_sort_order(monthly, asc_nulls_last("month"))


def payer_scorecard(payer_performance: DataFrame) -> DataFrame:
    """Rank payers by mean monthly score. Payer IDs with the same name, plan and category are grouped together."""
    payers = payer_performance.groupBy(*_PAYER_COLUMNS).agg(
        *_mean_columns(
            performance_score="payer_performance_score",
            denial_rate="denial_rate_pct",
            collection_rate="collection_rate_pct",
            avg_days_to_payment="avg_days_to_payment",
        ),
        *_sum_columns("total_billed", "total_paid", "total_denied"),
    )
    return payers.withColumn(
        "score_rank", rank().over(Window.orderBy(desc("performance_score")))
    )


def payer_quadrants(
    scorecard: DataFrame, payer_categories: Sequence[str] = ()
) -> DataFrame:
    """Return payers in the selected categories (all if empty), with the median rates across those payers."""

    def median(rate_column: str) -> Column:
        # Rates are whole numbers when scaled by 10, so their floating-point median is exact.
        return round_decimal(
            round_decimal(F.median(col(rate_column) * 10).over(Window.partitionBy()))
            / 10
        )

    return _filter_by_selection(scorecard, "payer_category", payer_categories).select(
        *_PAYER_COLUMNS,
        "denial_rate",
        "collection_rate",
        "performance_score",
        "total_billed",
        median("denial_rate").alias("median_denial_rate"),
        median("collection_rate").alias("median_collection_rate"),
        PAYER_BANDS.of(col("performance_score")).alias("score_band"),
        rank().over(Window.orderBy("performance_score")).alias("rank_from_worst"),
    )


def denial_trend_by_category(denial_summary: DataFrame) -> DataFrame:
    """Aggregate denials and appeal results by category and month."""
    trend = denial_summary.groupBy(
        "denial_category", month_label("denial_month").alias("month")
    ).agg(
        F.sum("total_denials").alias("total_denials"),
        total("total_denied_amount").alias("denied_amount"),
        mean("appeal_overturn_rate_pct").alias("overturn_rate"),
        F.sum("appeals_submitted").alias("appeals_submitted"),
        F.sum("appeals_overturned").alias("appeals_overturned"),
    )
    return _add_sort_order(trend, asc("denial_category"), asc_nulls_last("month"))


def denials_by_category(denial_trend: DataFrame) -> DataFrame:
    """Aggregate all-time denials by category, ranked by ascending denied amount."""
    categories = denial_trend.groupBy("denial_category").agg(
        F.sum("total_denials").alias("total_denials"),
        total_or_zero("denied_amount").alias("denied_amount"),
        (F.sum("overturn_rate").cast("double") / count("overturn_rate")).alias(
            "overturn_rate"
        ),
    )
    return categories.withColumn(
        "amount_rank", rank().over(Window.orderBy("denied_amount"))
    )


def denials_by_month(denial_fact: DataFrame) -> DataFrame:
    """Aggregate denials by month across all categories, excluding those with a null denial date."""
    monthly = (
        denial_fact.filter(isnotnull("denial_date"))
        .groupBy(month_start("denial_date").alias("month"))
        .agg(
            count("*").alias("total_denials"),
            total_or_zero("denied_amount").alias("denied_amount"),
        )
    )
    return monthly.withColumn("month", month_label("month"))


def get_monthly_denials_from_mart(denial_summary: DataFrame) -> DataFrame:
    """Compute the same metrics as `denials_by_month` from the denial mart."""
    dated_denials = denial_summary.filter(isnotnull("denial_month"))
    return dated_denials.groupBy(month_label("denial_month").alias("month")).agg(
        F.sum("total_denials").alias("total_denials"),
        total_or_zero("total_denied_amount").alias("denied_amount"),
    )


def aging_distribution(aging: DataFrame) -> DataFrame:
    """Count open claim lines and sum their outstanding balance by aging bucket."""
    return aging.groupBy("aging_bucket", "aging_bucket_sort").agg(
        count("*").alias("claim_count"), total("outstanding_balance").alias("balance")
    )


def provider_leaderboard(
    revenue_kpis: DataFrame, specialty_categories: Sequence[str] = ()
) -> DataFrame:
    """Rank providers in the selected categories (all if empty) by mean monthly health score."""
    providers = (
        _filter_by_selection(revenue_kpis, "specialty_category", specialty_categories)
        .groupBy("provider_name", "specialty", "specialty_category")
        .agg(
            *_mean_columns(
                collection_rate="gross_collection_rate", denial_rate="denial_rate"
            ),
            F.sum("claim_volume").alias("claim_volume"),
            *_sum_columns("gross_charges", "net_collections"),
            *_mean_columns(health_score="revenue_health_score"),
        )
    )
    return add_peer_stats(providers, "health_score").select(
        *providers.columns,
        PROVIDER_BANDS.of(col("health_score")).alias("health_band"),
        col("peer_rank").cast("int").alias("score_rank"),
    )


def get_filter_options(
    claim_lines: DataFrame, providers: DataFrame, payers: DataFrame
) -> DataFrame:
    """Return the specialty and payer categories that have at least one current claim line."""
    filters = {
        "specialty_category": (providers, "provider_id"),
        "payer_category": (payers, "payer_id"),
    }
    ids = claim_lines.select(
        *(col(id_column).alias(name) for name, (_, id_column) in filters.items())
    )
    referenced_ids = ids.unpivot([], list(filters), "filter_name", "member_id")
    all_options = union_by_name(
        dim_df.selectExpr(
            f"'{name}' AS filter_name",
            f"{id_column} AS member_id",
            f"{name} AS option_value",
        )
        for name, (dim_df, id_column) in filters.items()
    )
    return _sort_options(
        semi_join(
            all_options.dropna(), referenced_ids, ["filter_name", "member_id"]
        ).drop("member_id")
    )


def get_filter_options_from_marts(
    revenue_kpis: DataFrame, payer_performance: DataFrame
) -> DataFrame:
    """Return the same options as `get_filter_options` from the marts, which cover every claim line."""
    marts = {"specialty_category": revenue_kpis, "payer_category": payer_performance}
    options = (
        mart.unpivot([], name, "filter_name", "option_value")
        for name, mart in marts.items()
    )
    return _sort_options(union_by_name(options).dropna())


def compute_headline_kpis(trend: DataFrame, distribution: DataFrame) -> DataFrame:
    """Compute a single row of dashboard KPIs from the revenue trend and the aging distribution."""
    charges, collected, open_balance = map(
        total_or_zero, ("gross_charges", "net_collections", "balance")
    )
    million = lit(1_000_000)
    return union_by_name([trend, distribution]).agg(
        charges.alias("total_charges"),
        collected.alias("total_collected"),
        open_balance.alias("total_ar_balance"),
        ratio(charges, million).alias("charges_millions"),
        ratio(collected, million).alias("collected_millions"),
        ratio(open_balance, million).alias("ar_millions"),
        *_mean_columns(
            avg_collection_rate="collection_rate", avg_denial_rate="denial_rate"
        ),
        mean("health_score", 0).alias("avg_health_score"),
    )


def _sum_columns(*columns: str) -> list[Column]:
    return [total(column).alias(column) for column in columns]


def _mean_columns(**columns_by_alias: str) -> list[Column]:
    return [mean(column).alias(alias) for alias, column in columns_by_alias.items()]


def _filter_by_selection(
    df: DataFrame, column: str, selection: Sequence[str]
) -> DataFrame:
    return df.filter(col(column).isin(*selection)) if selection else df


def _sort_options(options: DataFrame) -> DataFrame:
    window = Window.partitionBy("filter_name").orderBy("option_value")
    return options.distinct().withColumn("sort_order", row_number().over(window))


def _add_sort_order(df: DataFrame, *order_by: Column) -> DataFrame:
    return df.withColumn("sort_order", row_number().over(Window.orderBy(*order_by)))
