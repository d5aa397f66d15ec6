"""Revenue breakdowns by procedure and by patient, payer and specialty mix."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from remitlake.functions.decimals import percent, ratio, round_decimal, total_or_zero
from remitlake.models.facts import payments_per_claim
from remitlake.operators.joins import join_on_key
from remitlake.operators.stack import union_by_name
from remitlake.sources.schemas import CLAIM_KEY
from remitlake.storage.scratch import materialize

MIX_DIMENSIONS = ("age_group", "payer_category", "specialty_category")
UNKNOWN = "unknown"


def compute_procedure_yield(
    claims: DataFrame, procedures: DataFrame, rate_places: int
) -> DataFrame:
    """Compare each known procedure's charges and collections with its standard charge and relative value units."""
    procedure_totals = claims.groupBy("procedure_code").agg(
        count("*").alias("line_count"),
        count_if("has_denial_history").alias("denied_lines"),
        total_or_zero("billed_amount").alias("total_billed"),
        total_or_zero("paid_amount").alias("total_paid"),
    )
    total_rvu = round_decimal(col("line_count") * col("rvu_total"))
    return join_on_key(
        procedure_totals, procedures, ["procedure_code"], "inner"
    ).select(
        "procedure_code",
        "cost_tier",
        "rvu_complexity_tier",
        "line_count",
        "denied_lines",
        "total_billed",
        "total_paid",
        total_rvu.alias("total_rvu"),
        percent("total_paid", "total_billed", rate_places).alias("collection_rate_pct"),
        ratio("total_paid", total_rvu).alias("paid_per_rvu"),
        ratio("total_billed", col("line_count") * col("standard_charge")).alias(
            "charge_ratio"
        ),
    )


def build_mix_cube(enriched_lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Build a cube of volumes and weighted rates by age group, payer category and specialty category.

    `enriched_lines` must already include the dimension columns. As in the claim fact table, each line
    is assigned the payment total of its entire claim.
    """
    lines_with_payments = join_on_key(
        enriched_lines, payments_per_claim(payments), CLAIM_KEY
    ).select(
        *(coalesce(name, lit(UNKNOWN)).alias(name) for name in MIX_DIMENSIONS),
        *CLAIM_KEY,
        # Every known patient has an age group, so a null marks an unmatched patient id.
        when(isnotnull("age_group"), col("patient_id")).alias("patient_id"),
        "billed_amount",
        "paid_amount",
        (col("claim_status") == "denied").alias("is_denied"),
    )
    lines = materialize(lines_with_payments)
    base_totals = lines.groupBy(*MIX_DIMENSIONS).agg(
        count("*").alias("lines"),
        count_if("is_denied").alias("denied"),
        total_or_zero("billed_amount").alias("billed"),
        total_or_zero("paid_amount").alias("paid"),
    )
    partial_aggregates = [
        _expand_grouping_sets(base_totals),
        _reach(lines, "claim_id", "claims"),
        _reach(lines, "patient_id", "patients"),
    ]
    billed = total_or_zero("billed")
    paid = total_or_zero("paid")
    return (
        union_by_name(partial_aggregates)
        .groupBy(*MIX_DIMENSIONS)
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("claims").alias("claim_count"),
            zeroifnull(F.sum("patients")).alias("patient_count"),
            billed.alias("total_billed"),
            paid.alias("total_paid"),
            percent(paid, billed).alias("collection_rate_pct"),
            percent(F.sum("denied"), F.sum("claims")).alias("denial_rate_pct"),
        )
    )


def _reach(lines: DataFrame, id_col: str, count_col: str) -> DataFrame:
    """Return partial counts that sum to the exact distinct count of `id_col` in every cube cell and subtotal.

    A distinct count over a cube would shuffle each line eight times. Instead, each id is reduced to
    the set of cells it appears in, which stays small because the dimensions have low cardinality.
    Ids with the same set are counted together, and only the distinct sets are expanded.
    """
    cell_set_counts = (
        lines.dropna(subset=[id_col])
        .groupBy(id_col)
        .agg(sort_array(collect_set(struct(*MIX_DIMENSIONS))).alias("cells"))
        .groupBy("cells")
        .agg(count("*").alias(count_col))
    )
    return (
        _expand_grouping_sets(cell_set_counts.select("*", inline("cells")))
        .distinct()
        .drop("cells")
    )


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    """Expand each row into eight, one per grouping set, with the rolled-up dimensions set to null."""
    null_string = lit(None).cast("string")
    grouping_sets = product(
        *((col(name), null_string.alias(name)) for name in MIX_DIMENSIONS)
    )
    other_cols = [name for name in df.columns if name not in MIX_DIMENSIONS]
    return df.select(
        *other_cols, inline(array(*(struct(*columns) for columns in grouping_sets)))
    )
