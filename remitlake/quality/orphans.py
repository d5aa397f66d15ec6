"""Referential integrity reporting: records with orphaned foreign keys and their dollar amounts."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from remitlake.functions.decimals import total, total_or_zero
from remitlake.models.star import StarSchema
from remitlake.operators.joins import join_on_key
from remitlake.operators.stack import union_by_name
from remitlake.session import create_local_df


class _ForeignKeySpec(NamedTuple):
    model: str
    amount: str
    columns: tuple[str, ...]


_FOREIGN_KEYS = {
    "claims": _ForeignKeySpec(
        "current_lines",
        "billed_amount",
        ("provider_id", "payer_id", "patient_id", "procedure_code"),
    ),
    "payments": _ForeignKeySpec(
        "current_payments", "paid_amount", ("claim_id", "payer_id")
    ),
    "denials": _ForeignKeySpec(
        "current_denials", "denied_amount", ("claim_id", "denial_reason_code")
    ),
}

# Maps each foreign key column to the model and column it references.
_REFERENCED_COLUMNS = {
    "provider_id": ("stg_providers", "provider_id"),
    "payer_id": ("stg_payers", "payer_id"),
    "patient_id": ("stg_patients", "patient_id"),
    "procedure_code": ("stg_procedures", "procedure_code"),
    "claim_id": ("stg_claims", "claim_id"),
    "denial_reason_code": ("denial_codes", "denial_code"),
}


def build_orphan_report(star: StarSchema) -> DataFrame:
    """Report null counts, orphan counts and orphan amounts for each foreign key of the current rows.

    Rows are aggregated by key value before the join, so a frequent placeholder ID cannot skew it.
    """
    key_totals = (
        union_by_name(_unpivot_foreign_keys(star, source) for source in _FOREIGN_KEYS)
        .groupBy("source_name", "column_name", "value")
        .agg(count("*").alias("row_count"), total("amount").alias("amount"))
    )
    parent_keys = union_by_name(
        star.model(model).select(
            lit(foreign_key).alias("column_name"), col(column).alias("value")
        )
        for foreign_key, (model, column) in _REFERENCED_COLUMNS.items()
    )
    joined_df = join_on_key(
        key_totals,
        parent_keys.distinct().withColumn("found", lit(True)),
        ["column_name", "value"],
    )
    # Include every foreign key so that empty sources still appear in the report.
    source_columns = (
        (source, column)
        for source, spec in _FOREIGN_KEYS.items()
        for column in spec.columns
    )
    foreign_keys_df = create_local_df(
        star.sources.spark, source_columns, "source_name string, column_name string"
    )

    is_orphan = isnotnull("value") & isnull("found")
    row_count = col("row_count")
    return (
        union_by_name([joined_df, foreign_keys_df])
        .groupBy("source_name", "column_name")
        .agg(
            zeroifnull(F.sum(row_count)).alias("checked_rows"),
            zeroifnull(F.sum(when(isnull("value"), row_count))).alias("null_rows"),
            zeroifnull(F.sum(when(is_orphan, row_count))).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_values"),
            total_or_zero(when(is_orphan, col("amount"))).alias("orphan_amount"),
        )
    )


def _unpivot_foreign_keys(star: StarSchema, source: str) -> DataFrame:
    model, amount_col, key_cols = _FOREIGN_KEYS[source]
    id_cols = [lit(source).alias("source_name"), col(amount_col).alias("amount")]
    return star.model(model).unpivot(id_cols, list(key_cols), "column_name", "value")
