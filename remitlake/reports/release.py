"""Pseudonymized claim lines for external analysts: tokenized IDs, year-only dates and small-group suppression."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_distinct,
    left,
    lit,
    sha2,
    struct,
    when,
    year,
)

from remitlake.operators.joins import join_on_key, semi_join
from remitlake.storage.scratch import materialize
from remitlake.storage.store import Table, TableStore

CLAIMS_RELEASE = Table("releases", "claim_lines")

# Columns that could re-identify a patient when combined.
QUASI_IDENTIFIERS = ("age_group", "gender", "zip3")
_PASSTHROUGH_COLUMNS = (
    "procedure_code",
    "diagnosis_code_primary",
    "claim_status",
    "billed_amount",
    "paid_amount",
)


def pseudonymize_claim_lines(
    claims: DataFrame, patients: DataFrame, secret: str, min_patients: int
) -> DataFrame:
    """Pseudonymize every claim line, suppressing quasi-identifiers shared by fewer than `min_patients` patients.

    Only patients with claim lines count towards a group. For a group that is too small, `zip3` is set to
    null first; if the resulting group is still too small, all quasi-identifiers are set to null.
    """

    def tokenize(entity: str) -> Column:
        return sha2(concat(lit(f"{secret}:{entity}:"), f"{entity}_id"), 256).alias(
            f"{entity}_token"
        )

    claim_lines = materialize(
        claims.select("claim_id", "patient_key", "service_date", *_PASSTHROUGH_COLUMNS)
    )
    zip3 = when(col("zip_code").rlike(r"\A[0-9]{3}"), left("zip_code", lit(3)))
    billed_patients = semi_join(patients, claim_lines, ["patient_key"]).withColumn(
        "zip3", zip3
    )
    billed_patients = materialize(
        billed_patients.select(
            "patient_key", "patient_id", struct(*QUASI_IDENTIFIERS).alias("actual")
        )
    )
    group_counts = billed_patients.groupBy("actual").count().select("*", "actual.*")
    masked_groups = _suppress_rare_groups(
        _suppress_rare_groups(group_counts, ["zip3"], min_patients),
        QUASI_IDENTIFIERS,
        min_patients,
    )
    return join_on_key(
        claim_lines,
        join_on_key(billed_patients, masked_groups, ["actual"]),
        ["patient_key"],
    ).select(
        tokenize("claim"),
        tokenize("patient"),
        year("service_date").alias("service_year"),
        *QUASI_IDENTIFIERS,
        *_PASSTHROUGH_COLUMNS,
    )


def publish_release(
    store: TableStore, claim_lines: DataFrame, min_patients: int
) -> None:
    """Write, audit and publish the claim lines. Raise if an unsuppressed group has fewer than `min_patients` patients."""
    version = store.write(CLAIMS_RELEASE, claim_lines)
    unsuppressed_df = store.scan(version).dropna("all", subset=QUASI_IDENTIFIERS)
    group_sizes = unsuppressed_df.groupBy(*QUASI_IDENTIFIERS).agg(
        count_distinct("patient_token").alias("patients")
    )
    if not group_sizes.filter(col("patients") < min_patients).isEmpty():
        raise ValueError(
            f"the release describes groups of fewer than {min_patients} patients"
        )
    store.publish(version)


def _suppress_rare_groups(
    group_counts: DataFrame, columns: Sequence[str], min_patients: int
) -> DataFrame:
    meets_min_size = (
        F.sum("count").over(Window.partitionBy(*QUASI_IDENTIFIERS)) >= min_patients
    )
    return group_counts.withColumns(
        {name: when(meets_min_size, col(name)) for name in columns}
    )
