"""Quarantine claim rows that fail row-level validation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, when

from remitlake.models.staging import STG_CLAIMS
from remitlake.quality.declared import CLAIM_ROW_TESTS
from remitlake.storage.store import Table, TableStore

VALID_CLAIMS = Table("screened", "valid_claims")
QUARANTINED_CLAIMS = Table("screened", "quarantined_claims")


def validate_claims(raw_df: DataFrame, store: TableStore) -> None:
    """Atomically replace both tables: valid rows are cleaned, invalid rows stay raw with all failure reasons.

    Rules are evaluated on the cleaned values, and a comparison with null is not a violation. No shuffle is needed.
    """
    rules = {reason: test.broken_rows() for reason, test in CLAIM_ROW_TESTS.items()}
    rules["service_after_submission"] = col("service_date") > col("submission_date")
    reasons = [when(is_violated, reason) for reason, is_violated in rules.items()]
    is_valid = coalesce(*reasons).isNull()
    staged_df = raw_df.selectExpr("struct(*) AS raw", *STG_CLAIMS.expressions())
    store.replace(
        {
            VALID_CLAIMS: staged_df.filter(is_valid).drop("raw"),
            QUARANTINED_CLAIMS: staged_df.filter(~is_valid).select(
                "raw.*", concat_ws(",", *reasons).alias("reasons")
            ),
        }
    )
