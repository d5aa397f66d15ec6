"""Insurance coverage checks for claim lines."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from remitlake.functions.labels import null_as_false


def coverage_flags() -> dict[str, Column]:
    """Return the non-coverage flags for a claim line joined to its patient. Coverage dates are inclusive."""
    service_date = col("service_date")
    payer_id = col("payer_id")
    return {
        "before_coverage": null_as_false(service_date < col("coverage_start_date")),
        "after_coverage": null_as_false(service_date > col("coverage_end_date")),
        "other_payer": null_as_false(payer_id != col("primary_payer_id"))
        & ~payer_id.eqNullSafe(col("secondary_payer_id")),
    }
