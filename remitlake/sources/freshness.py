"""Row counts and freshness checks for the raw sources."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit

from remitlake.functions.dates import timestamp_literal
from remitlake.functions.labels import first_match
from remitlake.operators.stack import union_by_name
from remitlake.outcome import CheckResult
from remitlake.sources.reader import Sources
from remitlake.sources.schemas import LOADED_AT, SOURCE_SCHEMAS

WARN_AFTER = timedelta(hours=24)
ERROR_AFTER = timedelta(hours=48)


def get_source_volumes(sources: Sources) -> DataFrame:
    """Return the raw row count and latest load timestamp per source, reading only the load timestamp column."""
    return union_by_name(
        sources.read(name).agg(
            lit(name).alias("source_name"),
            count("*").alias("row_count"),
            F.max(LOADED_AT).alias("last_loaded_at"),
        )
        for name in SOURCE_SCHEMAS
    )


def check_freshness(
    sources: Sources,
    now: datetime,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> CheckResult:
    """Classify each source's freshness as 'pass', 'warn' or 'error' at `now` (UTC). An empty source is an error."""
    if warn_after > error_after:
        raise ValueError("the warning must not come later than the error")
    last_loaded_at = col("last_loaded_at")
    # Unlike timestamp_diff, subtracting TIMESTAMP_NTZ values ignores daylight saving time.
    age_seconds = (
        (timestamp_literal(now) - last_loaded_at)
        .cast("interval second")
        .cast("decimal(24,6)")
    )
    status_rules = [
        (last_loaded_at >= timestamp_literal(now - warn_after), "pass"),
        (last_loaded_at >= timestamp_literal(now - error_after), "warn"),
    ]
    report = get_source_volumes(sources).withColumns(
        {
            "age_seconds": floor(age_seconds).cast("long"),
            "status": first_match(status_rules, "error"),
        }
    )
    return CheckResult.of(
        "source freshness", report, lambda row: row["status"] != "error"
    )
