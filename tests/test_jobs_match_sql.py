"""Check that every job with a SQL definition returns the same rows as its SQL on sample, edge-case and empty tables."""

from typing import NamedTuple

import pytest

from remitlake import sql_definitions
from remitlake.jobs import JOBS
from remitlake.operators.skew import HOT_GROUP_ROWS_SETTING
from tests.support import assert_same_rows, run_sql_definition

JOBS_WITH_SQL = sorted(JOBS.keys() & sql_definitions.names())

# Jobs that switch to a skew-handling plan when a group is too large for one task.
SKEW_AWARE_JOBS = [
    "charge_outliers",
    "claim_status_history",
    "closed_claims_in_aging",
    "duplicate_claims",
    "fct_claims",
    "fct_denials",
    "fct_payments",
    "line_payment_allocation",
]

SESSION_CONFIGS = {
    "default": {},
    "cluster_sized": {
        HOT_GROUP_ROWS_SETTING: "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    },
}


class JobCase(NamedTuple):
    job: str
    tables: str
    session: str = "default"

    def compute(self, spark, source_dir):
        session = spark.newSession()
        for key, value in SESSION_CONFIGS[self.session].items():
            session.conf.set(key, value)
        return JOBS[self.job](session, source_dir).toArrow(), run_sql_definition(
            self.job, source_dir
        )


CASES = [
    *(
        JobCase(job, tables)
        for job in JOBS_WITH_SQL
        for tables in ("sample", "awkward", "empty")
    ),
    *(JobCase(job, "awkward", "cluster_sized") for job in SKEW_AWARE_JOBS),
]


@pytest.mark.parametrize("background_case", CASES, ids="-".join)
def test_job_matches_sql_definition(background_results, background_case):
    assert_same_rows(*background_results[background_case].result())
