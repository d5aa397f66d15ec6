"""Check that column tests share table scans while reporting separate failure counts."""

import pytest

from remitlake.quality.rules import (
    accepted_values,
    between,
    primary_key_tests,
    run_tests,
    unique,
)
from remitlake.session import create_local_df
from remitlake.storage.scratch import materialize
from tests.support import collect_sorted_tuples
from tests.test_batch_cost import counting_rows_read

# Synthetic rows, most of which fail several tests at once.
ROWS = [
    ("a", 1, "paid"),
    *[("", -1, "")] * 3,
    *[(None, None, None)] * 2,
    *[("b", 11, "paid")] * 2,
]
ROW_TESTS = [between("amount", 0, 10), accepted_values("status", ["paid"])]


@pytest.mark.parametrize(
    ("tests", "failures", "scans"),
    [
        ([*primary_key_tests("id"), *ROW_TESTS], [2, 2, 5, 3], 1),
        ([*primary_key_tests("id"), *primary_key_tests("amount")], [2, 2, 2, 2], 2),
        (ROW_TESTS, [5, 3], 1),
        ([unique("status")], [2], 1),
    ],
)
def test_row_tests_share_scan_with_uniqueness_test(
    spark, tmp_path, tests, failures, scans
):
    df = materialize(
        create_local_df(spark, ROWS, "id string, amount int, status string")
    )
    with counting_rows_read(spark, tmp_path / "log") as rows_read:
        report_rows = run_tests({"model": tests}, lambda name: df).collect()
    failures_by_test = {
        (row.test_name, row.column_name): row.failures for row in report_rows
    }
    assert [failures_by_test[test.name, test.column] for test in tests] == failures
    assert sum(rows_read) == scans * len(ROWS)


def test_empty_model_passes_all_tests(spark):
    df = create_local_df(spark, [], "id string, amount int, status string")
    report_df = run_tests(
        {"model": [*primary_key_tests("id"), *ROW_TESTS]}, lambda name: df
    )
    assert (
        collect_sorted_tuples(report_df.select("failures", "passed")) == [(0, True)] * 4
    )
