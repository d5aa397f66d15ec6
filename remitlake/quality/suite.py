"""Run the full data test suite against a built warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from remitlake.models.warehouse import Warehouse
from remitlake.operators.stack import union_by_name
from remitlake.outcome import CheckResult
from remitlake.quality.cross_checks import CROSS_CHECKS
from remitlake.quality.declared import MODEL_TESTS, SOURCE_TESTS, STAGING_TESTS
from remitlake.quality.rules import run_tests, add_passed_flag
from remitlake.sources.reader import Sources


def check_warehouse(warehouse: Warehouse, sources: Sources) -> CheckResult:
    """Run all 86 tests on the sources, staging models and published tables.

    The checks are read-only, and a failing test does not prevent the others from running.
    """
    star = warehouse.star(sources)

    def read_table(name: str) -> DataFrame:
        return sources.read(name) if name in SOURCE_TESTS else star.model(name)

    cross_check_results = union_by_name(
        check.offenders(*map(read_table, check.models)).agg(
            lit(check.models[0]).alias("model_name"),
            lit(name).alias("test_name"),
            lit("*").alias("column_name"),
            expr(check.failures).alias("failures"),
        )
        for name, check in CROSS_CHECKS.items()
    )
    report = run_tests(
        SOURCE_TESTS | STAGING_TESTS | MODEL_TESTS, read_table
    ).unionByName(add_passed_flag(cross_check_results))
    return CheckResult.of("data tests", report, lambda row: row["passed"])
