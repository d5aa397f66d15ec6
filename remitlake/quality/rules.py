"""The four column test types and a runner that evaluates any number of tests in a single query."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from remitlake.functions.keys import encode_key
from remitlake.operators.stack import union_by_name
from remitlake.session import create_local_df

# Encoded keys are never empty, so this sentinel cannot collide with a real value.
_VIOLATION_MARKER = b""


@dataclass(frozen=True)
class ColumnTest:
    """A single-column test. `is_broken` flags invalid values; if omitted, the test counts duplicate values."""

    name: str
    column: str
    is_broken: Callable[[Column], Column] | None = None

    def broken_rows(self) -> Column:
        return self.is_broken(col(self.column))

    def counted_value(self) -> Column:
        """Return the value to count for each row: its encoded key, the violation marker, or null to skip it."""
        if self.is_broken:
            return when(self.broken_rows(), lit(_VIOLATION_MARKER))
        return encode_key(col(self.column).cast("string"))


def not_null(column: str) -> ColumnTest:
    """Create a test that counts rows where the column is null."""
    return ColumnTest("not_null", column, isnull)


def unique(column: str) -> ColumnTest:
    """Create a test that counts non-null values that appear in more than one row."""
    return ColumnTest("unique", column)


def primary_key_tests(column: str) -> tuple[ColumnTest, ColumnTest]:
    return not_null(column), unique(column)


def accepted_values(column: str, values: Sequence[str]) -> ColumnTest:
    """Create a test that counts rows with a non-null value that is not in `values`."""
    return ColumnTest("accepted_values", column, lambda value: ~value.isin(*values))


def between(column: str, low: int | None = None, high: int | None = None) -> ColumnTest:
    """Create a test that counts rows outside the inclusive bounds. Either bound may be omitted."""
    return ColumnTest(
        "between", column, lambda value: (value < lit(low)) | (value > lit(high))
    )


def run_tests(
    tests_by_model: Mapping[str, Sequence[ColumnTest]],
    read_model: Callable[[str], DataFrame],
) -> DataFrame:
    """Run the tests and return one row per test with its `failures` count and `passed` flag.

    A model's row-level tests and first uniqueness test share one scan. Each additional uniqueness test gets its own
    scan, so no task holds the values of two columns. Only those values and the failing row counts are shuffled.
    """
    indexed_tests = list(
        enumerate(
            (model, test) for model, tests in tests_by_model.items() for test in tests
        )
    )
    scans = []
    for model in tests_by_model:
        df = read_model(model)
        model_tests = [
            (test_no, test)
            for test_no, (test_model, test) in indexed_tests
            if test_model == model
        ]
        row_tests = [(test_no, test) for test_no, test in model_tests if test.is_broken]
        unique_tests = [
            (test_no, test) for test_no, test in model_tests if not test.is_broken
        ]
        scan_groups = [
            row_tests + unique_tests[:1],
            *([entry] for entry in unique_tests[1:]),
        ]
        scans += [_collect_test_values(df, group) for group in scan_groups if group]

    value_counts = union_by_name(scans).groupBy("test_no", "packed_value").count()
    duplicate_flag = (col("count") > 1).cast("long")
    failures = when(
        col("packed_value") == lit(_VIOLATION_MARKER), col("count")
    ).otherwise(duplicate_flag)
    failure_counts = value_counts.groupBy("test_no").agg(
        F.sum(failures).alias("failures")
    )
    test_metadata = (
        (test_no, model, test.name, test.column)
        for test_no, (model, test) in indexed_tests
    )
    schema = "test_no int, model_name string, test_name string, column_name string"
    tests_df = create_local_df(failure_counts.sparkSession, test_metadata, schema)
    return add_passed_flag(
        tests_df.join(failure_counts, "test_no", "left")
        .drop("test_no")
        .fillna({"failures": 0})
    )


def add_passed_flag(results: DataFrame) -> DataFrame:
    return results.withColumn("passed", col("failures") == 0)


def _collect_test_values(
    df: DataFrame, tests: Sequence[tuple[int, ColumnTest]]
) -> DataFrame:
    """Evaluate the indexed tests in one scan and unpivot their non-null values to (`test_no`, `packed_value`) rows."""
    wide_df = df.select(
        *(test.counted_value().alias(str(test_no)) for test_no, test in tests)
    )
    unpivoted_df = wide_df.unpivot(
        [], wide_df.columns, "test_no", "packed_value"
    ).filter(isnotnull("packed_value"))
    return unpivoted_df.withColumn("test_no", col("test_no").cast("int"))
