"""Pass/fail result of a validation job, for a scheduler to act on."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CheckResult:
    """A report with one row per declared check, plus pass and fail counts."""

    report: DataFrame
    passed: int
    failed: int

    @classmethod
    def of(
        cls, title: str, report_df: DataFrame, has_passed: Callable[[Mapping], bool]
    ) -> Self:
        """Evaluate the report once and log its pass and fail counts."""
        arrow_table = report_df.toArrow()
        passed = sum(map(has_passed, arrow_table.to_pylist()))
        result = cls(
            report_df.sparkSession.createDataFrame(arrow_table, report_df.schema),
            passed,
            len(arrow_table) - passed,
        )
        log.log(logging.INFO if result.ok else logging.WARNING, "%s: %s", title, result)
        return result

    @property
    def ok(self) -> bool:
        return self.failed == 0

    def __str__(self) -> str:
        return f"{self.passed} passed, {self.failed} failed"
