"""Aging buckets and collection risk of open receivables."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column

from remitlake.functions.labels import UpperBoundTiers, first_match, null_as_false

RISK_LEVELS = ("critical", "high", "medium", "low")
CRITICAL_BALANCE = 5000
CLOSED_STATUSES = ("paid", "denied")


def is_open_status(status: Column) -> Column:
    """Return whether a normalized claim status is open. Null and unknown statuses count as open."""
    return status.isNull() | ~status.isin(*CLOSED_STATUSES)


class AgingPolicy:
    """Aging buckets defined by ascending day thresholds, plus a final open-ended bucket.

    Future-dated submissions fall in the first bucket. Lines with a null age fall in the last
    bucket but count as low risk.
    """

    def __init__(self, thresholds: Sequence[int]):
        self.validate(thresholds)
        self.thresholds = tuple(thresholds)

    @staticmethod
    def validate(thresholds: Sequence[int]) -> None:
        if len(thresholds) < 2 or any(
            low >= high for low, high in pairwise(thresholds)
        ):
            raise ValueError(
                f"aging thresholds must be two or more ascending day counts, not {thresholds}"
            )

    @property
    def labels(self) -> list[str]:
        bounded_labels = [
            f"{low + 1}-{high} days" for low, high in pairwise((-1, *self.thresholds))
        ]
        return [*bounded_labels, f"{self.thresholds[-1] + 1}+ days"]

    def bucket(self, days: Column) -> Column:
        *bounded_labels, last_label = self.labels
        return UpperBoundTiers(
            dict(zip(bounded_labels, self.thresholds, strict=True)), last_label
        ).of(days)

    def bucket_number(self, days: Column) -> Column:
        return UpperBoundTiers(
            dict(enumerate(self.thresholds, 1)), len(self.thresholds) + 1
        ).of(days)

    def is_at_risk(self, days: Column) -> Column:
        return null_as_false(days > self.thresholds[-1])

    def risk_level(self, days: Column, balance: Column) -> Column:
        critical, high, medium, low = RISK_LEVELS
        cases = [
            ((days > self.thresholds[-1]) & (balance > CRITICAL_BALANCE), critical),
            (days > self.thresholds[-2], high),
            (days > self.thresholds[0], medium),
        ]
        return first_match(cases, low)
