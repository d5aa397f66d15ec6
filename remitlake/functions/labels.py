"""Declarative tiers, categories and flags. Null inputs always map to the default value."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

Label = str | int


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def first_match(
    cases: Iterable[tuple[Column, Label]], otherwise: Label | Column
) -> Column:
    """Build a CASE WHEN expression that returns the label of the first true condition."""
    case_expr = None
    for condition, label in cases:
        case_expr = (
            when(condition, label)
            if case_expr is None
            else case_expr.when(condition, label)
        )
    return lit(otherwise) if case_expr is None else case_expr.otherwise(otherwise)


@dataclass(frozen=True)
class LowerBoundTiers:
    """Tiers defined by inclusive lower bounds, listed in descending order."""

    bounds: Mapping[Label, int]
    otherwise: Label

    @property
    def labels(self) -> tuple[Label, ...]:
        return (*self.bounds, self.otherwise)

    def of(self, value: Column) -> Column:
        return first_match(
            ((value >= bound, label) for label, bound in self.bounds.items()),
            self.otherwise,
        )


@dataclass(frozen=True)
class UpperBoundTiers:
    """Tiers defined by inclusive upper bounds, listed in ascending order."""

    bounds: Mapping[Label, int]
    otherwise: Label

    def of(self, value: Column) -> Column:
        return first_match(
            ((value <= bound, label) for label, bound in self.bounds.items()),
            self.otherwise,
        )


@dataclass(frozen=True)
class CategoryMapping:
    """Maps values to categories by exact match."""

    members: Mapping[str, Sequence[str]]
    otherwise: str

    @property
    def labels(self) -> tuple[str, ...]:
        return (*self.members, self.otherwise)

    def of(self, value: Column) -> Column:
        cases = (
            (value.isin(*members), label) for label, members in self.members.items()
        )
        return first_match(cases, self.otherwise)
