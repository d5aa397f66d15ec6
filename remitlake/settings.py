"""Business settings shared by every job."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from remitlake.functions.aging import AgingPolicy

# Jobs never read the system clock, so results are reproducible. This is the default
# reporting date; the CLI passes today's date instead.
DEFAULT_AS_OF = date(2025, 7, 1)

# Default cutoff dates at which the replay jobs split stored history into successive batches.
DEFAULT_CUTOFFS = (date(2025, 1, 1), date(2025, 4, 1))


@dataclass(frozen=True)
class Settings:
    """Run parameters, excluding data locations.

    Attributes:
        as_of: reference date for computing ages, open coverage and days unpaid.
        aging_thresholds: upper bounds of the aging buckets in days, ascending.
        denial_category_overrides: maps reason code to category; takes precedence over the lookup and built-in rules.
    """

    as_of: date = DEFAULT_AS_OF
    aging_thresholds: Sequence[int] = (30, 60, 90, 120)
    denial_category_overrides: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        AgingPolicy.validate(self.aging_thresholds)

    @property
    def aging(self) -> AgingPolicy:
        return AgingPolicy(self.aging_thresholds)


DEFAULT_SETTINGS = Settings()
