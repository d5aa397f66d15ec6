"""Classification of denials by reason code and by amount."""

from collections.abc import Mapping

from pyspark.sql import Column

from remitlake.functions.labels import CategoryMapping, LowerBoundTiers, first_match

UNCATEGORIZED = "Uncategorized"

# Standard claim adjustment reason codes (CARCs), grouped by reporting category.
REASON_CATEGORIES = CategoryMapping(
    {
        "Patient Responsibility": ("1", "2", "3"),
        "Coding Error": ("4", "5", "181", "182", "236"),
        "Missing Information": ("16", "151", "226", "227"),
        "Duplicate": ("18",),
        "Eligibility": ("26", "27", "31", "32", "33", "109"),
        "Timely Filing": ("29",),
        "Authorization": ("39", "55", "136", "197"),
        "Medical Necessity": ("49", "170"),
        "Non-Covered Service": ("50", "96", "167", "204"),
        "Contractual": ("23", "45", "97"),
        "Benefit Limit": ("35", "119", "222"),
        "Bundling": ("234",),
        "Out of Network": ("242",),
    },
    otherwise=UNCATEGORIZED,
)

# Minimum denied amount, in dollars, for each impact tier.
IMPACT_TIERS = LowerBoundTiers(
    {"critical": 10000, "high": 5000, "medium": 1000}, otherwise="low"
)


def reason_category(code: Column, overrides: Mapping[str, str]) -> Column:
    """Map a normalized reason code to its category by exact string match. Overrides take precedence."""
    cases = (
        (code == override_code, category)
        for override_code, category in overrides.items()
    )
    return first_match(cases, REASON_CATEGORIES.of(code))
