import hashlib
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql.functions import col, struct

from remitlake.functions.aging import AgingPolicy
from remitlake.functions.dates import (
    calendar_months_between,
    month_from_number,
    month_number,
)
from remitlake.functions.decimals import (
    mean,
    percent,
    prorate,
    to_dollars,
    total,
    total_or_zero,
)
from remitlake.functions.denials import IMPACT_TIERS, reason_category
from remitlake.functions.keys import surrogate_key
from remitlake.session import create_local_df
from remitlake.settings import Settings


def evaluate(spark, schema, rows, expression):
    return [
        row[0]
        for row in create_local_df(spark, rows, schema).select(expression).collect()
    ]


def round_half_away_from_zero(value: Fraction, places: int) -> Decimal:
    unscaled = int(abs(value) * 10**places + Fraction(1, 2))
    return Decimal(unscaled if value >= 0 else -unscaled).scaleb(-places)


def dollars(cents: int) -> Decimal:
    return Decimal(cents).scaleb(-2)


@pytest.mark.parametrize("places", [0, 1, 2, 4])
def test_percent_rounds_exact_quotient_of_high_precision_decimals(spark, places):
    rng = random.Random(0)
    pairs = [(rng.randint(-(10**9), 10**9), rng.randint(1, 10**9)) for _ in range(200)]
    # Cover rounding ties and values one cent above and below them, at increasing magnitudes.
    near_ties = product(range(11), (-1, 0, 1), (1, -1))
    pairs += [
        (sign * 12345 * 10**exponent + offset, 10 ** (exponent + 5))
        for exponent, offset, sign in near_ties
    ]
    rows = [(dollars(part), dollars(whole)) for part, whole in pairs]
    actual = evaluate(
        spark,
        "part decimal(38,2), whole decimal(38,2)",
        rows,
        percent("part", "whole", places),
    )
    assert actual == [
        round_half_away_from_zero(Fraction(100 * part, whole), places)
        for part, whole in pairs
    ]


def test_percent_is_zero_without_positive_denominator_and_null_for_null_numerator(
    spark,
):
    rows = [(1, 0), (1, -5), (1, None), (None, 0), (None, 5)]
    assert evaluate(spark, "part int, whole int", rows, percent("part", "whole")) == [
        0,
        0,
        0,
        0,
        None,
    ]


def test_prorate_does_not_round_twice(spark):
    cases = [
        (1, 4_999_999_999, 10**10),
        (1, 5 * 10**9, 10**10),
        (-1, 5 * 10**9, 10**10),
    ]
    cases += [(10**12, 1, 3), (7, 0, 3), (7, 3, 3)]
    schema = "amount decimal(18,2), part decimal(28,2), whole decimal(28,2)"
    prorated_amount = prorate(col("amount"), col("part"), col("whole"))
    actual = evaluate(
        spark, schema, (map(dollars, case) for case in cases), prorated_amount
    )
    assert actual == [
        round_half_away_from_zero(Fraction(amount * part, 100 * whole), 2)
        for amount, part, whole in cases
    ]


def test_aggregates_are_exact_and_skip_nulls(spark):
    amounts = [
        ("big", dollars(10**17 + 1)),
        ("big", dollars(1)),
        ("big", None),
        ("none", None),
    ]
    grouped = create_local_df(
        spark, amounts, "name string, amount decimal(18,2)"
    ).groupBy("name")
    actual = (
        grouped.agg(total("amount"), total_or_zero("amount"), mean("amount", 2))
        .orderBy("name")
        .collect()
    )
    assert list(map(tuple, actual)) == [
        ("big", dollars(10**17 + 2), dollars(10**17 + 2), dollars(5 * 10**16 + 1)),
        ("none", None, 0, None),
    ]


def test_to_dollars_is_consistent_for_cent_and_dollar_inputs(spark):
    rows = [
        (Decimal(cents), Decimal(cents) / 100) for cents in ("149.5", "-0.5", "49.99")
    ] + [(None, None)]
    schema = "cents decimal(14,2), dollars decimal(12,4)"
    expected = [Decimal("1.50"), Decimal("-0.01"), Decimal("0.50"), 0]
    assert evaluate(spark, schema, rows, to_dollars("cents", "cents")) == expected
    assert evaluate(spark, schema, rows, to_dollars("dollars")) == expected
    assert evaluate(spark, schema, rows, to_dollars("cents", "cents", places=0)) == [
        1,
        0,
        0,
        0,
    ]
    with pytest.raises(ValueError, match="unit"):
        to_dollars("cents", "euros")


def test_surrogate_key_hashes_strings_with_null_placeholder(spark):
    actual = evaluate(
        spark,
        "id string, day date",
        [("é", date(2025, 1, 2)), (None, None)],
        surrogate_key("id", "day"),
    )
    assert actual == [
        hashlib.md5(text.encode()).hexdigest()
        for text in ("é-2025-01-02", "_null_-_null_")
    ]


def test_month_arithmetic_counts_calendar_boundaries(spark):
    rows = [
        (date(2024, 12, 31), date(2025, 1, 1)),
        (date(2025, 1, 1), date(2025, 1, 31)),
        (date(1999, 3, 5), date(1998, 12, 9)),
    ]
    assert evaluate(
        spark, "a date, b date", rows, calendar_months_between("a", "b")
    ) == [1, 0, -3]
    month_starts = [start.replace(day=1) for start, _ in rows]
    assert (
        evaluate(spark, "a date, b date", rows, month_from_number(month_number("a")))
        == month_starts
    )


def test_aging_policy_with_minimum_number_of_thresholds(spark):
    policy = AgingPolicy([10, 20])
    days = col("days")
    risk_level = policy.risk_level(days, col("owed"))
    aging_struct = struct(
        policy.bucket(days),
        policy.bucket_number(days),
        policy.is_at_risk(days),
        risk_level,
    )
    expected = {
        (-1, 9000): ("0-10 days", 1, False, "low"),
        (10, 9000): ("0-10 days", 1, False, "low"),
        (20, 9000): ("11-20 days", 2, False, "high"),
        (21, 5000): ("21+ days", 3, True, "high"),
        (21, 5001): ("21+ days", 3, True, "critical"),
        (None, 9000): ("21+ days", 3, False, "low"),
    }
    assert list(
        map(tuple, evaluate(spark, "days int, owed int", expected, aging_struct))
    ) == list(expected.values())


@pytest.mark.parametrize("thresholds", [(), (30,), (60, 30), (30, 30)])
def test_settings_reject_too_few_or_non_ascending_thresholds(thresholds):
    with pytest.raises(ValueError, match="ascending"):
        Settings(aging_thresholds=thresholds)


def test_impact_tier_lower_bounds_are_inclusive(spark):
    rows = [(10000,), (9999,), (5000,), (1000,), (999,), (None,)]
    tiers = evaluate(spark, "amount int", rows, IMPACT_TIERS.of(col("amount")))
    assert tiers == ["critical", "high", "high", "medium", "low", "low"]


def test_reason_overrides_take_precedence_over_rules(spark):
    rows = [("16",), ("016",), (None,)]
    code = col("code")
    default_categories = evaluate(spark, "code string", rows, reason_category(code, {}))
    assert default_categories == [
        "Missing Information",
        "Uncategorized",
        "Uncategorized",
    ]
    assert (
        evaluate(spark, "code string", rows, reason_category(code, {"16": "Ours"}))[0]
        == "Ours"
    )
