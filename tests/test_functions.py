import math
import random
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cartlake.functions.numbers import magnitude_bucket, rounded_ratio, to_price
from cartlake.functions.times import day_range, parse_day
from cartlake.plans.daily import target_day
from cartlake.sources.scratch import create_small_df
from tests.support import collect_tuples


def test_rounded_ratio_rounds_exact_quotient_half_away_from_zero(spark):
    rng = random.Random(1)
    pairs = [
        (Decimal("769.38"), 12),
        (Decimal("-769.38"), 12),
        (Decimal("0.01"), 2),
        (Decimal("1e15"), 7),
    ]
    pairs += [
        (Decimal(rng.randint(-99_999, 99_999)) / 100, rng.randint(0, 16))
        for _ in range(500)
    ]
    pairs_df = create_small_df(spark, pairs, top="decimal(38,2)", bottom="bigint")
    for numerator, denominator, actual in collect_tuples(
        pairs_df.select("*", rounded_ratio("top", "bottom", 2))
    ):
        cents = denominator and math.floor(
            abs(Fraction(numerator)) * 100 / denominator + Fraction(1, 2)
        )
        assert actual == (
            math.copysign(cents, numerator) / 100 if denominator else None
        )


def test_to_price_rounds_using_decimal_representation(spark):
    expected = {
        "1.005": "1.01",
        "0.285": "0.29",
        "-0.005": "-0.01",
        "99999999.994": "99999999.99",
    }
    expected |= dict.fromkeys(["99999999.995", "-1e8", "NaN", "Infinity", None])
    prices_df = create_small_df(
        spark, [(price,) for price in expected], price="double"
    ).select(to_price("price"))
    assert [price and str(price) for (price,) in collect_tuples(prices_df)] == list(
        expected.values()
    )


def test_magnitude_bucket_is_non_decreasing(spark):
    values = sorted(
        sign * 1.003**power for sign in (-1, 0, 1) for power in range(-3000, 12_000, 7)
    )
    buckets = collect_tuples(
        create_small_df(spark, [(value,) for value in values], value="double").select(
            magnitude_bucket("value")
        )
    )
    assert buckets == sorted(buckets)


@pytest.mark.parametrize(
    "text",
    ["2026-10-5", "20261005", "2026-02-30", "2026-10-05 ", "2026-10-05' OR 1=1", ""],
)
def test_parse_day_rejects_invalid_or_malformed_dates(text):
    with pytest.raises(ValueError):
        parse_day(text)


@given(st.dates(max_value=date(9000, 1, 1)), st.integers(0, 70))
def test_day_range_includes_both_endpoints(first_day, span_days):
    days = day_range(first_day, first_day + timedelta(span_days))
    assert days == [
        (first_day + timedelta(offset)).isoformat() for offset in range(span_days + 1)
    ]


def test_target_day_is_previous_utc_day():
    assert target_day(datetime(2026, 10, 6, tzinfo=UTC)) == "2026-10-05"
    assert (
        target_day(datetime(2026, 10, 6, 2, tzinfo=timezone(timedelta(hours=3))))
        == "2026-10-04"
    )
    assert target_day(datetime(2026, 1, 1, 23, 59)) == "2025-12-31"
