import math
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from urllib.parse import unquote

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests.rows import columns, utc
from tillhouse.functions import dates, money, text

fast_hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def apply(spark, column_fn, inputs: list) -> list:
    return (
        columns(spark, value=inputs)
        .select(column_fn("value"))
        .toArrow()
        .column(0)
        .to_pylist()
    )


def test_round_money_matches_python_on_sale_amounts(spark):
    rng = random.Random(0)
    amounts = [
        rng.randint(-4, 4)
        * (rng.randint(5000, 100_000) / 100)
        * (1 - rng.randint(0, 30) / 100)
        for _ in range(20_000)
    ]
    amounts += [
        rng.uniform(1, 2) * 2.0**exponent
        for exponent in range(-30, 70)
        for _ in range(50)
    ]
    assert apply(spark, money.round_money, amounts) == [
        round(amount, 2) for amount in amounts
    ]


@fast_hypothesis_settings
@given(st.lists(st.floats(allow_nan=False), min_size=50, max_size=100))
def test_round_money_matches_python_on_arbitrary_doubles(spark, amounts):
    assert apply(spark, money.round_money, amounts) == [
        round(amount, 2) for amount in amounts
    ]


def test_to_cents_rounds_half_away_from_zero(spark):
    amounts = [
        0.125,
        -0.125,
        0.005,
        1.005,
        2.675,
        0.004999999999999999,
        1e12 + 0.005,
        -0.0,
    ]
    expected = [
        int(Decimal(amount * 100).quantize(Decimal(1), ROUND_HALF_UP))
        for amount in amounts
    ]
    assert apply(spark, money.to_cents, amounts) == expected


def test_null_and_non_finite_amounts_count_as_zero_revenue(spark):
    amounts = [None, math.nan, math.inf, -math.inf]
    assert apply(spark, money.to_cents, amounts) == [None] * 4
    assert apply(spark, money.sale_cents, amounts) == [0] * 4


def test_key_to_date_accepts_only_valid_dates(spark):
    def parse_date_key(key: int) -> date | None:
        try:
            return (
                date(key // 10_000, key // 100 % 100, key % 100)
                if len(str(key)) == 8
                else None
            )
        except ValueError:
            return None

    keys = [
        year * 10_000 + month_day
        for year in (999, 1000, 1582, 1900, 2000, 2025, 9999)
        for month_day in range(1400)
    ]
    keys += [0, -1, -2025013, 2025011, 202501150, 2**63 - 1, -(2**63)]
    assert apply(spark, dates.key_to_date, keys) == list(map(parse_date_key, keys))


@fast_hypothesis_settings
@given(st.lists(st.dates(min_value=date(1000, 1, 1)), min_size=20, max_size=50))
def test_key_to_date_inverts_date_to_key(spark, days):
    assert (
        apply(spark, lambda day: dates.key_to_date(dates.date_to_key(day)), days)
        == days
    )


def test_strict_parsing_reports_invalid_key_in_error(spark):
    def parse_strict(key):
        return dates.key_to_date(key, strict=True)

    assert apply(spark, parse_strict, [20240229, None]) == [date(2024, 2, 29), None]
    with pytest.raises(PySparkException, match="not a yyyyMMdd date: 20250229"):
        apply(spark, parse_strict, [20250229])


def test_replay_key_preserves_leap_day_in_non_leap_year(spark):
    assert apply(
        spark, lambda day: dates.replay_key(day, 2025), [date(2028, 2, 29)]
    ) == [20250229]


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        utc(2025, 1, 31, 23, 59, 59, 999_999),
        utc(2025, 2, 1),
        utc(1969, 12, 31, 23, 59, 59, 1),
    ]
    assert apply(spark, dates.utc_date, timestamps) == [
        timestamp.date() for timestamp in timestamps
    ]


def test_raw_paths_are_zero_padded(spark):
    paths = apply(spark, dates.raw_path, [date(2025, 1, 5), None])
    assert paths == ["year=2025/month=01/day=05/sales_2025-01-05.json", None]


def test_partition_date_requires_well_formed_path_prefix(spark):
    object_keys = [
        "year=2025/month=01/day=05/a",
        "year=2025/month=1/day=05/a",
        "year=2025/month=02/day=29/a",
        "x/year=2025/month=01/day=05/",
        "",
    ]
    assert apply(spark, dates.folder_date, object_keys) == [
        date(2025, 1, 5),
        None,
        None,
        None,
        None,
    ]
    assert apply(spark, dates.folder_key, object_keys) == [
        20250105,
        None,
        20250229,
        None,
        None,
    ]


def test_percent_decode_matches_python_unquote(spark):
    encoded_keys = [
        "year%3D2025/a+b%20%282%29",
        "%",
        "100%zz%4",
        "%2541",
        "%c3%a9%F0%9F%AA%91",
        "%FF",
        "%-1",
        "é%%20",
    ]
    assert apply(spark, text.percent_decode, encoded_keys) == list(
        map(unquote, encoded_keys)
    )


def test_normalization_only_uppercases_ascii_and_trims_spaces(spark):
    result = apply(spark, text.folded, ["  u k ", "straße", "\tı\xa0"])
    assert result == ["U K", "STRAßE", "\tı\xa0"]
