"""Boundary-value tests for the column expressions."""

from __future__ import annotations

from datetime import date
from math import fsum, inf, nan, pi

import pytest
from pyspark.sql import functions as F

from claimwing.functions import calendar, csv_text, geo, numeric
from claimwing.functions.claims import (
    TripEconomics,
    compensation_for,
    is_eligible,
    ticket_price_for,
)
from claimwing.operators.frames import create_small_dataframe


@pytest.fixture
def check(spark):
    """Return a helper that asserts a single-column function maps each key of `cases` to its value."""

    def assert_cases(column_fn, data_type, cases):
        df = create_small_dataframe(
            spark, [(value,) for value in cases], f"value {data_type}"
        )
        assert [
            row[0] for row in df.select(column_fn(F.col("value"))).collect()
        ] == list(cases.values())

    return assert_cases


@pytest.fixture
def value_of(spark):
    return lambda expression: spark.range(1).select(expression).first()[0]


def trip(p_delay=0.1, km=1200.0, ticket=30.0, **overrides):
    return TripEconomics(
        F.lit(p_delay), compensation_for(F.lit(km)), F.lit(ticket), **overrides
    )


def test_distance_band_lower_bounds_are_inclusive(check):
    short_haul = (0.0, 800.0, 1499.99)
    medium_haul = (1500.0, 2000.0, 3499.99)
    long_haul = (3500.0, 5000.0, 10000.0, inf)
    expected_compensation = (
        dict.fromkeys(short_haul, 250)
        | dict.fromkeys(medium_haul, 400)
        | dict.fromkeys(long_haul, 600)
        | {None: None}
    )
    check(compensation_for, "double", expected_compensation)
    check(
        ticket_price_for,
        "double",
        {1499.0: 35.0, 1500.0: 55.0, 3500.0: 90.0, None: None},
    )


def test_compensation_is_null_for_invalid_distance(check):
    check(compensation_for, "double", {-1.0: None, nan: None})


def test_eligibility_starts_at_three_hour_delay(check):
    check(
        is_eligible,
        "double",
        {-30.0: False, 0.0: False, 179.9: False, 180.0: True, 600.0: True, None: None},
    )


def test_expected_value_is_income_minus_cost(value_of):
    economics = trip(p_delay=0.08)
    assert value_of(economics.income) == pytest.approx(14.0)
    assert value_of(economics.cost) == pytest.approx(125.96)
    assert value_of(economics.value) == pytest.approx(-111.96)
    assert (
        value_of(
            trip(
                0.9, ticket=10.0, transport=10.0, wage=5.0, hours=3.0, p_denied=0.1
            ).value
        )
        > 0
    )


def test_breakeven_rises_with_price_and_falls_with_compensation(value_of):
    assert value_of(trip().breakeven_p) == pytest.approx(0.7198, abs=5e-5)
    assert value_of(trip(ticket=80.0).breakeven_p) > value_of(
        trip(ticket=10.0).breakeven_p
    )
    assert value_of(trip(km=800.0).breakeven_p) > value_of(trip(km=5000.0).breakeven_p)
    assert value_of(trip(p_denied=1.0).breakeven_p) == inf


def test_expected_value_is_zero_at_breakeven(value_of):
    assert value_of(trip(p_delay=value_of(trip().breakeven_p)).value) == pytest.approx(
        0, abs=1e-9
    )
    assert value_of(trip(ticket=value_of(trip().max_ticket)).value) == pytest.approx(
        0, abs=1e-9
    )


def test_parse_date_accepts_only_two_formats(check):
    valid_dates = {
        "2019-01-09": date(2019, 1, 9),
        "20190109": date(2019, 1, 9),
        "2020-02-29": date(2020, 2, 29),
    }
    invalid_dates = [
        "2019-02-29",
        "2019-1-9",
        "2019-01-09 ",
        "2019-01-09T00",
        "201901",
        "0000-01-01",
        "bad",
        "",
        None,
    ]
    check(calendar.parse_date, "string", valid_dates | dict.fromkeys(invalid_dates))


def test_hours_round_down_and_only_valid_hours_are_binned(check):
    check(
        calendar.hour_of, "int", {0: 0, 559: 5, 2400: 24, 2575: 25, -1: -1, None: None}
    )
    bins = {
        -1: None,
        0: "madrugada",
        5: "madrugada",
        6: "manana",
        12: "tarde",
        23: "noche",
        24: None,
        None: None,
    }
    check(calendar.hour_bin, "int", bins)


def test_holiday_period_bounds_are_inclusive(check):
    holidays = [(1, 7), (3, 25), (4, 10), (6, 1), (6, 7), (7, 1), (9, 7), (12, 20)]
    non_holidays = [
        (1, 8),
        (3, 24),
        (4, 11),
        (5, 31),
        (6, 8),
        (6, 30),
        (9, 8),
        (12, 19),
    ]
    flags = (
        {date(2020, *day): 1 for day in holidays}
        | {date(2020, *day): 0 for day in non_holidays}
        | {None: 0}
    )
    check(
        lambda date_col: calendar.calendar_columns(date_col)["is_holiday_period"],
        "date",
        flags,
    )


def test_round_half_even_tolerates_floating_point_error(check):
    cases = {
        0.125: 0.12,
        0.135: 0.14,
        21.875 - 130.96: -109.08,
        2.675: 2.68,
        0.1250001: 0.13,
        inf: inf,
        None: None,
    }
    check(lambda amount: numeric.round_half_even(amount, 2), "double", cases)


def test_non_finite_values_become_null_and_clip_preserves_null(check):
    check(
        numeric.finite_or_null,
        "double",
        {1.5: 1.5, nan: None, inf: None, -inf: None, None: None},
    )
    check(
        lambda value: numeric.clip(value, 0.0, 1.0),
        "double",
        {-2.0: 0.0, 0.5: 0.5, 3.0: 1.0, None: None},
    )


def test_exact_fraction_exceeds_double_precision(value_of):
    n = 10**12
    assert (n - 1) / n == (n - 2) / (n - 1)
    assert value_of(
        numeric.exact_fraction(F.lit(n - 1), F.lit(n))
        > numeric.exact_fraction(F.lit(n - 2), F.lit(n - 1))
    )


@pytest.mark.parametrize(
    ("points", "km"),
    [
        ((51.4775, -0.4614, 48.3538, 11.7861), 941.766),
        ((10.0, 20.0, 10.0, 20.0), 0.0),
        ((12.0, 30.0, -12.0, -150.0), pi * 6371),
        ((0.0, 179.5, 0.0, -179.5), pi * 6371 / 180),
    ],
)
def test_great_circle_distance(value_of, points, km):
    assert value_of(geo.great_circle_km(*map(F.lit, points))) == pytest.approx(
        km, abs=1e-3
    )


def test_csv_lines_split_only_on_unquoted_delimiters(check):
    cases = {
        "a,b": ["a", "b"],
        'a,"b,c",': ["a", "b,c", ""],
        '"""q""", x ': ['"q"', " x "],
        "": [""],
    }
    check(csv_text.header_names, "string", cases)
    check(csv_text.has_open_quote, "string", {'a,"b': True, 'a,"b"': False, "a": False})


def test_parse_number_accepts_only_decimal_and_scientific_notation(check):
    valid_numbers = {"1": 1.0, " -2.5e1 ": -25.0, "+.5": 0.5, "3.": 3.0}
    check(
        csv_text.parse_number,
        "string",
        valid_numbers | dict.fromkeys(["NaN", "inf", "1f", "0x1", ".", "1 2", ""]),
    )


def test_parse_numbers_parses_arrays_elementwise(check):
    cases = {
        "1| -2e1 |1e|.|3 4|-": [1.0, -20.0, None, None, None, None],
        "1|1d|NaN|\t2": [1.0, None, None, None],
    }
    check(lambda text: csv_text.parse_numbers(F.split(text, r"\|")), "string", cases)


def test_deterministic_sum_is_independent_of_partitioning(spark):
    values_df = spark.range(1, 20_000).select((1 / F.col("id")).alias("v"))
    (total,) = {
        values_df.repartition(n).agg(numeric.deterministic_sum(F.col("v"))).first()[0]
        for n in (1, 3, 7)
    }
    assert total == pytest.approx(fsum(1 / i for i in range(1, 20_000)), rel=1e-14)
