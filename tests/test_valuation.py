"""Tests for valuation and threshold rules using small, handwritten inputs."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from claimwing.errors import InvalidInputError
from claimwing.evaluation.curves import build_score_curve
from claimwing.evaluation.scores import get_labelled_scores
from claimwing.valuation.fares import value_at_quoted_fares
from claimwing.valuation.flights import compute_breakeven_curve, with_expected_value
from claimwing.valuation.scenarios import value_scenarios
from claimwing.valuation.strategies import backtest_buying
from tests.helpers import assert_same_rows, column, make_input_df, score


def test_strict_mode_raises_on_invalid_scenario(spark):
    valid_scenario = {
        "scenario_id": 1,
        "p_delay": 0.1,
        "distance_km": 1200.0,
        "ticket_price_eur": 35.0,
    }
    assert (
        value_scenarios(
            make_input_df(spark, "trip_scenarios", [valid_scenario]), strict=True
        )
        .first()
        .ev
        == -113.46
    )
    for invalid_fields, status in (
        ({"p_delay": 1.5}, "bad_p_delay"),
        ({"distance_km": -1.0}, "negative_distance"),
    ):
        with pytest.raises(InvalidInputError, match=f"Scenario 2 is invalid: {status}"):
            value_scenarios(
                make_input_df(
                    spark,
                    "trip_scenarios",
                    [
                        valid_scenario,
                        valid_scenario | invalid_fields | {"scenario_id": 2},
                    ],
                ),
                strict=True,
            )


def test_each_score_joins_to_latest_fare_before_flight_date(spark):
    flight_dates = {
        1: date(2024, 5, 6),
        2: date(2024, 5, 7),
        3: date(2024, 5, 1),
        4: None,
    }
    scores_df = make_input_df(
        spark,
        "flight_scores",
        [score(i, flight_id=9, flight_date=day) for i, day in flight_dates.items()],
    )
    before_midnight = datetime(2024, 5, 5, 23, 59, 59, 999999)
    midnight = datetime(2024, 5, 6)
    fares = [
        (datetime(2024, 5, 1), 5.0),
        (before_midnight, 30.0),
        (before_midnight, 20.0),
        (before_midnight, 20.0),
        (before_midnight, 0.0),
        (midnight, 50.0),
    ]
    quotes = [
        {
            "quote_id": i,
            "flight_id": 9,
            "quoted_at": quoted_at,
            "ticket_price_eur": price,
        }
        for i, (quoted_at, price) in enumerate(fares)
    ]
    valued_df = value_at_quoted_fares(
        scores_df, make_input_df(spark, "fare_quotes", quotes)
    )
    expected = [(1, 2, 20.0), (2, 5, 50.0), (3, None, 35.0), (4, None, 35.0)]
    assert_same_rows(
        valued_df.select("score_id", "quote_id", "ticket_price_eur").collect(), expected
    )
