"""Tests for cleaning and downstream stages when the source is missing optional columns."""

from __future__ import annotations

import pytest
from claimwing.records.cleaning import clean_flights
from tests.helpers import assert_same_rows, column, make_flight, make_input_df

REQUIRED_COLUMNS = (
    "record_id",
    "airline_code",
    "origin",
    "destination",
    "delay_minutes",
    "distance_miles",
)


def test_uses_default_distance_when_mileage_and_airports_are_missing(spark):
    cleaned_df = clean_flights(
        make_input_df(spark, "flights", [make_flight(1), make_flight(2)]).select(
            "record_id", "delay_minutes"
        )
    )
    assert_same_rows(
        cleaned_df.select("distance_km", "compensation_eur").collect(),
        [(1000.0, 250)] * 2,
    )
