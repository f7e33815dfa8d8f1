"""Tests for dense encoding, which builds small feature vectors directly instead of assembling them."""

from __future__ import annotations

from claimwing.features import encoding
from claimwing.features.encoding import FlightEncoder
from claimwing.operators.frames import create_small_dataframe
from tests.helpers import column, get_physical_plan

SCHEMA = "record_id int, distance_km double, airline_code string, aircraft_type string"
TRAIN_ROWS = [(1, 100.0, "WN", "a"), (2, 300.0, "NK", None), (3, None, "WN", "b")]
UNSEEN_ROWS = [(4, float("nan"), "F9", "new"), (5, float("inf"), None, None)]


def test_dense_encoding_uses_single_udf(spark):
    train_df = create_small_dataframe(spark, TRAIN_ROWS, SCHEMA)
    assert (
        get_physical_plan(FlightEncoder.fit(train_df).encode(train_df)).count("UDF(")
        == 1
    )


def test_dense_and_sparse_inputs_are_equal(spark, monkeypatch):
    encoder = FlightEncoder.fit(create_small_dataframe(spark, TRAIN_ROWS, SCHEMA))
    flights_df = create_small_dataframe(spark, TRAIN_ROWS + UNSEEN_ROWS, SCHEMA)
    dense_df = encoder.encode(flights_df)
    monkeypatch.setattr(encoding, "_MAX_DENSE_INPUTS", 0)
    sparse_df = encoder.encode(flights_df)
    assert dense_df.schema == sparse_df.schema
    assert column(dense_df, "inputs", "record_id") == column(
        sparse_df, "inputs", "record_id"
    )
