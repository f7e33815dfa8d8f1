"""Tests for train/validation/test splits, historical delay rates and feature encoding."""

from __future__ import annotations

import json
from math import inf

import pytest
from pyspark.sql import functions as F

from claimwing.features.encoding import FlightEncoder, feature_matrix
from claimwing.features.rates import HistoricalRates, store_rates
from claimwing.features.split import SplitFractions, split_stratified, split_by_year
from claimwing.operators.frames import create_small_dataframe
from claimwing.queries import features
from tests.helpers import assert_same_rows, column, make_flight, write_input_tables


@pytest.mark.parametrize(
    ("n_years", "sizes"),
    [
        (2, (1, 0, 1)),
        (3, (2, 0, 1)),
        (5, (3, 1, 1)),
        (7, (4, 1, 2)),
        (90, (63, 13, 14)),
    ],
)
def test_split_by_year_is_chronological(spark, n_years, sizes):
    rows = [(i, 1900 + 2 * i, 0) for i in range(n_years)] + [(-1, None, 0)]
    split_df = split_by_year(
        create_small_dataframe(
            spark, rows, "record_id bigint, year int, is_eligible int"
        )
    )
    assert (
        column(split_df, "split", "year")
        == ["train"] * sizes[0] + ["val"] * sizes[1] + ["test"] * sizes[2]
    )


@pytest.mark.parametrize("shares", [(0.7, 0.2, 0.2), (1.2, -0.1, -0.1)])
def test_rejects_invalid_split_fractions(shares):
    with pytest.raises(ValueError, match="sum to 1"):
        SplitFractions(*shares)


def test_single_year_falls_back_to_stratified_split(spark, tmp_path):
    records = [
        make_flight(i, arr_delay=200.0 if i < 20 else 0.0) for i in range(120)
    ] + [make_flight(999, fl_date=None)]
    statistics_df = features.split_statistics(
        spark, write_input_tables(tmp_path, flights=records)
    )
    expected = [("train", 84, 14), ("val", 18, 3), ("test", 18, 3)]
    assert_same_rows(statistics_df.drop("positive_rate_pct").collect(), expected)


def test_rates_require_thirty_train_rows_and_ignore_held_out_labels(spark, workspace):
    rows = (
        [("common", 1, "train")] * 30
        + [("rare", 0, "train")] * 29
        + [("other", 0, "train")]
    )
    rows += [("rare", 1, "val")] * 40 + [("unseen", 1, "test")] * 40
    flights_df = create_small_dataframe(
        spark, rows, "origin string, is_eligible int, split string"
    ).withColumn("record_id", F.lit(0))
    store_rates(workspace, flights_df)
    rates_df = (
        HistoricalRates.load(workspace)
        .attach(flights_df)
        .select("origin", "origin_delay_rate")
        .distinct()
    )
    assert_same_rows(
        rates_df.collect(),
        [("common", 1.0), ("rare", 0.5), ("other", 0.5), ("unseen", 0.5)],
    )


def test_encoder_imputes_scales_and_ignores_unseen_categories(spark, tmp_path):
    schema = "distance_km double, month int, aircraft_age int, aircraft_type string"
    train_rows = [
        (1.0, 5, None, "b"),
        (3.0, 5, None, None),
        (None, 5, None, "B"),
        (inf, 5, None, "b"),
    ]
    fitted = FlightEncoder.fit(create_small_dataframe(spark, train_rows, schema))
    path = str(tmp_path / "categories")
    encoder = FlightEncoder.load(spark, path, json.loads(json.dumps(fitted.save(path))))
    assert (encoder.scalings, encoder.vocabularies) == (
        fitted.scalings,
        fitted.vocabularies,
    )
    assert [scaling.n_missing for scaling in encoder.scalings] == [0, 1, 4]
    assert encoder.input_names() == [
        "month",
        "distance_km",
        "aircraft_type=B",
        "aircraft_type=b",
        "aircraft_type=null",
    ]

    encoded_df = encoder.encode(
        create_small_dataframe(
            spark, [(3.0, 7, 9, "new"), (None, None, None, None)], schema
        )
    )
    first, second = (row.inputs.toArray().tolist() for row in encoded_df.collect())
    assert first == pytest.approx([2.0, 2**0.5, 0, 0, 0]) and second == [0, 0, 0, 0, 1]


def test_feature_matrix_indexes_high_cardinality_categories(spark):
    columns = {
        "aircraft_type": F.format_string("%05d", "id"),
        "split": F.lit("train"),
        "is_eligible": F.lit(0),
    }
    flights_df = spark.range(20_001).withColumns(
        {"record_id": F.col("id"), "hour": F.lit(9), **columns}
    )
    matrix_df = feature_matrix(flights_df, flights_df.filter("record_id < 20000"))
    assert column(matrix_df, "aircraft_slot", "record_id") == [*range(20_000), -1]
    (last_row,) = (
        FlightEncoder.fit(flights_df)
        .encode(flights_df)
        .filter("record_id = 20000")
        .collect()
    )
    assert (last_row.inputs.size, last_row.inputs.indices.tolist()) == (
        20_002,
        [20_001],
    )
