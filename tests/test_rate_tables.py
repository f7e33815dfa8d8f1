"""Tests for single-pass flight rate tables and high-cardinality carrier ranking."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimwing.config import LABEL
from claimwing.evaluation.scores import compare_carrier_rankings
from claimwing.queries.inputs import read_clean_flights
from claimwing.session import materialize
from tests.helpers import LARGE_DATA_CONF, session_settings


@pytest.fixture(scope="module")
def flights_with_null_keys(spark, small_data):
    keys = ("hour", "day_of_week", "month", "origin", "aircraft_registration_date")
    cols_with_nulls = {
        key: F.when(F.col("record_id") % 7 != index, F.col(key))
        for index, key in enumerate(keys)
    }
    return materialize(
        read_clean_flights(spark, small_data).withColumns(cols_with_nulls)
    )


def test_many_tied_carriers_are_ranked_across_tasks(spark):
    id_col = F.col("id")
    scores_df = spark.range(9000).select(
        (id_col % 2).cast("string").alias("model"),
        F.hex(id_col % 1501).alias("airline_code"),
        (id_col % 11 == 0).cast("int").alias(LABEL),
        (id_col % 5 / 4).alias("p_delay"),
    )
    with session_settings(spark, LARGE_DATA_CONF):
        carriers = compare_carrier_rankings(scores_df).collect()
    for kind in ("observed", "predicted"):
        sorted_rows = sorted(
            (row.model, -row[f"{kind}_pct"], row.airline_code, row[f"{kind}_rank"])
            for row in carriers
        )
        assert [rank for *_, rank in sorted_rows] == 2 * list(range(1, 1502))
