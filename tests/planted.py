"""Synthetic flight data for the tree model tests."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from claimwing.models.store import Classifier


def make_synthetic_features(spark: SparkSession) -> DataFrame:
    """Generate features where long delays depend strongly on hour and weakly on carrier. Month is constant."""
    rng, n_rows = np.random.default_rng(5), 4000
    flights = pd.DataFrame(
        {
            "record_id": np.arange(n_rows),
            "hour": rng.integers(0, 24, n_rows),
            "month": 5,
            "distance_km": np.where(
                rng.random(n_rows) < 0.02, np.nan, 100.0 * rng.integers(2, 32, n_rows)
            ),
            "airline_code": rng.choice(["WN", "NK", "F9"], n_rows),
            "split": rng.choice(["train", "val", "test"], n_rows, p=[0.6, 0.2, 0.2]),
        }
    )
    delay_probability = (
        0.15 + 0.5 * (flights.hour > 17) + 0.1 * (flights.airline_code == "NK")
    )
    return spark.createDataFrame(
        flights.assign(
            is_eligible=(rng.random(n_rows) < delay_probability).astype("int32")
        )
    ).checkpoint()


def predict_scores(classifier: Classifier, encoded_df: DataFrame) -> np.ndarray:
    """Return predicted delay probabilities for the encoded rows, ordered by record_id."""
    return (
        classifier.score(encoded_df)
        .drop("inputs")
        .toPandas()
        .sort_values("record_id")
        .p_delay.to_numpy()
    )
