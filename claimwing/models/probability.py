"""Helpers for scoring encoded flights with any MLlib classifier."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from claimwing.config import LABEL

# Column name parameters used to fit all classifiers.
COLUMN_SETTINGS = {"featuresCol": "inputs", "labelCol": LABEL, "weightCol": "weight"}


def probability(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities with an overflow-safe sigmoid."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def with_probability(
    model: ProbabilisticClassificationModel, encoded_df: DataFrame
) -> DataFrame:
    """Add `p_delay`, the probability of class 1, to a DataFrame with an `inputs` column."""
    return model.transform(encoded_df).select(
        *encoded_df.columns, vector_to_array("probability")[1].alias("p_delay")
    )
