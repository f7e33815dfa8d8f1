"""Calibration of scores against observed rates, in ten equal-width score bands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwing.config import LABEL

SCORE_BANDS = 10

# A band with fewer validation rows falls back to its model's overall rate.
MIN_BAND_ROWS = 30


def score_band() -> Column:
    """Return the zero-based band index of `p_delay`; a score of 1 falls in the last band."""
    return F.least(
        F.floor(F.col("p_delay") * SCORE_BANDS), F.lit(SCORE_BANDS - 1)
    ).cast("int")


def build_calibration_table(scores: DataFrame) -> DataFrame:
    """Compare the mean score with the observed rate per model, split and score band."""
    return scores.groupBy("model", "split", score_band().alias("bin")).agg(
        F.count("*").alias("n_rows"),
        F.sum(LABEL).alias("n_positive"),
        F.avg("p_delay").alias("mean_p"),
        F.avg(LABEL).alias("observed_rate"),
        F.avg((F.col("p_delay") - F.col(LABEL)) ** 2).alias("brier"),
    )


def compute_band_rates(
    val_scores: DataFrame, min_rows: int = MIN_BAND_ROWS
) -> DataFrame:
    """Return `calibrated_p` for every model and band, including empty bands."""
    band_rate = F.when(F.col("n_rows") >= min_rows, F.col("observed_rate"))
    overall_rate = F.sum("n_positive") / F.sum("n_rows")
    rates = [
        F.coalesce(F.max(F.when(F.col("bin") == band, band_rate)), overall_rate)
        for band in range(SCORE_BANDS)
    ]
    model_rates = (
        build_calibration_table(val_scores)
        .groupBy("model")
        .agg(F.array(*rates).alias("rates"))
    )
    return model_rates.select(
        "model", F.posexplode("rates").alias("bin", "calibrated_p")
    )
