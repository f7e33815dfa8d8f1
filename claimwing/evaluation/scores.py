"""Validation of logged scores, and summaries that do not require a score curve."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwing.config import LABEL
from claimwing.functions.claims import is_eligible
from claimwing.functions.numeric import percent, round_half_even
from claimwing.operators.ordered import number_rows
from claimwing.operators.quantiles import count_where, mean_of, quantile, ranked_near


def has_valid_score() -> Column:
    """Return whether `p_delay` is a valid probability. Never null."""
    return F.col("p_delay").isNotNull() & F.col("p_delay").between(0.0, 1.0)


def has_outcome() -> Column:
    """Return whether the flight's delay is known. Never null."""
    return F.col("delay_minutes").isNotNull() & ~F.isnan("delay_minutes")


def get_labelled_scores(score_log: DataFrame) -> DataFrame:
    """Filter to logged rows with a valid score and a known outcome, and add the label."""
    valid_scores = score_log.filter(has_valid_score() & has_outcome())
    return valid_scores.withColumn(
        LABEL, is_eligible(F.col("delay_minutes")).cast("int")
    )


def summarise_scores(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's invalid score count and the min, mean, max and exact 95th percentile of its valid scores."""
    score = F.col("value")
    return (
        ranked_near(
            scores,
            group_cols,
            F.when(has_valid_score(), F.col("p_delay")),
            [0.0, 0.95, 1.0],
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("n").alias("n_rows"),
            count_where(score.isNull()).alias("n_invalid"),
            F.min(score).alias("min_p"),
            mean_of(score).alias("mean_p"),
            F.max(score).alias("max_p"),
            quantile(0.95).alias("p95_p"),
        )
    )


def compare_carrier_rankings(scores: DataFrame) -> DataFrame:
    """Rank each model's carriers by observed and by predicted rate; a mismatch indicates a rank reversal.

    Logged carrier codes are free text and may have high cardinality, so each model's ranking is distributed over tasks.
    """
    carriers = (
        scores.filter(F.col("airline_code").isNotNull())
        .groupBy("model", "airline_code")
        .agg(
            F.count("*").alias("n_flights"),
            round_half_even(percent(F.sum(LABEL), F.count("*")), 3).alias(
                "observed_pct"
            ),
            round_half_even(percent(F.sum("p_delay"), F.count("*")), 3).alias(
                "predicted_pct"
            ),
        )
    )
    kinds = ("observed", "predicted")
    rates = carriers.select(
        "*",
        F.posexplode(F.array(*[f"{kind}_pct" for kind in kinds])).alias(
            "kind_no", "rate"
        ),
    )
    ranked = number_rows(
        rates, ["model", "kind_no"], [F.desc("rate"), "airline_code"], "rank_no"
    )
    rank_columns = [
        F.max(F.when(F.col("kind_no") == kind_no, F.col("rank_no")))
        .cast("int")
        .alias(f"{kind}_rank")
        for kind_no, kind in enumerate(kinds)
    ]
    return ranked.groupBy(*carriers.columns).agg(*rank_columns)
