"""Ticket-buying strategies, backtested on historical scored flights that satisfy `can_be_valued`."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwing.config import LABEL, TEST, VAL
from claimwing.evaluation.curves import build_score_curve
from claimwing.evaluation.scores import get_labelled_scores
from claimwing.features.split import in_split
from claimwing.functions.calendar import month_start
from claimwing.functions.claims import (
    DEFAULT_ASSUMPTIONS,
    CostAssumptions,
    TripEconomics,
    is_eligible,
)
from claimwing.functions.numeric import nan_to_null, sum_or_zero
from claimwing.operators.lookup import Lookup
from claimwing.operators.top import top_n_per_group
from claimwing.session import materialize
from claimwing.valuation.flights import build_standard_trip, round_to_cents

_BAND_KEY = ("model", "compensation_eur", "ticket_price_eur")


def backtest_buying(
    scored_df: DataFrame, assumptions: CostAssumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Sum expected and realized profit per model and month from buying every ticket with positive expected value."""
    trip = build_standard_trip(assumptions)
    is_delayed = F.col(LABEL) == 1
    is_bought = trip.value > 0
    monthly_df = (
        get_labelled_scores(scored_df)
        .filter(F.col("flight_date").isNotNull())
        .groupBy("model", month_start("flight_date").alias("month_start"))
        .agg(
            F.count("*").alias("n_flights"),
            F.count_if(is_bought).alias("n_bought"),
            F.count_if(is_bought & is_delayed).alias("n_delayed"),
            sum_or_zero(F.when(is_bought, trip.value)).alias("expected_profit"),
            sum_or_zero(F.when(is_bought, _realised_value(trip, is_delayed))).alias(
                "realized_profit"
            ),
        )
    )
    cumulative_window = Window.partitionBy("model").orderBy("month_start")
    return monthly_df.withColumn(
        "running_profit", F.sum("realized_profit").over(cumulative_window)
    )


def select_daily_best_tickets(
    scored_df: DataFrame, assumptions: CostAssumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Select the flight with the highest expected value per model and day, assuming a traveller flies once a day.

    Ties after rounding to cents go to the lowest ID. Outcomes do not affect selection; realized profit is null
    when the outcome is unknown.
    """
    trip = build_standard_trip(assumptions)
    candidates_df = scored_df.filter(F.col("flight_date").isNotNull()).select(
        "model",
        "flight_date",
        "score_id",
        "route",
        "p_delay",
        round_to_cents(trip.value).alias("ev"),
        round_to_cents(
            _realised_value(trip, is_eligible(nan_to_null("delay_minutes")))
        ).alias("realized_profit"),
    )
    return top_n_per_group(
        candidates_df, ["flight_date", "model"], [F.desc("ev"), "score_id"], 1
    ).drop("rank_no")


def tune_profit_thresholds(
    scored_df: DataFrame, assumptions: CostAssumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Find the score threshold that maximizes validation profit per model and band, and evaluate it on the test split.

    Ties after rounding to cents go to the highest threshold. A negative `val_profit` means no threshold was profitable.
    """
    trip = build_standard_trip()
    flights_df = get_labelled_scores(scored_df).withColumns(
        {"compensation_eur": trip.compensation, "ticket_price_eur": trip.ticket}
    )
    val_profit = _total_profit(
        F.col("running_rows"), F.col("running_positives"), assumptions
    ).alias("val_profit")
    best_threshold = F.max(
        F.struct(val_profit, "threshold", F.col("running_rows").alias("val_bought"))
    )
    curve_df = build_score_curve(flights_df.filter(in_split(VAL)), _BAND_KEY)
    thresholds_df = materialize(
        curve_df.groupBy(*_BAND_KEY)
        .agg(best_threshold.alias("best"))
        .select(*_BAND_KEY, "best.*")
    )

    test_df = Lookup.measure(thresholds_df).attach(
        flights_df.filter(in_split(TEST)), _BAND_KEY, spread_by="score_id", how="inner"
    )
    purchases_df = test_df.filter(F.col("p_delay") >= F.col("threshold")).select(
        *thresholds_df.columns, LABEL
    )
    n_bought = F.count(LABEL)
    n_delayed = sum_or_zero(LABEL)
    return (
        purchases_df.unionByName(thresholds_df, allowMissingColumns=True)
        .groupBy(*_BAND_KEY, "threshold", "val_bought", "val_profit")
        .agg(
            n_bought.alias("test_bought"),
            n_delayed.alias("test_delayed"),
            _total_profit(n_bought, n_delayed, assumptions).alias("test_profit"),
        )
    )


def _realised_value(trip: TripEconomics, is_delayed: Column) -> Column:
    return replace(trip, p_delay=is_delayed.cast("double")).value


def _total_profit(
    n_bought: Column, n_delayed: Column, assumptions: CostAssumptions
) -> Column:
    delayed_trip = assumptions.trip(
        F.lit(1.0), F.col("compensation_eur"), F.col("ticket_price_eur")
    )
    return round_to_cents(
        n_delayed * delayed_trip.income - n_bought * delayed_trip.cost
    )
