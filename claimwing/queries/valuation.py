"""Queries that compute expected claim values from logged scores and trip scenarios."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwing.config import TEST, VAL
from claimwing.evaluation.calibration import compute_band_rates
from claimwing.evaluation.scores import get_labelled_scores
from claimwing.features.split import in_split
from claimwing.functions.calendar import hour_bin
from claimwing.operators.distribution import pooled_density
from claimwing.plans.value import DENSITY_POINTS, TOP_ROUTES
from claimwing.queries.inputs import read_clean_flights_without_text
from claimwing.session import materialize
from claimwing.sources.tables import read_table
from claimwing.sources.workspace import Workspace
from claimwing.valuation import (
    fares,
    flights,
    routes,
    scenarios,
    sensitivity,
    strategies,
    uncertainty,
)

logger = logging.getLogger(__name__)

INVALID_SCORES = "quarantine/invalid_scores"
ROUTE_SENSITIVITY = "reports/route_sensitivity"


def flight_expected_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ticket's expected value for each scored test flight, quarantining invalid scores and distances."""
    test_scores = (
        _read_scores(spark, data_dir)
        .filter(in_split(TEST))
        .withColumn("reason", flights.score_validation_error())
    )
    Workspace.for_query(spark).write_table(
        INVALID_SCORES, test_scores.filter(F.col("reason").isNotNull())
    )
    flight_values = flights.with_expected_value(
        test_scores.filter(F.col("reason").isNull())
    )
    logger.info(
        "%s%% of the valued flights are profitable.",
        flights.compute_profitable_pct(flight_values),
    )
    return flight_values.select("score_id", "model", "route", *flights.VALUE_COLUMNS)


def best_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the flight with the highest expected value for each model."""
    scores = _read_valid_test_scores(spark, data_dir).withColumn(
        "departure_hour_bin", hour_bin(F.col("dep_hour"))
    )
    return flights.select_best_scenarios(
        flights.with_expected_value(scores), "score_id"
    )


def top_routes_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten routes by mean expected value for each model."""
    ranking = routes.top_routes(_read_valid_test_scores(spark, data_dir), "score_id")
    return Workspace.for_query(spark).write_report(
        TOP_ROUTES, ranking, ["model", "rank_no"]
    )


def scenario_expected_value(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Compute each trip scenario's expected value. Flag invalid scenarios, or fail the query on them if `strict`."""
    return scenarios.value_scenarios(
        read_table(spark, data_dir, "trip_scenarios"), strict=strict
    )


def scenario_breakeven(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the break-even delay probability for each trip scenario."""
    return scenarios.compute_scenario_breakeven(
        read_table(spark, data_dir, "trip_scenarios")
    )


def breakeven_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the break-even probability per band and ticket price, and count the flights that exceed it."""
    return flights.compute_breakeven_curve(_read_valid_test_scores(spark, data_dir))


def route_breakeven(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's mean score with its break-even probability and report the highest profitable fare."""
    return routes.route_breakeven(_build_route_profiles(spark, data_dir))


def route_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep ticket price, delay probability and denial risk to find where each route's expected value is positive."""
    profiles = materialize(_build_route_profiles(spark, data_dir))
    sweep_results = sensitivity.sweep_assumptions(
        profiles, routes.typical_trip(), "model", "route"
    )
    Workspace.for_query(spark).write_csv(
        ROUTE_SENSITIVITY,
        sweep_results.withColumn("ev", flights.round_to_cents(F.col("ev"))),
    )
    return sweep_results


def route_value_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each route's value uncertainty from 10,000 Monte Carlo draws of probability, denial risk and costs."""
    summary = uncertainty.summarise_uncertainty(
        _build_route_profiles(spark, data_dir).drop("n_flights")
    )
    return summary.drop("compensation_eur", "ticket_price_eur")


def value_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the smoothed density of flight expected values for each model and flag the profitable range."""
    density = pooled_density(
        _read_valid_test_scores(spark, data_dir),
        ["model"],
        flights.build_standard_trip().value,
        DENSITY_POINTS,
    )
    ev = F.col("value")
    return density.select(
        "model", "point", ev.alias("ev"), (ev > 0).alias("profitable"), "density"
    )


def strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest buying every ticket with a positive expected value, comparing expected and realised profit by month."""
    return strategies.backtest_buying(_read_valid_test_scores(spark, data_dir))


def daily_best_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ticket with the highest expected value per model and day, and report its realised profit."""
    return strategies.select_daily_best_tickets(
        _read_valid_test_scores(spark, data_dir)
    )


def profit_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the purchase threshold per model and band for validation-set profit, and evaluate it on the test set."""
    return strategies.tune_profit_thresholds(
        _read_scores(spark, data_dir).filter(flights.can_be_valued())
    )


def route_value_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's expected value and confidence interval from its observed delay rate and flight count."""
    return routes.route_value_bounds(read_clean_flights_without_text(spark, data_dir))


def calibrated_route_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute route expected values after calibrating the inflated scores to observed validation-set rates."""
    rates = compute_band_rates(
        get_labelled_scores(_read_scores(spark, data_dir).filter(in_split(VAL)))
    )
    return routes.calibrated_route_values(
        _read_valid_test_scores(spark, data_dir), rates
    )


def quoted_fare_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scored flight's expected value using the latest fare quoted before the flight date."""
    return fares.value_at_quoted_fares(
        _read_valid_test_scores(spark, data_dir),
        read_table(spark, data_dir, "fare_quotes"),
    )


def fares_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise fares by band and lead time, in days before departure."""
    scores = _read_scores(spark, data_dir).filter(flights.can_be_valued())
    return fares.summarize_fares_by_lead_time(
        scores, read_table(spark, data_dir, "fare_quotes")
    )


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_scores")


def _read_valid_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_scores(spark, data_dir).filter(
        in_split(TEST) & flights.can_be_valued()
    )


def _build_route_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.route_profiles(_read_valid_test_scores(spark, data_dir), "score_id")
