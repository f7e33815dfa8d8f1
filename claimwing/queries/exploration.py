"""Exploratory analysis queries over the cleaned flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimwing.exploration import distributions, exposure, rates, route_mix
from claimwing.plans import explore
from claimwing.plans.clean import store_clean
from claimwing.queries.inputs import (
    read_clean_flights_without_text,
    read_clean_flights,
    read_low_cost_records,
)
from claimwing.sources.tables import read_table
from claimwing.sources.workspace import Workspace


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the source tables for all exploratory charts and return their key metrics."""
    workspace = Workspace.for_query(spark)
    store_clean(workspace, read_low_cost_records(spark, data_dir))
    return explore.exploration_report(
        workspace, read_table(spark, data_dir, "carriers")
    )


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 100-bin histogram of arrival delays."""
    return distributions.delay_histogram(
        distributions.delay_counts(read_clean_flights_without_text(spark, data_dir))
    )


def delay_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a smoothed density estimate of arrival delays at 500 points."""
    return distributions.delay_density(
        distributions.delay_counts(read_clean_flights_without_text(spark, data_dir))
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between all numeric columns."""
    return distributions.correlation_matrix(read_clean_flights(spark, data_dir))


def rate_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the low-cost carriers by compensable delay rate."""
    return rates.rate_by_carrier(
        _tallies(spark, data_dir), read_table(spark, data_dir, "carriers")
    )


def rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the compensable delay rate by hour of day."""
    return rates.rate_by_hour(_tallies(spark, data_dir))


def rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the compensable delay rate by month of year."""
    return rates.rate_by_month(_tallies(spark, data_dir))


def top_delay_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 20 origin and top 20 destination airports by compensable delay rate."""
    return rates.top_delay_airports(_tallies(spark, data_dir))


def rate_by_aircraft_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the compensable delay rate by aircraft age."""
    return rates.rate_by_aircraft_age(
        rates.flight_tallies(read_clean_flights(spark, data_dir))
    )


def aircraft_age_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend of compensable delay rate against aircraft age."""
    return rates.aircraft_age_trend(rate_by_aircraft_age(spark, data_dir))


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the compensable delay rate by weekday and hour."""
    return rates.weekday_hour_heatmap(_tallies(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class balance between flights with and without a compensable delay."""
    return rates.class_balance(_tallies(spark, data_dir))


def compensation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the compensation owed for one passenger per flight, by carrier and year, with subtotals."""
    return exposure.compute_compensation_exposure(
        read_clean_flights_without_text(spark, data_dir)
    )


def eligible_delay_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each carrier's compensable delays by primary cause to estimate how many claims may be denied."""
    return exposure.summarise_eligible_delay_causes(
        read_clean_flights_without_text(spark, data_dir)
    )


def route_adjusted_carrier_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier's delay rate with the rate expected from its route mix to detect Simpson's paradox."""
    return route_mix.compute_route_adjusted_rates(
        read_clean_flights_without_text(spark, data_dir)
    )


def carrier_route_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly fit carrier and route effects on the rate of long delays."""
    return route_mix.fit_carrier_route_effects(
        read_clean_flights_without_text(spark, data_dir)
    )


def _tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.flight_tallies(read_clean_flights_without_text(spark, data_dir))
