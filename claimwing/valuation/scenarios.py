"""Valuation of what-if scenarios with custom ticket prices, costs and claim denial probabilities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwing.errors import InvalidInputError
from claimwing.functions.claims import (
    HOURLY_WAGE_EUR,
    HOURS_INVESTED,
    P_CLAIM_DENIED,
    TRANSPORT_EUR,
    TripEconomics,
    compensation_for,
)
from claimwing.functions.numeric import finite_or_null, round_half_even
from claimwing.valuation.flights import round_to_cents

STATUS_OK = "ok"

REQUIRED_INPUTS = ("p_delay", "distance_km", "ticket_price_eur")
DEFAULT_INPUTS = {
    "transport_cost_eur": TRANSPORT_EUR,
    "hourly_wage_eur": HOURLY_WAGE_EUR,
    "hours_invested": HOURS_INVESTED,
    "p_claim_denied": P_CLAIM_DENIED,
}


def value_scenarios(scenarios_df: DataFrame, *, strict: bool = False) -> DataFrame:
    """Compute expected value per scenario. Invalid rows get an error `status` and null metrics, or raise if `strict`."""
    validated_df = _with_defaults(scenarios_df).withColumn(
        "status", _validation_status()
    )
    if strict and (
        invalid_row := validated_df.filter(F.col("status") != STATUS_OK)
        .select("scenario_id", "status")
        .first()
    ):
        raise InvalidInputError(
            f"Scenario {invalid_row.scenario_id} is invalid: {invalid_row.status}"
        )
    trip = _build_trip()
    metrics = {
        "compensation_eur": trip.compensation,
        "expected_income": round_to_cents(trip.income),
        "total_cost": round_to_cents(trip.cost),
        "ev": round_to_cents(trip.value),
        "profitable": trip.value > 0,
    }
    metric_cols = [
        F.when(F.col("status") == STATUS_OK, expr).alias(name)
        for name, expr in metrics.items()
    ]
    return validated_df.select("scenario_id", "status", *metric_cols)


def compute_scenario_breakeven(scenarios_df: DataFrame) -> DataFrame:
    """Compute the break-even delay probability for each valid scenario, ignoring its own `p_delay`."""
    trip = _build_trip()
    is_valid = (
        trip.ticket.isNotNull()
        & (F.col("distance_km") >= 0)
        & _is_probability(trip.p_denied)
    )
    return (
        _with_defaults(scenarios_df)
        .filter(is_valid)
        .select(
            "scenario_id",
            trip.compensation.alias("compensation_eur"),
            round_half_even(trip.breakeven_p, 4).alias("breakeven_p"),
        )
    )


def _with_defaults(scenarios_df: DataFrame) -> DataFrame:
    required = {name: finite_or_null(F.col(name)) for name in REQUIRED_INPUTS}
    optional = {
        name: F.coalesce(finite_or_null(F.col(name)), F.lit(value))
        for name, value in DEFAULT_INPUTS.items()
    }
    return scenarios_df.withColumns(required | optional)


def _build_trip() -> TripEconomics:
    return TripEconomics(
        F.col("p_delay"),
        compensation_for(F.col("distance_km")),
        F.col("ticket_price_eur"),
        transport=F.col("transport_cost_eur"),
        wage=F.col("hourly_wage_eur"),
        hours=F.col("hours_invested"),
        p_denied=F.col("p_claim_denied"),
    )


def _validation_status() -> Column:
    p_delay, distance, ticket_price = map(F.col, REQUIRED_INPUTS)
    return (
        F.when(
            p_delay.isNull() | distance.isNull() | ticket_price.isNull(),
            "missing_input",
        )
        .when(~_is_probability(p_delay), "bad_p_delay")
        .when(~_is_probability(F.col("p_claim_denied")), "bad_p_denied")
        .when(distance < 0, "negative_distance")
        .otherwise(STATUS_OK)
    )


def _is_probability(value: Column) -> Column:
    return value.between(0.0, 1.0)
