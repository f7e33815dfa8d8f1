"""Expected value of individual scored flights."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwing.errors import InvalidInputError
from claimwing.evaluation.scores import has_valid_score
from claimwing.functions.claims import (
    COMPENSATION_EUR,
    DEFAULT_ASSUMPTIONS,
    CostAssumptions,
    TripEconomics,
)
from claimwing.functions.numeric import (
    clip,
    grid_points,
    grid_value,
    nan_to_null,
    round_half_even,
    sum_or_zero,
)
from claimwing.operators.frames import get_present_columns
from claimwing.operators.top import top_n_per_group

CURVE_PRICES_EUR = (5.0, 120.0)
CURVE_POINTS = 100

VALUE_COLUMNS = (
    "compensation_eur",
    "ticket_price_eur",
    "total_cost",
    "expected_income",
    "ev",
    "ev_profitable",
)


def build_standard_trip(
    assumptions: CostAssumptions = DEFAULT_ASSUMPTIONS,
) -> TripEconomics:
    """Build the trip economics for a scored flight at its compensation band's standard ticket price."""
    return TripEconomics.standard(F.col("p_delay"), F.col("distance_km"), assumptions)


def score_validation_error() -> Column:
    """Return a scored flight's validation error, or null if it is valid. A missing distance is not an error."""
    return F.when(~has_valid_score(), "invalid_probability").when(
        F.col("distance_km") < 0, "negative_distance"
    )


def can_be_valued() -> Column:
    """Return whether a scored flight has a valid score and a known, non-negative distance."""
    return has_valid_score() & (F.col("distance_km") >= 0) & ~F.isnan("distance_km")


def round_to_cents(amount: Column) -> Column:
    """Round euros to cents."""
    return round_half_even(amount, 2)


def with_expected_value(
    scored_df: DataFrame,
    assumptions: CostAssumptions = DEFAULT_ASSUMPTIONS,
    *,
    strict: bool = False,
) -> DataFrame:
    """Add the `VALUE_COLUMNS`. Flights with no distance are priced as short-haul, with null income and expected value.

    Both are also null for flights with a `score_validation_error`, which raise `InvalidInputError` if `strict` is set.
    """
    if strict and (
        invalid_row := scored_df.select(score_validation_error().alias("fault"))
        .dropna()
        .first()
    ):
        raise InvalidInputError(f"A flight cannot be valued: {invalid_row.fault}")
    distance = nan_to_null("distance_km")
    trip = TripEconomics.standard(
        F.when(can_be_valued(), F.col("p_delay")),
        F.coalesce(distance, F.lit(0.0)),
        assumptions,
    )
    return scored_df.withColumns(
        {
            "compensation_eur": trip.compensation,
            "ticket_price_eur": trip.ticket,
            "total_cost": round_to_cents(trip.cost),
            "expected_income": round_to_cents(trip.income),
            "ev": round_to_cents(trip.value),
            "ev_profitable": trip.value > 0,
        }
    )


def compute_profitable_pct(valued_df: DataFrame) -> float | None:
    """Return the percentage of flights with a positive expected value, ignoring nulls."""
    return valued_df.agg(100 * F.avg(F.col("ev_profitable").cast("int"))).first()[0]


def select_best_scenarios(valued_df: DataFrame, id_col: str) -> DataFrame:
    """Select each model's flight with the highest expected value, rounded to cents, breaking ties by lowest ID."""
    best_df = top_n_per_group(
        valued_df.filter(F.col("ev").isNotNull()), ["model"], [F.desc("ev"), id_col], 1
    )
    return best_df.select(
        "model",
        id_col,
        *get_present_columns(best_df, ("route", "airline_code", "departure_hour_bin")),
        round_half_even(F.col("p_delay"), 4).alias("p_delay"),
        "compensation_eur",
        "ticket_price_eur",
        "ev",
    )


def compute_breakeven_curve(
    scored_df: DataFrame, assumptions: CostAssumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Compute each band's break-even probability over a ticket price grid, and count each model's flights above it.

    A flight is profitable at every price up to a cutoff. Flights are pre-aggregated by that cutoff, so only the
    small table of counts is exploded across the grid.
    """
    point, n = F.col("point"), F.col("n")
    trip = build_standard_trip(assumptions)
    by_cutoff = scored_df.groupBy(
        "model",
        trip.compensation.alias("band"),
        _count_profitable_prices(trip).alias("cleared"),
    )
    in_band = F.col("band") == F.col("compensation_eur")
    counts_df = (
        by_cutoff.agg(F.count("*").alias("n"))
        .withColumn("compensation_eur", F.explode(F.lit(list(COMPENSATION_EUR))))
        .withColumn("point", grid_points(CURVE_POINTS))
        .groupBy("model", "compensation_eur", "point")
        .agg(
            sum_or_zero(F.when(in_band, n)).alias("n_flights"),
            sum_or_zero(F.when(in_band & (F.col("cleared") > point), n)).alias(
                "n_above"
            ),
        )
    )
    grid_trip = assumptions.trip(
        F.lit(None), F.col("compensation_eur"), _curve_price(point)
    )
    return counts_df.select(
        "model",
        "compensation_eur",
        "point",
        grid_trip.ticket.alias("ticket_price_eur"),
        clip(round_half_even(grid_trip.breakeven_p, 4), 0.0, 1.0).alias("breakeven_p"),
        "n_flights",
        "n_above",
    )


def _curve_price(point: Column) -> Column:
    return grid_value(point, CURVE_POINTS, *CURVE_PRICES_EUR)


def _count_profitable_prices(trip: TripEconomics) -> Column:
    """Count the grid prices at which a trip is profitable. Only the price nearest break-even needs checking."""
    min_price, max_price = CURVE_PRICES_EUR
    nearest_point = clip(
        F.rint(
            (trip.max_ticket - min_price) / (max_price - min_price) * (CURVE_POINTS - 1)
        ),
        0,
        CURVE_POINTS - 1,
    )
    is_profitable = (
        trip.p_delay > replace(trip, ticket=_curve_price(nearest_point)).breakeven_p
    )
    return nearest_point.cast("int") + is_profitable.cast("int")
