"""Expected value of scored flights at actual quoted fares."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwing.functions.claims import (
    DEFAULT_ASSUMPTIONS,
    CostAssumptions,
    TripEconomics,
)
from claimwing.operators.lookup import Lookup
from claimwing.session import materialize
from claimwing.valuation.flights import build_standard_trip

FLIGHT_DATE_KEY = ("flight_id", "flight_date")


def filter_valid_quotes(quotes_df: DataFrame) -> DataFrame:
    """Return the quotes with a finite, positive price."""
    return quotes_df.filter(
        (F.col("ticket_price_eur") > 0) & (F.col("ticket_price_eur") < float("inf"))
    )


def get_latest_quotes_before(
    flight_dates_df: DataFrame, quotes_df: DataFrame
) -> DataFrame:
    """Return the latest quote from an earlier day for each distinct flight and date, breaking ties by lowest price.

    This as-of join uses a union and a window to avoid row explosion. Quotes are first reduced to one per flight and
    day, so even a skewed flight with a third of all quotes is bounded by the number of days.
    """
    sort_key = F.struct(
        "quoted_at", -F.col("ticket_price_eur"), F.bitwise_not("quote_id")
    )
    daily_quotes_df = (
        filter_valid_quotes(quotes_df)
        .groupBy("flight_id", F.to_date("quoted_at").alias("day"))
        .agg(
            F.max_by(F.struct("quote_id", "ticket_price_eur"), sort_key).alias("quote")
        )
    )
    departures_df = (
        flight_dates_df.select("flight_id", F.col("flight_date").alias("day"))
        .dropna()
        .distinct()
    )
    is_quote = F.col("quote").isNotNull()
    # Sort departures before same-day quotes to exclude those quotes from the window frame.
    as_of_window = (
        Window.partitionBy("flight_id")
        .orderBy("day", is_quote)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        daily_quotes_df.unionByName(departures_df, allowMissingColumns=True)
        .withColumn("last_quote", F.last("quote", ignorenulls=True).over(as_of_window))
        .filter(~is_quote & F.col("last_quote").isNotNull())
        .select("flight_id", F.col("day").alias("flight_date"), "last_quote.*")
    )


def value_at_quoted_fares(
    scored_df: DataFrame,
    quotes_df: DataFrame,
    assumptions: CostAssumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Compute expected value at the last fare before each flight date, falling back to the band's standard price."""
    fare_lookup = Lookup.measure(
        materialize(get_latest_quotes_before(scored_df, quotes_df))
    )
    standard_trip = build_standard_trip(assumptions)
    trip = replace(
        standard_trip, ticket=F.coalesce("ticket_price_eur", standard_trip.ticket)
    )
    return fare_lookup.attach(scored_df, FLIGHT_DATE_KEY, spread_by="score_id").select(
        "score_id",
        "quote_id",
        trip.compensation.alias("compensation_eur"),
        trip.ticket.alias("ticket_price_eur"),
        trip.value.alias("ev"),
        (trip.value > 0).alias("ev_profitable"),
    )


def summarize_fares_by_lead_time(
    scored_df: DataFrame, quotes_df: DataFrame
) -> DataFrame:
    """Aggregate distinct quotes by compensation band and lead time in days, to show when tickets are cheapest.

    A flight's date and band come from its latest score. Quotes are pre-aggregated per flight and day to limit join
    skew, so a heavily quoted flight contributes at most one row per day.
    """
    flights_df = (
        scored_df.filter(F.col("flight_date").isNotNull())
        .groupBy("flight_id")
        .agg(
            F.max_by("flight_date", "score_id").alias("flight_date"),
            F.max_by(build_standard_trip().compensation, "score_id").alias(
                "compensation_eur"
            ),
        )
    )
    price = F.col("ticket_price_eur")
    daily_quotes_df = (
        _deduplicate_valid_quotes(quotes_df)
        .groupBy("flight_id", F.to_date("quoted_at").alias("day"))
        .agg(
            F.count("*").alias("n"),
            F.sum(price).alias("total"),
            F.min(price).alias("cheapest"),
        )
    )
    return (
        daily_quotes_df.join(flights_df, "flight_id")
        .filter(F.col("day") < F.col("flight_date"))
        .groupBy(
            "compensation_eur", F.datediff("flight_date", "day").alias("days_ahead")
        )
        .agg(
            F.count("*").alias("n_flights"),
            F.sum("n").alias("n_quotes"),
            (F.sum("total") / F.sum("n")).alias("mean_price_eur"),
            F.avg("cheapest").alias("mean_cheapest_eur"),
        )
    )


def build_fare_watchlist(
    scored_df: DataFrame, assumptions: CostAssumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Return the latest score per flight and model, keeping only those profitable at some positive ticket price."""
    value_exprs = {
        "flight_date": F.col("flight_date"),
        "p_delay": F.col("p_delay"),
        "compensation_eur": build_standard_trip().compensation,
    }
    latest_scores_df = (
        scored_df.filter(F.col("flight_date").isNotNull())
        .groupBy("flight_id", "model")
        .agg(
            *[
                F.max_by(expr, "score_id").alias(name)
                for name, expr in value_exprs.items()
            ]
        )
    )
    return latest_scores_df.filter(
        replace(_build_quoted_trip(assumptions), ticket=F.lit(0.0)).value > 0
    )


def build_fare_alerts(
    quotes_df: DataFrame,
    watchlist: Lookup,
    assumptions: CostAssumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Return one row per distinct quote and model for which the quoted trip has a positive expected value."""
    trip = _build_quoted_trip(assumptions)
    return (
        watchlist.attach(
            _deduplicate_valid_quotes(quotes_df),
            ["flight_id"],
            spread_by="quote_id",
            how="inner",
        )
        .withColumn("ev", trip.value)
        .filter((F.to_date("quoted_at") < F.col("flight_date")) & (F.col("ev") > 0))
        .select(
            "quote_id",
            "model",
            "flight_id",
            "ticket_price_eur",
            "compensation_eur",
            "ev",
            "quoted_at",
        )
    )


def _deduplicate_valid_quotes(quotes_df: DataFrame) -> DataFrame:
    return (
        filter_valid_quotes(quotes_df)
        .select("quote_id", "flight_id", "quoted_at", "ticket_price_eur")
        .distinct()
    )


def _build_quoted_trip(assumptions: CostAssumptions) -> TripEconomics:
    return assumptions.trip(
        F.col("p_delay"), F.col("compensation_eur"), F.col("ticket_price_eur")
    )
