"""Carrier delay rates adjusted for route mix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwing.config import LOW_COST_CARRIERS
from claimwing.exploration.rates import eligible_counts
from claimwing.functions.geo import route_name
from claimwing.functions.numeric import percent, ratio_or_zero, sum_or_zero
from claimwing.operators.frames import collect_bounded, create_small_dataframe
from claimwing.session import materialize

EFFECT_ITERATIONS = 20

_EFFECTS_SCHEMA = (
    "kind string, member string, n_flights bigint, n_eligible bigint, effect double"
)


def compute_route_adjusted_rates(clean_df: DataFrame) -> DataFrame:
    """Adjust each carrier's eligibility rate by comparing its observed count with that expected from its routes."""
    n_flights = F.col("n_flights")
    n_eligible = F.col("n_eligible")
    route_window = Window.partitionBy("route")
    global_window = Window.partitionBy()
    carrier_stats = (
        _count_by_route_and_carrier(clean_df)
        .withColumn(
            "route_rate",
            F.sum(n_eligible).over(route_window) / F.sum(n_flights).over(route_window),
        )
        .groupBy("airline_code")
        .agg(
            F.sum(n_flights).alias("n_flights"),
            F.sum(n_eligible).alias("n_eligible"),
            percent(F.sum(n_eligible), F.sum(n_flights)).alias("raw_rate_pct"),
            F.sum(n_flights * F.col("route_rate")).alias("expected_eligible"),
        )
    )
    global_rate_pct = percent(
        F.sum(n_eligible).over(global_window), F.sum(n_flights).over(global_window)
    )
    return carrier_stats.withColumn(
        "adjusted_rate_pct",
        F.try_divide(n_eligible, "expected_eligible") * global_rate_pct,
    )


def fit_carrier_route_effects(
    clean_df: DataFrame,
    iterations: int = EFFECT_ITERATIONS,
    carrier_codes: Sequence[str] = LOW_COST_CARRIERS,
) -> DataFrame:
    """Fit eligibility probability as the product of a carrier effect and a route effect, using alternating updates.

    Flight counts are pivoted to one row per route and one column per carrier. A route's effect then follows from
    the few carrier effects, so each iteration is a single aggregation with no join or lineage growth.
    `carrier_codes` lists the carriers that `clean_df` was ingested for.
    """
    counts = materialize(_count_by_route_and_carrier(clean_df))
    totals = counts.groupBy("airline_code").agg(
        *[F.sum(name).alias(name) for name in ("n_flights", "n_eligible")]
    )
    carriers = sorted(collect_bounded(totals, len(carrier_codes), "carriers"))
    if not carriers:
        return create_small_dataframe(clean_df.sparkSession, [], _EFFECTS_SCHEMA)

    carrier_counts = {
        f"n_{i}": sum_or_zero(
            F.when(F.col("airline_code") == carrier.airline_code, F.col("n_flights"))
        )
        for i, carrier in enumerate(carriers)
    }
    agg_exprs = {
        "n_flights": F.sum("n_flights"),
        "n_eligible": F.sum("n_eligible"),
        **carrier_counts,
    }
    routes = materialize(
        counts.groupBy("route").agg(
            *[expr.alias(name) for name, expr in agg_exprs.items()]
        )
    )

    effects, route_effect = [1.0] * len(carriers), F.lit(1.0)
    for _ in range(iterations):
        route_effect = ratio_or_zero(
            "n_eligible", _weighted_sum(list(carrier_counts), effects)
        )
        exposures = routes.agg(
            *[F.sum(F.col(name) * route_effect) for name in carrier_counts]
        ).first()
        effects = [
            row.n_eligible / total if total else 0.0
            for row, total in zip(carriers, exposures, strict=True)
        ]

    carrier_rows = [
        ("carrier", *carrier, effect)
        for carrier, effect in zip(carriers, effects, strict=True)
    ]
    route_rows = routes.select(
        F.lit("route"), "route", "n_flights", "n_eligible", route_effect
    )
    return create_small_dataframe(
        clean_df.sparkSession, carrier_rows, _EFFECTS_SCHEMA
    ).union(route_rows)


def _count_by_route_and_carrier(clean_df: DataFrame) -> DataFrame:
    return eligible_counts(clean_df, route_name().alias("route"), "airline_code")


def _weighted_sum(columns: Sequence[str], weights: Sequence[float]) -> Column:
    return sum(
        F.col(name) * weight for name, weight in zip(columns, weights, strict=True)
    )
