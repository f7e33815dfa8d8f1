"""Exact and approximate summary statistics for raw flight records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwing.functions.claims import is_eligible
from claimwing.functions.numeric import finite_or_null, ratio_or_zero, sum_or_zero
from claimwing.operators.quantiles import count_where, mean_of, quantile, ranked_values
from claimwing.records.cleaning import FLIGHT_KEY, is_flown, with_parsed_date

DELAY_QUANTILES = {"median_delay": 0.5, "p95_delay": 0.95, "p99_delay": 0.99}
ALL_PERIODS = "ALL"

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000

# Sketches of 2**14 hashes are exact up to that many distinct values, with about 0.8% error above that.
_SKETCH_SIZE_LOG2 = 14


def summarise_delays(flights: DataFrame) -> DataFrame:
    """Summarise the finite arrival delays in one row, with exact quantiles and the eligible percentage."""
    delay = F.col("value")
    n_delays = count_where(delay.isNotNull())
    n_eligible = count_where(is_eligible(delay))
    return ranked_values(flights, [], finite_or_null(F.col("delay_minutes"))).agg(
        sum_or_zero("n").alias("n_rows"),
        n_delays.alias("n_delays"),
        mean_of(delay).alias("mean_delay"),
        *[quantile(q).alias(name) for name, q in DELAY_QUANTILES.items()],
        n_eligible.alias("n_eligible"),
        ratio_or_zero(n_eligible * 100.0, n_delays).alias("eligible_pct"),
    )


def estimate_delay_quantiles(flights: DataFrame) -> DataFrame:
    """Estimate each origin's delay quantiles from mergeable sketches, one per airport and task."""
    approx_quantiles = F.percentile_approx(
        "delay_minutes", list(DELAY_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        flights.filter(F.col("origin").isNotNull() & is_flown(flights))
        .groupBy("origin")
        .agg(
            F.count("*").alias("n_flights"),
            F.avg("delay_minutes").alias("mean_delay"),
            *[
                approx_quantiles[i].alias(name)
                for i, name in enumerate(DELAY_QUANTILES)
            ],
        )
    )


def estimate_distinct_counts(flights: DataFrame) -> DataFrame:
    """Estimate each carrier's distinct routes and flights per year, and overall by merging the yearly sketches.

    A theta sketch keeps the lowest hashes, so its estimate does not depend on duplicates, order or partitioning.
    """
    valid_df = with_parsed_date(flights).dropna(
        subset=["airline_code", "origin", "destination", "flight_date"]
    )
    yearly_sketches = valid_df.groupBy(
        "airline_code", F.year("flight_date").alias("year")
    ).agg(
        F.count("*").alias("n_records"),
        _build_theta_sketch(F.upper("origin"), F.upper("destination")).alias("routes"),
        _build_theta_sketch(*map(F.col, FLIGHT_KEY)).alias("flights"),
    )
    period_sketches = yearly_sketches.withColumn(
        "period", F.explode(F.array(F.col("year").cast("string"), F.lit(ALL_PERIODS)))
    )
    return period_sketches.groupBy("airline_code", "period").agg(
        F.sum("n_records").alias("n_records"),
        F.theta_sketch_estimate(F.theta_union_agg("routes", _SKETCH_SIZE_LOG2)).alias(
            "approx_routes"
        ),
        F.theta_sketch_estimate(F.theta_union_agg("flights", _SKETCH_SIZE_LOG2)).alias(
            "approx_flights"
        ),
    )


def _build_theta_sketch(*cols: Column) -> Column:
    # xxhash64 skips nulls, so (null, 7) and (7, null) would collide without the null flags.
    return F.theta_sketch_agg(
        F.xxhash64(*cols, *[col.isNull() for col in cols]), _SKETCH_SIZE_LOG2
    )
