"""Carriers' compensation exposure and the causes of compensation-eligible delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwing.config import LABEL
from claimwing.functions.claims import COMPENSATION_EUR, P_CLAIM_DENIED
from claimwing.functions.numeric import percent, sum_or_zero

SUBTOTAL = "ALL"

# Listed in tie-breaking order.
DELAY_CAUSES = ("carrier", "weather", "nas", "security", "late_aircraft")
UNKNOWN_CAUSE = "unknown"


def compute_compensation_exposure(clean_flights: DataFrame) -> DataFrame:
    """Sum the compensation owed per carrier and year, per carrier, and overall, assuming one passenger per flight."""
    amount = F.col("compensation_eur")
    n_eligible = F.col("n_eligible")
    # Pre-aggregate so that the rollup does not expand every flight into three rows.
    band_counts = (
        clean_flights.dropna(subset=["year", "compensation_eur"])
        .groupBy("airline_code", "year", "compensation_eur")
        .agg(F.count("*").alias("n"), F.sum(LABEL).alias("n_eligible"))
    )
    totals = band_counts.rollup(
        "airline_code", F.col("year").cast("string").alias("period")
    ).agg(
        F.sum("n").alias("n_flights"),
        *[
            sum_or_zero(F.when(amount == band, n_eligible)).alias(f"n_{band}")
            for band in COMPENSATION_EUR
        ],
        F.sum(amount * n_eligible).alias("owed_eur"),
    )
    payout = (1 - P_CLAIM_DENIED) * F.col("owed_eur") / F.col("n_flights")
    return totals.fillna(SUBTOTAL, ["airline_code", "period"]).withColumn(
        "expected_payout_per_flight", payout
    )


def summarise_eligible_delay_causes(clean_flights: DataFrame) -> DataFrame:
    """Break down each carrier's eligible flights by main cause, the one with the most delay minutes."""
    cause_minutes = [F.col(f"delay_{cause}") for cause in DELAY_CAUSES]
    max_minutes = F.greatest(*cause_minutes)
    main_cause = F.get(
        F.lit(list(DELAY_CAUSES)),
        (F.array_position(F.array(*cause_minutes), max_minutes) - 1).cast("int"),
    )
    cause_stats = (
        clean_flights.filter(F.col(LABEL) == 1)
        .groupBy(
            "airline_code",
            F.when(max_minutes > 0, main_cause)
            .otherwise(UNKNOWN_CAUSE)
            .alias("main_cause"),
        )
        .agg(
            F.count("*").alias("n_flights"), F.avg("delay_minutes").alias("mean_delay")
        )
    )
    carrier_total = F.sum("n_flights").over(Window.partitionBy("airline_code"))
    return cause_stats.withColumn(
        "share_pct", percent(F.col("n_flights"), carrier_total)
    )
