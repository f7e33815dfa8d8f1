"""Flight outcome counts, including flights dropped by cleaning, and consistency checks on reported delays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwing.functions.claims import is_eligible
from claimwing.functions.geo import route_name
from claimwing.functions.numeric import finite_or_null, percent
from claimwing.records.cleaning import (
    FLIGHT_KEY,
    flight_rejection_reason,
    is_cancelled,
    is_flown,
    with_parsed_date,
)

# Allowed difference between recomputed and reported delays, since times are rounded to whole minutes.
TOLERANCE_MINUTES = 1

_MINUTES_PER_DAY = 1440

# Flight outcome codes. Integers, unlike strings, let Spark use hash aggregation.
_ELIGIBLE, _PUNCTUAL, _CANCELLED, _DIVERTED, _UNUSABLE = range(5)


def compute_cancellation_risk(records: DataFrame) -> DataFrame:
    """Count scheduled flights by outcome for each carrier and route, deduplicated by flight key.

    Flights that cleaning would drop are classified by their first record.
    """
    filtered_df = with_parsed_date(records.dropna(subset=["origin", "destination"]))
    clean_outcome = F.when(is_eligible(F.col("delay_minutes")), _ELIGIBLE).otherwise(
        _PUNCTUAL
    )
    rejected_outcome = (
        F.when(is_cancelled(filtered_df), _CANCELLED)
        .when(F.col("diverted") == 1, _DIVERTED)
        .otherwise(_UNUSABLE)
    )
    first_flown_outcome = F.min_by(
        F.when(flight_rejection_reason(filtered_df).isNull(), clean_outcome),
        F.when(is_flown(filtered_df), F.col("record_id")),
    )
    flights = filtered_df.groupBy(*FLIGHT_KEY).agg(
        F.coalesce(first_flown_outcome, F.min_by(rejected_outcome, "record_id")).alias(
            "fate"
        )
    )

    def count_outcomes(*outcomes: int) -> Column:
        return F.count_if(F.col("fate").isin(*outcomes))

    return flights.groupBy("airline_code", route_name().alias("route")).agg(
        F.count("*").alias("n_scheduled"),
        count_outcomes(_ELIGIBLE, _PUNCTUAL).alias("n_clean"),
        count_outcomes(_CANCELLED).alias("n_cancelled"),
        count_outcomes(_DIVERTED).alias("n_diverted"),
        count_outcomes(_UNUSABLE).alias("n_unusable"),
        count_outcomes(_ELIGIBLE).alias("n_eligible"),
        percent(count_outcomes(_CANCELLED), F.count("*")).alias("cancelled_pct"),
        percent(count_outcomes(_ELIGIBLE), count_outcomes(_ELIGIBLE, _PUNCTUAL)).alias(
            "clean_rate_pct"
        ),
        percent(count_outcomes(_ELIGIBLE), F.count("*")).alias("booked_rate_pct"),
    )


def check_reported_delays(clean_df: DataFrame) -> DataFrame:
    """Validate each reported delay against the delays recomputed from clock times and from durations."""
    reported_delay = F.col("delay_minutes")
    clock_diff = _minute_of_day(F.col("actual_arr_hhmm")) - _minute_of_day(
        F.col("sched_arr_hhmm")
    )
    # Clock times have no date, so offset the difference by whole days to get closest to the reported delay.
    day_offset = F.ceil(
        (reported_delay - clock_diff - _MINUTES_PER_DAY / 2) / _MINUTES_PER_DAY
    )
    duration_delay = (
        F.col("dep_delay_minutes") + F.col("elapsed_time") - F.col("crs_elapsed_time")
    )
    recomputed_delays = {
        "clock_delay": clock_diff + _MINUTES_PER_DAY * day_offset,
        "duration_delay": finite_or_null(duration_delay),
    }

    max_diff = F.greatest(
        *[F.abs(F.col(name) - reported_delay) for name in recomputed_delays]
    )
    status = F.when(max_diff > TOLERANCE_MINUTES, "contradicted").when(
        max_diff.isNotNull(), "confirmed"
    )
    flips_label = F.greatest(
        *[
            is_eligible(F.col(name)) != is_eligible(reported_delay)
            for name in recomputed_delays
        ],
        F.lit(False),
    )
    delays = clean_df.select(
        "record_id",
        reported_delay,
        *[expr.alias(name) for name, expr in recomputed_delays.items()],
    )
    return delays.withColumns(
        {"status": status.otherwise("unchecked"), "label_in_doubt": flips_label}
    )


def _minute_of_day(hhmm: Column) -> Column:
    minutes = hhmm % 100
    return F.when(
        hhmm.between(0, 2400) & (hhmm % 1 == 0) & (minutes < 60),
        (hhmm - minutes) / 100 * 60 + minutes,
    )
