"""Cleaning rules that filter raw records to valid, completed flights, and the derived columns added to them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwing.config import LABEL, LOW_COST_CARRIERS, PLAUSIBLE_DELAY_MINUTES
from claimwing.errors import MissingInputError
from claimwing.functions.calendar import (
    UNKNOWN_HOUR_BIN,
    calendar_columns,
    hour_bin,
    hour_of,
    parse_date,
)
from claimwing.functions.claims import compensation_for, is_eligible
from claimwing.functions.geo import miles_to_km
from claimwing.operators.frames import (
    get_missing_columns,
    get_present_columns,
    require_columns,
    replace_nan_with_null,
)
from claimwing.operators.top import keep_first_per_key
from claimwing.records.distances import with_great_circle_km

# Composite key that identifies a flight, used for deduplication.
FLIGHT_KEY = (
    "origin",
    "destination",
    "airline_code",
    "flight_date",
    "sched_dep_hhmm",
    "flight_number",
)

# Rejection rules, in the order they are applied.
CARRIER = "carrier"
CANCELLED = "cancelled"
OUTLIER = "outlier"
DUPLICATE = "duplicate"
MISSING_AIRPORT = "missing_airport"
NEGATIVE_DISTANCE = "negative_distance"
RULES = (CARRIER, CANCELLED, OUTLIER, DUPLICATE, MISSING_AIRPORT, NEGATIVE_DISTANCE)

UNKNOWN_AIRCRAFT = "DESCONOCIDO"

# Fallback for sources that have neither mileage nor airport columns.
ASSUMED_DISTANCE_KM = 1000.0


def is_kept_carrier(carriers: Sequence[str] = LOW_COST_CARRIERS) -> Column:
    """Return a predicate for records whose carrier code exactly matches one of `carriers`."""
    return F.col("airline_code").isin(*carriers)


def is_cancelled(flights: DataFrame) -> Column:
    """Return a predicate for records flagged as cancelled; false if the flag is null or the column is missing."""
    return _column_or_null(flights, "cancelled").eqNullSafe(1.0)


def is_flown(flights: DataFrame) -> Column:
    """Return a predicate for records that are not cancelled and have a plausible arrival delay."""
    return ~is_cancelled(flights) & F.col("delay_minutes").between(
        *PLAUSIBLE_DELAY_MINUTES
    )


def record_rejection_reason(flights: DataFrame) -> Column:
    """Return the rule that rejects a record before deduplication, or null if it passes."""
    delay = F.col("delay_minutes")
    return F.when(
        is_cancelled(flights) | delay.isNull() | F.isnan(delay), CANCELLED
    ).when(~is_flown(flights), OUTLIER)


def flight_rejection_reason(flights: DataFrame) -> Column:
    """Return the rule that rejects a flight after deduplication, or null if it passes."""
    is_missing_airport = F.lit(False)
    for airport_col in get_present_columns(flights, ("origin", "destination")):
        is_missing_airport |= F.col(airport_col).isNull()
    return F.when(is_missing_airport, MISSING_AIRPORT).when(
        _column_or_null(flights, "distance_miles") < 0, NEGATIVE_DISTANCE
    )


def with_parsed_date(flights: DataFrame) -> DataFrame:
    """Parse a string `flight_date` into a date so that both source formats compare equal."""
    if ("flight_date", "string") not in flights.dtypes:
        return flights
    return flights.withColumn("flight_date", parse_date(F.col("flight_date")))


def deduplicate_flown_records(flights: DataFrame) -> DataFrame:
    """Filter to flown records and deduplicate by flight key, keeping the lowest `record_id`."""
    require_columns(flights, ["delay_minutes"], "The flight table")
    flown_df = with_parsed_date(flights.filter(is_flown(flights)))
    key_cols = get_present_columns(flown_df, FLIGHT_KEY)
    return keep_first_per_key(flown_df, key_cols, "record_id") if key_cols else flown_df


def with_flight_columns(
    flights: DataFrame, airports: DataFrame | None = None
) -> DataFrame:
    """Add the label, calendar, distance and compensation columns without dropping any rows.

    Derived columns are skipped if their source column is missing. If there is no mileage column, distances are
    computed from the coordinates in the `airports` lookup table.
    """
    flights = with_parsed_date(replace_nan_with_null(flights))
    hour = hour_of(_column_or_null(flights, "sched_dep_hhmm"))
    derived_cols = {
        LABEL: is_eligible(_column_or_null(flights, "delay_minutes")).cast("int"),
        "hour": hour,
    }
    if "flight_date" in flights.columns:
        derived_cols |= calendar_columns(F.col("flight_date"))
    if "aircraft_type" in flights.columns:
        derived_cols["aircraft_type"] = F.coalesce(
            "aircraft_type", F.lit(UNKNOWN_AIRCRAFT)
        )
    enriched_df = _with_distance_km(
        flights.withColumns({**derived_cols, "departure_hour_bin": hour_bin(hour)}),
        airports,
    )
    return enriched_df.withColumn(
        "compensation_eur", compensation_for(F.col("distance_km"))
    )


def clean_flights(flights: DataFrame, airports: DataFrame | None = None) -> DataFrame:
    """Apply every rule after the carrier filter and add the derived columns, in one lazy plan with one shuffle.

    `mark_unknown_hours` depends on the whole table, so it is deferred until the result has been written.
    """
    deduplicated_df = deduplicate_flown_records(flights)
    return with_flight_columns(
        deduplicated_df.filter(flight_rejection_reason(deduplicated_df).isNull()),
        airports,
    )


def has_no_departure_times(clean_df: DataFrame) -> bool:
    """Return True if no flight has a departure time. Short-circuits on the first non-null hour."""
    return clean_df.filter(F.col("hour").isNotNull()).isEmpty()


def mark_unknown_hours(clean_df: DataFrame) -> DataFrame:
    """Set `departure_hour_bin` to `UNKNOWN_HOUR_BIN` on all rows if no flight has a departure time."""
    return (
        clean_df.withColumn("departure_hour_bin", F.lit(UNKNOWN_HOUR_BIN))
        if has_no_departure_times(clean_df)
        else clean_df
    )


def _with_distance_km(flights: DataFrame, airports: DataFrame | None) -> DataFrame:
    if "distance_miles" in flights.columns:
        return flights.withColumn("distance_km", miles_to_km(F.col("distance_miles")))
    if get_missing_columns(flights, ("origin", "destination")):
        return flights.withColumn("distance_km", F.lit(ASSUMED_DISTANCE_KM))
    if airports is None:
        raise MissingInputError(
            "Flights without a distance_miles column need the airport lookup."
        )
    return with_great_circle_km(flights, airports, "distance_km", spread_by="record_id")


def _column_or_null(flights: DataFrame, name: str) -> Column:
    return F.col(name) if name in flights.columns else F.lit(None).cast("double")
