"""Flight feature definitions. All features are available before departure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwing.config import LABEL, RUN_YEAR
from claimwing.functions.calendar import years_since
from claimwing.functions.geo import route_name
from claimwing.operators.frames import get_missing_columns, get_present_columns

# Maps each key column to its historical delay rate feature.
RATE_FEATURES = {
    "airline_code": "airline_delay_rate",
    "origin": "origin_delay_rate",
    "destination": "dest_delay_rate",
    "route": "route_delay_rate",
}

TEXT_FEATURES = (
    "airline_code",
    "origin",
    "destination",
    "route",
    "aircraft_type",
    "departure_hour_bin",
)

NUMERIC_FEATURES = (
    "hour",
    "day_of_week",
    "month",
    "day_of_year",
    "is_weekend",
    "is_summer",
    "is_holiday_period",
    "distance_km",
    "aircraft_age",
    *RATE_FEATURES.values(),
)

# Maps each low-cardinality categorical feature to the index column used to one-hot encode it. Airports and
# routes are only target encoded, through their delay rates.
CATEGORY_INDEX_COLUMNS = {
    "airline_code": "airline_slot",
    "aircraft_type": "aircraft_slot",
    "departure_hour_bin": "hour_bin_slot",
}

MODEL_FEATURES = (*NUMERIC_FEATURES, *CATEGORY_INDEX_COLUMNS)


def with_route_and_age(flights: DataFrame, run_year: int = RUN_YEAR) -> DataFrame:
    """Add `route` and `aircraft_age`. Without a registration date column, keep the existing age or use null."""
    new_columns = {}
    if not get_missing_columns(flights, ("origin", "destination")):
        new_columns["route"] = route_name()
    if "aircraft_registration_date" in flights.columns:
        new_columns["aircraft_age"] = years_since(
            F.col("aircraft_registration_date"), run_year
        )
    elif "aircraft_age" not in flights.columns:
        new_columns["aircraft_age"] = F.lit(None).cast("int")
    return flights.withColumns(new_columns)


def select_features(flights: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the record ID, features, label and `extra_cols`, skipping any missing columns."""
    return flights.select(
        get_present_columns(
            flights,
            ("record_id", *TEXT_FEATURES, *NUMERIC_FEATURES, LABEL, *extra_cols),
        )
    )
