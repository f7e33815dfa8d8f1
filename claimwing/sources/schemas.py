"""Input table schemas and the standardized names of the flight columns."""

from __future__ import annotations

from collections.abc import Mapping

# Fields of a raw on-time performance record.
FLIGHT_RECORD_FIELDS = {
    "fl_date": "string",
    "airline": "string",
    "airline_code": "string",
    "dot_code": "bigint",
    "fl_number": "int",
    "origin": "string",
    "origin_city": "string",
    "dest": "string",
    "dest_city": "string",
    "crs_dep_time": "int",
    "dep_time": "double",
    "dep_delay": "double",
    "taxi_out": "double",
    "wheels_off": "double",
    "wheels_on": "double",
    "taxi_in": "double",
    "crs_arr_time": "int",
    "arr_time": "double",
    "arr_delay": "double",
    "cancelled": "double",
    "cancellation_code": "string",
    "diverted": "double",
    "crs_elapsed_time": "double",
    "elapsed_time": "double",
    "air_time": "double",
    "distance": "double",
    "delay_due_carrier": "double",
    "delay_due_weather": "double",
    "delay_due_nas": "double",
    "delay_due_security": "double",
    "delay_due_late_aircraft": "double",
    "aircraft_type": "string",
    "aircraft_registration_date": "string",
}

# Fields that every source must provide.
REQUIRED_FIELDS = ("airline_code", "arr_delay", "dest", "distance", "origin")

# Maps source column names to standardized names. Unlisted columns are not renamed.
COLUMN_RENAMES = {
    "fl_date": "flight_date",
    "airline": "airline_name",
    "fl_number": "flight_number",
    "dest": "destination",
    "crs_dep_time": "sched_dep_hhmm",
    "dep_time": "actual_dep_hhmm",
    "dep_delay": "dep_delay_minutes",
    "crs_arr_time": "sched_arr_hhmm",
    "arr_time": "actual_arr_hhmm",
    "arr_delay": "delay_minutes",
    "distance": "distance_miles",
    "delay_due_carrier": "delay_carrier",
    "delay_due_weather": "delay_weather",
    "delay_due_nas": "delay_nas",
    "delay_due_security": "delay_security",
    "delay_due_late_aircraft": "delay_late_aircraft",
}

FLIGHTS = {"record_id": "bigint", **FLIGHT_RECORD_FIELDS}

FLIGHT_UPDATES = {
    "update_id": "bigint",
    "received_at": "timestamp_ntz",
    **FLIGHT_RECORD_FIELDS,
}

FLIGHT_LINES = {"line_id": "bigint", "file_name": "string", "line_text": "string"}

AIRPORTS = {
    "airport_id": "bigint",
    "name": "string",
    "city": "string",
    "country": "string",
    "iata": "string",
    "icao": "string",
    "latitude": "double",
    "longitude": "double",
    "altitude": "int",
    "timezone": "double",
    "dst": "string",
    "tz_database": "string",
    "type": "string",
    "source": "string",
}

CARRIERS = {"airline_code": "string", "dot_code": "bigint", "airline_name": "string"}

FLIGHT_SCORES = {
    "score_id": "bigint",
    "flight_id": "bigint",
    "model": "string",
    "split": "string",
    "flight_date": "date",
    "airline_code": "string",
    "route": "string",
    "dep_hour": "int",
    "distance_km": "double",
    "delay_minutes": "double",
    "p_delay": "double",
}

FARE_QUOTES = {
    "quote_id": "bigint",
    "flight_id": "bigint",
    "quoted_at": "timestamp_ntz",
    "seller": "string",
    "ticket_price_eur": "double",
}

TRIP_SCENARIOS = {
    "scenario_id": "bigint",
    "p_delay": "double",
    "distance_km": "double",
    "ticket_price_eur": "double",
    "transport_cost_eur": "double",
    "hourly_wage_eur": "double",
    "hours_invested": "double",
    "p_claim_denied": "double",
    "note": "string",
}

INPUT_TABLES = {
    "flights": FLIGHTS,
    "flight_updates": FLIGHT_UPDATES,
    "flight_lines": FLIGHT_LINES,
    "airports": AIRPORTS,
    "carriers": CARRIERS,
    "flight_scores": FLIGHT_SCORES,
    "fare_quotes": FARE_QUOTES,
    "trip_scenarios": TRIP_SCENARIOS,
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a schema mapping to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
