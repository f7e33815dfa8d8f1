"""Queries that ingest, clean, validate and correct the flight records."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwing.exploration.rates import with_carrier_names
from claimwing.functions.claims import compensation_for
from claimwing.functions.numeric import ratio_or_zero
from claimwing.operators.frames import collect_bounded
from claimwing.operators.profile import profile_columns
from claimwing.plans import clean, ingest
from claimwing.queries.inputs import (
    read_clean_flights_without_text,
    read_raw_records,
    read_low_cost_records,
)
from claimwing.records import audit, distances, outcomes, summaries
from claimwing.records.cleaning import FLIGHT_KEY
from claimwing.records.corrections import CurrentFlights, RouteCounts
from claimwing.sources.airports import airport_lookup
from claimwing.sources.schemas import FLIGHT_RECORD_FIELDS
from claimwing.sources.tables import read_table
from claimwing.sources.workspace import Workspace
from claimwing.streaming.feeds import run_available_now, replay_table
from claimwing.streaming.flights import apply_corrections

logger = logging.getLogger(__name__)

REJECTED_FLIGHTS = "quarantine/rejected_flights"

_MAX_CODES_IN_WARNING = 10


def ingest_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the low-cost carriers' raw records with standardised column names."""
    return ingest.ingest_flights(Workspace.for_query(spark), data_dir, "flights")


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per operated low-cost flight, with its label, calendar columns, distance and compensation."""
    workspace = Workspace.for_query(spark)
    ingest.store_filtered(workspace, read_table(spark, data_dir, "flights"))
    return clean.clean_flights(workspace)


def source_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each source file's format, required columns and size before ingestion."""
    return audit.check_archived_files(read_table(spark, data_dir, "flight_lines"))


def carrier_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw records per carrier and report the share retained by the low-cost filter."""
    retention = audit.compute_carrier_retention(read_raw_records(spark, data_dir))
    return with_carrier_names(retention, read_table(spark, data_dir, "carriers"))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the input, removed and output row counts for each cleaning rule."""
    return audit.compute_rule_funnel(read_raw_records(spark, data_dir))


def rejected_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every record excluded from the clean table, with its rejection reason."""
    rejected = audit.find_rejected_records(read_raw_records(spark, data_dir))
    quarantine = Workspace.for_query(spark).write_table(REJECTED_FLIGHTS, rejected)
    return quarantine.select("record_id", "reason", "duplicate_of")


def duplicate_flight_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate flight keys and flag those whose records conflict on compensation eligibility."""
    return audit.find_duplicate_flights(read_raw_records(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column for missing values, distinct values and range."""
    return profile_columns(
        read_table(spark, data_dir, "flights"), list(FLIGHT_RECORD_FIELDS)
    )


def delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the low-cost carriers' arrival delays before cleaning, with exact percentiles."""
    return summaries.summarise_delays(read_low_cost_records(spark, data_dir))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail delay quantiles per origin airport in a single pass."""
    return summaries.estimate_delay_quantiles(read_raw_records(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each carrier's distinct route and flight counts, per year and overall, in a single pass."""
    return summaries.estimate_distinct_counts(read_raw_records(spark, data_dir))


def distances_from_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's great-circle distance and compensation, for sources that do not report mileage."""
    flights = read_raw_records(spark, data_dir)
    distance_km = F.col("distance_km")
    with_distances = distances.with_great_circle_km(
        flights,
        _load_airport_lookup(spark, data_dir),
        "distance_km",
        spread_by="record_id",
    )
    n_missing = F.count_if(distance_km.isNull())
    missing_stats = with_distances.agg(
        n_missing, ratio_or_zero(100 * n_missing, F.count("*"))
    ).first()
    logger.info("%d flights (%.1f%%) have no distance.", *missing_stats)
    return with_distances.select(
        "record_id",
        distance_km,
        compensation_for(distance_km).alias("compensation_eur"),
    )


def missing_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the airport codes in use that have no coordinates, with the number of records affected."""
    unmatched_airports = distances.find_unmatched_airports(
        read_raw_records(spark, data_dir), _load_airport_lookup(spark, data_dir)
    )
    first_codes = F.sort_array(
        F.collect_list(F.when(F.col("rank_no") <= _MAX_CODES_IN_WARNING, F.col("code")))
    )
    codes_by_role = unmatched_airports.groupBy("role").agg(F.count("*"), first_codes)
    for role, n_codes, codes in collect_bounded(
        codes_by_role, len(distances.ROLES), "roles"
    ):
        logger.warning(
            "%d %s codes have no coordinates, beginning with %s.", n_codes, role, codes
        )
    return unmatched_airports


def route_distance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airport pair's reported mileage with its great-circle distance."""
    return distances.compare_reported_distances(
        read_raw_records(spark, data_dir), _load_airport_lookup(spark, data_dir)
    )


def upsert_flight_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each micro-batch of corrections into a table with one current record per flight."""
    current_flights = _apply_corrections(
        CurrentFlights(Workspace.for_replay(spark)), data_dir
    )
    return current_flights.select(
        *FLIGHT_KEY,
        "outcome",
        "source_id",
        "delay_minutes",
        "cancelled",
        "distance_miles",
    )


def refresh_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the stored monthly counts per airport pair with each micro-batch of corrections."""
    return _apply_corrections(RouteCounts(Workspace.for_replay(spark)), data_dir)


def cancellation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cancellation and diversion rates per carrier and route; these flights yield no claim."""
    return outcomes.compute_cancellation_risk(read_low_cost_records(spark, data_dir))


def reported_delay_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each clean flight's delay from its clock times and durations, and flag inconsistent labels."""
    return outcomes.check_reported_delays(
        read_clean_flights_without_text(spark, data_dir)
    )


def _load_airport_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return airport_lookup(read_table(spark, data_dir, "airports"))


def _apply_corrections(
    target: CurrentFlights | RouteCounts, data_dir: str
) -> DataFrame:
    workspace = target.table.workspace
    target.load(read_raw_records(workspace.spark, data_dir))
    run_available_now(
        apply_corrections(target, replay_table(workspace, data_dir, "flight_updates"))
    )
    return target.table.read()
