"""Streaming jobs for flight records and corrections. Each returns a writer; the caller sets the trigger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from claimwing.functions.claims import is_eligible
from claimwing.functions.numeric import nan_to_null, percent
from claimwing.operators.lookup import join_null_safe
from claimwing.operators.top import prefix_keys_with_hash
from claimwing.plans.clean import CLEANED_FLIGHTS, judged_flights
from claimwing.plans.ingest import kept_carriers
from claimwing.records.cleaning import (
    FLIGHT_KEY,
    is_cancelled,
    is_flown,
    is_kept_carrier,
    with_parsed_date,
)
from claimwing.records.corrections import CurrentFlights, RouteCounts
from claimwing.sources.monthly_table import MonthlyTable
from claimwing.sources.workspace import Workspace
from claimwing.streaming.feeds import for_each_batch

FILING_LEDGER = "filing_ledger"
FLIGHT_STATES = "flight_states"
DAILY_AIRPORT_DELAYS = "daily_airport_delays"


def keep_clean_table(workspace: Workspace, records: DataFrame) -> DataStreamWriter:
    """Incrementally update the cleaned flights table, including its quarantined rows.

    The table is the job's only state. Quarantined flights are retained so that later duplicates are still
    detected. An earlier filing that arrives late replaces the stored row for its flight.
    """
    table = MonthlyTable(workspace, CLEANED_FLIGHTS, "flight_date")

    def merge_batch(batch_df: DataFrame) -> None:
        table.append_earliest(judged_flights(batch_df), FLIGHT_KEY, "record_id")

    return for_each_batch(
        workspace,
        CLEANED_FLIGHTS,
        records.filter(is_kept_carrier(kept_carriers(workspace))),
        merge_batch,
    )


def apply_corrections(
    target: CurrentFlights | RouteCounts, updates: DataFrame
) -> DataStreamWriter:
    """Merge corrections into the current flights or the route counts as they arrive."""
    return for_each_batch(
        target.table.workspace, target.table.name, updates, target.apply
    )


def keep_flight_states(workspace: Workspace, updates: DataFrame) -> DataStreamWriter:
    """Maintain each flight's latest filing, filing count, and claimable and withdrawn flags.

    Filings are deduplicated into a ledger, which is used to recompute the state of the flights in each micro-batch.
    """
    ledger_table = MonthlyTable(workspace, FILING_LEDGER, "flight_date")
    state_table = MonthlyTable(workspace, FLIGHT_STATES, "flight_date")
    is_claimable = is_flown(updates) & is_eligible(F.col("delay_minutes"))
    filings_df = with_parsed_date(updates).select(
        "update_id",
        "received_at",
        *FLIGHT_KEY,
        nan_to_null("delay_minutes").alias("delay_minutes"),
        is_claimable.eqNullSafe(True).alias("qualifies"),
    )

    def merge_batch(batch_df: DataFrame) -> None:
        months = ledger_table.append_new(batch_df.distinct(), ["update_id"])
        batch_keys_df = batch_df.select(*FLIGHT_KEY).distinct()
        state_table.merge(
            join_null_safe(
                _build_flight_states(ledger_table.read(months)),
                batch_keys_df,
                FLIGHT_KEY,
                "left_semi",
            ),
            FLIGHT_KEY,
        )

    return for_each_batch(workspace, FLIGHT_STATES, filings_df, merge_batch)


def keep_daily_airport_delays(
    workspace: Workspace, records: DataFrame
) -> DataStreamWriter:
    """Maintain daily counts of records, cancellations and compensable delays per origin airport.

    The streaming state holds one row per airport and day, regardless of input volume.
    """
    n_flown = F.count_if(is_flown(records))
    n_eligible = F.count_if(is_flown(records) & is_eligible(F.col("delay_minutes")))
    keys = ["origin", "flight_date"]
    daily_counts_df = (
        with_parsed_date(records)
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(is_cancelled(records)).alias("n_cancelled"),
            n_flown.alias("n_flown"),
            n_eligible.alias("n_eligible"),
            percent(n_eligible, n_flown).alias("rate_pct"),
        )
    )
    table = MonthlyTable(workspace, DAILY_AIRPORT_DELAYS, "flight_date")
    return for_each_batch(
        workspace,
        DAILY_AIRPORT_DELAYS,
        daily_counts_df,
        lambda batch_df: table.merge(batch_df, keys),
    )


def _build_flight_states(filings_df: DataFrame) -> DataFrame:
    flights_df = filings_df.groupBy(*prefix_keys_with_hash(FLIGHT_KEY)).agg(
        F.max(F.struct("received_at", "update_id", "delay_minutes", "qualifies")).alias(
            "latest"
        ),
        F.count("*").alias("n_filings"),
        F.bool_or("qualifies").alias("ever_qualified"),
    )
    return flights_df.select(
        "latest.update_id",
        *FLIGHT_KEY,
        "latest.delay_minutes",
        "n_filings",
        F.col("latest.qualifies").alias("is_claimable"),
        (F.col("ever_qualified") & ~F.col("latest.qualifies")).alias("claim_withdrawn"),
    )
