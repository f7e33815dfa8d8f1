"""Queries that replay an input table through a streaming job and return the job's output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimwing.config import LABEL
from claimwing.models.settings import LOGISTIC
from claimwing.plans.clean import stored_clean_flights
from claimwing.queries.inputs import train_and_save_model
from claimwing.records.cleaning import FLIGHT_KEY, mark_unknown_hours
from claimwing.sources.tables import read_table
from claimwing.sources.workspace import Workspace
from claimwing.streaming import flights, scores
from claimwing.streaming.feeds import run_available_now, replay_table


def stream_clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the clean table as raw records arrive, deduplicating across micro-batches."""
    workspace = Workspace.for_replay(spark)
    run_available_now(
        flights.keep_clean_table(
            workspace, replay_table(workspace, data_dir, "flights")
        )
    )
    derived_columns = (
        LABEL,
        "departure_hour_bin",
        "is_holiday_period",
        "distance_km",
        "compensation_eur",
    )
    clean_flights = mark_unknown_hours(stored_clean_flights(workspace))
    return clean_flights.select(
        "record_id", *FLIGHT_KEY, "delay_minutes", *derived_columns
    )


def stream_latest_flight_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each flight's latest record as corrections arrive, and flag flights no longer eligible for a claim."""
    workspace = Workspace.for_replay(spark)
    run_available_now(
        flights.keep_flight_states(
            workspace, replay_table(workspace, data_dir, "flight_updates")
        )
    )
    return workspace.read_table(flights.FLIGHT_STATES)


def stream_daily_airport_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each origin's daily counts of cancellations and compensable delays as raw records arrive."""
    workspace = Workspace.for_replay(spark)
    records = replay_table(
        workspace, data_dir, "flights", ("origin", "fl_date", "cancelled", "arr_delay")
    )
    run_available_now(flights.keep_daily_airport_delays(workspace, records))
    return workspace.read_table(flights.DAILY_AIRPORT_DELAYS)


def stream_fare_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each incoming fare quote that gives a scored flight a positive expected value."""
    workspace = Workspace.for_replay(spark)
    quotes = replay_table(workspace, data_dir, "fare_quotes")
    run_available_now(
        scores.write_fare_alerts(
            workspace, quotes, read_table(spark, data_dir, "flight_scores")
        )
    )
    return workspace.read_table(scores.FARE_ALERTS).drop("quoted_at")


def stream_score_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming flight records with the saved logistic model and the stored rates."""
    workspace, _ = train_and_save_model(Workspace.for_replay(spark), data_dir, LOGISTIC)
    run_available_now(
        scores.score_arriving_filings(
            workspace, replay_table(workspace, data_dir, "flight_updates")
        )
    )
    return workspace.read_table(scores.STREAMED_SCORES).drop("model", "received_at")


def stream_model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each model's weekly classification performance and overprediction as scored outcomes arrive."""
    workspace = Workspace.for_replay(spark)
    outcomes = replay_table(
        workspace,
        data_dir,
        "flight_scores",
        ("model", "flight_date", "p_delay", "delay_minutes"),
    )
    run_available_now(scores.monitor_models(workspace, outcomes))
    return workspace.read_table(scores.WEEKLY_MODEL_QUALITY)
