"""Current flight records and monthly route counts, updated incrementally from batches of corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwing.functions.calendar import month_start
from claimwing.functions.claims import is_eligible
from claimwing.operators.frames import replace_nan_with_null
from claimwing.operators.top import keep_first_per_key, prefix_keys_with_hash
from claimwing.records.cleaning import (
    FLIGHT_KEY,
    is_flown,
    is_kept_carrier,
    with_parsed_date,
)
from claimwing.sources.monthly_table import MonthlyTable
from claimwing.sources.workspace import Workspace

UNCHANGED = "unchanged"
UPDATED = "updated"
INSERTED = "inserted"
ROUTE_MONTH = ("origin", "destination", "month_start")


class CurrentFlights:
    """One full record per flight: its latest correction, or its first original record if it has no corrections.

    Each row also has a `source_id`, a `received_at` timestamp (null for original records) and the merge
    `outcome`. Conflict resolution depends only on row values, so the order and batching of corrections do not
    affect the result.
    """

    def __init__(self, workspace: Workspace, name: str = "current_flights") -> None:
        self.table = MonthlyTable(workspace, name, "flight_date")

    def load(self, flights: DataFrame) -> None:
        """Overwrite the table with the deduplicated original records."""
        deduplicated_df = keep_first_per_key(
            with_parsed_date(replace_nan_with_null(flights)), FLIGHT_KEY, "record_id"
        )
        audit_cols = {
            "received_at": F.lit(None).cast("timestamp_ntz"),
            "outcome": F.lit(UNCHANGED),
        }
        self.table.replace(
            deduplicated_df.withColumnRenamed("record_id", "source_id").withColumns(
                audit_cols
            )
        )

    def apply(self, updates: DataFrame) -> DataFrame:
        """Upsert a batch of corrections and return the batch's latest correction per flight."""
        corrections = with_parsed_date(
            replace_nan_with_null(updates)
        ).withColumnRenamed("update_id", "source_id")
        return self.table.merge(
            _get_latest_records(corrections.withColumn("outcome", F.lit(INSERTED))),
            FLIGHT_KEY,
            _get_latest_records,
        )


class RouteCounts:
    """Monthly counts of the low-cost carriers' flown and eligible flights per airport pair."""

    def __init__(self, workspace: Workspace, name: str = "route_counts") -> None:
        self.table = MonthlyTable(workspace, name, "month_start")
        self._flights = CurrentFlights(workspace, f"{name}_flights")

    def load(self, flights: DataFrame) -> None:
        """Rebuild the counts from the original records."""
        self._flights.load(_select_count_inputs(flights, "record_id"))
        self.table.replace(
            _count_routes(self._flights.table.read()).filter(_has_flights())
        )

    def apply(self, updates: DataFrame) -> None:
        """Upsert a batch of corrections and recompute the affected route-month groups.

        Groups are fully recomputed rather than adjusted by deltas, which makes the update idempotent. Replaying a
        batch, or retrying one that failed between the two writes, produces the same counts.
        """
        changed_df = self._flights.apply(
            _select_count_inputs(updates, "update_id", "received_at")
        )
        affected_keys = (
            changed_df.withColumn("month_start", month_start("flight_date"))
            .select(*ROUTE_MONTH)
            .distinct()
        )
        current_df = self._flights.table.read(self._flights.table.months_of(changed_df))
        affected_df = current_df.withColumn(
            "month_start", month_start("flight_date")
        ).join(affected_keys, list(ROUTE_MONTH))
        self.table.merge(_count_routes(affected_df), ROUTE_MONTH, keep=_has_flights())


def _get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record per flight. Originals have a null `received_at`, so any correction supersedes them."""
    outcome = F.col("outcome")
    value_cols = [
        name for name in records.columns if name not in (*FLIGHT_KEY, "outcome")
    ]
    merged_outcome = (
        F.when(F.bool_and(outcome == INSERTED), INSERTED)
        .when(F.bool_and(outcome == UNCHANGED), UNCHANGED)
        .otherwise(UPDATED)
    )
    latest_df = records.groupBy(*prefix_keys_with_hash(FLIGHT_KEY)).agg(
        F.max_by(F.struct(*value_cols), F.struct("received_at", "source_id")).alias(
            "record"
        ),
        merged_outcome.alias("outcome"),
    )
    return latest_df.select(*FLIGHT_KEY, "record.*", "outcome").select(*records.columns)


def _select_count_inputs(records: DataFrame, *audit_cols: str) -> DataFrame:
    """Select the rows and columns to count. Carrier, airports and date are keys, so corrections cannot change them."""
    filtered_df = records.filter(is_kept_carrier()).select(
        *audit_cols, *FLIGHT_KEY, "cancelled", "delay_minutes"
    )
    return with_parsed_date(filtered_df).dropna(
        subset=["origin", "destination", "flight_date"]
    )


def _count_routes(current_df: DataFrame) -> DataFrame:
    flown = is_flown(current_df)
    n_flights = F.count_if(flown)
    n_eligible = F.count_if(flown & is_eligible(F.col("delay_minutes")))
    return current_df.groupBy(
        "origin", "destination", month_start("flight_date").alias("month_start")
    ).agg(
        n_flights.alias("n_flights"),
        n_eligible.alias("n_eligible"),
        F.count_if(flown & (F.col("outcome") != UNCHANGED)).alias("n_revised"),
        F.try_divide(n_eligible, n_flights).alias("rate"),
    )


def _has_flights() -> Column:
    return F.col("n_flights") > 0
