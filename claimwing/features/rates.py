"""Historical delay rates (target encoding) per carrier, airport and route, computed from past flights only."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from claimwing.config import LABEL, TRAIN
from claimwing.features.columns import RATE_FEATURES
from claimwing.features.split import in_split
from claimwing.functions.calendar import month_start
from claimwing.functions.geo import route_name
from claimwing.functions.numeric import sum_or_zero
from claimwing.operators.frames import get_present_columns
from claimwing.operators.lookup import Lookup
from claimwing.sources.workspace import Workspace

RATES_TABLE = "historical_rates"

# Keys with fewer past flights than this fall back to the global rate.
MIN_HISTORY = 30


@dataclass(frozen=True)
class HistoricalRates:
    """Delay rate lookup tables to join to flights, one per key type."""

    lookups: dict[str, Lookup]
    global_rate: float | None

    @classmethod
    def load(cls, workspace: Workspace) -> HistoricalRates:
        """Load the rates from the workspace."""
        return cls.of(workspace.read_table(RATES_TABLE))

    @classmethod
    def of(cls, rates: DataFrame) -> HistoricalRates:
        """Build the lookups from the persisted or materialized output of `build_rate_table`."""
        first_row = rates.select("global_rate").first()
        lookups = Lookup.measure_parts(
            rates.select("key_kind", "key_value", "rate"),
            "key_kind",
            list(RATE_FEATURES),
        )
        return cls(lookups, first_row.global_rate if first_row else None)

    def attach(self, flights: DataFrame, id_col: str = "record_id") -> DataFrame:
        """Join the rate feature for each key column in `flights`. Unseen keys fall back to the global rate."""
        for key in get_present_columns(flights, RATE_FEATURES):
            feature = RATE_FEATURES[key]
            flights = (
                self.lookups[key]
                .renamed(key, feature)
                .attach(flights, [key], spread_by=id_col)
            )
            flights = flights.withColumn(
                feature, F.coalesce(feature, F.lit(self.global_rate))
            )
        return flights


def store_rates(workspace: Workspace, flights: DataFrame) -> DataFrame:
    """Overwrite the rates table with rates computed from the training split of `flights`."""
    return workspace.write_table(
        RATES_TABLE, build_rate_table(flights.filter(in_split(TRAIN)))
    )


def build_rate_table(train_df: DataFrame, min_history: int = MIN_HISTORY) -> DataFrame:
    """Compute the delay rate for each carrier, origin, destination and route, along with the `global_rate`."""
    global_rate = train_df.agg(F.avg(LABEL)).scalar()
    counts = (
        _count_by_key(train_df)
        .withColumnRenamed("n", "n_train")
        .withColumns(
            {"uses_global": F.col("n_train") < min_history, "global_rate": global_rate}
        )
    )
    key_rate = F.col("n_eligible") / F.col("n_train")
    return counts.withColumn(
        "rate", F.when(F.col("uses_global"), F.col("global_rate")).otherwise(key_rate)
    )


def compute_fallback_coverage(
    flights: DataFrame, min_history: int = MIN_HISTORY
) -> DataFrame:
    """Count flights whose key was common, rare or unseen in training, by split and key type."""
    n, n_train = F.col("n"), F.col("n_train")
    train_count = F.sum(F.when(in_split(TRAIN), n).otherwise(0)).over(
        Window.partitionBy("key_kind", "key_value")
    )
    return (
        _count_by_key(flights, "split")
        .withColumn("n_train", train_count)
        .groupBy("split", "key_kind")
        .agg(
            F.sum(n).alias("n_rows"),
            sum_or_zero(F.when(n_train >= min_history, n)).alias("n_own"),
            sum_or_zero(F.when(n_train.between(1, min_history - 1), n)).alias("n_rare"),
            sum_or_zero(F.when(n_train == 0, n)).alias("n_unseen"),
            F.count("*").alias("n_values"),
            F.count_if(n_train == 0).alias("n_unseen_values"),
        )
    )


def measure_target_leakage(
    train_df: DataFrame, min_history: int = MIN_HISTORY
) -> DataFrame:
    """Measure, per key type, the target leakage from including each training row's label in its own rate.

    For flights that do not fall back to the global rate, `fitted_brier` is the in-sample Brier score,
    `left_out_brier` is the leave-one-out score, and `pooled_brier` is the score of a single pooled rate.
    A key type whose leave-one-out score exceeds its pooled score adds more noise than signal.
    """
    n = F.col("n_train")
    n_eligible = F.col("n_eligible")
    squared_errors = _sum_squared_errors(F.col("rate"), n, n_eligible)
    pooled_rate = F.sum(n_eligible) / F.sum(n)
    return (
        build_rate_table(train_df, min_history)
        .filter(~F.col("uses_global"))
        .groupBy("key_kind")
        .agg(
            F.count("*").alias("n_values"),
            F.sum(n).alias("n_flights"),
            (F.sum(squared_errors) / F.sum(n)).alias("fitted_brier"),
            # A flight's leave-one-out residual is its in-sample residual scaled by n / (n - 1).
            (F.sum(squared_errors * F.try_divide(n, n - 1) ** 2) / F.sum(n)).alias(
                "left_out_brier"
            ),
            (pooled_rate * (1 - pooled_rate)).alias("pooled_brier"),
        )
    )


def run_walk_forward_validation(
    clean_df: DataFrame, min_history: int = MIN_HISTORY
) -> DataFrame:
    """Backtest route rates and the global rate, forecasting each month from all preceding months.

    Flights are pre-aggregated by route and month, so each window partition has at most one row per month.
    """
    n = F.col("n_flights")
    n_eligible = F.col("n_eligible")
    route_rate = F.col("own_rate")
    route_window = _preceding_months_window(Window.partitionBy("route"))
    n_prior = F.sum(n).over(route_window)
    monthly_stats = (
        clean_df.filter(F.col("flight_date").isNotNull())
        .groupBy(
            route_name().alias("route"), month_start("flight_date").alias("month_start")
        )
        .agg(F.count("*").alias("n_flights"), F.sum(LABEL).alias("n_eligible"))
        .withColumn(
            "own_rate",
            F.when(
                n_prior >= min_history, F.sum(n_eligible).over(route_window) / n_prior
            ),
        )
        .groupBy("month_start")
        .agg(
            F.sum(n).alias("n_flights"),
            F.sum(n_eligible).alias("n_eligible"),
            sum_or_zero(F.when(route_rate.isNull(), n)).alias("n_fallback"),
            sum_or_zero(F.when(route_rate.isNull(), n_eligible)).alias(
                "fallback_eligible"
            ),
            sum_or_zero(route_rate * n).alias("own_forecasts"),
            sum_or_zero(_sum_squared_errors(route_rate, n, n_eligible)).alias(
                "own_errors"
            ),
        )
    )
    global_window = _preceding_months_window(Window.partitionBy())
    global_rate = F.col("global_rate")
    n_fallback = F.col("n_fallback")
    fallback_errors = _sum_squared_errors(
        global_rate, n_fallback, F.col("fallback_eligible")
    )
    return (
        monthly_stats.withColumn(
            "global_rate",
            F.sum(n_eligible).over(global_window) / F.sum(n).over(global_window),
        )
        .filter(global_rate.isNotNull())
        .select(
            "month_start",
            n,
            n_eligible,
            n_fallback,
            ((F.col("own_forecasts") + global_rate * n_fallback) / n).alias(
                "mean_forecast"
            ),
            ((F.col("own_errors") + fallback_errors) / n).alias("route_brier"),
            (_sum_squared_errors(global_rate, n, n_eligible) / n).alias("global_brier"),
        )
    )


def _count_by_key(flights: DataFrame, *group_cols: str) -> DataFrame:
    """Count flights by key type and value, pre-aggregating by key combination to avoid unpivoting every flight."""
    keys = get_present_columns(flights, RATE_FEATURES)
    return (
        flights.groupBy(*group_cols, *keys)
        .agg(F.count("*").alias("n"), F.sum(LABEL).alias("n_eligible"))
        .unpivot([*group_cols, "n", "n_eligible"], keys, "key_kind", "key_value")
        .filter(F.col("key_value").isNotNull())
        .groupBy(*group_cols, "key_kind", "key_value")
        .agg(F.sum("n").alias("n"), F.sum("n_eligible").alias("n_eligible"))
    )


def _preceding_months_window(window: WindowSpec) -> WindowSpec:
    return window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, -1)


def _sum_squared_errors(forecast: Column, n: Column, n_eligible: Column) -> Column:
    """Sum the squared errors of a constant forecast over `n` flights, of which `n_eligible` have label 1."""
    return n_eligible * (1 - forecast) ** 2 + (n - n_eligible) * forecast**2
