"""Pipeline stage that builds the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimwing.config import RUN_YEAR
from claimwing.features.columns import select_features, with_route_and_age
from claimwing.features.rates import HistoricalRates, store_rates
from claimwing.features.split import (
    DEFAULT_SPLIT_FRACTIONS,
    SplitFractions,
    split_by_year,
    compute_split_statistics,
)
from claimwing.plans.clean import stored_clean_flights
from claimwing.sources.workspace import Workspace

FEATURES = "features"
FEATURE_SETTINGS = "settings/features"
SPLIT_STATISTICS = "reports/split_statistics"


def build_features(
    workspace: Workspace,
    fractions: SplitFractions = DEFAULT_SPLIT_FRACTIONS,
    run_year: int = RUN_YEAR,
) -> DataFrame:
    """Rebuild the feature table and historical rates from the stored clean table, and write the split statistics."""
    flights_df = split_by_year(
        with_route_and_age(stored_clean_flights(workspace), run_year), fractions
    )
    features_df = store_features(workspace, flights_df)
    workspace.write_note(FEATURE_SETTINGS, run_year=run_year)
    workspace.write_report(SPLIT_STATISTICS, compute_split_statistics(features_df))
    return features_df


def store_features(workspace: Workspace, flights_df: DataFrame) -> DataFrame:
    """Fit historical rates on flights with route, age and split columns, then write features partitioned by split."""
    store_rates(workspace, flights_df)
    enriched_df = HistoricalRates.load(workspace).attach(flights_df)
    return workspace.write_table(
        FEATURES, select_features(enriched_df, "split"), ["split"]
    )


def read_run_year(workspace: Workspace) -> int:
    """Return the reference year for aircraft age that the stored features use and the models therefore expect."""
    return workspace.read_note(FEATURE_SETTINGS).get("run_year", RUN_YEAR)
