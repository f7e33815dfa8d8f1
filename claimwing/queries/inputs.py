"""Input loading and preparation helpers shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimwing.config import LABEL
from claimwing.features.columns import select_features, with_route_and_age
from claimwing.features.split import split_by_year
from claimwing.models.settings import DEFAULT_SETTINGS, ModelSettings
from claimwing.models.store import DelayModel, save_model
from claimwing.models.training import fit_model
from claimwing.models.training_set import TrainingSet
from claimwing.plans.features import store_features
from claimwing.records.cleaning import (
    FLIGHT_KEY,
    clean_flights,
    is_kept_carrier,
    mark_unknown_hours,
)
from claimwing.sources.tables import read_table, standardize_column_names
from claimwing.sources.workspace import Workspace

_MODELLING_ROWS = "modelling_rows"


def read_raw_records(
    spark: SparkSession, data_dir: str, table: str = "flights"
) -> DataFrame:
    """Read the raw records or their corrections with standardised column names."""
    return standardize_column_names(read_table(spark, data_dir, table))


def read_low_cost_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records for the low-cost carriers."""
    return read_raw_records(spark, data_dir).filter(is_kept_carrier())


def read_clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the records lazily, so that only the columns a query uses are read and shuffled."""
    return clean_flights(read_low_cost_records(spark, data_dir))


def read_clean_flights_without_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the clean flights, dropping non-key string columns first so that deduplication avoids a sort."""
    records = read_low_cost_records(spark, data_dir)
    text_columns = [
        name
        for name, dtype in records.dtypes
        if dtype == "string" and name not in FLIGHT_KEY
    ]
    return clean_flights(records.drop(*text_columns))


def build_split_flights(
    workspace: Workspace, data_dir: str, *columns: str
) -> DataFrame:
    """Split the dated clean flights by year, selecting only the record ID, year, label and requested `columns`."""
    flights = with_route_and_age(
        read_clean_flights_without_text(workspace.spark, data_dir)
    ).select("record_id", "year", LABEL, *columns)
    return split_by_year(workspace.write_table(_MODELLING_ROWS, flights))


def build_modelling_table(workspace: Workspace, data_dir: str) -> DataFrame:
    """Write the clean flights with their year and all features except the historical rates."""
    flights = select_features(
        with_route_and_age(read_clean_flights(workspace.spark, data_dir)), "year"
    )
    return mark_unknown_hours(workspace.write_table(_MODELLING_ROWS, flights))


def build_feature_table(workspace: Workspace, data_dir: str) -> DataFrame:
    """Write the feature table and historical rates, skipping the pipeline's wide intermediate tables."""
    return store_features(
        workspace, split_by_year(build_modelling_table(workspace, data_dir))
    )


def train_and_save_model(
    workspace: Workspace,
    data_dir: str,
    model_name: str,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> tuple[Workspace, DelayModel | None]:
    """Build the features, then train and save one model. The model is None if the training set lacks a class."""
    training_set = TrainingSet.of(
        build_feature_table(workspace, data_dir), settings.n_tasks
    )
    if not training_set.has_both_classes:
        return workspace, None
    model = fit_model(model_name, training_set, settings)
    save_model(workspace, model)
    return workspace, model
