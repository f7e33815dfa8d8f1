"""Queries that build and profile the modelling table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from claimwing.config import LABEL, SPLITS, TEST, TRAIN
from claimwing.features import drift, encoding, rates, split
from claimwing.features.columns import RATE_FEATURES
from claimwing.features.split import in_split
from claimwing.models import explain
from claimwing.operators.frames import collect_bounded, create_small_dataframe
from claimwing.plans import features
from claimwing.plans.clean import store_clean
from claimwing.queries.inputs import (
    read_clean_flights_without_text,
    build_feature_table,
    read_low_cost_records,
    build_split_flights,
)
from claimwing.session import materialize
from claimwing.sources.workspace import Workspace

logger = logging.getLogger(__name__)


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the modelling table, split by year, with delay rates computed from the training years only."""
    workspace = Workspace.for_query(spark)
    store_clean(workspace, read_low_cost_records(spark, data_dir))
    return features.build_features(workspace)


def split_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and positive rate of the training, validation and test sets."""
    workspace = Workspace.for_query(spark)
    return workspace.write_report(
        features.SPLIT_STATISTICS,
        split.compute_split_statistics(build_split_flights(workspace, data_dir)),
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the clean flights 70/15/15, stratified by label."""
    flights = split.split_stratified(
        materialize(
            read_clean_flights_without_text(spark, data_dir).select("record_id", LABEL)
        )
    )
    for row in collect_bounded(
        split.compute_split_statistics(flights), len(SPLITS), "splits"
    ):
        logger.info(
            "%s has %d flights, %s%% of them eligible.",
            row.split,
            row.n_samples,
            row.positive_rate_pct,
        )
    return flights


def historical_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training-set delay rates per carrier, origin, destination and route for later scoring."""
    workspace = Workspace.for_query(spark)
    stored_rates = rates.store_rates(
        workspace, build_split_flights(workspace, data_dir, *RATE_FEATURES)
    )
    return stored_rates.drop("global_rate")


def rate_fallback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flights that fall back to the global rate because their key was rare or unseen in training."""
    return rates.compute_fallback_coverage(
        build_split_flights(Workspace.for_query(spark), data_dir, *RATE_FEATURES)
    )


def rate_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure target leakage in the historical rates on the training rows used to compute them."""
    return rates.measure_target_leakage(
        build_split_flights(
            Workspace.for_query(spark), data_dir, *RATE_FEATURES
        ).filter(in_split(TRAIN))
    )


def walk_forward_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare historical route delay rates with the global rate using monthly walk-forward validation."""
    return rates.run_walk_forward_validation(
        read_clean_flights_without_text(spark, data_dir)
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weights that correct for class imbalance in the training set."""
    return split.class_weights(
        build_split_flights(Workspace.for_query(spark), data_dir).filter(
            in_split(TRAIN)
        )
    )


def preprocessing_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the imputation value, centre and scale of each numeric feature on the training set."""
    train_df = build_feature_table(Workspace.for_query(spark), data_dir).filter(
        in_split(TRAIN)
    )
    return create_small_dataframe(
        spark, encoding.fit_scalings(train_df), encoding.SCALING_SCHEMA
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit imputation, scaling and categorical encoding on the training set and apply them to all flights."""
    flights = build_feature_table(Workspace.for_query(spark), data_dir)
    return encoding.feature_matrix(flights, flights.filter(in_split(TRAIN)))


def explanation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of at most 1,000 test flights for model explanations."""
    display_columns = ("airline_code", "route", "month")
    test_df = build_split_flights(
        Workspace.for_query(spark), data_dir, *display_columns
    ).filter(in_split(TEST))
    return explain.explanation_sample(test_df).select(
        "record_id", *display_columns, LABEL
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift from the training set to the validation and test sets."""
    return drift.compute_feature_drift(
        build_feature_table(Workspace.for_query(spark), data_dir)
    )
