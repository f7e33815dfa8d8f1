"""Queries that train, apply and explain the delay models."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwing.config import LABEL, TEST, VAL
from claimwing.features.split import in_split
from claimwing.models import backtest, explain
from claimwing.models.settings import (
    BOOSTED_EARLY_STOP,
    BOOSTED_FULL,
    DEFAULT_SETTINGS,
    FOREST,
    LOGISTIC,
    ModelSettings,
)
from claimwing.models.store import DelayModel, save_model
from claimwing.models.training import fit_model, tune_logistic
from claimwing.models.training_set import TrainingSet
from claimwing.operators.frames import create_small_dataframe
from claimwing.plans import evaluate, score, stages, train, value
from claimwing.plans import explain as explanation
from claimwing.plans.features import FEATURES
from claimwing.queries.inputs import (
    build_feature_table,
    read_raw_records,
    build_modelling_table,
    train_and_save_model,
)
from claimwing.session import run_concurrently
from claimwing.sources.tables import read_table
from claimwing.sources.workspace import Workspace

_SCORES_SCHEMA = f"record_id bigint, split string, {LABEL} int, p_delay double"


def run_all_stages(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run all seven stages, from ingestion to the value report, and return each stage's output row count."""
    run = stages.Run(
        data_dir, "flights", read_table(spark, data_dir, "carriers"), models=settings
    )
    return stages.run_all(Workspace.for_query(spark), run)


def train_models(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train and save the four classifiers."""
    workspace = Workspace.for_query(spark)
    build_feature_table(workspace, data_dir)
    return train.train_models(workspace, settings)


def evaluate_models(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the four models on the test set, select the best and tune its threshold on the validation set."""
    return evaluate.evaluate_models(
        _prepare_trained_workspace(spark, data_dir, settings)
    )


def claim_value_report(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the expected value of a ticket on each test flight using the best model."""
    return value.claim_value_report(
        _prepare_evaluated_workspace(spark, data_dir, settings)
    )


def score_new_flights(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score new flight records with the best model and the stored rates."""
    updates = read_raw_records(spark, data_dir, "flight_updates")
    return score.score_new_flights(
        _prepare_evaluated_workspace(spark, data_dir, settings), updates
    ).drop("received_at")


def train_logistic(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train the class-balanced logistic regression and score the held-out flights."""
    return _score_held_out(
        *train_and_save_model(Workspace.for_query(spark), data_dir, LOGISTIC, settings)
    )


def train_random_forest(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train the class-balanced random forest and score the held-out flights."""
    return _score_held_out(
        *train_and_save_model(Workspace.for_query(spark), data_dir, FOREST, settings)
    )


def train_boosted_early_stop(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train gradient-boosted trees with early stopping on the validation set and score the held-out flights."""
    workspace, model = train_and_save_model(
        Workspace.for_query(spark), data_dir, BOOSTED_EARLY_STOP, settings
    )
    return _score_held_out(workspace, model).withColumn(
        "n_trees", F.lit(model.classifier.n_trees if model else 0)
    )


def train_boosted_full(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train all 500 gradient-boosted trees without early stopping and score the held-out flights."""
    return _score_held_out(
        *train_and_save_model(
            Workspace.for_query(spark), data_dir, BOOSTED_FULL, settings
        )
    )


def tune_logistic_penalty(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Tune the logistic model's regularisation on the validation set and save the best model."""
    workspace = Workspace.for_query(spark)
    candidates, best_model = tune_logistic(
        TrainingSet.of(build_feature_table(workspace, data_dir)),
        settings=settings.logistic,
    )
    if best_model:
        save_model(workspace, best_model)
    return candidates


def feature_importance(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the 20 most important features for the logistic regression and random forest models."""
    training_set = TrainingSet.of(
        build_feature_table(Workspace.for_query(spark), data_dir), settings.n_tasks
    )
    fit_jobs = {
        name: partial(fit_model, name, training_set, settings)
        for name in (LOGISTIC, FOREST)
        if training_set.has_both_classes
    }
    return explain.top_inputs(spark, list(run_concurrently(spark, fit_jobs).values()))


def linear_attribution(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise each feature's contribution to the logistic model's test predictions."""
    workspace, model = train_and_save_model(
        Workspace.for_query(spark), data_dir, LOGISTIC, settings
    )
    if model is None:
        return create_small_dataframe(spark, [], explain.LINEAR_ATTRIBUTION_SCHEMA)
    return explain.linear_attribution(model, _read_test_features(workspace))


def tree_attribution(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the early-stopped model's per-feature Shapley values, in log-odds, for each sampled test flight."""
    workspace, model = train_and_save_model(
        Workspace.for_query(spark), data_dir, BOOSTED_EARLY_STOP, settings
    )
    if model is None:
        return create_small_dataframe(spark, [], explain.TREE_ATTRIBUTION_SCHEMA)
    return explain.tree_attribution(
        model, explain.explanation_sample(_read_test_features(workspace))
    )


def shuffled_feature_loss(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute permutation feature importance for the random forest on the test set."""
    workspace, model = train_and_save_model(
        Workspace.for_query(spark), data_dir, FOREST, settings
    )
    if model is None:
        return create_small_dataframe(spark, [], explain.SHUFFLED_LOSS_SCHEMA)
    return explain.shuffled_feature_loss(model, _read_test_features(workspace))


def explain_best_model(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Explain the best model's test scores and return the top contributing feature for each flight."""
    return explanation.explain_best_model(
        _prepare_evaluated_workspace(spark, data_dir, settings)
    )


def retraining_backtest(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Refit the rates and the logistic model year by year, and evaluate each fit on every later year."""
    return backtest.retraining_backtest(
        build_modelling_table(Workspace.for_query(spark), data_dir), settings.logistic
    )


def _prepare_trained_workspace(
    spark: SparkSession, data_dir: str, settings: ModelSettings
) -> Workspace:
    workspace = Workspace.for_query(spark)
    train.store_models(
        workspace,
        TrainingSet.of(build_feature_table(workspace, data_dir), settings.n_tasks),
        settings,
    )
    return workspace


def _prepare_evaluated_workspace(
    spark: SparkSession, data_dir: str, settings: ModelSettings
) -> Workspace:
    workspace = _prepare_trained_workspace(spark, data_dir, settings)
    evaluate.compare_saved_models(workspace)
    return workspace


def _read_test_features(workspace: Workspace) -> DataFrame:
    return workspace.read_table(FEATURES).filter(in_split(TEST))


def _score_held_out(workspace: Workspace, model: DelayModel | None) -> DataFrame:
    empty_scores = create_small_dataframe(workspace.spark, [], _SCORES_SCHEMA)
    held_out = workspace.read_table(FEATURES).filter(in_split(VAL, TEST))
    return model.score(held_out).select(empty_scores.columns) if model else empty_scores
