"""Queries that evaluate models from their logged scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwing.config import MIN_ROUTE_FLIGHTS, TEST, VAL
from claimwing.evaluation import (
    bootstrap,
    calibration,
    curves,
    estimates,
    monotone,
    scores,
    sigmoid,
    thresholds,
)
from claimwing.features.split import in_split
from claimwing.models.store import COMPARISON_REPORT
from claimwing.plans.evaluate import CARRIER_RATES, OPTIMAL_THRESHOLD
from claimwing.session import materialize
from claimwing.sources.tables import read_table
from claimwing.sources.workspace import Workspace


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models on the test split by exact ranking, threshold and loss metrics, best model first."""
    comparison_df = thresholds.compare_models(
        _build_score_curve(spark, data_dir, TEST)
    ).drop("n_positive")
    return Workspace.for_query(spark).write_report(
        COMPARISON_REPORT, comparison_df, ["rank_no"]
    )


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on each model's exact ROC curve."""
    return curves.compute_roc_points(_build_score_curve(spark, data_dir, TEST))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and F1 at every threshold, flagging the optimum on the test split."""
    return thresholds.threshold_sweep(
        materialize(_build_score_curve(spark, data_dir, TEST))
    )


def curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trapezoidal AUC of each model's plotted curves, with the base rate as a baseline."""
    return curves.compute_curve_areas(_build_score_curve(spark, data_dir, TEST))


def optimal_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the thresholds that maximise each model's F1, precision and recall on the validation split."""
    thresholds_df = thresholds.optimal_thresholds(
        _build_score_curve(spark, data_dir, VAL)
    )
    return Workspace.for_query(spark).write_report(
        OPTIMAL_THRESHOLD, thresholds_df, ["model", "metric"]
    )


def tuned_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's test confusion matrix at the threshold tuned on its validation scores."""
    return thresholds.tuned_confusion(
        _build_score_curve(spark, data_dir, VAL),
        _read_labelled_scores(spark, data_dir).filter(in_split(TEST)),
    )


def carrier_observed_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier's observed delay rate with its mean score to detect rank reversals."""
    carrier_rates_df = scores.compare_carrier_rankings(
        _read_labelled_scores(spark, data_dir).filter(in_split(TEST))
    )
    order_by = [F.desc("observed_pct"), "model", "airline_code"]
    return Workspace.for_query(spark).write_sorted(
        CARRIER_RATES, carrier_rates_df, order_by
    )


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each model's scores per split, and count the invalid ones."""
    return scores.summarise_scores(
        read_table(spark, data_dir, "flight_scores"), ["model", "split"]
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much the scores overestimate the observed rate of long delays in each score bin."""
    return calibration.build_calibration_table(_read_labelled_scores(spark, data_dir))


def segment_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ranking metrics per route, since tickets are chosen within a route."""
    route_scores_df = _read_labelled_scores(spark, data_dir).filter(
        in_split(TEST) & F.col("route").isNotNull()
    )
    return curves.compute_ranking_metrics(route_scores_df, ["model", "route"]).filter(
        F.col("n_rows") >= MIN_ROUTE_FLIGHTS
    )


def approx_curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC and average precision per carrier, to within 0.005."""
    carrier_scores_df = _read_labelled_scores(spark, data_dir).filter(
        in_split(TEST) & F.col("airline_code").isNotNull()
    )
    return estimates.estimate_ranking_metrics(
        carrier_scores_df, ["model", "airline_code"], "score_id"
    )


def sigmoid_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sigmoid calibration (Platt scaling) per model on the validation split and evaluate it on the test split."""
    return sigmoid.fit_sigmoid_calibration(_read_labelled_scores(spark, data_dir))


def monotone_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic calibration that maps each model's validation scores to the observed rates."""
    return monotone.fit_isotonic_calibration(
        _read_labelled_scores(spark, data_dir).filter(in_split(VAL))
    )


def model_choice_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate model selection confidence from each model's win rate on bootstrap samples of the test flights."""
    return bootstrap.bootstrap_model_comparison(
        _read_labelled_scores(spark, data_dir).filter(in_split(TEST))
    )


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.get_labelled_scores(read_table(spark, data_dir, "flight_scores"))


def _build_score_curve(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    return curves.build_score_curve(
        _read_labelled_scores(spark, data_dir).filter(in_split(split)), ["model"]
    )
