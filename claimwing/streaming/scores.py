"""Streaming jobs for scoring, fare alerts and model monitoring. Each returns a writer; the caller sets the trigger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from claimwing.config import DEFAULT_THRESHOLD
from claimwing.evaluation.scores import has_outcome, has_valid_score
from claimwing.evaluation.thresholds import confusion_counts
from claimwing.functions.calendar import week_start
from claimwing.functions.claims import DEFAULT_ASSUMPTIONS, CostAssumptions, is_eligible
from claimwing.models.settings import LOGISTIC
from claimwing.models.store import load_model
from claimwing.operators.lookup import Lookup
from claimwing.plans.score import filing_scorer
from claimwing.sources.monthly_table import MonthlyTable
from claimwing.sources.workspace import Workspace
from claimwing.streaming.feeds import for_each_batch
from claimwing.valuation.fares import build_fare_alerts, build_fare_watchlist
from claimwing.valuation.flights import can_be_valued

STREAMED_SCORES = "streamed_scores"
FARE_WATCHLIST = "fare_watchlist"
FARE_ALERTS = "fare_alerts"
WEEKLY_MODEL_QUALITY = "weekly_model_quality"


def score_arriving_filings(
    workspace: Workspace, filings: DataFrame, model_name: str = LOGISTIC
) -> DataStreamWriter:
    """Append each filing's score exactly once, using a saved model and the stored rates."""
    score_filings = filing_scorer(workspace, load_model(workspace, model_name))
    table = MonthlyTable(workspace, STREAMED_SCORES, "received_at")

    def append_batch(batch_df: DataFrame) -> None:
        scored_df = score_filings(batch_df).withColumn(
            "flagged", F.col("p_delay") >= DEFAULT_THRESHOLD
        )
        table.append_new(scored_df, ["update_id"])

    return for_each_batch(workspace, STREAMED_SCORES, filings, append_batch)


def write_fare_alerts(
    workspace: Workspace,
    quotes_df: DataFrame,
    scores: DataFrame,
    assumptions: CostAssumptions = DEFAULT_ASSUMPTIONS,
) -> DataStreamWriter:
    """Append an alert exactly once per quote and model with positive expected value, based on the static `scores`."""
    watchlist_df = build_fare_watchlist(scores.filter(can_be_valued()), assumptions)
    watchlist = Lookup.measure(workspace.write_table(FARE_WATCHLIST, watchlist_df))
    table = MonthlyTable(workspace, FARE_ALERTS, "quoted_at")

    def append_batch(batch_df: DataFrame) -> None:
        table.append_new(
            build_fare_alerts(batch_df, watchlist, assumptions), ["quote_id", "model"]
        )

    return for_each_batch(workspace, FARE_ALERTS, quotes_df, append_batch)


def monitor_models(workspace: Workspace, scores: DataFrame) -> DataStreamWriter:
    """Maintain the confusion matrix, mean score and observed rate, with one state row per model and week."""
    is_valid = has_valid_score() & has_outcome()
    p_delay = F.when(is_valid, F.col("p_delay"))
    is_positive = F.when(is_valid, is_eligible(F.col("delay_minutes")))
    keys = ["model", "week_start"]
    weekly_metrics_df = (
        scores.filter(F.col("flight_date").isNotNull())
        .withColumn("week_start", week_start("flight_date"))
        .groupBy(*keys)
        .agg(
            F.count_if(~is_valid).alias("n_unusable"),
            *confusion_counts(p_delay >= DEFAULT_THRESHOLD, is_positive),
            F.avg(p_delay).alias("mean_p"),
            F.avg(is_positive.cast("int")).alias("observed_rate"),
        )
    )
    table = MonthlyTable(workspace, WEEKLY_MODEL_QUALITY, "week_start")
    return for_each_batch(
        workspace,
        WEEKLY_MODEL_QUALITY,
        weekly_metrics_df,
        lambda batch_df: table.merge(batch_df, keys),
    )
