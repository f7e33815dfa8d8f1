"""Backtest yearly retraining to measure how quickly model performance degrades."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwing.config import LABEL, TEST, TRAIN
from claimwing.evaluation.curves import compute_ranking_metrics
from claimwing.features.rates import HistoricalRates, build_rate_table
from claimwing.features.split import count_flights_by_year, in_split
from claimwing.models.logistic import Logistic
from claimwing.models.settings import LogisticSettings
from claimwing.models.training_set import TrainingSet
from claimwing.operators.frames import create_small_dataframe, union_all
from claimwing.session import materialize, run_concurrently

BACKTEST_SCHEMA = (
    "trained_through int, test_year int, n_train bigint, n_inputs int, n_test bigint, n_positive bigint, "
    "mean_route_rate double, auc_roc double, auc_pr double"
)


def retraining_backtest(flights: DataFrame, settings: LogisticSettings) -> DataFrame:
    """Fit historical rates, an encoder and a logistic model through each cutoff year, and evaluate on each later year.

    Every year except the last is used as a cutoff. `flights` must be materialized and contain `year` and all features
    except the historical rates.
    """
    spark = flights.sparkSession
    years = sorted(count_flights_by_year(flights).keys() - {None})
    jobs = {
        year: partial(
            _backtest_cutoff_year, flights.dropna(subset="year"), year, settings
        )
        for year in years[:-1]
    }
    return union_all(
        [
            create_small_dataframe(spark, [], BACKTEST_SCHEMA),
            *run_concurrently(spark, jobs).values(),
        ]
    )


def _backtest_cutoff_year(
    flights: DataFrame, through: int, settings: LogisticSettings
) -> DataFrame:
    flights = flights.withColumn(
        "split", F.when(F.col("year") <= through, TRAIN).otherwise(TEST)
    )
    features_df = HistoricalRates.of(
        materialize(build_rate_table(flights.filter(in_split(TRAIN))))
    ).attach(flights)
    training_set = TrainingSet.of(materialize(features_df.filter(in_split(TRAIN))))
    test_df = features_df.filter(in_split(TEST))
    metrics_df = test_df.groupBy("year").agg(
        F.count("*").alias("n_test"),
        F.sum(LABEL).alias("n_positive"),
        F.avg("route_delay_rate").alias("mean_route_rate"),
    )
    if training_set.has_both_classes:
        scored_df = Logistic.fit(training_set, settings).score(
            training_set.encoder.encode(test_df)
        )
        auc_df = compute_ranking_metrics(
            materialize(scored_df.select("year", LABEL, "p_delay")), ["year"]
        )
        metrics_df = metrics_df.join(auc_df.select("year", "auc_roc", "auc_pr"), "year")
    else:
        metrics_df = metrics_df.withColumns(
            dict.fromkeys(("auc_roc", "auc_pr"), F.lit(None).cast("double"))
        )
    training_metadata = {
        "trained_through": F.lit(through),
        "n_train": F.lit(training_set.n_rows),
        "n_inputs": F.lit(training_set.n_inputs),
    }
    return metrics_df.withColumns(training_metadata).withColumnRenamed(
        "year", "test_year"
    )
