"""End-to-end tests for the model training queries, using small ensembles."""

from __future__ import annotations

from functools import partial
from random import Random

import numpy as np
import pandas as pd
import pytest

from claimwing.models.settings import BoostingSettings, ForestSettings, ModelSettings
from claimwing.queries import models, sql, streams
from tests.awkward_data import generate_edge_case_tables
from tests.helpers import make_flight, run_sql, run_concurrently, write_input_tables

SMALL_MODEL_SETTINGS = ModelSettings(
    forest=ForestSettings(n_trees=20), boosting=BoostingSettings(12, 3, patience=6)
)

# Maps each model name to its standalone training query.
TRAINERS = {
    "logistic_regression": "train_logistic",
    "random_forest": "train_random_forest",
    "boosted_early_stop": "train_boosted_early_stop",
    "boosted_full": "train_boosted_full",
}
SINGLE_MODEL_QUERIES = (
    "feature_importance",
    "linear_attribution",
    "tree_attribution",
    "shuffled_feature_loss",
)
MULTI_MODEL_QUERIES = (
    "train_models",
    "evaluate_models",
    "claim_value_report",
    "score_new_flights",
    "explain_best_model",
)


def fetch(spark, data_dir, name):
    return getattr(models, name)(spark, data_dir, SMALL_MODEL_SETTINGS).toPandas()


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    """Write the edge-case tables plus regular flights whose long delays are concentrated in the evening."""
    rng = Random(3)
    tables = generate_edge_case_tables()
    for record_id in range(100_000, 104_000):
        hour = rng.randrange(24)
        flight_date = (
            f"{rng.choice([2016, 2018, 2019, 2020, 2023])}-03-1{rng.randrange(9)}"
        )
        delay = 240.0 if rng.random() < (0.6 if hour > 17 else 0.03) else 5.0
        tables["flights"].append(
            make_flight(
                record_id, fl_date=flight_date, crs_dep_time=100 * hour, arr_delay=delay
            )
        )
    return write_input_tables(tmp_path_factory.mktemp("evening_delays"), **tables)


@pytest.fixture(scope="module")
def result(spark, data):
    jobs = {
        name: partial(fetch, spark, data, name)
        for name in (*MULTI_MODEL_QUERIES, *SINGLE_MODEL_QUERIES)
    }
    jobs |= {
        name: partial(fetch, spark, data, name)
        for name in (*TRAINERS.values(), "retraining_backtest")
    }
    futures = run_concurrently(
        jobs | {"stream": lambda: streams.stream_score_flights(spark, data).toPandas()}
    )
    return lambda name: futures[name].result()


@pytest.fixture(scope="module")
def matrix(data):
    return (
        run_sql(data, sql.load_statement("feature_matrix"))
        .df()
        .set_index("record_id")
        .sort_index()
    )


def get_test_scores(result, model_name):
    return (
        result(TRAINERS[model_name])
        .query("split == 'test'")
        .set_index("record_id")
        .sort_index()
    )


def test_claim_value_report_uses_best_model(result):
    (best_model,) = result("evaluate_models").query("is_best").model
    report = result("claim_value_report").set_index("record_id").sort_index()
    assert set(report.model) == set(result("score_new_flights").model) == {best_model}
    assert report.p_delay.to_dict() == pytest.approx(
        get_test_scores(result, best_model).p_delay.to_dict(), abs=1e-4
    )
    rows_with_ev = report.dropna(subset="ev")
    expected = (
        0.7 * rows_with_ev.p_delay * rows_with_ev.compensation_eur
        - rows_with_ev.ticket_price_eur
        - 95.96
    )
    assert (
        0 < len(rows_with_ev) < len(report)
        and (rows_with_ev.ev - expected).abs().max() <= 0.005
    )


@pytest.mark.parametrize("name", ["score_new_flights", "stream"])
def test_each_scorable_update_is_scored_exactly_once(result, data, name):
    scorable_updates_sql = """
        SELECT DISTINCT update_id FROM flight_updates
        WHERE airline_code IN ('WN', 'NK', 'F9', 'G4') AND origin || dest IS NOT NULL AND (distance < 0) IS NOT TRUE"""
    assert sorted(result(name).update_id) == sorted(
        run_sql(data, scorable_updates_sql).df().update_id
    )
    assert result(name).p_delay.between(0, 1).all()


def test_all_explanations_rank_departure_time_features_first(result):
    departure_time_features = {"hour", "departure_hour_bin", "departure_hour_bin=noche"}
    assert (
        set(result("feature_importance").query("rank_no == 1").feature)
        <= departure_time_features
    )
    assert len(result("feature_importance")) == 40
    assert (
        result("linear_attribution").set_index("feature").mean_abs_attribution.idxmax()
        in departure_time_features
    )
    assert (
        result("tree_attribution").groupby("feature").contribution.std().idxmax()
        in departure_time_features
    )
    assert (
        result("shuffled_feature_loss").set_index("feature").loss.idxmax()
        in departure_time_features
    )


def test_best_model_explanations_cover_all_test_flights(result):
    explanations = result("explain_best_model").set_index("record_id").sort_index()
    report = result("claim_value_report").set_index("record_id").sort_index()
    assert explanations.p_delay.to_dict() == pytest.approx(
        report.p_delay.to_dict(), abs=1e-4
    )
    assert (
        set(explanations.model) == set(report.model)
        and "hour" in explanations.main_feature.mode()[0]
    )


def test_no_models_are_trained_without_positive_training_labels(spark, tmp_path):
    on_time_flights = [
        make_flight(i, fl_date=f"{2019 + i % 5}-05-03") for i in range(20)
    ]
    data = write_input_tables(
        tmp_path,
        flights=[
            *on_time_flights,
            make_flight(99, fl_date="2023-05-03", arr_delay=300.0),
        ],
    )
    query_names = (
        "train_models",
        "train_boosted_early_stop",
        "tune_logistic_penalty",
        *SINGLE_MODEL_QUERIES,
    )
    futures = run_concurrently(
        {name: partial(fetch, spark, data, name) for name in query_names}
    )
    summary = futures.pop("train_models").result()
    assert summary.trained.tolist() == [False] * 4 and summary.test_auc_roc.isna().all()
    assert all(future.result().empty for future in futures.values())
