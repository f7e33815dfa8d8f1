"""Check iterative, approximate and randomized queries against brute force, since they have no SQL equivalent."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimwing.evaluation.bootstrap import bootstrap_model_comparison, poisson_counts
from claimwing.evaluation.monotone import fit_isotonic_calibration
from claimwing.evaluation.sigmoid import fit_sigmoid_calibration
from claimwing.operators.frames import create_small_dataframe
from claimwing.operators.sampling import random_key
from claimwing.queries import evaluation, records, sql, valuation
from claimwing.records.summaries import estimate_distinct_counts
from tests.helpers import (
    assert_same_rows,
    average_precision,
    compute_gaussian_kde,
    roc_auc,
    run_sql,
    session_settings,
)

SCORES_SCHEMA = "model string, split string, p_delay double, is_eligible int"


@pytest.fixture(params=["small_data", "awkward_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


def run_reference_query(data_dir, query_name):
    return run_sql(data_dir, sql.load_statement(query_name)).df()


def fit_reference_isotonic(model, scores, labels):
    """Fit isotonic regression by pooling adjacent violators one score at a time, using exact fractions."""
    steps = []
    for p in sorted(set(scores)):
        steps.append((p, p, int((scores == p).sum()), int(labels[scores == p].sum())))
        while len(steps) > 1 and Fraction(steps[-2][3], steps[-2][2]) >= Fraction(
            steps[-1][3], steps[-1][2]
        ):
            upper, lower = steps.pop(), steps.pop()
            steps.append((lower[0], upper[1], lower[2] + upper[2], lower[3] + upper[3]))
    return [
        (model, step_no, *step, step[3] / step[2])
        for step_no, step in enumerate(steps, start=1)
    ]


def test_isotonic_calibration_matches_reference(spark, data):
    scores_by_model = (
        run_reference_query(data, "labelled_scores")
        .query("split == 'val'")
        .groupby("model")
    )
    expected = [
        step
        for model, rows in scores_by_model
        for step in fit_reference_isotonic(model, rows.p_delay, rows.positive)
    ]
    assert_same_rows(evaluation.monotone_calibration(spark, data).collect(), expected)


def test_isotonic_calibration_merges_many_partitions_hierarchically(spark):
    rng = np.random.default_rng(5)
    scores = rng.random(16_000)
    labels = (rng.random(16_000) < scores).astype(int)
    scores_df = create_small_dataframe(
        spark,
        [("m", "val", *pair) for pair in zip(scores, labels, strict=True)],
        SCORES_SCHEMA,
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        assert_same_rows(
            fit_isotonic_calibration(scores_df).collect(),
            fit_reference_isotonic("m", scores, labels),
        )


def log_odds(scores):
    clipped = np.clip(scores, 0.000001, 0.999999)
    return np.log(clipped / (1 - clipped))


def assert_is_maximum_likelihood(fit, x, labels):
    residuals = labels - 1 / (1 + np.exp(-(fit.slope * x + fit.intercept)))
    assert (
        abs(residuals.mean()) < 1e-7
        and abs((residuals * (x - x.mean()) / x.std()).mean()) < 1e-7
    )


def test_sigmoid_calibration_maximizes_likelihood(spark, data):
    fits = {
        row.model: row for row in evaluation.sigmoid_calibration(spark, data).collect()
    }
    for model, rows in (
        run_reference_query(data, "labelled_scores")
        .assign(x=lambda pdf: log_odds(pdf.p_delay))
        .groupby("model")
    ):
        val, test = rows[rows.split == "val"], rows[rows.split == "test"]
        positives = val.x[val.positive == 1]
        negatives = val.x[val.positive == 0]
        if positives.min() < negatives.max() and negatives.min() < positives.max():
            fit, sign = fits.pop(model), 1 - 2 * test.positive
            assert_is_maximum_likelihood(fit, val.x, val.positive)
            losses = [
                np.logaddexp(0, sign * z).mean()
                for z in (test.x, fit.slope * test.x + fit.intercept)
            ]
            assert (fit.n_val, fit.n_test) == (len(val), len(test))
            assert [fit.test_log_loss_before, fit.test_log_loss_after] == pytest.approx(
                losses
            )
    assert not fits


@pytest.mark.parametrize("width", [0.4, 1e-7])
def test_sigmoid_calibration_converges_on_nearly_separable_or_low_variance_scores(
    spark, width
):
    scores = 0.55 + np.linspace(0, width, 400)
    labels = np.repeat([0, 1, 0, 1], [199, 1, 1, 199])
    scores_df = create_small_dataframe(
        spark,
        [("m", "val", *pair) for pair in zip(scores, labels, strict=True)],
        SCORES_SCHEMA,
    )
    (fit,) = fit_sigmoid_calibration(scores_df).collect()
    assert_is_maximum_likelihood(fit, log_odds(scores), labels)
    assert (fit.n_test, fit.test_log_loss_after) == (0, None)


def test_sigmoid_calibration_scales_to_many_models(spark):
    scores = [0.1, 0.3, 0.6, 0.8]
    labels = [0, 1, 0, 1]
    rows = [
        (f"m{i}", "val", *pair)
        for i in range(10_500)
        for pair in zip(scores, labels, strict=True)
    ]
    fits = fit_sigmoid_calibration(
        create_small_dataframe(spark, rows, SCORES_SCHEMA)
    ).collect()
    assert len(fits) == 10_500 and np.ptp([fit.slope for fit in fits]) < 1e-9
    assert_is_maximum_likelihood(fits[-1], log_odds(np.array(scores)), np.array(labels))


def test_bootstrap_counts_are_independent_poisson_draws():
    counts = poisson_counts(
        np.random.default_rng(0).integers(-(2**63), 2**63, 1000), np.arange(1000)
    )
    frequencies = np.bincount(counts.ravel())[:4] / counts.size
    assert frequencies == pytest.approx(np.exp(-1) / np.array([1, 1, 2, 6]), abs=0.002)
    assert np.abs(np.corrcoef(counts[:20]) - np.eye(20)).max() < 0.15


def test_bootstrap_matches_row_by_row_resampling(spark):
    rng = np.random.default_rng(5)
    labels = (rng.random(600) < 0.2).astype(int)
    continuous_scores = rng.random(600) + 0.2 * labels
    tied_scores = (rng.random(600) + 0.3 * labels).round() / 2
    models = {
        "smooth": (continuous_scores, labels),
        "twin": (continuous_scores, labels),
        "tied": (tied_scores, labels),
        "out": (tied_scores, 0 * labels),
    }
    rows = [
        (name, i // 2, p[i], y[i])
        for name, (p, y) in models.items()
        for i in range(600)
    ]
    scores_df = create_small_dataframe(
        spark, rows, "model string, flight_id bigint, p_delay double, is_eligible int"
    )
    keys = (
        scores_df.where("model = 'out'")
        .select(random_key("flight_id", 42, "bootstrap"))
        .toPandas()
        .iloc[:, 0]
    )
    counts = poisson_counts(keys.to_numpy(), np.arange(40))
    del models["out"]
    resampled_auc_pr = np.array(
        [
            [average_precision(y.repeat(c), p.repeat(c)) for c in counts]
            for p, y in models.values()
        ]
    )
    wins = resampled_auc_pr == resampled_auc_pr.max(axis=0)
    summary_stats = np.c_[
        np.percentile(resampled_auc_pr, [2.5, 97.5], axis=1).T,
        (wins / wins.sum(axis=0)).mean(axis=1),
    ].tolist()
    point_estimates = [average_precision(y, p) for p, y in models.values()]
    expected = [
        (name, 600, point_estimates[i], 40, *summary_stats[i])
        for i, name in enumerate(models)
    ]
    assert_same_rows(
        bootstrap_model_comparison(scores_df.repartition(5), n_draws=40).collect(),
        expected,
    )


def test_model_comparison_win_shares_sum_to_one(spark, data):
    candidate_models = (
        run_reference_query(data, "labelled_scores")
        .query("split == 'test' and positive == 1")
        .model
    )
    actual = evaluation.model_choice_confidence(spark, data).toPandas()
    assert set(actual.model) == set(candidate_models) and (actual.n_draws == 1000).all()
    assert (
        actual.win_share.sum() == pytest.approx(min(len(actual), 1))
        and (actual.auc_pr_low <= actual.auc_pr_high).all()
    )


def test_approx_auc_is_within_tolerance(spark, data):
    estimates = {
        (row.model, row.airline_code): row
        for row in evaluation.approx_curve_areas(spark, data).collect()
    }
    for group_key, rows in (
        run_reference_query(data, "labelled_scores")
        .query("split == 'test'")
        .groupby(["model", "airline_code"])
    ):
        if rows.positive.nunique() == 2:
            estimate = estimates.pop(group_key)
            assert (estimate.n_rows, estimate.n_positive) == (
                len(rows),
                rows.positive.sum(),
            )
            assert estimate.auc_roc == pytest.approx(
                roc_auc(rows.positive, rows.p_delay), abs=0.005
            )
            assert estimate.auc_pr == pytest.approx(
                average_precision(rows.positive, rows.p_delay), abs=0.005
            )
    assert not estimates


def test_approx_delay_quantiles_are_within_rank_error_bound(spark, data):
    estimates = {
        row.origin: row for row in records.approx_delay_quantiles(spark, data).collect()
    }
    valid_flights = run_reference_query(data, "keyed_records").query(
        "cancelled != 1 and -360 <= delay_minutes <= 1440"
    )
    for origin, rows in valid_flights.groupby("origin"):
        estimate = estimates.pop(origin)
        delays = rows.delay_minutes
        assert (estimate.n_flights, estimate.mean_delay) == (
            len(delays),
            pytest.approx(delays.mean()),
        )
        for q, value in (
            (0.5, estimate.median_delay),
            (0.95, estimate.p95_delay),
            (0.99, estimate.p99_delay),
        ):
            ranks = np.flatnonzero(np.sort(delays) == value) + 1
            assert np.abs(ranks - q * len(delays)).min() <= 0.001 * len(delays) + 1
    assert not estimates


def test_approx_distinct_counts_are_exact_at_low_cardinality(spark, data):
    exact_counts_sql = f"""
        SELECT airline_code, coalesce(year::VARCHAR, 'ALL'), count(*),
            count(DISTINCT (upper(origin), upper(destination))),
            count(DISTINCT (origin, destination, flight_date, sched_dep_hhmm, flight_number))
        FROM (SELECT *, year(flight_date) AS year FROM ({sql.load_statement("keyed_records")}))
        WHERE airline_code || origin || destination || year IS NOT NULL
        GROUP BY airline_code, ROLLUP (year)"""
    assert_same_rows(
        records.approx_distinct_counts(spark, data).collect(),
        run_sql(data, exact_counts_sql).fetchall(),
    )


def test_high_cardinality_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    constants = {
        "airline_code": "WN",
        "destination": "B",
        "flight_date": "2020-01-01",
        "sched_dep_hhmm": 1,
    }
    unique_columns = {
        "origin": F.col("id").cast("string"),
        "flight_number": F.col("id").cast("int"),
    }
    flights_df = spark.range(150_000, numPartitions=1).withColumns(
        {k: F.lit(v) for k, v in constants.items()} | unique_columns
    )
    counts_df, counts_with_duplicates_df = (
        estimate_distinct_counts(df)
        for df in (flights_df, flights_df.union(flights_df).repartition(5))
    )
    assert counts_df.first().approx_flights == pytest.approx(150_000, rel=0.05)
    assert_same_rows(
        counts_df.drop("n_records").collect(),
        counts_with_duplicates_df.drop("n_records").collect(),
    )


def test_value_density_matches_gaussian_kde(spark, data):
    actual = valuation.value_density(spark, data).toPandas().sort_values("point")
    values_by_model = (
        run_reference_query(data, "priced_scores")
        .query("has_distance")
        .groupby("model")
        .value
    )
    assert set(actual.model) == {
        model for model, model_values in values_by_model if model_values.nunique() > 1
    }
    for model, curve in actual.groupby("model"):
        model_values = values_by_model.get_group(model)
        exact_density = compute_gaussian_kde(model_values, 500)
        assert curve.ev.tolist() == pytest.approx(
            np.linspace(model_values.min(), model_values.max(), 500)
        )
        assert (
            np.abs(curve.density - exact_density).max() <= 0.005 * exact_density.max()
        )


def test_route_value_uncertainty_matches_monte_carlo_reference(spark, data):
    rng, n = np.random.default_rng(99), 200_000
    probability_errors = rng.normal(0, 0.02, n)
    approval_rates = 1 - rng.uniform(0.15, 0.50, n)
    costs = rng.normal(25, 5, n).clip(5, 60)
    costs += rng.normal(8, 1.5, n).clip(4, 16) * rng.normal(8.87, 2, n).clip(5, 20)
    actual = {
        (row.model, row.route): row
        for row in valuation.route_value_uncertainty(spark, data).collect()
    }
    for route in run_reference_query(data, "route_breakeven").itertuples():
        row = actual.pop((route.model, route.route))
        values = (
            (route.mean_p + probability_errors).clip(0, 1)
            * route.compensation_eur
            * approval_rates
            - route.ticket_price_eur
            - costs
        )
        assert (row.n_draws, row.mean_p) == (10_000, pytest.approx(route.mean_p))
        assert row.mean_ev == pytest.approx(values.mean(), abs=2)
        assert row.pct_profitable == pytest.approx(100 * (values > 0).mean(), abs=2)
        assert row[-4:] == pytest.approx(
            np.percentile(values, [2.5, 5, 95, 97.5]), abs=4
        )
    assert not actual
