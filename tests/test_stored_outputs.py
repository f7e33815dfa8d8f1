"""Tests for query side effects: persisted outputs, warnings and errors."""

from __future__ import annotations

import pytest
from claimwing.errors import InvalidInputError
from claimwing.models.settings import LOGISTIC
from claimwing.models.store import load_model
from claimwing.plans.features import FEATURES, SPLIT_STATISTICS
from claimwing.queries import models, records, valuation
from claimwing.valuation.flights import with_expected_value
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    average_precision,
    make_input_df,
    run_sql,
    score,
    storing_in,
)


@pytest.fixture(autouse=True)
def named_workspace(workspace):
    with storing_in(workspace):
        yield


def test_rejected_records_are_quarantined(spark, workspace, tiny_data):
    columns = records.rejected_flights(spark, tiny_data).columns
    assert_matches_sql(
        workspace.read_table(records.REJECTED_FLIGHTS).select(columns),
        tiny_data,
        "rejected_flights",
    )


def test_every_test_score_is_either_valued_or_quarantined(
    spark, workspace, awkward_data
):
    valued_df = valuation.flight_expected_value(spark, awkward_data).select("score_id")
    quarantined_df = workspace.read_table(valuation.INVALID_SCORES)
    assert {row.reason for row in quarantined_df.collect()} == {
        "invalid_probability",
        "negative_distance",
    }
    expected = run_sql(
        awkward_data, "SELECT score_id FROM flight_scores WHERE split = 'test'"
    ).fetchall()
    assert_same_rows(
        valued_df.union(quarantined_df.select("score_id")).collect(), expected
    )


def test_route_sensitivity_report_is_rounded_to_cents(spark, workspace, small_data):
    sort_cols = ["model", "route", "parameter", "point"]
    result_pdf = (
        valuation.route_sensitivity(spark, small_data).orderBy(*sort_cols).toPandas()
    )
    report_pdf = (
        workspace.read_csv(valuation.ROUTE_SENSITIVITY).orderBy(*sort_cols).toPandas()
    )
    assert len(result_pdf) and report_pdf.drop(columns="ev").equals(
        result_pdf.drop(columns="ev")
    )
    assert (
        report_pdf.ev.equals(report_pdf.ev.round(2))
        and (report_pdf.ev - result_pdf.ev).abs().max() < 0.00501
    )


def test_logs_warning_for_airports_without_coordinates(spark, small_data, caplog):
    missing_pdf = (
        records.missing_airports(spark, small_data).toPandas().sort_values("rank_no")
    )
    assert missing_pdf.role.nunique() == 2
    for role, codes in missing_pdf.groupby("role").code:
        assert (
            f"{len(codes)} {role} codes have no coordinates, beginning with {sorted(codes[:10])}"
            in caplog.text
        )


def test_tuned_logistic_model_is_saved(spark, workspace, small_data):
    (best_trial,) = (
        models.tune_logistic_penalty(spark, small_data).where("is_best").collect()
    )
    val_pdf = (
        load_model(workspace, LOGISTIC)
        .score(workspace.read_table(FEATURES).where("split = 'val'"))
        .toPandas()
    )
    assert average_precision(val_pdf.is_eligible, val_pdf.p_delay) == pytest.approx(
        best_trial.val_auc_pr
    )


@pytest.mark.parametrize(
    "fault", [{"p_delay": 1.5}, {"p_delay": -0.1}, {"distance_km": -1.0}]
)
def test_invalid_flight_gets_null_expected_value_and_raises_in_strict_mode(
    spark, fault
):
    scores_df = make_input_df(spark, "flight_scores", [score(1), score(2, **fault)])
    assert [
        row.ev is None
        for row in with_expected_value(scores_df).orderBy("score_id").collect()
    ] == [False, True]
    assert (
        with_expected_value(scores_df.where("score_id = 1"), strict=True).count() == 1
    )
    with pytest.raises(InvalidInputError, match="cannot be valued"):
        with_expected_value(scores_df, strict=True)
