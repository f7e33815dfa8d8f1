"""Sigmoid calibration (Platt scaling): a slope and an intercept fitted on the log-odds of each model's scores.

All models are fitted together with Newton's method. Each model's solver state is one DataFrame row, and an iteration
is one join and one aggregation, so this scales to any number of models.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwing.config import LABEL, TEST, VAL
from claimwing.errors import ClaimwingError
from claimwing.features.split import in_split
from claimwing.functions.numeric import clip, ratio_or_zero, sum_or_zero
from claimwing.operators.lookup import Lookup
from claimwing.session import materialize

SCORE_BOUNDS = (0.000001, 0.999999)

_MAX_STEPS = 200
_STEP_TOLERANCE = 1e-8
_LOSS_TOLERANCE = 1e-10

_PARAMETERS = ("slope", "intercept")


def fit_sigmoid_calibration(scores: DataFrame) -> DataFrame:
    """Fit each model's calibration on the validation split, and return the test log loss before and after it.

    A model whose scores separate the classes perfectly has no finite solution and is excluded.
    """
    p = clip(F.col("p_delay"), *SCORE_BOUNDS)
    input_columns = {
        "x": F.log(p / (1 - p)),
        "positives": F.col(LABEL),
        "negatives": 1 - F.col(LABEL),
    }
    flights = scores.withColumns(input_columns).select("model", "split", *input_columns)
    val_counts = materialize(
        flights.filter(in_split(VAL))
        .groupBy("model", "split", "x")
        .agg(
            F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
        )
    )
    held_out = val_counts.unionByName(flights.filter(in_split(TEST)))
    calibrated = _with_trial_log_odds(
        held_out, Lookup.measure(_maximise_likelihood(val_counts))
    )
    n_rows = F.col("positives") + F.col("negatives")
    slope = _trial_value("slope") / F.col("scale")
    n_test = sum_or_zero(F.when(in_split(TEST), n_rows))
    return calibrated.groupBy("model").agg(
        F.sum(F.when(in_split(VAL), n_rows)).alias("n_val"),
        n_test.alias("n_test"),
        F.max(slope).alias("slope"),
        F.max(_trial_value("intercept") - slope * F.col("center")).alias("intercept"),
        F.try_divide(
            F.sum(F.when(in_split(TEST), _log_loss(F.col("x")))), n_test
        ).alias("test_log_loss_before"),
        F.try_divide(
            F.sum(F.when(in_split(TEST), _log_loss(F.col("z")))), n_test
        ).alias("test_log_loss_after"),
    )


def _maximise_likelihood(score_counts: DataFrame) -> DataFrame:
    states = materialize(_initialise_searches(score_counts))
    for _ in range(_MAX_STEPS):
        pending = Lookup.measure(states.filter(~F.col("converged")))
        if not pending.n_bytes:
            return states
        aggregates = (
            _with_trial_log_odds(score_counts, pending)
            .groupBy(*states.columns)
            .agg(*_newton_aggregates())
        )
        states = materialize(
            _take_newton_step(aggregates)
            .select(states.columns)
            .union(states.filter("converged"))
            .distinct()
        )
    raise ClaimwingError(
        f"Sigmoid calibration did not converge, for instance for {pending.rows.first().model}."
    )


def _initialise_searches(score_counts: DataFrame) -> DataFrame:
    """Initialise the solver state for each model whose positive and negative score ranges overlap.

    The solver uses (x - center) / scale, which keeps it well conditioned when the scores are tightly clustered.
    """
    n_rows = F.col("positives") + F.col("negatives")
    positive_x, negative_x = (
        F.when(F.col(name) > 0, F.col("x")) for name in ("positives", "negatives")
    )
    model_stats = score_counts.groupBy("model").agg(
        (F.sum(n_rows * F.col("x")) / F.sum(n_rows)).alias("center"),
        (F.max("x") - F.min("x")).alias("scale"),
        F.log(F.try_divide(F.sum("positives"), F.sum("negatives"))).alias("intercept"),
        (
            (F.min(positive_x) < F.max(negative_x))
            & (F.min(negative_x) < F.max(positive_x))
        ).alias("overlaps"),
    )
    initial_state = {
        "slope": 0.0,
        "slope_step": 0.0,
        "intercept_step": 0.0,
        "loss": math.inf,
        "converged": False,
    }
    return (
        model_stats.filter("overlaps")
        .drop("overlaps")
        .withColumns({name: F.lit(value) for name, value in initial_state.items()})
    )


def _trial_value(parameter: str) -> Column:
    return F.col(parameter) + F.col(f"{parameter}_step")


def _with_trial_log_odds(score_counts: DataFrame, states: Lookup) -> DataFrame:
    """Inner join the solver states on model, and add the calibrated log-odds `z` at the trial parameters."""
    scaled_x = (F.col("x") - F.col("center")) / F.col("scale")
    joined = states.attach(score_counts, ["model"], spread_by="x", how="inner")
    return joined.withColumns(
        {
            "scaled_x": scaled_x,
            "z": _trial_value("slope") * scaled_x + _trial_value("intercept"),
        }
    )


def _newton_aggregates() -> list[Column]:
    x = F.col("scaled_x")
    positives = F.col("positives")
    negatives = F.col("negatives")
    p = 1 / (1 + F.exp(-F.col("z")))
    q = 1 / (1 + F.exp("z"))
    gradient = positives * q - negatives * p
    curvature = (positives + negatives) * p * q
    terms = {
        "g": gradient,
        "gx": gradient * x,
        "h": curvature,
        "hx": curvature * x,
        "hxx": curvature * x * x,
    }
    return [
        F.sum(term).alias(name)
        for name, term in {"trial_loss": _log_loss(F.col("z")), **terms}.items()
    ]


def _take_newton_step(aggregates: DataFrame) -> DataFrame:
    """Halve the step if the loss increased; otherwise accept the trial parameters and compute the next Newton step."""
    g, gx, h, hx, hxx = map(F.col, ("g", "gx", "h", "hx", "hxx"))
    numerators = {"slope": h * gx - hx * g, "intercept": hxx * g - hx * gx}
    loss_increased = F.col("trial_loss") > F.col("loss") * (1 + _LOSS_TOLERANCE)
    updates = {
        "loss": F.when(loss_increased, F.col("loss")).otherwise(F.col("trial_loss")),
        "converged": ~loss_increased,
    }
    for name in _PARAMETERS:
        step = ratio_or_zero(numerators[name], hxx * h - hx * hx)
        updates[name] = F.when(loss_increased, F.col(name)).otherwise(
            _trial_value(name)
        )
        updates[f"{name}_step"] = F.when(
            loss_increased, F.col(f"{name}_step") / 2
        ).otherwise(step)
        updates["converged"] &= F.abs(step) <= _STEP_TOLERANCE * (
            1 + F.abs(_trial_value(name))
        )
    return aggregates.withColumns(updates)


def _log_loss(log_odds: Column) -> Column:
    return F.col("positives") * _softplus(-log_odds) + F.col("negatives") * _softplus(
        log_odds
    )


def _softplus(z: Column) -> Column:
    """Compute log(1 + e^z) without overflow."""
    return F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))
