"""Fit models by name and tune the logistic regression."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwing.config import LABEL
from claimwing.errors import InvalidInputError
from claimwing.evaluation.curves import compute_ranking_metrics
from claimwing.evaluation.thresholds import surprise
from claimwing.features.split import class_weights
from claimwing.models.boosted import BoostedTrees
from claimwing.models.early_stopping import fit_with_early_stopping
from claimwing.models.forest import Forest
from claimwing.models.logistic import Logistic
from claimwing.models.settings import (
    BOOSTED_EARLY_STOP,
    BOOSTED_FULL,
    DEFAULT_SETTINGS,
    FOREST,
    LOGISTIC,
    MODEL_NAMES,
    LogisticSettings,
    ModelSettings,
)
from claimwing.models.store import Classifier, DelayModel
from claimwing.models.training_set import TrainingSet
from claimwing.operators.frames import create_small_dataframe
from claimwing.session import run_concurrently

logger = logging.getLogger(__name__)

C_VALUES = (0.001, 0.01, 0.1, 1.0, 10.0)

_TUNING_SCHEMA = (
    "candidate int, c_value double, n_train bigint, n_val bigint, train_log_loss double, val_auc_pr double, "
    "is_best boolean"
)


def fit_model(
    name: str, data: TrainingSet, settings: ModelSettings = DEFAULT_SETTINGS
) -> DelayModel:
    """Fit one of `MODEL_NAMES`."""
    return DelayModel(name, data.encoder, _fit(name, data, settings))


def fit_all_models(
    data: TrainingSet, settings: ModelSettings = DEFAULT_SETTINGS
) -> dict[str, DelayModel | Exception]:
    """Fit all models concurrently. A failed fit is returned as its exception and does not stop the others.

    The two boosted models differ only in where they stop, so they share one sequence of trees. With binned data they
    run after the other models: data cached while most cores are busy is skewed onto a few executors, and all of
    boosting's thousands of passes would then run there.
    """

    def fit_group(names: Sequence[str]) -> dict[str, DelayModel | Exception]:
        results, classifier = {}, None
        for name in names:
            try:
                classifier = _fit(name, data, settings, grown=classifier)
                results[name] = DelayModel(name, data.encoder, classifier)
            except Exception as error:
                logger.error("Training %s failed: %s", name, error)
                results[name] = error
        return results

    groups = ((LOGISTIC,), (FOREST,), (BOOSTED_FULL, BOOSTED_EARLY_STOP))
    results_by_group = {}
    for phase in (
        (groups[:-1], groups[-1:])
        if data.n_rows >= settings.boosting.binned_from_rows
        else (groups,)
    ):
        results_by_group |= run_concurrently(
            data.train.sparkSession,
            {group: partial(fit_group, group) for group in phase},
        )
    return {
        name: result
        for group_results in results_by_group.values()
        for name, result in group_results.items()
    }


def tune_logistic(
    data: TrainingSet,
    c_values: Sequence[float] = C_VALUES,
    settings: LogisticSettings = DEFAULT_SETTINGS.logistic,
) -> tuple[DataFrame, DelayModel | None]:
    """Grid-search C. Return each candidate's metrics and the model with the best validation average precision.

    Ties go to the smallest C. Returns an empty DataFrame and None if the training or validation set lacks a class.
    """
    spark = data.train.sparkSession
    val_classes = class_weights(data.val).first()
    if not (
        data.has_both_classes and val_classes.n_positive and val_classes.n_negative
    ):
        return create_small_dataframe(spark, [], _TUNING_SCHEMA), None

    def run_trial(c_value: float) -> tuple[Logistic, float, float]:
        model = Logistic.fit(data, replace(settings, c_value=c_value))
        p_true_class = F.when(F.col(LABEL) == 1, F.col("p_delay")).otherwise(
            1 - F.col("p_delay")
        )
        loss = (
            model.score(data.train)
            .agg(F.avg(data.balanced_weight() * surprise(p_true_class)))
            .first()[0]
        )
        return (
            model,
            loss,
            compute_ranking_metrics(model.score(data.val), []).first().auc_pr,
        )

    trials = run_concurrently(
        spark, {c_value: partial(run_trial, c_value) for c_value in c_values}
    )
    best_c = min(c_values, key=lambda c_value: (-trials[c_value][2], c_value))
    n_val = val_classes.n_positive + val_classes.n_negative
    rows = [
        (i, c, data.n_rows, n_val, *trials[c][1:], c == best_c)
        for i, c in enumerate(c_values, start=1)
    ]
    return create_small_dataframe(spark, rows, _TUNING_SCHEMA), DelayModel(
        LOGISTIC, data.encoder, trials[best_c][0]
    )


def _fit(
    name: str,
    data: TrainingSet,
    settings: ModelSettings,
    grown: BoostedTrees | None = None,
) -> Classifier:
    if name not in MODEL_NAMES:
        raise ValueError(f"Unknown model {name!r}; choose from {MODEL_NAMES}.")
    if not data.has_both_classes:
        raise InvalidInputError("The train set does not hold both classes.")
    if name == LOGISTIC:
        return Logistic.fit(data, settings.logistic)
    if name == FOREST:
        return Forest.fit(data, settings.forest)
    if name == BOOSTED_EARLY_STOP:
        return fit_with_early_stopping(data, settings.boosting, grown)
    return BoostedTrees.fit(data, settings.boosting)
