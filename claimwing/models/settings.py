"""Model names and hyperparameters."""

from __future__ import annotations

from dataclasses import dataclass

from claimwing.config import SEED

LOGISTIC = "logistic_regression"
FOREST = "random_forest"
BOOSTED_EARLY_STOP = "boosted_early_stop"
BOOSTED_FULL = "boosted_full"
MODEL_NAMES = (LOGISTIC, FOREST, BOOSTED_EARLY_STOP, BOOSTED_FULL)

# Minimum training row count for the binned tree learners. MLlib's learners cost less per job, but far more per row.
BINNED_FROM_ROWS = 100_000


@dataclass(frozen=True)
class LogisticSettings:
    """Logistic regression hyperparameters. The objective is `c_value` * total log loss + half the squared L2 norm."""

    c_value: float = 1.0
    max_iterations: int = 1000
    tolerance: float = 1e-7


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. `task_memory_mb` caps the node statistics, and so the nodes split, per pass."""

    n_trees: int = 300
    max_depth: int = 10
    min_leaf_rows: int = 20
    max_bins: int = 32
    task_memory_mb: int = 256
    seed: int = SEED
    binned_from_rows: int = BINNED_FROM_ROWS


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. `row_share` and `input_share` are the per-tree row and feature subsampling rates.

    Early stopping triggers after `patience` trees without improvement. Features split at one of `max_bins` quantiles.
    """

    n_trees: int = 500
    max_depth: int = 6
    learning_rate: float = 0.05
    row_share: float = 0.8
    input_share: float = 0.8
    patience: int = 50
    min_leaf_rows: int = 20
    max_bins: int = 256
    seed: int = SEED
    binned_from_rows: int = BINNED_FROM_ROWS


@dataclass(frozen=True)
class ModelSettings:
    """Settings for all models.

    Below `binned_from_rows`, tree learners sample rows per partition. Set `n_tasks` to make those trees reproducible
    across cluster sizes; by default the training data is split into up to one partition per core.
    """

    logistic: LogisticSettings = LogisticSettings()
    forest: ForestSettings = ForestSettings()
    boosting: BoostingSettings = BoostingSettings()
    n_tasks: int | None = None


DEFAULT_SETTINGS = ModelSettings()
