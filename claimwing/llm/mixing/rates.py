"""Fit per-document sampling rates so that each domain's expected token count meets its target.

A document with n tokens, posteriors p and rate r contributes r * n * p[k] tokens to domain k. The rates minimise the
sum of squared errors from the targets, each divided by its domain's available tokens, subject to 0 <= r <= `max_rate`.

Rates are fitted by projected gradient descent. Each document's gradient is normalised by its token count so that
length does not affect its rate. This gives the update r <- clip(r - p . g), with one vector g shared by all documents.
Only those vectors are stored: each iteration is a single pass in which tasks replay them on their partitions and
compute the domain totals for several candidate step sizes.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwing.config import SEED
from claimwing.llm.mixing.domains import DomainClassifier
from claimwing.llm.rows import make_unique_column_name, with_decision
from claimwing.operators.sampling import random_key
from claimwing.session import materialize

logger = logging.getLogger(__name__)

# A step size of 1 never overshoots. Larger steps speed up convergence when most rates are already at a bound.
_STEP_SIZES = 2.0 ** np.arange(0, 10, 0.5)

_ROWS_PER_TASK = 50_000
_DRAW_BITS = 53


@dataclass(frozen=True)
class MixTargets:
    """Target domain `weights` for a mix of `budget` times the corpus's token count.

    No document is sampled more than `max_rate` times in expectation. Fitting stops when every domain is within
    `tolerance` times the token budget of its target, or when the loss stops improving.
    """

    weights: Mapping[str, float]
    budget: float = 1.0
    max_rate: float = 4.0
    tolerance: float = 1e-4
    max_iterations: int = 100

    def __post_init__(self) -> None:
        if not all(
            value >= 0 for value in (*self.weights.values(), self.budget, self.max_rate)
        ):
            raise ValueError(
                "Weights, the budget and the highest rate cannot be negative."
            )


@dataclass(frozen=True, eq=False)
class SamplingRateModel:
    """Maps posteriors to a sampling rate by applying the gradient `steps` to `start`, clipping after each one."""

    start: float
    max_rate: float
    steps: tuple[np.ndarray, ...] = ()

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        """Return the sampling rate for each row of `posteriors`."""
        rates = np.full(len(posteriors), self.start, float)
        for step in self.steps:
            rates = np.clip(rates - posteriors @ step, 0, self.max_rate)
        return rates


def plan_mix(
    docs: DataFrame,
    classifier: DomainClassifier,
    targets: MixTargets,
    *,
    token_count: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, most likely `domain`, `posteriors`, `rate`, `n_copies` and `row_key` for each row.

    `n_copies` is the rate, stochastically rounded using a hash of the row so that it is unbiased.

    Weights are normalised over the classifier's domains, and a missing weight defaults to zero. If no domain has a
    weight, the existing proportions are preserved. Infeasible targets are approximated as closely as possible, with a
    warning. Null or empty text has no tokens and does not affect the fit; long text is not truncated. Duplicate rows
    each count and get the same result, ties between domains are broken by name in ascending order, and empty input
    returns an empty DataFrame.
    """
    memberships = materialize(classifier.memberships(docs, token_count))
    model = fit_sampling_rates(memberships, classifier.domains, targets)
    n_domains = len(classifier.domains)

    def predict_rates(posteriors: pa.Array) -> pa.Array:
        return pa.array(model.rates(_to_matrix(posteriors, n_domains)))

    domains = F.lit(list(classifier.domains))
    uniform_draw = (
        F.shiftrightunsigned(random_key("row_key", seed, "mixing"), 64 - _DRAW_BITS)
        / 2.0**_DRAW_BITS
    )
    return memberships.withColumn(
        "rate", F.arrow_udf(predict_rates, "double")("posteriors")
    ).select(
        "row_key.doc_id",
        "n_tokens",
        domains[F.array_position("posteriors", F.array_max("posteriors")) - 1].alias(
            "domain"
        ),
        F.map_from_arrays(domains, "posteriors").alias("posteriors"),
        "rate",
        F.floor(F.col("rate") + uniform_draw).alias("n_copies"),
        "row_key",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Emit each row `n_copies` times according to the output of `plan_mix`, preserving the input columns."""
    n_copies_col = make_unique_column_name(docs, "n_copies")
    copy_col = make_unique_column_name(docs, "copy")
    docs_with_counts = with_decision(docs, plan, "n_copies", n_copies_col)
    copies = F.explode(F.array_repeat(F.lit(True), F.col(n_copies_col).cast("int")))
    return docs_with_counts.withColumn(copy_col, copies).drop(n_copies_col, copy_col)


def fit_sampling_rates(
    memberships: DataFrame, domains: Sequence[str], targets: MixTargets
) -> SamplingRateModel:
    """Fit a sampling rate model on all rows of a materialized DataFrame with `n_tokens` and `posteriors`."""
    df = memberships.select("n_tokens", "posteriors").coalesce(
        memberships.count() // _ROWS_PER_TASK + 1
    )
    model = SamplingRateModel(min(targets.budget, targets.max_rate), targets.max_rate)
    available_tokens = _sum_domain_tokens(
        df, SamplingRateModel(1, 1), np.zeros((1, len(domains)))
    )[0]
    weights = np.array([targets.weights.get(domain, 0.0) for domain in domains])
    if not (weights.any() and available_tokens.any()):
        return model

    budget = targets.budget * available_tokens.sum()
    target_tokens = budget * weights / weights.sum()
    loss_weights = 1 / np.maximum(available_tokens, 1)
    error = model.start * available_tokens - target_tokens
    while (
        np.abs(error).max() > targets.tolerance * budget
        and len(model.steps) < targets.max_iterations
    ):
        steps = np.outer(_STEP_SIZES, loss_weights * error)
        step_errors = _sum_domain_tokens(df, model, steps) - target_tokens
        best = np.argmin(step_errors**2 @ loss_weights)
        if step_errors[best] ** 2 @ loss_weights > (1 - targets.tolerance) * (
            error**2 @ loss_weights
        ):
            break
        model = replace(model, steps=(*model.steps, steps[best]))
        error = step_errors[best]
    if np.abs(error).max() > targets.tolerance * budget:
        worst = np.abs(error).argmax()
        logger.warning(
            "The mix misses the target of %s by %+.0f of %.0f tokens.",
            domains[worst],
            error[worst],
            budget,
        )
    return model


def _sum_domain_tokens(
    df: DataFrame, rule: SamplingRateModel, steps: np.ndarray
) -> np.ndarray:
    """Sum the expected tokens per domain for each candidate in `steps`, applied as the next update to `rule`."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(steps.shape)
        for batch in batches:
            posteriors = _to_matrix(batch["posteriors"], steps.shape[1])
            rates = np.clip(
                rule.rates(posteriors) - steps @ posteriors.T, 0, rule.max_rate
            )
            sums += (rates * batch["n_tokens"].to_numpy()) @ posteriors
        yield pa.record_batch({"cell": np.arange(sums.size), "n_tokens": sums.ravel()})

    cell_sums = (
        df.mapInArrow(sum_partition, "cell bigint, n_tokens double")
        .groupBy("cell")
        .sum("n_tokens")
    )
    totals = dict(cell_sums.collect())
    return np.array([totals.get(cell, 0.0) for cell in range(steps.size)]).reshape(
        steps.shape
    )


def _to_matrix(posteriors: pa.Array, n_domains: int) -> np.ndarray:
    return posteriors.flatten().to_numpy().reshape(-1, n_domains)
