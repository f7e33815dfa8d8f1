"""The encoded training data shared by all models."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from claimwing.config import LABEL, TRAIN, VAL
from claimwing.features.encoding import FlightEncoder
from claimwing.features.split import class_weights, in_split
from claimwing.operators.ordered import estimate_range_boundaries, with_running_totals
from claimwing.session import materialize, run_concurrently

_MIN_ROWS_PER_TASK = 10_000


@dataclass(frozen=True)
class TrainingSet:
    """Training and validation splits with `record_id`, `inputs` and the label. The test split is excluded.

    `compact` holds the same training rows with one column per feature instead of the `inputs` vector.
    """

    encoder: FlightEncoder
    train: DataFrame
    val: DataFrame
    compact: DataFrame
    classes: Row
    n_tasks: int | None = None

    @classmethod
    def of(cls, features_df: DataFrame, n_tasks: int | None = None) -> TrainingSet:
        """Fit the encoder and the class weights on the training split of a stored features table."""
        train_df = features_df.filter(in_split(TRAIN))
        jobs = {
            "encoder": lambda: FlightEncoder.fit(train_df),
            "classes": class_weights(train_df).first,
        }
        encoder, class_stats = run_concurrently(features_df.sparkSession, jobs).values()
        encoded_df = encoder.encode(features_df).select(
            "record_id", "split", "inputs", LABEL
        )
        compact_df = encoder.compact(train_df, "record_id", LABEL)
        return cls(
            encoder,
            encoded_df.filter(in_split(TRAIN)),
            encoded_df.filter(in_split(VAL)),
            compact_df,
            class_stats,
            n_tasks,
        )

    @cached_property
    def laid_out(self) -> DataFrame:
        """The training data, materialized with partitioning and order that depend only on the rows and task count.

        Seeded per-partition sampling therefore produces the same trees on a rerun or after executor loss.
        """
        return materialize(
            self.train.repartition(self.task_count, "record_id").sortWithinPartitions(
                "record_id"
            )
        )

    @cached_property
    def ranked_numbers(self) -> DataFrame:
        """Running totals of `values`, `positives` and `negatives` per numeric `feature`, ordered by `value`.

        All tree models derive their bin boundaries from these, so the training data is aggregated only once.
        """
        long_df = self.compact.unpivot(
            [LABEL], self.numeric_columns, "feature", "value"
        )
        aggs = {
            "values": F.lit(1),
            "positives": F.sum(LABEL),
            "negatives": F.sum(1 - F.col(LABEL)),
        }
        counts_df = materialize(
            long_df.groupBy("feature", "value").agg(
                *[expr.alias(name) for name, expr in aggs.items()]
            )
        )
        return with_running_totals(
            counts_df,
            ["feature"],
            "value",
            list(aggs),
            estimate_range_boundaries(counts_df, "value"),
        )

    @property
    def numeric_columns(self) -> list[str]:
        """The columns of `compact` that hold z-scores."""
        feature_columns = self.compact.drop("record_id", LABEL).columns
        return feature_columns[: len(feature_columns) - len(self.encoder.vocabularies)]

    @property
    def task_count(self) -> int:
        """The number of tasks used to fit trees."""
        n_cores = self.train.sparkSession.sparkContext.defaultParallelism
        return self.n_tasks or min(n_cores, self.n_rows // _MIN_ROWS_PER_TASK + 1)

    @property
    def n_rows(self) -> int:
        """The number of training rows."""
        return self.classes.n_positive + self.classes.n_negative

    @property
    def n_inputs(self) -> int:
        """The length of the `inputs` feature vector."""
        return self.encoder.n_inputs

    @property
    def has_both_classes(self) -> bool:
        """Whether the training data contains both positive and negative rows."""
        return self.classes.n_positive > 0 and self.classes.n_negative > 0

    def balanced_weight(self) -> Column:
        """Return sample weights that give both classes equal total weight, with a mean weight of 1."""
        return _choose_by_label(
            self.classes.balanced_positive_weight, self.classes.balanced_negative_weight
        )

    def ratio_weight(self) -> Column:
        """Return sample weights that give both classes equal total weight, with a weight of 1 for negatives."""
        return _choose_by_label(self.classes.positive_ratio_weight, 1.0)


def _choose_by_label(positive_value: float, negative_value: float) -> Column:
    return F.when(F.col(LABEL) == 1, positive_value).otherwise(negative_value)
