"""Imputation, scaling and categorical encoding, fitted on the training split and saved with each model."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwing.config import LABEL
from claimwing.features.columns import (
    CATEGORY_INDEX_COLUMNS,
    MODEL_FEATURES,
    NUMERIC_FEATURES,
)
from claimwing.functions.numeric import finite_or_null
from claimwing.operators.frames import (
    get_missing_columns,
    collect_bounded,
    get_present_columns,
    create_small_dataframe,
)
from claimwing.operators.lookup import Lookup, estimate_total_bytes
from claimwing.operators.ordered import number_rows
from claimwing.operators.quantiles import quantile, ranked_values
from claimwing.session import materialize, run_concurrently

logger = logging.getLogger(__name__)

UNSEEN_CATEGORY_INDEX = -1

_CATEGORIES_SCHEMA = "feature string, value string, slot int"

# Up to this many inputs, building a dense vector is much cheaper than assembling a sparse one.
_MAX_DENSE_INPUTS = 64


class ScalingParams(NamedTuple):
    """Imputation and scaling parameters for a numeric feature. The statistics are null without training values."""

    feature: str
    n_missing: int
    fill_value: float | None = None
    center: float | None = None
    spread: float | None = None
    is_used: bool = False

    def z_score(self) -> Column:
        """Impute and standardise the feature."""
        if not self.is_used:
            return F.lit(None).cast("double")
        return (
            F.coalesce(_to_finite_double(self.feature), F.lit(self.fill_value))
            - self.center
        ) / self.spread


SCALING_SCHEMA = "feature string, n_missing bigint, fill_value double, center double, spread double, is_used boolean"


class VocabularyStats(NamedTuple):
    """A categorical feature's training cardinality and the estimated size of its lookup table."""

    feature: str
    n_values: int
    n_bytes: int


@dataclass(frozen=True, eq=False)
class FlightEncoder:
    """Encodes features as model inputs: z-scores of the used numeric features, then one-hot training categories.

    `categories` is a lookup table joined to the flights, and vectors are sparse unless they are short. Row size
    therefore stays bounded regardless of feature cardinality.
    """

    scalings: list[ScalingParams]
    vocabularies: list[VocabularyStats]
    categories: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame) -> FlightEncoder:
        """Fit the encoder on the features present in `train_df`."""
        if missing_cols := get_missing_columns(train_df, MODEL_FEATURES):
            logger.warning(
                "These features are absent and are skipped: %s", ", ".join(missing_cols)
            )
        fit_tasks = {
            "scalings": lambda: fit_scalings(train_df),
            "categories": lambda: _fit_categories(train_df),
        }
        scalings, categories = run_concurrently(
            train_df.sparkSession, fit_tasks
        ).values()
        return cls(scalings, *categories)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, saved: dict[str, Any]
    ) -> FlightEncoder:
        """Load an encoder from the category table at `path` and the metadata returned by `save`."""
        scalings = [ScalingParams(*fields) for fields in saved["scalings"]]
        vocabularies = [VocabularyStats(*fields) for fields in saved["vocabularies"]]
        return cls(
            scalings, vocabularies, spark.read.schema(_CATEGORIES_SCHEMA).parquet(path)
        )

    def save(self, path: str) -> dict[str, Any]:
        """Write the category table to a new directory and return the remaining state as serialisable metadata."""
        self.categories.write.parquet(path)
        return {"scalings": self.scalings, "vocabularies": self.vocabularies}

    @property
    def n_inputs(self) -> int:
        """The length of the `inputs` vector."""
        return len(self._used()) + sum(
            vocabulary.n_values for vocabulary in self.vocabularies
        )

    def input_names(self) -> list[str]:
        """Return one name per model weight: the feature name if numeric, or `feature=value` if one-hot encoded."""
        names = dict(enumerate(scaling.feature for scaling in self._used()))
        offsets = self._first_inputs()
        for feature, value, index in collect_bounded(
            self.categories, self.n_inputs, "categories"
        ):
            names[offsets[feature] + index] = (
                f"{feature}={'null' if value is None else value}"
            )
        return [names[position] for position in range(self.n_inputs)]

    def with_slots(self, features: DataFrame) -> DataFrame:
        """Add the category index columns named in `CATEGORY_INDEX_COLUMNS`. Unseen categories get null."""
        spread_by = F.struct(
            *get_present_columns(features, ("record_id", "update_id", *MODEL_FEATURES))
        )
        for feature, _, n_bytes in self.vocabularies:
            lookup = Lookup(
                self.categories.filter(F.col("feature") == feature).drop("feature"),
                n_bytes,
            )
            features = lookup.renamed(feature, CATEGORY_INDEX_COLUMNS[feature]).attach(
                features, [feature], spread_by=spread_by
            )
        return features

    def encode(self, features: DataFrame) -> DataFrame:
        """Add the vector column `inputs`."""
        assemble = (
            self._with_dense_inputs
            if 0 < self.n_inputs <= _MAX_DENSE_INPUTS
            else self._with_sparse_inputs
        )
        # Without per-attribute metadata, tree models treat one-hot indicators as continuous features.
        inputs = F.col("inputs").alias(
            "inputs", metadata={"ml_attr": {"num_attrs": self.n_inputs}}
        )
        return assemble(self.with_slots(features)).select(*features.columns, inputs)

    def compact(self, features: DataFrame, *kept: str) -> DataFrame:
        """Select the `kept` columns, followed by each feature's z-score or category index in input order."""
        z_scores = [
            scaling.z_score().alias(f"z_{scaling.feature}") for scaling in self._used()
        ]
        index_cols = [
            CATEGORY_INDEX_COLUMNS[vocabulary.feature]
            for vocabulary in self.vocabularies
        ]
        return self.with_slots(features).select(*kept, *z_scores, *index_cols)

    def cells(self, features: DataFrame) -> DataFrame:
        """Explode each row's inputs into (`input`, `value`) rows, omitting one-hot indicators that are 0."""
        entries = [
            (F.lit(position), scaling.z_score())
            for position, scaling in enumerate(self._used())
        ]
        entries += [
            (offset + F.col(CATEGORY_INDEX_COLUMNS[name]), F.lit(1.0))
            for name, offset in self._first_inputs().items()
        ]
        structs = F.array(
            *[
                F.struct(position.alias("input"), value.alias("value"))
                for position, value in entries
            ]
        )
        return (
            self.with_slots(features)
            .select(F.inline(structs))
            .filter(F.col("input").isNotNull())
        )

    def _with_dense_inputs(self, indexed_df: DataFrame) -> DataFrame:
        values = [scaling.z_score() for scaling in self._used()]
        for feature, n_values, _ in self.vocabularies:
            values += [
                F.col(CATEGORY_INDEX_COLUMNS[feature]).eqNullSafe(index).cast("double")
                for index in range(n_values)
            ]
        return indexed_df.withColumn("inputs", array_to_vector(F.array(*values)))

    def _with_sparse_inputs(self, indexed_df: DataFrame) -> DataFrame:
        z_scores = {
            f"z_{scaling.feature}": scaling.z_score() for scaling in self._used()
        }
        encoded = indexed_df.withColumns(z_scores)
        input_cols = list(z_scores)
        for feature, n_values, _ in filter(
            lambda vocabulary: vocabulary.n_values, self.vocabularies
        ):
            # Unseen categories share an extra final index, which OneHotEncoder encodes as all zeros.
            index_col = CATEGORY_INDEX_COLUMNS[feature]
            metadata = {"ml_attr": {"type": "nominal", "num_vals": n_values + 1}}
            encoded = encoded.fillna(n_values, [index_col]).withMetadata(
                index_col, metadata
            )
            input_cols.append(f"{index_col}_indicators")
            encoded = (
                OneHotEncoder(inputCol=index_col, outputCol=input_cols[-1])
                .fit(encoded)
                .transform(encoded)
            )
        return VectorAssembler(
            inputCols=input_cols, outputCol="inputs", handleInvalid="keep"
        ).transform(encoded)

    def _used(self) -> list[ScalingParams]:
        return [scaling for scaling in self.scalings if scaling.is_used]

    def _first_inputs(self) -> dict[str, int]:
        offsets = accumulate(
            (vocabulary.n_values for vocabulary in self.vocabularies),
            initial=len(self._used()),
        )
        return {
            vocabulary.feature: offset
            for vocabulary, offset in zip(self.vocabularies, offsets, strict=False)
        }


def feature_matrix(features: DataFrame, train_df: DataFrame) -> DataFrame:
    """Fit an encoder on `train_df` and return `features` as scalar z-score and category index columns."""
    encoder = FlightEncoder.fit(train_df)
    index_cols = [
        CATEGORY_INDEX_COLUMNS[vocabulary.feature]
        for vocabulary in encoder.vocabularies
    ]
    z_scores = [
        scaling.z_score().alias(f"z_{scaling.feature}") for scaling in encoder.scalings
    ]
    matrix = encoder.with_slots(features).select(
        "record_id", "split", LABEL, *z_scores, *index_cols
    )
    return matrix.fillna(UNSEEN_CATEGORY_INDEX, index_cols)


def fit_scalings(train_df: DataFrame) -> list[ScalingParams]:
    """Compute each numeric feature's exact median, then its mean and population stddev after median imputation.

    Non-finite values are also imputed, but only nulls count as missing. A constant feature gets a `spread` of 1.
    """
    columns = get_present_columns(train_df, NUMERIC_FEATURES)
    long_df = train_df.select(
        *[_to_finite_double(name).alias(name) for name in columns]
    ).unpivot([], columns, "feature", "value")
    medians = (
        ranked_values(long_df, ["feature"], F.col("value"))
        .groupBy("feature")
        .agg(quantile(0.5))
    )
    medians = dict(collect_bounded(medians, len(columns), "features"))
    impute_params = [ScalingParams(name, 0, medians.get(name)) for name in columns]
    agg_exprs = [
        F.struct(F.count_if(F.isnull(scaling.feature)), _center_and_spread(scaling))
        for scaling in impute_params
    ]
    return [
        (
            ScalingParams(name, n_missing)
            if medians.get(name) is None
            else ScalingParams(name, n_missing, medians[name], *stats, True)
        )
        for name, (n_missing, stats) in zip(
            columns, train_df.agg(*agg_exprs).first(), strict=True
        )
    ]


def _center_and_spread(scaling: ScalingParams) -> Column:
    # Subtract the median so that a constant feature's stddev is exactly 0, with no floating-point error.
    offset = F.coalesce(
        _to_finite_double(scaling.feature) - scaling.fill_value, F.lit(0.0)
    )
    stddev = F.stddev_pop(offset)
    return F.array(
        F.avg(offset) + scaling.fill_value, F.when(stddev > 0, stddev).otherwise(1.0)
    )


def _fit_categories(train_df: DataFrame) -> tuple[list[VocabularyStats], DataFrame]:
    """Assign zero-based indices to each categorical feature's values in code point order, nulls last."""
    if not (columns := get_present_columns(train_df, CATEGORY_INDEX_COLUMNS)):
        return [], create_small_dataframe(train_df.sparkSession, [], _CATEGORIES_SCHEMA)
    distinct_values = train_df.unpivot([], columns, "feature", "value").distinct()
    indexed_df = number_rows(
        distinct_values, ["feature"], [F.asc_nulls_last("value")], "slot"
    )
    categories = materialize(
        indexed_df.withColumn("slot", (F.col("slot") - 1).cast("int"))
    )
    sizes = categories.groupBy("feature").agg(
        F.count("*"), estimate_total_bytes(categories.drop("feature"))
    )
    stats_by_feature = {
        row.feature: VocabularyStats(*row)
        for row in collect_bounded(sizes, len(columns), "features")
    }
    return [
        stats_by_feature.get(name, VocabularyStats(name, 0, 0)) for name in columns
    ], categories


def _to_finite_double(feature: str) -> Column:
    return finite_or_null(F.col(feature).cast("double"))
