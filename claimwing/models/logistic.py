"""The interpretable baseline: a class-balanced logistic regression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from claimwing.models.probability import COLUMN_SETTINGS, with_probability
from claimwing.models.settings import LogisticSettings
from claimwing.models.training_set import TrainingSet


@dataclass(frozen=True)
class Logistic:
    """A fitted logistic regression."""

    model: LogisticRegressionModel

    @classmethod
    def fit(cls, data: TrainingSet, settings: LogisticSettings) -> Logistic:
        """Fit on the training data without regularising the intercept."""
        estimator = LogisticRegression(
            **COLUMN_SETTINGS,
            # MLlib averages the loss over the total weight, which equals the row count with balanced weights.
            regParam=1 / (settings.c_value * data.n_rows),
            standardization=False,
            maxIter=settings.max_iterations,
            tol=settings.tolerance,
        )
        return cls(
            estimator.fit(data.train.withColumn("weight", data.balanced_weight()))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Logistic:
        """Load a saved model."""
        return cls(LogisticRegressionModel.read().session(spark).load(path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        self.model.write().session(spark).save(path)

    def score(self, encoded_df: DataFrame) -> DataFrame:
        """Add the predicted probability `p_delay` to a DataFrame with an `inputs` column."""
        return with_probability(self.model, encoded_df)

    def coefficients(self) -> np.ndarray:
        """Return each feature's coefficient on the log-odds scale."""
        return self.model.coefficients.toArray()

    def importances(self) -> np.ndarray:
        """Return the absolute coefficients as feature importances."""
        return np.abs(self.coefficients())
