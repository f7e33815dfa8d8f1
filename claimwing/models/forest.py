"""A class-balanced random forest."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import Column, SparkSession

from claimwing.models.binned_forest import grow_forest
from claimwing.models.probability import COLUMN_SETTINGS
from claimwing.models.settings import ForestSettings
from claimwing.models.training_set import TrainingSet
from claimwing.models.trees import TreeEnsemble


class Forest(TreeEnsemble):
    """A fitted random forest. A row's score is the weighted fraction of positives in its leaf, averaged over trees."""

    _SAVED_AS = (
        "classification.RandomForestClassificationModel",
        "classification.DecisionTreeClassificationModel",
    )
    _SIZE_SETTING = "numTrees"
    _IMPURITY = "gini"

    @classmethod
    def fit(cls, data: TrainingSet, settings: ForestSettings) -> Forest:
        """Train all trees in a single fit, so the training data is binned and cached only once."""
        if data.n_rows >= settings.binned_from_rows:
            trees = grow_forest(
                data, settings, n_tried=math.ceil(math.sqrt(data.n_inputs))
            )
            return cls.of_trees(data.train.sparkSession, trees, data.n_inputs)
        estimator = RandomForestClassifier(
            **COLUMN_SETTINGS,
            numTrees=settings.n_trees,
            maxDepth=settings.max_depth,
            minInstancesPerNode=settings.min_leaf_rows,
            maxBins=settings.max_bins,
            maxMemoryInMB=settings.task_memory_mb,
            featureSubsetStrategy="sqrt",
            seed=settings.seed,
        )
        return cls(
            estimator.fit(data.laid_out.withColumn("weight", data.balanced_weight()))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        """Load a saved model."""
        return cls(
            RandomForestClassificationModel.read().session(spark).load(path), path
        )

    @staticmethod
    def to_probability(total: np.ndarray) -> np.ndarray:
        return total.clip(0, 1)

    def _weight_and_value(self, statistics: Column) -> tuple[Column, Column]:
        negative_weight = statistics[0]
        positive_weight = statistics[1]
        return negative_weight + positive_weight, positive_weight / (
            negative_weight + positive_weight
        )

    def _tree_scales(self) -> np.ndarray:
        return np.full(self.n_trees, 1 / self.n_trees)
