"""Gradient-boosted trees with log loss. Each tree is fitted to the pseudo-residuals of the preceding trees."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import Column, SparkSession

from claimwing.models.binned_boosting import boost
from claimwing.models.probability import COLUMN_SETTINGS, probability
from claimwing.models.settings import BoostingSettings
from claimwing.models.training_set import TrainingSet
from claimwing.models.trees import TreeEnsemble


class BoostedTrees(TreeEnsemble):
    """Gradient-boosted ensemble whose per-tree values, as listed in `nodes`, sum to the log-odds of a long delay."""

    _SAVED_AS = (
        "classification.GBTClassificationModel",
        "regression.DecisionTreeRegressionModel",
    )
    _SIZE_SETTING = "maxIter"
    _IMPURITY = "variance"

    @classmethod
    def fit(cls, data: TrainingSet, settings: BoostingSettings) -> BoostedTrees:
        """Fit the ensemble. Increasing the number of trees does not change the earlier trees."""
        if data.n_rows >= settings.binned_from_rows:
            return cls.of_trees(
                data.train.sparkSession, list(boost(data, settings)), data.n_inputs
            )
        estimator = GBTClassifier(
            **COLUMN_SETTINGS,
            maxIter=settings.n_trees,
            maxDepth=settings.max_depth,
            stepSize=settings.learning_rate,
            subsamplingRate=settings.row_share,
            featureSubsetStrategy=str(float(settings.input_share)),
            minInstancesPerNode=settings.min_leaf_rows,
            maxBins=settings.max_bins,
            seed=settings.seed,
        )
        return cls(
            estimator.fit(data.laid_out.withColumn("weight", data.ratio_weight()))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedTrees:
        """Load a saved model."""
        return cls(GBTClassificationModel.read().session(spark).load(path), path)

    def first(self, n_trees: int) -> BoostedTrees:
        """Return a model truncated to the first `n_trees` trees. Only MLlib's JVM API can build a model from trees."""
        gateway = SparkSession.active().sparkContext._gateway
        java_model = self.model._java_obj
        mllib = gateway.jvm.org.apache.spark.ml
        element_types = (
            mllib.regression.DecisionTreeRegressionModel,
            gateway.jvm.double,
        )
        java_arrays = [
            gateway.new_array(element_type, n_trees) for element_type in element_types
        ]
        for source, target in zip(
            (java_model.trees(), java_model.treeWeights()), java_arrays, strict=True
        ):
            gateway.jvm.System.arraycopy(source, 0, target, 0, n_trees)
        model_class = mllib.classification.GBTClassificationModel
        truncated_model = GBTClassificationModel(
            model_class(
                java_model.uid(),
                *java_arrays,
                java_model.numFeatures(),
                java_model.numClasses(),
            )
        )
        return BoostedTrees(truncated_model.setFeaturesCol(self.model.getFeaturesCol()))

    @staticmethod
    def to_probability(log_odds: np.ndarray) -> np.ndarray:
        return probability(log_odds)

    def _weight_and_value(self, statistics: Column) -> tuple[Column, Column]:
        return statistics[0], statistics[1] / statistics[0]

    def _tree_scales(self) -> np.ndarray:
        # MLlib's weighted tree predictions sum to half the log-odds.
        return 2 * np.array(self.model.treeWeights)
