"""Base class for random forests and gradient-boosted trees: MLlib persistence and a node table for explainability."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any, ClassVar, Self

import numpy as np
import pandas as pd
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimwing.models.probability import COLUMN_SETTINGS, with_probability
from claimwing.models.walking import TreeTraversals
from claimwing.operators.frames import create_small_dataframe
from claimwing.sources.workspace import Workspace

# MLlib traverses all trees for one row at a time, which is slow once the ensemble no longer fits in the CPU cache.
_MAX_NODES_ROW_BY_ROW = 10_000

_TREES_SCHEMA = "treeID int, metadata string, weights double"
_NODES_SCHEMA = (
    "treeID int, id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint, "
    "gain double, leftChild int, rightChild int, input int, threshold double"
)


@dataclass(frozen=True, eq=False)
class TreeEnsemble(ABC):
    """A fitted MLlib ensemble and the path it was loaded from, if any."""

    model: RandomForestClassificationModel | GBTClassificationModel
    path: str | None = None

    # MLlib persistence metadata: the ensemble and tree class names, the tree count param and the impurity measure.
    _SAVED_AS: ClassVar[tuple[str, str]]
    _SIZE_SETTING: ClassVar[str]
    _IMPURITY: ClassVar[str]

    @classmethod
    def of_trees(
        cls, spark: SparkSession, trees: Sequence[pd.DataFrame], n_inputs: int
    ) -> Self:
        """Build an MLlib model from trees trained on binned rows. MLlib only accepts them in its saved model format.

        Each tree is a `GrowingTree.table` with `prediction`, `impurity`, `impurityStats` and `treeWeight` columns.
        """

        def build_metadata(class_name: str, **overrides: Any) -> str:
            header = {
                "class": f"org.apache.spark.ml.{class_name}",
                "uid": class_name,
                "timestamp": 0,
                "sparkVersion": spark.version,
            }
            return json.dumps(
                {
                    **header,
                    "paramMap": COLUMN_SETTINGS,
                    "defaultParamMap": {},
                    **overrides,
                }
            )

        path, (ensemble_class, tree_class) = (
            Workspace.scratch(spark).path("trees"),
            cls._SAVED_AS,
        )
        dimensions = {"numFeatures": n_inputs, "numClasses": 2, "numTrees": len(trees)}
        params = {
            **COLUMN_SETTINGS,
            cls._SIZE_SETTING: len(trees),
            "impurity": cls._IMPURITY,
        }
        ensemble_metadata = build_metadata(
            ensemble_class, paramMap=params, **dimensions
        )
        create_small_dataframe(spark, [(ensemble_metadata,)], "value string").coalesce(
            1
        ).write.text(f"{path}/metadata")
        tree_metadata = [
            (tree_id, build_metadata(tree_class), float(tree.treeWeight[0]))
            for tree_id, tree in enumerate(trees)
        ]
        create_small_dataframe(spark, tree_metadata, _TREES_SCHEMA).write.parquet(
            f"{path}/treesMetadata"
        )
        nodes_pdf = pd.concat(
            tree.assign(treeID=tree_id) for tree_id, tree in enumerate(trees)
        )
        schema = StructType.fromDDL(_NODES_SCHEMA)
        nodes_df = create_small_dataframe(
            spark, nodes_pdf[schema.names].itertuples(index=False), schema
        )
        split_struct = F.struct(
            F.col("input").alias("featureIndex"),
            F.array_repeat("threshold", (F.col("input") >= 0).cast("int")).alias(
                "leftCategoriesOrThreshold"
            ),
            F.lit(-1).alias("numCategories"),
        )
        node_struct = F.struct(
            *nodes_df.drop("treeID", "input", "threshold").columns,
            split_struct.alias("split"),
        )
        nodes_df.select("treeID", node_struct.alias("nodeData")).write.parquet(
            f"{path}/data"
        )
        return cls.load(spark, path)

    @classmethod
    @abstractmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        self.model.write().session(spark).save(path)

    @property
    def n_trees(self) -> int:
        """The number of trees."""
        return self.model.getNumTrees

    @property
    def is_large(self) -> bool:
        """Whether the ensemble is large enough to score in batches instead of row by row."""
        return self.model.totalNumNodes > _MAX_NODES_ROW_BY_ROW

    def score(self, encoded_df: DataFrame) -> DataFrame:
        """Add the `p_delay` score to a DataFrame with an `inputs` column."""
        if not self.is_large:
            return with_probability(self.model, encoded_df)
        return TreeTraversals.of(self.nodes).score(encoded_df, self.to_probability)

    def importances(self) -> np.ndarray:
        """Return feature importances as each feature's fraction of the total impurity decrease."""
        split_nodes = self.nodes[self.nodes.left >= 0]
        impurity_decreases = np.bincount(
            split_nodes.input,
            split_nodes.gain * split_nodes.weight,
            self.model.numFeatures,
        )
        return impurity_decreases / (impurity_decreases.sum() or 1)

    @cached_property
    def nodes(self) -> pd.DataFrame:
        """The node table that `shapley` expects, with each tree in pre-order. The hyperparameters bound its size.

        MLlib only exposes node weights in the saved model data.
        """
        spark = SparkSession.active()
        if (path := self.path) is None:
            self.save(spark, path := Workspace.scratch(spark).path("trees"))
        saved_df = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
        weight, value = self._weight_and_value(F.col("impurityStats"))
        nodes_df = saved_df.select(
            F.col("treeID").alias("tree"),
            F.col("id").alias("node"),
            F.col("leftChild").alias("left"),
            F.col("rightChild").alias("right"),
            F.col("split.featureIndex").alias("input"),
            F.get("split.leftCategoriesOrThreshold", 0).alias("threshold"),
            weight.alias("weight"),
            value.alias("value"),
            "gain",
        )
        nodes_pdf = (
            nodes_df.toArrow()
            .to_pandas()
            .sort_values(["tree", "node"], ignore_index=True)
        )
        return nodes_pdf.assign(
            value=nodes_pdf.value * self._tree_scales()[nodes_pdf.tree]
        )

    @staticmethod
    @abstractmethod
    def to_probability(total: np.ndarray) -> np.ndarray:
        """Convert the sum of each row's leaf values to a probability."""

    @abstractmethod
    def _weight_and_value(self, impurity_stats: Column) -> tuple[Column, Column]:
        """Extract a node's training weight and prediction from its impurity statistics."""

    @abstractmethod
    def _tree_scales(self) -> np.ndarray:
        """Return the weight of each tree in the ensemble's summed prediction."""
