"""Bundle a classifier with its preprocessing, and save and load the resulting models."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwing.errors import MissingInputError
from claimwing.evaluation.thresholds import best_model_first
from claimwing.features.encoding import FlightEncoder
from claimwing.models.boosted import BoostedTrees
from claimwing.models.forest import Forest
from claimwing.models.logistic import Logistic
from claimwing.models.settings import BOOSTED_EARLY_STOP
from claimwing.sources.files import Files
from claimwing.sources.workspace import Workspace

MODELS_FOLDER = "models"
COMPARISON_REPORT = "reports/model_comparison"

Classifier = Logistic | Forest | BoostedTrees
_CLASSIFIERS = {cls.__name__: cls for cls in (Logistic, Forest, BoostedTrees)}


@dataclass(frozen=True)
class DelayModel:
    """Predicts from a flight's features whether it will be late enough for compensation."""

    name: str
    encoder: FlightEncoder
    classifier: Classifier

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add columns for the model name (`model`) and the predicted probability (`p_delay`)."""
        return (
            self.classifier.score(self.encoder.encode(features_df))
            .drop("inputs")
            .withColumn("model", F.lit(self.name))
        )


def save_model(workspace: Workspace, model: DelayModel) -> None:
    """Save the model, replacing any saved model with the same name."""
    with workspace.new_version(_get_output_name(model.name)) as version:
        model.classifier.save(workspace.spark, f"{version.path}/classifier")
        encoder_metadata = model.encoder.save(f"{version.path}/categories")
        version.details.update(
            classifier=type(model.classifier).__name__, encoder=encoder_metadata
        )


def withdraw_model(workspace: Workspace, name: str, reason: str) -> None:
    """Record that a model could not be trained, so that a stale version is not treated as current."""
    workspace.write_note(_get_output_name(name), withdrawn=reason)


def saved_model_names(workspace: Workspace) -> list[str]:
    """Return the sorted names of the saved models, or raise `MissingInputError` if there are none."""
    model_dirs = Files(workspace.spark).names_in(workspace.path(MODELS_FOLDER))
    versions = {name: workspace.latest(_get_output_name(name)) for name in model_dirs}
    names = [
        name
        for name, version in versions.items()
        if version and "withdrawn" not in version.details
    ]
    if not names:
        raise MissingInputError(
            f"There is no saved model in {workspace.root}; run train_models first."
        )
    return names


def load_model(workspace: Workspace, name: str) -> DelayModel:
    """Load a saved model."""
    version = workspace.require(_get_output_name(name))
    if "withdrawn" in version.details:
        raise MissingInputError(
            f"The model {name} could not be trained: {version.details['withdrawn']}"
        )
    classifier = _CLASSIFIERS[version.details["classifier"]].load(
        workspace.spark, f"{version.path}/classifier"
    )
    encoder = FlightEncoder.load(
        workspace.spark, f"{version.path}/categories", version.details["encoder"]
    )
    return DelayModel(name, encoder, classifier)


def load_best_model(workspace: Workspace) -> DelayModel:
    """Load the best saved model in the comparison report, falling back to the early-stopped model, then any other."""
    names = saved_model_names(workspace)
    if workspace.latest(COMPARISON_REPORT):
        comparison_df = workspace.read_csv(COMPARISON_REPORT).filter(
            F.col("model").isin(names)
        )
        if best_row := comparison_df.orderBy(*best_model_first()).first():
            return load_model(workspace, best_row.model)
    return load_model(
        workspace, BOOSTED_EARLY_STOP if BOOSTED_EARLY_STOP in names else names[0]
    )


def _get_output_name(name: str) -> str:
    return f"{MODELS_FOLDER}/{name}"
