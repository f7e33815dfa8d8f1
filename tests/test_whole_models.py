"""End-to-end test of the four full-size models, trained through the CLI in a subprocess."""

from __future__ import annotations

import pandas as pd

from claimwing.models.settings import MODEL_NAMES


def test_full_size_models_exceed_minimum_auc_on_test_split(full_size_training):
    process, output_dir = full_size_training
    assert process.wait() == 0, (output_dir / "log").read_text()
    summary_pdf = pd.read_parquet(output_dir / "summary")
    assert sorted(summary_pdf.model) == sorted(MODEL_NAMES)
    assert (
        summary_pdf.trained.all()
        and (summary_pdf.n_train >= 5000).all()
        and (summary_pdf.test_auc_roc > 0.57).all()
    )
    for model_name, n_trees in (("random_forest", 300), ("boosted_full", 500)):
        nodes_pdf = pd.read_parquet(
            output_dir / "models" / model_name / "v000001" / "classifier" / "data",
            columns=["treeID"],
        )
        assert nodes_pdf.treeID.nunique() == n_trees
