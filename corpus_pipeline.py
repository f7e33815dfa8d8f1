"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
return documents. `run` persists each stage's output as Parquet, so no stage is recomputed and an interrupted run
can be resumed.

The first stage drops null and empty texts, the second removes duplicate rows, and ties go to the lowest ID. Texts
are never truncated. Other columns pass through unchanged regardless of their names or nulls, and empty input produces
empty output. See each operator's docstring for how it handles these edge cases when run on its own.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession

from claimwing.llm import recipe
from claimwing.llm.exact_dedup import drop_exact_duplicates
from claimwing.llm.mixing.rates import MixTargets, apply_mix, plan_mix
from claimwing.llm.near_dedup.dedup import drop_near_duplicates
from claimwing.llm.packing.best_fit import pack_sequences
from claimwing.llm.packing.pieces import tokenize_into_chunks
from claimwing.llm.quality import drop_low_quality
from claimwing.llm.tables import read_corpus_table
from claimwing.session import build_session
from claimwing.sources.workspace import WORKSPACE_CONFIG_KEY, Workspace

logger = logging.getLogger(__name__)

PROGRESS_PATH = "corpus/progress"

# The corpus has just been deduplicated, so mixing drops 20% of the tokens instead of upsampling any domain.
MIX_TARGETS = MixTargets(recipe.DOMAIN_WEIGHTS, budget=0.8, max_rate=1.0)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or incompressible."""
    return drop_low_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the first of each group."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, linked by 80% overlap in five-word shingles."""
    return drop_near_duplicates(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a domain classifier on the labelled documents, then sample the corpus to match the target domain weights."""
    classifier = recipe.fit_domain_classifier(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return apply_mix(docs, plan_mix(docs, classifier, MIX_TARGETS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of token IDs."""
    return pack_sequences(
        tokenize_into_chunks(docs, recipe.load_vocabulary()), pad_id=recipe.EOS_TOKEN_ID
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_domains),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, *, resume: bool = False) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the persisted sequences.

    With `resume`, skip the stages completed by the workspace's latest run, provided it used the same data directory.
    """
    workspace = Workspace.for_query(spark)
    df = read_corpus_table(spark, sf_dir, "documents")
    progress = workspace.read_note(PROGRESS_PATH) if resume else {}
    n_finished = progress["n_finished"] if progress.get("data") == sf_dir else 0
    for stage_index, (stage_name, stage_fn) in enumerate(STAGES):
        if stage_index >= n_finished:
            logger.info("Running %s", stage_name)
            workspace.write_note(PROGRESS_PATH, data=sf_dir, n_finished=stage_index)
            workspace.write_table(f"corpus/{stage_name}", stage_fn(spark, df, sf_dir))
        df = workspace.read_table(f"corpus/{stage_name}")
    workspace.write_note(PROGRESS_PATH, data=sf_dir, n_finished=len(STAGES))
    return df


def main() -> None:
    """Run the pipeline from the command line and print the output path."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="the folder with the tables documents and labels"
    )
    parser.add_argument(
        "--workspace", required=True, help="the folder for the result of every stage"
    )
    parser.add_argument(
        "--resume", action="store_true", help="go on from the first unfinished stage"
    )
    args = parser.parse_args()
    logging.basicConfig()
    logger.setLevel(logging.INFO)
    spark = build_session(settings={WORKSPACE_CONFIG_KEY: args.workspace})
    run(spark, args.data, resume=args.resume)
    print(Workspace.for_query(spark).require("corpus/packing").path)


if __name__ == "__main__":
    main()
