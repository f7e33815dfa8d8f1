"""Test the corpus pipeline stage by stage and end to end."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from claimwing.llm.tables import CORPUS_TABLES, read_corpus_table
from claimwing.operators.frames import create_small_dataframe
from claimwing.sources.workspace import Workspace
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def collect_doc_ids(docs):
    return [row.doc_id for row in docs.select("doc_id").collect()]


def test_stages_filter_documents_and_pack_the_remainder(spark, small_data, workspace):
    # The injected documents are synthetic test data.
    clean_text = generate_text(1, 300)
    injected_texts = {
        -4: clean_text,
        -3: clean_text.replace(" ", "\n"),
        -2: f"{clean_text} and a new ending",
        -1: "spam and eggs " * 100,
    }
    injected_df = create_small_dataframe(
        spark,
        [(n, text, None, None, None) for n, text in injected_texts.items()],
        CORPUS_TABLES["documents"],
    )
    docs = with_conflicting_columns(
        read_corpus_table(spark, small_data, "documents").union(injected_df)
    )
    ids_by_stage = [set(collect_doc_ids(docs))]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = workspace.write_table(name, stage(spark, docs, small_data))
        assert (
            filtered_df.dtypes == docs.dtypes and filtered_df.exceptAll(docs).isEmpty()
        )
        ids_by_stage.append(set(collect_doc_ids(docs := filtered_df)))
        assert (
            0.7 * len(ids_by_stage[-2]) < len(ids_by_stage[-1]) < len(ids_by_stage[-2])
        )
    assert [sorted(ids & injected_texts.keys()) for ids in ids_by_stage[1:4]] == [
        [-4, -3, -2],
        [-4, -2],
        [-4],
    ]
    sequences = corpus_pipeline.STAGES[-1][1](spark, docs, small_data)
    assert (
        set(collect_doc_ids(sequences.select(F.explode("doc_ids").alias("doc_id"))))
        == ids_by_stage[-1]
    )


def test_failed_run_resumes_without_reusing_stale_outputs(
    spark, tiny_data, small_data, workspace, monkeypatch
):
    calls, failing_stages = [], set()

    def make_stub_stage(name):
        def stage(spark, docs, sf_dir):
            calls.append(name)
            return (
                docs.filter(F.raise_error("stopped").isNull())
                if name in failing_stages
                else docs
            )

        return name, stage

    def run_and_record_stages(data_dir, resume):
        calls.clear()
        result = corpus_pipeline.run(spark, data_dir, resume=resume)
        assert result.count() == read_corpus_table(spark, data_dir, "documents").count()
        return "".join(calls)

    monkeypatch.setattr(Workspace, "for_query", lambda spark: workspace)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stub_stage(name) for name in "abc"]
    )
    assert run_and_record_stages(tiny_data, resume=True) == "abc"
    failing_stages.add("b")
    with pytest.raises(Exception, match="stopped"):
        run_and_record_stages(tiny_data, resume=False)
    failing_stages.clear()
    assert [
        run_and_record_stages(data_dir, resume=True)
        for data_dir in (tiny_data, tiny_data, small_data)
    ] == ["bc", "", "abc"]


@pytest.mark.parametrize(
    "rows",
    [[], [*make_edge_case_rows(), *((n, generate_text(n, 50)) for n in range(10, 30))]],
    ids=["empty", "odd"],
)
def test_runs_end_to_end_without_labels(spark, tmp_path, rows):
    tables = {"documents": [(*row, None, None, None) for row in rows], "labels": []}
    for name, table_rows in tables.items():
        create_small_dataframe(spark, table_rows, CORPUS_TABLES[name]).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    sequences = corpus_pipeline.run(spark, str(tmp_path)).collect()
    chunk_keys = [
        key for row in sequences for key in zip(row.doc_ids, row.starts, strict=True)
    ]
    assert len(chunk_keys) == len(set(chunk_keys)) and bool(chunk_keys) == bool(rows)
    assert {doc_id for doc_id, _ in chunk_keys} <= {5, 6, None, *range(10, 30)}
