"""Tests for the shared folder, the workspace and tables partitioned by month."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from claimwing.errors import ConfigurationError, MissingInputError
from claimwing.operators.frames import create_small_dataframe
from claimwing.records.corrections import CurrentFlights, RouteCounts
from claimwing.session import get_shared_folder
from claimwing.sources import monthly_table
from claimwing.sources.monthly_table import MonthlyTable
from claimwing.sources.workspace import Workspace
from tests.helpers import assert_same_rows, make_flight, make_input_df, update

MAY, JUNE = date(2024, 5, 9), date(2024, 6, 1)


@pytest.fixture
def rows(spark):
    return lambda *records: create_small_dataframe(
        spark, records, "key int, day date, value string"
    )


@pytest.fixture
def table(workspace):
    return MonthlyTable(workspace, "monthly", "day")


def test_scratch_workspaces_get_unique_paths_under_checkpoint_dir(spark):
    first = Workspace.scratch(spark)
    second = Workspace.scratch(spark)
    assert (
        spark.conf.get("spark.checkpoint.dir") in first.root
        and first.root != second.root
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_overwrite_preserves_snapshot_for_existing_readers(workspace, rows):
    snapshot_df = workspace.write_table("t", rows((1, MAY, "old")))
    workspace.write_table("t", rows((2, MAY, "new")), ["value"])
    assert_same_rows(workspace.read_table("t").collect(), [(2, MAY, "new")])
    assert_same_rows(snapshot_df.collect(), [(1, MAY, "old")])


def test_failed_write_is_not_visible_to_readers(spark, workspace):
    failing_df = spark.range(8, numPartitions=4).filter(
        F.assert_true(F.col("id") < 7).isNull()
    )
    with pytest.raises(PySparkException):
        workspace.write_table("t", failing_df)
    with pytest.raises(MissingInputError, match="no stored 't'"):
        workspace.read_table("t")
    workspace.write_table("t", spark.range(3))
    with pytest.raises(PySparkException):
        workspace.write_table("t", failing_df)
    assert workspace.read_table("t").count() == 3


def test_report_is_written_as_single_sorted_csv(workspace, rows):
    records = [(2, MAY, ' a "quoted",\nvalue '), (1, None, "é")]
    workspace.write_report("r", rows(*records).repartition(2), ["key"])
    (csv_path,) = Path(workspace.require("r").path).glob("*.csv")
    assert csv_path.read_text(encoding="utf-8").startswith(
        "key,day,value\n1,,é\n2,2024-05-09,"
    )
    assert_same_rows(workspace.read_csv("r").collect(), records)


def test_merge_rewrites_only_affected_partitions(table, rows):
    table.replace(
        rows((1, MAY, "a"), (2, JUNE, "b"), (3, JUNE, "c"), (None, None, "d"))
    )
    may_files = table.read(["2024-05-01"]).inputFiles()
    for _ in range(2):
        table.merge(rows((2, JUNE, "B"), (4, JUNE, "E"), (None, None, "D")), ["key"])
    expected = [
        (1, MAY, "a"),
        (2, JUNE, "B"),
        (3, JUNE, "c"),
        (4, JUNE, "E"),
        (None, None, "D"),
    ]
    assert_same_rows(table.read().collect(), expected)
    assert table.read(["2024-05-01"]).inputFiles() == may_files != []


def count_rows_written(table):
    return table.workspace.spark.read.parquet(
        table.workspace.require(table.name).path
    ).count()


def test_merge_writes_deltas_until_compaction_threshold(table, rows, monkeypatch):
    monkeypatch.setattr(monthly_table, "MAX_FOLDERS_PER_MONTH", 2)
    expected, n_written = dict.fromkeys(range(100), "old"), []
    table.replace(rows(*[(key, MAY, value) for key, value in expected.items()]))
    for batch in (
        {1: "a", 2: None},
        {1: "b"},
        {3: None},
        {3: "back"},
        dict.fromkeys(range(90, 115), "c"),
    ):
        table.merge(
            rows(*[(key, MAY, value) for key, value in batch.items()]),
            ["key"],
            keep=F.isnotnull("value"),
        )
        expected |= batch
        assert_same_rows(
            table.read().collect(),
            [(key, MAY, value) for key, value in expected.items() if value],
        )
        n_written.append(count_rows_written(table))
    assert n_written == [2, 1, 3, 1, 114]


@pytest.mark.parametrize("kind", [CurrentFlights, RouteCounts])
def test_single_correction_to_large_partition_writes_one_row(spark, workspace, kind):
    target = kind(workspace)
    target.load(
        make_input_df(
            spark, "flights", [make_flight(i, origin=f"A{i % 50}") for i in range(2000)]
        )
    )
    n_rows = target.table.read().count()
    target.apply(
        make_input_df(
            spark, "flight_updates", [update(1, day=1, origin="A1", arr_delay=200.0)]
        )
    )
    assert (count_rows_written(target.table), target.table.read().count()) == (
        1,
        n_rows,
    )


def test_merge_can_delete_all_rows_in_partition(table, rows):
    table.replace(rows((1, MAY, "a"), (2, JUNE, "b")))
    table.merge(rows((1, MAY, None)), ["key"], keep=F.col("value").isNotNull())
    assert_same_rows(table.read().collect(), [(2, JUNE, "b")])


def test_append_new_skips_existing_keys_and_compacts_files(table, rows, monkeypatch):
    monkeypatch.setattr(monthly_table, "MAX_FOLDERS_PER_MONTH", 2)
    for key in range(5):
        table.append_new(
            rows((key, MAY, "first"), (key - 1, MAY, "repeat")).filter("key >= 0"),
            ["key"],
        )
    assert_same_rows(table.read().collect(), [(key, MAY, "first") for key in range(5)])
    assert len(table.read().inputFiles()) <= 2


def test_merge_supports_unpartitioned_table(workspace, table, rows):
    workspace.write_table(table.name, rows((1, MAY, "a"), (2, JUNE, "b")))
    table.merge(rows((2, JUNE, "B")), ["key"])
    assert_same_rows(table.read().collect(), [(1, MAY, "a"), (2, JUNE, "B")])


def test_stale_folders_lists_paths_unreferenced_by_current_versions(
    workspace, table, rows
):
    for _ in range(2):
        workspace.write_table("reports/whole", rows((1, MAY, "a")))
    table.replace(rows((1, MAY, "a"), (2, JUNE, "b")))
    for value in "xy":
        table.merge(rows((2, JUNE, value)), ["key"])
    expected = [
        "monthly/v000001/stored_month=2024-06-01",
        "monthly/v000002",
        "reports/whole/v000001",
    ]
    assert list(workspace.stale_folders()) == [
        workspace.path(folder) for folder in expected
    ]


def test_append_earliest_writes_late_rows_as_deltas_until_compaction(
    table, rows, monkeypatch
):
    monkeypatch.setattr(monthly_table, "MAX_FOLDERS_PER_MONTH", 2)
    expected, n_written = {f"v{n}": (100 + n, MAY) for n in range(50)}, []
    batches = [
        dict(expected),
        {"v1": (9, MAY)},
        {"june": (1, JUNE)},
        {"v1": (8, MAY)},
        {"v2": (7, MAY), "new": (6, MAY)},
    ]
    for batch in batches:
        table.append_earliest(
            rows(*[(*row, value) for value, row in batch.items()]), ["value"], "key"
        )
        expected |= batch
        assert_same_rows(
            table.read().collect(), [(*row, value) for value, row in expected.items()]
        )
        n_written.append(count_rows_written(table))
    assert n_written == [50, 1, 1, 1, 51]


def test_append_earliest_keeps_earliest_row_per_key_and_is_idempotent(table, rows):
    table.append_earliest(
        rows((10, MAY, "a"), (20, JUNE, "b"), (21, JUNE, "c")), ["value"], "key"
    )
    may_files = set(table.read(["2024-05-01"]).inputFiles())
    for _ in range(2):
        table.append_earliest(
            rows((11, MAY, "a"), (12, MAY, None), (19, JUNE, "b")), ["value"], "key"
        )
    assert_same_rows(
        table.read().collect(),
        [(10, MAY, "a"), (12, MAY, None), (19, JUNE, "b"), (21, JUNE, "c")],
    )
    assert may_files < set(table.read(["2024-05-01"]).inputFiles())
