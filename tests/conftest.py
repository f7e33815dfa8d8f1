"""Shared fixtures for the Spark session, data directories and workspace."""

from __future__ import annotations

import os
import subprocess
import sys
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from claimwing.session import build_session
from claimwing.sources.workspace import Workspace
from tests.awkward_data import generate_edge_case_tables
from tests.helpers import write_input_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.getbasetemp() / "checkpoints"),
        "spark.sql.warehouse.dir": str(tmp_path_factory.getbasetemp() / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_data(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_data(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def workspace(spark: SparkSession, tmp_path: Path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_input_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def full_size_training(
    small_data: str, tmp_path_factory: pytest.TempPathFactory
) -> Iterator[tuple]:
    """Start training the full-size models in a subprocess and yield the process and its output directory."""
    output_dir = tmp_path_factory.mktemp("full_size")
    settings = [
        "spark.driver.memory=3g",
        "spark.sql.shuffle.partitions=2",
        f"spark.checkpoint.dir={output_dir}/shared",
    ]
    command = [
        sys.executable,
        "-m",
        "claimwing",
        "--master=local[2]",
        *(f"--conf={setting}" for setting in settings),
    ]
    query_args = [
        "query",
        "train_models",
        f"--data={small_data}",
        f"--workspace={output_dir}",
        f"--output={output_dir}/summary",
    ]
    with (output_dir / "log").open("w") as log:
        process = subprocess.Popen(
            [*command, *query_args],
            cwd=Path(__file__).parents[1],
            stdout=log,
            stderr=log,
        )
    yield process, output_dir
    process.terminate()


@pytest.fixture(scope="session", autouse=True)
def early_start(request: pytest.FixtureRequest) -> None:
    """Start full-size training up front if any test needs it, since it takes minutes and leaves most cores idle."""
    if any("full_size_training" in item.fixturenames for item in request.session.items):
        request.getfixturevalue("full_size_training")
