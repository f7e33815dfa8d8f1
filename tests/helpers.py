"""Helpers for building small input tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from claimwing.queries import sql
from claimwing.sources.schemas import INPUT_TABLES, to_ddl
from claimwing.sources.tables import standardize_column_names
from claimwing.sources.workspace import WORKSPACE_CONFIG_KEY, Workspace

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Disable automatic broadcast joins and partition coalescing to get the query plans used on large data.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "Pacific/Auckland",
}

DEFAULT_FLIGHT_RECORD = {
    "fl_date": "2021-05-03",
    "airline_code": "WN",
    "fl_number": 1,
    "origin": "AAA",
    "dest": "BBB",
    "crs_dep_time": 930,
    "arr_delay": 10.0,
    "cancelled": 0.0,
    "distance": 500.0,
}
DEFAULT_SCORE = {
    "model": "m",
    "split": "test",
    "flight_date": date(2024, 5, 6),
    "airline_code": "WN",
    "route": "AAA-BBB",
    "distance_km": 800.0,
    "delay_minutes": 0.0,
    "p_delay": 0.5,
}


def make_flight(record_id: int, **overrides: object) -> dict:
    """Build an original flight record. The flight number defaults to the record id, so each is a distinct flight."""
    return {
        **DEFAULT_FLIGHT_RECORD,
        "record_id": record_id,
        "fl_number": record_id,
        **overrides,
    }


def update(update_id: int, day: int, **overrides: object) -> dict:
    """Build a flight update received on the given day of January 2024."""
    return {
        **DEFAULT_FLIGHT_RECORD,
        "update_id": update_id,
        "received_at": datetime(2024, 1, day),
        **overrides,
    }


def score(score_id: int, **overrides: object) -> dict:
    """Build a logged score record."""
    return {**DEFAULT_SCORE, "score_id": score_id, "flight_id": score_id, **overrides}


def make_arrow_table(table: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with an input table's declared schema. Missing fields are null."""
    schema = pa.schema(
        [
            (name, ARROW_TYPES[data_type])
            for name, data_type in INPUT_TABLES[table].items()
        ]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_input_df(
    spark: SparkSession, table: str, rows: Sequence[Mapping]
) -> DataFrame:
    """Build a DataFrame for an input table, with standardized column names."""
    return standardize_column_names(
        spark.createDataFrame(
            make_arrow_table(table, rows), to_ddl(INPUT_TABLES[table])
        )
    )


def write_input_tables(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write every input table as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def run_sql(data_dir: str, statement: str) -> duckdb.DuckDBPyConnection:
    """Run DuckDB SQL over the tables in a data directory."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        # Parquet statistics ignore NaN, so without can_have_nan DuckDB would infer that there are no NaN values.
        connection.execute(
            f"CREATE VIEW {table} AS FROM read_parquet('{data_dir}/{table}.parquet', can_have_nan=true)"
        )
    return connection.execute(statement)


def assert_matches_sql(result_df: DataFrame, data_dir: str, name: str) -> None:
    """Assert that a DataFrame's columns and rows match the result of the named SQL statement."""
    assert_matches_statement(result_df, data_dir, sql.load_statement(name))


def assert_matches_statement(
    result_df: DataFrame, data_dir: str, statement: str
) -> None:
    """Assert that a DataFrame's columns and rows match the result of a SQL statement."""
    expected = run_sql(data_dir, statement)
    assert result_df.columns == [column[0] for column in expected.description]
    assert_same_rows(result_df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that two results have the same rows in any order, comparing doubles to nine significant digits."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def run_concurrently(jobs: Mapping[str, Callable[[], object]]) -> dict[str, Future]:
    """Run jobs concurrently, since on small tables each mostly waits. Each future holds a result or an exception."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(job) for name, job in jobs.items()}


def column(df: DataFrame, name: str, order_by: str) -> list:
    """Collect a column's values, sorted by the `order_by` column."""
    return [row[name] for row in df.orderBy(order_by).collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def storing_in(workspace: Workspace) -> Iterator[None]:
    """Temporarily set the workspace that queries write their tables to."""
    workspace.spark.conf.set(WORKSPACE_CONFIG_KEY, workspace.root)
    try:
        yield
    finally:
        workspace.spark.conf.unset(WORKSPACE_CONFIG_KEY)


def roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (1 + np.sign(scores[labels == 1, None] - scores[None, labels == 0])).mean() / 2
    )


def average_precision(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute average precision, using each positive example's score as a threshold."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean(
            [labels[scores >= threshold].mean() for threshold in scores[labels == 1]]
        )
    )


def compute_gaussian_kde(values: Sequence[float], n_points: int) -> np.ndarray:
    """Compute an exact Gaussian kernel density estimate at `n_points` evenly spaced points."""
    values = np.array(values)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    distances = (
        np.linspace(values.min(), values.max(), n_points)[:, None] - values
    ) / bandwidth
    return np.exp(-(distances**2) / 2).mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))


def fit_reference_logistic(
    features: np.ndarray, labels: np.ndarray, c_value: float
) -> tuple[Callable, float]:
    """Minimize the L2-regularized, class-balanced log loss by Newton's method. Return the predictor and mean loss."""
    design = np.c_[features, np.ones(len(features))]
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    penalty, beta = np.diag([1.0] * features.shape[1] + [0.0]), np.zeros(
        design.shape[1]
    )
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ beta))
        hessian = c_value * (design.T * weights * p * (1 - p)) @ design + penalty
        beta -= np.linalg.solve(
            hessian, c_value * design.T @ (weights * (p - labels)) + penalty @ beta
        )
    loss = np.mean(weights * np.logaddexp(0, (1 - 2 * labels) * (design @ beta)))
    return lambda rows: 1 / (1 + np.exp(-(rows @ beta[:-1] + beta[-1]))), float(loss)


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return exact_values, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
