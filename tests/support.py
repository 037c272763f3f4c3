"""Helpers for comparing results with expected rows, DuckDB queries and brute-force AUCs."""

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from itertools import pairwise
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillwatch.sources.tables import TABLE_FIELDS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for name in TABLE_FIELDS:
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    return connection


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that two multisets of rows are equal. Floats are compared with a tolerance, and NaN equals NaN."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} instead of {wanted}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(df.collect(), expected.fetchall())


def query_duckdb(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against a data directory and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def brute_force_roc_auc(scores: Iterable[tuple[float, float | None]]) -> float | None:
    """Compute the ROC AUC of ``(probability, label)`` pairs by comparing every positive with every negative."""
    scores = list(scores)
    positives = [score for score, label in scores if label == 1]
    negatives = [score for score, label in scores if label == 0]
    if not (positives and negatives):
        return None
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))


def brute_force_pr_auc(scores: Iterable[tuple[float, float | None]]) -> float | None:
    """Compute the PR AUC of ``(probability, label)`` pairs by evaluating each threshold independently."""
    labelled = [(score, label) for score, label in scores if label in (0, 1)]
    n_fraud = sum(label for _, label in labelled)
    if not n_fraud:
        return None
    points = []
    for threshold in sorted({score for score, _ in labelled}, reverse=True):
        flagged = [label for score, label in labelled if score >= threshold]
        points.append((sum(flagged) / n_fraud, sum(flagged) / len(flagged)))
    points.insert(0, (0, points[0][1]))
    return sum(
        (right[0] - left[0]) * (left[1] + right[1]) / 2
        for left, right in pairwise(points)
    )


def physical_plan(df: DataFrame) -> str:
    """Return the formatted ``explain`` output as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.9e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return got == wanted
