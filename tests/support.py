"""Shared test helpers."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

NAN, INF = math.nan, math.inf


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(source)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order, with a 1e-9 float tolerance."""
    left = actual.toArrow()
    right = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert [(field.name, field.type) for field in left.schema] == [
        (field.name, field.type) for field in right.schema
    ]
    assert left.num_rows == right.num_rows

    float_columns = [
        field.name for field in left.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in left.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    left, right = left.sort_by(sort_keys), right.sort_by(sort_keys)
    for name in exact_columns:
        assert left[name].equals(right[name]), name
    for name in float_columns:
        assert left[name].is_null().equals(right[name].is_null()), f"nulls of {name}"
        np.testing.assert_allclose(
            left[name], right[name], rtol=1e-9, atol=1e-9, err_msg=name
        )


def values(df: DataFrame, column: str, order_by: str) -> list:
    """Collect ``column`` into a list, sorted by the ``order_by`` column."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def collect_by_key(df: DataFrame, key: str) -> dict:
    """Collect rows as dictionaries indexed by the ``key`` column, which must be unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row.asDict() for row in rows}


def assert_row_contains(row: dict, **expected) -> None:
    """Assert that the row contains the expected values, comparing floats approximately."""
    for name, value in expected.items():
        assert row[name] == (
            pytest.approx(value) if isinstance(value, float) else value
        ), name


def compute_pairwise_auc(labels, scores) -> float:
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return float((np.sign(score_diffs).mean() + 1) / 2)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
