"""Helpers for comparing results and inspecting query plans."""

import json
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F


def collect_sorted_rows(df, *columns):
    """Collect rows as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = [tuple(row) for row in selected_df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def approx_rows(*rows):
    """Wrap rows for approximate comparison with an absolute tolerance of 1e-6."""
    return [pytest.approx(row, abs=1e-6) for row in rows]


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), *df.columns).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def with_read_counter(df):
    """Return an equivalent DataFrame and an accumulator incremented each time a row is computed."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def read_csv_folder(path):
    """Read a directory of CSV part files with headers into a pandas DataFrame."""
    parts = (
        pd.read_csv(file, float_precision="round_trip") for file in path.glob("part-*")
    )
    return pd.concat(part for part in parts if len(part))


def read_report(work_dir, name):
    """Load a job's JSON report."""
    return json.loads((work_dir / "reports" / f"{name}.json").read_text())


def run_sql(query, tables_dir):
    """Run a DuckDB query over the Parquet tables in a directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def assert_same_table(actual, expected, rtol=1e-7, atol=1e-9):
    """Assert that Spark or Arrow tables have equal columns, types and rows, ignoring row order."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        np.testing.assert_array_equal(
            actual_col.is_null(), expected_col.is_null(), f"nulls in {field.name}"
        )
        actual_col = actual_col.drop_null().to_numpy()
        expected_col = expected_col.drop_null().to_numpy()
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol, atol, err_msg=field.name
            )
        else:
            np.testing.assert_array_equal(actual_col, expected_col, field.name)


def pairwise_auc(labels, scores):
    """Compute ROC AUC by comparing every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positives = scores[labels == 1, None]
    negatives = scores[labels != 1]
    return np.mean((positives > negatives) + 0.5 * (positives == negatives))
