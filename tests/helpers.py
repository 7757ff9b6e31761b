"""Helpers for comparing results with expected rows, reference SQL and input tables."""

import re
from contextlib import contextmanager, redirect_stdout
from fractions import Fraction
from io import StringIO
from itertools import count
from pathlib import Path
from statistics import mean, pvariance

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ordermart.operators.frames import literal_frame


def make_df(spark, rows, schema_ddl):
    """Create a DataFrame from tuples and a DDL schema string."""
    return literal_frame(spark, rows, StructType.fromDDL(schema_ddl))


def sort_rows(rows):
    """Convert rows or a DataFrame to a deterministically sorted list of tuples."""
    tuples = map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows)
    return sorted(tuples, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value):
    if value is None:
        return (0,)
    return (1, float(f"{value:.9g}") if isinstance(value, float) else value)


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, with a small tolerance for floats."""
    actual, expected = sort_rows(actual), sort_rows(expected)
    approx_expected = [
        tuple(
            pytest.approx(v, rel=1e-11, abs=1e-9) if isinstance(v, float) else v
            for v in row
        )
        for row in expected
    ]
    mismatches = [
        pair
        for pair in zip(actual, approx_expected, strict=False)
        if pair[0] != pair[1]
    ]
    assert not mismatches, f"first differences (actual, expected): {mismatches[:3]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(data_dir, query):
    """Run a DuckDB query over the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df, data_dir, query):
    """Assert that `df` has the same columns and rows as a SQL query, ignoring surrogate keys."""
    columns, expected = run_sql(data_dir, query)
    df = df.drop("customer_sk", "seller_sk", "product_sk", "fact_id", "payment_id")
    assert df.columns == columns, f"{df.columns} instead of {columns}"
    assert_same_rows(df, expected)


def read_rows(data_dir, table_name):
    """Read an input table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def reference_trim_outliers(values):
    """Apply iterative 3-sigma clipping with exact fractions.

    Return the input count, inlier count, number of trimming passes, and inlier min, max and mean.
    """
    remaining = [Fraction(value) for value in values]
    for num_passes in count():
        mean_value, variance = mean(remaining), pvariance(remaining)
        inliers = [
            value for value in remaining if (value - mean_value) ** 2 <= 9 * variance
        ]
        if inliers == remaining:
            return (
                len(values),
                len(remaining),
                num_passes,
                min(remaining),
                max(remaining),
                float(mean_value),
            )
        remaining = inliers


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session settings inside a `with` block."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def get_physical_plan(df, capsys):
    """Return a DataFrame's initial physical plan as text."""
    df.explain("formatted")
    return capsys.readouterr().out


def count_shuffled_rows(df):
    """Execute a DataFrame and return the total number of rows shuffled in its final plan."""
    df.collect()
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    row_counts = re.findall(
        r"ShuffleQueryStage \(\d+\), .*rowCount=([\d.E+]+)", plan.getvalue()
    )
    assert row_counts, "the plan shows no finished shuffle"
    return sum(map(float, row_counts))
