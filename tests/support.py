"""Helpers for building small DataFrames and comparing results with SQL and output files."""

import csv
import itertools
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slumpcast.sources.catalog import SCHEMAS


def create_df(spark, schema_ddl, rows):
    """Create a DataFrame from tuples and a DDL schema such as ``"batter string, hits int"``."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def collect_sorted(df, *columns):
    """Collect the rows as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        assert actual[name].to_pylist() == expected[name].to_pylist(), name
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        pd.testing.assert_series_equal(
            actual[name].to_pandas(),
            expected[name].to_pandas(),
            rtol=1e-9,
            atol=1e-12,
            obj=name,
        )


def assert_matches_sql(df, data_dir, sql):
    assert_same_table(df.toArrow(), run_sql(data_dir, sql))


def read_csv_rows(folder):
    """Read the CSV part files in ``folder`` into a list of dicts without using Spark."""
    rows = []
    for part_file in sorted(Path(folder).glob("part-*")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


class Stop(Exception):
    """Raised by tests to simulate a crash."""


def inject_crash(monkeypatch, target, name, call, after=False):
    """Patch a function to crash on its ``call``-th invocation, before or ``after`` it runs."""
    original = getattr(target, name)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stop("stopped by the test")

    monkeypatch.setattr(target, name, wrapper)
