"""Helpers for building test DataFrames, comparing results and running DuckDB reference queries."""

import importlib
import importlib.util
import math
import os
import time
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keelwatch.plans.catalog import QUERIES
from keelwatch.sources.tables import TABLE_SCHEMAS


def create_df(spark, schema, rows):
    """Tuples or dictionaries as a DataFrame, dealt out to several partitions."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(table, struct_type).repartition(3)


def create_input_df(spark, table_name, rows):
    """Create a DataFrame from dictionaries using the schema of input table ``table_name``."""
    return create_df(spark, TABLE_SCHEMAS[table_name], rows)


def create_session(spark, overrides):
    """Create a session on the same cluster with the given config overrides."""
    session = spark.newSession()
    for key, value in overrides.items():
        session.conf.set(key, value)
    return session


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def leaving_no_shuffle_files(spark):
    """Assert that shuffle files written in the block are deleted shortly after it exits."""
    local_dirs = list(
        spark.sparkContext._jsc.sc().env().blockManager().getLocalDiskDirs()
    )

    def list_shuffle_files():
        names = (
            name
            for local_dir in local_dirs
            for *_, files in os.walk(local_dir)
            for name in files
        )
        return {name for name in names if name.startswith("shuffle_")}

    existing_files = list_shuffle_files()
    yield
    deadline = time.monotonic() + 10
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - existing_files


def assert_jit_compilable(df):
    """Assert that all generated methods are below the JVM's 8,000-byte JIT compilation limit."""
    df.collect()
    stages = df._jdf.queryExecution().debug().codegenToSeq()
    method_sizes = [
        stages.apply(n)._3().maxMethodCodeSize() for n in range(stages.size())
    ]
    assert 0 < max(method_sizes) < 8000, method_sizes


def get_reference_sql(query_name):
    """Return the reference SQL for ``query_name``, or None if it has none."""
    module_name = f"{QUERIES[query_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query_name.upper(), None)


def run_sql(data_dir, sql):
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path if path.is_file() else path / "*.parquet"
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_same_rows(actual, expected):
    """Assert that rows match, ignoring order and comparing floats with a tolerance."""
    if hasattr(actual, "collect"):
        actual = actual.collect()
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, data_dir, sql):
    """Assert that ``df`` has the same columns and rows as the SQL result. Return the row count."""
    columns, rows = run_sql(data_dir, sql)
    assert df.columns == columns, f"{df.columns} != {columns}"
    assert_same_rows(df, rows)
    return len(rows)


def _sort_key(row):
    exact_key = [
        "" if value is None or isinstance(value, float) else repr(value)
        for value in row
    ]
    rounded_key = [
        float(f"{value:.7g}") if isinstance(value, float) else -math.inf
        for value in row
    ]
    return exact_key, rounded_key


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted
