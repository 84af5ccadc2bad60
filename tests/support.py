"""Helpers for running queries and comparing their results."""

from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema

from staymart.operators.sizes import BROADCAST_LIMIT_SETTING


def force_large_table_plans(spark):
    """Return a new session with broadcast thresholds disabled, so queries use their large-table plans."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


def run_sql(data_dir, sql):
    """Run DuckDB SQL over the Parquet tables in a data directory and return an Arrow table."""
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def _sort_for_comparison(rows):
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def collect_sorted_rows(df, *columns):
    """Collect the DataFrame's rows as tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_table(actual: pa.Table, expected: pa.Table):
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    actual_rows, expected_rows = (
        _sort_for_comparison(tuple(row.values()) for row in table.to_pylist())
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        approx_row = tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )
        assert actual_row == approx_row
    assert len(actual_rows) == len(expected_rows)


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers on every read."""
    spark_schema = spark.sql(
        f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>))"
    ).schema
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table)


def get_query_plan(df, mode="formatted"):
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def capture_query_plans(job):
    """Run a job and return the plan of each Parquet write, followed by the plan of its result DataFrame, if any."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_and_write):
        result_df = job()
    return plans if result_df is None else [*plans, get_query_plan(result_df, "simple")]


def fail_on_call(monkeypatch, target, name, when=lambda *args: True):
    """Patch a function to raise ``Interrupted`` on the first call whose positional arguments satisfy ``when``."""
    original, failed = getattr(target, name), []

    def fail_once(*args, **kwargs):
        if not failed and when(*args):
            failed.append(True)
            raise Interrupted(name)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, fail_once)


class Interrupted(Exception):
    """Raised to simulate a cluster failure in the middle of a job."""
