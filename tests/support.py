"""Helpers for building small inputs and for comparing results."""

import os
from collections import Counter
from collections.abc import Iterable
from datetime import datetime

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from trailkeep.session import create_local_dataframe
from trailkeep.sources.logs import LOGS


def sample_folder(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def day(
    day_of_month: int, hour: int = 0, minute: int = 0, microsecond: int = 0
) -> datetime:
    """Return a naive datetime in January 2024."""
    return datetime(2024, 1, day_of_month, hour, minute, 0, microsecond)


def make_log_df(
    spark: SparkSession, log: str, rows: Iterable[dict], *extra_columns: str
) -> DataFrame:
    """Build a DataFrame with the log's full schema, using null for values missing from `rows`."""
    types = LOGS[log].types | dict.fromkeys(extra_columns, "timestamp_ntz")
    rows = list(rows)
    assert all(row.keys() <= types.keys() for row in rows)
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in types.items())
    return create_local_dataframe(
        spark, [[row.get(name) for name in types] for row in rows], schema
    )


def row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each row. Keys are tuples, or scalars for a single column."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(row[0] if len(row) == 1 else tuple(row) for row in rows)


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = row_counts(df.select(F.spark_partition_id()))
    return max(partition_sizes.values()) / partition_sizes.total()


def final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_files_read(df: DataFrame) -> int:
    """Run the query and return the number of files scanned. The query must not shuffle."""
    return _sum_scan_metric(df, "numFiles")


def count_rows_read(df: DataFrame) -> int:
    """Like `count_files_read`, but return the number of rows decoded by the scans."""
    return _sum_scan_metric(df, "numOutputRows")


def _sum_scan_metric(df: DataFrame, metric: str) -> int:
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply(metric).value() for i in range(scans.size())
    )


def run_sql(data_dir: str, sql: str, **tables: pa.Table) -> pa.Table:
    """Run `sql` in DuckDB against a view of each log in `data_dir` and any additional `tables`."""
    with duckdb.connect() as conn:
        for log in LOGS:
            conn.read_parquet(f"{data_dir}/{log}.parquet").create_view(log)
        for name, table in tables.items():
            conn.register(name, table)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the schema and rows match the result of `sql`, with a tolerance for floats."""
    expected = run_sql(data_dir, sql)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual_df.schema.simpleString() == expected_schema.simpleString()
    actual_rows = _to_sorted_rows(actual_df.toArrow())
    expected_rows = _to_sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for (exact, floats), (expected_exact, expected_floats) in zip(
        actual_rows, expected_rows, strict=True
    ):
        assert exact == expected_exact
        assert floats == expected_floats or floats == pytest.approx(
            expected_floats, rel=1e-9
        )


def _to_sorted_rows(table: pa.Table) -> list[tuple[str, list]]:
    """Return the rows as sorted (repr of non-float values, list of float values) pairs."""
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    rows = [
        (
            repr([row[name] for name in row if name not in float_cols]),
            [row[name] for name in float_cols],
        )
        for row in table.to_pylist()
    ]
    return sorted(rows, key=repr)
