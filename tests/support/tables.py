"""Helpers for writing small snapshots and collecting results as plain Python values."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from fallow.sources.schemas import ALL_TABLES, get_declared_columns

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(12,2)": pa.decimal128(12, 2),
}


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def write_table(path, table, rows):
    """Write dictionary rows to a single Parquet file. Omitted columns are written as null."""
    schema = pa.schema(
        (name, ARROW_TYPES[dtype])
        for name, dtype in get_declared_columns(table).items()
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_snapshot(snapshot_dir, tables, table_names=ALL_TABLES):
    """Write a snapshot, creating an empty table for any that is not provided."""
    for name in table_names:
        write_table(f"{snapshot_dir}/{name}.parquet", name, tables.get(name, []))
    return str(snapshot_dir)


def read_snapshot(snapshot_dir):
    """Read each snapshot table into a new list. Rows are cached and shared, so don't mutate them."""
    return {
        name: list(_read_table(f"{snapshot_dir}/{name}.parquet")) for name in ALL_TABLES
    }


@cache
def _read_table(path):
    return pq.read_table(path).to_pylist()


def collect_dicts(df):
    """Collect a DataFrame's rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_unique_tuples(df):
    """Collect rows as a set of tuples. Fail on duplicates, which a set would otherwise hide."""
    counts = Counter(tuple(row.values()) for row in collect_dicts(df))
    assert (
        max(counts.values(), default=1) == 1
    ), f"repeated rows: {counts.most_common(3)}"
    return set(counts)


def to_multiset(rows):
    """Convert dictionary rows to a multiset for order-independent comparison."""

    def normalize(value):
        if isinstance(value, datetime):
            return value.astimezone(timezone.utc)
        return round(value, 9) if isinstance(value, float) else value

    return Counter(
        tuple((name, normalize(row[name])) for name in sorted(row)) for row in rows
    )


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:3]}\nmissing: {missing[:3]}"


def run_sql(query, snapshot_dir):
    with duckdb.connect() as connection:
        for name in ALL_TABLES:
            connection.read_parquet(f"{snapshot_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(query))


def assert_matches_sql(df, query, snapshot_dir):
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""

    def get_column_types(table):
        return [
            (f.name, "timestamp" if pa.types.is_timestamp(f.type) else f.type)
            for f in table.schema
        ]

    actual = df.toArrow()
    expected = run_sql(query, snapshot_dir)
    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def get_physical_plan(df):
    """Return the output of ``explain("formatted")`` as a string."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def get_file_stats(directory):
    """Return the size and mtime of every file under a directory, for detecting modifications."""
    files = (path for path in Path(directory).rglob("*") if path.is_file())
    return {str(path): (path.stat().st_size, path.stat().st_mtime_ns) for path in files}


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
