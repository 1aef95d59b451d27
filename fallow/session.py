"""Utilities for the Spark session, shared storage and DataFrame materialization."""

from __future__ import annotations

import tempfile
import uuid
import weakref
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fallow.sources.files import TemporaryFolder

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 12

Item = TypeVar("Item")
Result = TypeVar("Result")

_materialized: weakref.WeakSet[DataFrame] = weakref.WeakSet()
_scoped_temp_folders: ContextVar[list[TemporaryFolder]] = ContextVar("short_lived")


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a SparkSession for the jobs. Callers may also use their own session."""
    builder = SparkSession.builder.appName("fallow").config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
            # A campaign compiles several hundred stages, many of them more than once.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.enabled": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, from ``spark.checkpoint.dir``.

    Only a session that runs on a single machine may leave it unset. It then gets a temporary
    folder, which is emptied when the application ends so that no personal data stays behind.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
        )
    context.setCheckpointDir(
        TemporaryFolder(spark, tempfile.mkdtemp(prefix="fallow-")).path
    )
    return context.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/fallow/{prefix}-{uuid.uuid4().hex}"


def get_parquet_options(df: DataFrame) -> dict[str, str]:
    """Return Parquet options that disable dictionary encoding for bigint and timestamp columns.

    For IDs and timestamps, it doubles the write time and saves only a few percent of space.
    """
    plain_columns = (
        name for name, dtype in df.dtypes if dtype in ("bigint", "timestamp")
    )
    return {f"parquet.enable.dictionary#{name}": "false" for name in plain_columns}


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared folder, to be deleted on application exit.

    The data survives executor loss. Unlike a checkpoint, it also gives the optimizer accurate
    size statistics and supports column pruning downstream.
    """
    if df in _materialized:
        return df
    spark = df.sparkSession
    folder = TemporaryFolder(spark, f"{get_shared_folder(spark)}/fallow")
    _scoped_temp_folders.get([]).append(folder)
    df.write.options(**get_parquet_options(df)).mode("append").parquet(folder.path)
    return mark_materialized(spark.read.schema(df.schema).parquet(folder.path))


def mark_materialized(df: DataFrame) -> DataFrame:
    """Mark a DataFrame that only reads stored tables, so that it is not materialized again."""
    _materialized.add(df)
    return df


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute aggregate metrics in the same pass."""
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    if df in _materialized:
        return df, df.agg(*aggregates).first().asDict()
    observation = Observation()
    return materialize(df.observe(observation, *aggregates)), observation.get


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """On exit, delete the tables that this thread materialized inside the block.

    Streaming jobs need this cleanup after each micro-batch.
    """
    folders: list[TemporaryFolder] = []
    token = _scoped_temp_folders.set(folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in folders:
            folder.discard()


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Submit independent Spark jobs concurrently to keep the cluster utilized."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Each thread needs its own copy of the caller's job group and scheduler pool.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so that the optimizer knows its size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
