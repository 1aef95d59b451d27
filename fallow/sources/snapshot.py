"""Snapshots of the account database, validated against the declared schemas on load."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from fallow.session import create_local_dataframe, run_concurrently, union_all
from fallow.sources.files import Location, fingerprint_files
from fallow.sources.layout import DECLARED_LAYOUT, Layout
from fallow.sources.run_folder import RunFolder, RunFolderError
from fallow.sources.schemas import (
    LINKED,
    LINKED_SOURCES,
    LOANS,
    OPTIONAL_SOURCES,
    get_schema_ddl,
    get_declared_columns,
)

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


class SchemaError(ValueError):
    """Raised when a table or required column is missing, or a column has the wrong type."""


class Snapshot:
    """The tables of one database state, accessed by name and loaded lazily.

    Args:
        origin: Where the tables come from.
        loader: Returns the named table, or None if it does not exist.
        version: A version identifier, or a callable that computes one. An interrupted run resumes
            only with the same origin and version. Defaults to an id unique to this instance.
        layout: How the tables differ from the declared schemas.
    """

    def __init__(
        self,
        spark: SparkSession,
        origin: str,
        loader: Callable[[str], DataFrame | None],
        version: str | Callable[[], str] | None = None,
        layout: Layout = DECLARED_LAYOUT,
    ):
        self.spark = spark
        self.origin = origin
        self.layout = layout
        self._find = loader
        self._version = version or f"unnamed {uuid.uuid4().hex}"
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Snapshot:
        """Create a snapshot from ``<table>.parquet`` datasets or a completed job's output folder.

        The version is a fingerprint of the files.
        """
        root = Location(spark, folder)
        run = RunFolder(spark, folder)
        if run.is_started():
            if not run.is_complete():
                raise RunFolderError(f"{folder} holds a run that did not finish")
            return cls.from_run(run)

        def load_table(table: str) -> DataFrame | None:
            location = root / f"{table}.parquet"
            return spark.read.parquet(location.path) if location.exists() else None

        def compute_version() -> str:
            datasets = (name for name in root.names() if name.endswith(".parquet"))
            return fingerprint_files(
                spark, [f"{root.path}/{name}" for name in datasets]
            )

        return cls(spark, root.qualified(), load_table, compute_version)

    @classmethod
    def from_run(cls, run: RunFolder) -> Snapshot:
        """Create a snapshot from the tables that a run has committed so far."""
        return cls(
            run.spark,
            Location(run.spark, run.path).qualified(),
            lambda table: run.read(table) if run.has(table) else None,
            lambda: fingerprint_files(run.spark, list(run.finished().values())),
        )

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, namespace: str, version: str | None = None
    ) -> Snapshot:
        """Create a snapshot from catalog tables. Joins use their bucketing and partitioning."""

        def load_table(table: str) -> DataFrame | None:
            name = f"{namespace}.{table}"
            return spark.table(name) if spark.catalog.tableExists(name) else None

        return cls(spark, namespace, load_table, version)

    @classmethod
    def from_frames(
        cls,
        spark: SparkSession,
        tables: Mapping[str, DataFrame],
        version: str | None = None,
    ) -> Snapshot:
        return cls(spark, "the given frames", dict(tables).get, version)

    @classmethod
    def from_layers(cls, layers: Sequence[Snapshot]) -> Snapshot:
        """Overlay snapshots, reading each table from the last layer that contains it."""

        def load_table(table: str) -> DataFrame | None:
            candidates = (layer._find(table) for layer in reversed(layers))
            return next((df for df in candidates if df is not None), None)

        return cls(
            layers[0].spark,
            " + ".join(layer.origin for layer in layers),
            load_table,
            lambda: " + ".join(layer.version for layer in layers),
            layers[0].layout,
        )

    @cached_property
    def version(self) -> str:
        return self._version() if callable(self._version) else self._version

    def identity(self) -> dict[str, object]:
        """Return the metadata that a run records to detect changed input when it resumes."""
        return {"origin": self.origin, "version": self.version, "layout": self.layout}

    def __contains__(self, table: str) -> bool:
        return table in self._opened or self._find(table) is not None

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self._open(table)
        return self._opened[table]

    @property
    def loan_history(self) -> DataFrame:
        """All current and past loans."""
        return self[self.layout.loan_history]

    def datasets(self, tables: Sequence[str]) -> list[str]:
        """Return the dataset names that the layout uses to store the given tables."""
        if not (self.layout.separate_sources and LINKED in tables):
            return list(tables)
        sources = (
            name
            for name in LINKED_SOURCES
            if name not in OPTIONAL_SOURCES or name in self
        )
        return [*(table for table in tables if table != LINKED), *sources]

    def source_rows(self, *sources: str) -> DataFrame:
        """Return the linked_record rows from the given source tables."""
        return self[LINKED].filter(col("source_table").isin(*sources))

    def require(self, *tables: str) -> Snapshot:
        """Load and validate tables eagerly, reporting all failures in a single SchemaError."""

        def try_load_table(table: str) -> str | None:
            try:
                self._opened[table] = self._open(table)
            except SchemaError as error:
                return str(error)
            return None

        pending = [
            table for table in dict.fromkeys(tables) if table not in self._opened
        ]
        errors = [
            msg for msg in run_concurrently(self.spark, try_load_table, pending) if msg
        ]
        if errors:
            raise SchemaError("; ".join(errors))
        return self

    def with_tables(
        self, updates: Mapping[str, DataFrame], version: str | None = None
    ) -> Snapshot:
        """Return a new snapshot with the given tables replaced."""
        snapshot = Snapshot(self.spark, self.origin, self._find, version, self.layout)
        snapshot._opened = {**self._opened, **updates}
        return snapshot

    def with_layout(self, layout: Layout) -> Snapshot:
        """Return a snapshot that reads the same stored tables with a different layout."""
        return Snapshot(
            self.spark, self.origin, self._find, lambda: self.version, layout
        )

    def _open(self, table: str) -> DataFrame:
        df = self._find(table)
        if df is None and table == LINKED:
            df = self._stack_sources()
        if df is None:
            raise SchemaError(f"table {table} is missing from {self.origin}")
        schema_table = LOANS if table == self.layout.loan_history else table
        return conform_to_schema(self.layout.from_site(df, table), table, schema_table)

    def _stack_sources(self) -> DataFrame | None:
        """Build linked_record as the union of its separately stored source tables."""
        loaded = zip(
            LINKED_SOURCES, run_concurrently(self.spark, self._find, LINKED_SOURCES)
        )
        sources = {name: df for name, df in loaded if df is not None}
        if not sources:
            return None
        missing = sorted(LINKED_SOURCES.keys() - sources.keys() - OPTIONAL_SOURCES)
        if missing:
            raise SchemaError(
                f"tables {', '.join(missing)} are missing from {self.origin}"
            )
        empty_df = create_local_dataframe(self.spark, [], get_schema_ddl(LINKED))
        for name, df in sources.items():
            self._opened[name] = conform_to_schema(
                self.layout.from_site(df, name), name
            )
        return union_all(
            [empty_df, *(_to_linked_records(self[name], name) for name in sources)]
        )


Source = str | os.PathLike | Snapshot | Sequence[str]


def open_snapshot(spark: SparkSession, source: Source, *tables: str) -> Snapshot:
    """Return a job's input snapshot with the given tables loaded and validated.

    Given several folders, each table is read from the last one that contains it. This lets staging
    or review output be overlaid on the snapshot it was derived from.
    """
    if isinstance(source, str | os.PathLike):
        source = Snapshot.from_folder(spark, os.fspath(source))
    elif not isinstance(source, Snapshot):
        source = Snapshot.from_layers(
            [Snapshot.from_folder(spark, folder) for folder in source]
        )
    return source.require(*tables)


def _to_linked_records(df: DataFrame, source_table: str) -> DataFrame:
    """Convert a source table to linked_record rows.

    Undeclared columns are renamed to ``<source_table>__<column>``. Otherwise an ``owner`` column
    that references a library, for example, would be mistaken for the account column of that name.
    """
    declared = get_declared_columns(source_table)
    columns = [
        name if name in declared else f"{source_table}__{name}" for name in df.columns
    ]
    return df.toDF(*columns).withColumn("source_table", lit(source_table))


def conform_to_schema(
    df: DataFrame, table: str, schema_table: str | None = None
) -> DataFrame:
    """Cast columns to their declared types, allowing only lossless casts.

    Narrower integers are widened, and timestamps without a time zone are treated as UTC. Any other
    mismatch raises SchemaError. Extra columns are kept, after the declared ones. For a table with
    no declared schema of its own, ``schema_table`` names the table whose schema applies.
    """
    dtypes = dict(df.dtypes)
    declared = get_declared_columns(schema_table or table)
    casts: dict[str, Column] = {}
    errors = []
    for column, target in declared.items():
        actual = dtypes.get(column)
        if actual == target:
            continue
        if actual is None:
            errors.append(f"column {table}.{column} is missing")
        elif (
            target in _INTEGER_TYPES
            and actual in _INTEGER_TYPES[: _INTEGER_TYPES.index(target)]
        ):
            casts[column] = col(column).cast(target)
        elif (actual, target) == ("timestamp_ntz", "timestamp"):
            casts[column] = concat(col(column).cast("string"), lit("Z")).cast(target)
        else:
            errors.append(f"column {table}.{column} is {actual}, not {target}")
    if errors:
        raise SchemaError("; ".join(errors))
    if casts:
        df = df.withColumns(casts)
    column_order = [*declared, *(column for column in dtypes if column not in declared)]
    return df if df.columns == column_order else df.select(column_order)
