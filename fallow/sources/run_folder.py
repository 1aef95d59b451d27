"""The output folder of a resumable job.

Layout::

    <folder>/<dataset>/                    data files of one dataset
    <folder>/_run/settings-<digest>.json   settings the run was started with
    <folder>/_run/finished/<dataset>       commit marker, written after the data; holds the schema
    <folder>/_COMPLETE                     run completion marker, written last

Nothing is overwritten or renamed, so the layout is also safe on object stores. A dataset left
partially written by an interrupted run is retried at ``<dataset>.retry-1``, and the commit marker
in ``finished`` identifies the valid attempt. Only streaming jobs delete anything, and only
superseded datasets that they wrote since they were last started.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Mapping
from dataclasses import asdict, is_dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fallow.session import (
    mark_materialized,
    new_shared_path,
    get_parquet_options,
    run_concurrently,
)
from fallow.sources.files import Location

_RETRY_MARKER = ".retry-"


class RunFolderError(RuntimeError):
    """Raised when a folder cannot be used for the run or lacks the requested data."""


class RunFolder:
    """A folder of write-once datasets, with a commit marker for each finished one."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._root = Location(spark, path)
        self.path = self._root.path
        self._written: dict[str, str] = {}

    @classmethod
    def start(
        cls, spark: SparkSession, path: str | None, job: str, **settings
    ) -> RunFolder:
        """Start a run, or resume one that was started with the same settings and input.

        If no path is given, the run uses a new folder under the cluster's shared folder.
        """
        run = cls(spark, path or new_shared_path(spark, job))
        text = json.dumps(
            {"job": job, **settings}, default=_plain, indent=2, sort_keys=True
        )
        marker = (
            run._root
            / f"_run/settings-{hashlib.sha256(text.encode()).hexdigest()[:16]}.json"
        )
        if not marker.exists():
            if (run._root / "_run").names():
                raise RunFolderError(
                    f"{run.path} holds a run with other settings or other input"
                )
            if set(run._root.names()) - {"_run"}:
                raise RunFolderError(f"{run.path} is not empty")
            marker.create(text)
        return run

    def stage(self, name: str) -> RunFolder:
        """Start or resume a stage as a nested run and return its folder."""
        return RunFolder.start(self.spark, f"{self.path}/{name}", name)

    def is_started(self) -> bool:
        return (self._root / "_run").exists()

    def is_complete(self) -> bool:
        return (self._root / "_COMPLETE").exists()

    def mark_complete(self) -> None:
        if not self.is_complete():
            (self._root / "_COMPLETE").create()

    def finished(self) -> dict[str, str]:
        """Return the path of every committed dataset, keyed by name."""
        folders = (self._root / "_run/finished").names()
        return {
            folder.partition(_RETRY_MARKER)[0]: f"{self.path}/{folder}"
            for folder in folders
        }

    def store(
        self,
        name: str,
        build: Callable[[], DataFrame],
        partition_by: tuple[str, ...] = (),
    ) -> DataFrame:
        """Write a Parquet dataset unless it is already committed, then read it back."""

        def write_parquet(path: str) -> str:
            df = build()
            writer = df.write.options(**get_parquet_options(df))
            writer.parquet(path, mode="errorifexists", partitionBy=list(partition_by))
            return df.schema.json()

        self.produce(name, write_parquet)
        return mark_materialized(self.read(name))

    def store_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Store several datasets concurrently."""
        dfs = run_concurrently(
            self.spark, lambda name: self.store(name, builders[name]), builders
        )
        return dict(zip(builders, dfs))

    def produce(self, name: str, write: Callable[[str], str | None]) -> str:
        """Return the dataset's path, first calling ``write`` on an unused path if not committed.

        The return value of ``write`` is saved in the dataset's commit marker.
        """
        folder, is_committed = self._attempt(name)
        path = f"{self.path}/{folder}"
        if not is_committed:
            self._record(folder).create(write(path) or "")
            self._written[name] = folder
        return path

    def retire(self, is_superseded: Callable[[str], bool]) -> None:
        """Delete superseded datasets, but only those written by this instance."""
        for name in [name for name in self._written if is_superseded(name)]:
            folder = self._written.pop(name)
            self._record(folder).discard()
            (self._root / folder).discard()

    def has(self, name: str) -> bool:
        return self._attempt(name)[1]

    def read(self, name: str) -> DataFrame:
        """Read a committed Parquet dataset."""
        folder, is_committed = self._attempt(name)
        if not is_committed:
            raise RunFolderError(f"{self.path} has no finished dataset {name}")
        path = f"{self.path}/{folder}"
        schema_json = self._record(folder).read_text()
        if (
            not schema_json
        ):  # The run stopped between creating the marker and writing its contents.
            return self.spark.read.parquet(path)
        schema = StructType.fromJson(json.loads(schema_json))
        df = self.spark.read.schema(schema).parquet(path)
        return df if df.columns == schema.names else df.select(schema.names)

    def _record(self, folder: str) -> Location:
        return self._root / f"_run/finished/{folder}"

    def _attempt(self, name: str) -> tuple[str, bool]:
        """Return ``(folder, is_committed)`` for the committed attempt or the first unused one."""
        for attempt in count():
            folder = f"{name}{_RETRY_MARKER}{attempt}" if attempt else name
            is_committed = self._record(folder).exists()
            if is_committed or not (self._root / folder).exists():
                return folder, is_committed


def _plain(value: object) -> object:
    if hasattr(value, "identity"):
        return value.identity()
    return {type(value).__name__: asdict(value)} if is_dataclass(value) else str(value)
