"""Parquet tables with exactly-once writes for each micro-batch.

Each batch is stored as a :class:`RunFolder` dataset named after its batch ID. When Spark retries a
batch after a failure, a committed dataset is left unchanged, and readers never see partial writes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from fallow.session import create_local_dataframe
from fallow.sources.files import Location
from fallow.sources.run_folder import RunFolder

INITIAL_BATCH_ID = -1


class AppendOnlyTable:
    """An append-only table stored as one dataset per batch."""

    def __init__(self, folder: RunFolder, schema: str):
        self.folder = folder
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names

    def has(self, batch_id: int) -> bool:
        return self.folder.has(f"batch_{batch_id}")

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Append a batch and return its stored rows."""
        return self.folder.store(f"batch_{batch_id}", lambda: df.select(self.columns))

    def read(self, after: float = -math.inf) -> DataFrame:
        """Read all batches, or only those with a batch ID greater than ``after``."""
        batches = _list_numbered_datasets(self.folder, "batch").items()
        return _read_parquet(
            self.folder,
            self.schema,
            [path for batch_id, path in batches if batch_id > after],
        )


class KeyedTable:
    """A merge-on-read table with one row per key, supporting upserts and deletes.

    A batch writes only its own changes, so its cost doesn't depend on the size of the table.
    Reads merge the changes into the latest snapshot, which is rebuilt every ``copy_every`` batches.
    Data older than the previous snapshot is then removed, so readers have one interval to finish.
    """

    def __init__(
        self, folder: RunFolder, schema: str, key: Sequence[str], copy_every: int = 20
    ):
        self.folder = folder
        self.key = list(key)
        self.columns = StructType.fromDDL(schema).names
        self.copy_every = copy_every
        self._changes = AppendOnlyTable(
            folder, f"{schema}, _deleted boolean, _batch bigint"
        )

    def has(self, batch_id: int) -> bool:
        return self._changes.has(batch_id)

    def begin_with(self, df: DataFrame) -> None:
        """Write the initial snapshot before the first batch. This is a no-op on restart."""
        self.folder.store(f"copy_{INITIAL_BATCH_ID}", lambda: df.select(self.columns))

    def upsert(
        self, batch_id: int, df: DataFrame, deleted: Column | bool = False
    ) -> None:
        """Upsert one row per key. Where ``deleted`` is true, delete the key instead."""
        metadata_cols = {
            "_deleted": lit(deleted),
            "_batch": lit(batch_id).cast("bigint"),
        }
        self._changes.append(batch_id, df.withColumns(metadata_cols))
        if (batch_id + 1) % self.copy_every == 0:
            self.folder.store(f"copy_{batch_id}", self.read)
            self.folder.retire(
                lambda name: _parse_dataset_number(name) < batch_id - self.copy_every
            )

    def read(self) -> DataFrame:
        snapshot_id = max(
            _list_numbered_datasets(self.folder, "copy"), default=-math.inf
        )
        latest_changes = (
            self._changes.read(after=snapshot_id)
            .groupBy(self.key)
            .agg(max_by(struct(*self.columns, "_deleted"), "_batch").alias("row"))
            .select("row.*")
        )
        upserts = latest_changes.filter("NOT _deleted").select(self.columns)
        if snapshot_id == -math.inf:
            return upserts
        unchanged = self.folder.read(f"copy_{snapshot_id}").join(
            latest_changes, self.key, "left_anti"
        )
        return upserts.unionByName(unchanged)


class PartitionedState:
    """Streaming state stored in files partitioned by the integer expression ``part``.

    A batch reads the current version of the partitions it affects and writes their next version.
    Its cost therefore depends on the size of those partitions, not on the number of earlier
    batches. A non-empty partition must retain at least one row.
    """

    def __init__(self, folder: RunFolder, schema: str, part: Column):
        self.folder = folder
        self.schema = schema
        self.part = part
        self._parts_in: dict[str, list[int]] = {}

    def read(self, partitions: Iterable[int], before: float = math.inf) -> DataFrame:
        """Read the latest version of the given partitions, optionally before a given batch."""
        versions = self._versions(before)
        paths = [
            f"{versions[partition][1]}/_part={partition}"
            for partition in partitions
            if partition in versions
        ]
        return _read_parquet(self.folder, self.schema, paths)

    def update(
        self,
        batch_id: int,
        partitions: Sequence[int],
        merge: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Replace the given partitions with the output of ``merge`` and return the stored result."""

        def merge_partitions() -> DataFrame:
            current = self.read(partitions, before=batch_id)
            merged = merge(current).select(*current.columns, self.part.alias("_part"))
            return merged.hint("rebalance", "_part")

        stored = self.folder.store(f"batch_{batch_id}", merge_partitions, ("_part",))
        retained_batch_ids = {
            version for version, _ in self._versions(batch_id).values()
        }
        self.folder.retire(
            lambda name: _parse_dataset_number(name)
            not in {batch_id, *retained_batch_ids}
        )
        return stored.drop("_part")

    def _versions(self, before: float) -> dict[int, tuple[int, str]]:
        """Map each partition to the ID and path of its latest batch earlier than ``before``."""
        batches = sorted(_list_numbered_datasets(self.folder, "batch").items())
        self._parts_in = {
            path: self._parts_in.get(path) or self._list(path) for _, path in batches
        }
        earlier_batches = (batch for batch in batches if batch[0] < before)
        return {
            partition: batch
            for batch in earlier_batches
            for partition in self._parts_in[batch[1]]
        }

    def _list(self, path: str) -> list[int]:
        names = Location(self.folder.spark, path).names()
        return [
            int(name.removeprefix("_part="))
            for name in names
            if name.startswith("_part=")
        ]


def _read_parquet(folder: RunFolder, schema: str, paths: Sequence[str]) -> DataFrame:
    if not paths:
        return create_local_dataframe(folder.spark, [], schema)
    return folder.spark.read.schema(schema).parquet(*paths)


def _parse_dataset_number(dataset: str) -> int:
    return int(dataset.partition("_")[2])


def _list_numbered_datasets(folder: RunFolder, prefix: str) -> dict[int, str]:
    """Return the paths of committed datasets named ``<prefix>_<number>``, keyed by number."""
    committed = folder.finished().items()
    return {
        _parse_dataset_number(name): path
        for name, path in committed
        if name.startswith(f"{prefix}_")
    }
