"""Utilities for reading inbox streams and running streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fallow.session import short_lived_tables
from fallow.sources.run_folder import RunFolder
from fallow.sources.schemas import get_schema_ddl
from fallow.streaming.tables import AppendOnlyTable, KeyedTable

MAX_FILES_CONF_KEY = "spark.fallow.maxFilesPerBatch"
DEFAULT_FILES_PER_BATCH = 10_000

# Use RocksDB because state has one row per account, which is too large for the executor heaps.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_inbox_stream(spark: SparkSession, inbox: str, table: str) -> DataFrame:
    """Read a table's incoming Parquet files as a stream, using its declared schema."""
    max_files = spark.conf.get(MAX_FILES_CONF_KEY, str(DEFAULT_FILES_PER_BATCH))
    reader = spark.readStream.schema(get_schema_ddl(table)).option(
        "maxFilesPerTrigger", max_files
    )
    return reader.parquet(f"{inbox}/{table}", recursiveFileLookup=True)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the callback that writes its micro-batches to an output table.

    The checkpoint is stored in the same run folder as the table, so recreating the job with the
    same output folder resumes where it stopped.

    Attributes:
        store_batch: Called with each batch and its id. Its last write must be the one to ``table``.
        side_outputs: Additional streams to append unchanged, keyed by output folder name.
    """

    run: RunFolder
    stream: DataFrame
    table: AppendOnlyTable | KeyedTable
    store_batch: Callable[[DataFrame, int], None]
    output_mode: str = "append"
    side_outputs: Mapping[str, DataFrame] = field(default_factory=dict)

    def start(self, **trigger) -> list[StreamingQuery]:
        """Start the job's queries with a trigger such as ``processingTime="5 minutes"``."""
        main_writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self._take
        )
        writers = {"main": main_writer}
        for name, stream in self.side_outputs.items():
            path = f"{self.run.path}/{name}"
            writers[name] = stream.writeStream.format("parquet").option("path", path)
        checkpoint_root = f"{self.run.path}/checkpoints"
        with _with_default_conf(self.run.spark, ROCKSDB_STATE_STORE_CONF):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{checkpoint_root}/{name}"
                )
                for name, writer in writers.items()
            ]

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the queries, and return the output table."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.table.read()

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            # The batch is already written, but Spark must execute it to commit the streaming state.
            batch_df.write.format("noop").mode("append").save()
            return
        with short_lived_tables():
            self.store_batch(batch_df, batch_id)


@contextmanager
def _with_default_conf(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults to unset config keys. A query keeps the config it started with."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
