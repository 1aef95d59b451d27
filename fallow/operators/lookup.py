"""Join a lookup table to a DataFrame whose join keys may be heavily skewed.

A few system accounts, one large library or one shelter's address can make up a third of a table,
and the lookup side often grows with the data. :class:`Lookup` checks the size of the lookup table
and broadcasts it only if it fits. Otherwise it falls back to a shuffle join, salting each skewed
key in proportion to its share of the rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    map_keys,
    map_values,
    octet_length,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from fallow.session import (
    create_local_dataframe,
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

BROADCAST_SETTING = "spark.fallow.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024

_ROW_OVERHEAD_BYTES = 24
_FIELD_BYTES = 8
# Sorted ids and constant columns compress well, so they are far larger in memory than on disk.
_EXPANSION_IN_MEMORY = 64
_SPLITS_PER_PARTITION = 4
_SKEW_CHECK_MIN_BYTES = 64 * 1024 * 1024


class Lookup:
    """A lookup table with one or a few rows per join key.

    Tables with variable-width columns are always measured, because file size does not predict their
    in-memory size. Fixed-width tables skip this step if their file size is a small fraction of the
    limit. ``max_bytes`` lowers the session's broadcast limit for this table. The limit is divided
    by ``joins``, the number of joins per task, because each join may hold its own hash table.

    Attributes:
        frame: The lookup DataFrame, materialized unless it can be broadcast on its estimate alone.
        is_small: Whether the table passed the size check for a broadcast join.
    """

    def __init__(
        self, df: DataFrame, *keys: str, max_bytes: float = math.inf, joins: int = 1
    ):
        self.keys = keys
        broadcast_limit, auto_threshold = broadcast_limits(df.sparkSession)
        broadcast_limit = min(broadcast_limit, max_bytes) / joins
        estimate_threshold = min(auto_threshold, broadcast_limit / _EXPANSION_IN_MEMORY)
        self.is_small = (
            _is_fixed_width(df.schema) and _estimated_bytes(df) <= estimate_threshold
        )
        if broadcast_limit < 0:
            df = materialize(df)
        elif not self.is_small:
            df, metrics = materialize_with_metrics(df, size=_uncompressed_bytes(df))
            self.is_small = metrics["size"] <= broadcast_limit
        self.frame = df

    def join(
        self,
        df: DataFrame,
        *on: str,
        how: str = "inner",
        suffix: str = "",
        where: str = "true",
        unique: bool = False,
    ) -> DataFrame:
        """Join the lookup table to ``df``, using the ``on`` columns of ``df`` as join keys.

        Non-key lookup columns are added with ``suffix`` appended to their names. ``where`` is an
        additional SQL join condition. Set ``unique`` if ``on`` is a unique key of ``df`` to skip
        skew detection.
        """
        join_keys = [f"_key_{key}" for key in self.keys]
        aliases = [
            f"_key_{c}" if c in self.keys else c + suffix for c in self.frame.columns
        ]
        lookup_df = self.frame.toDF(*aliases)
        conditions = [
            f"({where})",
            *(
                f"`{left}` = `{right}`"
                for left, right in zip(on, join_keys, strict=True)
            ),
        ]
        if self.is_small:
            lookup_df = broadcast(lookup_df)
        elif not unique:
            # Cast to the lookup's key types so that skewed keys hash identically on both sides.
            lookup_types = dict(lookup_df.dtypes)
            key_hash = xxhash64(
                *(col(name).cast(lookup_types[key]) for name, key in zip(on, join_keys))
            )
            skewed_keys = _find_skewed_keys(df, key_hash)
            if skewed_keys is not None:
                num_salts = coalesce("_pieces", lit(1))
                # A retried task reads the same partition, so the salt is stable across retries.
                row_salt = spark_partition_id() % num_salts
                lookup_salts = explode(sequence(lit(0), num_salts - 1))
                df = _add_salt(df, key_hash, skewed_keys, row_salt.alias("_row_salt"))
                lookup_df = _add_salt(
                    lookup_df,
                    xxhash64(*join_keys),
                    skewed_keys,
                    lookup_salts.alias("_salt"),
                )
                conditions.append("_row_salt = _salt")
        joined_df = df.join(lookup_df, expr(" AND ".join(conditions)), how)
        return joined_df.drop(*join_keys, "_row_salt", "_salt")


def broadcast_limits(spark: SparkSession) -> tuple[int, int]:
    """Return the broadcast limits in bytes for measured sizes and for optimizer estimates.

    Both are negative if broadcast joins are disabled for the session.
    """
    auto_threshold = (
        spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )
    broadcast_limit = int(
        spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    return (
        (-1, -1)
        if auto_threshold < 0
        else (broadcast_limit, min(broadcast_limit, auto_threshold))
    )


def _estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes. Does not trigger a Spark job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _is_fixed_width(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_fixed_width(field.dataType) for field in data_type)
    return not isinstance(data_type, (StringType, BinaryType, ArrayType, MapType))


def _uncompressed_bytes(df: DataFrame) -> Column:
    """Build an aggregate for the total size of all rows, including strings and nested values."""
    column_sizes = (
        _value_bytes(col(f"`{field.name}`"), field.dataType) for field in df.schema
    )
    return zeroifnull(F.sum(sum(column_sizes, lit(_ROW_OVERHEAD_BYTES))))


def _value_bytes(value: Column, data_type: DataType) -> Column:
    base_bytes = lit(_FIELD_BYTES).cast("bigint")
    if isinstance(data_type, (StringType, BinaryType)):
        return base_bytes + zeroifnull(octet_length(value))
    if isinstance(data_type, StructType):
        return sum(
            (_value_bytes(value[field.name], field.dataType) for field in data_type),
            base_bytes,
        )
    if isinstance(data_type, MapType):
        key_bytes = _value_bytes(map_keys(value), ArrayType(data_type.keyType))
        return key_bytes + _value_bytes(
            map_values(value), ArrayType(data_type.valueType)
        )
    if isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        array_bytes = aggregate(
            value,
            base_bytes,
            lambda acc, element: acc + _value_bytes(element, element_type),
        )
        return coalesce(array_bytes, base_bytes)
    return base_bytes


def _find_skewed_keys(df: DataFrame, key_hash: Column) -> DataFrame | None:
    """Return the hash and salt count of each key that exceeds one partition split, if any.

    There are always fewer skewed keys than splits, regardless of row count. Large tables are
    sampled. The estimates only affect how rows are partitioned, so the join result is still exact.
    """
    num_splits = _SPLITS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    hashes_df = df.select(key_hash.alias("key_hash"))
    if _estimated_bytes(hashes_df) > _SKEW_CHECK_MIN_BYTES:
        hashes_df = hashes_df.sample(0.01, seed=0)
    top_counts = (
        hashes_df.rollup("key_hash").count().orderBy(desc("count")).take(num_splits + 1)
    )
    if not top_counts:
        return None
    rows_per_split = max(
        1, top_counts[0]["count"] / num_splits
    )  # The rollup's grand total sorts first.
    skewed_keys = [
        (hash_value, math.ceil(count / rows_per_split))
        for hash_value, count in top_counts
        if hash_value is not None and count > rows_per_split
    ]
    return (
        create_local_dataframe(
            df.sparkSession, skewed_keys, "_heavy bigint, _pieces int"
        )
        if skewed_keys
        else None
    )


def _add_salt(
    df: DataFrame, key_hash: Column, skewed_keys: DataFrame, salt: Column
) -> DataFrame:
    joined_df = df.join(broadcast(skewed_keys), key_hash == col("_heavy"), "left")
    return joined_df.select("*", salt).drop("_heavy", "_pieces")
