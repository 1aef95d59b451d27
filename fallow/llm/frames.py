"""Column and join helpers shared by the corpus operators. All run in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    expr,
    getbit,
    lit,
    min_by,
    shiftright,
    struct,
    to_json,
    transform,
    xxhash64,
    zeroifnull,
)

from fallow.operators.lookup import Lookup
from fallow.session import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Executors that hold full documents have little memory left for a broadcast table.
MAX_BROADCAST_BYTES = 32 * 1024 * 1024

_BIT_FILTER_CELLS = 2**19


def text_or_empty(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    A column referenced inside a ``transform`` or ``filter`` lambda may otherwise be re-evaluated
    for every element, which is quadratic in text length.
    """
    return transform(array(value), lambda x: func(x))[0]


def null_safe_key(*values: Column | str) -> Column:
    """Build a struct join key in which nulls compare equal."""
    columns = (col(value) if isinstance(value, str) else value for value in values)
    return struct(
        *(column.alias(f"part_{index}") for index, column in enumerate(columns))
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def build_lookup(df: DataFrame, *keys: str) -> Lookup:
    """Build a lookup that uses a broadcast join if its measured size allows, else a salted join."""
    return Lookup(df, *keys, max_bytes=MAX_BROADCAST_BYTES)


def attach(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    output_col: str,
    unique: bool = False,
) -> DataFrame:
    """Left join ``lookup_df`` on ``key``, setting ``output_col`` to the matched ``value`` or null.

    Input columns are temporarily aliased during the join to avoid name collisions.
    """
    aliases = {name: f"field_{index}" for index, name in enumerate(df.columns)}
    aliased_columns = (
        col(quote_identifier(name)).alias(alias) for name, alias in aliases.items()
    )
    keyed_df = df.select(*aliased_columns, key.alias("key"))
    joined_df = build_lookup(lookup_df.select("key", "value"), "key").join(
        keyed_df, "key", how="left", unique=unique
    )
    passthrough = [col(alias).alias(name) for name, alias in aliases.items()]
    passthrough = [
        column
        for name, column in zip(aliases, passthrough)
        if name.lower() != output_col.lower()
    ]
    return joined_df.select(*passthrough, col("value").alias(output_col))


def split_by_bit_filter(
    df: DataFrame, row_hash: Column, hashes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches for ``hashes_df`` and non-matches.

    The 64-bit values in the ``hash`` column are broadcast as a bounded, single-hash Bloom filter.
    The false positive rate grows with the number of hashes, but there are no false negatives.
    """
    hash_col, cell_col, bits_col = (
        unique_column_name(df, name) for name in ("hash", "cell", "bits")
    )

    def to_cell_index(column: str) -> Column:
        return shiftright(column, 6).bitwiseAND(_BIT_FILTER_CELLS - 1)

    bitmap_df = hashes_df.groupBy(to_cell_index("hash").alias(cell_col)).agg(
        expr("bit_or(shiftleft(1L, int(hash & 63)))").alias(bits_col)
    )
    joined_df = df.withColumn(hash_col, row_hash).join(
        broadcast(materialize(bitmap_df)),
        to_cell_index(hash_col) == col(cell_col),
        "left",
    )
    is_set = getbit(zeroifnull(bits_col), col(hash_col).bitwiseAND(63).cast("int")) == 1
    return tuple(
        joined_df.filter(predicate).drop(hash_col, cell_col, bits_col)
        for predicate in (is_set, ~is_set)
    )


def deduplicate_by_key(df: DataFrame, key: Column) -> DataFrame:
    """Keep one row per key, chosen deterministically by the lowest full-row hash."""
    row = struct(*(col(quote_identifier(name)) for name in df.columns))
    keyed_df = df.select(key.alias("key"), row.alias("row"))
    min_hash_row = min_by("row", xxhash64(to_json("row"))).alias("row")
    return keyed_df.groupBy("key").agg(min_hash_row).select("row.*")


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
