"""Test columns of large tables for membership in a set of ids, such as the accounts to erase.

This is the hot path of every erasure, so it avoids shuffling the large table whenever possible.
It uses the first strategy that passes its size check:

1. Broadcast the ids.
2. Pack the ids into a bitmap and broadcast it. Sequence-generated ids take under two bits each,
   so even a set drawn from a billion accounts stays below 200 MB.
3. Shuffle the table, salting its skewed keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, lit, posexplode

from fallow.operators.lookup import Lookup, broadcast_limits

_MAX_UNPACKED_BYTES = 64 * 1024 * 1024

# Each bitmap block covers 1,024 consecutive ids using 16 64-bit words.
_WORDS_PER_BLOCK = 16
_BLOCK_INDEX_EXPR = "shiftright(bigint(`{0}`), 10)"
_WORD_INDEX_EXPR = "int(shiftright(`{0}`, 6) & 15)"
_BIT_MASK_EXPR = "shiftleft(1L, int(`{0}` & 63))"


class IdSet:
    """A set of ids, built from a DataFrame with one integer column of distinct, non-null values.

    Attributes:
        is_small: Whether the set can be broadcast, so that membership tests need no shuffle.
    """

    def __init__(self, df: DataFrame):
        (id_column,) = df.columns
        lookup_df = df.withColumn("_found", lit(True))
        self._lookup = Lookup(lookup_df, id_column, max_bytes=_MAX_UNPACKED_BYTES)
        self._is_packed = False
        self.frame = self._lookup.frame.select(id_column)
        if not self._lookup.is_small and max(broadcast_limits(df.sparkSession)) > 0:
            bitmap_lookup = Lookup(_pack_bitmap(self.frame, id_column), "_block")
            if bitmap_lookup.is_small:
                self._lookup = bitmap_lookup
                self._is_packed = True
        self.is_small = self._lookup.is_small

    def keep(self, df: DataFrame, column: str) -> DataFrame:
        """Return rows whose ``column`` value is in the set."""
        return self._join(df, column, "left_semi")

    def exclude(self, df: DataFrame, column: str) -> DataFrame:
        """Return rows whose ``column`` value is null or not in the set."""
        return self._join(df, column, "left_anti")

    def flag(
        self,
        df: DataFrame,
        flag_columns: Mapping[str, str],
        primary_key: Sequence[str] = (),
    ) -> DataFrame:
        """For each ``column: flag``, add a boolean indicating whether the value is in the set.

        If a shuffle is required, passing ``primary_key`` ensures the table is shuffled only once,
        regardless of how many columns are tested.
        """
        if not self.is_small and primary_key and len(flag_columns) > 1:
            return self._flag_through_cells(df, flag_columns, list(primary_key))
        joined_df = df
        for column, flag in flag_columns.items():
            joined_df = self._join(joined_df, column, "left", suffix=flag)
        flag_exprs = (
            expr(f"_found{flag} IS NOT NULL AS {flag}")
            for flag in flag_columns.values()
        )
        return joined_df.select(*df.columns, *flag_exprs)

    def _flag_through_cells(
        self, df: DataFrame, flag_columns: Mapping[str, str], primary_key: list[str]
    ) -> DataFrame:
        """Explode and test the columns, then join one bitmask per matched row back to ``df``."""
        exploded_df = df.select(
            *primary_key, posexplode(array(*flag_columns)).alias("_position", "_value")
        )
        bitmasks_df = (
            self.keep(exploded_df.filter("_value IS NOT NULL"), "_value")
            .groupBy(primary_key)
            .agg(expr("bit_or(shiftleft(1L, _position)) AS _hits"))
        )
        flag_exprs = (
            expr(f"getbit(_hits, {position}) <=> 1 AS {flag}")
            for position, flag in enumerate(flag_columns.values())
        )
        return df.join(bitmasks_df, primary_key, "left").select(
            *df.columns, *flag_exprs
        )

    def _join(
        self, df: DataFrame, column: str, how: str, suffix: str = ""
    ) -> DataFrame:
        if not self._is_packed:
            return self._lookup.join(df, column, how=how, suffix=suffix)
        indexed_df = df.withColumn("_block", expr(_BLOCK_INDEX_EXPR.format(column)))
        is_bit_set = f"_found{suffix}[{_WORD_INDEX_EXPR.format(column)}] & {_BIT_MASK_EXPR.format(column)} <> 0"
        joined_df = self._lookup.join(
            indexed_df, "_block", how=how, suffix=suffix, where=is_bit_set
        )
        return joined_df.drop("_block")


def _pack_bitmap(ids_df: DataFrame, column: str) -> DataFrame:
    """Pack the ids into a bitmap, with one row per non-empty block."""
    block_index, word_index, bit_mask = (
        template.format(column)
        for template in (_BLOCK_INDEX_EXPR, _WORD_INDEX_EXPR, _BIT_MASK_EXPR)
    )
    word_exprs = (
        expr(f"bit_or(IF({word_index} = {position}, {bit_mask}, 0))")
        for position in range(_WORDS_PER_BLOCK)
    )
    return ids_df.groupBy(expr(block_index).alias("_block")).agg(
        array(*word_exprs).alias("_found")
    )
