"""Partitioning of similarity join candidates into tiles of bounded size.

Texts whose buckets have the same leader form a *group*. Large groups are split into blocks, and a
*tile* holds the texts of one or two blocks for a task to compare. Counting links requires every
pair of blocks. Clustering does not, since texts that are already connected need not be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from fallow.llm.frames import build_lookup
from fallow.session import materialize

TILE_COLUMNS = ("leader", "low", "high")

_RING_OFFSETS = (-1, 0, 1)


class Tiling:
    """Strategies for assigning candidates to tiles.

    Each returns one row per text and tile (keyed by :data:`TILE_COLUMNS`), with the text's
    ``block``.

    Args:
        texts: ``id``, ``version`` and ``text``.
        candidates: ``id``, ``version``, ``size``, ``copies``, and the ``shared`` buckets' leaders.
        block_texts, block_grams: Approximate number of texts and total n-grams per block.
    """

    def __init__(
        self,
        texts: DataFrame,
        candidates: DataFrame,
        block_texts: int,
        block_grams: int,
    ):
        self._texts, self._candidates = texts, candidates
        self._block_texts = block_texts
        self._block_grams = block_grams
        large_groups = (
            _explode_by_leader(candidates)
            .groupBy("leader")
            .agg(self._blocks_for(count("*"), F.sum("size")).alias("blocks"))
            .filter("blocks > 1")
        )
        self._large = build_lookup(large_groups, "leader")

    def complete(self) -> DataFrame:
        """Pair each block with every block in its group."""
        return _assign_tiles(self._in_blocks(), expr("sequence(0, blocks - 1)"))

    def ring(self) -> DataFrame:
        """Pair each block with itself and its two neighbours. The cost is linear in group size."""
        partner_blocks = (
            pmod(col("block") + offset, "blocks") for offset in _RING_OFFSETS
        )
        return _assign_tiles(self._in_blocks(), array_distinct(array(*partner_blocks)))

    def beyond_ring(self, components: DataFrame) -> DataFrame | None:
        """Return tiles that could merge the ring's ``components``, or None if it covered all pairs.

        Texts outside a group's largest component are paired with all others. Texts inside it are
        paired only with those outside, and are not shuffled at all if there are none.
        """
        incomplete_groups = self._large.frame.filter(col("blocks") > len(_RING_OFFSETS))
        if incomplete_groups.isEmpty():
            return None
        members = materialize(
            build_lookup(incomplete_groups, "leader")
            .join(
                _explode_by_leader(self._candidates).select("id", "size", "leader"),
                "leader",
            )
            .join(components.withColumnRenamed("node", "id"), "id", "left")
            .withColumn("component", coalesce("component", "id"))
        )
        members = build_lookup(self._divided_groups(members), "leader").join(
            members, "leader"
        )
        member_texts = self._with_texts(
            self._candidates.join(members, "id", "left_semi")
        )

        # Blocks outside the largest component are numbered first.
        id_hash = xxhash64("id")
        n_outside = col("outside_blocks")
        is_outside = col("component") != col("largest")
        block = when(is_outside, pmod(id_hash, n_outside)).otherwise(
            n_outside + pmod(id_hash, "blocks")
        )
        n_partners = when(is_outside, n_outside + col("blocks")).otherwise(n_outside)
        block_members = member_texts.join(members.drop("size"), "id").withColumn(
            "block", block
        )
        return _assign_tiles(block_members, sequence(lit(0), n_partners - 1))

    def _divided_groups(self, members: DataFrame) -> DataFrame:
        """Find each multi-component group's ``largest`` component and the blocks the rest need."""
        outside_totals = (
            F.sum(name) - F.max("part")[name] for name in ("texts", "grams")
        )
        return (
            members.groupBy("leader", "component")
            .agg(count("*").alias("texts"), F.sum("size").alias("grams"))
            .withColumn("part", struct("texts", "grams", "component"))
            .groupBy("leader")
            .agg(
                F.max("part")["component"].alias("largest"),
                self._blocks_for(*outside_totals).alias("outside_blocks"),
            )
            .filter("outside_blocks > 0")
        )

    def _blocks_for(self, text_count: Column, ngram_count: Column) -> Column:
        load = greatest(text_count / self._block_texts, ngram_count / self._block_grams)
        return least(ceil(load), text_count)

    def _in_blocks(self) -> DataFrame:
        members = _explode_by_leader(self._with_texts(self._candidates))
        return (
            self._large.join(members, "leader", how="left")
            .withColumn("blocks", coalesce("blocks", lit(1)))
            .withColumn("block", pmod(xxhash64("id"), "blocks"))
        )

    def _with_texts(self, candidates: DataFrame) -> DataFrame:
        candidate_keys = build_lookup(
            candidates.select("id", "version"), "id", "version"
        )
        texts = candidate_keys.join(
            self._texts, "id", "version", unique=True
        ).dropDuplicates(["id"])
        return texts.join(candidates.drop("version"), "id")


def _explode_by_leader(candidates: DataFrame) -> DataFrame:
    return candidates.withColumn("leader", explode(array_distinct("shared.leader")))


def _assign_tiles(block_members: DataFrame, partner_blocks: Column) -> DataFrame:
    return (
        block_members.withColumn("partner", explode(partner_blocks))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select(*TILE_COLUMNS, "block", "id", "copies", "shared", "text")
    )
