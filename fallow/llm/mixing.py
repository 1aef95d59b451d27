"""Mixing sources to target weights, into shards that are each a fair sample of the mix.

1. Each source gets a target in words, from its weight and a limit on repetition.
2. Its documents are laid end to end in a random order, as often as the target needs, and this
   stream is cut into blocks of equally many words. That gives the source's quota of blocks.
3. A splitting tree shares every quota among the shards (:mod:`fallow.llm.splitting_tree`).
4. Each shard draws its own range of the source's permuted blocks, and shuffles what it drew.

All of this is worked out on ids and sizes with built-in functions. Texts move only when
:meth:`Mix.documents` puts them into their shards.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    ceil,
    col,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    pmod,
    regexp_count,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from fallow.llm.frames import (
    WORD_PATTERN,
    null_safe_key,
    build_lookup,
    text_or_empty,
    unique_column_name,
)
from fallow.llm.splitting_tree import allocate_blocks
from fallow.operators.ordering import add_running_total
from fallow.session import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
    union_all,
)

Weights = Mapping[str | None, float] | Sequence[float]

# Further sources share a stratum of the tree. Their quotas are met just as exactly.
MAX_STRATA = 1024

# Multiplying by a prime permutes the numbers below any smaller modulus.
_PRIME = 2**61 - 1


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. In its tables ``source`` is a :func:`key_of`, so null joins like a name.

    Attributes:
        sizes: ``doc_id``, ``source`` and ``size`` of every document.
        targets: ``source``, ``source_size`` and ``target`` of every source.
        placements: ``doc_id``, ``source``, ``size``, ``shard`` and ``order`` of every copy taken.
        n_shards: Shards are numbered from 0 up to this.
    """

    sizes: DataFrame
    targets: DataFrame
    placements: DataFrame
    n_shards: int

    def report(self) -> DataFrame:
        """Each document's ``size``, its source's figures, and its words ``taken`` in all copies."""
        listed = self.sizes.withColumn("copies", lit(0))
        placed = self.placements.select(*self.sizes.columns, lit(1).alias("copies"))
        counted = (
            listed.unionByName(placed)
            .groupBy("doc_id", "source", "size")
            .agg(F.sum("copies").alias("copies"))
        )
        return (
            build_lookup(self.targets, "source")
            .join(counted, "source")
            .selectExpr(
                "doc_id",
                "size",
                "source_size",
                "target",
                "size * copies AS taken",
                "source.part_0 AS source",
            )
        )

    def documents(
        self,
        docs: DataFrame,
        id_col: str = "doc_id",
        source_col: str = "source",
        shard_col: str | None = None,
    ) -> DataFrame:
        """The mix itself: a row of ``docs`` per copy, partitioned by shard and shuffled within.

        All columns pass through. If ``shard_col`` is given, it is set to the number of the shard.
        """
        key, place = (
            unique_column_name(docs, f"{name}_of_{shard_col}")
            for name in ("key", "place")
        )
        places = self.placements.select(
            null_safe_key("doc_id", "source").alias(key),
            struct("shard", "order").alias(place),
        )
        shard = col(place)["shard"]
        order = col(place)["order"]
        # There are as many places as documents, so they are never broadcast.
        mixed = (
            docs.withColumn(key, null_safe_key(id_col, _source_key(source_col)))
            .join(places.hint("shuffle_hash"), key)
            .drop(key)
            .repartition(shard)
            .sortWithinPartitions(shard, order)
        )
        return (mixed.withColumn(shard_col, shard) if shard_col else mixed).drop(place)


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    most_epochs: int = 2,
    block_words: int = 8192,
    shard_blocks: int = 128,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> MixPlan:
    """Decide how often each document is taken and where each copy goes.

    Documents are taken whole, so a source misses its target by half a document at most. The plan
    depends on the seed and the rows, not on their order or partitioning.

    A null or empty text has size 0 and is never taken. Null is a source and an id like any other.
    Rows that share id and source are one document, whose size is their sum, and are taken
    together. An empty table gives an empty mix. Other columns are ignored.

    Args:
        docs: The documents. Size is the number of words between ASCII white space.
        weights: A weight per source, where a source that is not named gets none; or weights that
            are dealt to the sources in turn, in the order of their code points with null last.
        budget: The size of the mix, as a multiple of the size of the corpus.
        most_epochs: How often a document may be taken. What a source cannot supply within that
            goes to the others, by weight.
        block_words: The size of a block. A document belongs to the block in which it starts.
        shard_blocks: The number of blocks in a shard.
        seed: Chooses among the possible mixes.
    """
    sizes = materialize(
        docs.select(
            col(id_col).alias("doc_id"),
            _source_key(source_col).alias("source"),
            regexp_count(text_or_empty(text_col), lit(WORD_PATTERN)).alias("size"),
        )
        .groupBy("doc_id", "source")
        .agg(F.sum("size").alias("size"))
    )
    quotas = _compute_source_targets(sizes, weights, budget, most_epochs).withColumns(
        {
            "blocks": ceil(col("target") / block_words),
            "stratum": col("rank") % MAX_STRATA,
        }
    )
    quotas = add_running_total(
        quotas, ["stratum"], ["rank"], col("blocks"), "last", split=False
    )
    quotas, seen = materialize_with_metrics(quotas, blocks=F.sum("blocks"))
    n_shards = max(1, math.ceil((seen["blocks"] or 0) / shard_blocks))

    own_block = least(expr(f"start DIV {block_words}"), col("blocks") - 1)
    copies = _select_copies(sizes, quotas, seed)
    copies = copies.withColumn("block", col("last") - col("blocks") + own_block)
    # The blocks all grow out of one row, so the optimizer would take them for few.
    blocks = _assign_blocks_to_shards(quotas, n_shards, seed).hint("merge")
    placements = copies.join(blocks, ["stratum", "block"])
    order = xxhash64(lit(seed), "doc_id", "source", "start").alias("order")
    return MixPlan(
        sizes,
        quotas.select("source", "source_size", "target"),
        materialize(placements.select("doc_id", "source", "size", "shard", order)),
        n_shards,
    )


def _source_key(source_col: str) -> Column:
    return null_safe_key(col(source_col).cast("string"))


def _source_weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("a mix needs at least one weight, and none may be negative")
    if isinstance(weights, Mapping):
        names = array(*(null_safe_key(lit(name).cast("string")) for name in weights))
        place = array_position(names, col("source")) - 1
    else:
        place = (col("rank") - 1) % len(values)
    return zeroifnull(get(lit([float(value) for value in values]), place.cast("int")))


def _compute_source_targets(
    sizes: DataFrame, weights: Weights, budget: float, most_epochs: int
) -> DataFrame:
    """Raise the words per unit of weight until the sources below their limit fill the budget."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("unnamed", col("source.part_0").isNull())
    sources = add_running_total(sources, [], ["unnamed", "source"], lit(1), "rank")
    sources, seen = materialize_with_metrics(
        sources.withColumn("weight", _source_weight(weights)),
        size=F.sum("source_size"),
        weight=F.sum("weight"),
    )
    wanted = budget * (seen["size"] or 0)
    limit = (col("source_size") * most_epochs).cast("double")
    level = 0.0
    raised = wanted / seen["weight"] if seen["weight"] else 0.0
    while raised > level:
        level = raised
        is_full = col("weight") * level >= limit
        supplied, open_weight = sources.agg(
            F.sum(when(is_full, limit)), F.sum(when(~is_full, col("weight")))
        ).first()
        if open_weight:
            raised = (wanted - (supplied or 0)) / open_weight
    target = least(limit, col("weight") * level).alias("target")
    return sources.select("source", "rank", "source_size", target)


def _add_end_offsets(sizes: DataFrame, seed: int) -> DataFrame:
    """Add the word at which each document ``end``s, when its source is laid out by a hash.

    The leading bits of the hash cut every source into even stretches, so no window holds a large
    source. The start of each stretch joins its documents as a row that sorts ahead of them.
    """
    bits = get_shuffle_partitions(sizes.sparkSession).bit_length() + 1
    lot = xxhash64(lit(seed), "doc_id")
    drawn = sizes.withColumns({"lot": lot, "stretch": shiftright(lot, 64 - bits)})
    earlier = Window.partitionBy("source").orderBy("stretch")
    starts = (
        drawn.groupBy("source", "stretch")
        .agg(F.sum("size").alias("size"))
        .withColumn("size", F.sum("size").over(earlier) - col("size"))
    )
    so_far = Window.partitionBy("source", "stretch").orderBy("lot", "doc_id")
    return (
        union_all([drawn, starts])
        .withColumn("end", F.sum("size").over(so_far))
        .filter("lot IS NOT NULL")
        .drop("lot", "stretch")
    )


def _select_copies(sizes: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    """One row per copy that is taken, with its ``start`` in the source's stream of words.

    The last epoch is cut short. The gap before the target is then filled by whichever of the
    remaining documents comes closest to it, if that is better than leaving it.
    """
    laid_out = (
        build_lookup(quotas, "source")
        .join(materialize(_add_end_offsets(sizes.filter("size > 0"), seed)), "source")
        .withColumn("epochs", floor(try_divide("target", "source_size")))
        .withColumn("rest", expr("target - epochs * source_size"))
    )
    remaining = laid_out.filter("end > rest")
    gaps = remaining.filter("end - size <= rest").selectExpr(
        "source", "rest - end + size AS gap"
    )
    fillers = (
        build_lookup(gaps, "source")
        .join(remaining, "source")
        .filter("abs(size - gap) < gap")
        .groupBy("source")
        .agg(expr("min(struct(abs(size - gap), end)).end AS filler"))
    )
    return (
        build_lookup(fillers, "source")
        .join(laid_out, "source", how="left")
        .withColumn("copies", expr("epochs + IF(end <= rest OR end <=> filler, 1, 0)"))
        .filter("copies > 0")
        .withColumn("epoch", explode(expr("sequence(0, copies - 1)")))
        .withColumn("start", expr("epoch * source_size + end - size"))
    )


def _assign_blocks_to_shards(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Turn each shard's range of draws into blocks, through a permutation of the stratum."""
    strata = (
        quotas.filter("blocks > 0")
        .groupBy("stratum")
        .agg(F.sum("blocks").alias("blocks"))
    )
    at_most_one_per_stratum = broadcast(strata.withColumnRenamed("blocks", "quota"))
    scrambled = col("draw").cast("decimal(18, 0)") * _PRIME + F.hash(
        lit(seed), "stratum"
    )
    return (
        allocate_blocks(strata, n_shards, seed)
        .join(at_most_one_per_stratum, "stratum")
        .withColumn("draw", explode(expr("sequence(first, first + blocks - 1)")))
        .select(
            "stratum", pmod(scrambled, "quota").cast("bigint").alias("block"), "shard"
        )
    )
