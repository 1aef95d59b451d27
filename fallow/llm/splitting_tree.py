"""Allocation of stratified blocks to shards, equivalent to a global random shuffle.

If all blocks were shuffled and split in two, the per-stratum counts in the first part would follow
the multivariate hypergeometric distribution. Sampling from it directly, then recursing into each
part, requires only the block counts. Every stratum's quota is met exactly, and shard sizes differ
by at most one block. All randomness comes from hashing the seed, so task retries are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    collect_list,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from fallow.llm.frames import eval_once
from fallow.session import get_shuffle_partitions

# Beyond this many standard deviations from the mean, probabilities are below the hash's resolution.
_DEVIATIONS = 9
_LEVELS_PER_STAGE = 8


def allocate_blocks(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Distribute each ``stratum``'s quota of ``blocks`` across the shards.

    Each tree node stores all its strata in a single row, so the number of strata must be small.

    Returns:
        ``shard``, ``stratum``, ``first`` and ``blocks``. The ranges that start at ``first`` are
        disjoint and cover each stratum's blocks from 0.
    """
    allocation = struct("stratum", lit(0).cast("bigint").alias("first"), "blocks")
    nodes = quotas.agg(sort_array(collect_list(allocation)).alias("shares")).select(
        lit(0).alias("shard"), lit(n_shards).alias("n_shards"), "shares"
    )
    for level in range((n_shards - 1).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                get_shuffle_partitions(quotas.sparkSession), "shard"
            )
        nodes = _split_nodes(nodes, seed)
    return nodes.select("shard", inline("shares"))


def sample_hypergeometric(
    total: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in ``draws`` draws without replacement.

    The population has ``total`` items, including ``successes`` successes. Log probabilities are
    computed incrementally from the ratio between consecutive outcomes. Taking the argmax after
    adding Gumbel noise (the Gumbel-max trick) gives exactly the target distribution.
    """
    success_rate = successes / greatest(total, lit(1))
    margin = _DEVIATIONS * (sqrt(draws * success_rate * (1 - success_rate)) + 2)
    min_outcome = greatest(
        lit(0), draws + successes - total, floor(draws * success_rate - margin)
    )
    max_outcome = least(draws, successes, ceil(draws * success_rate + margin))

    def add_gumbel_noise(log_weight: Column, outcome: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(seed, outcome), 12) + 0.5) / 2**52
        key = log_weight - log(-log(uniform))
        return struct(key.alias("key"), outcome.alias("outcome"))

    def update_argmax(state: Column, outcome: Column) -> Column:
        success_ratio = (successes - outcome + 1) / outcome
        failure_ratio = (total - successes - draws + outcome) / (draws - outcome + 1)
        log_weight = state["log_weight"] + log(success_ratio / failure_ratio)
        best = greatest(state["best"], add_gumbel_noise(log_weight, outcome))
        return struct(log_weight.alias("log_weight"), best.alias("best"))

    initial_state = struct(
        lit(0.0).alias("log_weight"),
        add_gumbel_noise(lit(0.0), min_outcome).alias("best"),
    )
    sample = aggregate(
        sequence(min_outcome + 1, max_outcome), initial_state, update_argmax
    )["best"]["outcome"]
    return when(min_outcome < max_outcome, sample).otherwise(min_outcome)


def _split_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    """Split each node into two children. Single-shard nodes are not split further."""
    shard = col("shard")
    n_shards = col("n_shards")
    total = col("total")
    n_left_shards = shiftright(n_shards, 1)

    def make_state(total: Column, draws: Column, left_counts: Column) -> Column:
        return struct(
            total.alias("total"), draws.alias("wanted"), left_counts.alias("taken")
        )

    def sample_stratum(state: Column, allocation: Column) -> Column:
        node_seed = xxhash64(lit(seed), shard, n_shards, allocation["stratum"])
        count = sample_hypergeometric(
            state["total"], allocation["blocks"], state["wanted"], node_seed
        )
        return eval_once(
            count,
            lambda n_left: make_state(
                state["total"] - allocation["blocks"],
                state["wanted"] - n_left,
                array_append(state["taken"], n_left),
            ),
        )

    def make_child(first_shard: Column, shard_count: Column, get_range) -> Column:
        def split_allocation(allocation: Column, index: Column) -> Column:
            first, blocks = get_range(
                allocation["first"], allocation["blocks"], col("taken")[index]
            )
            stratum = allocation["stratum"].alias("stratum")
            return struct(stratum, first.alias("first"), blocks.alias("blocks"))

        allocations = F.filter(
            transform("shares", split_allocation),
            lambda allocation: allocation["blocks"] > 0,
        )
        return struct(
            first_shard.alias("shard"),
            shard_count.alias("n_shards"),
            allocations.alias("shares"),
        )

    n_left_blocks = expr("total * (n_shards DIV 2) DIV n_shards")
    initial_state = make_state(total, n_left_blocks, array().cast("array<bigint>"))
    left = make_child(shard, n_left_shards, lambda first, _, n_left: (first, n_left))
    right = make_child(
        shard + n_left_shards,
        n_shards - n_left_shards,
        lambda first, blocks, n_left: (first + n_left, blocks - n_left),
    )
    return (
        nodes.withColumn(
            "total", expr("aggregate(shares.blocks, 0L, (sum, one) -> sum + one)")
        )
        .withColumn(
            "taken", aggregate("shares", initial_state, sample_stratum)["taken"]
        )
        .select(inline(array(left, right)))
        .filter("n_shards > 0")
    )
