"""Test mix targets against iterative reallocation, and the splitting tree's sampling distribution."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, nullif

from fallow.llm.mixing import plan_mix
from fallow.llm.queries import mix_report
from fallow.llm.splitting_tree import allocate_blocks, sample_hypergeometric
from fallow.session import create_local_dataframe
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    add_conflicting_columns,
    split_words,
)
from tests.support.tables import get_physical_plan, collect_dicts, collect_unique_tuples

pytestmark = pytest.mark.side_by_side(group="corpus")


def make_skewed_rows():
    rng = random.Random(0)
    sources = (
        ["a"] * 600 + ["B"] * 20 + ["é"] * 200 + [None] * 100 + [""] * 150 + ["z"] * 5
    )
    return [
        (n, "w " * rng.randint(1, 40), "en", source) for n, source in enumerate(sources)
    ]


def expected_source_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(targets.values())
        shares = {
            s: remaining_budget * weight / sum(weights.values())
            for s, weight in weights.items()
        }
        capped = {
            s: 2 * sizes[s] for s, share in shares.items() if share > 2 * sizes[s]
        }
        if not capped:
            return targets | shares
        targets |= capped
        weights = {s: weight for s, weight in weights.items() if s not in capped}


def test_sampled_size_is_close_to_target_for_each_source(spark, tmp_path):
    rows = make_skewed_rows() + [(-1, None, None, "a"), (-2, " ", None, "only blanks")]
    create_local_dataframe(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report = mix_report(spark, str(tmp_path))
    assert not re.search("Python|Arrow", get_physical_plan(report))
    report = collect_by_key(report)
    sizes = Counter()
    sampled_sizes = Counter()
    for doc_id, text, _, source in rows:
        size = len(split_words(text))
        assert report[doc_id]["size"] == size and report[doc_id]["taken"] in (
            0,
            size,
            2 * size,
        )
        sizes[source] += size
        sampled_sizes[source] += report[doc_id]["taken"]
    targets = expected_source_targets(sizes)
    assert all(
        abs(sampled_sizes[source] - target) <= 2 for source, target in targets.items()
    )
    for row in report.values():
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])


def test_shards_are_balanced_match_source_weights_and_ignore_row_order(spark):
    def collect_placements(rows):
        docs = create_local_dataframe(spark, rows, DOCUMENT_SCHEMA)
        mix = plan_mix(
            docs, {"a": 3, None: 1}, budget=0.6, block_words=50, shard_blocks=45
        )
        return collect_unique_tuples(
            mix.placements.select("shard", "source.part_0", "size", "doc_id", "order")
        )

    placements = collect_placements(make_skewed_rows())
    assert collect_placements(make_skewed_rows()[::-1]) == placements
    word_counts = Counter()
    for shard, source, size, *_ in placements:
        word_counts[shard, source] += size
    assert word_counts.keys() == {
        (shard, source) for shard in range(6) for source in ("a", None)
    }
    for shard in range(6):
        total = word_counts[shard, "a"] + word_counts[shard, None]
        assert total == pytest.approx(word_counts.total() / 6, rel=0.15)
        assert word_counts[shard, "a"] / total == pytest.approx(0.75, abs=0.2)


def test_mix_preserves_columns_and_repeats_rows_as_planned(spark):
    docs = add_conflicting_columns(documents(spark, EDGE_CASE_TEXTS, source=None))
    docs = docs.union(docs.filter("doc_id = 3")).withColumn(
        "doc_id", nullif("doc_id", lit(4))
    )
    mixed = plan_mix(docs, [1], budget=5).documents(docs)
    assert mixed.columns == docs.columns
    assert Counter(tuple(row.values()) for row in collect_dicts(mixed)) == Counter(
        2
        * [
            tuple(row.values())
            for row in collect_dicts(docs)
            if split_words(row["text"])
        ]
    )


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    mix = plan_mix(docs, [1])
    assert mix.report().isEmpty() and mix.documents(docs).isEmpty()


def test_allocates_each_block_exactly_once_to_balanced_shards(spark):
    quotas = {0: 5000, 1: 1, 2: 333, 7: 40}
    strata = create_local_dataframe(
        spark, list(quotas.items()), "stratum bigint, blocks bigint"
    )
    allocation_counts = Counter()
    shard_sizes = Counter()
    for shard, stratum, first_block, n_blocks in collect_unique_tuples(
        allocate_blocks(strata, 300, seed=1)
    ):
        allocation_counts.update(
            (stratum, block) for block in range(first_block, first_block + n_blocks)
        )
        shard_sizes[shard] += n_blocks
    assert allocation_counts == Counter(
        (s, block) for s, n_blocks in quotas.items() for block in range(n_blocks)
    )
    assert shard_sizes.keys() == set(range(300)) and set(shard_sizes.values()) == {
        17,
        18,
    }


@pytest.mark.parametrize(
    ("total", "marked", "drawn"), [(10, 7, 6), (2000, 700, 1000), (5, 5, 2)]
)
def test_samples_follow_hypergeometric_distribution(spark, total, marked, drawn):
    counts = (lit(count).cast("bigint") for count in (total, marked, drawn))
    samples = spark.range(4000).select(
        sample_hypergeometric(*counts, col("id")).alias("found")
    )
    observed_counts = dict(collect_unique_tuples(samples.groupBy("found").count()))
    cdf_error = 0
    for successes in range(drawn + 1):
        n_combinations = math.comb(marked, successes) * math.comb(
            total - marked, drawn - successes
        )
        cdf_error += observed_counts.get(
            successes, 0
        ) / 4000 - n_combinations / math.comb(total, drawn)
        assert abs(cdf_error) < 0.03 and (
            n_combinations or successes not in observed_counts
        )
