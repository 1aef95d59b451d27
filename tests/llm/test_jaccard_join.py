"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from fallow.llm.jaccard_join import JaccardJoin, SimilarityConfig, drop_near_duplicates
from fallow.llm.tiling import Tiling
from fallow.session import create_local_dataframe
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    add_conflicting_columns,
    split_words,
)
from tests.support.tables import collect_dicts, collect_unique_tuples

pytestmark = pytest.mark.side_by_side(group="corpus")


def make_near_duplicate_texts():
    """Build exact duplicates and near duplicates on both sides of the similarity threshold.

    Also includes a chain of overlapping texts and a group of texts that share a passage.
    """
    rng = random.Random(0)

    def replace_random_words(text, n_edits):
        words = text.split()
        for position in rng.sample(range(len(words)), n_edits):
            words[position] = str(rng.random())
        return " ".join(words)

    chain_words = prose(2, 400).split()
    return [
        *EDGE_CASE_TEXTS * 2,
        *[prose(0)] * 20,
        prose(0).upper().replace(" ", "\n "),
        *(replace_random_words(prose(1, 200), rng.randrange(5)) for _ in range(60)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)),
        *(f"{prose(3, 60)} {prose(seed, 15)}" for seed in range(100, 140)),
        "a b c d e f g h",
        "a b c d e f g h i",
        replace_random_words(EDGE_CASE_TEXTS[-1], 50),
    ]


def brute_force_similar_pairs(texts):
    def make_shingles(words):
        return {
            tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
        } - {()}

    shingles = [make_shingles(split_words((text or "").lower())) for text in texts]
    pairs = (
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if shingles[a] & shingles[b]
    )
    scores = {
        (a, b): len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
        for a, b in pairs
    }
    return {pair: jaccard for pair, jaccard in scores.items() if jaccard >= 0.8}


@pytest.mark.parametrize("block_texts", [1024, 7])
def test_edges_and_clusters_match_brute_force(spark, block_texts):
    texts = make_near_duplicate_texts()
    edges = brute_force_similar_pairs(texts)
    clusters = {doc_id: {doc_id} for doc_id in range(len(texts))}
    assert 0.8 in edges.values()
    for a, b in edges:
        clusters.update(
            dict.fromkeys(clusters[a] | clusters[b], clusters[a] | clusters[b])
        )
    duplicate_of = {b: a for (a, b), jaccard in reversed(edges.items()) if jaccard == 1}

    join = JaccardJoin(
        documents(spark, texts), SimilarityConfig(block_texts=block_texts)
    )
    assert collect_unique_tuples(join.classes()) == {
        (
            doc_id,
            min(cluster),
            sum(doc_id in pair for pair in edges),
            duplicate_of.get(doc_id, doc_id),
        )
        for doc_id, cluster in clusters.items()
    }
    assert collect_unique_tuples(join.class_ids()) == {
        (doc_id, min(cluster)) for doc_id, cluster in clusters.items()
    }
    assert collect_unique_tuples(join.links()) == {
        (*pair, jaccard)
        for pair, jaccard in edges.items()
        if not duplicate_of.keys() & pair
    }


def test_large_cluster_scales_linearly_and_non_members_are_compared_with_all_texts(
    spark,
):
    n_texts, non_members = 600, {0, 77, 599}
    texts = spark.range(n_texts).selectExpr("id", "0L AS version", "'' AS text")
    single_bucket_expr = "array(struct(0 AS band, 0L AS leader)) AS shared"
    candidates = texts.selectExpr(
        "id", "version", "1L AS size", "1L AS copies", single_bucket_expr
    )
    cluster_rows = [
        (doc_id, 1) for doc_id in range(2, n_texts) if doc_id not in non_members
    ]
    tiling = Tiling(texts, candidates, block_texts=6, block_grams=n_texts)
    assert tiling.ring().count() == 3 * n_texts

    rows = collect_dicts(
        tiling.beyond_ring(
            create_local_dataframe(spark, cluster_rows, "node long, component long")
        )
    )
    assert len(rows) < 2 * n_texts
    tiles = defaultdict(list)
    for row in rows:
        tiles[row["low"], row["high"]].append((row["id"], row["block"]))
    compared_pairs = [
        (a, b)
        for blocks, members in tiles.items()
        for (a, block), (b, other_block) in combinations(sorted(members), 2)
        if {block, other_block} == set(blocks)
    ]
    all_pairs = combinations(range(n_texts), 2)
    assert sorted(compared_pairs) == [
        pair for pair in all_pairs if non_members & set(pair)
    ]


def test_finds_similar_pairs_in_non_adjacent_blocks(spark):
    # A long shared passage puts all texts in the same buckets, but only pairs (2i, 2i + 1) match.
    texts = [f"{prose(0, 100)} {prose(1 + n // 2, 14)} {n}" for n in range(80)]
    join = JaccardJoin(documents(spark, texts), SimilarityConfig(block_texts=4))
    assert collect_unique_tuples(join.class_ids()) == {
        (n, n - n % 2) for n in range(80)
    }


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.9999), (0.5, 0.9), (1.0, 0.99)]
)
def test_lsh_banding_meets_target_recall(threshold, recall):
    bands, rows = SimilarityConfig(threshold=threshold, recall=recall).banding()
    assert bands * rows <= 256 and 1 - (1 - threshold**rows) ** bands >= recall


def test_handles_duplicate_ids_null_ids_and_extra_columns(spark):
    def make_docs(records):
        rows = [(*row, None, None) for row in records]
        return add_conflicting_columns(
            create_local_dataframe(spark, rows, DOCUMENT_SCHEMA)
        )

    expected = [
        (1, prose(0)),
        (3, None),
        (4, prose(1)),
        (4, prose(2)),
        (5, ""),
        (None, prose(3)),
    ]
    duplicates = [
        (1, prose(0)),
        (2, prose(0) + " more"),
        (None, prose(0)),
        (3, None),
        (None, prose(3)),
    ]
    deduplicated = collect_dicts(drop_near_duplicates(make_docs(duplicates + expected)))
    assert sorted(deduplicated, key=str) == sorted(
        collect_dicts(make_docs(expected)), key=str
    )


@pytest.mark.usefixtures("no_broadcast")
def test_compares_all_texts_with_duplicate_ids(spark):
    originals = [(doc_id, prose(doc_id), "en", "web") for doc_id in range(12)]
    duplicates = [(doc_id, prose(0), "en", "web") for doc_id in range(12)]
    docs = create_local_dataframe(
        spark, originals + duplicates, DOCUMENT_SCHEMA
    ).selectExpr("*", "map('a', 1) AS row")
    deduplicated = [
        tuple(row.values())
        for row in collect_dicts(drop_near_duplicates(docs).drop("row"))
    ]
    assert sorted(deduplicated) == originals


def test_handles_empty_input(spark):
    assert JaccardJoin(documents(spark, [])).classes().isEmpty()
