"""Test approximate nearest neighbor search against brute force."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from fallow.llm.dimension_scan import NeighborScan, SphericalTransform
from fallow.llm.neighbors import IndexSettings, VectorIndex
from fallow.llm.queries import neighbor_report
from fallow.session import create_local_dataframe, materialize
from tests.llm.corpus import add_conflicting_columns
from tests.support.tables import collect_unique_tuples

pytestmark = pytest.mark.side_by_side(group="corpus")

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def check_and_compute_recall(results, vectors, k):
    """Validate ranks and scores, and return recall@k.

    Assumes each vector's ID is its index and every 20th vector is a query.
    """
    hits = []
    for query_id in range(0, len(vectors), 20):
        scores = (vectors.astype(float) * vectors[query_id]).sum(axis=1)
        true_neighbors = [
            vec_id for vec_id in np.argsort(-scores, stable=True) if vec_id != query_id
        ][:k]
        _, ranks, ids, actual_scores = zip(
            *sorted(row for row in results if row[0] == query_id)
        )
        assert ranks == tuple(range(1, k + 1)) and query_id not in ids
        assert actual_scores == pytest.approx(scores[list(ids)], rel=1e-12)
        assert list(ids) == sorted(
            set(ids), key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        hits += [vec_id in ids for vec_id in true_neighbors]
    return np.mean(hits)


def test_recall_on_sample_data(spark, sample):
    table = pq.read_table(f"{sample}/embeddings.parquet").sort_by("vec_id")
    vectors = np.stack(table["embedding"].to_numpy())
    assert (
        check_and_compute_recall(
            collect_unique_tuples(neighbor_report(spark, sample)), vectors, 20
        )
        >= 0.9
    )


def test_recall_with_varying_norms_duplicates_and_many_shards(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 40)) * rng.lognormal(0, 0.5, (3000, 1))
    vectors[::3] = vectors[0]
    vectors = vectors.astype(np.float32)
    embeddings = create_local_dataframe(
        spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA
    )
    queries = embeddings.filter("vec_id % 20 = 0")
    index = VectorIndex(
        embeddings, IndexSettings(shard_values=40 * 400, block_queries=60)
    )
    results = materialize(index.search(queries, 10))
    recall = check_and_compute_recall(collect_unique_tuples(results), vectors, 10)
    assert recall >= 0.9 and index.recall(queries, results, 10) == pytest.approx(
        recall, abs=0.02
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [(0, [1, 0]), (1, [2, 5]), (2, [2, -5]), (2, [2, -5]), (-3, [-1, 0])]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [math.inf, 1],
        [1, 1, 1],
    ]
    embeddings = create_local_dataframe(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9, 9])],
        VECTOR_SCHEMA,
    )
    embeddings = add_conflicting_columns(embeddings)
    results = VectorIndex(embeddings).search(
        embeddings.filter("vec_id = 0 OR vec_id >= 10"), 20
    )
    assert collect_unique_tuples(results) == {
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, -3, -1.0),
    }


@pytest.mark.parametrize(
    ("indexed", "asked"), [([], []), ([], [(0, [1])]), ([(0, [1])], [])]
)
def test_handles_empty_index_or_queries(spark, indexed, asked):
    index = VectorIndex(create_local_dataframe(spark, indexed, VECTOR_SCHEMA))
    assert index.search(
        create_local_dataframe(spark, asked, VECTOR_SCHEMA), 5
    ).isEmpty()


def test_scan_prunes_most_candidates_with_high_recall():
    vectors = np.random.default_rng(0).normal(size=(20_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    transform = SphericalTransform.random(64, 1.0, block_width=16, seed=0)
    scan = NeighborScan(transform, vectors[:300], k=10, deviations=3)
    blocks = transform.blocks(transform.place_vectors(vectors))
    scan.visit(np.arange(300), np.arange(20_000), vectors, blocks)
    true_neighbors = np.argsort(-vectors[:300] @ vectors.T)[:, :10]
    assert scan.n_completed < 0.03 * scan.n_compared
    assert (
        np.mean([np.isin(*pair) for pair in zip(true_neighbors, scan.leaders.ids)])
        > 0.99
    )
