"""Approximate maximum inner product search using an inverted file (IVF) index.

Each vector is rotated, split into column blocks and assigned to its nearest centroid's inverted
list. Lists are packed into shards of bounded size, and an oversized list spans several shards.
Each query is routed to the shards that hold its nearest lists. There, a bounded block of queries
scans the lists one column block at a time and prunes most candidates early
(:mod:`fallow.llm.dimension_scan`). The rest are scored exactly, and Spark merges each shard's top k.

The number of lists to probe depends on the data, so it is estimated: exact neighbours are computed
by brute force for a sample of queries, and enough lists are probed to reach the target recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
    zeroifnull,
)

from fallow.llm.dimension_scan import TopKCandidates, NeighborScan, SphericalTransform
from fallow.llm.frames import build_lookup
from fallow.session import materialize, materialize_with_metrics, get_shuffle_partitions

_BATCH_ROWS = 1024
_SAMPLE_ROWS_PER_LIST = 16
_K_MEANS_PASSES = 8

_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching an index.

    Attributes:
        sample_values: The size limit (vectors times dimensions) of the k-means training sample.
            It also limits the size of the centroids, which are broadcast.
        block_width: The number of dimensions per column block.
        deviations: The margin, in standard deviations, for pruning on a partial distance.
        shard_values: The approximate number of values (vectors times dimensions) per task.
        block_queries: The approximate number of queries per task.
        target_recall: The fraction of the true neighbours that the probed lists must contain.
        sample_queries: The maximum number of queries sampled to estimate recall.
        seed: The random seed for the rotation and sampling.
    """

    sample_values: int = 2**21
    block_width: int = 16
    deviations: float = 3.0
    shard_values: int = 2**20
    block_queries: int = 2048
    target_recall: float = 0.97
    sample_queries: int = 256
    seed: int = 0


DEFAULT_SETTINGS = IndexSettings()


class VectorIndex:
    """An index over a table of vectors with integer ids, built and materialized on construction.

    A row is excluded, as both candidate and query, if its id is null or if its vector is null, is
    zero, has null or non-finite components, or differs from the most common length. Rows are
    deduplicated by id, keeping the lexicographically smallest vector. Other columns are ignored.
    """

    def __init__(
        self,
        vectors: DataFrame,
        settings: IndexSettings = DEFAULT_SETTINGS,
        *,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ):
        self._settings = settings
        self._columns = (id_col, vector_col)
        valid_df = materialize(_filter_valid_vectors(vectors, id_col, vector_col))
        lengths = valid_df.groupBy(F.size("vector").alias("length"))
        lengths = lengths.agg(count("*").alias("rows"), F.max("norm"))
        n_dims, n_rows, max_norm = lengths.orderBy(desc("rows"), "length").first() or (
            1,
            0,
            1.0,
        )
        valid_df = valid_df.filter(F.size("vector") == n_dims).select("id", "vector")
        self.space = SphericalTransform.random(
            n_dims, max_norm, settings.block_width, settings.seed
        )

        sample = _sample_by_hash(
            valid_df, n_rows, -(-settings.sample_values // n_dims), settings.seed
        )
        points = self.space.place_vectors(_lists_to_matrix(sample["vector"], n_dims))
        n_lists = max(
            1, min(round(2 * math.sqrt(n_rows)), len(points) // _SAMPLE_ROWS_PER_LIST)
        )
        centroids = _fit_k_means(points, n_lists)
        self._centroids = vectors.sparkSession.sparkContext.broadcast(centroids)

        self.rows = materialize(_assign_to_lists(valid_df, self.space, self._centroids))
        counts = self.rows.groupBy("list").count().toArrow()
        self._sizes = np.zeros(len(centroids), np.int64)
        self._sizes[counts["list"].to_numpy()] = counts["count"].to_numpy()

    def search(
        self, queries: DataFrame, k: int, n_probes: int | None = None
    ) -> DataFrame:
        """Find each query's ``k`` approximate nearest neighbours, or all rows if there are fewer.

        ``queries`` must have the index's id and vector columns. Self-matches (rows with the query's
        id) are excluded. ``n_probes`` is estimated from a sample if omitted.

        Returns:
            ``query_id``, a one-based ``rank``, ``vec_id``, and the exact inner product as
            ``score``. Ties are broken by the lower id.
        """
        queries, n_queries = self._prepare(queries)
        if n_probes is None:
            n_probes = self._probes_needed(self._sample_of(queries, n_queries), k)
        settings, transform = self._settings, self.space
        first_shards, shard_counts = self._shards()
        routed = materialize(
            self._route(queries, k, n_probes, first_shards, shard_counts)
        )

        # Replicate each shard's rows once per block of queries routed to it.
        n_blocks = ceil(count("*") / settings.block_queries).alias("blocks")
        block_counts = build_lookup(routed.groupBy("shard").agg(n_blocks), "shard")
        query_df = block_counts.join(routed, "shard").withColumn(
            "block", pmod(xxhash64("id"), "blocks")
        )
        layout = {
            "list": np.arange(len(shard_counts)),
            "first": first_shards,
            "shards": shard_counts,
        }
        layout = broadcast(queries.sparkSession.createDataFrame(pa.table(layout)))
        shard = col("first") + pmod(xxhash64("id"), "shards")
        index_df = block_counts.join(
            self.rows.join(layout, "list").withColumn("shard", shard), "shard"
        )
        index_df = index_df.withColumn(
            "block", explode(expr("sequence(0L, blocks - 1)"))
        )

        def scan_shard(query_rows: pa.Table, index_rows: pa.Table) -> pa.Table:
            # Keep k + 1 candidates, since one may be a self-match.
            return _scan_shard(
                query_rows, index_rows, transform, k + 1, settings.deviations
            )

        n_partitions = get_shuffle_partitions(queries.sparkSession)
        keys = ("shard", "block")
        query_df = query_df.select(*keys, "id", "vector", "lists").repartition(
            n_partitions, *keys
        )
        index_df = index_df.select(*keys, *self.rows.columns).repartition(
            n_partitions, *keys
        )
        cogrouped = query_df.groupBy(*keys).cogroup(index_df.groupBy(*keys))
        return _rank_top_k(cogrouped.applyInArrow(scan_shard, _RESULT_SCHEMA), k)

    def recall(self, queries: DataFrame, results: DataFrame, k: int) -> float:
        """Estimate the recall@k of ``results`` on a sample of the queries.

        The sample is drawn independently of the one used to choose the number of probes.
        """
        sample = self._sample_of(*self._prepare(queries), salt=1)
        hits = results.select("query_id", "vec_id", lit(1.0).alias("hit"))
        joined = self._brute_force(sample, k).join(hits, ["query_id", "vec_id"], "left")
        return joined.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]

    def _prepare(self, queries: DataFrame) -> tuple[DataFrame, int]:
        valid_df = _filter_valid_vectors(queries, *self._columns).filter(
            F.size("vector") == self.space.dimensions
        )
        prepared, metrics = materialize_with_metrics(
            valid_df.select("id", "vector"), rows=count("*")
        )
        return prepared, metrics["rows"]

    def _sample_of(self, queries: DataFrame, n_queries: int, salt: int = 0) -> pa.Table:
        settings = self._settings
        return _sample_by_hash(
            queries, n_queries, settings.sample_queries, settings.seed + 1 + salt
        )

    def _brute_force(self, sample: pa.Table, k: int) -> DataFrame:
        """Compute the exact neighbours of a bounded query sample by scanning all rows."""
        query_ids = sample["id"].to_numpy()
        queries = _lists_to_matrix(sample["vector"], self.space.dimensions)

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_k = TopKCandidates(len(queries), k + 1)
            for batch in _split_batches(batches):
                scores = queries @ _lists_to_matrix(batch["vector"]).T
                query_idx, row_idx = np.nonzero(scores >= top_k.scores[:, -1:])
                top_k.offer(
                    query_idx,
                    batch["id"].to_numpy()[row_idx],
                    scores[query_idx, row_idx],
                )
            query_idx, ids, scores = top_k.found()
            yield pa.record_batch(
                [query_ids[query_idx], ids, scores], ["query_id", "vec_id", "score"]
            )

        return _rank_top_k(
            self.rows.select("id", "vector").mapInArrow(
                score_partition, _RESULT_SCHEMA
            ),
            k,
        )

    def _probes_needed(self, sample: pa.Table, k: int) -> int:
        ground_truth = build_lookup(
            self._brute_force(sample, k).select("vec_id", "query_id"), "vec_id"
        )
        neighbors = ground_truth.join(
            self.rows.select("id", "list"), "id", unique=True
        ).toArrow()
        if not len(neighbors):
            return 1
        points = self.space.place_queries(_lists_to_matrix(sample["vector"]))
        list_ranks = (
            _distances(points, self._centroids.value).argsort(stable=True).argsort()
        )
        query_idx = pc.index_in(
            neighbors["query_id"], sample["id"].combine_chunks()
        ).to_numpy()
        probe_ranks = list_ranks[query_idx, neighbors["list"].to_numpy()]
        return 1 + int(
            np.quantile(probe_ranks, self._settings.target_recall, method="higher")
        )

    def _shards(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first shard id and the shard count of each inverted list."""
        shard_rows = max(1, self._settings.shard_values // self.space.dimensions)
        return (np.cumsum(self._sizes) - self._sizes) // shard_rows, -(
            -self._sizes // shard_rows
        )

    def _route(
        self,
        queries: DataFrame,
        k: int,
        n_probes: int,
        first_shards: np.ndarray,
        shard_counts: np.ndarray,
    ) -> DataFrame:
        """Return one row per query and ``shard``, with the ``lists`` to probe in that shard."""
        transform = self.space
        centroids = self._centroids
        sizes = self._sizes
        n_shards = int((first_shards + shard_counts).max())

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _split_batches(batches):
                points = transform.place_queries(_lists_to_matrix(batch["vector"]))
                order = _distances(points, centroids.value).argsort(axis=1, stable=True)
                needs_candidates = np.cumsum(sizes[order], axis=1) - sizes[order] <= k
                query_idx, ranks = np.nonzero(
                    needs_candidates | (np.arange(len(sizes)) < n_probes)
                )
                list_ids = order[query_idx, ranks]
                fanout = shard_counts[list_ids]
                shard_offsets = np.arange(fanout.sum()) - np.repeat(
                    np.cumsum(fanout) - fanout, fanout
                )
                query_idx = np.repeat(query_idx, fanout)
                list_ids = np.repeat(list_ids, fanout)
                route_keys = (
                    query_idx * n_shards + first_shards[list_ids] + shard_offsets
                )
                sort_idx = np.argsort(route_keys, stable=True)
                route_keys, starts = np.unique(route_keys[sort_idx], return_index=True)
                offsets = np.append(starts, len(list_ids)).astype(np.int32)
                yield (
                    batch.take(route_keys // max(n_shards, 1))
                    .append_column("shard", pa.array(route_keys % max(n_shards, 1)))
                    .append_column(
                        "lists", pa.ListArray.from_arrays(offsets, list_ids[sort_idx])
                    )
                )

        schema = "id bigint, vector array<double>, shard bigint, lists array<bigint>"
        return queries.mapInArrow(route_queries, schema)


def _block_names(transform: SphericalTransform) -> list[str]:
    return [f"block_{i}" for i in range(len(transform.block_ends))]


def _assign_to_lists(
    df: DataFrame, transform: SphericalTransform, centroids: Broadcast
) -> DataFrame:
    """Add each vector's inverted ``list`` id and its rotated column blocks."""
    block_cols = _block_names(transform)

    def assign_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            points = transform.place_vectors(_lists_to_matrix(batch["vector"]))
            list_ids = _distances(points, centroids.value).argmin(axis=1)
            columns = [
                *batch.columns,
                list_ids,
                *map(_matrix_to_lists, transform.blocks(points)),
            ]
            yield pa.record_batch(columns, ["id", "vector", "list", *block_cols])

    block_schema = ", ".join(f"{name} array<float>" for name in block_cols)
    return df.mapInArrow(
        assign_vectors, f"id bigint, vector array<double>, list bigint, {block_schema}"
    )


def _scan_shard(
    query_rows: pa.Table,
    index_rows: pa.Table,
    transform: SphericalTransform,
    k: int,
    deviations: float,
) -> pa.Table:
    """Return a shard's top ``k`` rows for each query in a block."""
    scan = NeighborScan(
        transform,
        _lists_to_matrix(query_rows["vector"], transform.dimensions),
        k,
        deviations,
    )
    probe_query_idx = pc.list_parent_indices(query_rows["lists"]).to_numpy()
    probe_list_ids = pc.list_flatten(query_rows["lists"]).to_numpy()
    index_rows = index_rows.sort_by([("list", "ascending"), ("id", "ascending")])
    list_ranges = np.unique(
        index_rows["list"].to_numpy(), return_index=True, return_counts=True
    )
    for list_id, start, size in zip(*list_ranges):
        rows, active_queries = (
            index_rows.slice(start, size),
            probe_query_idx[probe_list_ids == list_id],
        )
        if len(active_queries):
            blocks = [_lists_to_matrix(rows[name]) for name in _block_names(transform)]
            scan.visit(
                active_queries,
                rows["id"].to_numpy(),
                _lists_to_matrix(rows["vector"]),
                blocks,
            )
    query_idx, ids, scores = scan.leaders.found()
    return pa.table(
        {"query_id": query_rows["id"].take(query_idx), "vec_id": ids, "score": scores}
    )


def _filter_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    norm = expr("sqrt(aggregate(vector, 0D, (total, value) -> total + value * value))")
    return (
        vectors.select(
            col(id_col).cast("bigint").alias("id"),
            col(vector_col).cast("array<double>").alias("vector"),
        )
        .withColumn("norm", norm)
        .filter(col("id").isNotNull() & (col("norm") > 0) & (col("norm") < math.inf))
        .groupBy("id")
        .agg(F.min(struct("vector", "norm")).alias("least"))
        .select("id", "least.*")
    )


def _sample_by_hash(df: DataFrame, n_rows: int, size: int, seed: int) -> pa.Table:
    """Sample up to ``size`` rows by id hash. A prefilter keeps total task output near that size."""
    unit_hash = xxhash64(lit(seed), "id") / 2.0**64 + 0.5
    return (
        df.filter(unit_hash * n_rows <= 1.2 * size + 20)
        .orderBy(unit_hash, "id")
        .limit(size)
        .toArrow()
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = candidates.filter("query_id <> vec_id").withColumn("rank", rank)
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _fit_k_means(points: np.ndarray, n_lists: int) -> np.ndarray:
    if not len(points):
        return np.zeros((1, points.shape[1]), np.float32)
    centroids = points[:n_lists].copy()
    for _ in range(_K_MEANS_PASSES):
        batches = np.array_split(points, math.ceil(len(points) / _BATCH_ROWS))
        nearest = np.concatenate(
            [_distances(batch, centroids).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(nearest, minlength=n_lists)[:, None]
        np.add.at(sums, nearest, points)
        np.divide(sums, counts, out=centroids, where=counts > 0)
    return centroids


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which is constant across centroids."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            yield batch.slice(start, _BATCH_ROWS)


def _lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int = -1) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), width)


def _matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
