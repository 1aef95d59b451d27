"""Scan nearest neighbor candidates one block of dimensions at a time, with early pruning.

After a random rotation, the fraction of a squared distance in the first ``d`` of ``D`` dimensions
follows a Beta distribution with mean ``d / D``. A partial distance far above that fraction of the
current radius rejects the hypothesis that the candidate lies within the radius (Gao and Long,
"High-Dimensional Approximate Nearest Neighbor Search", 2023).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_PAIRS_PER_BATCH = 2**16
_VALUES_PER_BATCH = 2**20

# Rotated vectors are float32, so allow for rounding error to avoid pruning tied candidates.
_ROUNDING_TOLERANCE = 1e-5


@dataclass(frozen=True)
class SphericalTransform:
    """Reduces maximum inner product search to nearest neighbor search on a rotated unit sphere.

    Vectors are divided by the maximum norm and augmented with one dimension that gives them unit
    length. Queries are normalized to unit length and are 0 in that dimension.

    Attributes:
        largest_norm: Maximum norm of the indexed vectors.
        rotation: An orthogonal matrix.
        block_ends: End offset of each block of rotated dimensions.
    """

    largest_norm: float
    rotation: np.ndarray
    block_ends: tuple[int, ...]

    @classmethod
    def random(
        cls, dimensions: int, largest_norm: float, block_width: int, seed: int
    ) -> SphericalTransform:
        size = dimensions + 1
        rotation = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((size, size))
        ).Q
        return cls(
            largest_norm, rotation, (*range(block_width, dimensions, block_width), size)
        )

    @property
    def dimensions(self) -> int:
        return len(self.rotation) - 1

    def place_vectors(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.largest_norm
        extra_dim = np.sqrt(np.maximum(0, 1 - _squared_norms(scaled)))
        return (np.column_stack([scaled, extra_dim]) @ self.rotation).astype(np.float32)

    def place_queries(self, queries: np.ndarray) -> np.ndarray:
        normalized = queries / np.sqrt(_squared_norms(queries))[:, None]
        return (normalized @ self.rotation[:-1]).astype(np.float32)

    def blocks(self, transformed: np.ndarray) -> list[np.ndarray]:
        return [
            block.copy()
            for block in np.split(transformed, self.block_ends[:-1], axis=1)
        ]

    def plausible_shares(self, deviations: float) -> list[float]:
        """Return per-block upper confidence bounds on the cumulative squared distance fraction."""
        size = len(self.rotation)
        means = (end / size for end in self.block_ends)
        return [
            min(1, m + deviations * math.sqrt(2 * m * (1 - m) / (size + 2)))
            for m in means
        ]


class TopKCandidates:
    """Running top ``k`` candidates per query, with ties broken by lowest id.

    Empty slots have a score of negative infinity.
    """

    def __init__(self, n_queries: int, k: int):
        self.scores = np.full((n_queries, k), -np.inf)
        self.ids = np.zeros((n_queries, k), np.int64)

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        k = self.scores.shape[1]
        is_eligible = scores >= self.scores[query_indices, -1]
        affected_queries = np.unique(query_indices[is_eligible])
        merged_queries = np.append(
            np.repeat(affected_queries, k), query_indices[is_eligible]
        )
        ids = np.append(self.ids[affected_queries], ids[is_eligible])
        scores = np.append(self.scores[affected_queries], scores[is_eligible])
        order = np.lexsort((ids, -scores, merged_queries))
        top_k = order[
            np.searchsorted(merged_queries[order], affected_queries)[:, None]
            + np.arange(k)
        ]
        self.scores[affected_queries], self.ids[affected_queries] = (
            scores[top_k],
            ids[top_k],
        )

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, candidate id and score of each filled slot."""
        is_filled = self.scores > -np.inf
        return np.nonzero(is_filled)[0], self.ids[is_filled], self.scores[is_filled]


class NeighborScan:
    """Top-k search for a batch of queries over the inverted lists in one task.

    Attributes:
        leaders: Running top-k candidates, ranked by exact inner product.
        n_compared: Number of query-candidate pairs compared on the first block.
        n_completed: Number of those pairs that were not pruned.
    """

    def __init__(
        self,
        transform: SphericalTransform,
        queries: np.ndarray,
        k: int,
        deviations: float,
    ):
        self.leaders = TopKCandidates(len(queries), k)
        self.n_compared = self.n_completed = 0
        self._queries = queries
        self._blocks = transform.blocks(transform.place_queries(queries))
        self._scales = np.sqrt(_squared_norms(queries)) * transform.largest_norm
        self._shares = transform.plausible_shares(deviations)

    def visit(
        self,
        query_indices: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
        blocks: list[np.ndarray],
    ) -> None:
        """Scan one inverted list for the given queries, tightening their radii after each batch."""
        batch_size = max(1, _PAIRS_PER_BATCH // len(query_indices))
        rerank_size = max(1, _VALUES_PER_BATCH // vectors.shape[1])
        for start in range(0, len(ids), batch_size):
            candidates = [block[start : start + batch_size] for block in blocks]
            query_rows, candidate_rows = self._survivors(query_indices, candidates)
            for offset in range(0, len(candidate_rows), rerank_size):
                batch_queries = query_rows[offset : offset + rerank_size]
                batch_rows = start + candidate_rows[offset : offset + rerank_size]
                self.leaders.offer(
                    batch_queries,
                    ids[batch_rows],
                    (self._queries[batch_queries] * vectors[batch_rows]).sum(1),
                )

    def _survivors(
        self, query_indices: np.ndarray, blocks: list[np.ndarray]
    ) -> tuple[np.ndarray, ...]:
        """Return the query-candidate index pairs that pass the pruning test after every block."""
        radii = (
            2
            - 2 * self.leaders.scores[query_indices, -1] / self._scales[query_indices]
            + _ROUNDING_TOLERANCE
        )
        radii = radii.astype(np.float32)
        query_blocks = [block[query_indices] for block in self._blocks]
        partial_dists = (
            _squared_norms(query_blocks[0])[:, None]
            + _squared_norms(blocks[0])
            - 2 * query_blocks[0] @ blocks[0].T
        )
        self.n_compared += partial_dists.size
        query_rows, candidate_rows = np.nonzero(
            partial_dists <= self._shares[0] * radii[:, None] + _ROUNDING_TOLERANCE
        )
        partial_dists = partial_dists[query_rows, candidate_rows]
        for fraction, query_block, candidate_block in zip(
            self._shares[1:], query_blocks[1:], blocks[1:]
        ):
            partial_dists += _squared_norms(
                query_block.take(query_rows, axis=0)
                - candidate_block.take(candidate_rows, axis=0)
            )
            unpruned = np.flatnonzero(
                partial_dists <= fraction * radii[query_rows] + _ROUNDING_TOLERANCE
            )
            query_rows = query_rows[unpruned]
            candidate_rows = candidate_rows[unpruned]
            partial_dists = partial_dists[unpruned]
        self.n_completed += len(candidate_rows)
        return query_indices[query_rows], candidate_rows


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
