"""Exact comparison of the n-gram sets in one tile of a similarity join."""

from __future__ import annotations

import numpy as np

_COLUMNS_PER_BATCH = 2048


def intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes between the sets indexed by ``left`` and ``right``.

    The result is a product of incidence matrices. Items that occur in only one set are dropped, so
    entries comparing a set with itself are not meaningful. The remaining items are ordered by the
    first set that contains them, so a batch of rare items touches few sets.
    """
    set_ids = np.repeat(
        np.arange(len(sets), dtype=np.int32), [len(items) for items in sets]
    )
    _, first_indices, item_ids, counts = np.unique(
        np.concatenate(sets), return_index=True, return_inverse=True, return_counts=True
    )
    is_shared = counts[item_ids] > 1
    columns = np.unique(first_indices[item_ids[is_shared]], return_inverse=True)[1]
    order = np.argsort(columns)
    columns = columns[order]
    set_ids = set_ids[is_shared][order]

    sizes = np.zeros((len(left), len(right)), np.int64)
    splits = np.flatnonzero(np.diff(columns // _COLUMNS_PER_BATCH)) + 1
    for batch_columns, batch_set_ids in zip(
        np.split(columns % _COLUMNS_PER_BATCH, splits), np.split(set_ids, splits)
    ):
        incidence = np.zeros((len(sets), batch_columns.max(initial=0) + 1), np.float32)
        incidence[batch_set_ids, batch_columns] = 1
        in_batch = np.bincount(batch_set_ids, minlength=len(sets)) > 0
        left_indices = np.flatnonzero(in_batch[left])
        right_indices = np.flatnonzero(in_batch[right])
        product = incidence[left[left_indices]] @ incidence[right[right_indices]].T
        sizes[np.ix_(left_indices, right_indices)] += product.astype(np.int64)
    return sizes


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node id in its connected component."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
        crosses_components = src != dst
        src = src[crosses_components]
        dst = dst[crosses_components]
    return roots
