"""Self-join a corpus on the Jaccard similarity of word n-grams, using MinHash LSH.

1. Documents with identical n-gram sets are exact duplicates, represented by the lowest id.
2. Each representative's MinHash signature is split into bands, and the band hashes are shuffled.
   Equal hashes form a bucket, whose lowest id is its *leader*.
3. Each text is shuffled once per distinct leader of its buckets, which for a near-duplicate
   cluster is far less often than once per band. Large groups are split into blocks, and each pair
   of blocks is a *tile* processed by one task.
4. Each tile verifies its candidates against their full n-gram sets. A pair is assigned only to the
   leader of its first shared band, so pairs never need to be materialized for deduplication.
5. Tiles emit one count and one edge per text, and connected components give the clusters.

Bucket size is not capped, and task size is bounded for any group. Counting or listing links
(similar pairs) is quadratic in the number of distinct texts in a bucket. Computing only the
clusters, which is enough for near-duplicate removal, is linear for a cluster of any size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    md5,
    min_by,
    posexplode,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from fallow.llm import batches
from fallow.llm.frames import (
    attach,
    null_safe_key,
    build_lookup,
    deduplicate_by_key,
    text_or_empty,
    unique_column_name,
)
from fallow.llm.tiles import intersection_sizes, label_components
from fallow.llm.tiling import TILE_COLUMNS, Tiling
from fallow.operators.chains import connected_components
from fallow.operators.ordering import add_running_total
from fallow.session import materialize

_NGRAMS_PER_BATCH = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria and MinHash LSH search settings.

    Texts are tokenized on ASCII whitespace and lowercased. A text with fewer than ``n`` words forms
    a single n-gram. N-grams are compared by their 64-bit hashes.

    Attributes:
        n: Number of words per n-gram.
        threshold: Minimum Jaccard similarity for a link.
        recall: Minimum probability of finding a pair exactly at the threshold. Recall is higher
            for more similar pairs.
        most_hashes: Maximum signature length allowed to reach that recall.
        block_texts, block_grams: Approximate number of texts and total n-grams per block.
        seed: Seed for the hash functions.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    most_hashes: int = 256
    block_texts: int = 1024
    block_grams: int = 500_000
    seed: int = 0

    def banding(self) -> tuple[int, int]:
        """Return ``(bands, rows)`` for the target recall. More rows mean fewer false positives."""
        for rows in range(self.most_hashes, 0, -1):
            collision_prob = self.threshold**rows
            log_miss_prob = (
                math.log1p(-collision_prob) if collision_prob < 1 else -math.inf
            )
            if (self.most_hashes // rows) * log_miss_prob <= math.log1p(-self.recall):
                return max(1, math.ceil(math.log1p(-self.recall) / log_miss_prob)), rows
        raise ValueError(
            f"{self.most_hashes} hashes cannot reach a recall of {self.recall}"
        )


DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()


class JaccardJoin:
    """Similarity self-join over documents. Candidates are generated eagerly on construction.

    Null or blank texts have no n-grams and match nothing. Rows with a null id are excluded. Rows
    are deduplicated by id, using a hash to choose between conflicting texts. The similarity
    threshold is inclusive. Other columns are ignored.
    """

    def __init__(
        self,
        docs: DataFrame,
        config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG,
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
    ):
        batches.limit_arrow_batch_size(docs.sparkSession)
        texts = docs.select(
            col(id_col).alias("id"), text_or_empty(text_col).alias("text")
        )
        texts = texts.filter("id IS NOT NULL").withColumn("version", xxhash64("text"))
        self._similarity = config
        self._id_type = dict(texts.dtypes)["id"]

        raw_sketches = texts.select(
            "id", "version", _make_sketch_udf(config)("text").alias("sketch")
        )
        sketches = materialize(
            raw_sketches.groupBy("id")
            .agg(
                F.min("version").alias("version"),
                min_by("sketch", "version").alias("sketch"),
            )
            .select("id", "version", "sketch.*")
        )
        duplicate_groups = (
            sketches.filter("size > 0")
            .groupBy("digest")
            .agg(F.min("id").alias("original"), count("*").alias("copies"))
            .filter("copies > 1")
        )
        self._members = build_lookup(duplicate_groups, "digest").join(
            sketches, "digest", how="left"
        )
        self._members = self._members.withColumns(
            {
                "original": coalesce("original", "id"),
                "copies": coalesce("copies", lit(1)),
            }
        )
        candidates = _candidates(self._members.filter("id = original AND size > 0"))
        self._tiling = Tiling(texts, candidates, config.block_texts, config.block_grams)

    def classes(self) -> DataFrame:
        """Return one row per ``doc_id``, with its ``class_id``, ``n_links`` and ``copy_of``.

        ``class_id`` is the lowest id in the connected component. ``n_links`` counts other similar
        documents, including exact duplicates. ``copy_of`` is the document's representative.
        """
        tile_summaries = self._summarize(self._tiling.complete())
        linked_nodes = (
            tile_summaries.groupBy(col("a").alias("node"))
            .agg(F.sum("links").alias("links"))
            .join(connected_components(tile_summaries.select("a", "b")), "node", "left")
        )
        return (
            build_lookup(linked_nodes, "node")
            .join(
                self._members.select("id", "original", "copies"), "original", how="left"
            )
            .selectExpr(
                "id AS doc_id",
                "coalesce(component, original) AS class_id",
                "copies - 1 + coalesce(links, 0) AS n_links",
                "original AS copy_of",
            )
        )

    def class_ids(self) -> DataFrame:
        """Return the same ``doc_id`` and ``class_id`` as :meth:`classes`, at lower cost.

        Adjacent blocks are compared first, which connects nearly all of a near-duplicate cluster.
        The remaining pairs are compared only if they are not already connected.
        """
        components = connected_components(
            self._summarize(self._tiling.ring()).select("a", "b")
        )
        if (remaining_tiles := self._tiling.beyond_ring(components)) is not None:
            edges = self._summarize(remaining_tiles).select("a", "b")
            components = connected_components(
                edges.union(components.select("node", "component"))
            )
        return (
            build_lookup(components, "node")
            .join(self._members.select("id", "original"), "original", how="left")
            .selectExpr("id AS doc_id", "coalesce(component, original) AS class_id")
        )

    def links(self) -> DataFrame:
        """Return similar representative pairs: ``doc_id``, a higher ``other_id``, and ``jaccard``.

        Exact duplicates are not expanded; :meth:`classes` maps them to their representatives.
        """
        config, id_type = self._similarity, self._id_type

        def list_links(tile: pa.Table) -> pa.Table:
            tile, src, dst, jaccard = _verify_candidates(tile, config)
            lower_ids = tile["id"].take(np.minimum(src, dst))
            higher_ids = tile["id"].take(np.maximum(src, dst))
            return pa.table(
                {"doc_id": lower_ids, "other_id": higher_ids, "jaccard": jaccard}
            )

        schema = f"doc_id {id_type}, other_id {id_type}, jaccard double"
        return (
            self._tiling.complete()
            .groupBy(*TILE_COLUMNS)
            .applyInArrow(list_links, schema)
        )

    def _summarize(self, tiles: DataFrame) -> DataFrame:
        """Return the ``links`` count and lowest connected id ``b`` per tile and linked id ``a``."""
        config, id_type = self._similarity, self._id_type

        def summarize_tile(tile: pa.Table) -> pa.Table:
            tile, src, dst, _ = _verify_candidates(tile, config)
            copy_counts = tile["copies"].to_numpy()
            link_counts = np.zeros(len(tile), np.int64)
            np.add.at(link_counts, src, copy_counts[dst])
            np.add.at(link_counts, dst, copy_counts[src])
            roots = tile["id"].take(label_components(len(tile), src, dst))
            return pa.table({"a": tile["id"], "b": roots, "links": link_counts}).filter(
                link_counts > 0
            )

        schema = f"a {id_type}, b {id_type}, links bigint"
        return materialize(
            tiles.groupBy(*TILE_COLUMNS).applyInArrow(summarize_tile, schema)
        )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row per cluster of exact and near duplicates, preserving all columns.

    The row with the lowest id is kept, with nulls last and ties broken by hash. Texts with null or
    duplicate ids are also compared, at the cost of one extra shuffle of the table. A null or blank
    text is a duplicate only of an equal text with the same id.
    """
    id_counts = docs.groupBy(col(id_col).alias("id")).agg(count("*").alias("rows"))
    if id_counts.filter("id IS NULL OR rows > 1").isEmpty():
        return _keep_lowest_id_per_cluster(docs, config, id_col, text_col)

    key = null_safe_key(col(id_col).isNull(), id_col, md5(text_or_empty(text_col)))
    deduplicated_df = materialize(deduplicate_by_key(docs, key))
    row_numbers = add_running_total(
        deduplicated_df.select(key.alias("key")), [], ["key"], lit(1), "value"
    )
    row_number_col = unique_column_name(docs, "number")
    numbered_df = attach(deduplicated_df, key, row_numbers, row_number_col, unique=True)
    return _keep_lowest_id_per_cluster(
        numbered_df, config, row_number_col, text_col
    ).drop(row_number_col)


def _keep_lowest_id_per_cluster(
    docs: DataFrame, config: SimilarityConfig, id_col: str, text_col: str
) -> DataFrame:
    clusters = JaccardJoin(docs, config, id_col=id_col, text_col=text_col).class_ids()
    duplicates = clusters.filter("doc_id <> class_id").selectExpr(
        "doc_id AS key", "true AS value"
    )
    flag_col = unique_column_name(docs, "is_surplus")
    flagged_df = attach(docs, col(id_col), duplicates, flag_col, unique=True)
    return flagged_df.filter(col(flag_col).isNull()).drop(flag_col)


def ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return the sorted, distinct n-gram hashes of each text."""
    words = batches.words(texts)
    hashes = batches.hash_texts(pc.utf8_lower(words.distinct))[words.codes]
    pad_lengths = np.where(words.lengths > 0, np.maximum(n - words.lengths, 0), 0)
    padded = np.insert(hashes, np.repeat(words.bounds[1:], pad_lengths), 0)
    rows = np.repeat(np.arange(len(texts)), words.lengths + pad_lengths)
    ngrams, rows = batches.hash_ngrams(padded, rows, n)
    sorted_ngrams = map(
        np.sort, np.split(ngrams, np.searchsorted(rows, np.arange(1, len(texts))))
    )
    return [
        np.delete(group, np.flatnonzero(group[1:] == group[:-1]))
        for group in sorted_ngrams
    ]


def _make_sketch_udf(config: SimilarityConfig):
    """Build a UDF that returns a text's distinct n-gram count, set digest and LSH band hashes."""
    bands, rows = config.banding()

    def sketch(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Multiplying by an odd number permutes the hashes.
        rng = np.random.default_rng(config.seed)
        multipliers = rng.integers(2**32, size=(bands * rows, 1), dtype=np.uint32) | 1
        for batch in batches.iter_text_slices(texts):
            sets = ngram_sets(batch, config.n)
            signatures = np.full((len(sets), bands * rows), 2**32 - 1, np.uint32)
            for signature, ngrams in zip(signatures, sets):
                for start in range(0, len(ngrams), _NGRAMS_PER_BATCH):
                    hashes32 = (
                        ngrams[start : start + _NGRAMS_PER_BATCH].astype(np.uint32) | 1
                    )
                    np.minimum(
                        signature, (multipliers * hashes32).min(axis=1), out=signature
                    )
            band_hashes = np.tile(np.arange(bands, dtype=np.uint64), len(sets))
            for minhashes in signatures.reshape(-1, rows).T:
                band_hashes = batches.combine_hashes(band_hashes, minhashes)
            offsets = np.arange(len(sets) + 1, dtype=np.int32) * bands
            columns = {
                "size": pa.array([len(ngrams) for ngrams in sets], pa.int64()),
                "digest": pa.array(
                    [xxh3_128_digest(ngrams) for ngrams in sets], pa.binary()
                ),
                "buckets": pa.ListArray.from_arrays(
                    offsets, band_hashes.view(np.int64)
                ),
            }
            yield pa.StructArray.from_arrays(columns.values(), list(columns))

    schema = "size bigint, digest binary, buckets array<bigint>"
    return arrow_udf(sketch, schema)


def _candidates(representatives: DataFrame) -> DataFrame:
    """Return documents that share an LSH bucket, with each such bucket's ``band`` and ``leader``."""
    bucket_members = representatives.select(
        "id", posexplode("buckets").alias("band", "bucket")
    )
    leaders = (
        bucket_members.groupBy("bucket")
        .agg(F.min("id").alias("leader"), count("*").alias("members"))
        .filter("members > 1")
        .drop("members")
    )
    return materialize(
        build_lookup(leaders, "bucket")
        .join(bucket_members, "bucket")
        .groupBy("id")
        .agg(collect_list(struct("band", "leader")).alias("shared"))
        .join(representatives.select("id", "version", "size", "copies"), "id")
    )


def _verify_candidates(
    tile: pa.Table, config: SimilarityConfig
) -> tuple[pa.Table, np.ndarray, ...]:
    """Return the tile sorted by id, plus the two row indices and the similarity of each link."""
    tile = tile.sort_by("id").combine_chunks()
    blocks = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    candidate_mask = _tile_owns_pair(tile, left, right)
    if low == high:
        candidate_mask = np.triu(candidate_mask, 1)
    left_indices, right_indices = np.nonzero(candidate_mask)
    src = left[left_indices]
    dst = right[right_indices]
    if not len(src):
        return tile, src, dst, np.zeros(0)

    slices = batches.iter_text_slices(tile["text"].chunks)
    sets = [ngrams for batch in slices for ngrams in ngram_sets(batch, config.n)]
    sizes = np.array([len(ngrams) for ngrams in sets])
    intersections = intersection_sizes(sets, left, right)[left_indices, right_indices]
    jaccard = intersections / (sizes[src] + sizes[dst] - intersections)
    is_similar = jaccard >= config.threshold
    return tile, src[is_similar], dst[is_similar], jaccard[is_similar]


def _tile_owns_pair(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a mask of the pairs whose first shared bucket belongs to this tile's leader."""
    shared = tile["shared"].combine_chunks()
    bands, leaders = shared.flatten().flatten()
    bands = bands.to_numpy()
    leaders = leaders.dictionary_encode()
    tile_leader_code = leaders.dictionary.index(tile["leader"][0]).as_py()
    # Texts in singleton buckets get a unique negative sentinel so they never match another text.
    buckets = np.tile(-1 - np.arange(len(tile), dtype=np.int32), (bands.max() + 1, 1))
    buckets[bands, pc.list_parent_indices(shared).to_numpy()] = (
        leaders.indices.to_numpy()
    )
    is_owned = np.zeros((len(left), len(right)), bool)
    for band in buckets[::-1]:
        left_codes = band[left, None]
        np.copyto(
            is_owned, left_codes == tile_leader_code, where=left_codes == band[right]
        )
    return is_owned
