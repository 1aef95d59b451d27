"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL.

Features are the relative unigram and bigram frequencies of words and of word shapes (``Aa,`` or
``A!``), which generalize to unseen words. Indicator features encode text length and the fraction
of repeated n-grams, which frequencies cannot capture. All features are hashed into a fixed-size
weight vector.

A bounded sample of the labelled documents is partitioned into shards. Each task runs FTRL-Proximal
(McMahan et al., 2013) over its shard, and Spark averages the shards' weights. Scoring is one sparse
dot product per text against the broadcast weights, with no shuffle.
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
from pyspark.sql.functions import arrow_udf, avg, col, count, lit, pmod, xxhash64

from fallow.llm import batches
from fallow.llm.frames import build_lookup, text_or_empty, unique_column_name
from fallow.session import materialize_with_metrics

# An indicator is set for each bin edge that the length falls below or the repetition ratio exceeds.
_LENGTH_BIN_EDGES = 2 ** (np.arange(18) / 2)
_REPEAT_BIN_EDGES = np.arange(1, 10) / 10
_MARKER_VALUE = 0.1


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling settings and hyperparameters for training.

    Attributes:
        most_examples: Maximum number of labelled documents, sampled by hash.
        shard_examples: Approximate number of examples per training task.
        bits: Feature hash width, giving ``2**bits`` weights. At most 24.
        epochs: Number of passes over each shard.
        alpha, beta: Set the per-weight learning rate,
            ``alpha / (beta + sqrt(summed squared gradients))``.
        l1, l2: Regularization strengths. L1 sets uninformative features' weights to exactly zero.
        seed: Seed for sampling, sharding and shuffling the examples.
    """

    most_examples: int = 20_000
    shard_examples: int = 2_000
    bits: int = 20
    epochs: int = 5
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.002
    l2: float = 0.001
    seed: int = 0

    def __post_init__(self):
        if not 1 <= self.bits <= 24:
            raise ValueError(
                "the weights are broadcast, so bits must lie between 1 and 24"
            )


DEFAULT_TRAINING_CONFIG = TrainingConfig()


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier whose weights can be persisted with ``numpy.save``."""

    weights: np.ndarray

    def score(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "score"
    ) -> DataFrame:
        """Add the predicted probability of label 1, computed solely from each row's full text.

        Null text is scored as an empty string. All rows are kept, including duplicates. An existing
        ``output_col`` is replaced and all other columns pass through.
        """
        batches.limit_arrow_batch_size(docs.sparkSession)
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches.iter_text_slices(texts):
                margins = np.zeros(len(batch))
                for rows, features, values in _extract_features(
                    batch, len(weights.value)
                ):
                    margins += np.bincount(
                        rows, weights.value[features] * values, len(batch)
                    )
                yield pa.array(_sigmoid(margins))

        score_udf = arrow_udf(score, "double")
        return docs.withColumn(output_col, score_udf(text_or_empty(text_col)))

    def accepted(
        self, docs: DataFrame, threshold: float, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows that score at least ``threshold``, with their columns unchanged."""
        score_col = unique_column_name(docs, "score")
        return (
            self.score(docs, text_col, score_col)
            .filter(col(score_col) >= threshold)
            .drop(score_col)
        )


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Train a binary classifier on document texts joined to ``labels`` by id.

    Labels other than 0 or 1, null ids, and ids with conflicting labels are ignored. Documents are
    deduplicated by id, keeping the first text in code point order. With no examples, every text
    scores 0.5. Training is deterministic for given rows and seed, whatever the row order or
    partitioning.
    """
    id_hash = xxhash64(lit(config.seed), "id")
    sample_df, metrics = materialize_with_metrics(
        labels.select(
            col(id_col).alias("id"), col(label_col).cast("int").alias("label")
        )
        .filter("label IN (0, 1)")
        .groupBy("id")
        .agg(avg("label").alias("label"))
        .filter("label IN (0, 1)")
        .join(docs.select(col(id_col).alias("id")), "id", "left_semi")
        .orderBy(id_hash, "id")
        .limit(config.most_examples),
        examples=count("*"),
    )
    n_shards = max(1, math.ceil(metrics["examples"] / config.shard_examples))
    texts = docs.select(col(id_col).alias("id"), text_or_empty(text_col).alias("text"))

    def train_shard(shard: pa.Table) -> pa.Table:
        weights = _train_ftrl(_build_examples(shard, 2**config.bits), config)
        nonzero_indices = np.flatnonzero(weights)
        return pa.table(
            {"feature": nonzero_indices, "weight": weights[nonzero_indices]}
        )

    # Sum as decimals so the result does not depend on aggregation order.
    weight_sums = (
        build_lookup(sample_df, "id")
        .join(texts, "id", unique=True)
        .withColumn("shard", pmod(id_hash, n_shards))
        .repartition(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, "feature bigint, weight double")
        .groupBy("feature")
        .agg(F.sum(col("weight").cast("decimal(18, 9)")).cast("double").alias("weight"))
        .toArrow()
    )
    weights = np.zeros(2**config.bits, np.float32)
    weights[weight_sums["feature"].to_numpy()] = (
        weight_sums["weight"].to_numpy() / n_shards
    )
    return QualityModel(weights)


def _extract_features(
    texts: pa.Array, n_features: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the feature matrix as COO chunks (rows, features, values). Duplicates are additive."""
    words = batches.words(texts)
    rows, lengths = words.rows, words.lengths
    inverse_lengths = 1 / np.maximum(lengths, 1)
    word_hashes = batches.hash_texts(pc.utf8_lower(words.distinct))[words.codes]
    shape_hashes = ~batches.hash_texts(_to_word_shapes(words.distinct))[words.codes]

    def to_feature_indices(hashes: np.ndarray) -> np.ndarray:
        return (hashes & np.uint64(n_features - 1)).view(np.int64)

    def build_indicators(name: str, is_set: np.ndarray):
        names = pa.array(
            [f"{name} {bin_index}" for bin_index in range(is_set.shape[1])]
        )
        active_rows, bins = np.nonzero(is_set)
        return (
            active_rows,
            to_feature_indices(batches.hash_texts(names))[bins],
            np.full(len(active_rows), _MARKER_VALUE),
        )

    for hashes in (word_hashes, shape_hashes):
        for n in (1, 2):
            ngrams, ngram_rows = batches.hash_ngrams(hashes, rows, n)
            yield ngram_rows, to_feature_indices(ngrams), inverse_lengths[ngram_rows]
    yield build_indicators("any text", np.ones((len(texts), 1), bool))
    yield build_indicators("shorter than", lengths[:, None] < _LENGTH_BIN_EDGES)

    ngrams, ngram_rows = batches.hash_ngrams(word_hashes, rows, 3)
    sorted_ngrams = (
        np.sort(group)
        for group in np.split(ngrams, np.cumsum(np.maximum(lengths - 2, 0))[:-1])
    )
    repeat_counts = np.array(
        [np.count_nonzero(group[1:] == group[:-1]) for group in sorted_ngrams]
    )
    yield build_indicators(
        "repeats more than",
        (repeat_counts * inverse_lengths)[:, None] > _REPEAT_BIN_EDGES,
    )


def _to_word_shapes(words: pa.Array) -> pa.Array:
    for pattern, symbol in (
        (r"[\p{Ll}\p{Lo}\p{M}]+", "a"),
        (r"\p{Lu}+", "A"),
        (r"\p{N}+", "0"),
    ):
        words = pc.replace_substring_regex(words, pattern, symbol)
    return words


def _build_examples(
    shard: pa.Table, n_features: int
) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """Return one ``(features, values, label)`` example per id, sorted by id."""
    shard = shard.sort_by([("id", "ascending"), ("text", "ascending")])
    shard = shard.take(np.unique(shard["id"].to_numpy(), return_index=True)[1])
    vectors = []
    for batch in batches.iter_text_slices(shard["text"].chunks):
        rows, features, values = map(
            np.concatenate, zip(*_extract_features(batch, n_features))
        )
        flat_indices, inverse = np.unique(
            rows * n_features + features, return_inverse=True
        )
        row_ends = np.searchsorted(flat_indices, np.arange(1, len(batch)) * n_features)
        features = np.split((flat_indices % n_features).astype(np.int32), row_ends)
        vectors += zip(
            features,
            np.split(np.bincount(inverse, values).astype(np.float32), row_ends),
        )
    return [
        (*vector, label) for vector, label in zip(vectors, shard["label"].to_pylist())
    ]


def _train_ftrl(examples: list, config: TrainingConfig) -> np.ndarray:
    """Fit weights with FTRL-Proximal, minimizing the regularized cumulative linearized loss."""
    z, grad_sq_sums = np.zeros((2, 2**config.bits))

    def compute_weights(features) -> np.ndarray:
        feature_z = z[features]
        denominator = (
            config.beta + np.sqrt(grad_sq_sums[features])
        ) / config.alpha + config.l2
        return (
            -np.sign(feature_z)
            * np.maximum(np.abs(feature_z) - config.l1, 0)
            / denominator
        )

    rng = np.random.default_rng(config.seed)
    for _ in range(config.epochs):
        for index in rng.permutation(len(examples)):
            features, values, label = examples[index]
            weights = compute_weights(features)
            old_sq_sums = grad_sq_sums[features]
            gradient = (_sigmoid(weights @ values) - label) * values
            new_sq_sums = old_sq_sums + gradient**2
            sigma = (np.sqrt(new_sq_sums) - np.sqrt(old_sq_sums)) / config.alpha
            z[features] += gradient - sigma * weights
            grad_sq_sums[features] = new_sq_sums
    return compute_weights(slice(None))


def _sigmoid(margin):
    return 0.5 + 0.5 * np.tanh(margin / 2)
