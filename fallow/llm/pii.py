"""PII detection by bootstrapping from known identifiers.

*Seeds* are matched by format (:mod:`fallow.llm.identifiers`) or supplied by the caller. The one or
two words before a seed are a *pattern*. Patterns and the tokens that follow them anywhere in the
corpus form a bipartite graph, whose two sides are scored alternately (based on Agichtein and
Gravano's Snowball, 2000):

- a pattern is trusted for a PII kind if it is followed by several distinct known instances of that
  kind, by few of other kinds, and rarely by ordinary words;
- a token is an instance of a kind if trusted patterns precede it.

New instances add support for further patterns until the search converges. Scoring each pattern
against its total corpus frequency prevents words like "the" from being trusted. Detection never
shuffles texts, and instances are hashed, so intermediate tables do not hold their plaintext values.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline_outer,
    lit,
    lower,
    pmod,
    product,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fallow.llm import batches, identifiers
from fallow.llm.frames import (
    attach,
    build_lookup,
    split_by_bit_filter,
    text_or_empty,
    unique_column_name,
)
from fallow.session import materialize, materialize_with_metrics

# Treated as whitespace: these characters delimit words and are excluded from patterns.
_PUNCTUATION = ":=\"'#()[]<>,;"
_TO_PATTERN = bytes.maketrans(_PUNCTUATION.encode(), b" " * len(_PUNCTUATION)).lower()
_CONTEXT_CHARS = 80
_PATTERN_WORDS = (1, 2)
_FILTER_BITS = 2**26
# Small enough that the arrays derived from one slice of text fit in the CPU cache.
_COUNTING_BYTES = 256 * 1024
_REDACTION_PASSES = 3
_NUMBER_SEQUENCE = re.compile(r"\+?[0-9][ ().0-9-]*[0-9]")

_MENTION_SCHEMA = (
    "start bigint, end bigint, kind string, value string, patterns array<string>"
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds and iteration limit for bootstrapping.

    Attributes:
        least_support: Minimum distinct known instances of one kind that must follow a pattern.
        least_confidence: Minimum score, from 0 to 1, to accept a pattern or an instance.
        most_passes: Maximum number of bootstrap iterations, which limits semantic drift.
    """

    least_support: int = 3
    least_confidence: float = 0.5
    most_passes: int = 8


DEFAULT_BOOTSTRAP_CONFIG = BootstrapConfig()


@dataclass(frozen=True)
class PiiFindings:
    """Detected PII spans and learned context patterns.

    Attributes:
        spans: ``text_key``, ``start``, ``end``, ``kind``, ``confidence`` and ``by_form`` of each
            match. The key is a digest of the text, and offsets are in code points, end-exclusive.
            ``text_hash`` is a cheaper hash of the text and may have collisions.
        patterns: Each trusted ``pattern`` with its ``kind``, ``support`` and ``confidence``.
    """

    spans: DataFrame
    patterns: DataFrame

    def annotate(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "spans"
    ) -> DataFrame:
        """Add each text's spans, sorted by start offset, overwriting ``output_col`` if present."""
        span = struct("start", "end", "kind", "confidence", "by_form")
        spans_by_text = self.spans.groupBy(col("text_key").alias("key")).agg(
            sort_array(collect_list(span)).alias("value")
        )
        annotated = attach(
            docs, _text_key(text_or_empty(text_col)), spans_by_text, output_col
        )
        return annotated.withColumn(output_col, coalesce(output_col, array()))

    def redact(
        self, docs: DataFrame, text_col: str = "text", length_col: str | None = None
    ) -> DataFrame:
        """Replace each span with a placeholder such as ``<EMAIL>``, merging overlapping spans.

        A number adjacent to another may only match once its neighbour is redacted, so modified
        texts are rescanned by format. The remainder of a long run becomes a single ``<NUMBER>``.

        For modified texts, ``length_col`` is set to the new length in code points. Rows without
        spans, including null texts, and all other columns are unchanged. Such rows are split off
        first to avoid shuffling them or sending them to Python.
        """

        def redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
            has_spans = pc.greater(pc.list_value_length(spans), 0)
            rows = zip(
                texts.filter(has_spans).to_pylist(), spans.filter(has_spans).to_pylist()
            )
            redacted = pa.array(
                [_redact_text(text, text_spans) for text, text_spans in rows],
                texts.type,
            )
            return pc.replace_with_mask(texts, has_spans, redacted)

        spans_col = unique_column_name(docs, "spans")
        redacted_text = arrow_udf(redact_batch, "string")(text_col, spans_col)
        pii_text_hashes = self.spans.selectExpr("text_hash AS hash")
        docs, clean_docs = split_by_bit_filter(
            docs, xxhash64(text_or_empty(text_col)), pii_text_hashes
        )
        docs = self.annotate(docs, text_col, spans_col).withColumn(
            text_col, redacted_text
        )
        if length_col:
            length = when(size(spans_col) > 0, F.length(text_col)).otherwise(
                col(length_col)
            )
            docs = docs.withColumn(length_col, length)
        return docs.drop(spans_col).union(clean_docs)


def find_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = DEFAULT_BOOTSTRAP_CONFIG,
    *,
    known: DataFrame | None = None,
    text_col: str = "text",
) -> PiiFindings:
    """Detect PII in the full text of every document. Spans matched by format are always kept.

    ``known`` supplies extra seeds as ``kind`` and ``value``, such as a few real account numbers.
    Findings are keyed by text rather than id, so duplicate rows and null ids need no special
    handling. Instances are deduplicated case-insensitively. Null and empty texts have no spans.
    Ties between kinds resolve to the name that sorts last. Other columns are ignored.
    """
    batches.limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(text_or_empty(text_col).alias("text"))
    mentions = materialize(
        texts.where(col("text").rlike(identifiers.IDENTIFIER_HINT_PATTERN))
        .select(
            _text_key(col("text")).alias("text_key"),
            xxhash64("text").alias("text_hash"),
            _make_mentions_udf()("text").alias("found"),
        )
        .select("text_key", "text_hash", inline_outer("found"))
        .where("start IS NOT NULL")
        .withColumn("instance", _instance_hash("value"))
        .drop("value")
    )
    seeds = mentions.where("kind IS NOT NULL").select("instance", "kind")
    if known is not None:
        known_seeds = known.dropna(subset=["kind", "value"])
        seeds = seeds.union(known_seeds.select(_instance_hash("value"), "kind"))
    seeds = seeds.groupBy("instance").agg(F.max("kind").alias("kind"))
    instances = materialize(seeds.withColumn("confidence", lit(1.0)))

    edges = _build_pattern_graph(texts, mentions, config)
    patterns = materialize(_score_patterns(edges, instances, config))
    for _ in range(config.most_passes):
        scored = _score_instances(edges, patterns, config)
        new_instances, metrics = materialize_with_metrics(
            scored.join(instances, "instance", "left_anti"), found=count("*")
        )
        if not metrics["found"]:
            break
        instances = instances.unionByName(new_instances)
        patterns = materialize(_score_patterns(edges, instances, config))

    format_matches = mentions.where("kind IS NOT NULL").withColumn(
        "confidence", lit(1.0)
    )
    candidates = mentions.where("kind IS NULL").drop("kind")
    spans = format_matches.withColumn("by_form", lit(True)).unionByName(
        build_lookup(instances, "instance")
        .join(candidates, "instance")
        .withColumn("by_form", lit(False))
    )
    return PiiFindings(spans.drop("instance", "patterns").distinct(), patterns)


def _text_key(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _instance_hash(value_col: str) -> Column:
    return xxhash64(lower(value_col))


def _make_mentions_udf():
    """Build a UDF that extracts seeds and candidate identifiers with their preceding patterns."""
    return_type = DataType.fromDDL(f"array<struct<{_MENTION_SCHEMA}>>")
    arrow_type = to_arrow_type(return_type)

    def extract_mentions(text: str) -> list[tuple]:
        spans = _sorted_seeds(text)
        starts = [start for _, start, _ in spans]
        max_ends = [0, *accumulate((end for _, _, end in spans), max)]
        for start, end in identifiers.find_candidate_identifiers(text):
            if max_ends[bisect_left(starts, end)] <= start:
                spans.append((None, start, end))
        return [
            (start, end, kind, text[start:end], _patterns_before(text, start))
            for kind, start, end in spans
        ]

    def extract_mention_batches(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for text_slice in batches.iter_text_slices(texts):
            yield pa.array(
                [extract_mentions(text) for text in text_slice.to_pylist()], arrow_type
            )

    return arrow_udf(extract_mention_batches, return_type)


def _patterns_before(text: str, start: int) -> list[str]:
    context = (
        text[max(0, start - _CONTEXT_CHARS) : start].encode().translate(_TO_PATTERN)
    )
    words = context.split()[start > _CONTEXT_CHARS :]
    if re.search(rb"\S\Z", context):
        return []
    return [b" ".join(words[-n:]).decode() for n in _PATTERN_WORDS if n <= len(words)]


def _pattern_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashes and row indices of all patterns in ``texts``, once per pattern length."""
    data, offsets = batches.to_raw_bytes(texts)
    normalized = batches.from_raw_bytes(data.tobytes().translate(_TO_PATTERN), offsets)
    word_hashes, word_rows = batches.hash_words(normalized)
    for n in _PATTERN_WORDS:
        ngram_hashes, ngram_rows = batches.hash_ngrams(word_hashes, word_rows, n)
        yield ngram_hashes.view(np.int64), ngram_rows


def _build_pattern_graph(
    texts: DataFrame, mentions: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Build the ``pattern``-``instance`` edges, pruning patterns that cannot meet the thresholds.

    A pattern's ``specificity`` is the fraction of its occurrences that precede a possible
    identifier.
    """

    def hash_full_patterns(patterns: pa.Array) -> pa.Array:
        hashes = np.zeros(len(patterns), np.int64)
        for ngram_hashes, ngram_rows in _pattern_hashes(patterns):
            hashes[ngram_rows] = ngram_hashes
        return pa.array(hashes)

    edges = materialize(
        mentions.select(explode("patterns").alias("pattern"), "instance")
        .groupBy("pattern", "instance")
        .count()
    )
    supported_patterns = materialize(
        edges.groupBy("pattern")
        .agg(count("*").alias("instances"), F.sum("count").alias("mentions"))
        .where(col("instances") >= config.least_support)
        .withColumn("hash", arrow_udf(hash_full_patterns, "bigint")("pattern"))
    )
    specific_patterns = (
        supported_patterns.join(_count_occurrences(texts, supported_patterns), "hash")
        .selectExpr("pattern", "least(1, mentions / occurrences) AS specificity")
        .where(col("specificity") >= config.least_confidence)
    )
    return materialize(
        build_lookup(specific_patterns, "pattern").join(edges.drop("count"), "pattern")
    )


def _count_occurrences(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Count the occurrences of each pattern's ``hash`` across the corpus.

    A fixed-size bit filter drops nearly all other n-grams before the shuffle.
    """
    bit_index = pmod("hash", _FILTER_BITS)
    cells = (
        patterns.groupBy(shiftright(bit_index, 6).alias("cell"))
        .agg(expr("bit_or(shiftleft(1L, int(hash & 63))) AS bits"))
        .toArrow()
    )
    bit_filter = np.zeros(_FILTER_BITS // 64, np.int64)
    bit_filter[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(bit_filter)

    def iter_matching_hashes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for text_slice in batches.iter_text_slices([batch["text"]], _COUNTING_BYTES):
            for hashes, _ in _pattern_hashes(text_slice):
                is_set = (
                    broadcast_filter.value[(hashes & _FILTER_BITS - 1) >> 6]
                    >> (hashes & 63)
                    & 1
                )
                yield hashes.compress(is_set == 1)

    def count_hashes(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, record_batches):
            hashes, counts = np.unique(
                np.concatenate([*iter_matching_hashes(batch)]), return_counts=True
            )
            yield pa.record_batch([hashes, counts], ["hash", "occurrences"])

    partial_counts = texts.mapInArrow(count_hashes, "hash bigint, occurrences bigint")
    return partial_counts.groupBy("hash").agg(F.sum("occurrences").alias("occurrences"))


def _score_patterns(
    edges: DataFrame, instances: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Score patterns as specificity times the top kind's share of confidence-weighted votes.

    The share is smoothed by adding one to the denominator.
    """
    return (
        build_lookup(instances.join(edges, "instance", "left_semi"), "instance")
        .join(edges, "instance")
        .groupBy("pattern", "specificity", "kind")
        .agg(F.sum("confidence").alias("votes"), count("*").alias("support"))
        .groupBy("pattern", "specificity")
        .agg(
            expr("max(struct(votes, kind, support)) AS best"),
            F.sum("votes").alias("votes"),
        )
        .selectExpr(
            "pattern",
            "best.kind",
            "best.support",
            "round(specificity * best.votes / (votes + 1), 9) AS confidence",
        )
        .where(col("support") >= config.least_support)
        .where(col("confidence") >= config.least_confidence)
    )


def _score_instances(
    edges: DataFrame, patterns: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Score tokens by noisy-OR: the probability that any preceding pattern has the right kind."""
    return (
        build_lookup(patterns, "pattern")
        .join(edges, "pattern")
        .groupBy("instance", "kind")
        .agg(F.round(1 - product(1 - col("confidence")), 9).alias("confidence"))
        .groupBy("instance")
        .agg(F.max(struct("confidence", "kind")).alias("best"))
        .select("instance", "best.kind", "best.confidence")
        .where(col("confidence") >= config.least_confidence)
    )


def _redact_text(text: str, detected_spans: list[dict]) -> str:
    spans = [(span["kind"], span["start"], span["end"]) for span in detected_spans]
    for _ in range(_REDACTION_PASSES):
        parts, cursor = [], 0
        for kind, start, end in spans:
            if start >= cursor:
                parts += [text[cursor:start], f"<{kind.upper()}>"]
            cursor = max(cursor, end)
        text = "".join([*parts, text[cursor:]])
        if not (spans := _sorted_seeds(text)):
            return text
    # Each pass exposes only one number of a run, so iterating to the end would take quadratic time.
    return _NUMBER_SEQUENCE.sub(
        lambda match: (
            "<NUMBER>" if any(identifiers.find_seed_identifiers(match[0])) else match[0]
        ),
        text,
    )


def _sorted_seeds(text: str) -> list[tuple[str | None, int, int]]:
    return sorted(identifiers.find_seed_identifiers(text), key=lambda seed: seed[1])
