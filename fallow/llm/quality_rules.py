"""Quality rules whose cutoffs adapt to each language and source.

A fixed cutoff tuned for English prose rejects ordinary German words and ordinary source code.
Instead, each signal's distribution is summarized per language and source in a quantile sketch, and
a document fails if it lies far outside its group's interquartile range (IQR). Unlike trimming a
fixed percentage from every group, this drops nothing from a clean source.

The sketch is a histogram over geometric buckets (DDSketch; Masson, Rim and Lee, 2019). It is a
plain table that merges by adding counts, so it can be stored, extended with the next crawl, and
gives the same cutoffs however the corpus is partitioned. Only built-in functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    create_map,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    log,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from fallow.llm.frames import (
    WORD_PATTERN,
    attach,
    null_safe_key,
    eval_once,
    text_or_empty,
    unique_column_name,
)
from fallow.session import materialize, union_all

SYMBOL_PATTERN = "[#*$%&|<>]"

# Each bucket is 2% wider than the previous one. The first holds all values up to _MIN_VALUE.
_BUCKET_GROWTH = 1.02
_MIN_VALUE = 1e-4
_POSITION_BITS = 32


@dataclass(frozen=True)
class Rule:
    """An outlier check on ``count / per``. Rejects high values, and low ones if ``two_sided``.

    ``least_spread`` is a lower bound on the IQR. Most sources have no symbols at all, and a single
    symbol should not make a document an outlier.
    """

    name: str
    count: str
    per: str
    least_spread: float
    two_sided: bool = False

    def value(self, counts: Column) -> Column:
        return try_divide(counts[self.count], counts[self.per])


RULES = (
    Rule("word_length", "word_chars", "n_words", least_spread=0.5, two_sided=True),
    Rule("symbols", "n_symbols", "n_words", least_spread=0.03),
    Rule("capitals", "n_capitals", "word_chars", least_spread=0.05),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", least_spread=0.15),
    Rule("repeated_words", "n_repeat_words", "n_words", least_spread=0.15),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Rules and thresholds for quality filtering.

    Attributes:
        rules: The adaptive rules.
        reach: IQR multiplier that sets how far beyond a quartile the cutoff lies.
        least_group: Minimum documents per language and source. Smaller groups fall back to the
            language's cutoffs, and smaller languages to the corpus-wide cutoffs.
        least_words: Minimum word count. Shorter documents always fail.
        most_repeated_percent: Maximum percentage of repeated words. Documents above it always fail.
    """

    rules: Sequence[Rule] = RULES
    reach: float = 3.0
    least_group: int = 50
    least_words: int = 50
    most_repeated_percent: int = 50

    def fails_outright(self, counts: Column) -> Column:
        n_words = counts["n_words"]
        n_repeated = counts["n_repeat_words"]
        return (n_words < self.least_words) | (
            100 * n_repeated > self.most_repeated_percent * n_words
        )


DEFAULT_POLICY = QualityPolicy()


def evaluate_quality(
    docs: DataFrame,
    policy: QualityPolicy = DEFAULT_POLICY,
    *,
    earlier: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """Evaluate every document against the cutoffs for its language and source.

    Texts are read once and never shuffled. ``earlier`` is the :func:`sketch` of previously
    processed documents, which is merged in before the cutoffs are computed.

    Returns:
        One row per input row, including duplicates and null ids: ``doc_id``, ``lang``, ``source``,
        ``counts`` (see :func:`text_counts`), ``base_failed``, the names of the ``broken_rules``,
        and ``kept``. A null text is treated as empty and fails the minimum word count. A null
        language or source forms its own group. Cutoffs are inclusive. Other columns are ignored.
    """
    doc_stats = materialize(
        docs.select(
            col(id_col).alias("doc_id"),
            col(lang_col).cast("string").alias("lang"),
            col(source_col).cast("string").alias("source"),
            text_counts(text_or_empty(text_col)).alias("counts"),
        )
    )
    sketches = sketch(doc_stats, policy)
    if earlier is not None:
        sketches = merge_sketches(sketches, earlier)
    cutoff_struct = struct("rule", "low", "high")
    cutoffs_by_group = (
        compute_cutoffs(materialize(sketches), policy)
        .groupBy(null_safe_key("lang", "source").alias("key"))
        .agg(sort_array(collect_list(cutoff_struct)).alias("value"))
    )
    values = _rule_values(policy)
    violations = F.filter(
        "limits",
        lambda cutoff: ~values[cutoff["rule"]].between(cutoff["low"], cutoff["high"]),
    )
    return (
        attach(doc_stats, null_safe_key("lang", "source"), cutoffs_by_group, "limits")
        .withColumn("base_failed", policy.fails_outright(col("counts")))
        .withColumn("broken_rules", coalesce(violations["rule"], array()))
        .withColumn("kept", ~col("base_failed") & (size("broken_rules") == 0))
        .drop("limits")
    )


def keep_passing(
    docs: DataFrame, quality_results: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Drop documents whose id has a failing row in ``quality_results``, preserving all columns."""
    failed_ids = (
        quality_results.filter("NOT kept")
        .select(null_safe_key("doc_id").alias("key"))
        .distinct()
    )
    flag_col = unique_column_name(docs, "failed")
    flagged = attach(
        docs,
        null_safe_key(id_col),
        failed_ids.withColumn("value", lit(True)),
        flag_col,
        True,
    )
    return flagged.filter(col(flag_col).isNull()).drop(flag_col)


def text_counts(text: Column) -> Column:
    """Return a struct of counts over the full text, splitting words on ASCII whitespace.

    The fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_capitals``, ``n_lines`` (non-blank lines), ``n_dup_lines`` (non-blank lines that duplicate
    an earlier one) and ``n_repeat_words`` (words covered by a repeated word trigram).
    """

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > 3, _count_repeated_words(words)
            ).otherwise(0),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return eval_once(
        all_words,
        lambda words: eval_once(
            non_blank_lines, lambda lines: build_counts(words, lines)
        ),
    )


def sketch(doc_stats: DataFrame, policy: QualityPolicy = DEFAULT_POLICY) -> DataFrame:
    """Aggregate ``counts`` into a ``weight`` per ``lang``, ``source``, ``rule`` and ``bucket``.

    Documents that fail the fixed thresholds are excluded, so they cannot loosen the cutoffs.
    """
    log_ratio = log(greatest("value", lit(_MIN_VALUE)) / _MIN_VALUE)
    bucket = ceil(log_ratio / math.log(_BUCKET_GROWTH))
    return (
        doc_stats.filter(~policy.fails_outright(col("counts")))
        .select("lang", "source", explode(_rule_values(policy)).alias("rule", "value"))
        .groupBy("lang", "source", "rule", bucket.alias("bucket"))
        .agg(F.count("*").alias("weight"))
    )


def merge_sketches(*sketches: DataFrame) -> DataFrame:
    """Merge sketches by summing their bucket weights."""
    grouped = union_all(sketches).groupBy("lang", "source", "rule", "bucket")
    return grouped.agg(F.sum("weight").alias("weight"))


def compute_cutoffs(
    sketches: DataFrame, policy: QualityPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the ``low`` and ``high`` cutoffs for each ``lang``, ``source`` and ``rule``."""
    min_group_size = policy.least_group
    groups = _compute_quartiles(sketches, ["lang", "source", "rule"], min_group_size)
    for fallback_cols, min_size in ((["lang", "rule"], min_group_size), (["rule"], 0)):
        fallback = _compute_quartiles(sketches, fallback_cols, min_size)
        fallback = fallback.select(
            null_safe_key(*fallback_cols).alias("key"), col("quartiles").alias("value")
        )
        groups = attach(groups, null_safe_key(*fallback_cols), fallback, "wider")
        groups = groups.withColumn("quartiles", coalesce("quartiles", "wider"))

    lower = col("quartiles.lower")
    upper = col("quartiles.upper")
    min_iqr_entries = [
        lit(item) for rule in policy.rules for item in (rule.name, rule.least_spread)
    ]
    margin = policy.reach * greatest(
        upper - lower, create_map(*min_iqr_entries)[col("rule")]
    )
    is_two_sided = col("rule").isin(
        [rule.name for rule in policy.rules if rule.two_sided]
    )
    low = when(is_two_sided, lower - margin).otherwise(0.0)
    return groups.select(
        "lang", "source", "rule", low.alias("low"), (upper + margin).alias("high")
    )


def _compute_quartiles(
    sketches: DataFrame, group_cols: list[str], min_size: int
) -> DataFrame:
    """Merge each group's sketches and compute ``quartiles``, or null below ``min_size`` documents.

    A window partition holds one row per bucket, about 1,500 at most, regardless of group size.
    """
    group_window = Window.partitionBy(*group_cols)
    bucket_midpoint = _MIN_VALUE * F.pow(lit(_BUCKET_GROWTH), col("bucket") - 0.5)
    quartiles = (
        F.min(when(col("rank") >= quantile * col("total"), bucket_midpoint)).alias(name)
        for name, quantile in (("lower", 0.25), ("upper", 0.75))
    )
    return (
        sketches.groupBy(*group_cols, "bucket")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("rank", F.sum("weight").over(group_window.orderBy("bucket")))
        .withColumn("total", F.sum("weight").over(group_window))
        .groupBy(*group_cols)
        .agg(when(F.max("total") >= min_size, struct(*quartiles)).alias("quartiles"))
    )


def _rule_values(policy: QualityPolicy) -> Column:
    counts = col("counts")
    return create_map(
        *(
            item
            for rule in policy.rules
            for item in (lit(rule.name), rule.value(counts))
        )
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a word trigram that occurs more than once.

    Sorting integers is much cheaper than sorting strings, so trigrams are first sorted by hash,
    with their position packed into the low bits. Only those with equal hashes are compared as text.
    """

    def encode_trigram(start: Column) -> Column:
        trigram_hash = xxhash64(words[start], words[start + 1], words[start + 2])
        return shiftleft(trigram_hash, _POSITION_BITS).bitwiseOR(start)

    def decode_trigram(key: Column) -> Column:
        start = key.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        trigram = concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return struct(trigram.alias("window"), start.alias("start"))

    keys = transform(sequence(lit(0), size(words) - 3), encode_trigram)
    candidates = _filter_shared_prefix(
        keys, lambda key: shiftright(key, _POSITION_BITS)
    )
    duplicates = _filter_shared_prefix(
        transform(candidates, decode_trigram), lambda trigram: trigram["window"]
    )
    positions = transform(
        duplicates["start"], lambda start: array(start, start + 1, start + 2)
    )
    return size(array_distinct(flatten(positions)))


def _filter_shared_prefix(values: Column, get_prefix) -> Column:
    """Return the array elements that share their sort-key prefix with another element."""

    def filter_sorted(sorted_values: Column) -> Column:
        def matches_neighbor(value: Column, index: Column) -> Column:
            prev_value = get(sorted_values, index - 1)
            next_value = get(sorted_values, index + 1)
            prefix = get_prefix(value)
            return (prefix == get_prefix(prev_value)) | (
                prefix == get_prefix(next_value)
            )

        return F.filter(sorted_values, matches_neighbor)

    return eval_once(sort_array(values), filter_sorted)
