"""License notice detection using a positional inverted index of rare words.

Licenses consist mostly of common words, so only the template words with the highest inverse
document frequency (IDF) are indexed. The index maps each such word to the templates that contain it
and its position in them, so every occurrence in a document yields a candidate template and start
offset. When two rare words of a template agree on the offset, the key phrases are verified and the
rest of the template is scored.

Both words come from a required key phrase, so the index has no false negatives regardless of word
frequencies. Its size is proportional to the templates, and it is embedded in the query plan. The
scan uses only built-in functions and shuffles just one count per template word per task.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    coalesce,
    create_map,
    exists,
    explode,
    flatten,
    floor,
    forall,
    get,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from fallow.functions.personal import ascii_lower
from fallow.llm.frames import eval_once, text_or_empty
from fallow.llm.license_templates import (
    LICENSE_WORD_PATTERN,
    TEMPLATES,
    LicenseTemplate,
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    least_score: float = 0.6,
    slop: int = 3,
    idf: Mapping[str, float] | None = None,
    text_col: str = "text",
    output_col: str = "licenses",
) -> DataFrame:
    """Find all license template matches in each document.

    Args:
        docs: The input documents.
        templates: The templates to match. Must not be empty.
        least_score: The minimum IDF-weighted fraction of a template's words that must be present.
        slop: The maximum distance of a word, or a key phrase after the first, from its expected
            position. This tolerates inserted and deleted words.
        idf: A precomputed result of :func:`compute_idf`. Computed from ``docs`` if omitted.
        text_col: The column to scan.
        output_col: The column to add or replace. All other columns pass through.

    Returns:
        Every input row, including duplicates, with a struct of ``n_words`` and ``matches``. Each
        match has ``start`` (the zero-based word offset of its first key phrase), ``template`` (the
        template index), ``label`` and ``score``. Matches are sorted by those fields and may
        overlap. Null or empty text has no words and no matches.
    """
    if idf is None:
        idf = compute_idf(docs, templates, text_col)
    primary_postings, secondary_postings = _build_postings(templates, idf)
    rare_words = sorted({*primary_postings, *secondary_postings})
    template_array = array(
        *(_template_to_struct(template, idf) for template in templates)
    )

    def find_matches(words: Column) -> Column:
        positions = transform(words, lambda word, pos: when(word.isin(rare_words), pos))
        candidates = eval_once(
            array_compact(positions),
            lambda hits: array_intersect(
                _candidate_alignments(words, hits, primary_postings, len(templates)),
                _candidate_alignments(words, hits, secondary_postings, len(templates)),
            ),
        )
        scored = transform(
            candidates, lambda x: _score_alignment(words, x, template_array, slop)
        )
        matches = F.filter(scored, lambda match: match["score"] >= least_score)
        n_words = size(words).cast("bigint")
        return struct(n_words.alias("n_words"), sort_array(matches).alias("matches"))

    return docs.withColumn(output_col, eval_once(_tokenize(text_col), find_matches))


def compute_idf(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    text_col: str = "text",
) -> dict[str, float]:
    """Compute the smoothed IDF of each template word over all documents."""
    vocabulary = sorted({word for template in templates for word in template.words})
    doc_terms = array_distinct(
        F.filter(_tokenize(text_col), lambda word: word.isin(vocabulary))
    )
    # Append an empty-string sentinel to every document, so its count is the number of documents.
    terms_df = docs.select(explode(array_append(doc_terms, "")).alias("word"))
    counts = dict(terms_df.groupBy("word").count().collect())
    n_docs = counts.get("", 0)
    return {
        word: 1 + math.log((1 + n_docs) / (1 + counts.get(word, 0)))
        for word in vocabulary
    }


def _tokenize(text_col: str) -> Column:
    return regexp_extract_all(
        ascii_lower(text_or_empty(text_col)), lit(LICENSE_WORD_PATTERN), 0
    )


def _build_postings(
    templates: Sequence[LicenseTemplate], idf: Mapping[str, float]
) -> tuple[dict, dict]:
    """Index each template by the rarest and second-rarest words of its first key phrase.

    Each posting is a pair of the template index and the word's position in that template.
    """
    primary = defaultdict(list)
    secondary = defaultdict(list)
    for template_idx, template in enumerate(templates):
        positions = range(*template.key_phrases[0])
        rarest = sorted((-idf[template.words[pos]], pos) for pos in positions)[:2]
        for postings, (_, pos) in ((primary, rarest[0]), (secondary, rarest[-1])):
            postings[template.words[pos]].append((template_idx, pos))
    return primary, secondary


def _candidate_alignments(
    words: Column, hits: Column, postings: dict, n_templates: int
) -> Column:
    """Return alignments for the words at ``hits``, encoded as ``start * n_templates + template``."""
    offsets_by_word = {
        word: [template_idx - pos * n_templates for template_idx, pos in posting_list]
        for word, posting_list in postings.items()
    }
    index = create_map(
        *(lit(part) for entry in offsets_by_word.items() for part in entry)
    )

    def lookup_alignments(hit: Column) -> Column:
        offsets = coalesce(try_element_at(index, words[hit]), array())
        return transform(
            offsets, lambda offset: hit.cast("bigint") * n_templates + offset
        )

    return flatten(transform(hits, lookup_alignments))


def _template_to_struct(template: LicenseTemplate, idf: Mapping[str, float]) -> Column:
    return struct(
        lit(template.label).alias("label"),
        split(lit(" ".join(template.words)), " ").alias("words"),
        lit([idf[word] for word in template.words]).alias("weights"),
        lit([list(range(*phrase)) for phrase in template.key_phrases]).alias(
            "key_phrases"
        ),
    )


def _score_alignment(
    words: Column, alignment: Column, template_array: Column, slop: int
) -> Column:
    """Decode an alignment into a scored match. The score is null if a key phrase is missing."""
    template_idx = pmod(alignment, size(template_array)).cast("int")
    start = floor(alignment / size(template_array)).cast("int")
    template = template_array[template_idx]
    key_phrases = template["key_phrases"]
    weights = template["weights"]

    def matches_at(positions: Column, offset: Column) -> Column:
        return forall(
            positions,
            lambda i: get(words, start + i + offset).eqNullSafe(template["words"][i]),
        )

    def matches_near(positions: Column) -> Column:
        return exists(
            sequence(lit(-slop), lit(slop)), lambda x: matches_at(positions, x)
        )

    matched_weights = F.filter(weights, lambda _, pos: matches_near(array(pos)))
    has_key_phrases = matches_at(key_phrases[0], lit(0)) & forall(
        key_phrases, matches_near
    )
    return struct(
        (start + key_phrases[0][0]).cast("bigint").alias("start"),
        template_idx.alias("template"),
        template["label"].alias("label"),
        when(has_key_phrases, _array_sum(matched_weights) / _array_sum(weights)).alias(
            "score"
        ),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
