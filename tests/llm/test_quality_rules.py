"""Test quality counts against a pure-Python reference, and verify per-group thresholds."""

import random
import re
from collections import Counter

import pytest

from fallow.llm.quality_rules import (
    evaluate_quality,
    keep_passing,
    merge_sketches,
    sketch,
)
from fallow.llm.queries import quality_report, read_table
from fallow.session import create_local_dataframe
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    prose,
    add_conflicting_columns,
    split_words,
)
from tests.support.tables import get_physical_plan, collect_dicts, collect_unique_tuples

pytestmark = pytest.mark.side_by_side(group="corpus")


def expected_text_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_counts_match_reference_for_edge_case_and_random_texts(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "ab c d a bc d",
        prose(1, 49),
        prose(1, 50),
    ]
    texts += ["".join(rng.choices("ab#  \n", k=rng.randrange(300))) for _ in range(200)]
    results = collect_by_key(evaluate_quality(documents(spark, texts, lang=None)))
    for doc_id, text in enumerate(texts):
        expected = expected_text_counts(text)
        row = results[doc_id]
        assert expected.items() <= row["counts"].items()
        should_fail = (
            expected["n_words"] < 50
            or 2 * expected["n_repeat_words"] > expected["n_words"]
        )
        assert row["base_failed"] == should_fail and not (should_fail and row["kept"])


def test_thresholds_are_computed_per_group(spark):
    def make_symbol_heavy_text(seed):
        return prose(seed).replace(" ", "# ")

    def make_long_word_text(seed):
        return prose(seed, word_lengths=(9, 14))

    generators = {
        ("en", "web"): prose,
        ("en", None): prose,
        ("en", "git"): make_symbol_heavy_text,
        ("de", "web"): make_long_word_text,
    }
    rows = [
        (None, make_text(seed), *group)
        for group, make_text in generators.items()
        for seed in range(60)
    ]
    cases = [
        (make_symbol_heavy_text, "en", "web", ["symbols"]),
        (make_symbol_heavy_text, "en", None, ["symbols"]),
        (make_symbol_heavy_text, "en", "git", []),
        (make_long_word_text, "en", "web", ["word_length"]),
        (make_long_word_text, "de", "web", []),
        (make_long_word_text, "de", "too small for cutoffs of its own", []),
        (prose, "de", "as small", ["word_length"]),
    ]
    rows += [
        (n, make_text(99), lang, source)
        for n, (make_text, lang, source, _) in enumerate(cases)
    ]
    results = collect_dicts(
        evaluate_quality(create_local_dataframe(spark, rows, DOCUMENT_SCHEMA))
    )
    assert len(results) == len(rows)
    assert {
        row["doc_id"]: row["broken_rules"] for row in results if not row["kept"]
    } == {
        doc_id: violations
        for doc_id, (*_, violations) in enumerate(cases)
        if violations
    }


def test_merged_partial_sketches_match_full_sketch(spark):
    quality_df = evaluate_quality(documents(spark, map(prose, range(40))))
    partial_sketches = (
        sketch(quality_df.filter(f"doc_id % 2 = {parity}")) for parity in (0, 1)
    )
    assert collect_unique_tuples(
        merge_sketches(*partial_sketches)
    ) == collect_unique_tuples(sketch(quality_df))


def test_small_batch_uses_thresholds_from_previous_sketch(spark):
    previous_sketch = sketch(evaluate_quality(documents(spark, map(prose, range(60)))))
    batch_df = documents(spark, [prose(0).replace(" ", "# ")])
    assert collect_unique_tuples(
        evaluate_quality(batch_df, earlier=previous_sketch).select("kept")
    ) == {(False,)}


def test_report_matches_labels_for_long_texts_without_python_udfs(spark, sample):
    report_df = quality_report(spark, sample)
    assert not re.search("Python|Arrow", get_physical_plan(report_df))
    labelled_df = report_df.filter("n_words >= 50").join(
        read_table(spark, sample, "labels"), "doc_id"
    )
    assert collect_unique_tuples(labelled_df.select("quality", "kept").distinct()) == {
        (0, False),
        (1, True),
    }


def test_filter_preserves_duplicate_rows_and_extra_columns(spark):
    docs_df = add_conflicting_columns(documents(spark, [prose(0), None]))
    duplicated_df = docs_df.union(docs_df)
    assert (
        collect_dicts(keep_passing(duplicated_df, evaluate_quality(duplicated_df)))
        == 2 * collect_dicts(docs_df)[:1]
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()
