"""Test license scanning against a brute-force phrase search. All texts are synthetic."""

import re

import pytest

from fallow.llm.license_templates import PHRASES, LicenseTemplate
from fallow.llm.licenses import scan_licenses, compute_idf
from fallow.llm.queries import license_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    add_conflicting_columns,
)
from tests.support.tables import get_physical_plan, collect_dicts

pytestmark = pytest.mark.side_by_side(group="corpus")


def base_figures(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall("[0-9a-z\x80-\U0010ffff]+", lowercased)
    matches = [
        (start, phrase.label)
        for start in range(len(words))
        for phrase in PHRASES
        if tuple(words[start : start + len(phrase.words)]) == phrase.words
    ]
    starts = [start for start, _ in matches] or [None]
    labels = ",".join(sorted({label for _, label in matches}))
    return len(words), len(matches), starts[0], starts[-1], labels


def test_finds_all_phrase_occurrences(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "CC BY",
        "by cc",
        "rights reserved",
        "cc cc_by-cc\nBY cc byé",
        "ALL\x00RIGHTS...Reserved; general public licence, General, Public, License",
        "word " * 50_000 + "all rights reserved",
        "cc by " * 5_000,
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    report = license_report(spark, str(tmp_path))
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(report))
    actual = {
        doc_id: tuple(row.values())[1:6]
        for doc_id, row in collect_by_key(report).items()
    }
    assert actual == dict(enumerate(map(base_figures, texts)))


def test_notice_match_requires_key_phrases_and_minimum_score(spark):
    terms = "under the terms of the GNU General Public License as published by the Free Software"
    cases = {
        "Released under the MIT License.": {"mit"},
        "Ein Text mit License": set(),
        "Licensed under the Apache License, Version 2.0": {"apache-2.0"},
        "licensed to you under the Apache License (in its) Version 2.0": {"apache-2.0"},
        "Licensed under the Apache License, Version 1.1": set(),
        "Licensed under CC BY-NC 4.0": {"cc-by", "cc-by-nc"},
        f"{terms} Foundation, Inc.; either version 2 of the License": {
            "gpl",
            "gpl-2.0",
        },
        f"{terms} Foundation": {"gpl"},
    }
    scanned = scan_licenses(documents(spark, cases))
    matches_by_text = {
        row["text"]: row["licenses"]["matches"] for row in collect_dicts(scanned)
    }
    assert {
        text: {match["label"] for match in matches_by_text[text]} for text in cases
    } == cases
    assert all(
        0.6 <= match["score"] <= 1
        for matches in matches_by_text.values()
        for match in matches
    )


def test_missing_word_reduces_score_by_its_idf_weight(spark):
    templates = [LicenseTemplate.parse("own", "common [key] rare")]
    docs = documents(
        spark, ["common key rare", "key rare", "common key", *["common"] * 20]
    )
    idf = compute_idf(docs, templates)
    assert idf["common"] < idf["key"] < idf["rare"]
    scanned = collect_by_key(scan_licenses(docs, templates, least_score=0, idf=idf))
    scores = [scanned[doc_id]["licenses"]["matches"][0]["score"] for doc_id in range(3)]
    total = sum(idf.values())
    assert scores == pytest.approx(
        [1, 1 - idf["common"] / total, 1 - idf["rare"] / total]
    )


def test_handles_duplicate_rows_extra_columns_and_empty_input(spark):
    docs = add_conflicting_columns(documents(spark, ["cc by"], lang=None, source=None))
    scanned = scan_licenses(docs.union(docs))
    assert collect_dicts(scanned.drop("licenses")) == 2 * collect_dicts(docs)
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_rejects_template_without_key_phrase():
    with pytest.raises(ValueError, match="no key phrase"):
        LicenseTemplate.parse("own", "just words []")
