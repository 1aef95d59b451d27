"""Test PII detection and redaction. All addresses, numbers and keys here are synthetic."""

import hashlib
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from fallow.llm import batches, identifiers
from fallow.llm.frames import split_by_bit_filter
from fallow.llm.pii import find_personal_data
from fallow.llm.queries import personal_data_report
from fallow.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    add_conflicting_columns,
    split_words,
)
from tests.support.tables import collect_dicts, collect_unique_tuples

pytestmark = pytest.mark.side_by_side(group="corpus")


def is_card_number(digits):
    doubled = "".join(str(int(digit) * 2) for digit in digits[-2::-2])
    return 16 <= len(digits) <= 19 and sum(map(int, doubled + digits[::-2])) % 10 == 0


def find_pii_reference(text):
    def extract_digits(value):
        return re.sub(r"\D", "", value)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda x: max(map(int, x.split("."))) <= 255),
        "card": (r"[0-9]([ -]?[0-9])+", lambda x: is_card_number(extract_digits(x))),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda x: 8 <= len(extract_digits(x)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_seed_identifiers_match_reference_regexes():
    rng, kinds = random.Random(0), set()
    fragments = [
        *"@@..+ -(é1a٣",
        "a.b",
        "0.0",
        "255.",
        "256",
        "0001",
        "4111",
        "1111 1111",
        "+1 555",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(14)))
        matches = [
            seed
            for seed in identifiers.find_seed_identifiers(text)
            if seed[0] in identifiers.BASE_KINDS
        ]
        assert matches == find_pii_reference(text)
        kinds.update(kind for kind, _, _ in matches)
    assert len(kinds) == 4


def test_report_lists_spans_by_kind_and_code_point_offset(spark, tmp_path):
    text = "😀 +1 (555) 010-0000, 10.0.0.1 a@example.org, 4111 1111 1111 1111; b@192.0.2.1 1.2.3.256"
    padded = "x " * 100_000 + text
    docs = documents(spark, [text, padded, text, *EDGE_CASE_TEXTS])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    report = collect_by_key(personal_data_report(spark, str(tmp_path)))
    assert len(report) == 3 + len(EDGE_CASE_TEXTS)
    for doc_id, row in report.items():
        spans = find_pii_reference({0: text, 1: padded, 2: text}.get(doc_id, ""))
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (2, 2, 1, 1) if spans else (0, 0, 0, 0)
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert tuple(row.values()) == (doc_id, *counts, digest, serialized_spans)


def test_bootstraps_patterns_from_seeds_to_find_unseen_identifiers(spark):
    cases = {
        **{f"Patient no: MR-100{n}.": "Patient no: <RECORD>." for n in range(8)},
        **{
            f"see chart #mr-100{n} today": "see chart #<RECORD> today"
            for n in range(3, 8)
        },
        "CHART=ZX77421": "CHART=<RECORD>",
        "ZX77421 was admitted": "<RECORD> was admitted",
        **{f"in the MR-100{n} file": "in the <RECORD> file" for n in range(4)},
    }
    clean_texts = ["the B-52000 flew", "the cat " * 40, "order 12345678 of 2024-02-29"]
    docs = documents(spark, [*cases, *clean_texts])
    seeds = [("record", f"MR-100{n}") for n in range(3)]
    known_identifiers = create_local_dataframe(
        spark, seeds, "kind string, value string"
    )
    findings = find_personal_data(docs, known=known_identifiers)
    redacted = collect_by_key(findings.redact(docs))
    assert [redacted[doc_id]["text"] for doc_id in sorted(redacted)] == [
        *cases.values(),
        *clean_texts,
    ]
    patterns = {
        pattern
        for (pattern,) in collect_unique_tuples(findings.patterns.select("pattern"))
    }
    assert {"patient no", "chart"} <= patterns and "the" not in patterns


def test_redaction_preserves_duplicate_rows_null_texts_and_extra_columns(spark):
    docs = documents(spark, ["é b@192.0.2.1! +1 555 010 0000 192.0.2.200", None])
    docs = add_conflicting_columns(docs.selectExpr("*", "-1L AS n_chars"))
    pii_row, null_text_row = collect_dicts(docs)
    redacted = find_personal_data(docs.union(docs)).redact(
        docs.union(docs), length_col="n_chars"
    )
    expected = 2 * [
        {**pii_row, "text": "é <EMAIL>! <PHONE> <IP>", "n_chars": 23}
    ] + 2 * [null_text_row]
    assert sorted(collect_dicts(redacted), key=lambda row: row["doc_id"]) == expected


@pytest.mark.usefixtures("no_broadcast")
def test_redaction_does_not_shuffle_texts_without_pii(spark):
    clean_texts = [f"note {n}" for n in range(200)]
    docs = documents(
        spark, [*clean_texts[:100], "write to ann@example.org", *clean_texts[100:]]
    )
    texts = [
        row["text"] for row in collect_dicts(find_personal_data(docs).redact(docs))
    ]
    texts.remove("write to <EMAIL>")
    assert texts == clean_texts  # A shuffle would have reordered the texts by hash.


def test_bit_filter_split_preserves_rows_and_has_no_false_negatives(spark):
    hashes = [0, 63, 64, -1, -64, 2**63 - 1, -(2**63)]
    unmatched_hashes = [1, 62, 128, -2]
    lookup_df = create_local_dataframe(
        spark, [(value,) for value in hashes], "hash bigint"
    )
    df = create_local_dataframe(
        spark, [(value,) for value in 2 * (hashes + unmatched_hashes)], "hash bigint"
    )
    for split_df, expected in zip(
        split_by_bit_filter(df, col("hash"), lookup_df),
        (hashes, unmatched_hashes),
        strict=True,
    ):
        assert sorted(value for (value,) in split_df.collect()) == sorted(2 * expected)


def test_word_hashes_match_iff_words_are_equal():
    rng = random.Random(0)
    fragments = [*" \t\n\v\f\r\0\x08\x0e\xa0ab😀", "a" * 7, "a" * 8, "a" * 30]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)]
    hashes, row_indices = batches.hash_words(pa.array(["ahead", *texts])[1:])
    words = [word for text in texts for word in split_words(text)]
    assert row_indices.tolist() == [
        index for index, text in enumerate(texts) for _ in split_words(text)
    ]
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


def test_fully_redacts_long_chain_of_numbers(spark):
    # Chain a documentation IP and a test card number so that each stops the next from matching.
    chain = ".".join(["192.0.2.200-4111 1111 1111 1111"] * 5000)
    docs = documents(spark, [f"in 2024-02 {chain} and 17 more"])
    (row,) = collect_dicts(find_personal_data(docs).redact(docs))
    assert row["text"] == "in 2024-02 <IP>-<CARD>.<IP>-<NUMBER> and 17 more"


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert find_personal_data(docs).redact(docs).isEmpty()
