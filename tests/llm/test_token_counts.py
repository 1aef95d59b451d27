"""Test token counts against full-text encoding with the sentencepiece library."""

import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from fallow.llm.queries import PIECE_FILE, token_count_report
from fallow.llm.token_counts import count_tokens
from fallow.llm.vocabularies import tokenizer_path
from fallow.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_texts,
    add_conflicting_columns,
)
from tests.support.tables import collect_dicts, collect_unique_tuples

pytestmark = pytest.mark.side_by_side(group="corpus")

FRAGMENTS = [
    *"  ▁\n\r\t.;)aé́ \x00�漢𐍈7",
    " " * 9,
    "the",
    "ing",
    "<s>",
    "<unk>",
    "<0x41>",
]


def library():
    return SentencePieceProcessor(model_file=tokenizer_path(PIECE_FILE))


@pytest.mark.parametrize("n_common", [0, 40, 500_000])
def test_counts_match_reference_for_any_broadcast_pre_token_limit(spark, n_common):
    rng, encode = random.Random(0), library().encode
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(3000)]
    rows = [
        *enumerate(EDGE_CASE_TEXTS + texts),
        (3, "one"),
        (3, "another"),
        (None, "a"),
        (None, None),
    ]
    docs_df = add_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id bigint, text string")
    )
    counts_df = count_tokens(docs_df, tokenizer_path(PIECE_FILE), n_common=n_common)
    assert Counter(tuple(row.values()) for row in collect_dicts(counts_df)) == Counter(
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    )


def test_report_flags_documents_exceeding_context_length(spark, sample):
    texts = read_texts(sample)
    token_counts = map(len, library().encode(list(texts.values())))
    expected = {
        (doc_id, len(texts[doc_id].encode()), n_tokens, n_tokens > 4096)
        for doc_id, n_tokens in zip(texts, token_counts)
    }
    assert collect_unique_tuples(token_count_report(spark, sample)) == expected
    assert any(exceeds_context for *_, exceeds_context in expected)


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(documents(spark, []), tokenizer_path(PIECE_FILE)).isEmpty()
