"""Test the BPE automaton against sequential merges and the codec against the tokenizers library."""

import hashlib
import json
import random
import struct
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from fallow.llm.automaton import compile_merges
from fallow.llm.bpe import BpeCodec
from fallow.llm.queries import BPE_FILE, encoding_report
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
    *" \n\t\r.,!?:'aaé́  　\x85\x00\x1cİẞǅΣЯ漢😀",
    *(
        " ",
        "\n",
        "'s",
        "the",
        "12",
        "aaaaaaa",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]


def apply_merges_in_order(word, merges):
    for left, right, merged in merges:
        result = []
        for token in word:
            if token == right and result[-1:] == [left]:
                result[-1] = merged
            else:
                result.append(token)
        word = result
    return word


@pytest.mark.parametrize("seed", range(30))
def test_automaton_matches_sequential_merges(seed):
    rng, merges = random.Random(seed), []
    symbols = range(1 + seed % 3)
    for merged in range(len(symbols), 25):
        merges.append((rng.randrange(merged), rng.randrange(merged), merged))
    automaton = compile_merges(symbols, merges)
    words = [rng.choices(symbols, k=rng.randrange(30)) for _ in range(60)]
    expected = [apply_merges_in_order(word, merges) for word in words]
    assert [automaton.encode(word) for word in words] == expected
    ids, offsets = automaton.encode_many(
        np.array(sum(words, [])), np.cumsum([0, *map(len, words)])
    )
    assert [list(part) for part in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("name", [BPE_FILE, "byte_bpe_50k.json"])
def test_codec_matches_reference_tokenizer_on_edge_case_and_random_texts(spark, name):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(5000)]
    docs = add_conflicting_columns(documents(spark, texts + 2 * EDGE_CASE_TEXTS))
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    codec = BpeCodec(spark, f"file://{tokenizer_path(name)}")
    round_tripped = docs.withColumn("ids", codec.encode("text")).withColumn(
        "decoded", codec.decode("ids")
    )
    rows = collect_dicts(round_tripped)
    assert len(rows) == docs.count()
    for row in rows:
        assert (
            row["ids"]
            == tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert row["decoded"] == tokenizer.decode(row["ids"], skip_special_tokens=False)

    assert documents(spark, []).select(codec.round_trip("text")).isEmpty()
    invalid_ids = create_local_dataframe(
        spark, [(None,), ([5, None, -3, 10**6, 6],)], "ids array<int>"
    )
    assert collect_unique_tuples(invalid_ids.select(codec.decode("ids"))) == {
        ("",),
        (tokenizer.decode([5, 6]),),
    }


def test_report_hashes_token_ids_and_decoded_text(spark, sample):
    tokenizer = Tokenizer.from_file(tokenizer_path(BPE_FILE))
    expected = set()
    for doc_id, text in read_texts(sample).items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, False).encode(),
        )
        expected.add(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert collect_unique_tuples(encoding_report(spark, sample)) == expected


def test_rejects_unsupported_tokenizer_config(spark, tmp_path):
    config = json.loads(Path(tokenizer_path("byte_bpe_50k.json")).read_bytes())
    config["pre_tokenizer"]["add_prefix_space"] = True
    config["model"]["dropout"] = 0.1
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="across spaces or stops, dropout"):
        BpeCodec(spark, str(tmp_path / "other.json"))
