"""Helpers for building small test corpora. All texts here are synthetic."""

import random
import re

import pyarrow.parquet as pq

from fallow.session import create_local_dataframe
from tests.support.tables import collect_dicts

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Zoë İKK ΣΑΣ é 漢字 😀\x00\x1c\x85 end",
    "a b c a b c a b c\nline\n\nline\r\nline\n \n ",
    "x" * 100_000,
    "@" * 50_000 + " " + "1" * 50_000,
    " ".join(f"w{n % 9973}" for n in range(30_000)),
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "value",
    "id",
    "size",
    "score",
    "spans",
    "counts",
    "failed",
    "shard",
    "a.b",
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, length=80, word_lengths=(2, 7)):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubdklmnrst", k=rng.randint(*word_lengths)))
        for _ in range(length)
    )


def documents(spark, texts, lang="en", source="web"):
    rows = [(doc_id, text, lang, source) for doc_id, text in enumerate(texts)]
    return create_local_dataframe(spark, rows, DOCUMENT_SCHEMA)


def add_conflicting_columns(df):
    return df.selectExpr("*", *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMNS))


def collect_by_key(df, key="doc_id"):
    rows = collect_dicts(df)
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def read_texts(folder):
    table = pq.read_table(f"{folder}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
