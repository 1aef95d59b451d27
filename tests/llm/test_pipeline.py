"""End-to-end tests for each stage of the corpus pipeline. All input texts are synthetic."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fallow.llm.queries import BPE_FILE, read_table
from fallow.llm.vocabularies import tokenizer_path
from fallow.session import create_local_dataframe, materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    add_conflicting_columns,
)
from tests.support.tables import collect_dicts

pytestmark = pytest.mark.side_by_side(group="corpus")


def write_tables(spark, data_dir, texts, labels):
    rows = [
        (n, text, None, "abc"[n % 3], len(text or "")) for n, text in enumerate(texts)
    ]
    docs_df = add_conflicting_columns(
        create_local_dataframe(spark, rows, f"{DOCUMENT_SCHEMA}, n_chars bigint")
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels_df = create_local_dataframe(spark, labels, "doc_id bigint, quality int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


@pytest.mark.usefixtures("no_broadcast")
def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean_texts = [prose(seed) for seed in range(90)]
    noisy_texts = [prose(seed).replace(" ", "### ") for seed in range(100, 130)]
    duplicate_and_pii_texts = [
        clean_texts[0],
        clean_texts[1] + " more",
        prose(200) + " ann@example.org",
    ]
    labels = [(doc_id, int(doc_id < 90)) for doc_id in range(0, 120, 2)]
    data_dir = write_tables(
        spark,
        tmp_path,
        clean_texts + noisy_texts + duplicate_and_pii_texts + EDGE_CASE_TEXTS,
        labels,
    )

    docs_df = read_table(spark, data_dir, "documents")
    stage_outputs = []
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        stage_outputs.append(collect_dicts(docs_df.filter("doc_id < 123")))
    filtered, deduplicated, redacted, mixed, encoded = stage_outputs

    assert sorted(row["doc_id"] for row in filtered) == [*range(90), 120, 121, 122]
    assert sorted(row["doc_id"] for row in deduplicated) == [*range(90), 122]
    texts = {row["doc_id"]: row["text"] for row in redacted}
    assert texts == {**dict(enumerate(clean_texts)), 122: prose(200) + " <EMAIL>"}
    copy_counts = Counter(row["doc_id"] for row in mixed)
    assert max(copy_counts.values()) == 2 and all(row in redacted for row in mixed)
    assert Counter(row["doc_id"] for row in encoded) == copy_counts
    tokenizer = Tokenizer.from_file(tokenizer_path(BPE_FILE))
    assert all(
        row["token_ids"] == tokenizer.encode(texts[row["doc_id"]]).ids
        for row in encoded
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).isEmpty()
