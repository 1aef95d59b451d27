"""Test the quality classifier against held-out labels."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fallow.llm.classifier import TrainingConfig, train_classifier
from fallow.llm.queries import (
    classifier_report,
    is_held_out,
    read_table,
    train_standard_classifier,
)
from fallow.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    prose,
    add_conflicting_columns,
)
from tests.support.tables import collect_dicts, collect_unique_tuples

pytestmark = pytest.mark.side_by_side(group="corpus")

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_predicts_held_out_labels(spark, sample):
    report = collect_by_key(classifier_report(spark, sample))
    for doc_id, row in report.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    labels = collect_dicts(read_table(spark, sample, "labels").filter(is_held_out()))
    for quality in (0, 1):
        doc_ids = (row["doc_id"] for row in labels if row["quality"] == quality)
        predicted = [report[doc_id]["predicted"] for doc_id in doc_ids]
        assert predicted.count(quality) >= 0.9 * len(predicted) > 0


def test_model_is_independent_of_held_out_labels_and_row_order(spark):
    docs = documents(spark, map(prose, range(60)))
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) AS quality")
    flipped = labels.withColumn(
        "quality", F.abs(is_held_out().cast("int") - col("quality"))
    )
    weights = train_standard_classifier(docs, labels).weights
    assert weights.any()
    assert np.array_equal(
        weights, train_standard_classifier(docs.repartition(3), flipped).weights
    )


def test_shard_averaging_on_capped_sample_learns_word_order(spark):
    def make_text(doc_id):
        bigram = ("north wind", "wind north")[doc_id % 2]
        return " ".join(f"{prose(10 * doc_id + part, 2)} {bigram}" for part in range(5))

    docs = documents(spark, map(make_text, range(400)))
    labels = docs.filter("doc_id < 300").selectExpr("doc_id", "doc_id % 2 AS quality")
    model = train_classifier(
        docs, labels, TrainingConfig(most_examples=200, shard_examples=50)
    )
    accepted = model.accepted(docs.filter("doc_id >= 300"), 0.5)
    assert collect_unique_tuples(accepted.select("doc_id")) == {
        (doc_id,) for doc_id in range(301, 400, 2)
    }


def test_handles_edge_case_texts_invalid_labels_duplicates_and_extra_columns(spark):
    docs = add_conflicting_columns(documents(spark, EDGE_CASE_TEXTS, lang=None))
    labels = [(n, n % 2) for n in range(len(EDGE_CASE_TEXTS))] + [
        (0, 1),
        (1, None),
        (2, 7),
        (None, 1),
    ]
    model = train_classifier(
        docs.union(docs), create_local_dataframe(spark, labels, LABEL_SCHEMA)
    )
    scores = {
        doc_id: row["score"]
        for doc_id, row in collect_by_key(model.score(docs)).items()
    }
    assert (
        all(0 < score < 1 for score in scores.values())
        and scores[0] == scores[1] == scores[2]
    )
    assert collect_dicts(model.accepted(docs.union(docs), 0)) == 2 * collect_dicts(docs)


def test_score_is_one_half_without_training_examples(spark):
    model = train_classifier(
        documents(spark, []), create_local_dataframe(spark, [], LABEL_SCHEMA)
    )
    assert model.score(documents(spark, [])).isEmpty()
    assert collect_unique_tuples(
        model.score(documents(spark, ["text"])).select("score")
    ) == {(0.5,)}
