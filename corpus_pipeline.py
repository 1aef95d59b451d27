"""Five-stage pipeline that converts a raw corpus into token ids for training.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last return the ``documents`` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from fallow.llm.bpe import BpeCodec
from fallow.llm.jaccard_join import drop_near_duplicates
from fallow.llm.pii import find_personal_data
from fallow.llm.queries import (
    BPE_FILE,
    MIN_QUALITY_SCORE,
    read_table,
    train_standard_classifier,
    plan_standard_mix,
)
from fallow.llm.vocabularies import tokenizer_path
from fallow.session import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on ``labels`` and filter out the documents it rejects."""
    model = train_standard_classifier(docs, read_table(spark, sf_dir, "labels"))
    return model.accepted(docs, MIN_QUALITY_SCORE)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its type label and recompute ``n_chars`` for the redacted texts."""
    return find_personal_data(docs).redact(docs, length_col="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice, according to its source's weight, into shuffled shards."""
    return plan_standard_mix(docs).documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with BPE and return ``doc_id``, ``source``, ``token_ids`` and ``n_tokens``."""
    token_ids = BpeCodec(spark, tokenizer_path(BPE_FILE)).encode("text")
    encoded = docs.select("doc_id", "source", token_ids.alias("token_ids"))
    return encoded.withColumn("n_tokens", size("token_ids").cast("bigint"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared folder.

    Every stage treats null text as empty, and an empty input table produces an empty result.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
