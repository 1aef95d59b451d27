"""Reports that each run one corpus operator on a directory of ``<table>.parquet`` datasets.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality) and
``embeddings`` (vec_id, embedding). Long outputs are reported as SHA-256 digests, so two runs can be
compared without transferring the full texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from fallow.llm.bpe import BpeCodec
from fallow.llm.chat import turns_to_events, summarize_chats, format_chats
from fallow.llm.classifier import QualityModel, train_classifier
from fallow.llm.identifiers import BASE_KINDS
from fallow.llm.jaccard_join import JaccardJoin
from fallow.llm.license_templates import PHRASES
from fallow.llm.licenses import scan_licenses
from fallow.llm.mixing import MixPlan, plan_mix
from fallow.llm.neighbors import VectorIndex
from fallow.llm.pii import find_personal_data
from fallow.llm.quality_rules import evaluate_quality
from fallow.llm.token_counts import count_tokens
from fallow.llm.vocabularies import tokenizer_path

BPE_FILE = "word_bpe_49k.json"
PIECE_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
MIN_QUALITY_SCORE = 0.3
NUM_NEIGHBORS = 20
QUERY_ID_MODULUS = 20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences found in each document. Base metrics cover the three plain phrases."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    matches = col("licenses.matches")
    base_matches = F.filter(matches, lambda match: match["template"] < len(PHRASES))
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "licenses.n_words",
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
    )


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus size, cycling weights 5, 2 and 1, capped at two epochs."""
    return plan_mix(docs, (5, 2, 1), budget=1.5, most_epochs=2)


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count in the standard mix, with its source's target."""
    return plan_standard_mix(read_table(spark, data_dir, "documents")).report()


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts and whether it passes its language and source cutoffs."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "counts.n_words",
        "counts.word_chars",
        "counts.n_symbols",
        "counts.n_dup_lines",
        "counts.n_repeat_words",
        "base_failed",
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's cluster and link count at Jaccard 0.8 over five-word shingles."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).classes()


def chat_report(turns: DataFrame) -> DataFrame:
    """Format a table of chat turns and summarize the content parsed from each formatted text."""
    return summarize_chats(format_chats(turns_to_events(turns)))


def encoding_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's BPE token count and digests of its token ids and decoded text."""
    codec = BpeCodec(spark, tokenizer_path(BPE_FILE, tokenizer_dir))
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", codec.round_trip("text").alias("coded")).selectExpr(
        "doc_id",
        "length(coded.packed) DIV 4 AS n_tokens",
        "sha2(coded.packed, 256) AS ids_sha256",
        "sha2(coded.decoded, 256) AS decoded_sha256",
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans. Base metrics cover the four standard formats."""

    def format_spans(spans: Column) -> Column:
        def to_sortable_entry(span: Column) -> Column:
            kind_position = array_position(lit(list(BASE_KINDS)), span["kind"])
            sort_order = when(kind_position > 0, kind_position).otherwise(
                len(BASE_KINDS) + 1
            )
            text = concat_ws(":", span["kind"], span["start"], span["end"])
            return struct(
                sort_order.alias("turn"),
                span["kind"],
                span["start"],
                text.alias("text"),
            )

        return array_join(sort_array(transform(spans, to_sortable_entry))["text"], ",")

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    base_spans = F.filter(
        "spans", lambda span: span["by_form"] & span["kind"].isin(*BASE_KINDS)
    )
    return (
        find_personal_data(docs)
        .annotate(docs)
        .select(
            "doc_id",
            *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
            sha2(format_spans(base_spans), 256).alias("base_sha256"),
            format_spans(col("spans")).alias("spans"),
        )
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from training for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_standard_classifier(docs: DataFrame, labels: DataFrame) -> QualityModel:
    return train_classifier(docs, labels.filter(~is_held_out()))


def classifier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality score and prediction, training without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = train_standard_classifier(
        docs, read_table(spark, data_dir, "labels")
    ).score(docs)
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def neighbor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top 20 neighbours by inner product for each vector with an id divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return VectorIndex(vectors).search(
        vectors.filter(col("vec_id") % QUERY_ID_MODULUS == 0), NUM_NEIGHBORS
    )


def token_count_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report byte and SentencePiece token counts, flagging documents over the context length."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(docs, tokenizer_path(PIECE_FILE, tokenizer_dir))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)
