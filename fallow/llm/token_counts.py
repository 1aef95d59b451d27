"""Count SentencePiece tokens per document without encoding whole documents.

A BPE merge never crosses a boundary between two bytes that are not adjacent in any vocabulary
piece. Splitting a text at these boundaries yields *pre-tokens* whose piece counts sum to exactly
the text's token count. Each distinct pre-token in the corpus is therefore encoded once, its piece
count is joined to the per-document pre-token frequencies, and the products are summed.

Pre-token frequencies are as skewed as word frequencies, so the join is split in two: a bounded set
of the most frequent pre-tokens is broadcast and summed map-side, and only rare ones are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    octet_length,
    sequence,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor

from fallow.llm import batches
from fallow.llm.frames import build_lookup, text_or_empty
from fallow.llm.vocabularies import read_tokenizer
from fallow.session import materialize

# Concatenated protobuf messages are merged. This sets normalizer_spec.add_dummy_prefix to false.
_NO_PREFIX = b"\x1a\x02\x18\x00"

_SPACE_MARK = "▁"
_MAX_COMMON_TOKEN_BYTES = 32
_SLICE_BYTES = 4 * batches.SLICE_BYTES


def count_tokens(
    docs: DataFrame,
    model_path: str,
    *,
    n_common: int = 500_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``n_bytes`` and ``n_tokens`` for each ``doc_id``, excluding BOS and EOS tokens.

    The output has one row per input row, including duplicates and null ids. Null or empty text has
    zero tokens. Special token strings are treated as ordinary text. Other columns are ignored.

    Args:
        docs: Input documents.
        model_path: Path to a SentencePiece BPE model with byte fallback and no normalization.
        n_common: Maximum number of pre-tokens to broadcast, each at most 32 bytes. Does not affect
            the results.
    """
    spark = docs.sparkSession
    batches.limit_arrow_batch_size(spark)
    model = spark.sparkContext.broadcast(_load_model(read_tokenizer(spark, model_path)))
    texts = docs.select(
        col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    n_pieces = _make_piece_count_udf(model)("pre_token").alias("n_pieces")

    common = (
        _most_frequent_pre_tokens(texts, model, n_common)
        .select("pre_token", n_pieces)
        .toArrow()
    )
    frequencies = materialize(
        texts.select(
            "doc_id",
            xxhash64("text").alias("version"),
            octet_length("text").cast("bigint").alias("n_bytes"),
            _make_frequencies_udf(model, spark.sparkContext.broadcast(common))(
                "text"
            ).alias("found"),
        ).select("doc_id", "version", "n_bytes", "found.*")
    )
    rare = frequencies.select("doc_id", "version", inline("rare"))
    piece_counts = build_lookup(
        rare.select("pre_token").distinct().select("*", n_pieces), "pre_token"
    )
    rare_tokens = piece_counts.join(rare, "pre_token").selectExpr(
        "doc_id", "version", "frequency * n_pieces AS n_tokens"
    )
    # Duplicate rows share a group, so divide its sum by the row count and explode to restore them.
    return (
        frequencies.selectExpr(
            "doc_id", "version", "common_tokens AS n_tokens", "n_bytes"
        )
        .unionByName(rare_tokens, allowMissingColumns=True)
        .groupBy("doc_id", "version")
        .agg(
            F.max("n_bytes").alias("n_bytes"),
            expr("sum(n_tokens) DIV count(n_bytes) AS n_tokens"),
            count("n_bytes").alias("rows"),
        )
        .withColumn("row", explode(sequence(lit(1), "rows")))
        .select("doc_id", "n_bytes", "n_tokens")
    )


def _load_model(proto: bytes) -> dict:
    """Validate the model and return its proto, dummy prefix and mask of splittable byte pairs."""
    processor = SentencePieceProcessor(model_proto=proto)
    probe = "a  \tﬁé "
    prefix, matched, suffix = (
        processor.normalize(probe).replace(_SPACE_MARK, " ").partition(probe)
    )
    piece_ids = range(processor.get_piece_size())
    if not matched or suffix or not any(map(processor.is_byte, piece_ids)):
        raise ValueError(
            "the model must have byte fallback and leave text and spaces as they are"
        )

    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False  # Never split before a UTF-8 continuation byte.
    non_text_checks = (processor.is_byte, processor.is_control, processor.is_unknown)
    for piece_id in piece_ids:
        if not any(check(piece_id) for check in non_text_checks):
            piece = list(
                processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode()
            )
            can_split[piece[:-1], piece[1:]] = False
    return {"proto": proto, "prefix": prefix, "never_joined": can_split.ravel()}


def _pre_tokenize(texts: pa.Array, model: dict) -> batches.SegmentedTexts:
    normalized = pc.replace_substring(texts, _SPACE_MARK, " ")
    prefixed = pc.binary_replace_slice(normalized, 0, 0, model["prefix"])
    return batches.split_texts(
        pc.if_else(pc.equal(texts, ""), texts, prefixed),
        lambda byte, next_byte: model["never_joined"][
            byte.astype(np.uint16) << 8 | next_byte
        ],
    )


def _most_frequent_pre_tokens(
    texts: DataFrame, model: Broadcast, limit: int
) -> DataFrame:
    """Return the top ``limit`` short pre-tokens by the number of corpus slices they repeat in."""

    def find_repeated(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for text_slice in batches.iter_text_slices(
            (batch["text"] for batch in record_batches), _SLICE_BYTES
        ):
            segments = _pre_tokenize(text_slice, model.value)
            is_repeated = (
                np.bincount(segments.codes, minlength=len(segments.distinct)) > 1
            )
            is_short = (
                pc.binary_length(segments.distinct).to_numpy()
                <= _MAX_COMMON_TOKEN_BYTES
            )
            selected = segments.distinct.filter(is_repeated & is_short).cast(
                pa.string()
            )
            yield pa.record_batch([selected], ["pre_token"])

    candidates = texts.select("text").mapInArrow(find_repeated, "pre_token string")
    return (
        candidates.groupBy("pre_token")
        .count()
        .orderBy(desc("count"), "pre_token")
        .limit(limit)
    )


def _make_piece_count_udf(model: Broadcast):
    def count_pieces(pre_tokens: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(
            model_proto=model.value["proto"] + _NO_PREFIX
        )
        for text_slice in batches.iter_text_slices(pre_tokens):
            encoded = processor.encode(text_slice.to_pylist(), num_threads=1)
            yield pa.array([len(piece_ids) for piece_ids in encoded], pa.int64())

    return arrow_udf(count_pieces, "bigint")


def _make_frequencies_udf(model: Broadcast, common: Broadcast):
    """Build a UDF that sums each text's common pre-token piece counts and counts each rare one."""

    def compute_frequencies(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        common_pre_tokens = (
            common.value["pre_token"].combine_chunks().cast(pa.large_string())
        )
        common_piece_counts = np.append(common.value["n_pieces"].to_numpy(), 0)
        for text_slice in batches.iter_text_slices(texts, _SLICE_BYTES):
            segments = _pre_tokenize(text_slice, model.value)
            indices = pc.fill_null(
                pc.index_in(segments.distinct, common_pre_tokens), -1
            ).to_numpy()
            piece_counts = common_piece_counts[indices][segments.codes]
            common_tokens = np.diff(
                np.append(0, np.cumsum(piece_counts))[segments.bounds]
            )

            is_rare = piece_counts == 0
            packed_keys = segments.rows[is_rare] << 32 | segments.codes[is_rare]
            packed_keys, frequency = np.unique(packed_keys, return_counts=True)
            pre_tokens = segments.distinct.take(packed_keys & 0xFFFFFFFF).cast(
                pa.string()
            )
            rare = pa.ListArray.from_arrays(
                np.searchsorted(
                    packed_keys >> 32, np.arange(len(text_slice) + 1)
                ).astype(np.int32),
                pa.StructArray.from_arrays(
                    [pre_tokens, frequency], ["pre_token", "frequency"]
                ),
            )
            yield pa.StructArray.from_arrays(
                [common_tokens, rare], ["common_tokens", "rare"]
            )

    schema = (
        "common_tokens bigint, rare array<struct<pre_token: string, frequency: bigint>>"
    )
    return arrow_udf(compute_frequencies, schema)
