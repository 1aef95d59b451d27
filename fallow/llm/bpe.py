"""BPE encoding and decoding using a tokenization DFA.

The merges in a ``tokenizers`` JSON file are compiled once (:mod:`fallow.llm.automaton`) into
broadcast lookup tables, whose size depends only on the vocabulary. Each task splits a slice of its
texts into chunks (:mod:`fallow.llm.word_splitting`), runs the DFA once per distinct chunk, and
gathers the token IDs with Arrow. Decoding looks up each token's bytes. No shuffle is required.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Iterator
from dataclasses import asdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from fallow.llm import batches
from fallow.llm.automaton import Automaton, compile_merges
from fallow.llm.vocabularies import read_tokenizer
from fallow.llm.word_splitting import SYMBOL_TO_BYTE, WordSplitter

_SLICE_BYTES = 4 * batches.SLICE_BYTES
_CACHE_SIZE = 2**17
_MAX_CACHED_LENGTH = 64
_ID_BYTES = 4


class BpeCodec:
    """Column functions that encode and decode text with a given tokenizer file.

    Supports byte-level tokenizers, with or without an end-of-word suffix. A special token's string
    in the input is encoded as that token. No tokens are added, and nothing is truncated.

    Rows are processed independently, so duplicate rows, empty tables and extra columns need no
    special handling. Null text is treated as empty and produces no IDs. Texts and words may be of
    any length.
    """

    def __init__(self, spark: SparkSession, path: str):
        batches.limit_arrow_batch_size(spark)
        config = json.loads(read_tokenizer(spark, path))
        self._tables = spark.sparkContext.broadcast(_compile_tokenizer(config))

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of token IDs."""
        tables = self._tables

        def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(
                _Encoder(tables.value), batches.iter_text_slices(texts, _SLICE_BYTES)
            )

        return arrow_udf(encode, "array<int>")(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token IDs to text, skipping null or unknown IDs. A null array gives empty text."""
        tables = self._tables

        def decode(id_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(_Decoder(tables.value), id_batches)

        return arrow_udf(decode, "string")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, returning a struct of ``packed`` IDs and ``decoded`` text.

        IDs are packed as little-endian unsigned 32-bit integers, as training data loaders expect.
        """
        tables = self._tables

        def round_trip(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = _Encoder(tables.value)
            decode = _Decoder(tables.value)
            for ids in map(encode, batches.iter_text_slices(texts, _SLICE_BYTES)):
                offsets = ids.offsets.to_numpy().astype(np.int64) * _ID_BYTES
                packed = batches.from_raw_bytes(
                    ids.values.to_numpy().astype("<u4"), offsets
                )
                fields = [packed.cast(pa.binary()), decode(ids)]
                yield pa.StructArray.from_arrays(fields, ["packed", "decoded"])

        schema = "packed binary, decoded string"
        return arrow_udf(round_trip, schema)(text)


class _Encoder:
    def __init__(self, tables: dict):
        self._automaton = Automaton(**tables["automaton"])
        self._inner = tables["inner_symbols"]
        self._final = tables["final_symbols"]
        self._special = tables["special"]
        special_tokens = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._splitter = WordSplitter(tables["splitting"])
        self._remembered = lru_cache(_CACHE_SIZE)(self._encode_chunk)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        chunks = self._splitter.chunks(texts)
        is_plain, words = self._splitter.plain_words(chunks.distinct)
        fallback_ids = [
            (
                self._encode_chunk
                if len(chunk) > _MAX_CACHED_LENGTH
                else self._remembered
            )(chunk)
            for chunk in chunks.distinct.filter(~is_plain).to_pylist()
        ]
        encoded = pa.concat_arrays(
            [pa.array(fallback_ids, pa.large_binary()), self._encode_words(words)]
        )
        indices = (
            np.where(
                is_plain, len(fallback_ids) + np.cumsum(is_plain), np.cumsum(~is_plain)
            )
            - 1
        )
        data, byte_offsets = batches.to_raw_bytes(encoded.take(indices[chunks.codes]))
        token_offsets = (byte_offsets[chunks.bounds] // _ID_BYTES).astype(np.int32)
        return pa.ListArray.from_arrays(token_offsets, data.view(np.int32))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, byte_offsets = batches.to_raw_bytes(words)
        symbols = np.take(self._inner, data)
        last_byte_indices = byte_offsets[1:] - 1
        symbols[last_byte_indices] = np.take(self._final, data[last_byte_indices])
        ids, token_offsets = self._automaton.encode_many(symbols, byte_offsets)
        return batches.from_raw_bytes(ids.astype(np.int32), token_offsets * _ID_BYTES)

    def _encode_chunk(self, chunk: str) -> bytes:
        ids = []
        for index, part in enumerate(self._special_pattern.split(chunk)):
            if index % 2:
                ids.append(self._special[part])
                continue
            for word in self._splitter.words(part):
                symbols = [
                    *(self._inner[byte] for byte in word[:-1]),
                    self._final[word[-1]],
                ]
                ids += self._automaton.encode(symbols)
        return struct.pack(f"{len(ids)}i", *ids)


class _Decoder:
    def __init__(self, tables: dict):
        self._labels = pa.array([*tables["labels"], None], pa.binary())
        self._separator = pa.scalar(tables["separator"], pa.binary())

    def __call__(self, ids: pa.ListArray) -> pa.Array:
        unknown_id = len(self._labels) - 1
        flat_ids = pc.fill_null(ids.flatten(), -1).to_numpy()
        tokens = self._labels.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        token_counts = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        valid_offsets = np.append(
            0, np.cumsum(tokens.is_valid().to_numpy(zero_copy_only=False))
        )
        token_offsets = valid_offsets[np.append(0, np.cumsum(token_counts))].astype(
            np.int32
        )
        token_lists = pa.ListArray.from_arrays(token_offsets, tokens.drop_null())
        joined = pc.binary_join(token_lists, self._separator)
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def _compile_tokenizer(config: dict) -> dict:
    """Compile a tokenizer config into the lookup tables that tasks need, as plain values."""
    _check_supported(config)
    model = config["model"]
    vocab = model["vocab"]
    suffix = model.get("end_of_word_suffix") or ""
    alphabet = sorted(SYMBOL_TO_BYTE, key=SYMBOL_TO_BYTE.get)
    inner_ids, final_ids = (
        [vocab[symbol + ending] for symbol in alphabet] for ending in ("", suffix)
    )
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]

    # Without a decoder, token strings are emitted verbatim, separated by spaces.
    has_decoder = config["decoder"] is not None
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    token_bytes = [None] * (1 + max([*vocab.values(), *special_tokens.values()]))
    for token, token_id in {**vocab, **special_tokens}.items():
        is_byte_level = has_decoder and all(
            symbol in SYMBOL_TO_BYTE for symbol in token
        )
        token_bytes[token_id] = (
            bytes(map(SYMBOL_TO_BYTE.get, token)) if is_byte_level else token.encode()
        )
    return {
        "automaton": asdict(compile_merges(sorted({*inner_ids, *final_ids}), merges)),
        "inner_symbols": inner_ids,
        "final_symbols": final_ids,
        "special": special_tokens,
        "splitting": {step: config[step] for step in ("normalizer", "pre_tokenizer")},
        "labels": token_bytes,
        "separator": b"" if has_decoder else b" ",
    }


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    checks = {
        "a model other than BPE": model.get("type") != "BPE",
        "words that are not byte-level": steps[-1].get("type") != "ByteLevel",
        "missing bytes": not SYMBOL_TO_BYTE.keys() <= dict(model["vocab"]).keys(),
        "words that reach across spaces or stops": not WordSplitter(config).can_cut(),
        "its decoder": (config["decoder"] or {}).get("type") not in (None, "ByteLevel"),
        "added tokens other than plain ones in brackets": any(
            not re.fullmatch(r"[<\[][^\s.,!?;:]*", token["content"])
            or (token["normalized"] and config["normalizer"])
            or any(token[option] for option in ("single_word", "lstrip", "rstrip"))
            for token in config["added_tokens"]
        ),
        **{option: model.get(option) for option in unsupported_options},
    }
    if reasons := [reason for reason, failed in checks.items() if failed]:
        raise ValueError(
            f"this tokenizer is not supported because of {', '.join(reasons)}"
        )
