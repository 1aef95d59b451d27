"""Pre-tokenize text into words for a byte-level tokenizer.

The tokenizer's own normalizer and pre-tokenizer are the source of truth, because they pin the
Unicode tables the vocabulary was built with. Calling them is slow, so text is first split into
chunks at guaranteed word boundaries, and chunks that are a single word of common letters take a
vectorized fast path. The letters that qualify are found by probing the tokenizer with each one.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fallow.llm import batches

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onward.
_PRINTABLE_BYTES = [byte for byte in range(0x21, 256) if chr(byte).isprintable()]
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
SYMBOL_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + offset): byte for offset, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_TO_LATIN_1 = str.maketrans(SYMBOL_TO_BYTE)

# Letters encoded in one or two UTF-8 bytes: Latin, Greek, Cyrillic, Hebrew, Arabic and a few more.
_COMMON_LETTERS = [letter for letter in map(chr, range(0x800)) if letter.isalpha()]
_MAX_PLAIN_BYTES = 48

_IS_STOP = np.isin(np.arange(256), list(b".,!?;:\n"))
# The excluded lead bytes can start a non-ASCII whitespace character.
_IS_NON_SPACE = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), (0xC2, 0xE1, 0xE2, 0xE3)
)

_SPLIT_PROBE_TEXT = "One  two, 3 (é).\nFour!!\n\n five\nsix's; 'd a:b?\n-7 \n."


class WordSplitter:
    """Apply the normalizer and pre-tokenizer of a tokenizer ``definition``. Words are ``bytes``."""

    def __init__(self, definition: dict):
        steps = {step: definition[step] for step in ("normalizer", "pre_tokenizer")}
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        tokenizer = Tokenizer.from_str(json.dumps({**steps, "model": empty_model}))
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer

        self._lowers, self._lead = (
            self.words("A") == [b"a"],
            b"".join(self.words(" a"))[:-1],
        )
        probes = [f" {letter}a{letter}" for letter in _COMMON_LETTERS]
        fast_path_words = self._in_bulk(pa.array(probes)).to_pylist()
        letters = [
            text[-1]
            for text, word in zip(probes, fast_path_words)
            if self.words(text) == [word]
        ]
        self._plain = rf"\A ?[a{''.join(letters)}]+\z"
        self._ends_letter = np.zeros((256, 256), bool)
        for *lead_bytes, last_byte in map(str.encode, letters):
            self._ends_letter[lead_bytes or slice(None), last_byte] = True

    def words(self, text: str) -> list[bytes]:
        text = self._normalizer.normalize_str(text) if self._normalizer else text
        pre_tokens = (
            self._pre_tokenizer.pre_tokenize_str(text) if self._pre_tokenizer else []
        )
        return [
            word.translate(_TO_LATIN_1).encode("latin-1", "replace")
            for word, _ in pre_tokens
        ]

    def chunks(self, texts: pa.Array) -> batches.SegmentedTexts:
        """Split texts into chunks at word boundaries.

        Splits occur before a word's leading space, between a letter and a delimiter in
        ``_IS_STOP``, and after an isolated newline.
        """

        def find_boundaries(byte: np.ndarray, next_byte: np.ndarray) -> np.ndarray:
            is_non_space = _IS_NON_SPACE[next_byte]
            is_boundary = (next_byte == 0x20) & np.append(is_non_space[1:], False)[
                : len(byte)
            ]
            idx = np.flatnonzero(_IS_STOP[next_byte][1:]) + 1
            is_boundary[idx] = self._ends_letter[byte[idx - 1], byte[idx]]
            idx = np.flatnonzero(byte[1:] == 0x0A) + 1
            is_boundary[idx] |= (
                is_non_space[idx] & (byte[idx - 1] > 0x20) & (byte[idx - 1] < 0x80)
            )
            return is_boundary

        return batches.split_texts(texts, find_boundaries)

    def plain_words(self, chunks: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a mask of chunks that are one short word of common letters, and those words."""
        is_short = pc.less_equal(pc.binary_length(chunks), _MAX_PLAIN_BYTES)
        is_plain = pc.and_(is_short, pc.match_substring_regex(chunks, self._plain))
        return is_plain.to_numpy(zero_copy_only=False), self._in_bulk(
            chunks.filter(is_plain)
        )

    def can_cut(self) -> bool:
        """Return whether a probe text yields the same words with and without chunking."""
        chunks = self.chunks(pa.array([_SPLIT_PROBE_TEXT]))
        parts = chunks.distinct.take(chunks.codes).to_pylist()
        return [word for part in parts for word in self.words(part)] == self.words(
            "".join(parts)
        )

    def _in_bulk(self, chunks: pa.Array) -> pa.Array:
        words = chunks if self._lead else pc.ascii_ltrim(chunks, " ")
        return (pc.utf8_lower(words) if self._lowers else words).cast(pa.large_binary())
