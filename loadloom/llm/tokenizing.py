"""Batch tokenization that encodes each distinct piece of text only once.

Texts are split at boundaries that the pre-tokenizer never crosses, so each piece, usually a single
word, has the same token ids in isolation as in context. This keeps long texts out of tokenizer
calls and lets frequent pieces be served from a bounded cache.
"""

import json
import os
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from loadloom.llm.arrays import (
    binary_array,
    flat_bytes,
    list_sums,
    lengths_to_offsets,
    ranges,
)
from loadloom.llm.vocabulary import Vocabulary
from loadloom.llm.workers import balanced_slices

CACHE_BYTES = 16 << 20
# The cache is rehashed for every batch, so batches should not be much smaller than the cache.
BATCH_BYTES = 4 << 20
CALL_BYTES = 1 << 16


def _byte_set(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


def _utf8_numbers(characters: str) -> list[int]:
    return [int.from_bytes(character.encode()) for character in characters]


_SPACE = _byte_set(b" \t\n\v\f\r")
_OPENS_PIECE = _SPACE | _byte_set(b'!"(),./:;?')
_ALPHANUMERIC = _byte_set(bytes(byte for byte in range(128) if chr(byte).isalnum()))

# Chinese and Japanese have no spaces between words, so split on their full stops and commas.
_WIDE_STOPS = _utf8_numbers("、。，")
# Inclusive start and exclusive end of the hiragana, katakana and Han letter ranges.
_WIDE_LETTER_BOUNDS = _utf8_numbers("\u3041\u3097\u30a1\u30fb\u4e00\u9fa6")


def load_encoder(vocabulary: Vocabulary) -> "PieceEncoder":
    """Return the per-process encoder for a SentencePiece ``.model`` or tokenizers ``.json``."""
    return vocabulary.load(
        from_model if vocabulary.path.endswith(".model") else from_json
    )


def safe_boundaries(content: np.ndarray) -> np.ndarray:
    """Return UTF-8 byte offsets at which a byte-level pre-tokenizer always starts a new piece.

    Boundaries fall at ASCII whitespace after a character known not to be whitespace, at common
    punctuation after an ASCII letter or digit, and at CJK full stops and commas after kana or Han.
    The offsets are not sorted.
    """
    offsets = np.flatnonzero(_OPENS_PIECE[content])
    prev1, prev2, prev3 = (
        content.take(offsets - lag, mode="clip") for lag in (1, 2, 3)
    )
    # Non-ASCII whitespace has the lead byte C2, E1 or E2, or is the sequence E3 80 80.
    maybe_space = (prev1 <= 0x20) | (prev2 == 0xC2) | (prev3 == 0xE1) | (prev3 == 0xE2)
    maybe_space |= (prev3 == 0xE3) & (prev2 == 0x80) & (prev1 == 0x80)
    ascii_offsets = offsets[
        np.where(_SPACE[content[offsets]], ~maybe_space, _ALPHANUMERIC[prev1])
    ]
    return np.concatenate([ascii_offsets, _wide_punctuation_boundaries(content)])


def _wide_punctuation_boundaries(content: np.ndarray) -> np.ndarray:
    def read_uint24(starts: np.ndarray) -> np.ndarray:
        return content.take(starts[:, None] + np.arange(3), mode="clip") @ [
            1 << 16,
            1 << 8,
            1,
        ]

    offsets = np.flatnonzero((content == 0xE3) | (content == 0xEF))
    offsets = offsets[np.isin(read_uint24(offsets), _WIDE_STOPS)]
    return offsets[
        np.searchsorted(_WIDE_LETTER_BOUNDS, read_uint24(offsets - 3), "right") % 2 == 1
    ]


class PieceEncoder:
    """Caching encoder that produces the same token ids and counts as encoding each text whole."""

    def __init__(
        self,
        encode_batch: Callable[[list[str]], list[list[int]]],
        vocabulary_size: int,
        may_cut: bool,
    ):
        self.vocabulary_size = vocabulary_size
        self._encode_batch = encode_batch
        self._may_cut = may_cut
        self._pieces = pa.array([], pa.large_binary())
        self._ids = np.empty(0, np.int32)
        self._lengths = np.empty(0, np.int32)
        self._uses = np.empty(0, np.int32)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text without assembling its token ids."""
        cache_indices, offsets = self._look_up(texts)
        return list_sums(self._lengths[cache_indices], offsets).astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, and each text's offsets into it."""
        cache_indices, offsets = self._look_up(texts)
        lengths = self._lengths[cache_indices]
        ids = self._ids[
            ranges(lengths_to_offsets(self._lengths)[cache_indices], lengths)
        ]
        return ids, lengths_to_offsets(lengths)[offsets]

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's cache index and each text's piece offsets, encoding cache misses."""
        pieces, offsets = self._cut(texts)
        if self._pieces.nbytes > CACHE_BYTES:
            self._forget_rare_pieces()
        dict_encoded = pieces.dictionary_encode()
        # Look up cached pieces in the batch, rather than the reverse, to keep the hash table small.
        batch_indices = pc.index_in(self._pieces, dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[batch_indices.drop_null()] = pc.indices_nonzero(
            batch_indices.is_valid()
        )
        is_miss = cache_indices < 0
        cache_indices[is_miss] = len(self._pieces) + np.arange(is_miss.sum())
        self._learn(dict_encoded.dictionary.filter(is_miss))
        self._uses[cache_indices] += 1
        return cache_indices[dict_encoded.indices], offsets

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        content, text_offsets = flat_bytes(texts)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[text_offsets] = True
        if self._may_cut:
            is_boundary[safe_boundaries(content)] = True
        boundaries = np.flatnonzero(is_boundary)
        return binary_array(content, boundaries), np.searchsorted(
            boundaries, text_offsets
        )

    def _learn(self, pieces: pa.Array) -> None:
        ids, lengths = [self._ids], [self._lengths]
        for batch_slice in balanced_slices(pieces, CALL_BYTES):
            texts = (
                pieces[batch_slice]
                .cast(pa.large_string())
                .to_numpy(zero_copy_only=False)
            )
            encoded = self._encode_batch(texts.tolist())
            ids.append(np.fromiter(chain.from_iterable(encoded), np.int32))
            lengths.append(np.fromiter(map(len, encoded), np.int32))
        self._ids, self._lengths = np.concatenate(ids), np.concatenate(lengths)
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self._uses = np.pad(self._uses, (0, len(pieces)))

    def _forget_rare_pieces(self) -> None:
        """Evict the pieces seen in the fewest batches until the cache is at most half full."""
        by_frequency = np.argsort(-self._uses)
        sizes = np.diff(flat_bytes(self._pieces)[1]) + 8
        keep_idx = np.sort(
            by_frequency[np.cumsum(sizes[by_frequency]) <= CACHE_BYTES // 2]
        )
        self._ids = self._ids[
            ranges(lengths_to_offsets(self._lengths)[keep_idx], self._lengths[keep_idx])
        ]
        self._pieces = self._pieces.take(keep_idx)
        self._lengths, self._uses = self._lengths[keep_idx], self._uses[keep_idx]


def from_json(content: bytes) -> PieceEncoder:
    """Build an encoder from a tokenizers file. It splits texts only if safe for that config."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_batch(pieces: list[str]) -> list[list[int]]:
        encodings = tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    vocab_size = max(tokenizer.get_vocab().values()) + 1
    return PieceEncoder(
        encode_batch, vocab_size, _respects_safe_boundaries(json.loads(content))
    )


def from_model(content: bytes) -> PieceEncoder:
    """Build an encoder from a SentencePiece model. It encodes texts without splitting them."""
    processor = SentencePieceProcessor(model_proto=content, num_threads=1)
    return PieceEncoder(processor.encode, processor.vocab_size(), may_cut=False)


def _respects_safe_boundaries(config: dict) -> bool:
    """Return whether a tokenizer is plain byte-level BPE with no split-sensitive added tokens."""

    def is_split_sensitive(token: dict) -> bool:
        inner_boundaries = safe_boundaries(
            np.frombuffer(token["content"].encode(), np.uint8)
        )
        return len(inner_boundaries) > 0 or token["rstrip"] or token["single_word"]

    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(map(is_split_sensitive, config.get("added_tokens", [])))
    )
