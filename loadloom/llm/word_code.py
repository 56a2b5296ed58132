"""Lossless variable-length word encoding in which only a word's last byte has the high bit set.

Encoded words can be concatenated without delimiters, and two word sequences are equal if and only
if their bytes are equal. Frequent words take one to three bytes. Out-of-vocabulary (OOV) words are
split into four-byte chunks, each encoded in two bytes if frequent and five bytes otherwise.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadloom.llm.arrays import binary_array, flat_bytes, lengths_to_offsets, ranges

# Literal chunks start with a byte at or above this value; dictionary-encoded chunks start below it.
_LITERAL_MARKER = 0x70
_END_OF_WORD = 0xFF

MAX_CHUNKS = _LITERAL_MARKER * 128


class WordCode:
    """Encoder built from ``words`` (most frequent first) and up to `MAX_CHUNKS` ``chunks``."""

    def __init__(self, words: pa.Array, chunks: pa.Array):
        self._words = words.cast(pa.large_binary())
        self._codes = pa.array(map(_encode_rank, range(len(words))), pa.large_binary())
        self._chunks = chunks[:MAX_CHUNKS].cast(pa.int64())

    def encode(self, words: pa.Array) -> pa.Array:
        codes = self._codes.take(pc.index_in(words, self._words))
        is_oov = codes.is_null()
        return pc.replace_with_mask(
            codes, is_oov, self._spell_out(words.filter(is_oov))
        )

    def _spell_out(self, words: pa.Array) -> pa.Array:
        chunks, chunk_offsets = split_into_chunks(words)
        chunk_ids = pc.index_in(chunks, self._chunks).fill_null(-1).to_numpy()
        values = np.where(chunk_ids < 0, chunks | _LITERAL_MARKER << 28, chunk_ids)
        lengths = np.where(chunk_ids < 0, 5, 2)
        positions = np.arange(4, -1, -1)
        digits = (values[:, None] >> 7 * positions & 0x7F).astype(np.uint8)[
            positions < lengths[:, None]
        ]
        byte_offsets = lengths_to_offsets(lengths)[chunk_offsets]
        encoded = np.insert(digits, byte_offsets[1:], _END_OF_WORD)
        return binary_array(encoded, byte_offsets + np.arange(len(byte_offsets)))


def split_into_chunks(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the words' four-byte chunks as integers, and each word's offsets into that array.

    The last chunk of each word is padded with spaces, which never occur within a word.
    """
    content, byte_offsets = flat_bytes(words)
    lengths = np.diff(byte_offsets)
    chunk_offsets = lengths_to_offsets(-(-lengths // 4))
    padded = np.full(4 * chunk_offsets[-1], ord(" "), np.uint8)
    padded[ranges(4 * chunk_offsets[:-1], lengths)] = content
    return padded.view("<u4").astype(np.int64), chunk_offsets


def _encode_rank(rank: int) -> bytes:
    """Encode a rank as a varint: as few bytes below 0x80 as needed, then one from 0x80 to 0xFE."""
    quotient, last_digit = divmod(rank, 127)
    encoded = [0x80 + last_digit]
    while quotient:
        quotient, digit = divmod(quotient - 1, 128)
        encoded.append(digit)
    return bytes(reversed(encoded))
