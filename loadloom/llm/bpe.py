"""Byte-level BPE encoding and decoding, using tiktoken with a local rank file."""

import base64
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.llm.arrays import list_array, lengths_to_offsets
from loadloom.llm.documents import text_or_empty
from loadloom.llm.vocabulary import Vocabulary
from loadloom.llm.workers import arrow_function, text_function
from loadloom.operators.columns import evaluate_once

# The GPT-2 pre-tokenization pattern. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

CHUNK_CHARS = 1 << 16

# Boundaries that no SPLIT_PATTERN match or lookahead crosses: the start of whitespace, between an
# ASCII alphanumeric and ASCII punctuation, and between kana or Han and a CJK comma or full stop.
_SAFE_BOUNDARY = regex.compile(
    r"(?<=\P{White_Space})(?=\p{White_Space})|(?<=[A-Za-z0-9])(?=[!-/:-@\[-`{-~])"
    r"|(?<=[\u3041-\u3096\u30A1-\u30FA\u4E00-\u9FA5])(?=[、。，])"
)
# Long matches of SPLIT_PATTERN's lookahead branch, which overflow tiktoken's regex stack.
_LONG_WHITESPACE = regex.compile(
    r"(?<!\p{White_Space})(\p{White_Space}{1024,}(?!\P{White_Space}))"
)


def encode(
    documents: DataFrame, ranks_path: str, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Return ``doc_id`` and the ``token_ids`` of each row's full text, without special tokens.

    Null or empty text yields an empty list. Text longer than ``chunk_chars`` is encoded in chunks,
    which does not affect the result. Rows are processed independently, so null document ids and
    duplicate rows are preserved.
    """
    spark = documents.sparkSession
    vocabulary = Vocabulary(spark, ranks_path)
    encode_udf = text_function(
        spark,
        lambda texts: vocabulary.load(BytePairCodec).encode(texts, chunk_chars),
        "array<int>",
    )
    # Prevent Spark from re-encoding the text for each Python UDF that consumes the token ids.
    encoded = evaluate_once(
        documents.select("doc_id", "text"), token_ids=encode_udf(text_or_empty())
    )
    return encoded.drop("text")


def decode(df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``token_ids`` to raw bytes, adding or replacing the ``decoded`` column.

    The output is binary because a slice of ids may end in the middle of a character. A null list
    decodes to null; a null or unknown id within a list raises an error.
    """
    spark = df.sparkSession
    vocabulary = Vocabulary(spark, ranks_path)
    decode_udf = arrow_function(
        spark, lambda ids: vocabulary.load(BytePairCodec).decode(ids), "binary"
    )
    return df.withColumn("decoded", decode_udf(F.col("token_ids")))


def safe_chunks(text: str, chunk_chars: int) -> Iterator[str]:
    """Split text at the first safe boundary after every ``chunk_chars`` characters."""
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + chunk_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class BytePairCodec:
    """BPE encoder and decoder for Arrow arrays, built from a rank file."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line)
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._splitting = self._encoding(SPLIT_PATTERN)

    def encode(self, texts: pa.Array, chunk_chars: int = CHUNK_CHARS) -> pa.Array:
        encoded = [
            np.concatenate(
                [np.array(ids, np.int32) for ids in self._parts(text, chunk_chars)]
            )
            for text in texts.to_pylist()
        ]
        return list_array(
            np.concatenate(encoded), lengths_to_offsets([len(ids) for ids in encoded])
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        flat_ids = token_ids.flatten()
        if flat_ids.null_count:
            raise ValueError("token_ids holds a null id")
        ids = flat_ids.to_numpy()
        offsets = lengths_to_offsets(
            pc.list_value_length(token_ids).fill_null(0).to_numpy()
        )
        decoded = [
            self._splitting.decode_bytes(ids[a:b].tolist())
            for a, b in pairwise(offsets)
        ]
        return pc.if_else(token_ids.is_valid(), pa.array(decoded, pa.binary()), None)

    def _parts(self, text: str, chunk_chars: int) -> Iterator[list[int]]:
        if len(text) <= chunk_chars:
            yield self._splitting.encode_ordinary(text)
            return
        for i, segment in enumerate(_LONG_WHITESPACE.split(text)):
            if i % 2:
                yield self._unsplit.encode_ordinary(segment)
            else:
                yield from map(
                    self._splitting.encode_ordinary, safe_chunks(segment, chunk_chars)
                )

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )
