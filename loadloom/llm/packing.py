"""Pack documents into training sequences, keeping similar documents adjacent."""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.llm.arrays import (
    binary_array,
    flat_bytes,
    lengths_to_offsets,
    parent_indices,
    ranges,
    run_offsets,
)
from loadloom.llm.curve import CurveOrder
from loadloom.llm.documents import document_key, text_or_empty
from loadloom.llm.expressions import count_below, struct_literals
from loadloom.llm.tokenizing import BATCH_BYTES, load_encoder
from loadloom.llm.vocabulary import Vocabulary
from loadloom.llm.workers import Batches, map_batches, text_batches
from loadloom.workspace import scratch_table, get_task_count

SEQUENCE_LENGTH = 2048
END_ID = 1
# Tokens sorted and split per task: 128 MB of 16-bit ids.
RANGE_TOKENS = 1 << 26

# The stored row number is the final tiebreaker, so a heavily duplicated row can span many ranges.
_ORDER = ("curve_key", "place", "variant", "row")
_STRETCHES_PER_RANGE = 16


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
) -> DataFrame:
    """Concatenate documents in Hilbert curve order and split the token stream into sequences.

    Each document is encoded as its token ids followed by ``end_id``. Returns one row per document piece:

    - ``doc_id``, its ``doc_tokens`` and its ``curve_key``;
    - ``start`` within the document, ``length``, and ``token_ids`` as little-endian 32-bit integers;
    - ``sequence_id``, consecutive from 0, and ``offset`` within that sequence.

    Every sequence except the last is full, and the result does not depend on partitioning. Texts
    are tokenized once and their ids shuffled once, into range partitions of the curve. Only a few
    boundaries and token totals per range are collected to the driver.

    A null or empty text produces only ``end_id``. Ties on the curve are broken by id, nulls last.
    Duplicate rows are packed separately.
    """
    if sequence_length < 1 or end_id < 0:
        raise ValueError("sequence_length must be positive, and end_id not negative")
    spark = documents.sparkSession
    tokenized = map_batches(
        documents.select(
            "doc_id", document_key().alias("document"), text_or_empty().alias("text")
        ),
        partial(_tokenize, vocabulary=Vocabulary(spark, tokenizer_path), end_id=end_id),
        "doc_id long, curve_key long, place long, variant long, doc_tokens long, ids binary",
    )
    staged_docs = scratch_table(
        tokenized.withColumn("row", F.monotonically_increasing_id()), "tokens"
    )

    range_id, range_starts = _curve_ranges(staged_docs)
    sorted_docs = (
        staged_docs.withColumn("range", range_id)
        .repartitionById(len(range_starts), "range")
        .sortWithinPartitions(*_ORDER)
    )
    return map_batches(
        sorted_docs.select("range", "doc_id", "curve_key", "doc_tokens", "ids"),
        partial(_cut, range_starts=range_starts, sequence_length=sequence_length),
        "doc_id long, doc_tokens long, curve_key long, start long, length long, token_ids binary, "
        "sequence_id long, offset long",
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Group `pack_documents` output by sequence into padded ``token_ids`` and ordered ``pieces``.

    Each piece has ``offset``, ``length`` and ``doc_id``, which a trainer uses to build attention masks.
    """
    piece_struct = F.struct("offset", "length", "doc_id", "token_ids")
    grouped = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece_struct)).alias("pieces")
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return grouped.select(
        "sequence_id",
        F.rpad(
            token_ids, 4 * sequence_length, F.lit(pad_id.to_bytes(4, "little"))
        ).alias("token_ids"),
        F.transform("pieces", lambda piece: piece.dropFields("token_ids")).alias(
            "pieces"
        ),
    )


def _tokenize(batches: Batches, vocabulary: Vocabulary, end_id: int) -> Iterator[dict]:
    encoder = load_encoder(vocabulary)
    curve = CurveOrder(encoder.vocabulary_size)
    storage_dtype = (
        "<u2" if max(encoder.vocabulary_size - 1, end_id) < 1 << 16 else "<u4"
    )
    for batch in text_batches(batches, BATCH_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        lengths = np.diff(offsets) + 1
        ids_with_eos = np.insert(ids.astype(storage_dtype), offsets[1:], end_id)
        yield {
            "doc_id": batch["doc_id"],
            "curve_key": curve.keys(ids, offsets),
            "place": batch["document"].field("place"),
            "variant": batch["document"].field("variant"),
            "doc_tokens": lengths,
            "ids": binary_array(ids_with_eos, lengths_to_offsets(lengths)),
        }


def _curve_ranges(staged_docs: DataFrame) -> tuple[Column, np.ndarray]:
    """Return an expression for each row's range id, and the starting token offset of each range.

    Spark's range partitioner balances rows rather than tokens, and resamples in every job. It is
    therefore used only once, to sort the keys into `_STRETCHES_PER_RANGE` small buckets per range.
    Adjacent buckets are then merged into ranges with roughly equal token counts.
    """
    sort_key = F.struct(*_ORDER)
    n_rows, n_tokens = staged_docs.agg(F.count("*"), F.sum("doc_tokens")).first()
    n_ranges = get_task_count(staged_docs.sparkSession, n_tokens or 0, RANGE_TOKENS)
    rows_per_bucket = n_rows // (n_ranges * _STRETCHES_PER_RANGE) + 1
    buckets = sorted(
        staged_docs.select(*_ORDER, "doc_tokens")
        .repartitionByRange(n_ranges, *_ORDER)
        .sortWithinPartitions(*_ORDER)
        .withColumn(
            "stretch", F.expr(f"monotonically_increasing_id() DIV {rows_per_bucket}")
        )
        .groupBy("stretch")
        .agg(F.max(sort_key).alias("last"), F.sum("doc_tokens").alias("tokens"))
        .select("last", "tokens")
        .collect()
    )
    token_offsets = lengths_to_offsets([bucket.tokens for bucket in buckets])
    split_indices = run_offsets(
        token_offsets[:-1] // (token_offsets[-1] // n_ranges + 1)
    )[1:-1]
    key_schema = ", ".join(f"{name} long" for name in _ORDER)
    upper_bounds = struct_literals(
        [buckets[i - 1].last for i in split_indices], key_schema
    )
    return count_below(upper_bounds, sort_key), token_offsets[[0, *split_indices]]


def _cut(
    batches: Batches, range_starts: np.ndarray, sequence_length: int
) -> Iterator[dict]:
    """Split the sorted documents of one range partition at sequence boundaries."""
    tokens_processed = 0
    for batch in batches:
        lengths = batch["doc_tokens"].to_numpy()
        batch_start = range_starts[batch["range"][0].as_py()] + tokens_processed
        tokens_processed += lengths.sum()
        doc_offsets = batch_start + lengths_to_offsets(lengths)
        first_sequence_ids = doc_offsets[:-1] // sequence_length
        piece_counts = (doc_offsets[1:] - 1) // sequence_length - first_sequence_ids + 1
        doc_indices, sequence_ids = parent_indices(piece_counts), ranges(
            first_sequence_ids, piece_counts
        )
        piece_starts = np.maximum(
            doc_offsets[doc_indices], sequence_ids * sequence_length
        )
        offsets = np.append(piece_starts, doc_offsets[-1]) - batch_start

        token_bytes, _ = flat_bytes(batch["ids"])
        ids = token_bytes.view(f"<u{len(token_bytes) // lengths.sum()}").astype("<u4")
        yield {
            **{
                name: batch[name].take(doc_indices)
                for name in ("doc_id", "doc_tokens", "curve_key")
            },
            "start": piece_starts - doc_offsets[doc_indices],
            "length": np.diff(offsets),
            "token_ids": binary_array(ids, offsets),
            "sequence_id": sequence_ids,
            "offset": piece_starts - sequence_ids * sequence_length,
        }
