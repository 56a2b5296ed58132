"""Executor-side functions for finding repeated word windows.

A window's minimiser is the minimum hash of its short word n-grams. Identical windows have the same
minimiser, and adjacent windows usually do too. A run of such windows, called a super-k-mer, can
therefore be shuffled to its minimiser's bucket as a single string that stores each word once,
encoded with `word_code`.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from loadloom.llm.arrays import (
    binary_array,
    flat_bytes,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    ranges,
    run_offsets,
    mix64,
)
from loadloom.llm.word_code import WordCode, split_into_chunks
from loadloom.llm.workers import Batches, text_batches

MINIMISER_WORDS = 4

_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64))


@dataclass(frozen=True)
class Routing:
    """Encoding and skew data that all tasks must share. Affects shuffle size, but not results."""

    code: WordCode
    crowded_minimisers: pa.Array


class _Windows:
    """The words and sliding windows of a batch of texts. Windows never cross text boundaries."""

    def __init__(self, texts: pa.Array, width: int):
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().cast(pa.large_binary())
        # Leading or trailing whitespace produces an empty word.
        is_word = pc.binary_length(words).to_numpy() > 0
        offsets = lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()]
        dict_encoded = words.filter(is_word).dictionary_encode()
        self.vocabulary = dict_encoded.dictionary
        self.words = dict_encoded.indices.to_numpy()
        unique_words = self.vocabulary.to_numpy(zero_copy_only=False)
        self._word_hashes = np.fromiter(
            map(xxh3_64_intdigest, unique_words), np.uint64
        )[self.words]

        window_counts = np.maximum(np.diff(offsets) - width + 1, 0)
        self.width = width
        self.texts = parent_indices(window_counts)
        self.first_words = ranges(offsets[:-1], window_counts)
        self.starts = self.first_words - offsets[self.texts]

    def minimisers(self) -> np.ndarray:
        """Return the low 32 bits of each window's minimiser, as the high bits are not uniform."""
        covered_words = min(MINIMISER_WORDS, self.width)
        min_hashes = self._run_hashes(covered_words)
        max_step = 1
        while covered_words < self.width:
            step = min(max_step, self.width - covered_words)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered_words = covered_words + step
            max_step = max_step + step
        return min_hashes[self.first_words].astype(np.int32)

    def hashes(self) -> np.ndarray:
        return self._run_hashes(self.width)[self.first_words].astype(np.int32)

    def _run_hashes(self, length: int) -> np.ndarray:
        """Hash the n-gram of ``length`` words starting at each position."""
        hashes = np.zeros(max(len(self.words) - length + 1, 0), np.uint64)
        for offset in range(length):
            hashes *= 0x9E3779B97F4A7C15
            hashes += self._word_hashes[offset : offset + len(hashes)]
        return mix64(hashes)


def count_recurring(batches: Batches, width: int) -> Iterator[dict]:
    """Count the words, chunks and minimisers that recur within each batch of texts.

    Chunks come from words that occur only once in the batch. A row with all three columns null
    holds the batch's total window count.
    """

    def filter_counts(
        min_count: int, column: str, values: pa.Array | np.ndarray, counts: np.ndarray
    ) -> dict:
        frequent = pc.filter(values, counts >= min_count)
        null_columns = dict.fromkeys(
            ("word", "chunk", "minimiser"), pa.nulls(len(frequent))
        )
        return null_columns | {column: frequent, "count": counts[counts >= min_count]}

    for batch in text_batches(batches):
        windows = _Windows(batch["text"], width)
        counts = np.bincount(windows.words)
        chunks, _ = split_into_chunks(windows.vocabulary.filter(counts == 1))
        yield filter_counts(1, "word", pa.nulls(1), np.array([len(windows.starts)]))
        yield filter_counts(2, "word", windows.vocabulary, counts)
        yield filter_counts(2, "chunk", *np.unique(chunks, return_counts=True))
        yield filter_counts(
            width + 1, "minimiser", *np.unique(windows.minimisers(), return_counts=True)
        )


def split_into_super_kmers(
    batches: Batches, width: int, routing: Routing
) -> Iterator[dict]:
    """Split texts into super-k-mers, each with its ``bucket`` and its ``packed`` words.

    Windows with a skewed minimiser are bucketed by their own hash instead. A super-k-mer that
    duplicates an earlier one in its batch is resolved map-side and shuffled as a span without its
    words. First occurrences of a batch's skewed windows are carried over to the next batch, so a
    very common passage is sent to its bucket about once per task.
    """
    carryover = []
    for batch in text_batches(batches):
        windows = _Windows(batch["text"], width)
        if not len(windows.starts):
            continue
        buckets = windows.minimisers()
        is_skewed = pc.is_in(buckets, routing.crowded_minimisers)
        if is_skewed.true_count:
            buckets = np.where(is_skewed, windows.hashes(), buckets)

        runs = run_offsets(windows.texts, buckets)
        run_starts = runs[:-1]
        word_counts = np.diff(runs) + width - 1
        content, offsets = flat_bytes(
            routing.code.encode(windows.vocabulary).take(windows.words)
        )
        first_words = windows.first_words[run_starts]
        doc_keys = batch["document"].take(windows.texts[run_starts])
        kmers = pa.record_batch(
            {
                "packed": _slice_bytes(
                    content, offsets[first_words], offsets[first_words + word_counts]
                ),
                "place": doc_keys.field("place"),
                "variant": doc_keys.field("variant"),
                "start": windows.starts[run_starts],
                "bucket": buckets[run_starts],
            }
        )
        combined = pa.concat_batches([kmers, *carryover])
        first_idx = _first_occurrences(combined)
        is_repeat = _is_repeat(combined, first_idx)[: len(kmers)]
        carryover = [
            combined.take(
                pc.unique(
                    pc.filter(first_idx[: len(kmers)], is_skewed.take(run_starts))
                )
            )
        ]
        first_kmers = kmers.filter(~is_repeat)
        yield {name: first_kmers[name] for name in first_kmers.column_names} | {
            "end": pa.nulls(len(first_kmers))
        }

        spans = _merge_spans(kmers.filter(is_repeat), word_counts[is_repeat])
        arbitrary_buckets = (spans["place"] ^ spans["variant"] ^ spans["start"]).astype(
            np.int32
        )
        yield spans | {
            "bucket": arbitrary_buckets,
            "packed": pa.nulls(len(arbitrary_buckets)),
        }


def find_repeats(batches: Batches, width: int) -> Iterator[dict]:
    """Yield the word spans covered by repeated windows.

    Expects the output of `split_into_super_kmers`, sorted by bucket. A bucket may span several
    batches. From the last bucket, only super-k-mers containing the earliest occurrence so far of
    some window are carried over, so memory use does not grow with the number of duplicates.
    """
    buffer, n_carryover = [], 0
    for batch in batches:
        resolved = batch.filter(batch["packed"].is_null())
        yield {name: resolved[name] for name in ("place", "variant", "start", "end")}
        buffer.append(batch.filter(batch["packed"].is_valid()))
        # Buffer until new rows outnumber carried-over rows to keep a large bucket's cost linear.
        if sum(map(len, buffer)) > 2 * n_carryover:
            spans, carryover = _find_repeated_windows(pa.concat_batches(buffer), width)
            buffer, n_carryover = [carryover], len(carryover)
            yield spans
    if sum(map(len, buffer)) > n_carryover:
        yield _find_repeated_windows(pa.concat_batches(buffer), width)[0]


def _find_repeated_windows(
    batch: pa.RecordBatch, width: int
) -> tuple[dict, pa.RecordBatch]:
    """Return the spans of repeated windows in a super-k-mer batch, and the rows to carry over."""
    content, row_byte_offsets = flat_bytes(batch["packed"])
    word_byte_offsets = np.concatenate([[0], np.flatnonzero(content >= 0x80) + 1])
    row_word_offsets = np.searchsorted(word_byte_offsets, row_byte_offsets)
    window_counts = np.diff(row_word_offsets) - width + 1
    first_words = ranges(row_word_offsets[:-1], window_counts)
    starts = word_byte_offsets[first_words]
    ends = word_byte_offsets[first_words + width]

    # Windows with different checksums cannot be equal, so most can skip the exact sort.
    prefix_sums = np.cumulative_sum(_BYTE_HASHES[content], include_initial=True)
    candidates = _duplicate_indices(prefix_sums[ends] - prefix_sums[starts])
    row_idx = parent_indices(window_counts)[candidates]
    windows = pa.record_batch(
        {
            "packed": _slice_bytes(content, starts[candidates], ends[candidates]),
            "place": batch["place"].take(row_idx),
            "variant": batch["variant"].take(row_idx),
            "start": batch["start"].to_numpy()[row_idx]
            + first_words[candidates]
            - row_word_offsets[row_idx],
        }
    )
    is_repeat = _is_repeat(windows, _first_occurrences(windows))

    is_first = np.ones(len(first_words), np.int64)
    is_first[candidates[is_repeat]] = 0
    buckets = batch["bucket"].to_numpy()
    has_first_occurrence = list_sums(is_first, lengths_to_offsets(window_counts)) > 0
    carryover = batch.filter(has_first_occurrence & (buckets == buckets[-1]))
    return _merge_spans(windows.filter(is_repeat), width), carryover


def _first_occurrences(batch: pa.RecordBatch) -> np.ndarray:
    """Sort to find, for each row, the index of the earliest occurrence of its ``packed`` bytes."""
    sort_keys = [
        (name, "ascending") for name in ("packed", "place", "variant", "start")
    ]
    order = pc.sort_indices(batch, sort_keys).to_numpy()
    content_ids = batch["packed"].dictionary_encode().indices.to_numpy()
    runs = run_offsets(content_ids[order])
    first_idx = np.empty_like(order)
    first_idx[order] = np.repeat(order[runs[:-1]], np.diff(runs))
    return first_idx


def _is_repeat(batch: pa.RecordBatch, first_idx: np.ndarray) -> np.ndarray:
    """Flag repeats by corpus position, so a first occurrence delivered twice is not a repeat."""
    positions = (batch[name].to_numpy() for name in ("place", "variant", "start"))
    return np.logical_or.reduce(
        [position != position[first_idx] for position in positions]
    )


def _merge_spans(batch: pa.RecordBatch, lengths: np.ndarray | int) -> dict:
    """Build a span from each row's ``start``, merging consecutive rows that extend a span."""
    place, variant, start = (
        batch[name].to_numpy() for name in ("place", "variant", "start")
    )
    end = start + lengths
    is_new_span = np.ones(len(start), bool)
    is_new_span[1:] = (
        (start[1:] > end[:-1]) | (start[1:] < start[:-1]) | (end[1:] < end[:-1])
    )
    runs = run_offsets(place, variant, np.cumsum(is_new_span))
    first, last = runs[:-1], runs[1:] - 1
    return {
        "place": place[first],
        "variant": variant[first],
        "start": start[first],
        "end": end[last],
    }


def _duplicate_indices(values: np.ndarray) -> np.ndarray:
    """Return the sorted indices of values that occur more than once."""
    order = np.argsort(values)
    run_lengths = np.diff(run_offsets(values[order]))
    return np.sort(order[np.repeat(run_lengths > 1, run_lengths)])


def _slice_bytes(content: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    return binary_array(
        content[ranges(starts, ends - starts)], lengths_to_offsets(ends - starts)
    )
