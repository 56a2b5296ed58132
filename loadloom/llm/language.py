"""Language identification with span-level labels for mixed-language text."""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.llm.arrays import (
    list_array,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    ranges,
    run_offsets,
    mix64,
    struct_array,
)
from loadloom.llm.documents import text_or_empty
from loadloom.llm.letters import SCRIPTS, Words
from loadloom.llm.model_files import ArrayModel
from loadloom.llm.workers import (
    BATCH_BYTES,
    Batches,
    map_batches,
    text_batches,
    text_function,
)

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0

# The model stores one weight per bucket and language, so these limits cap it at 100 MB.
MAX_LANGUAGES = 200
BUCKET_BITS = 17

LONGEST_NGRAM = 4
# A language is a candidate for a script if at least this fraction of its words use that script.
MIN_SCRIPT_SHARE = 0.02
# Cap each word's penalty against a language so a name or loanword cannot force a switch.
MAX_WORD_EVIDENCE = 6.0

_BUCKETS = 1 << BUCKET_BITS
_EXCLUDED_SCORE = -1e6
_CHUNKS_PER_TEXT = 64
_MIN_CHUNK_WORDS = 256
_LABEL_SCHEMA = "struct<lang string, score double, spans array<struct<start long, end long, lang string>>>"


@dataclass(frozen=True)
class LanguageModel(ArrayModel):
    """Naive Bayes classifier over the hashed character n-grams of individual words.

    ``log_shares`` has one row per bucket and ``candidates`` one row per script. Both have one
    column per entry in ``languages``, ordered by descending frequency.
    """

    languages: np.ndarray
    log_shares: np.ndarray
    candidates: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame) -> "LanguageModel":
        """Fit on the full ``text`` of rows with a non-null ``lang``, pre-aggregating per task."""
        labelled = documents.filter(F.col("lang").isNotNull())
        doc_counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang")
        languages = [row.lang for row in doc_counts.take(MAX_LANGUAGES + 1)]
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

        lang_codes = F.lit(languages).cast("array<string>")
        lang_idx = F.array_position(lang_codes, F.col("lang")) - 1
        partial_counts = map_batches(
            labelled.select(lang_idx.alias("language"), text_or_empty().alias("text")),
            _count_features,
            "feature int, language short, count double",
        )
        totals = partial_counts.groupBy("feature", "language").sum("count").toArrow()
        feature, language, count = (column.to_numpy() for column in totals.columns)
        counts = np.zeros((_BUCKETS + len(SCRIPTS), len(languages)))
        counts[feature, language] = count

        ngram_probs, script_probs = (
            part / np.maximum(part.sum(axis=0), 1)
            for part in np.split(counts, [_BUCKETS])
        )
        candidates = script_probs >= MIN_SCRIPT_SHARE
        candidates[~candidates.any(axis=1)] = True
        # Smooth all languages equally so unseen n-grams do not favour low-resource languages.
        log_probs = np.log(ngram_probs + 0.1 / _BUCKETS).astype(np.float32)
        return cls(np.array(languages, str), log_probs, candidates)

    def label(
        self, texts: pa.Array, switch_penalty: float = SWITCH_PENALTY
    ) -> pa.Array:
        """Predict ``lang``, ``score`` and ``spans`` for each text; see `identify_languages`."""
        if len(self.languages):
            words = Words(texts)
            scores = self._score_words(words)
        else:
            words = Words(pa.array([""] * len(texts)))
            scores = np.zeros((0, 1), np.float32)
        lang_codes = pa.array([*self.languages.tolist(), UNDETERMINED])
        path = viterbi_decode(scores, words.entries, words.offsets, switch_penalty)

        word_to_text = parent_indices(np.diff(words.offsets))
        span_offsets = run_offsets(word_to_text, path)
        first_word = span_offsets[:-1]
        last_word = span_offsets[1:] - 1
        text_idx = word_to_text[first_word]
        lang_idx = path[first_word]
        span_scores = list_sums(scores[words.entries], span_offsets).astype(np.float64)
        odds = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
        confidence = odds[np.arange(len(odds)), lang_idx] / odds.sum(axis=1)

        span_letters = list_sums(words.ends - words.starts, span_offsets)
        lang_weights = np.zeros((len(texts), scores.shape[1]))
        np.add.at(lang_weights, (text_idx, lang_idx), span_letters * confidence)
        total_letters = np.bincount(text_idx, span_letters, len(texts))
        spans = struct_array(
            start=words.starts[first_word] - words.text_starts[text_idx],
            end=words.ends[last_word] - words.text_starts[text_idx],
            lang=lang_codes.take(lang_idx),
        )
        return struct_array(
            lang=lang_codes.take(
                np.where(
                    total_letters, lang_weights.argmax(axis=1), len(lang_codes) - 1
                )
            ),
            score=np.minimum(
                lang_weights.max(axis=1) / np.maximum(total_letters, 1), 1
            ),
            spans=list_array(spans, np.searchsorted(first_word, words.offsets)),
        )

    def _score_words(self, words: Words) -> np.ndarray:
        """Return each vocabulary entry's log odds per language, relative to its best language."""
        scores = np.zeros((len(words.scripts), len(self.languages)), np.float32)
        for buckets, offsets in _ngram_buckets(words):
            scores += list_sums(self.log_shares.take(buckets, axis=0), offsets)
        is_candidate = self.candidates[words.scripts]
        scores -= scores.max(axis=1, keepdims=True, where=is_candidate, initial=-np.inf)
        # N-grams of different lengths cover the same letters, so their sum overstates the evidence.
        scaled_scores = np.maximum(scores / LONGEST_NGRAM, -MAX_WORD_EVIDENCE)
        return np.where(is_candidate, scaled_scores, _EXCLUDED_SCORE)


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Return each row's ``doc_id``, primary ``lang``, ``score`` and ``spans`` for its full text.

    Each word's script determines its candidate languages, which are scored by character n-grams.
    Viterbi decoding then finds the best label sequence, applying ``switch_penalty`` to each
    language change. Spans are ``(start, end, lang)`` in code points, with ``end`` exclusive.

    The score is the fraction of letters in the primary language, weighted by each span's
    confidence. Ties go to the more frequent language. Text that is null or has no letters returns
    ``und`` with score 0 and no spans, as does all text if the model has no languages. Rows are
    processed independently without a shuffle, so null ids and duplicate rows are preserved.
    """
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    # Each batch holds a score per word and language, so use smaller batches for more languages.
    batch_bytes = BATCH_BYTES // (1 + len(model.languages) // 16)
    label_udf = text_function(
        spark,
        lambda texts: broadcast_model.value.label(texts, switch_penalty),
        _LABEL_SCHEMA,
        batch_bytes,
    )
    labelled = documents.select("doc_id", label_udf(text_or_empty()).alias("label"))
    return labelled.select("doc_id", "label.*")


def viterbi_decode(
    scores: np.ndarray, word_ids: np.ndarray, offsets: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return each word's language index on its text's best path, with a penalty per switch.

    The emission scores for word ``i`` are ``scores[word_ids[i]]``, one column per language.
    """

    def subtract_row_max(totals: np.ndarray) -> np.ndarray:
        return totals - totals.max(axis=1, keepdims=True)

    def forward(prev_scores: np.ndarray, idx: np.ndarray) -> np.ndarray:
        return subtract_row_max(
            np.maximum(prev_scores, -switch_penalty)
            + scores.take(word_ids[idx], axis=0)
        )

    trellis = subtract_row_max(scores).take(word_ids, axis=0)
    _propagate(trellis, offsets, forward)
    reversed_trellis = trellis[::-1]
    best_states = trellis.argmax(axis=1)[::-1]

    # Keep the next word's language unless it scores more than the switch penalty below the best.
    def backtrack(next_states: np.ndarray, idx: np.ndarray) -> np.ndarray:
        return np.where(
            reversed_trellis[idx, next_states] >= -switch_penalty,
            next_states,
            best_states[idx],
        )

    path = best_states.copy()
    _propagate(path, offsets[-1] - offsets[::-1], backtrack)
    return path[::-1]


def _propagate(
    states: np.ndarray,
    offsets: np.ndarray,
    step_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> None:
    """Set ``states[i] = advance(states[i - 1], i)`` for all but the first word of each text.

    A step costs about as much for one word as for hundreds. So long texts are cut into stretches,
    which all advance together as if each began a text. Then the true state is carried over each
    seam for as long as it changes anything: few words as a rule, since Viterbi soon forgets.
    """
    lengths = np.diff(offsets)
    chunk_size = max(lengths.max(initial=0) // _CHUNKS_PER_TEXT, _MIN_CHUNK_WORDS)
    num_chunks = -(-lengths // chunk_size)
    chunk_starts = np.repeat(offsets[:-1], num_chunks) + chunk_size * ranges(
        np.zeros_like(num_chunks), num_chunks
    )
    continues_text = np.ones(len(states) + 1, bool)
    continues_text[offsets] = False
    continues_chunk = continues_text.copy()
    continues_chunk[chunk_starts] = False

    idx = chunk_starts + 1
    while len(idx := idx[continues_chunk[idx]]):
        states[idx] = step_fn(states[idx - 1], idx)
        idx += 1
    idx = chunk_starts
    while len(idx := idx[continues_text[idx]]):
        new_states = step_fn(states[idx - 1], idx)
        has_changed = (new_states != states[idx]).reshape(len(idx), -1).any(axis=1)
        states[idx] = new_states
        idx = idx[has_changed] + 1


def _ngram_buckets(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, yield n-gram hash buckets and offsets for the space-padded vocabulary entries."""
    padded = np.insert(words.letters, words.letter_offsets, ord(" "))
    # Adjacent entries share one padding space.
    widths = np.diff(words.letter_offsets) + 1
    to_next_space = np.repeat(np.cumsum(widths), widths) - np.arange(len(padded) - 1)
    hashes = np.zeros(len(padded) - 1, np.uint64)
    for step in range(LONGEST_NGRAM):
        hashes = mix64(hashes + np.roll(padded, -step)[:-1])
        buckets = (hashes[to_next_space >= step] >> (64 - BUCKET_BITS)).view(np.int64)
        yield buckets, lengths_to_offsets(np.clip(widths + 1 - step, 0, widths))


def _count_features(batches: Batches) -> Iterator[dict]:
    """Yield feature counts per language: n-grams by bucket, followed by words by script."""
    totals = defaultdict(lambda: np.zeros(_BUCKETS + len(SCRIPTS)))
    for batch in text_batches(batches):
        languages = batch["language"].to_numpy()
        for language in np.unique(languages):
            words = Words(batch["text"].filter(languages == language))
            word_counts = np.bincount(words.entries)
            totals[language][_BUCKETS:] += np.bincount(
                words.scripts, word_counts, len(SCRIPTS)
            )
            for buckets, offsets in _ngram_buckets(words):
                weights = np.repeat(word_counts, np.diff(offsets))
                totals[language][:_BUCKETS] += np.bincount(buckets, weights, _BUCKETS)
    for language, counts in totals.items():
        nonzero = np.flatnonzero(counts)
        yield {
            "feature": nonzero,
            "language": np.full(len(nonzero), language),
            "count": counts[nonzero],
        }
