"""A noisy-OR sentence classifier trained on document-level labels.

A document is toxic if any of its sentences is, or with a small leak probability:
``P = 1 - (1 - LEAK) * prod(1 - p)``. Computation uses hazards ``-log(1 - p)``, which are additive.
Training attributes each document's label to the sentences that best explain it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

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
from loadloom.llm.letters import Words
from loadloom.llm.model_files import ArrayModel
from loadloom.llm.workers import Batches, text_batches

SENTENCE_ENDS = ".!?\n。！？"
MAX_SENTENCE_WORDS = 64
# Features cover the whole word and its prefixes, so that weights generalize to inflected forms.
STEM_LENGTHS = (3, 4, 5, 6, 7)
# Sentinel hash used when the stem length exceeds the word length.
NO_FEATURE = 0

LEAK = 0.005
# A sentence's log odds before feature weights are added. With this bias, weak features contribute
# little unless they co-occur in one sentence.
SENTENCE_BIAS = -6.0

# Limit the batch size, since training holds several values per feature per word in memory.
_FITTING_BATCH_BYTES = 1 << 20
_LEAK_HAZARD = -np.log1p(-LEAK)
_POSITION_FACTORS = mix64(np.arange(1, 65, dtype=np.uint64)) | 1


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for projected Adam on the log loss, with an L1 penalty of ``sparsity``.

    A feature is selected only if it occurs in at least ``min_documents`` toxic documents, and its
    per-word frequency is at least ``min_lift`` times as high in toxic documents as in clean ones.
    The top ``max_features`` by document frequency are kept, which bounds the model size.
    """

    steps: int = 300
    step_size: float = 0.3
    sparsity: float = 0.3
    min_documents: int = 2
    min_lift: float = 4.0
    max_features: int = 1 << 18


DEFAULT_TRAINING_CONFIG = TrainingConfig()


class Sentences:
    """Sentence boundaries and hashed word features for a batch of texts.

    A sentence ends at any character in `SENTENCE_ENDS`, or after `MAX_SENTENCE_WORDS` words.
    """

    def __init__(self, texts: pa.Array):
        self.words = words = Words(texts)
        delimiter_positions = np.flatnonzero(
            np.isin(words.characters, [ord(char) for char in SENTENCE_ENDS])
        )
        segment_offsets = run_offsets(
            np.searchsorted(delimiter_positions, words.starts)
        )
        chunk_counts = -(-np.diff(segment_offsets) // MAX_SENTENCE_WORDS)
        chunk_indices = ranges(np.zeros_like(chunk_counts), chunk_counts)
        sentence_starts = (
            np.repeat(segment_offsets[:-1], chunk_counts)
            + chunk_indices * MAX_SENTENCE_WORDS
        )
        self.word_offsets = np.append(sentence_starts, len(words.starts))
        self.offsets = np.searchsorted(sentence_starts, words.offsets)

    def features(self) -> np.ndarray:
        """Return the word and stem hashes per vocabulary entry, with `NO_FEATURE` for missing stems."""
        starts = self.words.letter_offsets[:-1]
        lengths = np.diff(self.words.letter_offsets)
        factors = _POSITION_FACTORS[ranges(np.zeros_like(starts), lengths) % 64]
        prefix_sums = np.cumulative_sum(
            self.words.letters * factors, include_initial=True
        )
        word_hashes = mix64(~(prefix_sums[starts + lengths] - prefix_sums[starts]))
        stem_hashes = [
            mix64(
                prefix_sums[starts + np.where(lengths >= length, length, 0)]
                - prefix_sums[starts]
            )
            for length in STEM_LENGTHS
        ]
        return np.column_stack([word_hashes, *stem_hashes]).view(np.int64)


@dataclass(frozen=True)
class NoisyOrModel(ArrayModel):
    """Hashed features with positive ``weights``. A sentence with no known features has probability 0."""

    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        bags: pa.Table,
        sample_weights: np.ndarray,
        config: TrainingConfig,
    ) -> "NoisyOrModel":
        """Fit the model on the output of `to_bags`, weighting rows by ``sample_weights``."""
        if not len(features):
            return cls(features, np.empty(0))
        is_toxic = bags["is_toxic"].to_numpy()
        sentences = pc.list_flatten(bags["sentences"])
        doc_indices = pc.list_parent_indices(bags["sentences"]).to_numpy()
        sentence_indices = pc.list_parent_indices(sentences).to_numpy()
        feature_indices = pc.list_flatten(sentences).to_numpy()

        weights = np.full(len(features), 0.5)
        first_moment = np.zeros_like(weights)
        second_moment = np.zeros_like(weights)
        for step in range(1, config.steps + 1):
            weight_sums = np.bincount(sentence_indices, weights[feature_indices])
            hazards = _LEAK_HAZARD + np.bincount(
                doc_indices, _hazard(weight_sums), len(bags)
            )
            # The loss is the hazard for a clean document, and -log(P) for a toxic one.
            doc_gradients = (
                np.where(is_toxic, np.exp(-hazards) / np.expm1(-hazards), 1)
                * sample_weights
            )
            sentence_gradients = doc_gradients[doc_indices] / (
                1 + np.exp(-SENTENCE_BIAS - weight_sums)
            )
            gradient = (
                np.bincount(feature_indices, sentence_gradients[sentence_indices])
                + config.sparsity
            )
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1)
            )
            weights = np.maximum(weights - config.step_size * update, 0)
        return cls(features[weights > 0], weights[weights > 0])

    def assess(self, texts: pa.Array, sentence_threshold: float) -> pa.Array:
        """Return each text's ``score`` and its ``sentences`` that score at or above the threshold."""
        sentences = Sentences(texts)
        words = sentences.words
        feature_indices = _lookup_indices(self.features, sentences.features())
        vocab_weights = np.append(self.weights, 0.0)[feature_indices].sum(axis=1)
        hazards = _hazard(
            list_sums(vocab_weights[words.entries], sentences.word_offsets)
        )

        scores = -np.expm1(-hazards)
        flagged_indices = np.flatnonzero(scores >= sentence_threshold)
        text_starts = words.text_starts[
            parent_indices(np.diff(sentences.offsets))[flagged_indices]
        ]
        spans = struct_array(
            start=words.starts[sentences.word_offsets[flagged_indices]] - text_starts,
            end=words.ends[sentences.word_offsets[flagged_indices + 1] - 1]
            - text_starts,
            score=scores[flagged_indices],
        )
        return struct_array(
            score=-np.expm1(-_LEAK_HAZARD - list_sums(hazards, sentences.offsets)),
            sentences=list_array(
                spans, np.searchsorted(flagged_indices, sentences.offsets)
            ),
        )


def count_features(batches: Batches) -> Iterator[dict]:
    """Count the ``words`` and ``documents`` containing each ``feature``, per batch and class.

    The `NO_FEATURE` row holds the total word count.
    """
    for batch in text_batches(batches, _FITTING_BATCH_BYTES):
        for is_toxic in pc.unique(batch["is_toxic"]):
            sentences = Sentences(
                batch["text"].filter(pc.equal(batch["is_toxic"], is_toxic))
            )
            words = sentences.words
            features, vocab_feature_ids = np.unique(
                sentences.features(), return_inverse=True
            )
            word_feature_ids = vocab_feature_ids[words.entries]
            feature_doc_keys = np.sort(
                word_feature_ids * len(batch)
                + parent_indices(np.diff(words.offsets))[:, None],
                None,
            )
            doc_feature_ids = feature_doc_keys[
                run_offsets(feature_doc_keys)[:-1]
            ] // len(batch)
            is_valid = features != NO_FEATURE
            yield {
                "feature": np.append(features[is_valid], NO_FEATURE),
                "is_toxic": pa.repeat(is_toxic, is_valid.sum() + 1),
                "words": np.append(
                    np.bincount(word_feature_ids.ravel())[is_valid],
                    len(word_feature_ids),
                ),
                "documents": np.append(np.bincount(doc_feature_ids)[is_valid], 0),
            }


def to_bags(batches: Batches, features: np.ndarray) -> Iterator[dict]:
    """Encode each text's ``sentences`` as lists of indices into ``features``, dropping empty lists."""
    for batch in text_batches(batches, _FITTING_BATCH_BYTES):
        sentences = Sentences(batch["text"])
        feature_indices = _lookup_indices(features, sentences.features())[
            sentences.words.entries
        ]
        sizes = list_sums((feature_indices >= 0).sum(axis=1), sentences.word_offsets)
        sentence_features = list_array(
            feature_indices[feature_indices >= 0], lengths_to_offsets(sizes[sizes > 0])
        )
        bags = list_array(
            sentence_features, lengths_to_offsets(sizes > 0)[sentences.offsets]
        )
        yield {"key": batch["key"], "is_toxic": batch["is_toxic"], "sentences": bags}


def _hazard(weight_sums: np.ndarray) -> np.ndarray:
    """Return the logistic score's hazard minus the no-feature baseline, to avoid penalizing length."""
    return np.logaddexp(0, SENTENCE_BIAS + weight_sums) - np.logaddexp(0, SENTENCE_BIAS)


def _lookup_indices(value_set: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    indices = pc.index_in(values.ravel(), pa.array(value_set)).fill_null(-1)
    return indices.to_numpy().reshape(values.shape)
