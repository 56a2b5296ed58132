"""Document toxicity scoring and toxic sentence detection."""

from functools import partial
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.llm.documents import text_or_empty
from loadloom.llm.noisy_or import (
    DEFAULT_TRAINING_CONFIG,
    NO_FEATURE,
    NoisyOrModel,
    TrainingConfig,
    count_features,
    to_bags,
)
from loadloom.llm.workers import map_batches, text_function
from loadloom.workspace import materialize, create_small_dataframe

THRESHOLD = 0.5
SAMPLE_DOCUMENTS = 20_000
SAMPLE_BYTES = 48 << 20

_SCORE_SCHEMA = (
    "struct<score double, sentences array<struct<start long, end long, score double>>>"
)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
    config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> NoisyOrModel:
    """Fit a sentence-level model from document-level ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Training uses a stratified sample of whole texts, capped by ``sample_documents`` and
    ``sample_bytes``. Both classes are sampled evenly until one is exhausted, then reweighted to
    their true proportions. Duplicate texts count once and take the majority label, with ties
    treated as toxic. Null ids and null labels are ignored. A model trained without toxic examples
    flags nothing as toxic.

    Texts stay on the executors. Only the indices of their selected features are collected.
    """
    sample, n_toxic, n_clean = _draw_sample(
        documents, labels, sample_documents, sample_bytes
    )
    features = _select_features(sample, config)
    schema = "key long, is_toxic boolean, sentences array<array<int>>"
    bags = (
        map_batches(sample, partial(to_bags, features=features), schema)
        .toArrow()
        .sort_by("key")
    )
    is_toxic = bags["is_toxic"].to_numpy().astype(bool)
    sampled_class_sizes = np.where(is_toxic, is_toxic.sum(), (~is_toxic).sum())
    sample_weights = np.where(is_toxic, n_toxic, n_clean) / sampled_class_sizes
    return NoisyOrModel.fit(features, bags, sample_weights, config)


def score_toxicity(
    documents: DataFrame, model: NoisyOrModel, sentence_threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, a document ``score`` from 0 to 1 and the flagged ``sentences`` per row.

    Every sentence scoring at least ``sentence_threshold`` is returned as ``(start, end, score)``.
    Offsets are in code points, from its first letter to just past its last. Null and empty texts
    get the lowest score. Rows are scored independently without a shuffle, so null ids and duplicate
    rows are preserved.
    """
    prediction = _score_column(documents, model, sentence_threshold).alias("assessment")
    return documents.select("doc_id", prediction).select("doc_id", "assessment.*")


def drop_toxic(
    documents: DataFrame, model: NoisyOrModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score below the threshold, including those with null or empty text."""
    return documents.filter(
        _score_column(documents, model, threshold)["score"] < threshold
    )


def _draw_sample(
    documents: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> tuple[DataFrame, int, int]:
    """Return sampled distinct texts with ``key`` and ``is_toxic``, and both full class sizes."""
    valid_labels = (
        labels.dropna(subset=["doc_id", "toxic"]).select("doc_id", "toxic").distinct()
    )
    text_key = F.xxhash64(text_or_empty()).alias("key")
    sizes = documents.select(
        "doc_id", text_key, F.octet_length(text_or_empty()).alias("bytes")
    )
    labelled = materialize(
        sizes.distinct()
        .join(valid_labels, "doc_id")
        .groupBy("key", "bytes")
        .agg((F.avg(F.col("toxic").cast("int")) >= 0.5).alias("is_toxic"))
    )
    n_toxic, n_clean = labelled.agg(
        F.count_if("is_toxic"), F.count_if(~F.col("is_toxic"))
    ).first()

    # A uniform hash in [0, 1) times the class size approximates a text's rank within its class.
    class_size = F.when(F.col("is_toxic"), n_toxic).otherwise(n_clean)
    rank = F.shiftrightunsigned("key", 11) / 2**53 * class_size
    eligible = labelled.filter(
        (F.col("bytes") <= max_bytes) & (rank < 2 * max_documents)
    )
    candidates = eligible.orderBy(rank, "key").take(max_documents)
    byte_totals = accumulate(row.bytes for row in candidates)
    sampled = [
        row
        for row, total in zip(candidates, byte_totals, strict=True)
        if total <= max_bytes
    ]

    keys = create_small_dataframe(
        documents.sparkSession, sampled, "key long, bytes int, is_toxic boolean"
    )
    texts = documents.select(text_key, text_or_empty().alias("text")).join(
        F.broadcast(keys), "key"
    )
    return materialize(texts.dropDuplicates(["key"])), n_toxic, n_clean


def _select_features(sample: DataFrame, config: TrainingConfig) -> np.ndarray:
    """Select features by toxic document frequency and lift, as set in `TrainingConfig`."""
    counts = map_batches(
        sample,
        count_features,
        "feature long, is_toxic boolean, words long, documents long",
    )
    toxic = F.col("is_toxic").cast("int")
    totals = materialize(
        counts.groupBy("feature")
        .agg(
            F.sum(toxic * F.col("documents")).alias("documents"),
            F.sum(toxic * F.col("words")).alias("toxic"),
            F.sum((1 - toxic) * F.col("words")).alias("clean"),
        )
        .filter(
            (F.col("documents") >= config.min_documents)
            | (F.col("feature") == NO_FEATURE)
        )
    )
    is_total_row = F.col("feature") == NO_FEATURE
    toxic_total, clean_total = (
        totals.filter(is_total_row).agg(F.sum("toxic"), F.sum("clean")).first()
    )
    meets_min_lift = (
        F.col("toxic") * clean_total >= config.min_lift * F.col("clean") * toxic_total
    )
    selected = totals.filter(meets_min_lift & ~is_total_row).orderBy(
        F.desc("documents"), "feature"
    )
    return selected.limit(config.max_features).toArrow()["feature"].to_numpy()


def _score_column(
    documents: DataFrame, model: NoisyOrModel, sentence_threshold: float
) -> Column:
    spark = documents.sparkSession
    # The model is small enough to broadcast because all its features come from a bounded sample.
    broadcast_model = spark.sparkContext.broadcast(model)
    score_udf = text_function(
        spark,
        lambda texts: broadcast_model.value.assess(texts, sentence_threshold),
        _SCORE_SCHEMA,
    )
    return score_udf(text_or_empty())
