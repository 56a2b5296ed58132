"""Exact substring deduplication across a corpus, using super-k-mer partitioning."""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.functions import all_of
from loadloom.llm import super_kmers
from loadloom.llm.documents import (
    SPACE,
    WORD,
    document_key,
    text_or_empty,
    temp_column_name,
    with_text,
)
from loadloom.llm.expressions import gaps, let
from loadloom.llm.word_code import MAX_CHUNKS, WordCode
from loadloom.llm.workers import map_batches
from loadloom.session import temporary_settings
from loadloom.workspace import materialize, run_concurrently, get_task_count

WINDOW_WORDS = 20
BUCKET_WINDOWS = 20_000
# Roughly the number of windows in 100 MB of prose.
TASK_WINDOWS = 1 << 24

# These limits cap the broadcast routing table at about 20 MB. Words over the limits are not
# dictionary-encoded, and minimisers over the limit keep a single, unsplit bucket.
MAX_CODED_WORDS = 1 << 18
MAX_CODED_WORD_BYTES = 40
MAX_CROWDED_MINIMISERS = 1 << 19

_WHILE_FINDING_SPANS = {
    # Delete the super-k-mer shuffle files once the spans are materialized, to free disk for texts.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A task's shuffle output depends on which texts share a batch. If a retried task receives its
    # texts in a different order, all buckets must be read again.
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}


def find_repeated_passages(
    documents: DataFrame,
    window_words: int = WINDOW_WORDS,
    bucket_windows: int = BUCKET_WINDOWS,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed`` and the deduplicated ``kept_text`` per row.

    A word is removed if it lies in a window of ``window_words`` words that exactly matches a window
    starting earlier, either in a document with a smaller id or in the same document. Windows are
    compared on the original input, before any removal. Kept words retain their trailing whitespace.

    A minimiser with more than ``bucket_windows`` windows is split by window content, which does not
    affect the result. Null texts are treated as empty, and texts shorter than a window are
    unchanged. Rows with the same id and text count as one document and get the same result.
    Different texts with the same id are ordered by hash, and null ids sort last.
    """
    spans_col = temp_column_name()
    spans = F.col(spans_col)
    n_words = F.regexp_count(text_or_empty(), F.lit(WORD))
    n_kept = F.aggregate(
        gaps(spans, F.col("n_words")),
        F.lit(0),
        lambda acc, gap: acc + gap["end"] - gap["start"],
    )
    return (
        _with_repeated_spans(documents, window_words, bucket_windows, spans_col)
        .select("doc_id", "text", spans, n_words.alias("n_words"))
        .select(
            "doc_id",
            F.col("n_words").cast("long"),
            F.nvl2(spans, F.col("n_words") - n_kept, F.lit(0))
            .cast("long")
            .alias("n_removed"),
            F.coalesce(_remove_spans(spans), text_or_empty()).alias("kept_text"),
        )
    )


def remove_repeated_passages(
    documents: DataFrame,
    window_words: int = WINDOW_WORDS,
    bucket_windows: int = BUCKET_WINDOWS,
) -> DataFrame:
    """Remove the passages found by `find_repeated_passages` and drop rows that lose every word.

    Rows without repeated passages are unchanged, including rows that had no words to begin with.
    """
    spans_col = temp_column_name()
    with_spans = _with_repeated_spans(
        documents, window_words, bucket_windows, spans_col
    )
    n_words = F.regexp_count("text", F.lit(WORD))
    has_words_left = F.exists(
        gaps(F.col(spans_col), n_words), lambda gap: gap["start"] < gap["end"]
    )
    filtered = with_spans.filter(F.col(spans_col).isNull() | has_words_left)
    return with_text(filtered, _remove_spans(F.col(spans_col))).drop(spans_col)


def _with_repeated_spans(
    documents: DataFrame, width: int, bucket_windows: int, spans_col: str
) -> DataFrame:
    """Add a column of sorted word spans covered by repeated windows, or null if there are none."""
    if width < 1:
        raise ValueError("window_words must be at least 1")
    spark = documents.sparkSession
    texts = documents.select(
        document_key().alias("document"), text_or_empty().alias("text")
    )
    routing, n_windows = _plan_routing(texts, width, bucket_windows)
    broadcast_routing = spark.sparkContext.broadcast(routing)
    span_schema = "place long, variant long, start int, end int"
    kmers_df = map_batches(
        texts,
        lambda batches: super_kmers.split_into_super_kmers(
            batches, width, broadcast_routing.value
        ),
        f"bucket int, packed binary, {span_schema}",
    )
    # Super-k-mers overlap, so they are about twice the size of the source texts.
    n_tasks = 2 * get_task_count(spark, n_windows, TASK_WINDOWS)
    buckets = kmers_df.repartition(n_tasks, "bucket").sortWithinPartitions("bucket")
    spans = map_batches(
        buckets, partial(super_kmers.find_repeats, width=width), span_schema
    )

    key_col = temp_column_name()
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "end"))).alias(
        spans_col
    )
    by_document = spans.groupBy(F.struct("place", "variant").alias(key_col))
    with temporary_settings(spark, _WHILE_FINDING_SPANS):
        doc_spans = materialize(by_document.agg(sorted_spans))
    return (
        documents.withColumn(key_col, document_key())
        .join(doc_spans, key_col, "left")
        .drop(key_col)
    )


def _plan_routing(
    texts: DataFrame, width: int, bucket_windows: int
) -> tuple[super_kmers.Routing, int]:
    """Build the word encoding, detect skewed minimisers and count the windows in a single pass."""
    batch_counts = map_batches(
        texts.select("text"),
        partial(super_kmers.count_recurring, width=width),
        "word binary, chunk long, minimiser int, count long",
    )
    group_cols = ("word", "chunk", "minimiser")
    totals = materialize(
        batch_counts.groupBy(*group_cols).agg(F.sum("count").alias("count"))
    )
    short_words = totals.filter(F.length("word") <= MAX_CODED_WORD_BYTES)
    skewed_keys = totals.filter(F.col("count") > bucket_windows)
    window_count_df = totals.filter(all_of(map(F.isnull, group_cols))).agg(
        F.sum("count")
    )
    words, chunks, minimisers, (n_windows,) = run_concurrently(
        texts.sparkSession,
        partial(_most_frequent, short_words, "word", MAX_CODED_WORDS),
        partial(_most_frequent, totals, "chunk", MAX_CHUNKS),
        partial(_most_frequent, skewed_keys, "minimiser", MAX_CROWDED_MINIMISERS),
        window_count_df.first,
    )
    return super_kmers.Routing(WordCode(words, chunks), minimisers), n_windows or 0


def _most_frequent(totals: DataFrame, column: str, limit: int) -> pa.Array:
    """Return the top ``limit`` values of ``column`` in descending order of ``count``.

    A log2 histogram of the counts filters out rare values first. Otherwise every partition would
    send up to ``limit`` rows.
    """
    totals = totals.filter(F.isnotnull(column))
    count_bin = F.floor(F.log2("count"))
    min_bin, n_candidates = 0, 0
    for min_bin, n_values in sorted(
        totals.groupBy(count_bin).count().collect(), reverse=True
    ):
        n_candidates += n_values
        if n_candidates >= limit:
            break
    top = (
        totals.filter(count_bin >= min_bin)
        .orderBy(F.desc("count"), column)
        .limit(limit)
    )
    return top.select(column).toArrow()[column].combine_chunks()


def _remove_spans(spans: Column) -> Column:
    """Return the text with the words in ``spans`` removed, or null if ``spans`` is null."""

    def join_remaining_words(words: Column) -> Column:
        segments = F.transform(
            gaps(spans, F.size(words)),
            lambda gap: F.slice(words, gap["start"] + 1, gap["end"] - gap["start"]),
        )
        return F.rtrim(F.array_join(F.flatten(segments), ""), F.lit(" \t\n\v\f\r"))

    words_with_whitespace = F.regexp_extract_all("text", F.lit(f"{WORD}{SPACE}*"), 0)
    return F.when(spans.isNotNull(), let(words_with_whitespace, join_remaining_words))
