"""Report jobs that run each corpus operator over the full tables in a source directory.

Large outputs are replaced with digests so results are cheap to compare across runs or systems.
Tokenizer files default to those in ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.llm import (
    bpe,
    neighbours,
    packing,
    secret_scan,
    simhash,
    substrings,
    toxicity,
)
from loadloom.llm.documents import SPACE, read_corpus_table
from loadloom.llm.expressions import hex_digits
from loadloom.llm.language import LanguageModel, identify_languages
from loadloom.llm.order_minhash import fingerprint_documents, signature_text
from loadloom.llm.token_counts import count_tokens
from loadloom.llm.vocabulary import tokenizer_file

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def bpe_round_trip(
    spark: SparkSession, source_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    ranks_path = ranks_path or tokenizer_file(RANK_FILE)
    encoded = bpe.encode(read_corpus_table(spark, source_dir), ranks_path)
    ids_string = F.concat_ws(" ", F.col("token_ids").cast("array<string>"))
    return bpe.decode(encoded, ranks_path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids_string, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(
    spark: SparkSession,
    source_dir: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Compute each document's SimHash and the minimum id in its near-duplicate group."""
    documents = read_corpus_table(spark, source_dir)
    groups = simhash.near_duplicate_groups(documents, shingle_words, max_distance)
    return groups.withColumn("fingerprint", hex_digits(F.col("fingerprint"), 16))


def packed_pieces(
    spark: SparkSession,
    source_dir: str,
    tokenizer_path: str | None = None,
    sequence_length: int = packing.SEQUENCE_LENGTH,
) -> DataFrame:
    """Pack all documents into sequences and return each piece's position and checksum."""
    tokenizer_path = tokenizer_path or tokenizer_file(TOKENIZER_FILE)
    pieces = packing.pack_documents(
        read_corpus_table(spark, source_dir), tokenizer_path, sequence_length
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def embedding_neighbours(
    spark: SparkSession,
    source_dir: str,
    query_every: int = 20,
    k: int = neighbours.NEIGHBOURS,
) -> DataFrame:
    """Find the nearest neighbours of each embedding whose id is a multiple of ``query_every``."""
    vectors = read_corpus_table(spark, source_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % query_every == 0)
    return neighbours.nearest_neighbours(vectors, queries, k)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document for toxicity using a model trained without the ``held_out`` labels."""
    documents = read_corpus_table(spark, source_dir)
    held_out = _in_fold(0, of=5)
    train_labels = read_corpus_table(spark, source_dir, "labels").filter(~held_out)
    return toxicity.score_toxicity(
        documents, toxicity.fit_toxicity(documents, train_labels)
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        F.to_json("sentences").alias("sentences"),
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the ``held_out`` rows."""
    documents = read_corpus_table(spark, source_dir)
    held_out = _in_fold(2, of=4)
    return identify_languages(
        documents, LanguageModel.fit(documents.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("lang").alias("lang_pred"),
        "score",
        _format_spans(F.col("spans"), "lang").alias("spans"),
    )


def secret_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the secrets in each document, with counts and a digest of the base rule matches."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return secret_scan.find_secrets(read_corpus_table(spark, source_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(_format_spans(filter_spans(*base_kinds), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans"), "kind").alias("spans"),
    )


def token_lengths(
    spark: SparkSession,
    source_dir: str,
    tokenizer_path: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those with more than ``limit`` tokens."""
    tokenizer_path = tokenizer_path or tokenizer_file(TOKENIZER_FILE)
    counts = count_tokens(read_corpus_table(spark, source_dir), tokenizer_path)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def repeated_passages(
    spark: SparkSession, source_dir: str, window_words: int = substrings.WINDOW_WORDS
) -> DataFrame:
    """Count each document's words in duplicate passages, with a digest of the remaining text."""
    results = substrings.find_repeated_passages(
        read_corpus_table(spark, source_dir), window_words
    )
    single_spaced = F.trim(
        F.regexp_replace("kept_text", rf"{SPACE}(?:{SPACE}+|(?<! ))", " ")
    )
    return results.withColumn("kept_sha256", F.sha2(single_spaced, 256)).drop(
        "kept_text"
    )


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute a similarity-preserving Order MinHash fingerprint for each document."""
    signatures = fingerprint_documents(read_corpus_table(spark, source_dir))
    return signatures.select(
        "doc_id", signature_text(F.col("signature")).alias("fingerprint")
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check fold membership by id hash, stable as the corpus grows. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _format_spans(spans: Column, label_field: str) -> Column:
    def format_span(span: Column) -> Column:
        return F.concat_ws(":", span[label_field], span["start"], span["end"])

    return F.array_join(F.transform(spans, format_span), ",")


JOBS = {
    job.__name__: job
    for job in (
        toxicity_scores,
        document_languages,
        near_duplicates,
        repeated_passages,
        document_fingerprints,
        secret_findings,
        embedding_neighbours,
        token_lengths,
        bpe_round_trip,
        packed_pieces,
    )
}
