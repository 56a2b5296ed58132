"""Preprocess raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the source directory. All
stages except the last preserve their input columns. Null and empty texts are treated as clean and
as near-duplicates of each other, so only one is retained. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from loadloom.llm import packing, secret_scan, simhash, substrings, toxicity
from loadloom.llm.documents import read_corpus_table
from loadloom.llm.jobs import TOKENIZER_FILE
from loadloom.llm.vocabulary import tokenizer_file
from loadloom.workspace import get_job_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled corpus in ``sf_dir``."""
    model = toxicity.fit_toxicity(
        read_corpus_table(spark, sf_dir), read_corpus_table(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (Hamming distance <= 4), keeping the first document per group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages of 20+ words, dropping fully duplicated documents."""
    return substrings.remove_repeated_passages(docs, window_words=20)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the document text with a placeholder."""
    return secret_scan.redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into full-length sequences and return the segments with their token IDs."""
    return packing.pack_documents(docs, tokenizer_file(TOKENIZER_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("secret_scans", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    Tables are written under ``output_dir``, where they must not already exist, or under the shared
    directory by default.
    """
    job_dir = get_job_dir(spark, output_dir, "corpus_pipeline")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{job_dir}/{name}")
        docs = spark.read.parquet(f"{job_dir}/{name}")
    return docs
