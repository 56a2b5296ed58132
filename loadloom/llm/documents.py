"""Corpus table reader and document helpers shared by all operators."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.operators.columns import require_columns
from loadloom.session import configure

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

# Sentinel position that sorts documents with a null id last.
MAX_POSITION = 2**63 - 1

_REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "toxic"),
    "embeddings": ("vec_id", "embedding"),
}


def read_corpus_table(
    spark: SparkSession, source_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``labels`` or ``embeddings`` from a directory of Parquet tables."""
    df = configure(spark).read.parquet(f"{source_dir}/{table_name}.parquet")
    return require_columns(df, _REQUIRED_COLUMNS[table_name], table_name)


def text_or_empty() -> Column:
    """Return ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def document_key() -> Column:
    """Build a non-null key that identifies and sorts documents by id, then by text hash.

    Rows with the same key are duplicates of the same document.
    """
    return F.struct(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_POSITION)).alias("place"),
        F.xxhash64("text").alias("variant"),
    )


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def with_text(documents: DataFrame, new_text: Column) -> DataFrame:
    """Replace ``text`` where ``new_text`` is not null, and update ``n_chars`` if present."""
    temp_col = temp_column_name()
    updates = {"text": F.coalesce(temp_col, "text")}
    if "n_chars" in documents.columns:
        length = F.length(temp_col).cast(documents.schema["n_chars"].dataType)
        updates["n_chars"] = F.coalesce(length, "n_chars")
    return documents.withColumn(temp_col, new_text).withColumns(updates).drop(temp_col)
