"""Per-document token counts."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.llm.documents import text_or_empty
from loadloom.llm.tokenizing import BATCH_BYTES, load_encoder
from loadloom.llm.vocabulary import Vocabulary
from loadloom.llm.workers import text_function


def count_tokens(
    documents: DataFrame, tokenizer_path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Return ``doc_id``, the UTF-8 text size ``n_bytes`` and ``n_tokens`` for each row.

    ``tokenizer_path`` is a Hugging Face tokenizers ``.json`` or a SentencePiece ``.model`` file. No
    special tokens are added, and there is no padding or truncation. Special token strings within a
    text follow the library's default handling. Workers process texts in batches of about
    ``batch_bytes`` and return only the counts. Long texts are split at safe boundaries for
    byte-level tokenizers. Other tokenizers receive whole texts, since no split is known to be safe
    for them. No shuffle is required.

    Null texts are treated as empty. Rows are processed independently, so null ids and duplicate
    rows are preserved.
    """
    spark = documents.sparkSession
    vocabulary = Vocabulary(spark, tokenizer_path)
    count_udf = text_function(
        spark,
        lambda texts: pa.array(load_encoder(vocabulary).count(texts)),
        "long",
        batch_bytes,
    )
    return documents.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        count_udf(text_or_empty()).alias("n_tokens"),
    )
