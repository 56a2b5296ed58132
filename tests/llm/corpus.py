"""Small test corpora and single-machine reference implementations of the operators."""

import hashlib
import os
import random
import re
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from tests.support import get_dataset_dir

TOKENIZER_DIR = os.environ["TOKENIZER_DIR"]
RANKS_PATH = f"{TOKENIZER_DIR}/byte_bpe_50k.tiktoken"
TOKENIZER_PATH = f"{TOKENIZER_DIR}/byte_bpe_50k.json"

SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}

# Names that collide with the operators' own columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "score fingerprint component_id root document key bucket block spans candidates label "
    "token_ids n_tokens n_words start length offset place variant row range signature a.b"
).split()

# Synthetic texts that mimic the worst-case rows of a web crawl.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "x",
    "  two\n\nwords  ",
    "It's 3.14, isn't it?  They'll   see\n \n  <|endoftext|> more<|endoftext|>.",
    "ÀÉÎ ÇA İstanbul STRASSE straße é ́",
    "no  break  em　 wide\u0085 next\u001c \u001fsep  line᠎ end",
    "日本語のテキスト。中文文本，没有空格。 😀👍🏽 \U0001d54f﻿",
    "nul\x00byte \x00 12345 67 !!! ... --",
]

# Kana and Han range boundaries, CJK punctuation, and characters that may appear next to them.
UNSPACED_CHARACTERS = "ぁゖァヺ一龥日の、。，・」ー \n\u3000a1'."

Rows = list[tuple[int | None, str | None]]


def create_documents_df(spark: SparkSession, rows: Rows) -> DataFrame:
    """Create a DataFrame of IDs and texts, adding ``n_chars`` and all `CLASHING_COLUMNS`."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for _, text in rows], pa.int64()
        ),
    }
    extra_columns = {
        name: pa.array([name] * len(rows), pa.string()) for name in CLASHING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns))


def collect_edited_rows(edited_df: DataFrame) -> Rows:
    """Collect sorted IDs and texts from an edited `create_documents_df` DataFrame.

    Asserts that ``n_chars`` matches the text and that the other columns are unchanged.
    """
    assert edited_df.columns == ["doc_id", "text", "n_chars", *CLASHING_COLUMNS]
    rows = edited_df.collect()
    for _, text, n_chars, *extra_values in rows:
        assert n_chars == (None if text is None else len(text))
        assert extra_values == CLASHING_COLUMNS
    return sort_rows(row[:2] for row in rows)


def sort_rows(rows) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, rows), key=lambda row: [(v is None, v or type(v)()) for v in row]
    )


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ne ru ta vo zi be du"
) -> str:
    """Generate synthetic sentences. Texts with different seeds overlap only by chance."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 8 + [". ", ",\n"]) for word in words
    ).strip()


def make_edge_case_rows(long_text_words: int = 60_000) -> Rows:
    """Return `EDGE_CASE_TEXTS`, a long text, a duplicate row, and duplicate, extreme and null IDs."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_text(20, long_text_words)),
        (21, generate_text(21, 40)),
        (21, generate_text(21, 40)),
        (22, generate_text(22, 40)),
        (22, generate_text(23, 40)),
        (-5, generate_text(24, 40)),
        (2**62 + 1, generate_text(25, 40)),
        (None, generate_text(26, 40)),
        (None, generate_text(27, 40)),
    ]


def load_dataset_rows(name: str = "sf0.01") -> Rows:
    table = pq.read_table(f"{get_dataset_dir(name)}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def _load_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(TOKENIZER_PATH)


def token_ids(text: str | None) -> list[int]:
    return _load_tokenizer().encode(text or "", add_special_tokens=False).ids


def reference_simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def reference_hamming_components(fingerprints, max_distance: int = 4) -> dict:
    nodes = set(fingerprints)
    edges = (
        (a, b)
        for a in nodes
        for b in nodes
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return reference_connected_components(nodes, edges)


def reference_deduplicated_words(rows: Rows, width: int = 20) -> dict[int, list[str]]:
    """Map each unique ID to its words, dropping those covered by a previously seen window."""
    seen_windows, words_by_id = set(), {}
    for doc_id, text in sorted(rows):
        words, duplicate_positions = split_words(text), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen_windows:
                duplicate_positions.update(range(start, start + width))
            seen_windows.add(window)
        words_by_id[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]
    return words_by_id
