from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from loadloom.llm import jobs, tokenizing
from loadloom.llm.token_counts import count_tokens
from loadloom.llm.workers import balanced_slices
from tests.llm.corpus import (
    TOKENIZER_DIR,
    TOKENIZER_PATH,
    UNSPACED_CHARACTERS,
    create_documents_df,
    load_dataset_rows,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    token_ids,
)
from tests.support import get_dataset_dir, get_physical_plan, collect_tuples

FRAGMENTS = [*" \n\t \u0085 　\x1c'stre1.,(/é×日😀", "<|endoftext|>", "  ", "'ll"]


@cache
def encoder() -> tokenizing.PieceEncoder:
    return tokenizing.from_json(Path(TOKENIZER_PATH).read_bytes())


def encode(texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder().encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


def test_edge_case_token_counts_match_reference_tokenizer(spark):
    rows = make_edge_case_rows()
    actual_df = count_tokens(
        create_documents_df(spark, rows), TOKENIZER_PATH, batch_bytes=100
    )
    assert sort_rows(collect_tuples(actual_df)) == sort_rows(
        (doc_id, len((text or "").encode()), len(token_ids(text)))
        for doc_id, text in rows
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_other_tokenizer_types_encode_unsplit_texts(spark, name):
    path = f"{TOKENIZER_DIR}/{name}"
    rows = make_edge_case_rows(500)
    texts = [text or "" for _, text in rows]
    if name.endswith(".model"):
        encoded = SentencePieceProcessor(model_file=path).encode(texts)
    else:
        encoded = Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    actual = count_tokens(create_documents_df(spark, rows).coalesce(1), path).collect()
    assert [row.n_tokens for row in actual] == [len(ids) for ids in encoded]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), max_size=4)
)
def test_splitting_text_preserves_token_ids(texts):
    assert encode(texts) == [token_ids(text) for text in texts]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.text(UNSPACED_CHARACTERS, max_size=20), max_size=4))
def test_splitting_chinese_and_japanese_preserves_token_ids(texts):
    assert encode(texts) == [token_ids(text) for text in texts]


@pytest.mark.parametrize("clause", ["没有空格，", "テキストです。", "「はい」\n"])
def test_long_text_without_spaces_splits_at_clause_boundaries(clause):
    text_bytes = np.frombuffer(clause.encode() * 1000, np.uint8)
    assert len(tokenizing.safe_boundaries(text_bytes)) == 1000


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 2000)
    for seed in range(6):
        text = generate_text(seed, 400)
        assert encode([text]) == [token_ids(text)]


def test_batches_are_balanced_by_bytes_and_preserve_all_texts():
    texts = pa.array(["x" * 9] * 100 + ["y" * 5000] + [""] * 50 + ["z" * 99] * 30)
    batches = [
        texts[batch_slice].to_pylist() for batch_slice in balanced_slices(texts, 1000)
    ]
    assert sum(batches, []) == texts.to_pylist()
    assert all(sum(map(len, batch[:-1])) <= 1000 for batch in batches)


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(create_documents_df(spark, []), TOKENIZER_PATH).collect() == []


def test_report_flags_long_documents_without_shuffle(spark):
    counts = [
        (doc_id, len(text.encode()), len(token_ids(text)))
        for doc_id, text in load_dataset_rows()
    ]
    report_df = jobs.token_lengths(spark, get_dataset_dir("sf0.01"))
    assert sort_rows(collect_tuples(report_df)) == sort_rows(
        (*row, row[2] > 512) for row in counts
    )
    assert "Exchange" not in get_physical_plan(report_df)
