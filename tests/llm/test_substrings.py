import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from loadloom.llm import jobs, substrings, super_kmers
from loadloom.llm.substrings import find_repeated_passages, remove_repeated_passages
from loadloom.llm.word_code import WordCode, split_into_chunks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SMALL_BATCH_CONF,
    create_documents_df,
    collect_edited_rows,
    load_dataset_rows,
    sort_rows,
    make_edge_case_rows,
    reference_deduplicated_words,
    generate_text,
    sha256,
    split_words,
)
from tests.support import NO_BROADCAST_CONF, get_dataset_dir, settings, collect_tuples


def assert_matches_reference(spark, rows, width: int, **options) -> None:
    expected_words = reference_deduplicated_words(rows, width)
    actual_df = find_repeated_passages(
        create_documents_df(spark, rows).repartition(3), width, **options
    )
    assert [
        (*row[:3], split_words(row[3])) for row in collect_tuples(actual_df, "doc_id")
    ] == [
        (
            doc_id,
            len(split_words(text)),
            len(split_words(text)) - len(expected_words[doc_id]),
            expected_words[doc_id],
        )
        for doc_id, text in sorted(rows)
    ]


def scattered(
    texts: list[str], hot_buckets=(), batch_rows: int | None = None
) -> list[dict]:
    """Return the super-k-mer rows one task shuffles, excluding spans it resolves locally."""
    ids = [{"place": i, "variant": 0} for i in range(len(texts))]
    word_code = WordCode(pa.array([], pa.binary()), pa.array([], pa.int64()))
    routing = super_kmers.Routing(word_code, pa.array(hot_buckets, pa.int64()))
    batches = pa.table({"document": ids, "text": texts}).to_batches(batch_rows)
    output_batches = map(
        pa.record_batch, super_kmers.split_into_super_kmers(batches, 20, routing)
    )
    return [
        row for batch in output_batches for row in batch.to_pylist() if row["packed"]
    ]


@pytest.mark.parametrize(
    ("width", "bucket_windows"), [(1, 10), (3, 10**6), (6, 10), (20, 25)]
)
def test_small_vocabulary_deduplication_matches_reference(spark, width, bucket_windows):
    rng = random.Random(width)
    words = ["a", "A", "é", "ab", "\x00"]
    phrases = [rng.choices(words, k=rng.randint(1, 25)) for _ in range(9)]
    rows = [
        (doc_id, rng.choice(" \n\t").join(sum(rng.choices(phrases, k=doc_id % 6), [])))
        for doc_id in rng.sample(range(-50, 500), 80)
    ]
    with settings(spark, SMALL_BATCH_CONF | NO_BROADCAST_CONF):
        assert_matches_reference(spark, rows, width, bucket_windows=bucket_windows)


def test_handles_out_of_vocabulary_words_in_long_periodic_and_edge_case_texts(
    spark, monkeypatch
):
    monkeypatch.setattr(substrings, "MAX_CODED_WORDS", 200)
    long_text = generate_text(1, 60_000)
    edge_case_text = " ".join(filter(None, EDGE_CASE_TEXTS))
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"new {long_text[1000:200_000]} end",
        "la " * 50_000,
        edge_case_text,
        edge_case_text,
    ]
    assert_matches_reference(spark, list(enumerate(texts)), 20)


def test_removes_repeated_passages_and_preserves_other_rows(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    passage_prefix = passage.removesuffix(" w19")
    unchanged_rows = [
        *make_edge_case_rows(),
        (100, f" {passage} "),
        (104, f"{passage_prefix} W19"),
    ]
    rows_with_repeats = [
        (101, f"One.\n\n{passage}\nTwo.\tThree {passage}"),
        (102, passage.replace(" ", "\n")),
        (103, f"{passage} last"),
        (103, f"{passage} last"),
        (None, f"no id {passage}"),
    ]
    edited_rows = [
        (101, "One.\n\nTwo.\tThree"),
        (103, "last"),
        (103, "last"),
        (None, "no id"),
    ]
    actual_df = remove_repeated_passages(
        create_documents_df(spark, [*rows_with_repeats, *unchanged_rows])
    )
    assert collect_edited_rows(actual_df) == sort_rows([*unchanged_rows, *edited_rows])


def test_windows_are_grouped_and_deduplicated_before_shuffle():
    text = generate_text(2, 5000)
    assert 400 < len(scattered([text])) < 700
    assert scattered([text] * 30) == scattered([text])


def test_passage_repeated_across_batches_is_shuffled_once_per_task():
    text = generate_text(3, 100)
    hot_buckets = [row["bucket"] for row in scattered([text])]
    assert scattered([text] * 30, hot_buckets, batch_rows=1) == scattered(
        [text], hot_buckets
    )


def test_hot_minimizer_is_distributed_across_buckets():
    texts = [
        f"{generate_text(n, 30)} {generate_text(0, 15)} {generate_text(-n, 30)}"
        for n in range(1000, 1300)
    ]

    def find_hot_buckets(rows):
        buckets, sizes = np.unique([row["bucket"] for row in rows], return_counts=True)
        return buckets[sizes > 50]

    hot_buckets = find_hot_buckets(scattered(texts))
    assert len(hot_buckets) and not len(find_hot_buckets(scattered(texts, hot_buckets)))


def test_word_encoding_is_lossless_and_self_delimiting():
    frequent_words = pa.array([b"w%d" % i for i in range(20_000)], pa.large_binary())
    fragments = (b"", b"\x00", b"\x01\x02", b"rare", "é".encode(), "😀".encode())
    rare_words = pa.array(
        {b"".join(parts) for parts in product(fragments, repeat=4)}, pa.large_binary()
    )
    known_chunks = pa.array(np.unique(split_into_chunks(rare_words)[0])[::2])
    codes = (
        WordCode(frequent_words, known_chunks)
        .encode(pa.concat_arrays([rare_words, frequent_words]))
        .to_pylist()
    )
    assert len(set(codes)) == len(codes)
    assert all(code[-1] >= 0x80 and code[:-1].isascii() for code in codes)


def test_empty_input_returns_no_rows(spark):
    assert find_repeated_passages(create_documents_df(spark, [])).collect() == []


def test_report_hashes_deduplicated_words(spark):
    rows = load_dataset_rows()
    expected_words = reference_deduplicated_words(rows)
    word_counts = [(doc_id, len(split_words(text))) for doc_id, text in sorted(rows)]
    assert collect_tuples(
        jobs.repeated_passages(spark, get_dataset_dir("sf0.01")), "doc_id"
    ) == [
        (
            doc_id,
            n,
            n - len(expected_words[doc_id]),
            sha256(" ".join(expected_words[doc_id])),
        )
        for doc_id, n in word_counts
    ]
