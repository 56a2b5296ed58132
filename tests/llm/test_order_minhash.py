import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from loadloom.llm import jobs
from loadloom.llm.order_minhash import CHARACTERS, OrderMinHash, fingerprint_documents
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import get_dataset_dir, get_physical_plan, collect_tuples


def estimate_similarities(
    spark, sketch: OrderMinHash, pairs: list[tuple[str, str]]
) -> list[float]:
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    similarity = sketch.likeness(
        sketch.signature(F.col("one")), sketch.signature(F.col("other"))
    )
    return [value for (value,) in pairs_df.select(similarity).collect()]


def reference_similarity(
    left: list[str], right: list[str], trials: int = 1000
) -> float:
    """Estimate Order MinHash similarity by definition, with an independent permutation per trial."""

    def index_kmers(words):
        counts = Counter()
        return [
            (kmer, counts.update([kmer]) or counts[kmer]) for kmer in pairwise(words)
        ]

    rng = random.Random(0)
    sequences = [index_kmers(left), index_kmers(right)]
    n_matches = 0
    for _ in range(trials):
        rank = {kmer: rng.random() for seq in sequences for kmer in seq}
        first, second = (
            sorted(sorted(seq, key=rank.get)[:2], key=seq.index) for seq in sequences
        )
        n_matches += first == second
    return (n_matches / trials) ** 0.5


def test_edge_case_signatures_match_iff_words_match(spark):
    rows = make_edge_case_rows() + [
        (30, "two words"),
        (31, "words two"),
        (32, "la " * 200_000),
    ]
    actual = collect_tuples(fingerprint_documents(create_documents_df(spark, rows)))
    assert [doc_id for doc_id, _ in actual] == [doc_id for doc_id, _ in rows]
    pairs = {
        (tuple(split_words(r[1])), tuple(a[1]))
        for r, a in zip(rows, actual, strict=True)
    }
    assert (
        len(pairs)
        == len({words for words, _ in pairs})
        == len({sig for _, sig in pairs})
    )
    assert {len(signature) for _, signature in actual} == {64}


def test_similarity_decreases_with_edits_and_matches_reference(spark):
    words = split_words(generate_text(1, 600, "ka lo mi"))
    rng = random.Random(1)
    variants = [
        [
            f"new{i}" if rng.random() < edit_rate else word
            for i, word in enumerate(words)
        ]
        for edit_rate in (0, 0.02, 0.08, 0.2, 1)
    ]
    pairs = [(" ".join(words), " ".join(variant)) for variant in variants]
    actual = estimate_similarities(spark, OrderMinHash(size=512), pairs)
    assert actual == pytest.approx(
        [reference_similarity(words, variant) for variant in variants], abs=0.1
    )
    assert actual == sorted(actual, reverse=True) and (actual[0], actual[-1]) == (1, 0)


def test_similarity_is_sensitive_to_kmer_order_and_multiplicity(spark):
    first = generate_text(2, 1000)
    second = generate_text(3, 1000)
    swapped_similarity, doubled_similarity = estimate_similarities(
        spark,
        OrderMinHash(size=512),
        [(f"{first} {second}", f"{second} {first}"), (first, f"{first} {first}")],
    )
    assert swapped_similarity**2 == pytest.approx(1 / 2, abs=0.08)
    assert doubled_similarity**2 == pytest.approx(1 / 4, abs=0.08)


def test_supports_character_tokens(spark):
    dna = "".join(random.Random(4).choices("ACGT", k=3000))
    sketch = OrderMinHash(kmer_tokens=10, token_pattern=CHARACTERS)
    edited_score, unrelated_score = estimate_similarities(
        spark, sketch, [(dna, dna[:900] + dna[905:]), (dna, "ACGT")]
    )
    assert edited_score > 0.85 and unrelated_score == 0


def test_empty_input_returns_no_rows(spark):
    assert fingerprint_documents(create_documents_df(spark, [])).collect() == []


def test_report_plan_has_no_python_udfs_or_shuffles(spark):
    report_df = jobs.document_fingerprints(spark, get_dataset_dir("sf0.001"))
    assert {len(fingerprint) for _, fingerprint in collect_tuples(report_df)} == {
        8 * 64
    }
    plan = get_physical_plan(report_df)
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    assert plan.count("regexp_extract_all") == 1
