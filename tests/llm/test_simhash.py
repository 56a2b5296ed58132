import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from loadloom.llm import jobs, simhash
from loadloom.llm.groups import connected_components
from tests.llm.corpus import (
    SMALL_BATCH_CONF,
    reference_hamming_components,
    create_documents_df,
    collect_edited_rows,
    load_dataset_rows,
    sort_rows,
    make_edge_case_rows,
    reference_connected_components,
    reference_simhash,
    generate_text,
)
from tests.support import NO_BROADCAST_CONF, get_dataset_dir, settings, collect_tuples


def reference_duplicate_groups(rows) -> list[tuple]:
    """Return each row's ID, fingerprint and its component's minimum ID by comparing all pairs."""
    hashed_rows = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    roots = reference_hamming_components(fingerprint for _, fingerprint in hashed_rows)
    min_id_by_root = {
        roots[fingerprint]: doc_id
        for doc_id, fingerprint in reversed(sort_rows(hashed_rows))
    }
    return [
        (doc_id, fingerprint, min_id_by_root[roots[fingerprint]])
        for doc_id, fingerprint in hashed_rows
    ]


def make_rows_with_duplicates():
    original = generate_text(1, 1500)
    near_duplicates = [(200 + i, f"{original} note {i}") for i in range(20)]
    return [
        *make_edge_case_rows(40_000),
        (101, original),
        (100, original.upper()),
        (None, original),
        *near_duplicates,
    ]


def test_groups_match_all_pairs_reference(spark):
    rows = make_rows_with_duplicates()
    with settings(spark, NO_BROADCAST_CONF):
        groups = collect_tuples(
            simhash.near_duplicate_groups(create_documents_df(spark, rows))
        )
    actual = [
        (doc_id, fingerprint % 2**64, min_id) for doc_id, fingerprint, min_id in groups
    ]
    assert sort_rows(actual) == sort_rows(reference_duplicate_groups(rows))
    assert len({fingerprint for _, fingerprint, min_id in actual if min_id == 100}) > 1


def test_deduplication_keeps_one_row_per_group(spark):
    rows = make_rows_with_duplicates()
    rows_with_groups = zip(rows, reference_duplicate_groups(rows), strict=True)
    expected = {
        row for row, (doc_id, _, min_id) in rows_with_groups if doc_id == min_id
    }
    assert collect_edited_rows(
        simhash.drop_near_duplicates(create_documents_df(spark, rows))
    ) == sort_rows(expected)


def test_masks_cover_all_four_bit_differences():
    bit_positions = np.array(list(combinations(range(64), 4)), np.uint64)
    differences = np.bitwise_or.reduce(np.uint64(1) << bit_positions, axis=1)
    masks = simhash.covering_masks(4)
    assert np.logical_or.reduce([differences & mask == 0 for mask in masks]).all()
    assert len(masks) == 31 and min(mask.bit_count() for mask in masks) >= 32


@pytest.mark.parametrize("distance", range(9))
def test_masks_cover_requested_hamming_distance(distance):
    rng = random.Random(distance)
    masks = simhash.covering_masks(distance)
    for _ in range(300):
        difference = sum(1 << bit for bit in rng.sample(range(64), distance))
        assert any(difference & mask == 0 for mask in masks)
    assert min(mask.bit_count() for mask in masks) >= 16


@pytest.mark.parametrize("block_size", [1, 4, 40, 1000])
def test_skewed_buckets_preserve_connected_components(spark, block_size):
    rng = random.Random(3)
    mask = simhash.covering_masks(4)[0]
    skewed_bucket = {
        rng.getrandbits(64) & rng.getrandbits(64) & ~mask for _ in range(400)
    }
    fingerprints = [fingerprint - 2**63 for fingerprint in skewed_bucket]
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    with settings(spark, {key: "100" for key in SMALL_BATCH_CONF}):
        edges = collect_tuples(
            simhash.find_near_duplicate_edges(fingerprints_df, 4, block_size)
        )
    expected = reference_hamming_components(fingerprints)
    assert reference_connected_components(fingerprints, edges) == expected
    assert 20 < len(set(expected.values())) < 380


def test_row_replication_is_linear_in_skewed_bucket_size(spark, monkeypatch):
    monkeypatch.setattr(simhash, "map_batches", lambda tiles_df, *_: tiles_df)
    free_bits = ~simhash.covering_masks(4)[0] % 2**63
    skewed_df = spark.range(20_000).selectExpr(
        f"xxhash64(id) & {free_bits} AS fingerprint"
    )
    tile_sizes_df = (
        simhash.find_near_duplicate_edges(skewed_df.distinct(), 4, block_size=16)
        .groupBy("tile")
        .count()
    )
    total_rows, max_tile_size = tile_sizes_df.selectExpr(
        "sum(count)", "max(count)"
    ).first()
    assert total_rows < 70 * 20_000 and max_tile_size < 80


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = random.Random(4).sample(range(-100, 100), 200)
    edges = [
        *pairwise(chain),
        *((5000, leaf) for leaf in range(1000, 3000)),
        (7001, 7000),
    ]
    edges_df = spark.createDataFrame(
        [(max(e), min(e)) for e in edges], "node long, root long"
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = collect_tuples(connected_components(edges_df))
    assert sorted(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_report_formats_fingerprints_as_hex(spark):
    groups = reference_duplicate_groups(load_dataset_rows())
    expected = [
        (doc_id, f"{fingerprint:016x}", min_id)
        for doc_id, fingerprint, min_id in groups
    ]
    assert collect_tuples(
        jobs.near_duplicates(spark, get_dataset_dir("sf0.01")), "doc_id"
    ) == sorted(expected)
