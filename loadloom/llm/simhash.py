"""Near-duplicate detection with SimHash and covering LSH, which has no false negatives."""

from collections.abc import Iterator
from functools import partial
from itertools import count, cycle, islice, repeat
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from loadloom.llm.documents import (
    MAX_POSITION,
    document_key,
    text_or_empty,
    temp_column_name,
)
from loadloom.llm.groups import (
    connected_components,
    salted_left_join,
    with_group_minimum,
)
from loadloom.llm.workers import Batches, map_batches, text_function, rebatch_by_key
from loadloom.operators.columns import union_by_name
from loadloom.workspace import materialize_for_join, materialize, get_task_count

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCK_SIZE = 256
SEED = 42
# Target number of bucket rows generated or sorted per task. A fingerprint has one row per mask.
TASK_MEMBERS = 1 << 22

_SHINGLES_AT_ONCE = 1 << 15


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and the ``component_id`` for each row.

    Documents are connected if the Hamming distance between their `simhash` values is at most
    ``max_distance``. Each group is a connected component, identified by its minimum id, or null if
    all its ids are null. Null and empty texts have fingerprint zero and are matched normally.
    Duplicate rows are preserved, and rows that share an id are each grouped by their own text.
    """
    grouped = materialize(_with_component_roots(documents, shingle_words, max_distance))
    return with_group_minimum(grouped, "root", "document", "first").select(
        "doc_id",
        "fingerprint",
        F.nullif("first.place", F.lit(MAX_POSITION)).alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row with the minimum id from each group in `near_duplicate_groups`."""
    key_col = temp_column_name()
    grouped = _with_component_roots(documents, shingle_words, max_distance)
    min_keys = (
        grouped.groupBy("root").agg(F.min("document").alias(key_col)).select(key_col)
    )
    deduplicated = documents.withColumn(key_col, document_key()).dropDuplicates(
        [key_col]
    )
    return deduplicated.join(min_keys, key_col).drop(key_col)


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a text from the XXH64 hashes of its word shingles.

    A bit is set if it is set in more than half of the hashes. ASCII letters are lowercased and
    words are split on ASCII whitespace. Every occurrence of a shingle counts, and a text shorter
    than a shingle is treated as a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = zip(
        *(islice(words, offset, None) for offset in range(width)), strict=False
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little")


def covering_masks(max_distance: int, seed: int = 0) -> list[int]:
    """Generate masks such that any ``max_distance`` bits are all excluded by at least one mask.

    Uses the construction from Pagh (2016). Each bit is assigned a vector over GF(2) of dimension
    ``max_distance + 1``. Each non-zero vector defines a mask of about 32 bits: those whose vectors
    are not orthogonal to it. The vectors of the differing bits cannot span the space, so some
    vector is orthogonal to all of them.
    """
    if not 0 <= max_distance <= 8:
        raise ValueError(
            "max_distance must be from 0 to 8; the tables double with each bit"
        )
    vectors = range(1, 2 ** (max_distance + 1))
    # Assign vectors round-robin instead of sampling independently, so no mask gets too few bits.
    rng = Random(seed)
    bit_vectors = rng.sample(
        list(islice(cycle(rng.sample(vectors, len(vectors))), 64)), 64
    )
    return [
        sum(
            (bit_vec & vector).bit_count() % 2 << bit
            for bit, bit_vec in enumerate(bit_vectors)
        )
        for vector in vectors
    ]


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``(node, root)`` edges between distinct fingerprints in the same near-duplicate group.

    The edges yield the same connected components as all pairs within ``max_distance`` would.

    Each fingerprint is assigned to one bucket per mask. A moderately large bucket is
    hash-partitioned into blocks, and each pair of blocks forms a tile. A larger bucket is split
    again with additional masks, which halves the number of bits its members can differ in. Tasks
    therefore compare within groups of bounded size, no bucket has quadratic cost, and a spanning
    forest is emitted instead of all pairs.
    """
    tile_dfs = []
    pending = fingerprints.withColumn("mask", F.lit(0))
    for seed in count():
        masks = covering_masks(max_distance, seed)
        members = _explode_buckets(pending, masks)
        sizes = members.groupBy("bucket").agg(
            F.ceil(F.count("*") / block_size).alias("blocks")
        )
        large_buckets = materialize_for_join(sizes.filter("blocks > 2"))
        members = members.join(large_buckets, "bucket", "left")
        # Tiling replicates each row once per other block; rebucketing replicates it once per mask.
        needs_rebucketing = F.coalesce("blocks", F.lit(1)) - 1 > len(masks)
        tile_dfs.append(_explode_tiles(members.filter(~needs_rebucketing)))
        if large_buckets.filter(needs_rebucketing).count() == 0:
            break
        pending = members.filter(needs_rebucketing).select("fingerprint", "mask")
        pending = materialize(pending.distinct())

    tiles = union_by_name(tile_dfs).repartition(
        _search_task_count(fingerprints, max_distance), "tile"
    )
    return map_batches(
        tiles.sortWithinPartitions("tile"),
        partial(_spanning_edges, max_distance=max_distance),
        "node long, root long",
    )


def _search_task_count(fingerprints: DataFrame, max_distance: int) -> int:
    n_members = fingerprints.count() * len(covering_masks(max_distance))
    return get_task_count(fingerprints.sparkSession, n_members, TASK_MEMBERS)


def _explode_buckets(members: DataFrame, masks: list[int]) -> DataFrame:
    """Replicate each row per mask, OR that mask into its ``mask``, and compute its ``bucket``."""
    signed_masks = F.lit(np.array(masks, np.uint64).view(np.int64).tolist()).cast(
        "array<long>"
    )
    return (
        members.withColumn("added", F.explode(signed_masks))
        .select("fingerprint", F.col("mask").bitwiseOR(F.col("added")).alias("mask"))
        .withColumn(
            "bucket", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
        )
    )


def _explode_tiles(members: DataFrame) -> DataFrame:
    """Emit each row once per other block in its bucket, or just once if ``blocks`` is null."""
    block = F.pmod(F.xxhash64("fingerprint"), "blocks")
    other_block = F.pmod(block + F.col("step"), "blocks")
    tile = F.xxhash64(
        "bucket", F.least(block, other_block), F.greatest(block, other_block)
    )
    steps = F.explode_outer(F.sequence(F.lit(1), F.col("blocks") - 1))
    return members.withColumn("step", steps).select("fingerprint", tile.alias("tile"))


def _with_component_roots(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Compute each row's fingerprint and ``root``, the minimum fingerprint in its component."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    simhash_udf = text_function(
        documents.sparkSession, partial(_simhashes, shingle_words=shingle_words), "long"
    )
    hashed = materialize(
        documents.select(
            "doc_id",
            document_key().alias("document"),
            simhash_udf(text_or_empty()).alias("fingerprint"),
        )
    )
    # Deduplicate fingerprints so that copies of a text add nothing to the search cost.
    distinct = hashed.select("fingerprint").distinct()
    distinct = materialize(
        distinct.repartition(_search_task_count(hashed, max_distance), "fingerprint")
    )
    roots = connected_components(find_near_duplicate_edges(distinct, max_distance))
    joined = salted_left_join(
        hashed,
        roots.withColumnRenamed("node", "fingerprint"),
        "fingerprint",
        "document",
    )
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))


def _simhashes(texts: pa.Array, shingle_words: int) -> pa.Array:
    unsigned = [
        simhash(text, shingle_words)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return pa.array(np.array(unsigned, np.uint64).view(np.int64))


def _spanning_edges(batches: Batches, max_distance: int) -> Iterator[dict]:
    for batch in rebatch_by_key(batches, "tile"):
        tiles = batch["tile"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        bits = fingerprints.view(np.uint64)
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        left = np.arange(len(tiles))
        for offset in range(1, len(tiles)):
            left = left[left + offset < len(tiles)]
            left = left[tiles[left] == tiles[left + offset]]
            if not len(left):
                break
            matches = left[
                np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
            ]
            _union_sets(roots, node_indices[matches], node_indices[matches + offset])
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield {"node": nodes[non_roots], "root": nodes[roots[non_roots]]}


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each node pair in place, pointing every node at its set's minimum."""
    while not np.array_equal(left_roots := roots[left], right_roots := roots[right]):
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
