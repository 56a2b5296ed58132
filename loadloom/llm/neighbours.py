"""Approximate nearest neighbour search by inner product, using multiprobe cross-polytope LSH."""

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadloom.llm.arrays import list_array, ranges, run_offsets
from loadloom.llm.cross_polytope import CrossPolytopeHash
from loadloom.llm.workers import Batches, arrow_function, map_batches, rebatch_by_key
from loadloom.workspace import materialize_for_join, materialize, get_task_count

log = logging.getLogger(__name__)

NEIGHBOURS = 20
# Total vector components per task when sorting into tiles: 128 MB of floats.
TASK_COMPONENTS = 1 << 25

_MATCH = "query_id long, vec_id long, score double"
_MATCHES_AT_ONCE = 1 << 19
_COSTS_AT_ONCE = 1 << 21


@dataclass(frozen=True)
class SearchConfig:
    """Index layout and tuning parameters.

    Each of the ``tables`` is sized for about ``bucket_rows`` rows per bucket. The probe count per
    table is the smallest that reaches ``target_recall`` against a brute-force search of all rows,
    measured on at most ``tuning_queries`` queries. Buckets with more than ``block_rows`` rows or
    queries are split into blocks, so that pairs of blocks can be scored in separate tasks.
    """

    tables: int = 8
    bucket_rows: int = 256
    block_rows: int = 768
    target_recall: float = 0.96
    tuning_queries: int = 256


DEFAULT_SEARCH = SearchConfig()


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = NEIGHBOURS,
    config: SearchConfig = DEFAULT_SEARCH,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``. Vectors are indexed by direction, and candidates
    in a query's buckets are ranked by exact inner product in double precision. Ties are broken by
    the smaller id, and a query never matches its own id. Queries with too few candidates are
    retried with more probes, so each gets ``k`` neighbours, or all rows if there are fewer.

    Rows are ignored if the id is null, or the vector is null, all zero, or contains a null or
    non-finite value. Shorter vectors are zero-padded. Rows that share an id are treated as one
    item, with the maximum score of its vectors.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    pending_queries = materialize(_filter_valid_vectors(queries).distinct())
    n_rows, row_width = valid_vectors.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    query_width = pending_queries.agg(F.max(F.size("embedding"))).first()[0]
    if not row_width or not query_width:
        return _rank_matches(vectors.sparkSession.createDataFrame([], _MATCH), k)

    bits = max(math.ceil(math.log2(n_rows / config.bucket_rows)), 1)
    hasher = CrossPolytopeHash(max(row_width, query_width), bits, config.tables)
    index = _with_buckets(_cap_duplicate_vectors(valid_vectors, k), hasher, 1)
    n_probes = _tune_probes(index, pending_queries, hasher, k, config)

    results = []
    while True:
        bucketed_queries = _with_buckets(pending_queries, hasher, n_probes)
        matches = materialize(
            _rank_matches(
                _search_buckets(index, bucketed_queries, k, config.block_rows), k
            )
        )
        completed_ids = matches.filter(F.col("rank") == k).select("query_id")
        pending_queries = materialize(
            pending_queries.join(completed_ids.toDF("vec_id"), "vec_id", "left_anti")
        )
        if n_probes == hasher.buckets_per_table or pending_queries.isEmpty():
            return reduce(DataFrame.unionByName, results, matches)
        results.append(matches.join(completed_ids, "query_id", "left_semi"))
        n_probes = min(4 * n_probes, hasher.buckets_per_table)


def exact_neighbours(
    vectors: DataFrame, queries: pa.Table, k: int = NEIGHBOURS
) -> DataFrame:
    """Run the brute-force equivalent of `nearest_neighbours` for one block of collected queries."""
    broadcast_queries = vectors.sparkSession.sparkContext.broadcast(
        queries.combine_chunks().to_batches()
    )

    def search_partition(batches: Batches) -> Iterator[dict]:
        batch_pairs = (
            (query_batch, row_batch)
            for row_batch in batches
            for query_batch in broadcast_queries.value
        )
        return _streaming_top_k(
            (
                _block_top_k(query_batch, row_batch, k)
                for query_batch, row_batch in batch_pairs
            ),
            k,
        )

    return _rank_matches(
        map_batches(_filter_valid_vectors(vectors), search_partition, _MATCH), k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return vectors.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero).select(
        F.col("vec_id").cast("long"), "embedding"
    )


def _cap_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep only the ``k + 1`` smallest ids in each group of identical vectors.

    Results are unaffected: duplicates share all buckets and scores, and ties are broken by the
    smaller id, so no other id could be returned. Each task prunes its groups before the shuffle.
    """
    id_rank = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return (
        vectors.withColumn("place", id_rank)
        .filter(F.col("place") <= k + 1)
        .drop("place")
        .distinct()
    )


def _with_buckets(
    vectors: DataFrame, hasher: CrossPolytopeHash, n_probes: int
) -> DataFrame:
    """Add each vector's first ``n_probes`` buckets per table as ``buckets``, and materialize."""

    def compute_buckets(embeddings: pa.Array) -> pa.Array:
        buckets = _compute_probes(embeddings, hasher, n_probes)
        return list_array(
            buckets.ravel(), np.arange(len(buckets) + 1) * hasher.tables * n_probes
        )

    buckets_udf = arrow_function(vectors.sparkSession, compute_buckets, "array<long>")
    return materialize(vectors.withColumn("buckets", buckets_udf(F.col("embedding"))))


def _tune_probes(
    index: DataFrame,
    queries: DataFrame,
    hasher: CrossPolytopeHash,
    k: int,
    config: SearchConfig,
) -> int:
    """Return the smallest probe count per table that reaches the target recall on a query sample."""
    shuffled = queries.orderBy(F.xxhash64("vec_id", "embedding"))
    sample = shuffled.limit(config.tuning_queries).toArrow()
    ground_truth = exact_neighbours(index, sample, k)
    grouped_pairs = index.join(F.broadcast(ground_truth), "vec_id").groupBy(
        "query_id", "vec_id"
    )
    true_neighbours = grouped_pairs.agg(F.min("buckets").alias("buckets")).toArrow()
    if not true_neighbours.num_rows:
        return hasher.buckets_per_table
    query_indices = pc.index_in(
        true_neighbours["query_id"], sample["vec_id"].combine_chunks()
    ).to_numpy()
    true_buckets = (
        pc.list_flatten(true_neighbours["buckets"])
        .to_numpy()
        .reshape(-1, hasher.tables, 1)
    )

    probe_limit = 1
    while True:
        probe_limit = min(4 * probe_limit, hasher.buckets_per_table)
        probes = _compute_probes(
            sample["embedding"].combine_chunks(), hasher, probe_limit
        )
        hits = [
            (probes[i] == buckets).any(axis=0)
            for i, buckets in zip(query_indices, true_buckets, strict=True)
        ]
        recalls = np.logical_or.accumulate(hits, axis=1).mean(axis=0)
        if (
            recalls[-1] >= config.target_recall
            or probe_limit == hasher.buckets_per_table
        ):
            n_probes = min(
                int(np.searchsorted(recalls, config.target_recall)) + 1, probe_limit
            )
            log.info(
                "%d probes per table reach a recall of %.3f",
                n_probes,
                recalls[n_probes - 1],
            )
            return n_probes


def _search_buckets(
    index: DataFrame, queries: DataFrame, k: int, block_rows: int
) -> DataFrame:
    """Co-partition rows and queries by bucket, and return each task's top matches per query."""
    is_query = F.col("is_query")
    bucket_members = (
        index.withColumn("is_query", F.lit(False))
        .unionByName(queries.withColumn("is_query", F.lit(True)))
        .select("vec_id", "embedding", is_query, F.explode("buckets").alias("bucket"))
    )
    block_counts = bucket_members.groupBy("bucket").agg(
        F.ceil(F.count_if(is_query) / block_rows).alias("query_blocks"),
        F.ceil(F.count_if(~is_query) / block_rows).alias("row_blocks"),
    )
    skewed_buckets = materialize_for_join(
        block_counts.filter("query_blocks > 1 OR row_blocks > 1")
    )

    def assign_blocks(count_col: str, is_own_side: Column) -> Column:
        """Salt a member into one block on its own side, or replicate it to all blocks on the other."""
        n_blocks = F.greatest(count_col, F.lit(1))
        salt = F.pmod(F.xxhash64("vec_id", "embedding"), n_blocks)
        all_blocks = F.sequence(F.lit(0), n_blocks - 1)
        return F.explode(
            F.when(is_own_side & (n_blocks > 1), F.array(salt)).otherwise(all_blocks)
        )

    tiles = (
        bucket_members.join(skewed_buckets, "bucket", "left")
        .withColumn("query_block", assign_blocks("query_blocks", is_query))
        .withColumn("row_block", assign_blocks("row_blocks", ~is_query))
        .withColumn("tile", F.xxhash64("bucket", "query_block", "row_block"))
        .select("tile", "is_query", "vec_id", "embedding")
    )
    n_components = bucket_members.agg(F.sum(F.size("embedding"))).first()[0]
    n_tasks = get_task_count(index.sparkSession, n_components, TASK_COMPONENTS)
    sorted_tiles = tiles.repartition(n_tasks, "tile").sortWithinPartitions("tile")
    return map_batches(sorted_tiles, partial(_search_tiles, k=k), _MATCH)


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        matches.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _search_tiles(batches: Batches, k: int) -> Iterator[dict]:
    def iter_tile_matches() -> Iterator[dict]:
        for batch in rebatch_by_key(batches, "tile"):
            for start, stop in pairwise(run_offsets(batch["tile"].to_numpy())):
                tile = batch[start:stop]
                is_query = tile["is_query"]
                if is_query.true_count and is_query.false_count:
                    yield _block_top_k(
                        tile.filter(is_query), tile.filter(pc.invert(is_query)), k
                    )

    return _streaming_top_k(iter_tile_matches(), k)


def _block_top_k(queries: pa.RecordBatch, rows: pa.RecordBatch, k: int) -> dict:
    """Score a block of queries against a block of rows, and keep the top ``k`` ids per query."""
    rows = rows.sort_by("vec_id")
    embeddings = queries["embedding"], rows["embedding"]
    width = max(pc.max(pc.list_value_length(side)).as_py() for side in embeddings)
    # Unlike matmul, einsum rounds a pair's score identically regardless of which block it is in.
    scores = np.einsum(
        "qd,rd->qr", *(_to_padded_matrix(side, width) for side in embeddings)
    )
    vec_ids, first_indices = np.unique(rows["vec_id"].to_numpy(), return_index=True)
    if len(vec_ids) < rows.num_rows:
        scores = np.maximum.reduceat(scores, first_indices, axis=1)

    query_ids = queries["vec_id"].to_numpy()
    is_not_self = query_ids[:, None] != vec_ids
    scores[~is_not_self] = -np.inf
    cutoff_idx = max(len(vec_ids) - k, 0)
    cutoff = np.partition(scores, cutoff_idx, axis=1)[:, cutoff_idx, None]
    is_tied = scores == cutoff
    query_idx, row_idx = np.nonzero(
        is_not_self & ((scores > cutoff) | is_tied & (is_tied.cumsum(axis=1) <= k))
    )
    return {
        "query_id": query_ids[query_idx],
        "vec_id": vec_ids[row_idx],
        "score": scores[query_idx, row_idx],
    }


def _streaming_top_k(matches: Iterable[dict], k: int) -> Iterator[dict]:
    """Incrementally prune a task's matches to the top ``k`` per query, using a bounded buffer."""
    buffer, n_buffered = [], 0
    for batch in matches:
        buffer.append(batch)
        n_buffered += len(batch["score"])
        if n_buffered > _MATCHES_AT_ONCE:
            buffer = [_merge_top_k(buffer, k)]
            n_buffered = len(buffer[0]["score"])
            if n_buffered > _MATCHES_AT_ONCE // 2:
                yield buffer.pop()
                n_buffered = 0
    if buffer:
        yield _merge_top_k(buffer, k)


def _merge_top_k(matches: list[dict], k: int) -> dict:
    merged = {
        name: np.concatenate([batch[name] for batch in matches]) for name in matches[0]
    }
    order = np.lexsort((merged["vec_id"], -merged["score"], merged["query_id"]))
    pair_order = np.lexsort((merged["vec_id"][order], merged["query_id"][order]))
    pair_offsets = run_offsets(
        merged["query_id"][order][pair_order], merged["vec_id"][order][pair_order]
    )
    order = order[np.sort(pair_order[pair_offsets[:-1]])]
    query_offsets = run_offsets(merged["query_id"][order])
    top_k_indices = order[
        ranges(query_offsets[:-1], np.minimum(np.diff(query_offsets), k))
    ]
    return {name: values[top_k_indices] for name, values in merged.items()}


def _compute_probes(
    embeddings: pa.Array, hasher: CrossPolytopeHash, count: int
) -> np.ndarray:
    chunk_size = max(_COSTS_AT_ONCE // (2 * hasher.width * count), 1)
    chunks = (
        embeddings[start : start + chunk_size]
        for start in range(0, len(embeddings), chunk_size)
    )
    return np.concatenate(
        [
            hasher.probes(_to_padded_matrix(chunk, hasher.width), count)
            for chunk in chunks
        ]
    )


def _to_padded_matrix(embeddings: pa.Array, width: int) -> np.ndarray:
    """Convert vectors to a zero-padded float64 matrix with one row per vector."""
    matrix = np.zeros((len(embeddings), width))
    has_value = np.arange(width) < pc.list_value_length(embeddings).to_numpy()[:, None]
    matrix[has_value] = embeddings.flatten().to_numpy()
    return matrix
