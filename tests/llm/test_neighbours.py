from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loadloom.llm import jobs
from loadloom.llm.cross_polytope import CrossPolytopeHash, hadamard
from loadloom.llm.neighbours import SearchConfig, nearest_neighbours
from tests.support import INF, NAN, get_dataset_dir, collect_tuples


def create_embeddings_df(spark, rows):
    ids = pa.array([vec_id for vec_id, _ in rows], pa.int64())
    vectors = pa.array([vector for _, vector in rows], pa.list_(pa.float32()))
    clashing_columns = dict.fromkeys(
        ["score", "rank", "query_id", "buckets", "tile"], ids
    )
    return spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": vectors} | clashing_columns)
    )


def validate_and_compute_recall(
    neighbours_df, matrix: np.ndarray, query_ids, k: int = 20
) -> float:
    """Validate ranks and scores against the vectors, and return recall@k."""
    matrix = matrix.astype(np.float64)
    neighbours_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in collect_tuples(
        neighbours_df, "query_id", "rank"
    ):
        neighbours_by_query[query_id].append((-score, vec_id))
        assert rank == len(neighbours_by_query[query_id]) and vec_id != query_id
        assert score == pytest.approx(
            matrix[query_id] @ matrix[vec_id], rel=1e-12, abs=1e-14
        )
    assert list(neighbours_by_query) == list(query_ids)
    hits = 0
    for query_id, ranked in neighbours_by_query.items():
        assert ranked == sorted(set(ranked)) and len(ranked) == k
        exact_ids = np.argsort(-(matrix * matrix[query_id]).sum(axis=1), kind="stable")
        hits += len(
            set(exact_ids[exact_ids != query_id][:k]) & {vec_id for _, vec_id in ranked}
        )
    return hits / (k * len(neighbours_by_query))


def test_report_meets_recall_target(spark):
    table = pq.read_table(f"{get_dataset_dir('sf0.1')}/embeddings.parquet").sort_by(
        "vec_id"
    )
    matrix = np.array(table["embedding"].to_pylist())
    report_df = jobs.embedding_neighbours(spark, get_dataset_dir("sf0.1"))
    assert [dtype for _, dtype in report_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert (
        validate_and_compute_recall(report_df, matrix, range(0, len(matrix), 20))
        >= 0.93
    )


def test_recall_holds_with_varying_norms_and_many_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    matrix = (rng.normal(size=(6000, 24)) * rng.uniform(0.2, 3, (6000, 1))).astype("f4")
    matrix[::3] = matrix[0]
    matrix[1::6] = matrix[1] + rng.normal(scale=1e-3, size=(1000, 24))
    vectors_df = create_embeddings_df(spark, list(enumerate(matrix)))
    config = SearchConfig(bucket_rows=32, block_rows=64, tuning_queries=100)
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), 20, config
    )
    assert validate_and_compute_recall(neighbours_df, matrix, range(0, 6000, 20)) >= 0.9


def test_queries_with_sparse_buckets_probe_until_k_neighbours_are_found(spark):
    matrix = np.random.default_rng(2).normal(size=(120, 8)).astype("f4")
    vectors_df = create_embeddings_df(spark, list(enumerate(matrix)))
    config = SearchConfig(tables=1, bucket_rows=8, target_recall=0)
    validate_and_compute_recall(
        nearest_neighbours(vectors_df, vectors_df, 10, config), matrix, range(120), k=10
    )


def test_excludes_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [(0, [1, 0]), (3, [2, 1]), (2, [2, -1]), (4, [-1, 0]), (5, [3])]
    valid_rows += [(5, [1, 1]), (2, [2, -1])]
    invalid_vectors = [None, [], [0, -0.0], [1, None], [NAN, 1], [1, INF], [-INF, 1]]
    vectors_df = create_embeddings_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9, 9])]
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert collect_tuples(neighbours_df, "rank") == [
        (0, 1, 5, 3),
        (0, 2, 2, 2),
        (0, 3, 3, 2),
        (0, 4, 4, -1),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(0, None)]])
def test_empty_or_single_row_input_has_no_neighbours(spark, rows):
    vectors_df = create_embeddings_df(spark, rows)
    assert nearest_neighbours(vectors_df, vectors_df).collect() == []


def test_fast_transform_matches_hadamard_matrix():
    expected = (
        np.array([[(-1) ** (i & j).bit_count() for j in range(16)] for i in range(16)])
        / 4
    )
    np.testing.assert_allclose(hadamard(np.eye(16)), expected)


def test_probes_start_at_primary_bucket_and_visit_each_bucket_once():
    hash_family = CrossPolytopeHash(dimensions=16, bits=8, tables=3)
    vectors = np.random.default_rng(3).normal(size=(5, 16))
    probes = hash_family.probes(vectors, 256)
    assert (probes[:, :, :1] == hash_family.probes(7 * vectors, 1)).all()
    assert (probes[:, :, :40] == hash_family.probes(vectors, 40)).all()
    assert (np.sort(probes.reshape(5, -1)) == np.arange(3 * 256)).all()
