import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadloom.llm import jobs
from loadloom.llm.curve import hilbert_keys
from loadloom.llm.packing import assemble_sequences, pack_documents
from tests.llm.corpus import (
    SMALL_BATCH_CONF,
    TOKENIZER_PATH,
    create_documents_df,
    load_dataset_rows,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    token_ids,
)
from tests.support import get_dataset_dir, records, settings, collect_tuples


def decode_token_ids(content: bytes) -> list[int]:
    return np.frombuffer(content, "<u4").tolist()


def assert_fully_packed(pieces: list[dict], sequence_length: int) -> None:
    """Assert that sorted pieces fill consecutive sequences without gaps or overflow."""
    position = 0
    for piece in pieces:
        assert (piece["sequence_id"], piece["offset"]) == divmod(
            position, sequence_length
        )
        assert 0 < piece["length"] <= sequence_length - piece["offset"]
        position += piece["length"]


@pytest.mark.parametrize("end_id", [1, 70_000])
def test_packs_each_token_of_edge_case_rows_exactly_once(spark, end_id):
    rows = make_edge_case_rows()
    with settings(spark, SMALL_BATCH_CONF):
        pieces_df = pack_documents(
            create_documents_df(spark, rows), TOKENIZER_PATH, 64, end_id
        )
        pieces = records(pieces_df, "sequence_id", "offset")
    assert_fully_packed(pieces, 64)
    rebuilt = []
    for piece in pieces:
        if piece["start"] == 0:
            rebuilt.append((piece["doc_id"], piece["doc_tokens"], []))
        assert piece["start"] == len(rebuilt[-1][2])
        rebuilt[-1][2].extend(decode_token_ids(piece["token_ids"]))
    expected = [(doc_id, [*token_ids(text), end_id]) for doc_id, text in rows]
    assert sort_rows(rebuilt) == sort_rows(
        (doc_id, len(ids), ids) for doc_id, ids in expected
    )
    assert all(a["curve_key"] <= b["curve_key"] for a, b in pairwise(pieces))


def test_layout_is_independent_of_partitioning(spark):
    rows = [(n, generate_text(n, 30)) for n in range(100)] + [
        (n, "copy") for n in range(100, 200)
    ]
    documents_df = create_documents_df(spark, rows)
    expected = collect_tuples(
        pack_documents(documents_df.coalesce(1), TOKENIZER_PATH, 100)
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "23"}):
        actual = collect_tuples(
            pack_documents(documents_df.repartition(5), TOKENIZER_PATH, 100)
        )
    assert sorted(expected) == sorted(actual)


def test_balances_tokens_across_partitions_despite_duplicate_row_skew(spark):
    rows = [(7, generate_text(7, 400))] * 300 + [
        (n, generate_text(n, 5)) for n in range(600)
    ]
    pieces_df = pack_documents(create_documents_df(spark, rows), TOKENIZER_PATH)
    token_counts = [
        n
        for _, n in collect_tuples(
            pieces_df.groupBy(F.spark_partition_id()).sum("length")
        )
    ]
    assert len(token_counts) >= 8 and max(token_counts) < 1.5 * min(token_counts)


def test_packs_same_topic_documents_together(spark):
    topics = [
        "sun rain wind snow",
        "bank loan rate debt",
        "cat dog bird fish",
        "red blue pink tan",
    ]
    rows = [(n, generate_text(n, 300, topics[n % 4])) for n in range(200)]
    pieces_df = pack_documents(create_documents_df(spark, rows), TOKENIZER_PATH).filter(
        "start = 0"
    )
    topic_ids = [
        piece["doc_id"] % 4 for piece in records(pieces_df, "sequence_id", "offset")
    ]
    assert sum(a == b for a, b in pairwise(topic_ids)) > 0.9 * len(topic_ids)


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_sequences_are_assembled_in_order_and_padded(spark):
    pieces_df = pack_documents(
        create_documents_df(spark, [(n, generate_text(n, 9)) for n in range(5)]),
        TOKENIZER_PATH,
        50,
    )
    tokens = decode_token_ids(
        b"".join(
            piece["token_ids"] for piece in records(pieces_df, "sequence_id", "offset")
        )
    )
    sequences = records(assemble_sequences(pieces_df, 50, pad_id=7), "sequence_id")
    assert len(tokens) % 50
    assert decode_token_ids(
        b"".join(row["token_ids"] for row in sequences)
    ) == tokens + [7] * (-len(tokens) % 50)
    assert sum(piece["length"] for piece in sequences[0]["pieces"]) == 50


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(create_documents_df(spark, []), TOKENIZER_PATH).collect() == []
    )


def test_report_includes_checksum_for_each_piece(spark):
    tokens_by_doc = {
        doc_id: np.array([*token_ids(text), 1], "<u4")
        for doc_id, text in load_dataset_rows("sf0.001")
    }
    pieces = records(
        jobs.packed_pieces(spark, get_dataset_dir("sf0.001")), "sequence_id", "offset"
    )
    assert_fully_packed(pieces, 2048)
    assert sum(piece["length"] for piece in pieces) == sum(
        map(len, tokens_by_doc.values())
    )
    for piece in pieces:
        piece_tokens = tokens_by_doc[piece["doc_id"]][piece["start"] :][
            : piece["length"]
        ]
        assert piece["ids_crc32"] == zlib.crc32(piece_tokens.tobytes())
