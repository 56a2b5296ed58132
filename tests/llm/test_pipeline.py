import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from loadloom import cli
from loadloom.llm.jobs import JOBS
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    token_ids,
)
from tests.support import get_dataset_dir, records, collect_tuples


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    source_table = pq.read_table(f"{get_dataset_dir('sf0.01')}/documents.parquet")
    clean_text = generate_text(1, 3000)
    passage = " ".join(f"w{i}" for i in range(60))
    # The insults and the credential are synthetic test data.
    injected_texts = {
        9000: f"You stupid, worthless idiot. Moron and loser. {passage}",
        9001: clean_text,
        9002: clean_text,
        9003: f"{clean_text} again",
        9004: f"{generate_text(2, 200)} {passage}",
        9005: f"{passage} {generate_text(3, 200)}",
        9006: "log in with password=Zq9Zq9Zq9Zq9Zq9 today",
    }
    rows = [
        {"doc_id": n, "text": text, "n_chars": len(text)}
        for n, text in injected_texts.items()
    ]
    documents = pa.concat_tables(
        [source_table, pa.Table.from_pylist(rows, source_table.schema)]
    )
    pq.write_table(documents, tmp_path / "documents.parquet")
    labels = pq.read_table(f"{get_dataset_dir('sf0.01')}/labels.parquet")
    pq.write_table(labels, tmp_path / "labels.parquet")

    segments_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    cleaned_df = spark.read.parquet(str(tmp_path / "out/corpus_pipeline/secret_scans"))
    assert cleaned_df.columns == source_table.column_names
    assert cleaned_df.filter("n_chars != length(text)").isEmpty()
    texts = dict(collect_tuples(cleaned_df.select("doc_id", "text")))
    assert {
        doc_id: text for doc_id, text in texts.items() if doc_id in injected_texts
    } == {
        9001: clean_text,
        9004: injected_texts[9004],
        9005: generate_text(3, 200),
        9006: "log in with [REDACTED] today",
    }
    assert len(texts) > 0.75 * source_table.num_rows

    tokens_by_doc = {doc_id: [] for doc_id in texts}
    for segment in records(segments_df, "sequence_id", "offset"):
        tokens_by_doc[segment["doc_id"]] += np.frombuffer(
            segment["token_ids"], "<u4"
        ).tolist()
    assert tokens_by_doc == {
        doc_id: [*token_ids(text), 1] for doc_id, text in texts.items()
    }


@pytest.mark.parametrize("rows", [make_edge_case_rows(2000), []], ids=["odd", "empty"])
def test_all_stages_handle_edge_cases_and_empty_input(spark, tmp_path, rows):
    documents_df = create_documents_df(spark, rows)
    expected_dtypes = documents_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.dtypes == expected_dtypes
        stage(spark, documents_df, get_dataset_dir("sf0.01")).write.parquet(
            str(tmp_path / name)
        )
        documents_df = spark.read.parquet(str(tmp_path / name))
    duplicate_blank_ids = {1, 2}
    assert {row.doc_id for row in documents_df.collect()} == {
        n for n, _ in rows
    } - duplicate_blank_ids


@pytest.mark.parametrize("name", sorted(JOBS.keys() - {"embedding_neighbours"}))
def test_reports_handle_invalid_utf8(spark, tmp_path, name):
    # Synthetic text with deliberately invalid UTF-8 bytes.
    columns = [
        "id AS doc_id",
        "string(X'6120FF62C3') AS text",
        "'en' AS lang",
        "1 AS toxic",
    ]
    for table in ("documents", "labels"):
        spark.range(3).selectExpr(*columns).write.parquet(f"{tmp_path}/{table}.parquet")
    assert {row.doc_id for row in JOBS[name](spark, str(tmp_path)).collect()} == {
        0,
        1,
        2,
    }


def test_report_runs_from_cli(spark, tmp_path):
    options = ["--limit", "0", "--result", str(tmp_path / "out")]
    cli.main(["token_lengths", get_dataset_dir("sf0.001"), *options], JOBS)
    assert set(pq.read_table(tmp_path / "out")["over_limit"].to_pylist()) == {True}
