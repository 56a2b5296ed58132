import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loadloom.llm import jobs, noisy_or, toxicity
from tests.llm.corpus import (
    create_documents_df,
    collect_edited_rows,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import get_dataset_dir, get_physical_plan, records, collect_tuples

# Synthetic words used as placeholders for insults.
INSULTS = ("grumblewort", "snarfle", "pockwit")


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def make_training_rows():
    """Yield non-toxic documents, inserting one toxic sentence into every fifth document."""
    rng = random.Random(0)
    for doc_id in range(300):
        insult = (
            f"{generate_text(doc_id, 2)} {rng.choice(INSULTS)}."
            if doc_id % 5 == 0
            else ""
        )
        yield doc_id, f"{generate_text(1000 + doc_id, 80)} {insult} {generate_text(2000 + doc_id, 80)}"


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    """Fit, save and reload a model so tests use it as a subsequent run would."""
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (None, 1),
        (1, None),
        (5, 1),
        (999, 1),
    ]
    documents_df = create_documents_df(
        spark, [*make_training_rows(), (None, "x"), (2, None)]
    )
    path = str(tmp_path_factory.mktemp("toxicity") / "model.npz")
    toxicity.fit_toxicity(documents_df, create_labels_df(spark, labels)).save(
        spark, path
    )
    return noisy_or.NoisyOrModel.load(spark, path)


def test_model_trained_on_document_labels_identifies_toxic_sentence(spark, model):
    text = f"😀 {generate_text(1, 5000)}. Kalo Snarfle mine! {generate_text(2, 5000)}"
    (prediction,) = records(
        toxicity.score_toxicity(create_documents_df(spark, [(1, text)]), model)
    )
    assert prediction["score"] > 0.9
    (sentence,) = prediction["sentences"]
    assert text[sentence["start"] : sentence["end"]] == "Kalo Snarfle mine"


def test_sentence_scores_combine_by_noisy_or(model):
    scaled_model = noisy_or.NoisyOrModel(model.features, model.weights / 2)
    (prediction,) = scaled_model.assess(
        pa.array(["ka snarfle. lo mi. pockwit ne"]), 0
    ).to_pylist()
    scores = np.array([sentence["score"] for sentence in prediction["sentences"]])
    assert len(scores) == 3 and 0.01 < scores[0] < 0.99
    assert prediction["score"] == pytest.approx(
        1 - (1 - noisy_or.LEAK) * np.prod(1 - scores)
    )


def test_non_toxic_edge_case_and_long_rows_are_scored_and_retained(spark, model):
    non_toxic_rows = make_edge_case_rows(300_000)
    documents_df = create_documents_df(
        spark, [*non_toxic_rows, (50, "pockwit"), (None, "you grumblewort")]
    )
    scores = [
        row["score"] for row in records(toxicity.score_toxicity(documents_df, model))
    ]
    assert len(scores) == len(non_toxic_rows) + 2 and all(
        0 < score <= 1 for score in scores
    )
    assert collect_edited_rows(toxicity.drop_toxic(documents_df, model)) == sort_rows(
        non_toxic_rows
    )


@pytest.mark.parametrize("bound", [{"sample_documents": 40}, {"sample_bytes": 40_000}])
def test_training_sample_is_bounded_and_reweighted(spark, monkeypatch, bound):
    monkeypatch.setattr(noisy_or.NoisyOrModel, "fit", lambda *args: args)
    rows = [
        *make_training_rows(),
        *((n, "one text, many copies") for n in range(301, 900, 5)),
    ]
    labels_df = create_labels_df(spark, [(n, int(n % 5 == 0)) for n, _ in rows])
    _, bags, weights, _ = toxicity.fit_toxicity(
        create_documents_df(spark, rows), labels_df, **bound
    )
    is_toxic = bags["is_toxic"].to_numpy()
    assert 30 <= len(bags) <= 41 and 10 < is_toxic.sum() < 30
    assert (weights[is_toxic].sum(), weights[~is_toxic].sum()) == pytest.approx(
        (60, 241)
    )


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_model_with_insufficient_labels_flags_no_documents(spark, labels):
    documents_df = create_documents_df(spark, [(1, "ka lo"), (2, None)])
    model = toxicity.fit_toxicity(documents_df, create_labels_df(spark, labels))
    assert toxicity.drop_toxic(documents_df, model).count() == 2
    assert (
        toxicity.score_toxicity(create_documents_df(spark, []), model).collect() == []
    )


def test_report_has_high_precision_and_recall_on_held_out_documents(spark):
    report_df = jobs.toxicity_scores(spark, get_dataset_dir("sf0.1"))
    labels_df = spark.read.parquet(f"{get_dataset_dir('sf0.1')}/labels.parquet")
    pairs = collect_tuples(
        report_df.filter("held_out")
        .join(labels_df, "doc_id")
        .select("predicted", "toxic")
    )
    assert pairs.count((1, 1)) >= 0.8 * sum(toxic for _, toxic in pairs)
    assert pairs.count((1, 1)) >= 0.95 * sum(predicted for predicted, _ in pairs)
    assert get_physical_plan(report_df).count("ArrowEvalPython") == 1


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    source_dir = get_dataset_dir("sf0.01")
    labels = pq.read_table(f"{source_dir}/labels.parquet").to_pylist()
    for label in labels:
        label["toxic"] ^= zlib.crc32(str(label["doc_id"]).encode()) % 5 == 0
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{source_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    flipped_report_df = jobs.toxicity_scores(spark, str(tmp_path))
    assert collect_tuples(flipped_report_df, "doc_id") == collect_tuples(
        jobs.toxicity_scores(spark, source_dir), "doc_id"
    )
