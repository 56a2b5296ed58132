from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadloom.llm import jobs
from loadloom.llm.arrays import lengths_to_offsets
from loadloom.llm.language import LanguageModel, viterbi_decode, identify_languages
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from tests.support import get_dataset_dir, get_physical_plan, records, collect_tuples

# Synthetic languages: two in Latin script, one in Cyrillic and one in Han.
SYLLABLES = {
    "aa": "ka lo mi ne ru ta",
    "bb": "sch ung ver ö ei ch",
    "cc": "да не ро ви ст",
    "dd": "中 文 本 没 有",
}


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    """Fit, save and reload a model, so tests use it as a later run would."""
    rows = [
        (lang, generate_text(n, 200, syllables))
        for lang, syllables in SYLLABLES.items()
        for n in range(5)
    ]
    edge_case_rows = [(None, "unlabelled"), ("aa", None), ("aa", "123")]
    training_df = spark.createDataFrame(
        rows + edge_case_rows, "lang string, text string"
    )
    path = str(tmp_path_factory.mktemp("languages") / "model.npz")
    LanguageModel.fit(training_df).save(spark, path)
    return LanguageModel.load(spark, path)


def label(spark, model, text: str, **options) -> dict:
    (result,) = records(
        identify_languages(create_documents_df(spark, [(1, text)]), model, **options)
    )
    return result | {
        "spans": [(s["lang"], text[s["start"] : s["end"]]) for s in result["spans"]]
    }


def test_splits_mixed_text_into_language_spans(spark, model):
    lengths = [("aa", 20), ("bb", 90), ("cc", 1), ("aa", 15), ("dd", 5)]
    spans = [
        (lang, generate_text(77, length, SYLLABLES[lang]).rstrip(".,"))
        for lang, length in lengths
    ]
    result = label(spark, model, "😀 " + " - ".join(text for _, text in spans))
    assert result["spans"] == spans
    assert result["lang"] == "bb" and 0.6 < result["score"] < 0.85


def test_switch_penalty_prevents_split_on_loanword(spark, model):
    text = "kalo mine ruta verschung taka LOMI neru"
    assert label(spark, model, text)["spans"] == [("aa", text)]
    no_penalty_spans = label(spark, model, text, switch_penalty=0)["spans"]
    assert [lang for lang, _ in no_penalty_spans] == ["aa", "bb", "aa"]


def test_falls_back_to_script_for_unseen_letters(spark, model):
    assert label(spark, model, "щщщ ъъ")["lang"] == "cc"
    assert label(spark, model, "αβγ")["lang"] in SYLLABLES


def test_viterbi_matches_brute_force_optimum():
    rng = np.random.default_rng(0)
    offsets = lengths_to_offsets([5, 0, 1, 7, 3, 7])
    scores = rng.uniform(-4, 0, (30, 3)).astype(np.float32)
    for penalty in (0, 0.7, 2, 50):
        observations = rng.integers(30, size=offsets[-1])
        path = viterbi_decode(scores, observations, offsets, penalty)
        for start, stop in pairwise(offsets):
            paths = np.array(
                [path[start:stop], *product(range(3), repeat=stop - start)], int
            )
            emission_scores = scores[observations[start:stop], paths].sum(axis=1)
            path_scores = emission_scores - penalty * np.count_nonzero(
                np.diff(paths), axis=1
            )
            assert path_scores[0] == pytest.approx(path_scores.max(), abs=1e-4)


@pytest.mark.parametrize("penalty", [0, 3, 40, 10_000])
def test_viterbi_is_optimal_on_long_texts_even_if_paths_never_converge(penalty):
    rng = np.random.default_rng(1)
    offsets = lengths_to_offsets([3000, 0, 256, 257, 1, 700])
    # Integer-valued scores avoid floating-point rounding errors in the sums.
    scores = rng.integers(-4, 1, (500, 3)).astype(np.float32)
    observations = rng.integers(500, size=offsets[-1])
    path = viterbi_decode(scores, observations, offsets, penalty)
    for start, stop in pairwise(offsets):
        best = np.zeros(3)
        for observation in observations[start:stop]:
            best = np.maximum(best, best.max() - penalty) + scores[observation]
        emission_score = scores[observations[start:stop], path[start:stop]].sum()
        assert (
            emission_score - penalty * np.count_nonzero(np.diff(path[start:stop]))
            == best.max()
        )


def test_edge_case_rows_are_undetermined_iff_they_have_no_letters(spark, model):
    rows = [*make_edge_case_rows(), (30, "12 + 3 = 15 😀"), (31, "́́"), (32, "ª")]
    predictions = records(identify_languages(create_documents_df(spark, rows), model))
    for (doc_id, text), row in zip(rows, predictions, strict=True):
        assert row["doc_id"] == doc_id
        if any(map(str.isalpha, text or "")):
            assert row["lang"] in SYLLABLES and 0 < row["score"] <= 1
        else:
            assert (row["lang"], row["score"], row["spans"]) == ("und", 0, [])


def test_training_and_inference_handle_empty_input(spark, model):
    empty_model = LanguageModel.fit(
        spark.createDataFrame([], "lang string, text string")
    )
    assert label(spark, empty_model, "kalo")["lang"] == "und"
    assert identify_languages(create_documents_df(spark, []), model).collect() == []


def test_fit_rejects_high_cardinality_labels(spark):
    training_df = spark.range(500).selectExpr("string(id) AS lang", "'ka' AS text")
    with pytest.raises(ValueError, match="more than"):
        LanguageModel.fit(training_df)


def test_report_is_accurate_on_held_out_documents(spark, tmp_path):
    documents_df = spark.read.parquet(f"{get_dataset_dir('sf0.01')}/documents.parquet")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    masked_df = documents_df.withColumn(
        "lang", F.when(is_held_out, "hidden").otherwise(F.col("lang"))
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    report_df = jobs.document_languages(spark, str(tmp_path))
    pairs = collect_tuples(
        report_df.filter("held_out")
        .join(documents_df, "doc_id")
        .select("lang_pred", "lang")
    )
    assert (
        sum(predicted == lang for predicted, lang in pairs) >= 0.98 * len(pairs) > 200
    )
    assert get_physical_plan(report_df).count("ArrowEvalPython") == 1
