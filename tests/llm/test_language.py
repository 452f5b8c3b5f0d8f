import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentlens.llm import queries
from rentlens.llm.language import LanguageModel, fit_mixtures, identify_languages
from tests.compare import assert_same_rows
from tests.llm.corpora import make_documents, random_text

ALPHABETS = {"aa": "abcdefghi", "bb": "ghijklmnop", "el": "αβγδεζηθ"}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(10)
    rows = [
        (0, random_text(rng, 3000, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
    ]
    return LanguageModel.fit(
        make_documents(
            spark, [*rows, (1, None, "no text"), (2, "no lang"), (3, "123", "no words")]
        )
    )


def test_detects_languages_and_their_proportions(spark, model):
    rng = random.Random(11)
    mixtures = [
        {"aa": 300},
        {"bb": 3},
        {"aa": 140, "bb": 60},
        {"aa": 40, "bb": 60, "el": 100},
        {"el": 100_000},
    ]
    texts = [
        " ".join(
            random_text(rng, num_words, ALPHABETS[lang])
            for lang, num_words in mixture.items()
        )
        for mixture in mixtures
    ]
    texts += [f"{texts[0]} {random_text(rng, 1, ALPHABETS['bb'])}".upper()]
    predictions = (
        identify_languages(make_documents(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    for row, mixture in zip(predictions, [*mixtures, {"aa": 1}], strict=True):
        assert row.languages == pytest.approx(
            {lang: n / sum(mixture.values()) for lang, n in mixture.items()}, abs=0.03
        )
        assert row.lang_pred == max(mixture, key=mixture.get)
        assert row.score == pytest.approx(row.languages[row.lang_pred], abs=0.01)


def test_unsegmented_script_outweighs_a_few_foreign_words(spark):
    rng = random.Random(17)
    cjk_chars = [chr(code_point) for code_point in range(0x4E00, 0x4F00)]

    def random_cjk_text(length: int) -> str:
        return "".join(rng.choices(cjk_chars, k=length))

    model = LanguageModel.fit(
        make_documents(
            spark, [(1, random_cjk_text(9000), "zh"), (2, random_text(rng, 3000), "en")]
        )
    )
    texts = [
        f"{random_cjk_text(270)} {random_text(rng, 10)}",
        f"{random_text(rng, 90)} {random_cjk_text(30)}",
        random_cjk_text(2),
    ]
    predictions = (
        identify_languages(make_documents(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == ["zh", "en", "zh"]
    assert [row.languages["zh"] for row in predictions] == pytest.approx(
        [0.9, 0.1, 1.0], abs=0.02
    )


def test_em_converges_to_grid_search_maximum():
    likelihoods = np.random.default_rng(12).random((2, 500)) ** 4
    grid = np.linspace(0.001, 0.999, 999)
    grid_scores = [
        np.log(weight * likelihoods[0] + (1 - weight) * likelihoods[1]).sum()
        for weight in grid
    ]
    proportions, log_likelihoods = fit_mixtures(
        likelihoods, np.array([500]), np.ones((2, 1), bool)
    )
    assert proportions[0, 0] == pytest.approx(grid[np.argmax(grid_scores)], abs=0.005)
    assert log_likelihoods[0] == pytest.approx(max(grid_scores), abs=0.01)


def test_handles_edge_case_rows(spark, model):
    assert model.languages == list(ALPHABETS)
    rows = [
        (1, None),
        (2, ""),
        (3, "12 — 😀!"),
        (None, "αβγ δεζ"),
        (4, "abc def"),
        (4, "abc def"),
    ]
    result_df = identify_languages(make_documents(spark, rows), model).select(
        "doc_id", "lang_pred", F.round("score")
    )
    assert_same_rows(
        result_df,
        [
            (1, "und", 0.0),
            (2, "und", 0.0),
            (3, "und", 0.0),
            (None, "el", 1.0),
            *[(4, "aa", 1.0)] * 2,
        ],
    )


def test_handles_ties_and_empty_tables(spark, model):
    same_text_df = make_documents(spark, [(1, "same text", "y"), (2, "same text", "x")])
    assert_same_rows(
        identify_languages(same_text_df, LanguageModel.fit(same_text_df)).select(
            "lang_pred", "score"
        ),
        [("x", 0.5)] * 2,
    )
    untrained_model = LanguageModel.fit(make_documents(spark, []))
    assert_same_rows(
        identify_languages(same_text_df, untrained_model).select("lang_pred", "score"),
        [("und", 0.0)] * 2,
    )
    assert identify_languages(make_documents(spark, []), model).collect() == []


def test_held_out_accuracy(spark, data_dir):
    predictions_df = queries.document_languages(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )
    held_out_pdf = (
        predictions_df.where("held_out").select("lang", "lang_pred", "score").toPandas()
    )
    assert (
        len(held_out_pdf) > 200
        and (held_out_pdf["lang"] == held_out_pdf["lang_pred"]).mean() >= 0.98
    )
    assert held_out_pdf["score"].between(0, 1).all()
