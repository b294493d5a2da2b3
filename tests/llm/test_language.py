"""Tests for language identification. The two languages defined here are synthetic."""

import zlib

import pytest

from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns
from tickweir.llm import queries
from tickweir.llm.language import (
    LanguageSettings,
    identify_language,
    train_language_model,
)

SYLLABLES = {"aa": "ka lo mi nu re sa", "bb": "zür wëh бро gyx pf qu"}


def generate_language_text(language, seed, num_words=80):
    return generate_text(num_words, seed, SYLLABLES[language])


def identify(spark, model, texts):
    docs = with_conflicting_columns(make_documents_df(spark, enumerate(texts)))
    return [row[0] for row in docs.select(identify_language(model, "text")).collect()]


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (n, generate_language_text(lang, n), lang)
        for n in range(30)
        for lang in SYLLABLES
    ]
    rows += [
        (None, generate_language_text("bb", 0), "bb"),
        (1, None, "cc"),
        (2, "123", "dd"),
        (3, "abc", None),
    ]
    return with_conflicting_columns(make_documents_df(spark, rows))


@pytest.fixture(scope="module")
def model(training):
    return train_language_model(training)


def test_identifies_language_of_held_out_documents(spark, large_dir):
    docs = queries.read_corpus_table(spark, large_dir, "documents").select(
        "doc_id", "lang"
    )
    results_pdf = (
        queries.document_languages(spark, large_dir).join(docs, "doc_id").toPandas()
    )
    assert list(results_pdf.held_out) == [
        zlib.crc32(str(n).encode()) % 5 == 0 for n in results_pdf.doc_id
    ]
    assert results_pdf.score.between(0, 1).all()
    held_out_pdf = results_pdf[results_pdf.held_out].assign(
        right=results_pdf.lang_pred == results_pdf.lang
    )
    assert held_out_pdf.groupby("lang").right.mean().min() > 0.96
    assert (
        held_out_pdf[held_out_pdf.rejected].right.mean()
        < held_out_pdf[~held_out_pdf.rejected].right.mean()
    )


def test_texts_without_letters_are_undetermined(spark, model):
    assert set(identify(spark, model, [None, "", " 12 ! 😀"])) == {("und", "und", 0, 0)}
    assert identify(spark, model, []) == []


def test_rejects_low_margins_and_breaks_ties_by_language_frequency(spark, model):
    confident, tied = identify(
        spark, model, [generate_language_text("aa", 99).upper(), "語"]
    )
    assert confident.language == "aa" and confident.confidence > 0.5
    assert tied == ("und", "bb", 0, 0)


def test_long_text_is_scored_without_truncation(spark, model):
    (prediction,) = identify(
        spark,
        model,
        [
            f"{generate_language_text('bb', 1, 20_000)} {generate_language_text('aa', 2, 300_000)}"
        ],
    )
    assert prediction.language == "aa"


def test_training_is_deterministic_and_respects_size_limits(training, model):
    assert list(model.dictionaries) == ["bb", "aa"]
    assert train_language_model(training.repartition(5)) == model
    small_model = train_language_model(training, LanguageSettings(dictionary_bytes=100))
    assert max(map(len, small_model.dictionaries.values())) < 130
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_language_model(training, LanguageSettings(max_languages=1))


def test_empty_model_predicts_undetermined(spark, training):
    (prediction,) = identify(spark, train_language_model(training.limit(0)), ["word"])
    assert prediction == ("und", "und", 0, 0)
