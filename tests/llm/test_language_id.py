import numpy as np
import pytest
from pyspark.sql.functions import col

from shelfcast.llm.language_id import LanguageModel
from shelfcast.session import create_small_df
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

# Synthetic languages; the first two share most of their syllables.
SYLLABLES = {
    "aa": "ba de ki lo mu na po ri",
    "ab": "ba de ki lo mu na su te",
    "ru": "да не по ри ка",
}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def generate_samples(
    samples_per_lang: int, num_words: int, first_seed: int = 0
) -> list[tuple]:
    languages = list(SYLLABLES) * samples_per_lang
    return [
        (i, generate_text(first_seed + i, num_words, SYLLABLES[lang]), lang)
        for i, lang in enumerate(languages)
    ]


def predict_languages(spark, model, texts) -> list:
    predictions = collect_by_id(
        documents(spark, texts).withColumn("p", model.predict(col("text"))), "p"
    )
    return [predictions[doc_id] for doc_id in range(len(texts))]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *generate_samples(100, 60),
        *generate_samples(2, 60),
        (None, "x", None),
        (900, None, "zz"),
        (901, "1", "zz"),
    ]
    train_df = with_conflicting_columns(create_small_df(spark, rows, LABELLED_SCHEMA))
    return LanguageModel.fit(train_df, steps=20_000)


def test_classifies_held_out_texts(spark, model):
    _, texts, labels = zip(*generate_samples(60, 25, first_seed=1000))
    assert model.languages == list(SYLLABLES)
    assert [p.lang for p in predict_languages(spark, model, texts)] == list(labels)


def test_short_text_scores_are_calibrated_and_low_confidence_is_rejected(spark, model):
    _, texts, labels = zip(*generate_samples(400, 2, first_seed=2000))
    languages, scores, accepted = map(
        np.array, zip(*predict_languages(spark, model, texts))
    )
    is_correct = languages == np.array(labels)
    assert scores.mean() == pytest.approx(is_correct.mean(), abs=0.05)
    assert is_correct[accepted].mean() > 0.95 and is_correct[~accepted].mean() < 0.8


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = predict_languages(
        spark, model, [None, "", " \n", "12 + 3", "😀", "語"]
    )
    assert list(map(tuple, predictions[:5])) == [("und", 0, False)] * 5
    assert predictions[5].lang in SYLLABLES and not predictions[5].accepted


def test_long_document_prediction_uses_full_text(spark, model):
    text = f"{generate_text(1, 20_000, SYLLABLES['aa'])} {generate_text(2, 150_000, SYLLABLES['ru'])}"
    assert predict_languages(spark, model, [text])[0].lang == "ru"


@pytest.mark.parametrize(
    ("rows", "expected"), [([], "und"), ([(0, "one", "aa")], "aa")]
)
def test_fit_handles_empty_or_single_row_training_set(spark, rows, expected):
    model = LanguageModel.fit(create_small_df(spark, rows, LABELLED_SCHEMA), steps=10)
    assert predict_languages(spark, model, ["word"])[0].lang == expected
