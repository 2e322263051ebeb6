"""Test language identification against a reference backoff model and on held-out documents."""

import math

import pytest
import regex
from pyspark.sql import functions as F

from baudbook.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from baudbook.llm.queries import document_languages
from baudbook.llm.tables import read_corpus_table
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.llm.corpus import CONFLICTING_COLUMNS, documents, with_conflicting_columns

LABELLED_ROWS = [
    ("the house and the garden were shining in the morning", "en"),
    ("nothing is happening with the weather", "en"),
    ("das Haus und der Garten sind schön in der Frühe", "de"),
    ("die Zeitung und die Wohnung sind nicht schlecht", "de"),
    ("unlabelled unlabelled", None),
    (None, "fr"),
]


def make_labelled_df(spark, rows=LABELLED_ROWS):
    return make_df(spark, "text string, lang string", rows)


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(make_labelled_df(spark))


def collect_predictions(spark, model, texts):
    rows = (
        identify_languages(documents(spark, texts), model).orderBy("doc_id").collect()
    )
    return [(row.lang_pred, row.score) for row in rows]


def reference_prediction(model, text):
    tables = {
        level: {
            row["feature"]: dict(zip(row["languages"], row["gains"]))
            for row in t.to_pylist()
        }
        for level, t in model.levels.items()
    }
    words = regex.findall(r"\p{L}[\p{L}\p{M}]*", text.lower())
    word_scores = []
    for word in words:
        for n, table in tables.items():
            features = (
                [f" {word} "[i : i + n] for i in range(len(word) + 3 - n)]
                if n
                else [word]
            )
            if hits := [table[feature] for feature in features if feature in table]:
                word_scores.append(
                    [
                        sum(hit.get(lang, 0) for hit in hits) / len(hits)
                        for lang in model.languages
                    ]
                )
                break
    means = [sum(gains) / len(word_scores) for gains in zip(*word_scores)]
    probability = math.exp(max(means)) / sum(map(math.exp, means))
    return model.languages[means.index(max(means))], probability * len(
        word_scores
    ) / len(words)


def test_model_stores_word_log_frequency_per_language(model):
    [entry] = [row for row in model.levels[0].to_pylist() if row["feature"] == "in"]
    assert model.languages == entry["languages"] == ["de", "en"]
    assert entry["gains"] == pytest.approx([math.log(1e7 / 18), math.log(1e7 / 16)])


def test_scores_known_words_and_backs_off_to_ngrams_for_unseen_words(spark, model):
    texts = [
        "THE WEATHER",
        "der Garten",
        "whining thing",
        "Schönheitung",
        "ö",
        "in ψ, qqqw 12",
    ]
    predictions = collect_predictions(spark, model, texts)
    assert [language for language, _ in predictions] == [
        "en",
        "de",
        "en",
        "de",
        "de",
        "en",
    ]
    for text, (language, score) in zip(texts, predictions):
        assert (language, pytest.approx(score, rel=1e-4)) == reference_prediction(
            model, text
        )


def test_texts_without_letters_are_undetermined_and_unknown_scripts_score_zero(
    spark, model
):
    predictions = collect_predictions(
        spark, model, [None, "", "12 + 3 \n", "́", "日本語"]
    )
    assert predictions == [("und", 0.0)] * 4 + [("de", 0.0)]


def test_long_text_is_scored_without_truncation(spark, model):
    texts = ["der Garten " * 50_000 + "the weather " * 300_000, "ö" * 300_000]
    assert [language for language, _ in collect_predictions(spark, model, texts)] == [
        "en",
        "de",
    ]


def test_ties_are_broken_alphabetically(spark):
    tied_model = fit_language_model(
        make_labelled_df(spark, [("same", "zz"), ("same", "aa")])
    )
    assert collect_predictions(spark, tied_model, ["same"]) == [("aa", 0.5)]


def test_rows_and_columns_pass_through(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [(None, "the"), (None, "the"), (1, "日本"), (2, None)])
    )
    assert_rows(
        filter_by_language_score(docs, model), [(None, "the", *CONFLICTING_COLUMNS)] * 2
    )
    predictions_df = identify_languages(docs.withColumn("score", F.lit("old")), model)
    assert predictions_df.columns == [*docs.columns, "lang_pred", "score"]
    assert predictions_df.count() == 4
    assert identify_languages(docs.limit(0), model).collect() == []


def test_empty_model_predicts_undetermined_and_drops_only_texts_without_letters(spark):
    empty_model = fit_language_model(make_labelled_df(spark, []))
    assert collect_predictions(spark, empty_model, ["word"]) == [("und", 0.0)]
    assert_rows(
        filter_by_language_score(documents(spark, ["word", "1"]), empty_model),
        [(0, "word")],
    )


def test_fit_enforces_feature_and_language_limits(spark):
    pruned_model = fit_language_model(make_labelled_df(spark), max_features=4)
    # Four German words occur twice; all English words except "the" tie at one occurrence.
    assert sorted(pruned_model.levels[0]["feature"].to_pylist()) == [
        "der",
        "die",
        "sind",
        "the",
        "und",
    ]
    with pytest.raises(ValueError):
        fit_language_model(make_labelled_df(spark), max_languages=1)


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels_df = read_corpus_table(spark, sample_dir, "documents").select(
        "doc_id", "lang"
    )
    rows = document_languages(spark, sample_dir).join(labels_df, "doc_id").collect()
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(rows) == labels_df.count() and 0.2 < len(is_correct) / len(rows) < 0.3
    assert sum(is_correct) / len(is_correct) >= 0.98
    assert all(0 <= row.score <= 1 for row in rows)
