from itertools import pairwise, product

import numpy as np
import pytest

from quaystar.llm import queries
from quaystar.llm.language_id import LanguageModel, viterbi_decode
from tests.llm.corpora import collect_by_id, make_corpus, sample
from tests.support import make_df

SENTENCES = {
    "en": "the weather was cold and the children walked through the town with their mother",
    "de": "das Wetter war kalt und die Kinder gingen mit ihrer Mutter durch die schöne Stadt",
    "ru": "погода была холодной и дети шли по городу со своей матерью",
    "el": "ο καιρός ήταν κρύος και τα παιδιά περπατούσαν στην πόλη",
}


def make_labelled_docs(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return make_df(spark, "doc_id long, lang string, text string", rows_with_ids)


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "quelques mots"), ("xx", None), ("xx", "12 34")]
    return LanguageModel.fit(
        make_labelled_docs(spark, [*SENTENCES.items(), *invalid_rows])
    )


def test_fit_ignores_rows_without_label_or_letters(model):
    assert model.languages.tolist() == sorted(SENTENCES)


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    docs = make_corpus(spark, list(SENTENCES.values()))
    model.save(spark, f"{tmp_path}/model")
    loaded = LanguageModel.load(spark, f"{tmp_path}/model")
    assert sorted(loaded.predict(docs).collect()) == sorted(
        model.predict(docs).collect()
    )


def test_splits_multilingual_text_into_spans(spark, model):
    parts = [("ru", SENTENCES["ru"]), ("en", SENTENCES["en"]), ("de", SENTENCES["de"])]
    text = "😀 1. " + "\n— ".join(part for _, part in parts)
    (row,) = model.predict(make_corpus(spark, [text])).collect()
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == parts
    assert row.lang_pred == "de" and 0.3 < row.score < 0.5


def test_single_foreign_word_starts_span_only_with_low_switch_penalty(spark, model):
    docs = make_corpus(spark, [SENTENCES["en"].replace("children", "schöne")])
    for penalty, expected in ((10, ["en"]), (0.5, ["en", "de", "en"])):
        assert [
            span.lang for span in model.predict(docs, penalty).first().spans
        ] == expected


def test_falls_back_to_script_for_unseen_ngrams(spark, model):
    actual = collect_by_id(
        model.predict(make_corpus(spark, ["щъэ", "ψξζ", "漢字"])), "lang_pred"
    )
    assert (actual[0], actual[1]) == ("ru", "el") and actual[2] in SENTENCES


def test_texts_without_letters_are_undetermined(spark, model):
    result_df = model.predict(make_corpus(spark, [None, "", " \n", "12 + 3 = 15 😀"]))
    assert (
        list(collect_by_id(result_df, "lang_pred", "score", "spans").values())
        == [("und", 0.0, [])] * 4
    )


def test_model_fit_on_empty_data_predicts_undetermined(spark):
    result_df = LanguageModel.fit(make_labelled_docs(spark, [])).predict(
        make_corpus(spark, ["some words"])
    )
    assert collect_by_id(result_df, "lang_pred", "score") == {0: ("und", 0.0)}


def test_long_text_is_not_truncated(spark, model):
    text = f"{SENTENCES['en']} " * 4000 + f"{SENTENCES['de']} " * 5000
    assert model.predict(make_corpus(spark, [text])).first().lang_pred == "de"


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_paths_are_optimal(seed):
    bounds = np.cumsum([0, 4, 0, 7, 1, 7, 2])
    scores = np.random.default_rng(seed).normal(size=(bounds[-1], 3))
    scores[::3, 0] = -np.inf
    decoded_states = viterbi_decode(scores, bounds, switch_penalty=0.8)

    def score_path(path, start: int) -> float:
        switches = sum(a != b for a, b in pairwise(path))
        return (
            sum(scores[row, state] for row, state in enumerate(path, start))
            - 0.8 * switches
        )

    for start, end in pairwise(bounds):
        best_score = max(
            score_path(path, start) for path in product(range(3), repeat=end - start)
        )
        assert score_path(decoded_states[start:end], start) == pytest.approx(best_score)


def test_accuracy_on_held_out_sample_documents(spark, medium_extracts):
    labels = dict(sample(medium_extracts, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, medium_extracts).collect()
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )


def test_text_without_spaces_uses_majority_script(spark):
    chinese = "这是一部很好的手机我们都很喜欢它"
    english = "this is a good phone and we all like it"
    training_rows = [(0, chinese, "zh"), (1, english, "en")]
    model = LanguageModel.fit(
        make_df(spark, "doc_id long, text string, lang string", training_rows)
    )
    actual = collect_by_id(
        model.predict(make_corpus(spark, [f"USB{chinese}", "手phone"])), "lang_pred"
    )
    assert actual == {0: "zh", 1: "en"}
