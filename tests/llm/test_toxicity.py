"""The insults here are made up for the tests."""

import random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from quaystar.llm import queries
from quaystar.llm.corpus import read_table
from quaystar.llm.linear import Examples, sigmoid
from quaystar.llm.toxicity import STEM_BYTES, ToxicityModel, fit_non_negative
from tests.llm.corpora import (
    collect_by_id,
    make_corpus,
    apply_random_edits,
    random_text,
    sample,
)
from tests.support import make_df

INSULTS = ["grobnik", "snarfle", "dunderwit", "muckwump"]


def make_confirmed_ids(spark, doc_ids):
    return make_df(spark, "doc_id long", [(doc_id,) for doc_id in doc_ids])


def rare_words(rng, count):
    """Generate random words long enough to produce a stem of every length."""
    return ["".join(rng.choices(ascii_lowercase, k=10)) for _ in range(count)]


def shuffle_words(rng, words):
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def forum(spark):
    """Build a corpus in which every fifth post is toxic."""
    rng = random.Random(10)
    insults = (
        " ".join(rng.sample(INSULTS, 2)) * (doc_id % 5 == 0) for doc_id in range(1500)
    )
    return make_corpus(
        spark, [f"{random_text(rng, 30, 400)} {insult}" for insult in insults]
    )


@pytest.fixture(scope="module")
def model(spark, forum):
    confirmed_df = make_confirmed_ids(spark, [*range(0, 1500, 15), 0, None, -1])
    return ToxicityModel.fit(
        forum, confirmed_df, prior=0.2, max_positives=80, shard_rows=500
    )


def test_detects_unlabeled_toxic_posts(forum, model):
    predicted = collect_by_id(model.score(forum), "predicted")
    assert predicted == {doc_id: int(doc_id % 5 == 0) for doc_id in range(1500)}


def test_detects_insult_at_end_of_long_text(spark, model):
    benign_text = random_text(random.Random(11), 400_000, 400)
    texts = [benign_text, f"{benign_text} GROBNIK, snarfle!", None, ""]
    predictions = collect_by_id(
        model.score(make_corpus(spark, texts)), "predicted", "score"
    )
    assert [predictions[doc_id][0] for doc_id in range(4)] == [0, 1, 0, 0]
    assert 0 < predictions[2][1] == predictions[3][1]


@pytest.mark.parametrize(("known", "prior"), [([], 0.2), ([0], 0.0), ([0], 1.0)])
def test_scores_equal_prior_without_training_signal(spark, forum, known, prior):
    scores_df = ToxicityModel.fit(forum, make_confirmed_ids(spark, known), prior).score(
        forum
    )
    score_range = scores_df.agg(F.min("score"), F.max("score")).first()
    assert score_range == pytest.approx([prior] * 2, abs=1e-6)


def test_single_positive_selects_no_features(spark, forum):
    assert len(ToxicityModel.fit(forum, make_confirmed_ids(spark, [0]), 0.2).cues) == 0


def test_prior_determines_prediction_for_ambiguous_feature():
    """The feature occurs in 20% of the corpus and in every toxic document."""
    positives = Examples.of(pa.chunked_array([[[0, 1]] * 100]), 2)
    unlabeled = Examples.of(pa.chunked_array([[[0, 1]] * 200 + [[0]] * 800]), 2)
    for prior, is_toxic in ((0.16, True), (0.04, False)):
        bias, weight = fit_non_negative(positives, unlabeled, prior)
        assert sigmoid(bias) < 0.1 and (sigmoid(bias + weight) >= 0.5) == is_toxic


def test_held_out_sample_meets_recall_and_false_positive_targets(
    spark, medium_extracts
):
    labels = dict(sample(medium_extracts, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, medium_extracts).filter("held_out").collect()
    toxic_preds, benign_preds = (
        [r.predicted for r in rows if labels.get(r.doc_id) == y] for y in (1, 0)
    )
    assert np.mean(toxic_preds) >= 0.7 and np.mean(benign_preds) <= 0.03


def test_held_out_labels_do_not_leak_into_training(spark, small_extracts, tmp_path):
    read_table(spark, small_extracts, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped = when(queries.held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df = read_table(spark, small_extracts, "labels").withColumn("toxic", flipped)
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    before, after = (
        queries.toxicity_scores(spark, str(folder))
        for folder in (small_extracts, tmp_path)
    )
    assert collect_by_id(before, "score") == pytest.approx(
        collect_by_id(after, "score")
    )


def test_detects_insult_next_to_unicode_punctuation(spark):
    # The insult is made up for the test.
    docs = make_corpus(
        spark, [f"you {'grobnik' if n < 20 else 'friend'} {n}" for n in range(200)]
    )
    model = ToxicityModel.fit(docs, docs.filter("doc_id < 10"), prior=0.1)
    texts = [
        "you “grobnik”",
        "¡grobnik!",
        "«\xa0grobnik\xa0»",
        "you—grobnik…",
        "you “friend”",
    ]
    assert collect_by_id(model.score(make_corpus(spark, texts)), "predicted") == dict(
        enumerate([1, 1, 1, 1, 0])
    )


def test_duplicates_of_long_toxic_documents_do_not_change_scores(
    spark, forum, tmp_path
):
    """The synthetic toxic texts have exact and near duplicates and share words with some benign posts."""
    rng = random.Random(12)
    toxic_texts = [" ".join([*rare_words(rng, 600), *INSULTS[:2]]) for _ in range(3)]
    posts = collect_by_id(forum, "text")
    held_out_posts = collect_by_id(forum.filter(queries.held_out()), "text")
    for doc_id in sorted(held_out_posts)[::2]:
        posts[doc_id] += " " + " ".join(rng.sample(toxic_texts[0].split()[:-2], 200))

    def compute_scores(cluster_size):
        duplicates = [
            apply_random_edits(rng, toxic_text, n % 3)
            for n in range(cluster_size)
            for toxic_text in toxic_texts
        ]
        train_ids = (
            spark.range(2000, 4000).toDF("doc_id").filter(~queries.held_out()).collect()
        )
        rows = [
            *posts.items(),
            *((row.doc_id, text) for row, text in zip(train_ids, duplicates)),
        ]
        docs = make_corpus(spark, rows)
        folder = f"{tmp_path}/{cluster_size}"
        docs.write.parquet(f"{folder}/documents.parquet")
        labeled_docs = docs.filter("doc_id % 3 = 0 OR doc_id >= 2000")
        labels_df = labeled_docs.selectExpr(
            "doc_id", "int(doc_id % 5 = 0 OR doc_id >= 2000) AS toxic"
        )
        labels_df.write.parquet(f"{folder}/labels.parquet")
        return collect_by_id(
            queries.toxicity_scores(spark, folder).filter("held_out"), "score"
        )

    scores_with_duplicates = compute_scores(cluster_size=200)
    flagged_ids = {
        doc_id for doc_id, score in scores_with_duplicates.items() if score >= 0.5
    }
    assert flagged_ids == {doc_id for doc_id in held_out_posts if doc_id % 5 == 0}
    assert scores_with_duplicates == pytest.approx(compute_scores(cluster_size=1))


def test_selects_every_feature_with_enough_support(spark):
    rng = random.Random(13)
    words = rare_words(rng, 2000)
    docs = make_corpus(
        spark,
        [
            shuffle_words(rng, words) if n < 5 else random_text(rng, 20)
            for n in range(50)
        ],
    )
    model = ToxicityModel.fit(docs, make_confirmed_ids(spark, range(5)), prior=0.1)
    assert len(model.cues) == len(
        {word[:size] for word in words for size in (*STEM_BYTES, None)}
    )
    assert collect_by_id(model.score(docs), "predicted") == {
        n: int(n < 5) for n in range(50)
    }


def test_training_prefers_confirmed_text_over_benign_near_duplicate(spark):
    rng = random.Random(14)
    benign_texts = [random_text(rng, 100, 400) for _ in range(100)]
    docs = make_corpus(
        spark, [*benign_texts, *(f"{text} grobnik" for text in benign_texts[:10])]
    )
    model = ToxicityModel.fit(
        docs, make_confirmed_ids(spark, range(100, 110)), prior=0.1
    )
    assert collect_by_id(model.score(docs), "predicted") == {
        n: int(n >= 100) for n in range(110)
    }


def test_selects_rare_feature_among_half_a_million_more_frequent_ones(
    spark, spread_out
):
    rng = random.Random(16)
    words = rare_words(rng, 100_000)
    insults = [f"grobnik {n}" for n in range(4)]
    long_texts = [shuffle_words(rng, words) for _ in range(11)]
    docs = make_corpus(
        spark, [*insults, *long_texts, *(random_text(rng, 20) for _ in range(75))]
    )
    model = ToxicityModel.fit(docs, make_confirmed_ids(spark, range(9)), prior=0.1)
    assert collect_by_id(
        model.score(make_corpus(spark, ["grobnik", words[0]])), "predicted"
    ) == {0: 1, 1: 0}
