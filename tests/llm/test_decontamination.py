import hashlib
import random
import re

import pytest

from quaystar.llm import queries
from quaystar.llm.decontamination import (
    compute_contamination,
    compute_contamination_from_index,
    decontaminate,
)
from quaystar.llm.positional_index import PositionalIndex
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    apply_random_edits,
    random_text,
    sample,
)
from tests.support import row_multiset, make_df

RESULT_COLUMNS = ("n_words", "n_hit", "item_ids", "contaminated")


def make_benchmark(spark, items):
    return make_df(spark, "item_id long, text string", items)


def test_contamination_matches_brute_force_without_python_udfs(spark, spread_out):
    rng = random.Random(8)
    texts = [
        random_text(rng, size, vocabulary=30) for size in (1, 2, 12, 13, 14, 30, 40)
    ]
    items = [*enumerate(texts), (5, texts[5]), (20, texts[6]), (21, None), (22, "?!")]
    items += [(23, "École"), (24, "la " * 15), (None, "nameless item")]
    docs = [
        *EDGE_CASE_TEXTS,
        "la " * 20,
        "a nameless item",
        "École, école",
        random_text(rng, 100_000, 30),
    ]
    for _ in range(80):
        quoted = (
            apply_random_edits(rng, rng.choice(texts), rng.randrange(2))
            .upper()
            .replace(" ", ",\n")
        )
        docs.append(
            f"{random_text(rng, rng.randrange(300))} {quoted} {random_text(rng, rng.randrange(2))}"
        )
    actual = collect_by_id(
        compute_contamination(make_corpus(spark, docs), make_benchmark(spark, items)),
        *RESULT_COLUMNS,
    )
    assert actual == brute_force.contamination_by_document(list(enumerate(docs)), items)
    assert not re.search("Python|InPandas|InArrow", "".join(spread_out))


def test_contamination_threshold_is_five_percent_of_words(spark):
    rows = [
        (1, "needle" + " hay" * 19),
        (2, "needle" + " hay" * 20),
        (3, None),
        (3, None),
    ]
    clean_df = decontaminate(
        make_corpus(spark, [*rows, (None, "hay")]),
        make_benchmark(spark, [(1, "Needle")]),
    )
    assert row_multiset(clean_df, "doc_id") == {(2,): 1, (3,): 1}


def test_handles_long_text_with_overlapping_matches(spark):
    items = [(1, "la " * 13), (2, random_text(random.Random(1), 50_000))]
    result_df = compute_contamination(
        make_corpus(spark, ["la " * 200_000]), make_benchmark(spark, items)
    )
    assert collect_by_id(result_df, *RESULT_COLUMNS) == {
        0: (200_000, 200_000, [1], True)
    }


def test_empty_benchmark_flags_no_documents(spark):
    result_df = compute_contamination(
        make_corpus(spark, ["two words"]), make_benchmark(spark, [])
    )
    assert collect_by_id(result_df, *RESULT_COLUMNS) == {0: (2, 0, [], False)}


@pytest.mark.parametrize(("slop", "lists"), [(0, 1), (1, 2), (2, 4)])
def test_index_search_matches_full_scan(spark, tmp_path, slop, lists):
    rng = random.Random(slop)
    texts = [random_text(rng, rng.randrange(60), vocabulary=5) for _ in range(30)]
    phrases = {
        tuple(random_text(rng, rng.randint(1, 6), vocabulary=6).split())
        for _ in range(25)
    }

    def matches_at(phrase: tuple, words: list[str], start: int) -> bool:
        term_positions = enumerate(phrase, start)
        within_slop = (
            word in words[max(pos - slop, 0) : pos + slop + 1]
            for pos, word in term_positions
        )
        return words[start] == phrase[0] and all(within_slop)

    expected = [
        (doc_id, start, phrase, tuple(words[start : start + len(phrase)]) == phrase)
        for doc_id, words in enumerate(map(str.split, texts))
        for start in range(len(words))
        for phrase in phrases
        if matches_at(phrase, words, start)
    ]
    index = PositionalIndex.build(make_corpus(spark, texts), str(tmp_path / "index"))
    phrases_df = make_df(
        spark, "phrase array<string>", [(p,) for p in [*phrases, *phrases, [], None]]
    )
    actual = index.search(phrases_df, slop, lists).collect()
    assert sorted(
        (r.doc_id, r.start, tuple(r.phrase), r.exact) for r in actual
    ) == sorted(expected)


def test_slop_matches_phrase_with_inserted_word(spark, tmp_path):
    question = (
        "which river flows through the capital of the largest country on the continent"
    )
    docs = make_corpus(spark, [question.replace("capital", "old capital")])
    items = [(7, question)]
    PositionalIndex.build(docs, str(tmp_path / "index"))
    index = PositionalIndex.open(docs, str(tmp_path / "index"))
    for slop, expected_ids in ((0, []), (1, [7])):
        result_df = compute_contamination_from_index(
            index, make_benchmark(spark, items), slop=slop
        )
        assert collect_by_id(result_df, "item_ids") == {0: expected_ids}


def test_benchmark_overlap_matches_brute_force_on_sample(spark, medium_extracts):
    def build_expected_row(n_words, n_hit, item_ids, contaminated) -> tuple:
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        return n_words, n_hit, len(item_ids), digest, contaminated

    docs = sample(medium_extracts, "documents", "doc_id", "text")
    expected = brute_force.contamination_by_document(
        docs, sample(medium_extracts, "benchmark", "item_id", "text")
    )
    result_df = queries.benchmark_overlap(spark, medium_extracts)
    assert collect_by_id(result_df, *result_df.columns[1:]) == {
        i: build_expected_row(*row) for i, row in expected.items()
    }
    assert any(contaminated for *_, contaminated in expected.values())
