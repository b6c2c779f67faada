import random
from collections import Counter

import numpy as np
import pytest

from quaystar.llm import queries
from quaystar.llm.jaccard_join import JaccardJoin
from quaystar.llm.set_probing import Pack, SkipIndex, find_similar_sets
from quaystar.llm.shingle_sets import build_weighted_sets
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    apply_random_edits,
    random_text,
    sample,
)
from tests.support import row_multiset


def generate_near_duplicates(seed: int) -> list:
    """Generate copies, edit chains, truncated or padded texts and shared passages near the threshold."""
    rng = random.Random(seed)
    passage = random_text(rng, 60)
    template = random_text(rng, 120)
    texts = [
        random_text(rng, rng.randrange(1, 150), vocabulary=rng.choice([2, 900]))
        for _ in range(40)
    ]
    for _ in range(160):
        source = rng.choice(texts)
        truncated = " ".join(source.split()[rng.randrange(12) :])
        texts.append(
            rng.choice(
                [
                    source,
                    source.upper(),
                    truncated,
                    *[apply_random_edits(rng, source, 2)] * 3,
                ]
            )
        )
    texts += [apply_random_edits(rng, template, rng.randrange(6)) for _ in range(90)]
    texts += [f"{passage} {random_text(rng, rng.randrange(25))}" for _ in range(50)]
    texts += 2 * EDGE_CASE_TEXTS
    rng.shuffle(texts)
    return texts


def shingle_sets(texts: list, width: int = 5) -> dict[int, frozenset]:
    return {
        doc_id: brute_force.shingles(text, width) for doc_id, text in enumerate(texts)
    }


def test_weighted_sets_preserve_sizes_and_overlaps(spark):
    texts = generate_near_duplicates(1)
    sets = shingle_sets(texts)
    weighted_sets = build_weighted_sets(make_corpus(spark, texts, 5)).collect()
    assert len(weighted_sets) == len(texts)
    for left in weighted_sets:
        assert left.size == len(sets[left.doc_id]) and left.tokens == sorted(
            set(left.tokens)
        )
        weights = dict(zip(left.tokens, left.weights))
        for right in weighted_sets:
            overlap = sum(weights.get(token, 0) for token in right.tokens)
            assert left is right or overlap == len(
                sets[left.doc_id] & sets[right.doc_id]
            )


@pytest.mark.parametrize(
    "join", [JaccardJoin(), JaccardJoin(percent=55, width=3, pack_sets=12)]
)
def test_components_match_brute_force(spark, join):
    texts = generate_near_duplicates(join.percent)
    actual = collect_by_id(
        join.classes(make_corpus(spark, texts)), "n_shingles", "component_id"
    )
    assert actual == brute_force.classes(shingle_sets(texts, join.width), join.percent)


def test_components_match_brute_force_with_small_packs_and_no_broadcast(
    spark, spread_out
):
    texts = generate_near_duplicates(3)
    result_df = JaccardJoin(pack_sets=4).classes(make_corpus(spark, texts))
    assert collect_by_id(
        result_df, "n_shingles", "component_id"
    ) == brute_force.classes(shingle_sets(texts))


@pytest.mark.parametrize("percent", [30, 80, 100])
def test_emits_each_similar_pair_of_distinct_sets_once(spark, percent):
    texts = generate_near_duplicates(4)
    sets = shingle_sets(texts)
    min_ids = {
        shingles: doc_id for doc_id, shingles in reversed(sets.items()) if shingles
    }
    pairs_df, duplicates_df = JaccardJoin(percent, pack_sets=7).pairs(
        make_corpus(spark, texts)
    )
    expected = brute_force.similar_pairs(
        {doc_id: shingles for shingles, doc_id in min_ids.items()}, percent
    )
    assert row_multiset(pairs_df, "a", "b", "overlap") == {
        (*pair, n): 1 for pair, n in expected.items()
    }
    expected_duplicates = {
        doc_id: min_ids[shingles]
        for doc_id, shingles in sets.items()
        if shingles and min_ids[shingles] != doc_id
    }
    assert collect_by_id(duplicates_df, "representative") == expected_duplicates


def test_link_counts_match_brute_force(spark):
    texts = generate_near_duplicates(5)
    sets = shingle_sets(texts)
    distinct_sets = dict(enumerate(set(sets.values())))
    degrees = Counter(
        distinct_sets[set_id]
        for pair in brute_force.similar_pairs(distinct_sets)
        for set_id in pair
    )
    result_df = JaccardJoin(pack_sets=7).link_counts(make_corpus(spark, texts))
    assert collect_by_id(result_df, "n_links") == {
        doc_id: degrees[shingles] for doc_id, shingles in sets.items()
    }


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c d", "a b c d e", "p q r", "p q r s"]
    actual = collect_by_id(
        JaccardJoin(width=1).classes(make_corpus(spark, texts)), "component_id"
    )
    assert actual == {0: 0, 1: 0, 2: 2, 3: 3}


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(6)
    comparison_counts = []
    original_tiles = JaccardJoin._tiles
    template = random_text(rng, 200)
    texts = [template] * 1000 + [
        apply_random_edits(rng, template, rng.randint(1, 3)) for _ in range(3000)
    ]

    def count_comparisons(*args):
        tiles_df = original_tiles(*args)
        pair_count_df = tiles_df.selectExpr(
            "sum(size(probes) * size(coalesce(indexed, probes)))"
        )
        comparison_counts.append(pair_count_df.first()[0] or 0)
        return tiles_df

    monkeypatch.setattr(JaccardJoin, "_tiles", count_comparisons)
    result_df = JaccardJoin().classes(make_corpus(spark, texts))
    assert row_multiset(result_df, "component_id", "component_size") == {
        (0, 4000): 4000
    }
    assert sum(comparison_counts) < 10 * len(texts)


def test_similar_probes_read_only_differing_posting_lists(monkeypatch):
    sets = [np.delete(np.arange(100), missing) for missing in range(50)]
    ids, tokens = np.arange(50), np.concatenate(sets)
    pack = Pack(
        ids, ids, np.full(50, 99), 99 * np.arange(51), tokens, np.ones_like(tokens)
    )
    assert len(SkipIndex(pack, 80).reaching(5, size=99)) == 49
    assert len(SkipIndex(pack, 80).reaching(15, size=99)) == 0

    tokens_read = []
    original_lookup = SkipIndex.holding
    monkeypatch.setattr(
        SkipIndex,
        "holding",
        lambda *args: tokens_read.append(args[1]) or original_lookup(*args),
    )
    overlaps = np.concatenate(
        [overlap for _, _, overlap in find_similar_sets(pack, pack, 80)]
    )
    assert overlaps.tolist() == [98] * (50 * 49 // 2)
    assert tokens_read.count(99) == 1


def test_deduplicate_keeps_one_document_per_component(spark):
    rng = random.Random(7)
    long_text = random_text(rng, 300_000)
    rows = [
        (9, long_text),
        (4, apply_random_edits(rng, long_text, 50)),
        (5, "x"),
        (5, "x"),
        (None, "y"),
        (6, None),
    ]
    deduplicated_df = JaccardJoin().deduplicate(
        make_corpus(spark, [*rows, (7, None), (8, "X")])
    )
    assert row_multiset(deduplicated_df, "doc_id") == {
        (4,): 1,
        (5,): 1,
        (6,): 1,
        (7,): 1,
    }


def test_components_match_brute_force_on_sample(spark, small_extracts):
    docs = sample(small_extracts, "documents", "doc_id", "text")
    expected = brute_force.classes(
        {doc_id: brute_force.shingles(text) for doc_id, text in docs}
    )
    result_df = queries.near_duplicate_classes(spark, small_extracts)
    assert collect_by_id(result_df, "n_shingles", "component_id") == expected
