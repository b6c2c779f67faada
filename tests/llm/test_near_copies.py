import random

from quaystar.llm.jaccard_join import JaccardJoin
from quaystar.llm.near_copies import cluster_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    apply_random_edits,
    random_text,
)


def test_clusters_match_jaccard_join_over_all_texts(spark):
    rng = random.Random(15)
    originals = [random_text(rng, rng.randrange(1, 150)) for _ in range(300)]
    duplicates = [
        apply_random_edits(rng, text, rng.randrange(4)) for text in originals[:100] * 2
    ]
    docs = make_corpus(
        spark, [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE ", *originals, *duplicates]
    )
    expected = collect_by_id(
        JaccardJoin().classes(docs).filter("component_size > 1"), "component_id"
    )
    assert len(expected) > 100
    assert collect_by_id(cluster_near_duplicates(docs), "component_id") == expected
