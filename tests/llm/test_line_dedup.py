import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quaystar.llm import queries
from quaystar.llm.line_dedup import (
    dedup_lines,
    is_within_edit_distance,
    without_repeated_lines,
)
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

FOOTER = "this page was last changed by its owner on Monday"


def test_keeps_first_occurrence_of_exact_and_near_duplicate_lines(spark):
    texts = [
        f"Home\n\n{FOOTER}\nHome",
        f"  Home \nAbout\n{FOOTER.replace('Monday', 'Friday')}\n",
        f"Note: {FOOTER}\n{FOOTER.replace('its owner', 'a robot')}\nhome",
    ]
    deduped_df = dedup_lines(make_corpus(spark, texts)).selectExpr(
        "row.*", "* EXCEPT (row)"
    )
    assert collect_by_id(
        deduped_df, "text", "n_lines", "n_repeats", "n_near_repeats"
    ) == {
        0: (f"Home\n\n{FOOTER}", 3, 1, 0),
        1: ("About\n", 3, 1, 1),
        2: (f"{FOOTER.replace('its owner', 'a robot')}\nhome", 3, 0, 1),
    }


@pytest.mark.parametrize(
    ("max_edits", "min_words"), [(0, 1), (1, 2), (1, 8), (2, 5), (3, 7)]
)
def test_dedup_lines_matches_brute_force(spark, spread_out, max_edits, min_words):
    rng = random.Random(max_edits)
    lines = [random_text(rng, rng.randrange(1, 16), vocabulary=6) for _ in range(40)]
    for _ in range(260):
        lines.append(
            apply_random_edits(
                rng, rng.choice(lines), rng.randrange(max_edits + 3), vocabulary=6
            )
        )
    rng.shuffle(lines)
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(lines[i : i + 5]) for i in range(0, 300, 5)),
        *EDGE_CASE_TEXTS,
    ]
    actual = collect_by_id(
        dedup_lines(make_corpus(spark, texts), max_edits, min_words).select("row.*"),
        "text",
    )
    assert actual == dict(
        enumerate(brute_force.deduplicate_lines(texts, max_edits, min_words))
    )


def test_handles_skewed_boilerplate_and_very_long_texts(spark, spread_out):
    rng = random.Random(5)
    long_line = random_text(rng, 150_000)
    many_lines = "\n".join(map(str, range(50_000)))
    texts = [
        long_line,
        apply_random_edits(rng, long_line, 1),
        many_lines,
        many_lines,
        *(f"{FOOTER} {n}" for n in range(5000)),
    ]
    actual = collect_by_id(without_repeated_lines(make_corpus(spark, texts)), "text")
    assert actual == {0: long_line, 2: many_lines, 4: f"{FOOTER} 0"}


def test_drops_only_documents_emptied_by_deduplication(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "a\n"),
        (3, None),
        (4, ""),
        (None, "b"),
        (5, "b"),
        (5, "c"),
    ]
    actual = row_multiset(without_repeated_lines(make_corpus(spark, rows)))
    assert actual == {(1, "a"): 1, (3, None): 1, (4, ""): 1, (5, "c"): 1}


def test_rejects_max_edits_too_large_for_min_words(spark):
    with pytest.raises(ValueError, match="max_edits"):
        dedup_lines(make_corpus(spark, []), max_edits=3, min_words=3)


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("ab", max_size=7), st.text("ab", max_size=7), st.integers(0, 3))
def test_is_within_edit_distance_matches_brute_force(left, right, max_edits):
    assert is_within_edit_distance(left, right, max_edits) == (
        brute_force.edit_distance(left, right) <= max_edits
    )


def test_sample_duplicate_counts_reconcile_with_removed_lines(spark, small_extracts):
    def tokenize_lines(texts) -> list[tuple]:
        tokenized = (
            brute_force.words(line) for text in texts for line in text.split("\n")
        )
        return [tuple(words) for words in tokenized if words]

    rows = queries.deduplicated_lines(spark, small_extracts).collect()
    before = tokenize_lines(
        text for (text,) in sample(small_extracts, "documents", "text")
    )
    after = tokenize_lines(row.text for row in rows)
    assert len(after) == len(set(after))
    assert sum(row.n_repeats for row in rows) == len(before) - len(set(before))
    assert sum(row.n_near_repeats for row in rows) == len(set(before) - set(after)) > 0
