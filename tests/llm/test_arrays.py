import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quaystar.llm.arrays import Words
from quaystar.llm.corpus import limit_batch_bytes
from tests.llm import brute_force

TEXTS = st.lists(st.text(" \t\n\x00.abé漢😀 ", max_size=60), min_size=1, max_size=6)


def decode_words(words: Words) -> list[str]:
    return [
        words.data[a:b].tobytes().decode() for a, b in zip(words.starts, words.ends)
    ]


@settings(deadline=None, database=None)
@given(TEXTS, st.booleans())
def test_words_and_offsets_match_regex_split(texts, split_on_punctuation):
    words = Words.of(pa.array(["skipped", *texts]).slice(1), split_on_punctuation)
    split = brute_force.plain_words if split_on_punctuation else brute_force.words
    assert decode_words(words) == [word for text in texts for word in split(text)]
    starts, ends = (
        words.in_code_points(offsets, words.owners)
        for offsets in (words.starts, words.ends)
    )
    assert [
        texts[i][a:b] for i, a, b in zip(words.owners, starts, ends)
    ] == decode_words(words)


def test_hashes_are_equal_only_for_equal_words():
    variants = [
        "a" * pos + char + "a" * suffix_len
        for pos in range(70)
        for char in "b\0"
        for suffix_len in (0, 9)
    ]
    words = Words.of(pa.array([" ".join(variants), "\t".join(variants)]))
    assert (
        len(set(words.hashes))
        == len(set(zip(words.hashes, decode_words(words))))
        == len(variants)
    )


def test_limits_batch_size_without_splitting_or_dropping_texts():
    texts = ["x" * size for size in (0, 30, 500, 0, 0, 60, 60, 60, 1)]
    batches = [
        b["text"].tolist()
        for b in limit_batch_bytes([pa.record_batch({"text": texts})], size=100)
    ]
    assert list(np.concatenate(batches)) == texts
    assert all(sum(map(len, batch[1:])) <= 100 for batch in batches)
