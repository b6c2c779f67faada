"""All names, numbers, addresses and credentials here are synthetic test data."""

import hashlib
import random

import numpy as np
import pytest

from quaystar.llm import queries
from quaystar.llm.pii import (
    PRIOR,
    PiiModel,
    estimate_reliabilities,
    find_pii,
    propose_spans,
)
from quaystar.llm.pii_labelers import (
    PII_KINDS,
    LABELERS,
    by_form,
    by_gazetteer,
    find_candidates,
)
from tests.llm.brute_force import certain_spans
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, make_corpus, sample

HIGH_CONFIDENCE_KINDS = [name for name, kind in PII_KINDS.items() if kind.certain]

PII_EXAMPLES = [
    ("name", "We met Dr. ", "Maria Okonkwo"),
    ("name", "a letter from ", "James Halloran"),
    ("local_phone", "please call ", "(212) 555-0147"),
    ("national_id", "SSN ", "219-09-9999"),
    ("iban", "pay into ", "DE89 3704 0044 0532 0130 00"),
    ("secret", 'token = "', "3f9a1c07be5d4e2288f0a6b1"),
    ("birth_date", "she was born on ", "04/07/1981"),
    ("address", "he lives at ", "12 Larkspur Street"),
]
NON_PII_EXAMPLES = [
    "the General Public License applies",
    "it was built on 2021-03-04 in New York",
    "commit: 3f9a1c07be5d4e2288f0a6b1",
    "order 000-00-0000 and part 123-111-2222",
    "Buy Buy Buy",
    "DE00 3704 0044 0532 0130 00 and 4111 1111 1111 1112 and 1.2.3.400 and +1 23",
]


def test_high_confidence_spans_match_brute_force(spark):
    rng = random.Random(9)
    fragments = [
        *"@.+- ()\né😀a",
        "25",
        "256",
        "007",
        "1.2.3",
        "x@y.z",
        "+33 6",
        "4111 1111 1111 1111",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)),
    ]
    spans_by_id = collect_by_id(find_pii(make_corpus(spark, texts)), "spans")
    actual = {
        i: [span[:3] for span in doc_spans if span.kind in HIGH_CONFIDENCE_KINDS]
        for i, doc_spans in spans_by_id.items()
    }
    assert actual == dict(enumerate(map(certain_spans, texts)))
    assert {span[0] for spans in actual.values() for span in spans} == set(
        HIGH_CONFIDENCE_KINDS
    )


def test_labeler_votes_detect_pii_without_false_positives(spark):
    texts = [f"é\n{prefix}{value}" for _, prefix, value in PII_EXAMPLES]
    spans_by_id = collect_by_id(
        find_pii(make_corpus(spark, [*texts, *NON_PII_EXAMPLES])), "spans"
    )
    for doc_id, (kind, _, value) in enumerate(PII_EXAMPLES):
        spans = [
            (span.kind, texts[doc_id][span.start : span.end])
            for span in spans_by_id.pop(doc_id)
        ]
        assert spans == [(kind, value)]
    assert not any(spans_by_id.values())


def test_propose_spans_does_not_skip_lines_with_candidates(spark):
    # These keys are fake.
    keys = [
        f"{prefix}madeupforthetest" for prefix in ("AKIA", "ghp_", "sk_live_", "xoxb-")
    ]
    lines = [
        *keys,
        "ann@mail.example",
        "clean",
        *NON_PII_EXAMPLES,
        *(value for *_, value in PII_EXAMPLES),
    ]
    candidates_by_id = collect_by_id(
        propose_spans(make_corpus(spark, [f"é\n{line}" for line in lines])),
        "candidates",
    )
    for doc_id, line in enumerate(lines):
        expected = [
            (span.kind, span.start + 2, span.end + 2) for span in find_candidates(line)
        ]
        assert [span[:3] for span in candidates_by_id[doc_id]] == expected
    assert all(
        candidates_by_id[doc_id][0].kind == "secret" for doc_id in range(len(keys))
    )


def test_estimates_reliabilities_from_labeler_agreement_alone():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.55])
    labels = np.where(rng.random((40_000, 1)) < PRIOR, 1, -1)
    is_correct = rng.random((40_000, 4)) < true_reliabilities
    has_vote = rng.random((40_000, 4)) < 0.7
    vote_matrix = np.where(is_correct, labels, -labels) * has_vote
    votes, counts = np.unique(vote_matrix, axis=0, return_counts=True)
    estimated = estimate_reliabilities(votes, np.full(len(votes), np.nan), counts)
    assert estimated == pytest.approx(true_reliabilities, abs=0.02)


def test_contradicted_labeler_gets_low_reliability(spark):
    invalid_cards = [f"4111 1111 1111 1112 no. {i}" for i in range(300)]
    model = PiiModel.fit(propose_spans(make_corpus(spark, invalid_cards)))
    reliabilities = dict(zip(LABELERS, model.reliabilities))
    assert reliabilities[by_gazetteer] < 0.2 < 0.9 < reliabilities[by_form]


def test_redaction_replaces_only_pii_spans(spark, tmp_path):
    texts = [
        "😀 10.0.0.1, ann@mail.example.",
        "root@10.0.0.1 is one span",
        "clean",
        "",
        None,
    ]
    docs = make_corpus(spark, [*texts, "Dear Maria Okonkwo, " * 20_000])
    PiiModel.fit(propose_spans(docs)).save(spark, f"{tmp_path}/model")
    redacted = collect_by_id(
        PiiModel.load(spark, f"{tmp_path}/model").redact(docs), "text"
    )
    assert redacted.pop(5) == "Dear [NAME], " * 20_000
    assert redacted == dict(
        enumerate(["😀 [IP], [EMAIL].", "[EMAIL] is one span", *texts[2:]])
    )


def test_long_character_runs_take_linear_time(spark):
    texts = [
        "a" * 500_000 + " b@c.de",
        "7" * 500_000,
        "1." * 3 + "0" * 9000,
        "+1" + " " * 500_000,
    ]
    spans_by_id = collect_by_id(find_pii(make_corpus(spark, texts)), "spans")
    kinds = [[span.kind for span in spans_by_id[doc_id]] for doc_id in range(4)]
    assert kinds == [["email"], [], ["ip"], []]


def test_sample_digests_match_brute_force(spark, medium_extracts):
    rows_by_id = {
        row.doc_id: row
        for row in queries.personal_data(spark, medium_extracts).collect()
    }
    for doc_id, text in sample(medium_extracts, "documents", "doc_id", "text"):
        row, spans = rows_by_id[doc_id], certain_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert row.spans.startswith(serialized) and (
            row.spans == serialized or "token" in text.lower()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in HIGH_CONFIDENCE_KINDS
        )
    assert any("secret:" in row.spans for row in rows_by_id.values())
