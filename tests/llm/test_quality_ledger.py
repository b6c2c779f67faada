import random

import pytest

from quaystar.llm import queries
from quaystar.llm.quality_ledger import (
    BASE_POLICY,
    MEASUREMENTS,
    RULES,
    STANDARD_POLICY,
    STRICT_POLICY,
    Policy,
    compute_ablations,
    apply_policy,
    build_ledger,
    compare_policies,
    rules_to_bitmask,
    passing_documents,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    random_text,
    sample,
)
from tests.support import row_multiset

COMPARED_METRICS = list(MEASUREMENTS)[:5]
SENTENCE = (
    "The harbour opens early, and most ships have left again before the evening tide."
)

# Synthetic texts, each paired with the standard policy rules it violates.
CASES = [
    (SENTENCE, []),
    ("Far too short.", ["too_few_words"]),
    (f"{SENTENCE} {SENTENCE}", ["repeated_passages"]),
    (SENTENCE.replace(" ", " #"), ["symbol_heavy"]),
    (" ".join("abcdefghijkl"), ["odd_word_length"]),
    (f"{SENTENCE}\nMenu\nMenu\nMenu\nMenu", ["repeated_lines"]),
    (" ".join(f"{word} {word}" for word in SENTENCE.split()), ["stuttering"]),
    (SENTENCE.upper(), ["shouting"]),
    (" ".join(map(str, range(100, 120))), ["few_letters"]),
    (SENTENCE.upper().replace(" ", " #"), ["shouting", "symbol_heavy"]),
]


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    """Round-trip the ledger through Parquet so that consumers cannot access the source text."""
    folder = str(tmp_path_factory.mktemp("quality") / "ledger")
    build_ledger(make_corpus(spark, [text for text, _ in CASES])).write.parquet(folder)
    return spark.read.parquet(folder)


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    repetitive_texts = [
        "\n".join(random_text(rng, rng.randrange(4), 2) for _ in range(9))
        for _ in range(40)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        "a a a a a a",
        "x\r\nx\nx\r\n \n ",
        random_text(rng, 400_000, 20),
    ]
    metrics = collect_by_id(build_ledger(make_corpus(spark, texts)), *COMPARED_METRICS)
    assert metrics == dict(enumerate(map(brute_force.measurements, texts)))


def test_each_rule_sets_its_own_bit(ledger):
    violations = collect_by_id(
        ledger.withColumn("bits", STANDARD_POLICY.violations()), "bits"
    )
    assert violations == {
        doc_id: rules_to_bitmask(rules) for doc_id, (_, rules) in enumerate(CASES)
    }


def test_policy_bitmasks_are_backward_compatible():
    assert [
        rules_to_bitmask(policy.rules)
        for policy in (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)
    ] == [0x3, 0xFF, 0x3FF]


def test_stricter_policies_keep_fewer_documents(ledger):
    for policy, expected_count in (
        (BASE_POLICY, 8),
        (STANDARD_POLICY, 1),
        (STRICT_POLICY, 0),
    ):
        verdict_counts = row_multiset(
            apply_policy(ledger, policy), "kept", "policy_version"
        )
        assert verdict_counts[True, policy.version] == expected_count
    changes = row_multiset(
        compare_policies(ledger, BASE_POLICY, STANDARD_POLICY),
        "kept_before",
        "kept_after",
        "docs",
    )
    assert set(changes) == {(True, True, 1), (True, False, 7), (False, False, 2)}


def test_ablations_match_toggling_each_rule(ledger):
    rows = ledger.collect()

    def get_passing_word_counts(policy: Policy) -> list[int]:
        return [
            row.n_words
            for row in rows
            if not row.failed_rules & rules_to_bitmask(policy.rules)
        ]

    report = {row.rule: row for row in compute_ablations(ledger).collect()}
    assert set(report) == set(RULES) and report["shouting"].failing == 2
    for rule, row in report.items():
        before, after = map(
            get_passing_word_counts,
            (STANDARD_POLICY, Policy(0, tuple({*STANDARD_POLICY.rules} ^ {rule}))),
        )
        assert row.in_policy == (rule in STANDARD_POLICY.rules)
        assert row.decisive_docs == abs(len(after) - len(before))
        assert row.decisive_words == abs(sum(after) - sum(before))


def test_filter_leaves_passing_rows_unchanged(spark):
    rows = [(1, SENTENCE), (1, SENTENCE), (None, SENTENCE), (2, None), (3, "")]
    assert row_multiset(passing_documents(make_corpus(spark, rows))) == {
        (1, SENTENCE): 2,
        (None, SENTENCE): 1,
    }


def test_sample_verdicts_match_quality_labels(spark, medium_extracts):
    verdicts_df = queries.quality_verdicts(spark, medium_extracts)
    texts = dict(sample(medium_extracts, "documents", "doc_id", "text"))
    expected_metrics = {
        doc_id: brute_force.measurements(text) for doc_id, text in texts.items()
    }
    assert collect_by_id(verdicts_df, *COMPARED_METRICS) == expected_metrics
    base_failed = {
        doc_id: m[0] < 10 or 100 * m[4] > 20 * m[0]
        for doc_id, m in expected_metrics.items()
    }
    assert collect_by_id(verdicts_df, "base_failed") == base_failed
    kept_by_id = collect_by_id(verdicts_df, "kept")
    labels = sample(medium_extracts, "labels", "doc_id", "quality")
    n_correct = sum(
        kept_by_id[doc_id] == (is_high_quality and not base_failed[doc_id])
        for doc_id, is_high_quality in labels
    )
    assert n_correct >= 0.99 * len(labels)
