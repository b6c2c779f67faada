"""Document quality rules, with results stored in a ledger of failure bitmasks.

The texts are scanned once. The ledger holds each document's metrics and one bit per failed rule,
and is roughly a hundred times smaller than the corpus. A policy is a mask over those bits, so
evaluating another policy or running a rule ablation never rescans the texts.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    col,
    count,
    expr,
    inline,
    lit,
    posexplode,
)

from quaystar.llm.arrays import (
    Words,
    lengths_to_offsets,
    character_table,
    code_points,
    mix64,
    to_struct_array,
    utf8_bytes,
)
from quaystar.llm.corpus import apply_text_udf, row_struct

SYMBOL_PATTERN = "[#*$%&|<>]"
SENTENCE_END_PATTERN = "[.!?。！？؟।]"
REPEAT_WINDOW = 5

MEASUREMENTS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a window of REPEAT_WINDOW words that the text holds twice or more",
    "n_lines": "lines with a word",
    "n_echo_words": "words that equal the word before them",
    "n_letters": "letters of any script",
    "n_capitals": "upper-case letters",
    "n_sentence_ends": "characters among SENTENCE_ENDS",
}

# Failure condition of each rule. A rule's bit index is its position here, and stored ledgers depend
# on that: append new rules, and new thresholds for existing rules, at the end.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "symbol_heavy": "100 * n_symbols > 10 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 12 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "stuttering": "100 * n_echo_words > 30 * n_words",
    "shouting": "100 * n_capitals > 60 * n_letters",
    "few_letters": "100 * n_letters < 40 * word_chars",
    "short": "n_words < 50",
    "no_sentences": "200 * n_sentence_ends < n_words",
}


def rules_to_bitmask(rules: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules. A document is kept only if it passes all of them."""

    version: int
    rules: tuple[str, ...]

    def violations(self) -> Column:
        return col("failed_rules").bitwiseAND(rules_to_bitmask(self.rules))

    def keeps(self) -> Column:
        return self.violations() == 0


BASE_POLICY = Policy(1, ("too_few_words", "repeated_passages"))
STANDARD_POLICY = Policy(
    2,
    (
        *BASE_POLICY.rules,
        "symbol_heavy",
        "odd_word_length",
        "repeated_lines",
        "stuttering",
        "shouting",
        "few_letters",
    ),
)
STRICT_POLICY = Policy(3, (*STANDARD_POLICY.rules, "short", "no_sentences"))


def build_ledger(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, the `MEASUREMENTS` and the `failed_rules` bitmask for each row.

    A null text is treated as empty and fails `too_few_words`. Texts are never truncated. Rows are
    processed independently, so null and duplicate ids pass through unchanged, and empty input
    produces no rows. Other columns are ignored.
    """
    return _evaluate_rules(docs, col("doc_id"))


def apply_policy(ledger_df: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add the `kept` flag and the `policy_version` that produced it to the ledger."""
    return ledger_df.withColumns(
        {"kept": policy.keeps(), "policy_version": lit(policy.version)}
    )


def passing_documents(docs: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Return the rows that pass `policy`, unchanged. Rules run inline to avoid a shuffle."""
    return (
        _evaluate_rules(docs, row_struct(docs).alias("row"))
        .filter(policy.keeps())
        .select("row.*")
    )


def compute_ablations(
    ledger_df: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return each `rule` with its `in_policy` flag, `failing` document count and marginal impact.

    `decisive_docs` and `decisive_words` count what `policy` would recover by dropping the rule, or
    filter out by adding it. An empty ledger produces no rows.
    """
    mask_counts_df = ledger_df.groupBy("failed_rules").agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    by_rule_df = mask_counts_df.select(
        "*", posexplode(lit(list(RULES))).alias("bit", "rule")
    )
    fails_rule = bit_get("failed_rules", "bit") == 1
    is_decisive = fails_rule & (
        policy.violations().bitwiseAND(expr("~shiftleft(1L, bit)")) == 0
    )
    return by_rule_df.groupBy(
        "bit", "rule", col("rule").isin(*policy.rules).alias("in_policy")
    ).agg(
        F.sum(fails_rule.cast("long") * col("docs")).alias("failing"),
        F.sum(is_decisive.cast("long") * col("docs")).alias("decisive_docs"),
        F.sum(is_decisive.cast("long") * col("words")).alias("decisive_words"),
    )


def compare_policies(ledger_df: DataFrame, old: Policy, new: Policy) -> DataFrame:
    """Return `docs`, `words` and the combined failure bitmask per pair of old and new outcomes."""
    return ledger_df.groupBy(
        old.keeps().alias("kept_before"), new.keeps().alias("kept_after")
    ).agg(
        count("*").alias("docs"),
        F.sum("n_words").alias("words"),
        bit_or("failed_rules").alias("failed_by_any"),
    )


def _evaluate_rules(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    metrics = apply_text_udf(
        docs.sparkSession,
        _compute_text_metrics,
        ", ".join(f"{m} long" for m in MEASUREMENTS),
    )
    bitmask_expr = " | ".join(
        f"if({condition}, {rules_to_bitmask([rule])}L, 0L)"
        for rule, condition in RULES.items()
    )
    metrics_df = docs.select(passthrough_col, inline(array(metrics)))
    return metrics_df.withColumn("failed_rules", expr(bitmask_expr))


def _compute_text_metrics(texts: pa.StringArray) -> pa.StructArray:
    words = Words.of(texts)
    characters = code_points(utf8_bytes(texts)[0].tobytes().decode())
    lengths = pc.utf8_length(texts).to_numpy()
    whitespace_counts = pc.binary_length(texts).to_numpy() - _segment_sums(
        words.ends - words.starts, words.bounds
    )
    lines_by_text = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    repeats_previous = (words.hashes[1:] == words.hashes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )

    def count_characters(predicate) -> np.ndarray:
        return _segment_sums(
            character_table(predicate)[characters], lengths_to_offsets(lengths)
        )

    metrics = {
        "n_words": words.counts,
        "word_chars": lengths - whitespace_counts,
        "n_symbols": pc.count_substring_regex(texts, SYMBOL_PATTERN),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_text],
        "n_repeat_words": _segment_sums(_in_repeated_window(words), words.bounds),
        "n_lines": [len(lines) for lines in lines_by_text],
        "n_echo_words": np.bincount(
            words.owners[1:][repeats_previous], minlength=len(texts)
        ),
        "n_letters": count_characters(str.isalpha),
        "n_capitals": count_characters(str.isupper),
        "n_sentence_ends": pc.count_substring_regex(texts, SENTENCE_END_PATTERN),
    }
    return to_struct_array(metrics)


def _in_repeated_window(words: Words) -> np.ndarray:
    window_starts, hashes = words.windows(REPEAT_WINDOW)
    hashes += mix64(np.arange(len(words.counts)))[words.owners[window_starts]]
    order = np.argsort(hashes)
    duplicate_indices = np.flatnonzero(np.diff(hashes[order]) == 0)
    repeated_starts = window_starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_covered = np.zeros(len(words.starts), bool)
    is_covered[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return is_covered


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(offsets) - 1, np.int64)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=np.int64
    )
    return sums
