"""Detect benchmark contamination in training documents by phrase search in a positional index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    least,
    lit,
    sequence,
    size,
    sort_array,
    transform,
)

from quaystar.llm.corpus import join_broadcast_or_salted, exclude_ids, working_tables
from quaystar.llm.positional_index import (
    PositionalIndex,
    build_postings,
    tokenize_words,
)
from quaystar.operators.columns import with_columns_once
from quaystar.runtime import materialize

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5


def compute_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
    slop: int = 0,
) -> DataFrame:
    """Build a temporary index of `docs` and run `compute_contamination_from_index` on it."""
    with working_tables(docs.sparkSession) as checkpoint:
        index = PositionalIndex(docs, checkpoint(build_postings(docs)))
        return materialize(
            compute_contamination_from_index(
                index, benchmark, width, threshold_percent, slop
            )
        )


def compute_contamination_from_index(
    index: PositionalIndex,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
    slop: int = 0,
) -> DataFrame:
    """Return `n_words`, `n_hit`, the matched `item_ids` and a `contaminated` flag per `doc_id`.

    A word is a hit if it lies in a match of an n-gram from `extract_item_ngrams`, including sloppy
    matches when `slop` is set. A document is contaminated if it has hits and they make up at least
    `threshold_percent` percent of its words.

    Documents are deduplicated as in `deduplicate_by_id`, and an empty table gives no rows. A null
    document or item text has no words, and long texts are never truncated. An item with a null id
    produces hits but is not listed. Duplicate items count once, and other columns are ignored.
    """
    ngrams = extract_item_ngrams(benchmark, width)
    matches = index.search(ngrams, slop)
    covered_positions = sequence("start", col("start") + size("phrase") - 1)
    hits = (
        matches.select("doc_id", explode(covered_positions).alias("position"))
        .groupBy("doc_id")
        .agg(collect_set("position").alias("positions"))
    )
    matched_items = (
        join_broadcast_or_salted(
            matches.select("doc_id", "phrase").distinct(), ngrams, "phrase"
        )
        .groupBy("doc_id")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    # A sloppy match can be shorter than its n-gram, so drop positions past the end of the text.
    valid_positions = F.filter("positions", lambda position: position < col("n_words"))
    n_hit = coalesce(array_size(valid_positions), lit(0)).cast("long")
    return (
        index.lengths()
        .join(hits.join(matched_items, "doc_id"), "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
            ((n_hit > 0) & (100 * n_hit >= threshold_percent * col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Remove contaminated documents, preserving all columns."""
    return exclude_ids(
        docs, compute_contamination(docs, benchmark).filter("contaminated")
    )


def extract_item_ngrams(benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Return `item_id` and `phrase` per `width`-word n-gram. A shorter text yields one phrase."""
    items = benchmark.select("item_id", "text")
    items = with_columns_once(items, {"words": tokenize_words(col("text"))})
    length = least(size("words"), lit(width))

    def get_ngram(start: Column) -> Column:
        return transform(sequence(start, start + length - 1), lambda i: get("words", i))

    phrases = transform(sequence(lit(0), size("words") - length), get_ngram)
    return items.filter(size("words") > 0).select(
        "item_id", explode(phrases).alias("phrase")
    )
