"""A positional inverted index of a corpus, for phrase and proximity search, in plain Spark SQL.

The index is partitioned by document, so building it needs no shuffle: each task writes one segment
of postings (term, doc_id, position), sorted by term. A search subtracts each term's offset in the
phrase from its positions, so all postings of a match have the same start position. Posting lists
are intersected rarest term first, and the remaining candidates are verified against the text.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    exists,
    explode,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from quaystar.llm.corpus import (
    Keep,
    distinct_doc_ids,
    join_broadcast_or_salted,
    deduplicate_by_id,
    select_texts,
    working_tables,
)
from quaystar.operators.columns import with_columns_once
from quaystar.runtime import materialize

# Matches ASCII letters and digits, and all non-ASCII characters. The equivalent negated class of
# separators is much slower, especially on executors with many cores.
WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"

# Sentinel indexed as the last word of each document, so its position is the document length.
END_OF_TEXT = ""

# Further posting lists are longer; intersecting them costs more than verifying the few candidates.
INTERSECTED_LISTS = 2


def tokenize_words(text: Column) -> Column:
    """Split `text` into words, lowercasing ASCII letters only. Null returns an empty array."""
    text = coalesce(text, lit(""))
    lowercased = when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


def build_postings(docs: DataFrame) -> DataFrame:
    """Build the index segments to be written as Parquet; a `term` is the hash of a word.

    Rows are first deduplicated with `deduplicate_by_id`. Only `doc_id` and `text` are used.
    """
    words = concat(tokenize_words(col("text")), array(lit(END_OF_TEXT)))
    return (
        select_texts(deduplicate_by_id(docs))
        .select("doc_id", posexplode(words).alias("position", "word"))
        .select(xxhash64("word").alias("term"), "doc_id", "position")
        .sortWithinPartitions("term")
    )


@dataclass(frozen=True)
class PositionalIndex:
    """An index over `docs`, backed by the stored output of `build_postings`."""

    docs: DataFrame
    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> "PositionalIndex":
        """Write a reusable index of `docs` to a new directory at `path`, and open it."""
        build_postings(docs).write.parquet(path)
        return cls.open(docs, path)

    @classmethod
    def open(cls, docs: DataFrame, path: str) -> "PositionalIndex":
        return cls(docs, docs.sparkSession.read.parquet(path))

    def lengths(self) -> DataFrame:
        """Return each `doc_id` with its word count, `n_words`."""
        end_markers = self.postings.filter(col("term") == xxhash64(lit(END_OF_TEXT)))
        return end_markers.select(
            "doc_id", col("position").cast("long").alias("n_words")
        )

    def search(
        self, phrases: DataFrame, slop: int = 0, lists: int = INTERSECTED_LISTS
    ) -> DataFrame:
        """Find all matches of each `phrase` (a word array), with `doc_id`, `start` and `exact`.

        A phrase matches at word position `start` if its first word is at that position and every
        other word is within `slop` positions of where it would be in an exact match. Null and empty
        phrases never match, and duplicate phrases are searched once. `lists` is the number of
        posting lists to intersect.
        """
        if slop < 0 or lists < 1:
            raise ValueError(
                f"slop must be 0 or more and lists 1 or more, not {slop} and {lists}"
            )
        with working_tables(phrases.sparkSession) as persist:
            distinct_phrases = (
                phrases.select("phrase").filter(size("phrase") > 0).distinct()
            )
            phrases_with_ids = persist(
                distinct_phrases.withColumn("phrase_id", monotonically_increasing_id())
            )
            query_terms = persist(self._rarest_terms(phrases_with_ids, lists, persist))
            candidates = persist(self._intersect(query_terms, slop, lists))
            return materialize(self._check(candidates, phrases_with_ids, slop))

    def _rarest_terms(
        self, phrases: DataFrame, num_lists: int, persist: Keep
    ) -> DataFrame:
        """Return the rarest `terms` per `phrase_id` in frequency order, each with its `offset`.

        Phrases containing a word that is not in the corpus are dropped.
        """
        words = phrases.select("*", posexplode("phrase").alias("offset", "word"))
        terms = words.withColumns({"term": xxhash64("word"), "length": size("phrase")})
        frequencies = (
            self._lists_of(terms).groupBy("term").agg(count("*").alias("frequency"))
        )
        terms_by_frequency = sort_array(
            collect_list(struct("frequency", "offset", "term"))
        )
        return (
            join_broadcast_or_salted(
                terms, persist(frequencies), "term", spread_by="phrase_id"
            )
            .groupBy("phrase_id", "length")
            .agg(terms_by_frequency.alias("terms"))
            .filter(size("terms") == col("length"))
            .select("phrase_id", F.slice("terms", 1, num_lists).alias("terms"))
        )

    def _lists_of(self, terms: DataFrame) -> DataFrame:
        return join_broadcast_or_salted(
            self.postings, terms.select("term").distinct(), "term"
        )

    def _intersect(
        self, query_terms: DataFrame, slop: int, num_lists: int
    ) -> DataFrame:
        """Intersect the rarest terms' postings into (`doc_id`, `start`, `phrase_id`) candidates."""
        shift = explode(sequence(lit(-slop), lit(slop))).alias("drift")

        def get_term(rank: int) -> Column:
            return get("terms", least(lit(rank), size("terms") - 1))

        def expand_positions(postings: DataFrame) -> DataFrame:
            expanded = postings.select("*", shift)
            return expanded.withColumn("position", col("position") + col("drift"))

        rarest_postings = join_broadcast_or_salted(
            self.postings, query_terms.withColumn("term", get_term(0)["term"]), "term"
        )
        start = (col("position") - get_term(0)["offset"]).alias("start")
        candidates = (
            expand_positions(rarest_postings)
            .select("doc_id", start, "phrase_id", "terms")
            .filter("start >= 0")
        )
        for rank in range(1, num_lists):
            term = get_term(rank)["term"]
            join_keys = {
                "term": term,
                "position": col("start") + get_term(rank)["offset"],
            }
            postings = expand_positions(
                self._lists_of(query_terms.select(term.alias("term")))
            )
            candidates = candidates.withColumns(join_keys).join(
                postings, ["doc_id", *join_keys], "semi"
            )
        return candidates.select("doc_id", "start", "phrase_id")

    def _check(self, candidates: DataFrame, phrases: DataFrame, slop: int) -> DataFrame:
        """Verify candidates against the text, in one row per document to avoid copying its words."""

        def verify_matches(query: Column) -> Column:
            def build_match(start: Column) -> Column:
                is_exact = _phrase_occurs_at(query.phrase, start, slop=0)
                return struct(start.alias("start"), is_exact.alias("exact"))

            match_starts = F.filter(
                query.starts, lambda start: _phrase_occurs_at(query.phrase, start, slop)
            )
            return query.withField("starts", transform(match_starts, build_match))

        starts = collect_set("start").alias("starts")
        queries_by_doc = (
            join_broadcast_or_salted(
                candidates.groupBy("doc_id", "phrase_id").agg(starts),
                phrases,
                "phrase_id",
            )
            .groupBy("doc_id")
            .agg(collect_list(struct("phrase", "starts")).alias("asked"))
        )
        candidate_docs = select_texts(deduplicate_by_id(self.docs)).join(
            distinct_doc_ids(candidates), "doc_id", "semi"
        )
        return (
            with_columns_once(
                candidate_docs.join(queries_by_doc, "doc_id"),
                {"words": tokenize_words(col("text"))},
            )
            .select("doc_id", inline(transform("asked", verify_matches)))
            .select("doc_id", "phrase", inline("starts"))
            .select("doc_id", "start", "phrase", "exact")
        )


def _phrase_occurs_at(phrase: Column, start: Column, slop: int) -> Column:
    """Return whether `phrase` occurs at position `start` in the `words` column."""

    def is_within_slop(word: Column, offset: Column) -> Column:
        shifts = sequence(lit(-slop), lit(slop))
        return exists(
            shifts, lambda shift: word.eqNullSafe(get("words", start + offset + shift))
        )

    return (get("words", start) == get(phrase, 0)) & array_min(
        transform(phrase, is_within_slop)
    )
