"""Exact and near-duplicate line removal across a corpus.

Lines are compared as word sequences by joining their deletion neighbourhoods. A variant of a line
has exactly `max_edits` wildcards, each of which either replaces a word or is inserted to match a
word that only the other line has. Two lines are within the edit distance threshold if and only if
they share a variant. All lines with the same variant are therefore near duplicates of each other,
and each only needs to be compared with its predecessor, regardless of the group size.

Variants are generated only for candidate lines. Lines within the threshold share at least one of
`max_edits + 1` segments, so a line that shares no segment with another is known to be unique.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    get,
    inline,
    lit,
    size,
    sort_array,
    split,
    stack,
    struct,
    transform,
    when,
)
from xxhash import xxh3_128_digest

from quaystar.llm.arrays import GOLDEN_RATIO_64, Words, lengths_to_offsets, lists
from quaystar.llm.corpus import (
    Columns,
    Keep,
    limit_batch_bytes,
    join_salted,
    map_partitions,
    deduplicate_by_id,
    select_texts,
    row_struct,
    working_tables,
)
from quaystar.llm.predecessors import earlier_column_names, find_predecessors
from quaystar.operators.columns import with_columns_once
from quaystar.runtime import materialize

MAX_EDITS = 1
MIN_WORDS = 8

# Variants are much larger than their source lines, so they are generated in bounded batches.
VARIANTS_PER_BATCH = 200_000

POSITION_COLUMNS = ["doc_id", "line_no"]
EARLIER_POSITION_COLUMNS = earlier_column_names(POSITION_COLUMNS)


def dedup_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return each document's `row` with duplicate lines removed from `text`, plus removal counts.

    A line is removed if an earlier one, ordered by `doc_id` and line number, has the same words; or
    if both have at least `min_words` words and their word-level edit distance is at most
    `max_edits`. The earlier line counts even if it is removed too. Of the `n_lines` non-blank
    lines, `n_repeats` are exact duplicates and `n_near_repeats` are near duplicates. A line of n
    words has about (2n)^max_edits variants, so thresholds above 1 only suit short lines.

    Blank lines and null or empty texts are preserved; lines of any length are compared in full.
    Rows are first deduplicated with `deduplicate_by_id`, and empty input returns no rows. Other
    columns are passed through in `row`, regardless of their names.
    """
    if not 0 <= max_edits < min_words:
        raise ValueError(
            f"max_edits must lie between 0 and {min_words - 1}, not at {max_edits}"
        )
    docs = deduplicate_by_id(docs)
    with working_tables(docs.sparkSession) as persist:
        first_occurrences = persist(_first_occurrences(docs, max_edits, min_words))
        candidates = persist(
            _find_candidate_lines(docs, first_occurrences, max_edits, persist)
        )
        near_duplicates = _find_near_duplicate_lines(candidates, max_edits, persist)
        line_numbers = materialize(
            _collect_line_numbers(first_occurrences, "firsts").join(
                _collect_line_numbers(near_duplicates, "near"), "doc_id", "left"
            )
        )
    return _remove_duplicate_lines(docs, line_numbers)


def without_repeated_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_words: int = MIN_WORDS
) -> DataFrame:
    """Apply `dedup_lines` and drop documents whose non-blank lines were all removed."""
    all_lines_removed = (col("n_lines") > 0) & expr(
        "n_repeats + n_near_repeats = n_lines"
    )
    return (
        dedup_lines(docs, max_edits, min_words)
        .filter(~all_lines_removed)
        .select("row.*")
    )


def is_within_edit_distance(first: Sequence, second: Sequence, edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most `edits`."""
    prefix_length = next(
        (i for i, (a, b) in enumerate(zip(first, second)) if a != b), None
    )
    if prefix_length is None:
        return abs(len(first) - len(second)) <= edits
    return edits > 0 and any(
        is_within_edit_distance(
            first[prefix_length + left :], second[prefix_length + right :], edits - 1
        )
        for left, right in ((1, 1), (1, 0), (0, 1))
    )


def _first_occurrences(docs: DataFrame, max_edits: int, min_words: int) -> DataFrame:
    """Return the position and `segments` of the first line with each distinct word sequence."""

    def fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _fingerprint_lines(batch, max_edits, min_words)
            for batch in limit_batch_bytes(batches)
        )

    schema = "high long, low long, doc_id long, line_no int, segments array<long>"
    lines = map_partitions(select_texts(docs), fingerprint_batches, schema)
    first_occurrence = F.min(struct(*POSITION_COLUMNS, "segments")).alias("first")
    return lines.groupBy("high", "low").agg(first_occurrence).select("first.*")


def _fingerprint_lines(docs: pa.RecordBatch, max_edits: int, min_words: int) -> Columns:
    lines_by_doc = pc.split_pattern(docs["text"], "\n")
    words = Words.of(lines_by_doc.values)
    line_indices = np.flatnonzero(words.counts)
    starts = words.bounds[line_indices]
    counts = words.counts[line_indices]
    doc_indices = pc.list_parent_indices(lines_by_doc).to_numpy()[line_indices]
    spans = zip(starts.tolist(), (starts + counts).tolist())
    digest_bytes = b"".join(
        xxh3_128_digest(words.hashes[start:end]) for start, end in spans
    )
    digests = np.frombuffer(digest_bytes, np.int64)
    needs_segments = (counts >= min_words) & (max_edits > 0)
    return {
        "high": digests[::2],
        "low": digests[1::2],
        "doc_id": docs["doc_id"].take(doc_indices),
        "line_no": line_indices - lines_by_doc.offsets.to_numpy()[doc_indices],
        "segments": _segment_keys(
            words.hashes, starts, counts * needs_segments, max_edits
        ),
    }


def _segment_keys(
    hashes: np.ndarray, starts: np.ndarray, counts: np.ndarray, edits: int
) -> pa.ListArray:
    """Return join keys for the segments each line could share with a line of at most its length.

    The shorter line is split evenly. At least one segment appears unchanged in the other line, with
    no more edits on each side than there are segments (Li, Deng, Wang and Feng, 2011), which bounds
    its shift. A key modulo the number of segments gives its segment index.
    """
    num_segments, keys = edits + 1, []
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
    for length_diff in range(num_segments):
        shorter_lengths = np.maximum(counts - length_diff, 0)
        for segment in range(num_segments):
            segments_after = edits - segment
            for shift in range(
                max(-segment, length_diff - segments_after),
                min(segment, length_diff + segments_after) + 1,
            ):
                start_sum, end_sum = (
                    prefix_sums[
                        starts
                        + np.clip(
                            boundary * shorter_lengths // num_segments + shift,
                            0,
                            counts,
                        )
                    ]
                    for boundary in (segment, segment + 1)
                )
                keys.append(
                    (end_sum - start_sum) // (2 * num_segments + 1) * num_segments
                    + segment
                )
    keys = np.sort(np.stack(keys, axis=1).astype(np.int64), axis=1)
    distinct_mask = (np.diff(keys, axis=1, prepend=-1) != 0) & (counts > 0)[:, None]
    return lists(lengths_to_offsets(distinct_mask.sum(axis=1)), keys[distinct_mask])


def _find_candidate_lines(
    docs: DataFrame, first_occurrences: DataFrame, max_edits: int, persist: Keep
) -> DataFrame:
    """Return the position and `text` of each line that shares a segment with another.

    `only_head` and `only_tail` flag lines that share only their first or only their last segment.
    """
    segments = first_occurrences.select(
        *POSITION_COLUMNS, explode("segments").alias("segment")
    )
    pair_positions = stack(lit(2), *POSITION_COLUMNS, *EARLIER_POSITION_COLUMNS).alias(
        *POSITION_COLUMNS
    )
    candidates_by_doc = (
        find_predecessors(segments, "segment", POSITION_COLUMNS, persist)
        .select(pair_positions, (col("segment") % (max_edits + 1)).alias("part"))
        .groupBy(POSITION_COLUMNS)
        .agg(
            (F.max("part") == 0).alias("only_head"),
            (F.min("part") == max_edits).alias("only_tail"),
        )
        .groupBy("doc_id")
        .agg(collect_list(struct("line_no", "only_head", "only_tail")).alias("wanted"))
    )
    with_lines = with_columns_once(
        select_texts(docs).join(candidates_by_doc, "doc_id"),
        {"lines": split("text", "\n")},
    )
    candidate_lines = transform(
        "wanted", lambda line: line.withField("text", get("lines", line.line_no))
    )
    return with_lines.select("doc_id", inline(candidate_lines))


def _find_near_duplicate_lines(
    candidates: DataFrame, max_edits: int, persist: Keep
) -> DataFrame:
    """Return the positions of lines within `max_edits` edits of an earlier line."""
    generate_variants = partial(_generate_variants, edits=max_edits)
    variants = map_partitions(
        candidates, generate_variants, "variant long, doc_id long, line_no int"
    )
    pairs = persist(
        find_predecessors(variants, "variant", POSITION_COLUMNS, persist)
        .drop("variant")
        .distinct()
    )
    lines = candidates.select(*POSITION_COLUMNS, "text")
    earlier_lines = lines.toDF(*EARLIER_POSITION_COLUMNS, "earlier_text")
    text_pairs = join_salted(
        pairs, earlier_lines, EARLIER_POSITION_COLUMNS, "doc_id"
    ).join(lines, POSITION_COLUMNS)
    return map_partitions(
        text_pairs,
        partial(_verify_candidate_pairs, edits=max_edits),
        "doc_id long, line_no int",
    )


def _generate_variants(
    batches: Iterator[pa.RecordBatch], edits: int
) -> Iterator[Columns]:
    for batch in limit_batch_bytes(batches):
        buffer, num_variants = [], 0
        for line_index, keys in _edit_neighbourhoods(batch, edits):
            if num_variants > VARIANTS_PER_BATCH:
                yield _variant_rows(batch, buffer)
                buffer, num_variants = [], 0
            buffer.append((line_index, keys))
            num_variants += len(keys)
        yield _variant_rows(batch, buffer)


def _edit_neighbourhoods(
    lines: pa.RecordBatch, edits: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each line's variants, skipping those with a wildcard in its only shared segment."""
    words = Words.of(lines["text"])
    powers = np.cumprod(np.full(words.counts.max() + edits + 1, GOLDEN_RATIO_64))
    segment_flags = zip(lines["only_head"].tolist(), lines["only_tail"].tolist())
    for line_index, (only_head, only_tail) in enumerate(segment_flags):
        word_hashes = words.hashes[
            words.bounds[line_index] : words.bounds[line_index + 1]
        ]
        segment_length = (len(word_hashes) - edits) // (edits + 1)
        for keys in _hash_wildcard_variants(
            word_hashes,
            edits,
            only_head * segment_length,
            only_tail * segment_length,
            powers,
        ):
            yield line_index, keys


def _hash_wildcard_variants(
    word_hashes: np.ndarray,
    num_wildcards: int,
    prefix_length: int,
    suffix_length: int,
    powers: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield polynomial hashes of all wildcard placements between the fixed prefix and suffix.

    A wildcard is a word with hash 0; it either replaces a word or is inserted.
    """
    suffix_start = len(word_hashes) - suffix_length
    if num_wildcards > 1:
        for position in range(prefix_length, suffix_start + 1):
            for next_position in range(position, min(position + 1, suffix_start) + 1):
                variant = np.concatenate(
                    [
                        word_hashes[:position],
                        np.zeros(1, np.uint64),
                        word_hashes[next_position:],
                    ]
                )
                yield from _hash_wildcard_variants(
                    variant, num_wildcards - 1, position + 1, suffix_length, powers
                )
        return
    # An end sentinel with hash 1 distinguishes a trailing wildcard from no wildcard.
    terms = np.append(word_hashes, np.uint64(1)) * powers[: len(word_hashes) + 1]
    suffix_sums = np.cumsum(terms[::-1])[::-1]
    yield suffix_sums[:1] - terms[prefix_length:suffix_start]
    yield suffix_sums[:1] + suffix_sums[prefix_length : suffix_start + 1] * (
        GOLDEN_RATIO_64 - 1
    )


def _variant_rows(
    lines: pa.RecordBatch, line_variants: list[tuple[int, np.ndarray]]
) -> Columns:
    line_indices, keys = zip(*line_variants)
    parent_indices = np.repeat(line_indices, list(map(len, keys)))
    positions = {name: lines[name].take(parent_indices) for name in POSITION_COLUMNS}
    return {"variant": np.concatenate(keys).view(np.int64), **positions}


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], edits: int
) -> Iterator[Columns]:
    for batch in limit_batch_bytes(batches):
        text_columns = (
            batch[name].cast(pa.binary()).tolist() for name in ("text", "earlier_text")
        )
        is_match = [
            is_within_edit_distance(a.split(), b.split(), edits)
            for a, b in zip(*text_columns)
        ]
        yield {name: batch[name].filter(is_match) for name in POSITION_COLUMNS}


def _collect_line_numbers(lines: DataFrame, output_column: str) -> DataFrame:
    return lines.groupBy("doc_id").agg(collect_set("line_no").alias(output_column))


def _remove_duplicate_lines(docs: DataFrame, line_numbers: DataFrame) -> DataFrame:
    empty_array = array().cast("array<int>")
    joined = docs.select("doc_id", row_struct(docs).alias("row")).join(
        line_numbers, "doc_id", "left"
    )
    with_lines = with_columns_once(joined, {"lines": split("row.text", "\n")})
    blank_indices = transform(
        "lines", lambda line, i: when(~line.rlike(r"[^ \x09-\x0D]"), i)
    )
    with_blanks = with_columns_once(with_lines, {"blank": array_compact(blank_indices)})
    first_occurrences = coalesce("firsts", empty_array)
    near_duplicates = coalesce("near", empty_array)
    retained_indices = sort_array(
        concat(array_except(first_occurrences, near_duplicates), "blank")
    )
    text = array_join(transform(retained_indices, lambda i: get("lines", i)), "\n")
    n_lines = coalesce(array_size("lines") - array_size("blank"), lit(0))
    return with_blanks.select(
        col("row").withField("text", text).alias("row"),
        n_lines.cast("long").alias("n_lines"),
        (n_lines - size(first_occurrences)).cast("long").alias("n_repeats"),
        size(near_duplicates).cast("long").alias("n_near_repeats"),
    )
