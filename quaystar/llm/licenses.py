"""Detect license notices in documents, including reworded or reformatted ones.

Each template is reduced to a few fingerprints by winnowing (Schleimer, Wilkerson and Aiken, 2003),
which are stored in a broadcast inverted index. A document n-gram found in the index identifies a
candidate template and its diagonal (its word offset in the text). A word-level alignment,
restricted to a band around that diagonal, then gives the coverage and position of the match.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, forall, sort_array

from quaystar.llm.arrays import Words, lookup_keys, replace_unicode_separators
from quaystar.llm.corpus import apply_text_udf
from quaystar.llm.license_templates import PERMISSIVE, TEMPLATES, Template

# Any NGRAM_WORDS + WINNOW_WINDOW - 1 consecutive words of a template contain a fingerprint.
NGRAM_WORDS = 3
WINNOW_WINDOW = 4
# Short templates use a smaller winnowing window so they retain about this many fingerprints.
MIN_FINGERPRINTS = 8

# Maximum number of words an alignment may deviate from a fingerprint's diagonal.
ALIGNMENT_BAND = 8
MATCH, MISMATCH, GAP = 2, -1, -1
MIN_COVERAGE = 0.8

MATCHES_TYPE = (
    "array<struct<license string, terms string, coverage double, start long, end long>>"
)


class Alignment(NamedTuple):
    """A local alignment's `score` and the (template, text) index `pairs` of its matching words."""

    score: int
    pairs: list[tuple[int, int]]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return each row's `doc_id`, sorted distinct `licenses`, and `matches` ordered by position.

    A match has the template's `license` and `terms`, the fraction of its words found (`coverage`),
    and `start` and `end` code point offsets (end exclusive). Case, punctuation and layout are
    ignored. When matches overlap, the highest-scoring one is kept, so only one license is detected
    in a tag that combines several with AND or OR.

    Null and empty texts have no matches, and long texts are not truncated. Null and duplicate ids
    pass through unchanged, empty input gives empty output, and other columns are ignored.
    """
    matches = _match_templates(docs, templates, min_coverage).alias("matches")
    licenses = sort_array(array_distinct("matches.license")).alias("licenses")
    return docs.select("doc_id", matches).select("doc_id", licenses, "matches")


def with_allowed_terms(
    docs: DataFrame,
    allowed: Sequence[str] = (PERMISSIVE,),
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Keep the rows where every notice found by `scan_licenses` has `allowed` terms.

    Texts without a notice are kept, including null and empty ones. All columns are preserved, and
    no shuffle is needed.
    """
    matches = _match_templates(docs, templates, min_coverage)
    return docs.filter(forall(matches, lambda match: match.terms.isin(*allowed)))


def _match_templates(
    docs: DataFrame, templates: Sequence[Template], min_coverage: float
) -> Column:
    index = docs.sparkSession.sparkContext.broadcast(
        TemplateIndex(templates, min_coverage)
    )
    return apply_text_udf(
        docs.sparkSession, lambda batch: index.value.scan(batch), MATCHES_TYPE
    )


class TemplateIndex:
    """Inverted index from each fingerprint to the templates and positions where it occurs."""

    def __init__(self, templates: Sequence[Template], min_coverage: float):
        self.templates = list(templates)
        self.min_coverage = min_coverage
        self.wordings = []
        self.telling = []
        self.postings = defaultdict(list)
        for template_idx, template in enumerate(templates):
            words = _tokenize(pa.array([template.text]))
            if len(words.hashes) < NGRAM_WORDS:
                raise ValueError(
                    f"a template needs {NGRAM_WORDS} words or more: {template.text!r}"
                )
            self.wordings.append(words.hashes.tolist())
            self.telling.append(
                set(_tokenize(pa.array([template.telling])).hashes.tolist())
            )
            ngrams = words.windows(NGRAM_WORDS)[1]
            window = np.clip(len(ngrams) // MIN_FINGERPRINTS, 1, WINNOW_WINDOW)
            for pos in winnow(ngrams, window).tolist():
                self.postings[int(ngrams[pos])].append((template_idx, pos))

    def scan(self, batch: pa.StringArray) -> list[list[tuple]]:
        """Return the non-overlapping license matches for each text."""
        words = _tokenize(batch)
        ngram_starts, ngrams = words.windows(NGRAM_WORDS)
        diagonals = defaultdict(set)
        for hit in lookup_keys(np.array(list(self.postings), np.uint64), ngrams)[0]:
            text_idx = words.owners[ngram_starts[hit]]
            offset = int(ngram_starts[hit] - words.bounds[text_idx])
            diagonals[text_idx].update(
                (idx, offset - pos) for idx, pos in self.postings[int(ngrams[hit])]
            )

        matches = [[] for _ in range(len(batch))]
        for text_idx, candidates in diagonals.items():
            text_slice = slice(words.bounds[text_idx], words.bounds[text_idx + 1])
            is_matched = np.zeros(words.counts[text_idx], bool)
            alignments = self._align(words.hashes[text_slice].tolist(), candidates)
            for _, coverage, template_idx, first, last in sorted(
                alignments, reverse=True
            ):
                if not is_matched[first : last + 1].any():
                    is_matched[first : last + 1] = True
                    byte_span = np.array(
                        [words.starts[text_slice][first], words.ends[text_slice][last]]
                    )
                    span = words.in_code_points(
                        byte_span, np.array([text_idx, text_idx])
                    ).tolist()
                    template = self.templates[template_idx]
                    matches[text_idx].append(
                        (template.license, template.terms, coverage, *span)
                    )
            matches[text_idx].sort(key=lambda match: match[-1])
        return matches

    def _align(
        self, text: list[int], candidates: set[tuple[int, int]]
    ) -> Iterator[tuple]:
        """Yield (score, coverage, template index, first word, last word) per matching candidate."""
        for template_idx, diagonal in candidates:
            template_words, keywords = (
                self.wordings[template_idx],
                self.telling[template_idx],
            )
            band_words = set(
                text[
                    max(diagonal - ALIGNMENT_BAND, 0) : diagonal
                    + len(template_words)
                    + ALIGNMENT_BAND
                ]
            )
            max_coverage = sum(word in band_words for word in template_words) / len(
                template_words
            )
            if max_coverage < self.min_coverage or not keywords <= band_words:
                continue
            score, pairs = align_in_band(template_words, text, diagonal, ALIGNMENT_BAND)
            coverage = len(pairs) / len(template_words)
            if coverage >= self.min_coverage and keywords <= {
                template_words[pos] for pos, _ in pairs
            }:
                yield score, coverage, template_idx, pairs[0][1], pairs[-1][1]


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct positions of the rightmost minimum hash in each sliding `window`."""
    views = sliding_window_view(hashes, window)
    return np.unique(np.arange(len(views)) + window - 1 - views[:, ::-1].argmin(axis=1))


def align_in_band(
    template: Sequence, text: Sequence, diagonal: int, band: int
) -> Alignment:
    """Return the best local alignment using banded Smith-Waterman.

    Word i of `template` must align within `band` words of position `diagonal + i` in `text`.
    """
    empty_cell = best = (0, ())
    prev_row: dict[int, tuple] = {}
    for i, word in enumerate(template):
        row = {}
        for j in range(
            max(diagonal + i - band, 0), min(diagonal + i + band + 1, len(text))
        ):
            # The traceback path is a linked list: (last matching pair, previous path).
            score, path = prev_row.get(j - 1, empty_cell)
            is_match = word == text[j]
            cell = (
                (score + MATCH, ((i, j), path))
                if is_match
                else (score + MISMATCH, path)
            )
            for score, path in (
                prev_row.get(j, empty_cell),
                row.get(j - 1, empty_cell),
            ):
                if score + GAP > cell[0]:
                    cell = score + GAP, path
            if cell[0] > 0:
                row[j] = cell
                best = cell if cell[0] > best[0] else best
        prev_row = row
    pairs, path = [], best[1]
    while path:
        pair, path = path
        pairs.append(pair)
    return Alignment(best[0], pairs[::-1])


def _tokenize(batch: pa.StringArray) -> Words:
    return Words.of(
        pc.ascii_lower(replace_unicode_separators(batch)), split_at_punctuation=True
    )
