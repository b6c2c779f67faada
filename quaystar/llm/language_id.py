"""Word-level language identification for texts that may mix languages.

A word's script determines its candidate languages, and each candidate is scored from character
n-gram counts. The Viterbi algorithm then finds the best label sequence for the whole text. Every
language switch incurs a penalty, so a single outlier word does not start a new span.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, isnotnull

from quaystar.llm.arrays import (
    GOLDEN_RATIO_64,
    Words,
    lengths_to_offsets,
    character_table,
    code_points,
    lists,
    concat_ranges,
    run_bounds,
    to_struct_array,
)
from quaystar.llm.corpus import (
    Columns,
    limit_batch_bytes,
    apply_text_udf,
    map_partitions,
    select_texts,
)
from quaystar.llm.saving import Saveable

UNDETERMINED = "und"

# Maps the first code point of each range of Unicode blocks to the script of its letters.
SCRIPT_BY_RANGE_START = {
    0x0000: "Latin",
    0x0370: "Greek",
    0x0400: "Cyrillic",
    0x0530: "Armenian",
    0x0590: "Hebrew",
    0x0600: "Arabic",
    0x0900: "Devanagari",
    0x0980: "Bengali",
    0x0A00: "Gurmukhi",
    0x0A80: "Gujarati",
    0x0B00: "Oriya",
    0x0B80: "Tamil",
    0x0C00: "Telugu",
    0x0C80: "Kannada",
    0x0D00: "Malayalam",
    0x0D80: "Sinhala",
    0x0E00: "Thai",
    0x0E80: "Lao",
    0x0F00: "Tibetan",
    0x1000: "Myanmar",
    0x10A0: "Georgian",
    0x1100: "Hangul",
    0x1200: "Ethiopic",
    0x13A0: "Other",
    0x1780: "Khmer",
    0x1800: "Other",
    0x1E00: "Latin",
    0x1F00: "Greek",
    0x2000: "Other",
    0x3040: "Kana",
    0x3100: "Han",
    0xA000: "Other",
    0xAC00: "Hangul",
    0xF900: "Han",
    0xFB00: "Other",
    0x20000: "Han",
}
SCRIPTS = list(dict.fromkeys(SCRIPT_BY_RANGE_START.values()))
RANGE_STARTS = np.array(list(SCRIPT_BY_RANGE_START))
RANGE_SCRIPTS = np.array(
    [SCRIPTS.index(script) for script in SCRIPT_BY_RANGE_START.values()]
)
# A language is a candidate for a script if at least this fraction of its words use that script.
MIN_SCRIPT_SHARE = 0.01

MAX_NGRAM_LENGTH = 4
NGRAM_HASH_BITS = 18
NUM_NGRAM_BUCKETS = 1 << NGRAM_HASH_BITS
# Interpolation weight of a language's own n-gram frequencies against the all-language mean.
OWN_WEIGHT = 0.99

# In log-probability units: the penalty for a language switch, and the maximum penalty per word.
SWITCH_PENALTY = 10.0
MAX_WORD_PENALTY = 4.0

# The model is broadcast and takes 1 MB per language, so `fit` rejects more languages than this.
MAX_LANGUAGES = 256
# Batch size in bytes for one language. Scaled down because scores are held per word and language.
SCORED_BYTES = 16 << 20

SPAN_TYPE = "struct<lang string, start long, end long>"
PREDICTION_SCHEMA = f"lang_pred string, score double, spans array<{SPAN_TYPE}>"


@dataclass(frozen=True)
class LanguageModel(Saveable):
    """N-gram log-probabilities (`log_chances`) and allowed `scripts` for each of `languages`."""

    languages: np.ndarray
    log_chances: np.ndarray
    scripts: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> "LanguageModel":
        """Fit a model from n-gram and script counts in the `text` of rows with non-null `lang`."""
        labelled = select_texts(docs, col("lang").cast("string")).filter(
            isnotnull("lang")
        )
        language_rows = (
            labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
        )
        languages = sorted(language for (language,) in language_rows)
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"lang holds more than {MAX_LANGUAGES} languages")

        def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            totals = defaultdict(int)
            for batch in limit_batch_bytes(batches, size=SCORED_BYTES // 4):
                for language in pc.unique(batch["lang"]):
                    texts = batch["text"].filter(pc.equal(batch["lang"], language))
                    totals[languages.index(language.as_py())] += _count_features(texts)
            for language_idx, counts in totals.items():
                nonzero = np.flatnonzero(counts)
                yield {
                    "cell": language_idx * len(counts) + nonzero,
                    "count": counts[nonzero],
                }

        counts_df = map_partitions(labelled, count_partition, "cell int, count double")
        cells = counts_df.groupBy("cell").sum("count").toArrow()
        num_features = NUM_NGRAM_BUCKETS + len(SCRIPTS)
        counts = np.zeros((len(languages), num_features), np.float32)
        counts.flat[cells["cell"].to_numpy()] = cells["sum(count)"].to_numpy()
        has_data = counts.any(axis=1)
        return cls._from_counts(
            [name for name, ok in zip(languages, has_data) if ok], counts[has_data]
        )

    @classmethod
    def _from_counts(cls, languages: list[str], counts: np.ndarray) -> "LanguageModel":
        if not languages:
            languages, counts = [UNDETERMINED], np.ones(
                (1, counts.shape[1]), np.float32
            )
        ngram_freqs, script_freqs = (
            part / part.sum(axis=1)[:, None]
            for part in np.hsplit(counts, [NUM_NGRAM_BUCKETS])
        )
        smoothed = (
            OWN_WEIGHT * ngram_freqs
            + (1 - OWN_WEIGHT) * ngram_freqs.mean(axis=0)
            + 1e-20
        )
        uses_script = script_freqs >= MIN_SCRIPT_SHARE
        return cls(
            np.array(languages),
            np.log(smoothed),
            uses_script | ~uses_script.any(axis=0),
        )

    def predict(
        self, docs: DataFrame, switch_penalty: float = SWITCH_PENALTY
    ) -> DataFrame:
        """Return `doc_id`, `lang_pred`, `score` and `spans` for each row.

        `lang_pred` is the language covering the most letters; ties go to the one that sorts first.
        Spans are runs of words with the same `lang`, as end-exclusive code point offsets. `score`,
        from 0 to 1, is the mean probability that a word is in `lang_pred`, weighted by letter
        count; it is low for mixed or ambiguous texts. Null texts and texts without letters get
        `und`, score 0 and no spans, as do all texts if the model had no training data.

        Predictions depend only on the text, which is never truncated. Null and duplicate ids pass
        through unchanged, and empty input gives empty output.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        prediction = apply_text_udf(
            docs.sparkSession,
            lambda batch: broadcast_model.value._label(batch, switch_penalty),
            PREDICTION_SCHEMA,
            SCORED_BYTES // max(len(self.languages), 4),
        )
        return docs.select("doc_id", inline(array(prediction)))

    def _label(self, batch: pa.StringArray, switch_penalty: float) -> pa.StructArray:
        words = Words.of(batch)
        features = _Spelling.of(words)
        is_trained = self.languages.tolist() != [UNDETERMINED]
        word_indices = np.flatnonzero(
            (features.letters[features.entries] > 0) & is_trained
        )
        vocab_ids = features.entries[word_indices]
        text_ids = words.owners[word_indices]
        scores = self._word_scores(features)[vocab_ids]
        letter_counts = features.letters[vocab_ids]
        bounds = np.searchsorted(text_ids, np.arange(len(batch) + 1))
        clipped_scores = np.where(
            np.isinf(scores), scores, np.maximum(scores, -MAX_WORD_PENALTY)
        )
        path = viterbi_decode(clipped_scores, bounds, switch_penalty)

        text_lang_keys = text_ids * len(self.languages) + path
        lang_counts = np.bincount(
            text_lang_keys, letter_counts, len(batch) * len(self.languages)
        )
        lang_counts = lang_counts.reshape(len(batch), -1)
        top_langs = lang_counts.argmax(axis=1)
        totals = lang_counts.sum(axis=1)
        probs = np.exp(scores[np.arange(len(scores)), top_langs[text_ids]])

        runs = run_bounds(text_lang_keys)
        labels = pa.array([*self.languages.tolist(), UNDETERMINED])
        first, last = runs[:-1], runs[1:] - 1
        spans = {
            "lang": labels.take(path[first]),
            "start": words.in_code_points(
                words.starts[word_indices[first]], text_ids[first]
            ),
            "end": words.in_code_points(
                words.ends[word_indices[last]], text_ids[first]
            ),
        }
        predictions = {
            "lang_pred": labels.take(
                np.where(totals > 0, top_langs, len(self.languages))
            ),
            "score": np.bincount(text_ids, letter_counts * probs, len(batch))
            / np.maximum(totals, 1),
            "spans": lists(np.searchsorted(first, bounds), to_struct_array(spans)),
        }
        return to_struct_array(predictions)

    def _word_scores(self, features: "_Spelling") -> np.ndarray:
        """Return the log-probability of each language for each distinct word."""
        vocab_ids = features.owners
        vocab_size = len(features.letters)
        sums = [
            np.bincount(vocab_ids, row[features.grams], vocab_size)
            for row in self.log_chances
        ]
        # N-grams of different lengths overlap, so rescale to avoid overcounting the same evidence.
        scores = np.where(
            self.scripts[:, features.scripts],
            np.array(sums) / MAX_NGRAM_LENGTH,
            -np.inf,
        )
        scores -= scores.max(axis=0)
        return (scores - np.log(np.exp(scores).sum(axis=0))).T.astype(
            np.float32, order="C"
        )


def viterbi_decode(
    scores: np.ndarray, bounds: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return each row's state on the best path through its text. `bounds` delimits the texts.

    Each step is vectorized across all texts, sorted longest first so active ones are contiguous.
    """
    lengths = np.diff(bounds)
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    offsets = lengths_to_offsets(active_counts)
    ranks = np.argsort(np.argsort(-lengths))
    positions = offsets[concat_ranges(np.zeros_like(lengths), lengths)] + np.repeat(
        ranks, lengths
    )
    steps = list(
        zip(offsets.tolist(), offsets[1:].tolist(), active_counts[1:].tolist())
    )

    trellis = np.empty(scores.shape[::-1], scores.dtype)
    trellis[:, positions] = scores.T
    for prev, curr, count in steps:
        prev_step = trellis[:, prev : prev + count]
        trellis[:, curr : curr + count] += np.maximum(
            prev_step - prev_step.max(axis=0), -switch_penalty
        )

    path = trellis.argmax(axis=0)
    columns = np.arange(len(scores))
    keeps_state = trellis >= trellis.max(axis=0) - switch_penalty
    for prev, curr, count in reversed(steps):
        curr_states = path[curr : curr + count]
        prev_step = slice(prev, prev + count)
        np.copyto(
            path[prev_step],
            curr_states,
            where=keeps_state[curr_states, columns[prev_step]],
        )
    return path[positions]


@dataclass(frozen=True)
class _Spelling:
    """Character-level features of the distinct words in a batch.

    `entries` maps each word in the batch to its vocabulary index. `letters` and `scripts` hold each
    distinct word's letter count and dominant script. `grams` holds the hashed n-grams, and `owners`
    the vocabulary index of each.
    """

    entries: np.ndarray
    letters: np.ndarray
    scripts: np.ndarray
    grams: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, words: Words) -> "_Spelling":
        occurrences, entries = words.vocabulary()
        sizes = (words.ends - words.starts)[occurrences] + 1
        vocab_bytes = words.data[concat_ranges(words.starts[occurrences], sizes)]
        vocab_bytes[lengths_to_offsets(sizes)[1:] - 1] = ord(" ")
        characters = code_points(" " + vocab_bytes.tobytes().decode().lower())
        char_to_word = np.cumsum(characters == ord(" ")) - 1
        is_letter = character_table(str.isalpha)[characters]

        # Non-letters become boundary markers, which may only start or end an n-gram.
        symbols = np.where(is_letter, characters, ord(" ")).astype(np.uint64)
        hashes = symbols * GOLDEN_RATIO_64
        can_extend = np.ones(len(symbols), bool)
        ngrams = [hashes[is_letter]]
        vocab_ids = [char_to_word[is_letter]]
        for last in range(1, MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] + symbols[last:]) * GOLDEN_RATIO_64
            valid = np.flatnonzero(
                can_extend[:-1] & (is_letter[last - 1 : -1] | is_letter[last:])
            )
            can_extend = can_extend[:-1] & is_letter[last:]
            ngrams.append(hashes[valid])
            vocab_ids.append(char_to_word[valid])

        letter_counts = np.bincount(vocab_ids[0], minlength=len(occurrences))
        scripts = _dominant_scripts(
            characters[is_letter], vocab_ids[0], len(occurrences)
        )
        buckets = (np.concatenate(ngrams) >> 64 - NGRAM_HASH_BITS).view(np.int64)
        return cls(entries, letter_counts, scripts, buckets, np.concatenate(vocab_ids))


def _dominant_scripts(
    letters: np.ndarray, vocab_ids: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Return the most frequent script in each word. A sentence without spaces is one word."""
    scripts = RANGE_SCRIPTS[np.searchsorted(RANGE_STARTS, letters, "right") - 1]
    present = np.union1d([0], np.flatnonzero(np.bincount(scripts)))
    counts = [
        np.bincount(vocab_ids[scripts == script], minlength=vocab_size)
        for script in present
    ]
    return present[np.argmax(counts, axis=0)]


def _count_features(batch: pa.StringArray) -> np.ndarray:
    """Return the n-gram counts followed by the word count of each script."""
    features = _Spelling.of(Words.of(batch))
    word_counts = np.bincount(features.entries) * (features.letters > 0)
    ngram_counts = np.bincount(
        features.grams, word_counts[features.owners], NUM_NGRAM_BUCKETS
    )
    return np.append(
        ngram_counts, np.bincount(features.scripts, word_counts, len(SCRIPTS))
    ).astype(float)
