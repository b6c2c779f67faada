"""Shared NumPy and Arrow helpers for word tokenisation, hashing and runs of equal values."""

import sys
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Odd multipliers with good bit dispersion: the golden ratio and the SplitMix64 finaliser constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
LONG_WORD_BYTES = 48

# Non-ASCII punctuation and spaces, such as curly quotes, dashes and the no-break space.
UNICODE_SEPARATOR_PATTERN = r"[^\x00-\x7F\PP]|[^\x00-\x7F\PZ]"


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte ranges of `data`.

    Text i starts at byte `text_starts[i]` and contains the words `bounds[i]:bounds[i + 1]`.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray, split_at_punctuation: bool = False) -> "Words":
        """Split on ASCII whitespace, or optionally on every non-alphanumeric ASCII character."""
        # Padding separates adjacent texts and allows words to be read eight bytes at a time.
        data, text_starts = utf8_bytes(pc.binary_join_element_wise(texts, "", " " * 8))
        if split_at_punctuation:
            is_word_byte = (
                (data >= 128) | ((data | 32) - ord("a") < 26) | (data - ord("0") < 10)
            )
        else:
            is_word_byte = ~is_white_space(data)
        word_boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        starts = word_boundaries[::2].copy()
        ends = word_boundaries[1::2].copy()
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.hash_ranges(self.starts, self.ends - self.starts)

    def hash_ranges(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range."""
        uint64_view = np.ndarray(
            max(len(self.data) - 7, 0), "<u8", self.data, strides=(1,)
        )
        hashes = uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(hashes + lengths.astype(np.uint64) * GOLDEN_RATIO_64)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                uint64_view[starts[pending] + offset]
                & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for i in pending:
            hashes[i] = xxh3_64_intdigest(self.data[starts[i] :][: lengths[i]])
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of each `width`-word n-gram within a single text."""
        count = max(len(self.hashes) - width + 1, 0)
        hashes = self.hashes[:count].copy()
        for offset in range(1, width):
            hashes *= GOLDEN_RATIO_64
            hashes += self.hashes[offset : offset + count]
        ngram_starts = np.flatnonzero(self.owners[:count] == self.owners[width - 1 :])
        return ngram_starts, hashes[ngram_starts]

    def vocabulary(self) -> tuple[np.ndarray, np.ndarray]:
        """Return one occurrence index per distinct word, and the vocabulary id of every word."""
        unique_hashes, vocab_ids = np.unique(self.hashes, return_inverse=True)
        occurrences = np.empty(len(unique_hashes), np.int64)
        occurrences[vocab_ids] = np.arange(len(vocab_ids))
        return occurrences, vocab_ids

    def in_code_points(
        self, byte_offsets: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in `data` to code point offsets within the corresponding texts."""
        text_starts = self.text_starts[text_indices]
        continuation_counts = np.searchsorted(
            self._continuations, [byte_offsets, text_starts]
        )
        return (
            byte_offsets
            - text_starts
            - (continuation_counts[0] - continuation_counts[1])
        )

    @cached_property
    def _continuations(self) -> np.ndarray:
        return np.flatnonzero((self.data & 0xC0) == 0x80)


def replace_unicode_separators(texts: pa.StringArray) -> pa.StringArray:
    """Replace each `UNICODE_SEPARATOR_PATTERN` match with a space, keeping code point offsets."""
    return pc.replace_substring_regex(texts, UNICODE_SEPARATOR_PATTERN, " ")


def utf8_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of `texts`, which must not contain nulls."""
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_white_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | (data - ord("\t") < 5)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@cache
def character_table(test) -> np.ndarray:
    """Build a lookup table of a predicate such as `str.isalpha` for every code point."""
    return np.fromiter(map(test, map(chr, range(sys.maxunicode + 1))), bool)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the SplitMix64 finaliser, which is bijective."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def distinct_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct index pairs in ascending order. Indices must be below 2^31."""
    pairs = np.sort(major.astype(np.int64) << 32 | minor)
    pairs = pairs[run_bounds(pairs)[:-1]]
    return pairs >> 32, pairs & 0xFFFFFFFF


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - lengths_to_offsets(lengths)[:-1], lengths
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `lengths`, with a leading 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lookup_keys(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the `keys` found in `table`, and their first positions in `table`."""
    positions = pc.index_in(keys, pa.array(table)).fill_null(-1).to_numpy()
    matched_indices = np.flatnonzero(positions >= 0)
    return matched_indices, positions[matched_indices]


def lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(fields: dict[str, np.ndarray | pa.Array | list]) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()
