"""Brute-force reference implementations of the operators in plain Python."""

import re
import string
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer

from quaystar.llm.tokens import default_tokenizer_path

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


def windows(items: list, width: int) -> list[tuple]:
    """Return all sliding windows of `width` items. A shorter, non-empty input gives one window."""
    count = max(len(items) - width + 1, 1) if items else 0
    return [tuple(items[start : start + width]) for start in range(count)]


def measurements(text: str | None) -> tuple:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)."""
    doc_words = words(text)
    ngrams = windows(words(text), 5)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(ngrams)
    repeated = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@cache
def _load_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def token_ids(text: str | None, path: str | None = None) -> list[int]:
    tokenizer = _load_tokenizer(path or default_tokenizer_path())
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def checksum(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def edit_distance(first: list, second: list) -> int:
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(second, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def deduplicate_lines(texts: list, max_edits: int, min_words: int) -> list:
    seen, cleaned = [], []

    def is_duplicate(line: list[str]) -> bool:
        comparable = (
            other for other in seen if min(len(line), len(other)) >= min_words
        )
        candidates = (
            other for other in comparable if abs(len(other) - len(line)) <= max_edits
        )
        return line in seen or any(
            edit_distance(line, other) <= max_edits for other in candidates
        )

    for text in texts:
        retained_lines = []
        for line in (text or "").split("\n"):
            if not words(line) or not is_duplicate(words(line)):
                retained_lines.append(line)
            seen.append(words(line))
        cleaned.append(None if text is None else "\n".join(retained_lines))
    return cleaned


def shingles(text: str | None, width: int = 5) -> frozenset:
    return frozenset(windows(words((text or "").translate(ASCII_LOWER)), width))


def similar_pairs(
    sets: dict[int, frozenset], threshold_percent: int = 80
) -> dict[tuple, int]:
    """Return the intersection size of each pair that meets the Jaccard similarity threshold."""
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2)
    )
    return {
        (a, b): overlap
        for a, b, overlap in overlaps
        if overlap
        and 100 * overlap >= threshold_percent * (len(sets[a]) + len(sets[b]) - overlap)
    }


def classes(
    sets: dict[int, frozenset], threshold_percent: int = 80
) -> dict[int, tuple]:
    """Return each set's size and the smallest id in its connected component."""
    components = {doc_id: {doc_id} for doc_id in sets}
    for a, b in similar_pairs(sets, threshold_percent):
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {doc_id: (len(sets[doc_id]), min(components[doc_id])) for doc_id in sets}


def contamination_by_document(
    docs: list[tuple], items: list[tuple]
) -> dict[int, tuple]:
    """Return (n_words, n_hit, sorted item ids, contaminated) for each document."""
    item_ids_by_ngram, results = defaultdict(set), {}
    for item_id, text in items:
        for ngram in windows(plain_words(text), 13):
            item_ids_by_ngram[ngram].add(item_id)
    widths = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        doc_words = plain_words(text)
        hit_positions = set()
        matched_ids = set()
        for width in widths:
            for start in range(len(doc_words) - width + 1):
                if (
                    ngram := tuple(doc_words[start : start + width])
                ) in item_ids_by_ngram:
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids_by_ngram[ngram]
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words)
        results[doc_id] = (
            len(doc_words),
            len(hit_positions),
            sorted(matched_ids - {None}),
            contaminated,
        )
    return results


def certain_spans(text: str | None) -> list[tuple]:
    """Return (kind, start, end) for each e-mail address, IP address, card and phone number."""

    def extract_digits(match: str) -> list[int]:
        return [int(character) for character in match if character in string.digits]

    def luhn_checksum(match: str) -> int:
        weighted = (
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(match)))
        )
        return sum(value - 9 * (value > 9) for value in weighted) % 10

    pii_rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 16 <= len(extract_digits(m)) <= 19 and luhn_checksum(m) == 0,
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 8 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in pii_rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
