"""Candidate PII span extraction, and the labeling functions that vote on each candidate.

A labeler votes `YES` or `NO`, or abstains. Individual labelers can be noisy, because `pii`
estimates the reliability of each.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import regex

YES, ABSTAIN, NO = 1, 0, -1
CONTEXT_CHARS = 40
CONTEXT_WORDS = 3

# Common given names in English, French, German and Spanish.
GIVEN_NAMES = frozenset(
    """alice ana andreas anna anne antonio barbara camille carlos carmen catherine charles claire
    daniel david elena elizabeth emily emma francisco françois george hans isabel jacques james jane
    javier jean jennifer jessica john josé joseph juan julia karen klaus laura linda louis lucía
    luis manuel maria marie maría martin mary michael michel monika nathalie nicolas olivia pablo
    patricia paul peter petra philippe pierre richard robert sabine sarah sophie stefan susan thomas
    ursula william wolfgang""".split()
)
# Capitalised words indicating that a name refers to an organisation, a place or a document.
IMPERSONAL_WORDS = frozenset(
    """avenue bank city college commons company corporation foundation general inc institute license
    ltd national new north public republic road software south street the united university
    version""".split()
)
# Context words indicating that the following number or code is not a personal identifier.
IMPERSONAL_CUES = frozenset(
    """build checksum commit example figure hash invoice isbn md5 order page ref reference release
    section serial sha sha1 sha256 sku total tracking version""".split()
)

# A line with a candidate has a digit, one of @ = :, a run of capitalised words or a key's prefix.
PREFILTER_PATTERN = r"[0-9@=:]|\p{Lu}\p{Ll}+ \p{Lu}\p{Ll}|AKIA|ghp_|sk_live_|xoxb-"


def _extract_digits(text: str) -> str:
    return regex.sub(r"[^0-9]", "", text)


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) < 3 or len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(text: str) -> bool:
    return 16 <= len(digits := _extract_digits(text)) <= 19 and _passes_luhn(digits)


def _is_iban(text: str) -> bool:
    code = text.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in code[4:] + code[:4])) % 97
        == 1
    )


def _has_high_entropy(text: str) -> bool:
    probabilities = [count / len(text) for count in Counter(text).values()]
    has_letters_and_digits = any(map(str.isalpha, text)) and any(map(str.isdigit, text))
    return has_letters_and_digits and -sum(p * math.log2(p) for p in probabilities) >= 3


def _make_matcher(pattern: str) -> Callable[[str], bool]:
    compiled = regex.compile(pattern)
    return lambda text: compiled.search(text) is not None


@dataclass(frozen=True)
class PiiKind:
    """A kind of PII, defined by a regex pattern and the signals used to confirm a match.

    `is_valid` applies additional format validation, `is_listed` does a gazetteer lookup, and `cues`
    are context words that often precede a match. For a `certain` kind, valid matches are always
    reported and invalid ones never are.
    """

    pattern: regex.Pattern
    cues: frozenset[str]
    is_valid: Callable[[str], bool] | None = None
    is_listed: Callable[[str], bool] | None = None
    certain: bool = False


def _make_pii_kind(pattern: str, cues: str, **kwargs) -> PiiKind:
    return PiiKind(regex.compile(pattern), frozenset(cues.split()), **kwargs)


PHONE_CUES = "call cell fax mobile phone tel telefon telephone teléfono tél téléphone"

# (*SKIP) is only an optimisation: a match that fails at the start of a run fails anywhere in it.
PII_KINDS = {
    "email": _make_pii_kind(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "contact correo courriel email mail mailto write",
        is_valid=lambda text: True,
        is_listed=_make_matcher(r"(?i)\.(com|de|edu|es|eu|fr|gov|io|net|org|uk)$"),
        certain=True,
    ),
    "ip": _make_pii_kind(
        r"[0-9]++(*SKIP)(?:\.[0-9]++){3}",
        "address client host ip login server",
        is_valid=_is_ip,
        certain=True,
    ),
    "card": _make_pii_kind(
        r"[0-9](?:[ -]?[0-9]){12,}+",
        "amex card carte credit karte mastercard payment tarjeta visa",
        is_valid=_is_card,
        is_listed=_make_matcher(r"^(4|5[1-5]|2[2-7]|3[47]|35|6011|62|65)"),
        certain=True,
    ),
    "phone": _make_pii_kind(
        r"\+[0-9][ ().0-9-]+[0-9]",
        PHONE_CUES,
        is_valid=lambda text: 8 <= len(_extract_digits(text)) <= 15,
        is_listed=_make_matcher(
            r"^\+(1|7|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])"
        ),
        certain=True,
    ),
    "local_phone": _make_pii_kind(
        r"(?<![\w.+-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b"
        r"|(?<![\w.+-])0[1-9](?:[ .-][0-9]{2}){4}\b",
        PHONE_CUES,
        is_valid=_make_matcher(r"^\(?[2-9][0-9]{2}\W+[2-9]|^0[1-9]\W"),
    ),
    "national_id": _make_pii_kind(
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        "security social ssn taxpayer",
        is_valid=_make_matcher(r"^(?!000|666|9)...-(?!00)..-(?!0000)"),
    ),
    "iban": _make_pii_kind(
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
        "account bank compte cuenta iban konto",
        is_valid=_is_iban,
        is_listed=_make_matcher(
            r"^(AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)"
        ),
    ),
    "secret": _make_pii_kind(
        r"""(?<=[=:] {0,3}["']?)(?=[A-Za-z_/+-]{0,40}[0-9])[A-Za-z0-9_/+-]{8,}+"""
        r"|\b(?:AKIA|ghp_|sk_live_|xoxb-)[A-Za-z0-9-]{12,}+",
        "apikey auth bearer credential key passwd password pwd secret token",
        is_valid=_has_high_entropy,
        is_listed=_make_matcher(r"^(AKIA|ghp_|sk_live_|xoxb-)"),
    ),
    "birth_date": _make_pii_kind(
        r"\b[0-9]{1,2}[./][0-9]{1,2}[./](?:19|20)[0-9]{2}\b"
        r"|\b(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}\b",
        "birth birthday born dob geboren nacida nacido naissance né née",
    ),
    "address": _make_pii_kind(
        r"\b[0-9]{1,5},? (?:(?:\p{Lu}\p{Ll}++ ){1,3}(?:Avenue|Drive|Lane|Road|Street|Way)"
        r"|(?:avenue|boulevard|calle|rue) (?:de |du |des |la ){0,2}\p{Lu}\p{Ll}++)\b",
        "address adresse at dirección habite lives wohnt",
        is_listed=_make_matcher(
            r"(?i)\b(avenue|boulevard|calle|lane|road|rue|street)\b"
        ),
    ),
    "name": _make_pii_kind(
        r"\b(?!(?:Dear|Dr|Frau|Herr|Mme|Mr|Mrs|Ms) )\p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++){1,2}\b",
        "dear dr frau herr mme monsieur mr mrs ms name prof señor señora signed",
        is_listed=lambda text: not GIVEN_NAMES.isdisjoint(text.lower().split()[:-1]),
    ),
}


@dataclass(frozen=True)
class Candidate:
    """A span of a line that matches the pattern for `kind`, with the context words `before` it."""

    kind: str
    start: int
    end: int
    text: str
    before: tuple[str, ...]

    def settled(self) -> bool | None:
        """Return whether the span is PII if its kind is `certain`, otherwise None."""
        kind = PII_KINDS[self.kind]
        return kind.is_valid(self.text) if kind.certain else None


def find_candidates(line: str) -> Iterator[Candidate]:
    """Yield each kind's leftmost matches, skipping uncertain ones that overlap confirmed PII."""
    confirmed_mask = bytearray(len(line))
    for name, kind in PII_KINDS.items():
        for match in kind.pattern.finditer(line):
            start, end = match.span()
            if kind.certain or not any(confirmed_mask[start:end]):
                context = line[max(start - CONTEXT_CHARS, 0) : start].lower()
                preceding_words = tuple(
                    regex.findall(r"[^\W_]+", context)[-CONTEXT_WORDS:]
                )
                candidate = Candidate(name, start, end, match[0], preceding_words)
                if candidate.settled():
                    confirmed_mask[start:end] = b"\1" * (end - start)
                yield candidate


def by_form(found: Candidate) -> int:
    is_valid = PII_KINDS[found.kind].is_valid
    return ABSTAIN if is_valid is None else YES if is_valid(found.text) else NO


def by_monotony(found: Candidate) -> int:
    """Vote `NO` on placeholders such as 0000-0000 and on spans that just repeat one word."""
    words = found.text.split()
    is_repeated_word = len(words) > 1 and len(set(words)) == 1
    return (
        NO
        if is_repeated_word or len(set(filter(str.isalnum, found.text))) < 2
        else ABSTAIN
    )


def by_gazetteer(found: Candidate) -> int:
    is_listed = PII_KINDS[found.kind].is_listed
    return YES if is_listed and is_listed(found.text) else ABSTAIN


def by_impersonal_word(found: Candidate) -> int:
    has_impersonal_word = not IMPERSONAL_WORDS.isdisjoint(found.text.lower().split())
    return NO if has_impersonal_word and found.kind == "name" else ABSTAIN


def by_cue(found: Candidate) -> int:
    return ABSTAIN if PII_KINDS[found.kind].cues.isdisjoint(found.before) else YES


def by_impersonal_cue(found: Candidate) -> int:
    return NO if IMPERSONAL_CUES.intersection(found.before[-1:]) else ABSTAIN


LABELERS = (
    by_form,
    by_monotony,
    by_gazetteer,
    by_impersonal_word,
    by_cue,
    by_impersonal_cue,
)
