"""PII detection using weak supervision, with no labelled training data.

Regex patterns generate candidate spans, and labelers vote on them by format, gazetteer and context.
Expectation-maximisation estimates each labeler's reliability from how often the labelers agree
across the corpus (Ratner et al., "Data Programming", 2016). The resulting probabilistic labels
train a logistic span classifier, which also uses the kind, shape and preceding word as features.
"""

import zlib
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exp,
    inline,
    isnotnull,
    transform,
    when,
)

from quaystar.llm.arrays import lengths_to_offsets
from quaystar.llm.corpus import apply_text_udf
from quaystar.llm.linear import Examples, adam, compute_logit, sigmoid
from quaystar.llm.pii_labelers import (
    PII_KINDS,
    LABELERS,
    PREFILTER_PATTERN,
    Candidate,
    find_candidates,
)
from quaystar.llm.saving import Saveable
from quaystar.runtime import materialize

# Prior probability that a span is PII, which applies when all labelers abstain.
PRIOR = 0.3
# Prior on each labeler's reliability: the assumed accuracy and its pseudo-count of votes.
ASSUMED_RELIABILITY, ASSUMED_VOTES = 0.85, 20
EM_STEPS = 100

# The classifier is fitted on the most frequent distinct examples, weighted by their counts.
MAX_EXAMPLES = 100_000
WEIGHT_DECAY = 0.05

# Feature index layout: kinds, then two vote indicators per labeler, then hashed shapes and words.
HASHED_FEATURE_OFFSET = len(PII_KINDS) + 2 * len(LABELERS)
NUM_HASHED_FEATURES = 512

CANDIDATES_TYPE = (
    "array<struct<kind string, start long, end long, settled boolean, votes array<int>, "
    "features array<int>>>"
)


@dataclass(frozen=True)
class PiiModel(Saveable):
    """A PII span classifier: its `weights` and the estimated `reliabilities` of the `LABELERS`."""

    reliabilities: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, candidates_by_doc: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> "PiiModel":
        """Fit the model on the output of `propose_spans`. Votes are counted over the full input."""
        candidates = candidates_by_doc.select(inline("candidates"))
        vote_counts = candidates.groupBy("votes", "settled").count().toArrow()
        reliabilities = estimate_reliabilities(
            *_extract_votes_and_labels(vote_counts), vote_counts["count"].to_numpy()
        )

        example_counts = candidates.groupBy("votes", "settled", "features").count()
        examples = (
            example_counts.orderBy(desc("count"), "features")
            .limit(max_examples)
            .toArrow()
        )
        labels = _posteriors(*_extract_votes_and_labels(examples), reliabilities)
        inputs = Examples.of(
            examples["features"], HASHED_FEATURE_OFFSET + NUM_HASHED_FEATURES
        )
        counts = examples["count"].to_numpy()
        initial_weights = _initial_weights(reliabilities)

        def compute_gradient(weights: np.ndarray) -> np.ndarray:
            errors = counts * (sigmoid(inputs.logits(weights)) - labels)
            return inputs.by_feature(errors) + WEIGHT_DECAY * (
                weights - initial_weights
            )

        return cls(reliabilities, adam(compute_gradient, initial_weights))

    def spans(self, candidates: Column) -> Column:
        """Return the `kind`, `start`, `end` and `probability` of candidates classified as PII."""

        def score_candidate(candidate: Column) -> Column:
            prediction = 1 / (1 + exp(-compute_logit(candidate.features, self.weights)))
            probability = coalesce(candidate.settled.cast("double"), prediction)
            scored = candidate.withField("probability", probability)
            return scored.dropFields("settled", "votes", "features")

        return F.filter(
            transform(candidates, score_candidate), lambda span: span.probability >= 0.5
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each PII span in `text` with a placeholder for its kind, such as `[EMAIL]`.

        All rows and columns are preserved. Overlapping spans are merged, and null text stays null.
        """

        def redact_batch(texts: pa.StringArray) -> list[str]:
            return list(
                map(self._redacted, texts.to_pylist(), _propose_candidates(texts))
            )

        redacted = apply_text_udf(docs.sparkSession, redact_batch, "string")
        return docs.withColumn("text", when(isnotnull("text"), redacted))

    def _redacted(self, text: str, candidates: list[tuple]) -> str:
        parts, cursor = [], 0
        for kind, start, end, known_label, _, features in sorted(
            candidates, key=itemgetter(1)
        ):
            if (
                self.weights[features].sum() >= 0
                if known_label is None
                else known_label
            ):
                parts += (
                    [text[cursor:start], f"[{kind.upper()}]"] if start >= cursor else []
                )
                cursor = max(cursor, end)
        return "".join(parts) + text[cursor:]


def find_pii(docs: DataFrame) -> DataFrame:
    """Fit a model on `docs` and return each row's `doc_id` and detected PII `spans`.

    Offsets are in code points with an exclusive end. Spans are sorted in `PII_KINDS` order, then by
    start. A null or empty text has no spans, and texts of any length are scanned in full. Null and
    duplicate ids are passed through, empty input returns no rows, and other columns are ignored.
    """
    candidates_by_doc = materialize(propose_spans(docs))
    spans = PiiModel.fit(candidates_by_doc).spans(col("candidates"))
    return candidates_by_doc.select("doc_id", spans.alias("spans"))


def propose_spans(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and `candidates`, including their labeler votes and features."""
    return docs.select("doc_id", _candidates_column(docs))


def estimate_reliabilities(
    votes: np.ndarray, known_labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy when it does not abstain, using expectation-maximisation.

    Row i of `votes` occurs `counts[i]` times; `known_labels[i]` is its label, or NaN if unknown.
    """
    reliabilities = np.full(votes.shape[1], ASSUMED_RELIABILITY)
    for _ in range(EM_STEPS):
        posteriors = _posteriors(votes, known_labels, reliabilities)[:, None]
        correct_votes = counts @ (
            (votes > 0) * posteriors + (votes < 0) * (1 - posteriors)
        )
        total_votes = counts @ (votes != 0)
        reliabilities = (correct_votes + ASSUMED_RELIABILITY * ASSUMED_VOTES) / (
            total_votes + ASSUMED_VOTES
        )
    return reliabilities


def _posteriors(
    votes: np.ndarray, known_labels: np.ndarray, reliabilities: np.ndarray
) -> np.ndarray:
    inferred = sigmoid(_log_odds(PRIOR) + votes @ _log_odds(reliabilities))
    return np.where(np.isnan(known_labels), inferred, known_labels)


def _initial_weights(reliabilities: np.ndarray) -> np.ndarray:
    """Return initial classifier weights that reproduce the label model's predictions."""
    vote_weights = np.outer(_log_odds(reliabilities), [-1, 1]).ravel()
    kind_weights = np.full(len(PII_KINDS), _log_odds(PRIOR))
    return np.concatenate([kind_weights, vote_weights, np.zeros(NUM_HASHED_FEATURES)])


def _log_odds(probability: float | np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _extract_votes_and_labels(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    votes = np.array(table["votes"].to_pylist(), float).reshape(-1, len(LABELERS))
    return votes, np.array(table["settled"].to_pylist(), float)


def _candidates_column(docs: DataFrame) -> Column:
    return apply_text_udf(
        docs.sparkSession, _propose_candidates, CANDIDATES_TYPE
    ).alias("candidates")


def _propose_candidates(texts: pa.StringArray) -> list[list[tuple]]:
    lines_by_doc = pc.split_pattern(texts, "\n")
    lines = lines_by_doc.values
    doc_indices = pc.list_parent_indices(lines_by_doc).to_numpy()
    batch_offsets = lengths_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    line_offsets = (
        batch_offsets[:-1] - batch_offsets[lines_by_doc.offsets.to_numpy()[doc_indices]]
    )
    candidates_by_doc = [[] for _ in range(len(texts))]
    for i in pc.indices_nonzero(
        pc.match_substring_regex(lines, PREFILTER_PATTERN)
    ).tolist():
        line_candidates = find_candidates(lines[i].as_py())
        candidates_by_doc[doc_indices[i]] += (
            _featurize_candidate(candidate, line_offsets[i])
            for candidate in line_candidates
        )
    kinds = list(PII_KINDS)
    return [
        sorted(candidates, key=lambda candidate: kinds.index(candidate[0]))
        for candidates in candidates_by_doc
    ]


def _featurize_candidate(candidate: Candidate, line_offset: int) -> tuple:
    votes = [labeler(candidate) for labeler in LABELERS]
    shape = regex.sub(r"\d+", "0", regex.sub(r"\p{L}+", "a", candidate.text))
    feature_names = (
        f"{candidate.kind} like {shape}",
        f"{candidate.kind} after {candidate.before[-1:]}",
    )
    features = [
        list(PII_KINDS).index(candidate.kind),
        *(len(PII_KINDS) + 2 * i + (vote > 0) for i, vote in enumerate(votes) if vote),
        *(
            HASHED_FEATURE_OFFSET + zlib.crc32(name.encode()) % NUM_HASHED_FEATURES
            for name in feature_names
        ),
    ]
    return (
        candidate.kind,
        line_offset + candidate.start,
        line_offset + candidate.end,
        candidate.settled(),
        votes,
        features,
    )
