"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderators confirm what is toxic, but rarely what is not. Unlabelled text is a mixture of both in a
known proportion, the class prior, so the risk on non-toxic text can be estimated as the risk on
unlabelled text minus the prior times the risk on toxic text. A model that overfits drives that
estimate below zero, so non-negative PU learning clamps it at zero (Kiryo, Niu, du Plessis and
Sugiyama, 2017).

The features are *cues*: words and word stems that are far more common in the toxic documents than
in the corpus. One classifier is trained per shard of unlabelled rows, and the weights are averaged.

Duplicates of a text add no evidence, and would turn its ordinary words into cues. So each cluster
of exact and near duplicates counts once: in feature selection, in the prior and in training.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    exp,
    isnull,
    lit,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from quaystar.llm.arrays import (
    Words,
    distinct_pairs,
    lookup_keys,
    lists,
    concat_ranges,
    replace_unicode_separators,
)
from quaystar.llm.corpus import (
    Columns,
    Keep,
    limit_batch_bytes,
    apply_text_udf,
    distinct_doc_ids,
    map_groups,
    map_partitions,
    deduplicate_by_id,
    select_texts,
    working_tables,
)
from quaystar.llm.linear import Examples, adam, sigmoid
from quaystar.llm.near_copies import cluster_near_duplicates
from quaystar.llm.saving import Saveable
from quaystar.runtime import fits_broadcast

# Maximum number of confirmed clusters to train on, sampled by hash. Unlabelled ones are all used.
MAX_POSITIVES = 50_000

# Prefix lengths, in bytes, used as stems of longer words.
STEM_BYTES = (4, 5, 6, 7, 8)
# Minimum log-likelihood ratio for a cue: "only in toxic text" versus "independent of the label".
MIN_EVIDENCE = 7.0

SHARD_ROWS = 100_000
# The L1 penalty, in misclassified confirmed documents per unit of weight.
L1_PENALTY = 0.03
# Cues that only occur in positives with more cues than this get a proportionally smaller step.
FULL_STEP_CUES = 24

# Every document has this feature; cue i is feature i + 1.
BIAS_INDEX = 0


@dataclass(frozen=True)
class ToxicityModel(Saveable):
    """A linear classifier: the hashes of the `cues`, and the `weights` of the bias and each cue."""

    cues: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        confirmed_ids: DataFrame,
        prior: float,
        max_positives: int = MAX_POSITIVES,
        shard_rows: int = SHARD_ROWS,
        copies: DataFrame | None = None,
    ) -> "ToxicityModel":
        """Train on `docs`, given their toxic fraction `prior` and the ids of some toxic documents.

        A duplicate cluster counts as one document, in the `prior` too (see `toxic_share`), and is
        confirmed if any member is. Pass `cluster_near_duplicates(docs)` as `copies` if it has
        already been computed.

        Rows are deduplicated with `deduplicate_by_id`, and null text is treated as empty. Null,
        duplicate and unknown `confirmed_ids` are ignored. If none remain, or if the prior is 0 or
        1, every score equals the prior.
        """
        if not 0 <= prior <= 1:
            raise ValueError(f"the prior is a share between 0 and 1, not {prior}")
        spark = docs.sparkSession
        positive_ids = confirmed_ids.select("doc_id").distinct()
        with working_tables(spark) as persist:
            duplicate_ids = persist(
                _find_duplicate_ids(
                    cluster_near_duplicates(docs) if copies is None else copies,
                    positive_ids,
                )
            )
            corpus_df = select_texts(deduplicate_by_id(docs)).join(
                distinct_doc_ids(duplicate_ids), "doc_id", "anti"
            )
            shuffled_ids = positive_ids.join(duplicate_ids, "doc_id", "anti").orderBy(
                xxhash64("doc_id"), "doc_id"
            )
            toxic_df = persist(
                corpus_df.join(
                    broadcast(shuffled_ids.limit(max_positives)), "doc_id", "semi"
                )
            )
            n_toxic = toxic_df.count()
            n_rows = corpus_df.count()
            if not n_toxic or prior in (0, 1):
                odds = max(prior, 1e-9) / max(1 - prior, 1e-9)
                return cls(np.empty(0, np.int64), np.array([math.log(odds)]))

            cues = _select_cue_features(
                toxic_df, corpus_df, n_toxic / n_rows, prior, persist
            )
            features = apply_text_udf(
                spark, partial(_extract_features, cues), "array<int>"
            ).alias("features")
            positives = Examples.of(
                toxic_df.select(features).toArrow()["features"], len(cues) + 1
            )
            positives_bc = spark.sparkContext.broadcast(positives)

            def train_shard(shard: pa.Table) -> Iterator[Columns]:
                unlabelled = Examples.of(shard["features"], positives_bc.value.width)
                yield {
                    "weights": [fit_non_negative(positives_bc.value, unlabelled, prior)]
                }

            shard_id = pmod(xxhash64("doc_id"), math.ceil(n_rows / shard_rows)).alias(
                "shard"
            )
            sharded_df = corpus_df.select(shard_id, features)
            weights_df = map_groups(
                sharded_df, "shard", train_shard, "weights array<double>"
            )
            avg_weights = (
                weights_df.select(posexplode("weights"))
                .groupBy("pos")
                .avg("col")
                .toArrow()
            )
        return cls(cues, avg_weights.sort_by("pos")["avg(col)"].to_numpy())

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, a `score` from 0 to 1, and `predicted` (1 if score >= 0.5).

        The full text, of any length, is the only input; null or empty text has no cues. Null and
        duplicate ids pass through unchanged, and an empty input returns no rows.
        """

        # The weights can be too large for a query plan literal, so a UDF computes the logits.
        def compute_logits(batch: pa.StringArray) -> np.ndarray:
            features = pa.chunked_array([_extract_features(self.cues, batch)])
            return Examples.of(features, len(self.weights)).logits(self.weights)

        return (
            docs.select(
                "doc_id",
                apply_text_udf(docs.sparkSession, compute_logits, "double").alias(
                    "logit"
                ),
            )
            .select("doc_id", (1 / (1 + exp(-col("logit")))).alias("score"))
            .withColumn("predicted", (col("score") >= 0.5).cast("int"))
        )


def toxic_share(labels: DataFrame, copies: DataFrame) -> float:
    """Return the fraction of `labels` where `toxic` is 1, or 0 if there are none.

    Each duplicate cluster in `copies` counts once, and is toxic if any of its members is.
    """
    clustered_df = labels.select("doc_id", "toxic").join(copies, "doc_id", "left")
    is_toxic = F.max((col("toxic") == 1).cast("int")).alias("toxic")
    cluster_labels = clustered_df.groupBy(coalesce("component_id", "doc_id")).agg(
        is_toxic
    )
    return cluster_labels.agg(avg("toxic")).first()[0] or 0.0


def fit_non_negative(
    positives: Examples, unlabelled: Examples, prior: float
) -> np.ndarray:
    """Return the weights that minimise the non-negative PU risk under the sigmoid loss.

    Cue weights must be non-negative, so that harmless text around an insult cannot mask it.

    Co-occurring cues are updated together. Full steps for thousands of them would overshoot into
    the saturated region of the loss, where the gradient vanishes, so their steps are scaled down.
    """
    is_cue = np.arange(positives.width) != BIAS_INDEX
    penalty = L1_PENALTY * prior / positives.count * is_cue

    def mean_score_and_grad(
        examples: Examples, weights: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the mean score of the examples and its gradient."""
        scores = sigmoid(examples.logits(weights))
        return (
            scores.mean(),
            examples.by_feature(scores * (1 - scores)) / examples.count,
        )

    def gradient(weights: np.ndarray) -> np.ndarray:
        positive_mean, positive_grad = mean_score_and_grad(positives, weights)
        unlabelled_mean, unlabelled_grad = mean_score_and_grad(unlabelled, weights)
        negative_grad = unlabelled_grad - prior * positive_grad
        if unlabelled_mean - prior * positive_mean < 0:
            return penalty - prior * positive_grad
        return penalty - prior * positive_grad + negative_grad

    cue_counts = np.maximum(positives.logits(is_cue), FULL_STEP_CUES)
    step_scale = np.where(is_cue, 0.0, 1.0)
    np.maximum.at(
        step_scale, positives.features, FULL_STEP_CUES / cue_counts[positives.rows]
    )
    initial_weights = np.where(is_cue, 0.0, math.log(prior / (1 - prior)))
    lower_bounds = np.where(is_cue, 0.0, -np.inf)
    return step_scale * adam(
        lambda params: gradient(step_scale * params), initial_weights, lower_bounds
    )


def _find_duplicate_ids(copies: DataFrame, positive_ids: DataFrame) -> DataFrame:
    """Return all ids in `copies` except one representative per cluster.

    A member of `positive_ids` is preferred, since its near duplicates may lack the toxic content.
    """
    members = copies.join(positive_ids.withColumn("known", lit(True)), "doc_id", "left")
    representative_id = F.min(struct(isnull("known"), "doc_id"))["doc_id"].alias(
        "doc_id"
    )
    representatives = members.groupBy("component_id").agg(representative_id)
    return copies.select("doc_id").join(representatives, "doc_id", "anti")


def _select_cue_features(
    toxic_df: DataFrame,
    corpus_df: DataFrame,
    confirmed_fraction: float,
    prior: float,
    persist: Keep,
) -> np.ndarray:
    """Return the sorted features whose rate in confirmed documents suggests they are toxic-only."""
    toxic_counts = map_partitions(toxic_df, _count_features, "feature long, count long")
    toxic_totals = toxic_counts.groupBy("feature").agg(
        F.sum("count").alias("confirmed")
    )
    candidates = persist(toxic_totals.filter("confirmed > 1"))
    corpus_counts = map_partitions(
        corpus_df, _count_features, "feature long, count long"
    )
    if fits_broadcast(candidates):
        # Optimisation only: avoid shuffling features that the join below would drop anyway.
        corpus_counts = corpus_counts.join(broadcast(candidates), "feature", "semi")
    corpus_totals = corpus_counts.groupBy("feature").agg(
        F.sum("count").alias("everywhere")
    )
    confirmed_count = col("confirmed")
    total_count = col("everywhere")

    base_rate = min(confirmed_fraction, 0.9 * prior)
    toxic_rate = base_rate / prior
    unconfirmed_log_ratio = math.log((1 - toxic_rate) / (1 - base_rate))
    log_likelihood_ratio = (
        -confirmed_count * math.log(prior)
        + (total_count - confirmed_count) * unconfirmed_log_ratio
    )
    cues = (
        corpus_totals.join(candidates, "feature")
        .filter(log_likelihood_ratio >= MIN_EVIDENCE)
        .select("feature")
    )
    return np.sort(cues.toArrow()["feature"].to_numpy())


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield each batch's sorted features and their counts; a word counts once per document."""
    for batch in limit_batch_bytes(batches):
        word_ids, _, features, feature_word_ids = _build_vocabulary(batch["text"])
        unique_features, inverse = np.unique(features, return_inverse=True)
        counts = np.bincount(inverse, np.bincount(word_ids)[feature_word_ids])
        yield {"feature": unique_features, "count": counts.astype(np.int64)}


def _extract_features(cues: np.ndarray, batch: pa.StringArray) -> pa.ListArray:
    """Return the feature indices of each text: the bias and every cue that it contains."""
    word_ids, doc_indices, features, feature_word_ids = _build_vocabulary(batch)
    found, cue_indices = lookup_keys(cues, features)
    starts, ends = np.searchsorted(
        word_ids, [feature_word_ids[found], feature_word_ids[found] + 1]
    )
    row_indices = np.append(
        doc_indices[concat_ranges(starts, ends - starts)], np.arange(len(batch))
    )
    feature_indices = np.append(
        np.repeat(cue_indices + 1, ends - starts), np.full(len(batch), BIAS_INDEX)
    )
    row_indices, feature_indices = distinct_pairs(row_indices, feature_indices)
    return lists(
        np.searchsorted(row_indices, np.arange(len(batch) + 1)), feature_indices
    )


def _build_vocabulary(
    batch: pa.StringArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct (word id, document index) pairs, then feature hashes and their word ids."""
    words = Words.of(
        pc.utf8_lower(replace_unicode_separators(batch)), split_at_punctuation=True
    )
    occurrences, word_ids = words.vocabulary()
    starts = words.starts[occurrences]
    lengths = (words.ends - words.starts)[occurrences]
    features = [words.hashes[occurrences]]
    feature_word_ids = [np.arange(len(occurrences))]
    for stem_length in STEM_BYTES:
        feature_word_ids.append(long_word_ids := np.flatnonzero(lengths > stem_length))
        features.append(
            ~words.hash_ranges(
                starts[long_word_ids], np.full(len(long_word_ids), stem_length)
            )
        )
    pairs = distinct_pairs(word_ids, words.owners)
    return (
        *pairs,
        np.concatenate(features).view(np.int64),
        np.concatenate(feature_word_ids),
    )
