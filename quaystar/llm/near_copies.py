"""Near-duplicate clustering that avoids shuffling the shingles of every document.

Most documents have no near duplicate. MinHash LSH bands (Broder, 1997) filter those out using a
small signature per document, and only the remaining candidates go through the exact `JaccardJoin`.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode

from quaystar.llm.arrays import Words, lists, mix64, run_bounds
from quaystar.llm.corpus import (
    apply_text_udf,
    distinct_doc_ids,
    deduplicate_by_id,
    select_texts,
    working_tables,
)
from quaystar.llm.jaccard_join import JaccardJoin
from quaystar.llm.shingle_sets import SHINGLE_WORDS

# Two texts with Jaccard similarity 0.8 share no band with probability (1 - 0.8^4)^24, about 3e-6.
BANDS, BAND_HASHES = 24, 4


def cluster_near_duplicates(docs: DataFrame) -> DataFrame:
    """Return each `doc_id` that has an exact or near duplicate, with its `component_id`.

    The `component_id` is the smallest id in the cluster. Rows are first deduplicated with
    `deduplicate_by_id`. All edges come from `JaccardJoin`, so a text without words has no
    duplicates. Identical texts have identical bands and are never missed.
    """
    spark = docs.sparkSession
    texts = select_texts(deduplicate_by_id(docs))
    bands = texts.select(
        "doc_id",
        explode(apply_text_udf(spark, _compute_lsh_bands, "array<long>")).alias("band"),
    )
    buckets = bands.groupBy("band").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("docs")
    )
    singletons = (
        buckets.filter("docs = 1")
        .groupBy("doc_id")
        .count()
        .filter(col("count") == BANDS)
    )
    with working_tables(spark) as persist:
        candidates = persist(texts.select("doc_id").join(singletons, "doc_id", "anti"))
        if candidates.isEmpty():
            return texts.select("doc_id", col("doc_id").alias("component_id")).limit(0)
        clusters = JaccardJoin().classes(
            texts.join(distinct_doc_ids(candidates), "doc_id", "semi")
        )
    return clusters.filter("component_size > 1").select("doc_id", "component_id")


def _compute_lsh_bands(batch: pa.StringArray) -> pa.ListArray:
    """Compute LSH bands from each text's shingles, or its words if it is shorter than a shingle."""
    words = Words.of(pc.ascii_lower(batch))
    shingle_starts, shingles = words.windows(SHINGLE_WORDS)
    short_text_words = np.flatnonzero(words.counts[words.owners] < SHINGLE_WORDS)
    hashes = mix64(np.append(shingles, words.hashes[short_text_words])).astype(
        np.uint32
    )
    doc_indices = words.owners[np.append(shingle_starts, short_text_words)]
    doc_starts = run_bounds(doc_indices)[:-1]

    multipliers = mix64(np.arange(1, BANDS * BAND_HASHES + 1)).astype(np.uint32) | 1
    signatures = np.zeros((len(batch), len(multipliers)), np.uint64)
    for i, multiplier in enumerate(multipliers):
        signatures[doc_indices[doc_starts], i] = np.minimum.reduceat(
            hashes * multiplier, doc_starts
        )
    bands = mix64(signatures << 32 | multipliers).reshape(-1, BAND_HASHES).sum(axis=1)
    return lists(np.arange(len(batch) + 1) * BANDS, bands.view(np.int64))
