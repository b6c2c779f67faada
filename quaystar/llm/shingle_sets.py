"""Compress sets of word shingles into weighted tokens while preserving their overlaps.

A shingle unique to one document counts toward that document's size but not toward any overlap.
Shingles that occur in exactly the same documents always count together, so they are merged into one
*token* weighted by their count. This shrinks a pair of near duplicates from thousands of shingles
to a few tokens, and the overlap of any two documents still equals the weight of their shared tokens.

This takes two shuffles, and no group in either grows with the number of duplicates of a text:

1. Each batch of documents emits each distinct shingle once to its hash bucket, with the id of its
   *holder*: the set of documents in the batch that contain the shingle.
2. Each bucket derives a token id from a shingle's holders and sends it back to their batches.
3. Each batch joins the tokens of each holder to that holder's documents.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, spark_partition_id
from xxhash import xxh3_64_intdigest

from quaystar.llm.arrays import (
    Words,
    distinct_pairs,
    lists,
    mix64,
    run_bounds,
    to_struct_array,
)
from quaystar.llm.corpus import (
    Columns,
    limit_batch_bytes,
    map_groups,
    map_partitions,
    get_shuffle_partitions,
    select_texts,
)

SHINGLE_WORDS = 5

# Maximum amount of text per bucket, equivalent to about a million shingles.
BUCKET_BYTES = 6 << 20
BUCKETS_PER_PARTITION = 4

# A batch's documents and the holders each belongs to. The bucket stage passes it through unchanged.
DOC_METADATA_FIELD = "roster array<struct<doc_id long, size long, holders array<int>>>"
POSTINGS_SCHEMA = f"bucket int, batch long, shingle array<long>, holder array<int>, docs array<int>, {DOC_METADATA_FIELD}"
WEIGHTED_TOKENS_SCHEMA = f"batch long, holder array<int>, token array<long>, weight array<long>, {DOC_METADATA_FIELD}"
SETS_SCHEMA = (
    "doc_id long, size long, shared long, tokens array<long>, weights array<long>"
)


def build_weighted_sets(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """Return `doc_id`, the shingle set `size`, and the `tokens` and `weights` for each row.

    The set holds 64-bit hashes of the distinct `width`-word n-grams, after ASCII lowercasing. A
    shorter text becomes a single shingle, and a text without words has none. Tokens are sorted in
    ascending order, which puts the rarest first; their weights sum to `shared`.
    """
    texts_df = select_texts(docs)
    total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = max(
        math.ceil(total_bytes / BUCKET_BYTES),
        BUCKETS_PER_PARTITION * get_shuffle_partitions(docs),
    )
    # Sort so that a partition splits into the same batches when its task is retried.
    sorted_df = texts_df.sortWithinPartitions("doc_id").withColumn(
        "partition", spark_partition_id()
    )
    postings_df = map_partitions(
        sorted_df,
        partial(_emit_postings, width=width, buckets=buckets),
        POSTINGS_SCHEMA,
    )
    return map_groups(
        map_groups(
            postings_df, "bucket", _compute_weighted_tokens, WEIGHTED_TOKENS_SCHEMA
        ),
        "batch",
        _assemble_doc_sets,
        SETS_SCHEMA,
    )


def _hash_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each shingle and the index of the text it comes from."""
    window_starts, hashes = words.windows(width)
    short_doc_indices = np.flatnonzero((words.counts > 0) & (words.counts < width))
    short_doc_hashes = [
        xxh3_64_intdigest(words.hashes[words.bounds[i] : words.bounds[i + 1]])
        for i in short_doc_indices
    ]
    return np.append(hashes, np.array(short_doc_hashes, np.uint64)), np.append(
        words.owners[window_starts], short_doc_indices
    )


def _emit_postings(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int
) -> Iterator[Columns]:
    for batch_idx, docs in enumerate(limit_batch_bytes(batches)):
        batch_id = docs["partition"][0].as_py() << 32 | batch_idx
        hashes, doc_indices = _hash_shingles(
            Words.of(pc.ascii_lower(docs["text"])), width
        )
        shingles, shingle_indices = np.unique(hashes, return_inverse=True)
        shingle_indices, doc_indices = distinct_pairs(shingle_indices, doc_indices)
        shingle_offsets = run_bounds(shingle_indices)
        signatures = np.add.reduceat(
            mix64(np.arange(1, len(docs) + 1))[doc_indices], shingle_offsets[:-1]
        )
        holder_ids = pc.dictionary_encode(signatures).indices.to_numpy()

        bucket_ids = (shingles >> 32) * buckets >> 32
        bucket_offsets = run_bounds(bucket_ids)
        yield {
            "bucket": bucket_ids[bucket_offsets[:-1]],
            "batch": np.full(len(bucket_offsets) - 1, batch_id),
            "shingle": lists(bucket_offsets, shingles.view(np.int64)),
            "holder": lists(bucket_offsets, holder_ids),
            "docs": lists(bucket_offsets, np.diff(shingle_offsets)),
        }

        member_doc_indices, doc_holder_ids = distinct_pairs(
            doc_indices, holder_ids[shingle_indices]
        )
        doc_metadata = {
            "doc_id": docs["doc_id"],
            "size": np.bincount(doc_indices, minlength=len(docs)),
            "holders": lists(
                np.searchsorted(member_doc_indices, np.arange(len(docs) + 1)),
                doc_holder_ids,
            ),
        }
        yield {
            "bucket": mix64(np.array([batch_id])) % buckets,
            "batch": [batch_id],
            "roster": lists(np.array([0, len(docs)]), to_struct_array(doc_metadata)),
        }


def _compute_weighted_tokens(bucket: pa.Table) -> Iterator[Columns]:
    metadata_rows = bucket.filter(bucket["roster"].is_valid())
    yield {"batch": metadata_rows["batch"], "roster": metadata_rows["roster"]}

    shingles, holder_ids, doc_counts = (
        _flatten_column(bucket, name) for name in ("shingle", "holder", "docs")
    )
    order = np.argsort(shingles)
    shingle_offsets = run_bounds(shingles[order])
    doc_frequencies = np.add.reduceat(
        doc_counts[order], shingle_offsets[:-1], dtype=np.int64
    )
    order = order[np.repeat(doc_frequencies > 1, np.diff(shingle_offsets))]
    shingle_offsets = run_bounds(shingles[order])
    holder_ids = holder_ids[order]
    batch_ids = (
        bucket["batch"]
        .take(pc.list_parent_indices(bucket["shingle"]).take(order))
        .to_numpy()
    )

    # A token's top byte grows with its document frequency; the other bytes hash its holders.
    frequency_bins = np.minimum(
        3 * np.log2(doc_frequencies[doc_frequencies > 1]), 127
    ).astype(np.uint64)
    signatures = np.add.reduceat(
        mix64(mix64(batch_ids + 1) + holder_ids.astype(np.uint64)), shingle_offsets[:-1]
    )
    tokens = np.repeat(
        (frequency_bins << 56 | signatures >> 8).view(np.int64),
        np.diff(shingle_offsets),
    )
    tokens_by_batch = (
        pa.table({"batch": batch_ids, "holder": holder_ids, "token": tokens})
        .group_by(["batch", "holder", "token"], use_threads=False)
        .aggregate([([], "count_all")])
        .group_by("batch", use_threads=False)
        .aggregate([("holder", "list"), ("token", "list"), ("count_all", "list")])
    )
    yield {
        "batch": tokens_by_batch["batch"],
        "holder": tokens_by_batch["holder_list"],
        "token": tokens_by_batch["token_list"],
        "weight": tokens_by_batch["count_all_list"],
    }


def _assemble_doc_sets(batch: pa.Table) -> Iterator[Columns]:
    doc_ids, sizes, doc_holder_ids = (
        pc.list_flatten(batch["roster"]).combine_chunks().flatten()
    )
    memberships = pa.table(
        {
            "doc": pc.list_parent_indices(doc_holder_ids),
            "holder": doc_holder_ids.flatten(),
        }
    )
    doc_tokens = (
        pa.table(
            {
                name: _flatten_column(batch, name)
                for name in ("holder", "token", "weight")
            }
        )
        .group_by(["holder", "token"], use_threads=False)
        .aggregate([("weight", "sum")])
        .join(memberships, "holder", join_type="inner", use_threads=False)
        .sort_by([("doc", "ascending"), ("token", "ascending")])
    )
    doc_indices, tokens, weights = (
        doc_tokens[name].to_numpy() for name in ("doc", "token", "weight_sum")
    )
    offsets = np.searchsorted(doc_indices, np.arange(len(doc_ids) + 1))
    yield {
        "doc_id": doc_ids,
        "size": sizes,
        "shared": np.bincount(doc_indices, weights, len(doc_ids)).astype(np.int64),
        "tokens": lists(offsets, tokens),
        "weights": lists(offsets, weights),
    }


def _flatten_column(table: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(table[name]).to_numpy()
