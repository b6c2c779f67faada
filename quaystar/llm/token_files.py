"""Store token ids in ORC files that support per-stripe scans and per-document lookups.

    <folder>/shards/     one file per range of doc_id, in ascending order; one row per document
    <folder>/manifest/   one row per shard, with its global token offset

ORC stores the ids with its integer run-length encoding. Each stripe can be read by a separate task.
Within a stripe, each row group has an index entry and a Bloom filter on `doc_id`, so a lookup
decodes only the row groups that may contain the requested documents.
"""

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, exists, explode, lit

from quaystar.llm.corpus import Columns, map_partitions
from quaystar.llm.tokens import (
    END_ID,
    SHARD_POSITION_SCHEMA,
    encode_in_shards,
    shard_offsets,
    with_stream_start,
)

STRIPE_BYTES = 16 << 20
ROWS_PER_INDEX_ENTRY = 1000
BLOOM_FILTER_FPP = 0.01


@dataclass(frozen=True)
class TokenFiles:
    """Reader and writer for the token files in `folder`, on any file system that Spark supports."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int = END_ID,
        stripe_bytes: int = STRIPE_BYTES,
    ) -> None:
        """Tokenize and write all rows. Fails if the folder already contains token files.

        Every row ends with `end_id`; a null or empty text produces only that token. Rows with a
        null id come first, and rows with the same id are ordered by text. Other columns are
        ignored, texts are never truncated, and empty input produces files with no rows. The
        manifest is written last, so a partially written folder cannot be read.
        """
        options = {
            "compression": "zstd",
            "orc.write.format": "0.12",
            "orc.encoding.strategy": "SPEED",
            "orc.stripe.size": stripe_bytes,
            "orc.rows.between.memory.checks": ROWS_PER_INDEX_ENTRY,
            "orc.create.index": True,
            "orc.row.index.stride": ROWS_PER_INDEX_ENTRY,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": BLOOM_FILTER_FPP,
        }
        encoded_df = encode_in_shards(docs, tokenizer_path, end_id)
        encoded_df.write.options(**options).orc(f"{self.folder}/shards")
        files_agg = collect_set("_metadata.file_name").alias("files")
        shard_offsets(self._shards(), files_agg).coalesce(1).write.orc(
            f"{self.folder}/manifest"
        )

    def manifest(self) -> DataFrame:
        """Return `files`, the `doc_id` range, `docs`, `tokens` and `tokens_before` per `shard`."""
        return self.spark.read.orc(f"{self.folder}/manifest")

    def read(self) -> DataFrame:
        """Return `doc_id`, the global token offset `start`, `n_tokens` and `ids` per document."""
        return with_stream_start(self._shards(), self.manifest())

    def look_up(self, doc_ids: Sequence[int]) -> DataFrame:
        """Like `read`, but only for `doc_ids`, pruning irrelevant files, stripes and row groups."""
        min_id = col("first_doc_id")
        max_id = col("last_doc_id")
        requested_ids = list(doc_ids)
        manifest_df = self.manifest().filter(
            exists(lit(requested_ids), lambda doc_id: doc_id.between(min_id, max_id))
        )
        file_names = [
            name for (name,) in manifest_df.select(explode("files")).collect()
        ]
        predicate = col("_metadata.file_name").isin(file_names) & col("doc_id").isin(
            requested_ids
        )
        return with_stream_start(self._shards().filter(predicate), manifest_df)

    def checksums(self) -> DataFrame:
        """Like `read`, but replace `ids` with `ids_crc32`, their CRC-32 as little-endian int32s."""
        schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
        return map_partitions(self.read(), _compute_checksums, schema)

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(f"{SHARD_POSITION_SCHEMA}, ids array<int>").orc(
            f"{self.folder}/shards"
        )


def _compute_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        ids = batch["ids"].values.to_numpy().astype("<i4", copy=False)
        offsets = batch["ids"].offsets.to_numpy()
        yield {
            "doc_id": batch["doc_id"],
            "start": batch["start"],
            "n_tokens": np.diff(offsets),
            "ids_crc32": [
                zlib.crc32(ids[start:end]) for start, end in zip(offsets, offsets[1:])
            ],
        }
