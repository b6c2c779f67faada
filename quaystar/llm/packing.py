"""Sequence packing: concatenate all documents and split the stream into fixed-length sequences.

The first pass tokenizes each partition and counts its tokens. Prefix sums over those totals give
each document's offset in the token stream, so the second pass can split documents independently at
multiples of the sequence length. Only the final sequence needs padding.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    crc32,
    lit,
    rpad,
    sort_array,
    struct,
    transform,
)

from quaystar.llm.arrays import lengths_to_offsets, concat_ranges, utf8_bytes
from quaystar.llm.corpus import Columns, limit_batch_bytes, map_partitions
from quaystar.llm.tokens import (
    END_ID,
    byte_strings,
    encode_in_shards,
    shard_offsets,
    with_stream_start,
)
from quaystar.runtime import materialize

SEQUENCE_LENGTH = 1024
ID_TYPE = np.dtype("<u4")
PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    seq_length: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize documents and split them at sequence boundaries, returning one row per piece.

    A piece holds `length` of the `doc_tokens` token ids of `doc_id`, beginning at `start`, and is
    placed at `offset` in `sequence_id`. Its `ids` are little-endian unsigned 32-bit integers.

    Documents are ordered by id, then by text, so the result does not depend on input partitioning.
    Every row is packed, including rows with a null or duplicate id. A null or empty text is encoded
    as just `end_id`, and a long text spans as many sequences as needed. Empty input returns no
    rows. Other columns are ignored.
    """
    if seq_length < 1:
        raise ValueError(
            f"a sequence needs room for at least one token, not {seq_length}"
        )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _split_into_pieces(batch, seq_length)
            for batch in limit_batch_bytes(batches, "ids")
        )

    encoded = materialize(encode_in_shards(docs, tokenizer_file, end_id, as_bytes=True))
    return map_partitions(
        with_stream_start(encoded, shard_offsets(encoded)), split_batches, PIECE_SCHEMA
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an `ids_crc32` checksum so that readers can verify each piece's token ids."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def assemble_sequences(
    pieces: DataFrame, seq_length: int = SEQUENCE_LENGTH, pad_id: int = END_ID
) -> DataFrame:
    """Build training sequences: one row per `sequence_id`, with `ids` padded to `seq_length`.

    `n_tokens` is the token count excluding padding, and `boundaries` lists the pieces in order, for
    masking attention between documents.
    """
    boundary_fields = ("offset", "length", "doc_id", "start")
    sorted_pieces = sort_array(collect_list(struct(*boundary_fields, "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(
        concatenated,
        seq_length * ID_TYPE.itemsize,
        lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    boundaries = transform("pieces", lambda piece: piece.dropFields("ids"))
    return sequences.select(
        "sequence_id", "n_tokens", padded.alias("ids"), boundaries.alias("boundaries")
    )


def _split_into_pieces(docs: pa.RecordBatch, seq_length: int) -> Columns:
    doc_starts = docs["start"].to_numpy()
    doc_lengths = docs["n_tokens"].to_numpy()
    piece_counts = (
        (doc_starts + doc_lengths - 1) // seq_length - doc_starts // seq_length + 1
    )
    doc_indices = np.repeat(np.arange(len(docs)), piece_counts)
    sequence_ids = concat_ranges(doc_starts // seq_length, piece_counts)
    piece_starts = np.maximum(sequence_ids * seq_length, doc_starts[doc_indices])
    piece_lengths = (
        np.minimum(
            (sequence_ids + 1) * seq_length, (doc_starts + doc_lengths)[doc_indices]
        )
        - piece_starts
    )
    id_bytes = utf8_bytes(docs["ids"])[0]
    ids = id_bytes.view(f"<u{len(id_bytes) // doc_lengths.sum()}").astype(ID_TYPE)
    return {
        "doc_id": docs["doc_id"].take(doc_indices),
        "start": piece_starts - doc_starts[doc_indices],
        "length": piece_lengths,
        "doc_tokens": doc_lengths[doc_indices],
        "sequence_id": sequence_ids,
        "offset": piece_starts % seq_length,
        "ids": byte_strings(lengths_to_offsets(piece_lengths), ids),
    }
