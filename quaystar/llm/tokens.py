"""Tokenize the corpus into one stream of token ids, split into shards encoded in parallel."""

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, spark_partition_id, substring
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from quaystar.llm.arrays import lengths_to_offsets, is_white_space, lists, utf8_bytes
from quaystar.llm.corpus import Columns, limit_batch_bytes, map_partitions, select_texts

END_ID = 0
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
SHARD_POSITION_SCHEMA = "doc_id long, shard int, shard_start long, n_tokens long"

# Size above which a worker evicts entries from its cache of encoded words and their token ids.
MEMO_BYTES = 16 << 20
WORDS_PER_CALL = 256

# Possible UTF-8 lead bytes of a whitespace or control character.
WHITESPACE_LEAD_BYTE_MASK = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def encode_in_shards(
    docs: DataFrame, tokenizer_path: str, end_id: int, as_bytes: bool = False
) -> DataFrame:
    """Tokenize each row into `doc_id`, `shard`, the offset `shard_start`, `n_tokens` and `ids`.

    Shards are ascending `doc_id` ranges, one per partition. Null ids come first, and rows with the
    same id are ordered by text. Every row ends with `end_id`; a null or empty text produces only
    that token. Special token strings in a text are encoded as ordinary text. `ids` is an array or,
    with `as_bytes`, packed little-endian integers of the narrowest type that fits the vocabulary.

    Every action recomputes the shard boundaries, so write the result out before using shard ids.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = _get_encoder(definition.value, end_id)
        batch_start = 0
        for batch in limit_batch_bytes(batches):
            ids, offsets = encoder.encode(batch["text"])
            yield {
                "doc_id": batch["doc_id"],
                "shard": batch["shard"],
                "shard_start": batch_start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": byte_strings(offsets, ids) if as_bytes else lists(offsets, ids),
            }
            batch_start += len(ids)

    sharded_df = (
        select_texts(docs)
        .repartitionByRange("doc_id", substring("text", 1, 16))
        .sortWithinPartitions("doc_id", "text")
        .withColumn("shard", spark_partition_id())
    )
    id_type = "binary" if as_bytes else "array<int>"
    return map_partitions(
        sharded_df, encode_partition, f"{SHARD_POSITION_SCHEMA}, ids {id_type}"
    )


def shard_offsets(encoded_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the `doc_id` range, `docs`, `tokens` and the offset `tokens_before` per `shard`.

    `extra_aggs` are additional aggregates. Only these totals, one row per partition, are collected
    to the driver, so the result is small enough to broadcast.
    """
    totals_df = encoded_df.groupBy("shard").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        count("*").alias("docs"),
        F.sum("n_tokens").alias("tokens"),
        *extra_aggs,
    )
    shard_totals = totals_df.toArrow().sort_by("shard")
    tokens_before = pa.array(lengths_to_offsets(shard_totals["tokens"].to_numpy())[:-1])
    return encoded_df.sparkSession.createDataFrame(
        shard_totals.append_column("tokens_before", tokens_before)
    )


def with_stream_start(encoded_df: DataFrame, offsets_df: DataFrame) -> DataFrame:
    """Return `doc_id`, the global token offset `start`, `n_tokens` and `ids` for each row."""
    start = (col("tokens_before") + col("shard_start")).alias("start")
    return encoded_df.join(broadcast(offsets_df), "shard").select(
        "doc_id", start, "n_tokens", "ids"
    )


def byte_strings(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Return a zero-copy binary array over the bytes of `values`, split at `offsets`."""
    buffers = [
        *pa.array(offsets * values.itemsize, pa.int32()).buffers(),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class Encoder:
    """Caching tokenizer wrapper that returns the same ids but encodes each distinct word once.

    A byte-level tokenizer never merges across the last whitespace character before a word, so
    texts are split there. Any other kind of tokenizer receives whole texts.
    """

    def __init__(self, definition: str, end_id: int):
        self.tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        pre_tokenizer = tokenizer.pre_tokenizer
        self.by_word = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
            and vocabulary.keys() >= set(ByteLevel.alphabet())
        )
        self.end_id = end_id
        self.dtype = np.dtype(
            "<u2" if max(end_id, *vocabulary.values()) < 1 << 16 else "<u4"
        )
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.words = pa.array([], pa.binary())
        self.ids = lists(np.zeros(1, np.int64), np.empty(0, self.dtype))

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and their offsets."""
        if self.by_word:
            data, text_offsets = utf8_bytes(texts)
            whitespace_indices = np.flatnonzero(is_white_space(data[:-1]))
            is_boundary = np.zeros(len(data) + 1, bool)
            is_boundary[
                whitespace_indices[
                    ~WHITESPACE_LEAD_BYTE_MASK[data[whitespace_indices + 1]]
                ]
            ] = True
            is_boundary[text_offsets - 1] = (
                False  # the next word belongs to another text
            )
            is_boundary[text_offsets] = True
            word_offsets = np.flatnonzero(is_boundary)
            words = pc.dictionary_encode(byte_strings(word_offsets, data))
            ids_by_word = self._recall(words.dictionary).take(words.indices)
            ids = ids_by_word.values.to_numpy()
            offsets = ids_by_word.offsets.to_numpy()[
                np.searchsorted(word_offsets, text_offsets)
            ]
        else:
            ids_by_text = [
                self._ask(text, is_pretokenized=False) for text in texts.to_pylist()
            ]
            ids = np.concatenate(ids_by_text)
            offsets = lengths_to_offsets(list(map(len, ids_by_text)))
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def _recall(self, words: pa.BinaryArray) -> pa.ListArray:
        """Look up the token ids of the distinct `words`, encoding and caching any cache misses."""
        while self.words.nbytes + self.ids.nbytes > MEMO_BYTES:
            # Frequent words are cached early, so keep the older half and evict the rest.
            self.words, self.ids = (
                cache[: len(cache) // 2] for cache in (self.words, self.ids)
            )
        input_indices = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self.words) + np.arange(len(misses))
            self._learn(words.take(misses))
        return self.ids.take(cache_indices)

    def _learn(self, words: pa.BinaryArray) -> None:
        word_strings = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        chunks = (
            word_strings[i : i + WORDS_PER_CALL]
            for i in range(0, len(word_strings), WORDS_PER_CALL)
        )
        ids = np.concatenate(
            [self._ask(chunk, is_pretokenized=True) for chunk in chunks]
        )
        offsets = np.searchsorted(
            lengths_to_offsets(self.token_bytes[ids]), utf8_bytes(words)[1]
        )
        self.words = pa.concat_arrays([self.words, words])
        self.ids = pa.concat_arrays([self.ids, lists(offsets, ids)])

    def _ask(self, text: str | list[str], is_pretokenized: bool) -> np.ndarray:
        (encoding,) = self.tokenizer.encode_batch_fast(
            [text], is_pretokenized=is_pretokenized, add_special_tokens=False
        )
        return np.array(encoding.ids, self.dtype)


@lru_cache(maxsize=1)
def _get_encoder(definition: str, end_id: int) -> Encoder:
    # Disable tokenizer parallelism by default: Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition, end_id)
