"""Test tokenization and the two outputs built on it: packed sequences and token files."""

import random
import struct
from functools import cache
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import AnalysisException

from quaystar.llm import queries, tokens
from quaystar.llm.packing import assemble_sequences, pack_documents
from quaystar.llm.token_files import ROWS_PER_INDEX_ENTRY, TokenFiles
from quaystar.llm.tokens import Encoder, default_tokenizer_path
from tests.llm.brute_force import checksum, token_ids
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    random_text,
    sample,
)
from tests.support import row_multiset

FRAGMENTS = [*" \t\n\r\x0b\x1c\x85    　'.,!7aé漢😀\x00", "'s", "the", "  "]


@cache
def encoder(name: str = tokens.DEFAULT_TOKENIZER) -> Encoder:
    return Encoder(
        Path(default_tokenizer_path()).with_name(name).read_text("utf-8"), end_id=0
    )


def encode_texts(text_encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = text_encoder.encode(pa.array(texts))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


def unpack_token_ids(ids: bytes) -> list[int]:
    return [token_id for (token_id,) in struct.iter_unpack("<I", ids)]


def edge_case_rows() -> list[tuple]:
    """Return edge-case (doc_id, text) rows in token stream order."""
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 30_000),
        *(random_text(rng, rng.randrange(40)) for _ in range(60)),
    ]
    duplicate_id_rows = [(-5, "twice"), (-5, "twice"), (-5, "zebra")]
    return [
        (None, "nameless"),
        *duplicate_id_rows,
        *((7 * i, text) for i, text in enumerate(texts)),
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=4)
)
@example(["\n\n", "word"])
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert encoder().by_word
    assert encode_texts(encoder(), texts) == list(map(token_ids, texts))


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "MEMO_BYTES", 20_000)
    for seed in range(5):
        texts = [random_text(random.Random(seed), 1000)]
        assert encode_texts(encoder(), texts) == list(map(token_ids, texts))
        assert len(encoder().words) < 2000


def test_other_tokenizers_fall_back_to_full_text_encoding():
    name = "word_bpe_49k.json"
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    path = str(Path(default_tokenizer_path()).with_name(name))
    assert encode_texts(encoder(name), texts) == [
        token_ids(text, path) for text in texts
    ]


@pytest.mark.parametrize("length", [7, 1024])
def test_packed_sequences_match_concatenated_document_tokens(spark, length):
    rows = edge_case_rows()
    pieces_df = pack_documents(
        make_corpus(spark, rows), default_tokenizer_path(), length
    )
    sequences = (
        assemble_sequences(pieces_df, length, pad_id=9).orderBy("sequence_id").collect()
    )
    token_stream = [token_id for _, text in rows for token_id in token_ids(text)]

    assert [row.sequence_id for row in sequences] == list(
        range(-(-len(token_stream) // length))
    )
    padded = [token_id for row in sequences for token_id in unpack_token_ids(row.ids)]
    assert padded == token_stream + [9] * (-len(token_stream) % length)
    for row in sequences:
        offsets = list(
            accumulate((piece.length for piece in row.boundaries), initial=0)
        )
        assert offsets == [*(piece.offset for piece in row.boundaries), row.n_tokens]
    boundaries = [piece for row in sequences for piece in row.boundaries]
    token_positions = [
        (p.doc_id, pos)
        for p in boundaries
        for pos in range(p.start, p.start + p.length)
    ]
    assert token_positions == [
        (doc_id, pos) for doc_id, text in rows for pos in range(len(token_ids(text)))
    ]


def test_packing_is_independent_of_partitioning(spark, request):
    expected = row_multiset(
        pack_documents(
            make_corpus(spark, edge_case_rows(), 1), default_tokenizer_path(), 50
        )
    )
    request.getfixturevalue("spread_out")
    assert (
        row_multiset(
            pack_documents(
                make_corpus(spark, edge_case_rows(), 5), default_tokenizer_path(), 50
            )
        )
        == expected
    )


def test_sample_piece_checksums_match_brute_force(spark, small_extracts):
    ids = {
        i: token_ids(text)
        for i, text in sample(small_extracts, "documents", "doc_id", "text")
    }
    pieces = queries.packed_pieces(spark, small_extracts).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids.values()))
    for piece in pieces:
        assert (
            piece.doc_tokens == len(ids[piece.doc_id])
            and piece.offset + piece.length <= 1024
        )
        assert piece.ids_crc32 == checksum(
            ids[piece.doc_id][piece.start :][: piece.length]
        )


def test_token_files_round_trip(spark, spread_out, tmp_path):
    rows = edge_case_rows()
    files = TokenFiles(spark, str(tmp_path))
    files.write(make_corpus(spark, rows), default_tokenizer_path())
    ids = [token_ids(text) for _, text in rows]
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (row[0], start, len(doc_tokens), doc_tokens)
        for row, start, doc_tokens in zip(rows, starts, ids)
    ]
    assert list(map(tuple, files.read().orderBy("start").collect())) == expected

    shards = sorted(tmp_path.glob("shards/*.orc"))
    assert len(shards) == files.manifest().count() > 1
    assert [
        doc_tokens
        for path in shards
        for doc_tokens in orc.read_table(path)["ids"].to_pylist()
    ] == ids
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        files.write(make_corpus(spark, rows), default_tokenizer_path())

    for path in shards[:-1]:
        path.write_text("corrupted on purpose, so that opening it fails")
    assert collect_by_id(files.look_up([rows[-1][0]]), "ids") == {rows[-1][0]: ids[-1]}
    assert files.look_up([]).isEmpty()


def test_orc_stripes_support_parallel_reads_and_data_skipping(spark, tmp_path):
    rng = random.Random(3)
    files = TokenFiles(spark, str(tmp_path))
    rows = [(2 * i, random_text(rng, 5)) for i in range(12_000)]
    files.write(
        make_corpus(spark, rows), default_tokenizer_path(), stripe_bytes=1 << 14
    )
    shards = list(tmp_path.glob("shards/*.orc"))
    assert all(orc.ORCFile(path).nstripes > 1 for path in shards)

    def count_scanned_rows(doc_id: int) -> int:
        filtered_df = files._shards().filter(f"doc_id = {doc_id}")
        filtered_df.collect()
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert collect_by_id(files.look_up([5000, 5001]), "ids") == {
        5000: token_ids(rows[2500][1])
    }
    assert 0 < count_scanned_rows(5000) <= ROWS_PER_INDEX_ENTRY
    assert (
        count_scanned_rows(5001) == 0
    ), "only a Bloom filter can tell that an id in range is absent"

    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        n_partitions = (
            files.read().selectExpr("spark_partition_id()").distinct().count()
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert n_partitions > len(shards)


def test_sample_token_file_checksums_match_brute_force(spark, small_extracts):
    texts = dict(sorted(sample(small_extracts, "documents", "doc_id", "text")))
    ids = list(map(token_ids, texts.values()))
    expected = zip(
        accumulate(map(len, ids), initial=0), map(len, ids), map(checksum, ids)
    )
    checksums_df = queries.token_file_checksums(spark, small_extracts)
    assert collect_by_id(checksums_df, "start", "n_tokens", "ids_crc32") == dict(
        zip(texts, expected)
    )
