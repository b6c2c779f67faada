"""Queries that run each corpus operator with production settings, given a session and a folder.

The folder contains the Parquet tables `documents`, `labels` and `benchmark`. Large outputs, such as
token ids and span lists, are returned as digests so that two runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
    transform,
)

from quaystar.llm import quality_ledger
from quaystar.llm.corpus import read_table
from quaystar.llm.decontamination import compute_contamination
from quaystar.llm.jaccard_join import JaccardJoin
from quaystar.llm.language_id import LanguageModel
from quaystar.llm.licenses import scan_licenses
from quaystar.llm.line_dedup import dedup_lines
from quaystar.llm.near_copies import cluster_near_duplicates
from quaystar.llm.packing import pack_documents, with_checksums
from quaystar.llm.pii import find_pii
from quaystar.llm.pii_labelers import PII_KINDS
from quaystar.llm.token_files import TokenFiles
from quaystar.llm.tokens import default_tokenizer_path
from quaystar.llm.toxicity import ToxicityModel, toxic_share
from quaystar.runtime import materialize, new_scratch_path

FOLDS = 5


def held_out() -> Column:
    """Flag documents in the holdout set, the fifth of the corpus that no model is trained on."""
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(0).alias("held_out")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics and its outcome under the base and standard policies."""
    ledger_df = materialize(
        quality_ledger.build_ledger(read_table(spark, folder, "documents"))
    )
    return quality_ledger.apply_policy(ledger_df).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_ledger.BASE_POLICY.keeps()).alias("base_failed"),
        "kept",
        "failed_rules",
        "policy_version",
    )


def quality_ablations(spark: SparkSession, folder: str) -> DataFrame:
    """Count, for each quality rule, the documents and words whose outcome depends on it alone."""
    ledger_df = quality_ledger.build_ledger(read_table(spark, folder, "documents"))
    return quality_ledger.compute_ablations(ledger_df)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, with its checksum."""
    chunks_df = pack_documents(
        read_table(spark, folder, "documents"), default_tokenizer_path()
    )
    return with_checksums(chunks_df).drop("ids")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines across the corpus and return each text with line and duplicate counts."""
    deduped_df = dedup_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return deduped_df.select("row.*", "n_lines", "n_repeats", "n_near_repeats")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Label each document with the smallest id in its cluster of exact and near duplicates."""
    return JaccardJoin().classes(read_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest for the kinds marked `certain`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    certain_kinds = [name for name, kind in PII_KINDS.items() if kind.certain]
    return find_pii(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in certain_kinds
        ),
        sha2(serialize_spans(filter_spans(*certain_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and spans with a model fitted on the training split."""
    docs = read_table(spark, folder, "documents")
    predictions_df = LanguageModel.fit(docs.filter(~held_out())).predict(docs)
    return predictions_df.select("doc_id", held_out(), "lang_pred", "score", "spans")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity. The labels supply the known positives and the class prior."""
    docs = read_table(spark, folder, "documents")
    labels_df = read_table(spark, folder, "labels").filter(~held_out())
    train_df = docs.filter(~held_out())
    clusters_df = cluster_near_duplicates(train_df)
    prior = toxic_share(labels_df, clusters_df)
    model = ToxicityModel.fit(
        train_df, labels_df.filter("toxic = 1"), prior, copies=clusters_df
    )
    return model.score(docs).select("doc_id", held_out(), "score", "predicted")


def token_file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and read back each document's offset and checksum."""
    token_files = TokenFiles(spark, new_scratch_path(spark, "tokens"))
    token_files.write(read_table(spark, folder, "documents"), default_tokenizer_path())
    return token_files.checksums()


def license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license notices, with their coverage and spans."""
    return scan_licenses(read_table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    docs, benchmark_df = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return compute_contamination(docs, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )
