"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the table directory. All
but the last preserve the input columns, regardless of their names or null values.

Every stage processes texts of any length without truncation, and returns no rows for empty input.
The first stage drops null and empty texts; if passed directly to a later stage, they are kept and
packed as just the end token id. The three middle stages drop rows with a null id, deduplicate by
id, and keep the smallest id among identical documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from quaystar.llm.corpus import read_table
from quaystar.llm.decontamination import decontaminate
from quaystar.llm.jaccard_join import JaccardJoin
from quaystar.llm.line_dedup import without_repeated_lines
from quaystar.llm.packing import pack_documents, with_checksums
from quaystar.llm.quality_ledger import passing_documents
from quaystar.llm.tokens import default_tokenizer_path
from quaystar.runtime import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including null and empty texts."""
    return passing_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus, and drop documents made up only of duplicate lines."""
    deduped_df = without_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return JaccardJoin().deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which 5% or more of the text overlaps the `benchmark` table."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, and return the segments with their ids."""
    return with_checksums(pack_documents(docs, default_tokenizer_path()))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir))
    return df
