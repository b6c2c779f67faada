"""Export jobs that write training data: full texts and token ids rather than digests.

Each job reads the `documents` table in `folder` and fails rather than overwrite `output`.
"""

from pyspark.sql import SparkSession

from quaystar.llm.corpus import read_table, working_tables
from quaystar.llm.licenses import with_allowed_terms
from quaystar.llm.packing import assemble_sequences, pack_documents
from quaystar.llm.pii import PiiModel, propose_spans
from quaystar.llm.token_files import TokenFiles
from quaystar.llm.tokens import default_tokenizer_path


def redacted_documents(spark: SparkSession, folder: str, output: str) -> None:
    """Write the documents with each PII span replaced by its entity type."""
    docs = read_table(spark, folder, "documents")
    with working_tables(spark) as checkpoint:
        model = PiiModel.fit(checkpoint(propose_spans(docs)))
    model.redact(docs).write.parquet(output)


def permissive_documents(spark: SparkSession, folder: str, output: str) -> None:
    """Write the documents that have no copyleft, non-commercial or all-rights-reserved notice."""
    with_allowed_terms(read_table(spark, folder, "documents")).write.parquet(output)


def training_sequences(spark: SparkSession, folder: str, output: str) -> None:
    """Write packed, padded sequences of 1,024 token ids with their document boundaries."""
    packed_chunks = pack_documents(
        read_table(spark, folder, "documents"), default_tokenizer_path()
    )
    assemble_sequences(packed_chunks).write.parquet(output)


def token_files(spark: SparkSession, folder: str, output: str) -> None:
    """Write the documents' token ids as indexed ORC files with a manifest."""
    TokenFiles(spark, output).write(
        read_table(spark, folder, "documents"), default_tokenizer_path()
    )


EXPORTS = (redacted_documents, permissive_documents, training_sequences, token_files)
