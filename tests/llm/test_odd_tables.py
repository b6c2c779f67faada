"""Test every operator on an empty table and on edge-case rows with clashing column names."""

import pytest

from quaystar.llm.decontamination import compute_contamination, decontaminate
from quaystar.llm.jaccard_join import JaccardJoin
from quaystar.llm.language_id import LanguageModel
from quaystar.llm.licenses import scan_licenses, with_allowed_terms
from quaystar.llm.line_dedup import without_repeated_lines
from quaystar.llm.packing import pack_documents
from quaystar.llm.pii import PiiModel, find_pii, propose_spans
from quaystar.llm.quality_ledger import build_ledger, passing_documents
from quaystar.llm.token_files import TokenFiles
from quaystar.llm.tokens import default_tokenizer_path
from quaystar.llm.toxicity import ToxicityModel
from quaystar.runtime import new_scratch_path
from tests.llm.corpora import CLASHING_NAMES, make_corpus, with_clashing_columns
from tests.support import make_df

TEXT = (
    "The harbour opens early, and most ships have left again before the evening tide."
)
ROWS = [(1, TEXT), (1, TEXT), (2, TEXT), (3, None), (4, ""), (None, TEXT), (None, None)]


def make_benchmark(docs):
    benchmark_df = make_df(
        docs.sparkSession, "item_id long, text string", [(1, "unseen"), (None, None)]
    )
    return with_clashing_columns(benchmark_df)


def token_files(docs):
    files = TokenFiles(docs.sparkSession, new_scratch_path(docs.sparkSession, "tokens"))
    files.write(docs, default_tokenizer_path())
    return files.checksums()


# Each entry pairs an operator with its expected output row count for ROWS.
REPORTS = {
    "quality": (build_ledger, 7),
    "packing": (lambda docs: pack_documents(docs, default_tokenizer_path()), 7),
    "classes": (JaccardJoin().classes, 4),
    "pii": (find_pii, 7),
    "language": (
        lambda docs: LanguageModel.fit(docs.selectExpr("*", "'en' AS lang")).predict(
            docs
        ),
        7,
    ),
    "toxicity": (
        lambda docs: ToxicityModel.fit(docs, docs.filter("doc_id = 1"), 0.3).score(
            docs
        ),
        7,
    ),
    "token_files": (token_files, 7),
    "licenses": (scan_licenses, 7),
    "contamination": (
        lambda docs: compute_contamination(docs, make_benchmark(docs)),
        4,
    ),
}
FILTERS = {
    "quality": (passing_documents, 4),
    "lines": (without_repeated_lines, 3),
    "near_duplicates": (JaccardJoin().deduplicate, 3),
    "redaction": (lambda docs: PiiModel.fit(propose_spans(docs)).redact(docs), 7),
    "allowed_terms": (with_allowed_terms, 7),
    "decontamination": (lambda docs: decontaminate(docs, make_benchmark(docs)), 4),
}


@pytest.mark.parametrize(("operator", "count"), REPORTS.values(), ids=REPORTS)
def test_reports_handle_empty_and_edge_case_input(spark, operator, count):
    empty_df = operator(make_corpus(spark, []))
    report_df = operator(with_clashing_columns(make_corpus(spark, ROWS)))
    assert empty_df.collect() == [] and empty_df.dtypes == report_df.dtypes
    assert len(report_df.collect()) == count


@pytest.mark.parametrize(("operator", "count"), FILTERS.values(), ids=FILTERS)
def test_filters_preserve_all_columns(spark, operator, count):
    docs = with_clashing_columns(make_corpus(spark, ROWS))
    empty_df = operator(docs.limit(0))
    filtered_df = operator(docs)
    assert (
        empty_df.collect() == []
        and empty_df.dtypes == filtered_df.dtypes == docs.dtypes
    )
    assert [list(row[2:]) for row in filtered_df.collect()] == [CLASHING_NAMES] * count
