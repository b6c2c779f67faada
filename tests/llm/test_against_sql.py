"""The corpus queries whose whole result can be stated in SQL equal their statements."""

import pyarrow as pa
import pytest

from quaystar.llm import queries
from quaystar.plain_sql import load_statement
from tests.llm.corpora import EDGE_CASE_TEXTS, sample
from tests.support import assert_matches_sql, write_tables


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_classes, queries.benchmark_overlap]
)
def test_query_equals_its_statement_on_the_sample_and_on_odd_texts(
    spark, small_extracts, tmp_path, query
):
    def with_odd_texts(table: str, key: str) -> pa.Table:
        texts = [
            text for (text,) in sample(small_extracts, table, "text")
        ] + 2 * EDGE_CASE_TEXTS
        return pa.table({key: range(len(texts)), "text": texts})

    keys = {"documents": "doc_id", "benchmark": "item_id"}
    folder = write_tables(
        tmp_path, {name: with_odd_texts(name, keys[name]) for name in keys}
    )
    assert_matches_sql(
        query(spark, folder), folder, load_statement("quaystar.llm", query.__name__)
    )
