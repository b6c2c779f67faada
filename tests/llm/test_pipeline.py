import random

from pyspark.sql.functions import lit

import corpus_pipeline
from quaystar.runtime import materialize
from tests.llm.brute_force import checksum, token_ids
from tests.llm.corpora import collect_by_id, random_text, with_clashing_columns
from tests.support import as_text, make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, n_chars long"


def write_tables(spark, folder, texts, questions):
    rows = [(doc_id, text, None, len(text or "")) for doc_id, text in enumerate(texts)]
    docs = with_clashing_columns(make_df(spark, DOCUMENT_SCHEMA, rows + rows[:1]))
    docs.write.parquet(f"{folder}/documents.parquet")
    benchmark_df = make_df(
        spark, "item_id long, text string", list(enumerate(questions))
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_each_stage_removes_expected_documents(spark, tmp_path):
    rng = random.Random(13)
    article, footer, question, other_article = (
        random_text(rng, n_words) for n_words in (900, 12, 20, 80)
    )
    texts = [
        f"{article}\n{footer}",
        "### junk ###",
        None,
        f"{article}\n{footer}",
        article.replace(" ", "\n", 3),
        f"{random_text(rng, 100)} {question}",
        f"{other_article}\n{footer}",
    ]
    df = docs = write_tables(spark, tmp_path, texts, [question])
    expected_ids_by_stage = [{0, 3, 4, 5, 6}, {0, 4, 5, 6}, {0, 5, 6}, {0, 6}]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        df = materialize(stage(spark, df, str(tmp_path)))
        assert df.dtypes == docs.dtypes
        assert {row.doc_id for row in df.collect()} == expected
    expected_texts = {0: texts[0], 6: other_article}
    assert collect_by_id(df, "text", "n_chars") == {
        i: (text, len(text)) for i, text in expected_texts.items()
    }

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {doc_id: token_ids(text) for doc_id, text in expected_texts.items()}
    assert sum(piece.length for piece in pieces) == sum(map(len, ids.values()))
    assert all(
        p.ids_crc32 == checksum(ids[p.doc_id][p.start :][: p.length]) for p in pieces
    )


def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path):
    docs = write_tables(
        spark, tmp_path, [None, "", random_text(random.Random(14), 20)], ["unseen"]
    )
    docs = docs.union(docs.filter("doc_id = 2").withColumn("doc_id", lit(None)))
    expected_ids_by_stage = [
        [2, None],
        [0, 1, 2],
        [0, 1, 2],
        [0, 1, 2],
        [0, 0, 1, 2, None],
    ]
    for (_, stage), ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage, strict=True
    ):
        assert as_text(stage(spark, docs, str(tmp_path)), "doc_id") == list(
            map(str, ids)
        )


def test_empty_tables_produce_empty_output(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
