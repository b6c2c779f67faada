import numpy as np
import pytest
from pyspark.errors import AnalysisException

from quaystar.llm.__main__ import main
from quaystar.llm.packing import ID_TYPE, SEQUENCE_LENGTH
from quaystar.llm.token_files import TokenFiles
from tests.llm.brute_force import token_ids
from tests.llm.corpora import collect_by_id, make_corpus

# The e-mail address is fictitious.
TEXTS = [
    "Write to ann@example.org today.",
    "All rights reserved.",
    None,
    "tide " * 1500,
]


@pytest.fixture
def exported(spark, tmp_path):
    """Return a function that runs a CLI command on `TEXTS` and returns its output path."""
    make_corpus(spark, TEXTS).write.parquet(f"{tmp_path}/documents.parquet")

    def run(command):
        main([command, str(tmp_path), output := f"{tmp_path}/{command}"])
        return output

    return run


def test_writes_result_and_refuses_to_overwrite(spark, tmp_path):
    make_corpus(spark, ["All rights reserved."]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    args = ["license_matches", str(tmp_path), f"{tmp_path}/found"]
    main(args)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(args)
    actual = collect_by_id(spark.read.parquet(f"{tmp_path}/found"), "licenses")
    assert actual == {0: ["LicenseRef-All-Rights-Reserved"]}


def test_redacted_documents_mask_only_pii(spark, exported):
    actual = collect_by_id(spark.read.parquet(exported("redacted_documents")), "text")
    assert actual == dict(enumerate(["Write to [EMAIL] today.", *TEXTS[1:]]))


def test_permissive_documents_exclude_all_rights_reserved(spark, exported):
    actual = collect_by_id(spark.read.parquet(exported("permissive_documents")), "text")
    assert actual == {doc_id: TEXTS[doc_id] for doc_id in (0, 2, 3)}


def test_training_sequences_contain_all_token_ids_in_order(spark, exported):
    rows = (
        spark.read.parquet(exported("training_sequences"))
        .orderBy("sequence_id")
        .collect()
    )
    expected_ids = [token for text in TEXTS for token in token_ids(text)]
    actual = np.frombuffer(b"".join(row.ids for row in rows), ID_TYPE).tolist()
    assert len(rows) == 2 and actual == expected_ids + [0] * (
        2 * SEQUENCE_LENGTH - len(expected_ids)
    )


def test_token_files_persist_after_job_and_are_not_overwritten(spark, exported):
    files = TokenFiles(spark, exported("token_files"))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        exported("token_files")
    assert collect_by_id(files.read(), "ids") == dict(enumerate(map(token_ids, TEXTS)))
