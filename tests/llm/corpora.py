"""Small test corpora. All texts defined here are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "One  two\tthree\r\nfour\x0bfive\x0csix",
    "no break wide line\x85next\x1cfile 　 end ",
    "ÉCOLE école İstanbul ſ K 😀😀 漢字かな",
    "nul\x00inside nul\x00 nul",
    "w" * 300 + " " + "w" * 299 + "x",
    "it's  they'll 's <|endoftext|> \n \n  x",
]

# Column names that the operators use internally.
CLASHING_NAMES = (
    "row count size tokens shared home family lines blank near firsts words position term phrase "
    "start shard ids features candidates source matches n_words failed_rules kept a.b"
).split()


def make_corpus(spark: SparkSession, texts, num_partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from texts (numbered from 0) or from (doc_id, text) pairs."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(texts)
    ]
    return make_df(spark, "doc_id long, text string", rows).repartition(num_partitions)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def random_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"word{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(
    rng: random.Random, text: str, edits: int, vocabulary: int = 10**9
) -> str:
    """Apply `edits` random word insertions, deletions or substitutions to `text`."""
    words = text.split(" ")
    for _ in range(edits):
        pos, (num_deleted, num_inserted) = rng.randrange(len(words) + 1), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[pos : pos + num_deleted] = random_text(
            rng, num_inserted, vocabulary
        ).split()
    return " ".join(words)


def sample(folder: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(Path(folder, f"{table}.parquet"), columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Map each `doc_id` to its column value (a tuple for several), asserting that ids are unique."""
    rows = df.select("doc_id", *columns).collect()
    values = {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
    assert len(values) == len(rows)
    return values
