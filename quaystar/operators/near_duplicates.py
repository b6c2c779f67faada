"""Find texts within edit distance 1 without pairwise comparisons.

Two texts are within one edit if and only if both match a pattern `prefix ? suffix`, where the
wildcard `?` matches zero or one character. All texts that match a pattern are near duplicates, so
it is enough to link each of them to the pattern's smallest id.

A text of n characters matches 2n + 1 patterns. To avoid enumerating them all, a first pass removes
whole segments of about sqrt(n) characters and hashes the rest. Patterns are then generated only
within the segments whose hash is shared with another id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    concat_ws,
    explode,
    isnotnull,
    least,
    left,
    lit,
    md5,
    sequence,
    sqrt,
    substr,
    substring,
    unhex,
)

from quaystar.operators.joins import Lookup, key_row_count
from quaystar.runtime import materialize


def links_within_one_edit(texts: DataFrame) -> DataFrame:
    """Return edges `a`-`b` between ids whose texts are at most one insertion or substitution apart.

    `texts` has the columns `id` and `text`. Not every such pair is listed, but enough of them to
    give the same connected components.
    """
    # Hashing a text costs far more than reading it, so repartition even small inputs to all cores.
    texts = materialize(
        texts.repartition(texts.sparkSession.sparkContext.defaultParallelism)
    )
    segments = _filter_shared_keys(_candidate_segments(texts), ["surroundings"]).drop(
        "first_id"
    )
    patterns = _filter_shared_keys(
        _wildcard_patterns(segments), ["surroundings", "pattern"]
    )
    edges = patterns.filter(col("id") != col("first_id"))
    return edges.select(col("first_id").alias("a"), col("id").alias("b")).distinct()


def _candidate_segments(texts: DataFrame) -> DataFrame:
    """Return each segment that could contain the wildcard, with a hash of the surrounding text.

    `filled` is 1 where the wildcard matches a character of the text, and 0 where it matches none.
    """
    length = col("pattern_length")
    start = col("start")
    wildcard_length = col("filled")
    width = ceil(sqrt(length)).cast("int")
    segment_length = least(width, length - start) - 1 + wildcard_length
    blocking_key = concat_ws(
        ":", length, start, _remove_substring(col("text"), start, segment_length)
    )
    return (
        texts.withColumn("filled", explode(array(lit(0), lit(1))))
        .withColumn("pattern_length", F.length("text") + 1 - wildcard_length)
        .filter(length > 0)
        .withColumn("start", explode(sequence(lit(0), length - 1, width)))
        .select(
            "id",
            "filled",
            substring("text", start + 1, segment_length).alias("stretch"),
            unhex(md5(blocking_key)).alias("surroundings"),
        )
    )


def _wildcard_patterns(segments: DataFrame) -> DataFrame:
    position = col("place")
    wildcard_length = col("filled")
    positions = explode(sequence(lit(0), F.length("stretch") - wildcard_length))
    pattern = concat_ws(
        ":", position, _remove_substring(col("stretch"), position, wildcard_length)
    )
    exploded_df = segments.withColumn("place", positions)
    return exploded_df.select("id", "surroundings", pattern.alias("pattern"))


def _filter_shared_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep rows whose key is shared by several ids, adding the smallest of those as `first_id`."""
    shared_keys_df = (
        df.groupBy(*keys)
        .agg(
            F.min("id").alias("first_id"), F.max("id").alias("last_id"), key_row_count()
        )
        .filter(col("first_id") != col("last_id"))
        .drop("last_id")
    )
    return Lookup(shared_keys_df, keys).attach(df).filter(isnotnull("first_id"))


def _remove_substring(text: Column, start: Column, length: Column) -> Column:
    """Remove `length` characters from `text` at the zero-based offset `start`."""
    return concat(left(text, start), substr(text, start + length + 1))
