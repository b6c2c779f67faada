"""Predict a product's category from the words in its name.

The model is a distributed table keyed by word, so neither the vocabulary nor the list of categories
has to fit in the memory of a single process.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    inline_outer,
    lit,
    lower,
    regexp_extract_all,
    struct,
    zeroifnull,
)

from quaystar.model import PRODUCTS
from quaystar.operators.cleaning import cast_rows
from quaystar.operators.joins import (
    KEY_ROWS,
    Lookup,
    join_dimension,
    key_row_count,
    global_aggregate,
)
from quaystar.runtime import materialize


def get_valid_listings(raw_products: DataFrame) -> DataFrame:
    """Return distinct products with a valid id, name and date. The category may be null."""
    required_cols = ["id_produit", "nom_produit", "created_date"]
    valid_df = cast_rows(raw_products, PRODUCTS).dropna(subset=required_cols)
    return valid_df.select(
        "id_produit", "nom_produit", "categorie", "created_date"
    ).distinct()


def compute_word_votes(labelled_df: DataFrame) -> DataFrame:
    """Return each `word` with a `votes` array holding its weight for each `categorie`.

    `vote` scales with the square of the category's share of the names containing the word, so one
    category-specific word outweighs many words common to all. Rare words are down-weighted.
    """
    counts = labelled_df.select(
        explode(_tokenize_product_name()).alias("word"), "categorie"
    )
    counts = counts.groupBy("word", "categorie").agg(count("*").alias("names"))
    totals = counts.groupBy("word").agg(F.sum("names").alias("total"))
    share = col("names") / col("total")
    vote = share * col("names") / (col("total") + 1)
    return (
        join_dimension(counts, totals, ["word"])
        .withColumn("vote", vote.cast("decimal(18,17)"))
        .groupBy("word")
        .agg(collect_list(struct("categorie", "vote")).alias("votes"))
    )


def predict_categories(labelled_df: DataFrame, products: DataFrame) -> DataFrame:
    """Add a `predicted` column to `products` with the category that has the highest total vote.

    Names with no known words fall back to the most frequent category in `labelled_df`.
    """
    votes = materialize(compute_word_votes(labelled_df))
    name_counts = products.groupBy("nom_produit").agg(key_row_count())
    words = name_counts.withColumn("word", explode_outer(_tokenize_product_name()))
    top_categories = (
        join_dimension(words, votes, ["word"])
        .select("nom_produit", KEY_ROWS, inline_outer("votes"))
        .groupBy("nom_produit", KEY_ROWS, "categorie")
        .agg(zeroifnull(F.sum("vote")).alias("support"))
        .groupBy("nom_produit", KEY_ROWS)
        .agg(_top_category().alias("predicted"))
    )
    category_counts = labelled_df.groupBy("categorie").agg(count("*").alias("support"))
    predictions = Lookup(top_categories, ["nom_produit"]).attach(products)
    fallback_category = global_aggregate(category_counts, _top_category())
    return predictions.withColumn("predicted", coalesce("predicted", fallback_category))


def _tokenize_product_name() -> Column:
    return array_distinct(
        regexp_extract_all(lower("nom_produit"), lit(r"[\pL\pN]+"), 0)
    )


def _top_category() -> Column:
    return F.min(struct(-col("support"), "categorie"))["categorie"]
