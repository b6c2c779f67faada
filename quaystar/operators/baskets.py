"""Exact item co-occurrence counts, regardless of the size and number of large baskets.

Generating all pairs of a basket is quadratic in its size, in one task. Four techniques avoid that:

* Items that are in too few baskets to be part of a frequent pair are pruned.
* An item that must share n baskets with another *skips* n - 1 of its large baskets, largest first,
  since the two still co-occur in another (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006).
  Only candidate pairs that can still reach their threshold are looked up in the skipped baskets.
* A pair whose items differ too much in their basket counts is dropped before the shuffle.
* What remains of a large basket is split into tiles of bounded size, which go to different tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from quaystar.operators.joins import KEY_ROWS, Lookup, join_dimension, key_row_count
from quaystar.operators.ordering import top_n_per_group
from quaystar.runtime import materialize

BLOCK_ITEMS = 128
# Maximum number of baskets an item skips during pair generation; it does not affect the counts.
MAX_RESTS = 100


def find_frequent_pairs(
    memberships: DataFrame,
    at_least: int,
    min_percent: int = 0,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Find item pairs `a` < `b` with support >= `at_least` and Jaccard index >= `min_percent`%.

    `memberships` holds distinct rows of `basket` and `item`, and is read several times. The result
    has the co-occurrence count in `together`, and per-item counts in `baskets_a` and `baskets_b`.
    A basket is large if it has more than `block_items` items.
    """

    def meets_thresholds(support: Column) -> Column:
        union_size = col("baskets_a") + col("baskets_b") - support
        return (support >= at_least) & (100 * support >= min_percent * union_size)

    basket_sizes = memberships.groupBy("basket").agg(
        key_row_count(), count("*").alias("size")
    )
    sized_df = Lookup(
        basket_sizes.filter(col("size") > block_items), ["basket"]
    ).attach(memberships)
    item_stats = materialize(_compute_item_stats(sized_df, at_least, min_percent))
    enriched_df = Lookup(item_stats.drop("rests"), ["item"]).attach(sized_df)
    is_skipped = coalesce(_basket_sort_key() >= col("last_rest"), lit(False))
    filtered_df = enriched_df.filter((col("baskets") >= at_least) & ~is_skipped)

    # The item with the lower skip cutoff skips every shared basket that either item skips.
    skipping_item = least(*(when(col(side).n_rests > 0, col(side)) for side in "ab"))
    candidate_pairs = materialize(
        _meetings(filtered_df, block_items)
        .select(
            *(col(f"{side}.item").alias(side) for side in "ab"),
            *(col(f"{side}.baskets").alias(f"baskets_{side}") for side in "ab"),
            skipping_item["item"].alias("item"),
            zeroifnull(skipping_item["n_rests"]).alias("n_rests"),
        )
        .filter(meets_thresholds(least("baskets_a", "baskets_b")))
        .groupBy("a", "b", "baskets_a", "baskets_b", "item", "n_rests")
        .agg(count("*").alias("together"))
        .filter(meets_thresholds(col("together") + col("n_rests")))
    )
    other_item = when(col("item") == col("a"), col("b")).otherwise(col("a"))
    skipped_counts = (
        join_dimension(
            candidate_pairs.filter("n_rests > 0"),
            item_stats.select("item", "rests"),
            ["item"],
        )
        .select("a", "b", other_item.alias("item"), explode("rests").alias("basket"))
        .join(sized_df.filter(isnotnull("size")), ["basket", "item"], "semi")
        .groupBy("a", "b")
        .agg(count("*").alias("missed"))
    )
    support = (col("together") + zeroifnull("missed")).alias("together")
    return (
        candidate_pairs.join(skipped_counts, ["a", "b"], "left")
        .select("a", "b", support, "baskets_a", "baskets_b")
        .filter(meets_thresholds(col("together")))
    )


def _basket_sort_key() -> Column:
    """Return a key that sorts baskets by size; small baskets have a null size and sort first."""
    return struct("size", "basket")


def _compute_item_stats(
    sized_df: DataFrame, at_least: int, min_percent: int
) -> DataFrame:
    """Count each item's `baskets` and choose the ones to skip.

    `rests` lists the skipped baskets, `n_rests` counts them and `last_rest` is their lowest sort key.
    """
    large_baskets = sized_df.filter(isnotnull("size")).select(
        "item", _basket_sort_key().alias("place")
    )
    max_skipped = MAX_RESTS if min_percent else min(at_least, MAX_RESTS)
    largest_baskets = (
        top_n_per_group(large_baskets, ["item"], [desc("place")], max_skipped, "rank")
        .groupBy("item")
        .agg(sort_array(collect_list("place"), asc=False).alias("largest"))
    )
    min_support = greatest(
        lit(max(at_least, 1)), ceil(col("baskets") * min_percent / 100)
    )
    skipped_baskets = F.slice(
        "largest", 1, least(min_support - 1, lit(max_skipped)).cast("int")
    )
    return (
        sized_df.groupBy("item")
        .agg(key_row_count(), count("*").alias("baskets"))
        .join(largest_baskets, "item", "left")
        .select(
            "item",
            KEY_ROWS,
            "baskets",
            skipped_baskets["basket"].alias("rests"),
            zeroifnull(array_size(skipped_baskets)).alias("n_rests"),
            array_min(skipped_baskets).alias("last_rest"),
        )
    )


def _meetings(memberships: DataFrame, block_items: int) -> DataFrame:
    """Generate each basket's item pairs by hashing items into blocks, one tile per block pair."""
    block, other_block, a, b = map(col, ("block", "other", "a", "b"))
    n_blocks = coalesce(ceil(col("size") / block_items), lit(1))
    member = struct("last_rest", "n_rests", "item", "block", "baskets")
    belongs_to_tile = (col("low") == col("high")) | (a["block"] != b["block"])
    return (
        memberships.withColumn("block", pmod(xxhash64("item"), n_blocks))
        .withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
        .withColumns(
            {"low": least(block, other_block), "high": greatest(block, other_block)}
        )
        .groupBy("basket", "low", "high")
        .agg(collect_list(member).alias("members"))
        .filter(array_size("members") > 1)
        .withColumn("a", explode("members"))
        .withColumn("b", explode("members"))
        .filter((a["item"] < b["item"]) & belongs_to_tile)
    )
