"""Tests comparing the generic operators' large-input code paths with brute-force results."""

import math
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import accumulate, combinations, groupby, product, zip_longest

import pytest
from pyspark.sql.functions import col, lit

from quaystar.operators import baskets as basket_counting
from quaystar.operators.baskets import find_frequent_pairs
from quaystar.operators.components import connected_components
from quaystar.operators.matching import match_fifo
from quaystar.operators.near_duplicates import links_within_one_edit
from quaystar.operators.ordering import exact_percentiles, rank_globally
from quaystar.operators.versions import join_as_of, build_validity_periods
from tests.support import row_multiset, make_df

pytestmark = pytest.mark.usefixtures("at_scale")

MEMBERSHIP_SCHEMA = "basket int, item int"


@pytest.fixture
def chance():
    return random.Random(11)


def expected_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components |= dict.fromkeys(merged, merged)
    return set(components.values())


def within_one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return any(b[:n] + b[n + 1 :] == a for n in range(len(b)))


def test_connected_components_of_chain_star_and_random_graphs(spark, chance):
    edges = [(n, n + 1) for n in range(150)] + [(1000, n) for n in range(900, 1000)]
    edges += [
        (chance.randrange(2000, 2100), chance.randrange(2000, 2100)) for _ in range(50)
    ]
    expected = {
        (node, min(nodes), len(nodes)): 1
        for nodes in expected_components(edges)
        for node in nodes
    }
    assert (
        row_multiset(connected_components(make_df(spark, "a int, b int", edges)))
        == expected
    )


def test_links_connect_texts_within_edit_distance_one(spark, chance):
    texts = ["", "a", "😀"]
    for length in (3, 4, 8, 9, 15, 16, 17, 35, 36, 400):
        for _ in range(6):
            text = "".join(chance.choices("ab:1😀", k=length))
            position = chance.choice([0, length - 1, length, chance.randrange(length)])
            inserted = chance.choice(["", "b", "é", "xy"])
            num_deleted = chance.choice([0, 1, 1, 2])
            texts += [text, text[:position] + inserted + text[position + num_deleted :]]
    rows = list(enumerate(texts))
    similar_pairs = {
        (a, b) for (a, x), (b, y) in combinations(rows, 2) if within_one_edit(x, y)
    }
    links = set(
        row_multiset(links_within_one_edit(make_df(spark, "id int, text string", rows)))
    )
    assert links <= similar_pairs
    assert expected_components(links) == expected_components(similar_pairs)


def test_link_count_is_linear_for_duplicate_texts(spark):
    duplicates = spark.range(2000).withColumn("text", lit("savon noir"))
    assert links_within_one_edit(duplicates).count() == 1999


def assert_exact_pairs(spark, baskets, at_least, percent, block_items):
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    item_counts = Counter(item for _, item in rows)
    memberships = make_df(spark, MEMBERSHIP_SCHEMA, rows)
    expected = {
        (a, b, n, item_counts[a], item_counts[b]): 1
        for (a, b), n in pair_counts.items()
        if n >= at_least and 100 * n >= percent * (item_counts[a] + item_counts[b] - n)
    }
    assert (
        expected
        and row_multiset(
            find_frequent_pairs(memberships, at_least, percent, block_items)
        )
        == expected
    )


@pytest.mark.parametrize(
    "count, at_least, percent, block_items",
    [
        (40, 1, 0, 3),
        (40, 2, 0, 3),
        (40, 3, 0, 4),
        (40, 3, 0, 100),
        (150, 4, 0, 1),
        (400, 2, 14, 2),
    ],
)
def test_frequent_pairs_are_exact_for_any_basket_size(
    spark, chance, count, at_least, percent, block_items
):
    baskets = [
        chance.sample(range(30), chance.choice([1, 2, 3, 9])) for _ in range(count)
    ]
    assert_exact_pairs(spark, [*baskets, range(30)], at_least, percent, block_items)


def test_pair_counts_do_not_depend_on_max_rests(spark, chance, monkeypatch):
    monkeypatch.setattr(basket_counting, "MAX_RESTS", 2)
    baskets = [chance.sample(range(20), 6) for _ in range(100)]
    assert_exact_pairs(spark, baskets, at_least=6, percent=15, block_items=3)


def test_large_baskets_shuffle_few_candidate_pairs(spark, chance, monkeypatch):
    baskets = [chance.sample(range(15_000), 50) for _ in range(300)]
    baskets += [basket[:2] for basket in baskets for _ in range(2)]
    captured, original = [], basket_counting._meetings
    monkeypatch.setattr(
        basket_counting,
        "_meetings",
        lambda *args: captured.append(original(*args)) or captured[-1],
    )
    assert_exact_pairs(spark, baskets, at_least=3, percent=0, block_items=16)
    assert captured[0].count() < 0.05 * 300 * math.comb(50, 2)


def test_oversized_basket_is_counted_without_generating_all_pairs(spark):
    oversized = spark.range(200_000).select(
        lit(0).alias("basket"), col("id").alias("item")
    )
    singletons = oversized.withColumn("basket", -1 - col("item"))
    two_item_basket = make_df(spark, "basket int, item bigint", [(1, 5), (1, 6)])
    pairs = find_frequent_pairs(
        oversized.union(singletons).union(two_item_basket), at_least=2
    )
    assert row_multiset(pairs) == {(5, 6, 2, 3, 3): 1}


def test_fifo_matching_equals_unit_by_unit_allocation(spark, chance):
    lot_keys = chance.sample(list(product(range(12), range(6), (True, False))), 70)
    lots = sorted((*lot_key, chance.randint(1, 4)) for lot_key in lot_keys)
    queues = defaultdict(list)
    for key, label, is_supply, units in lots:
        queues[key, is_supply] += [label] * units
    units = Counter(
        (key, *labels)
        for key in range(12)
        for labels in zip_longest(queues[key, True], queues[key, False])
    )
    df = make_df(spark, "key int, label int, is_supply boolean, units int", lots)
    assert row_multiset(match_fifo(df, ["key"], "label", ["label"])) == {
        (*match, count): 1 for match, count in units.items()
    }


def test_global_ranks_and_running_sums_span_partitions(spark, chance):
    amounts = [Decimal(chance.randint(-(10**20), 10**20)) / 100 for _ in range(200)]
    df = make_df(spark, "id int, amount decimal(28,2)", enumerate(amounts, 1))
    ranked = rank_globally(df, ["id"], {"so_far": "amount"})
    assert row_multiset(ranked, "position", "so_far") == dict.fromkeys(
        enumerate(accumulate(amounts), 1), 1
    )


def test_percentiles_are_exact_across_full_integer_range(spark, chance):
    pool = [-(2**31), -65537, -65536, -1, 0, 3, 3, 3, 65535, 65536, 2**31 - 1]
    groups = {size: sorted(chance.choices(pool, k=size)) for size in (1, 2, 7, 8, 101)}
    df = make_df(
        spark,
        "key int, v int",
        [(k, v) for k, values in groups.items() for v in values],
    )
    percentiles = {"low": 25, "middle": 50, "top": 100}
    assert row_multiset(exact_percentiles(df, ["key"], "v", percentiles)) == {
        (
            size,
            size,
            *(values[math.ceil(size * p / 100) - 1] for p in percentiles.values()),
        ): 1
        for size, values in groups.items()
    }


def test_as_of_join_returns_value_effective_on_each_day(spark):
    changes = make_df(
        spark, "key int, day int, v int", [(1, None, 10), (1, 5, 11), (2, 5, 20)]
    )
    df = make_df(
        spark, "key int, day int", [(1, 4), (1, 5), (1, 5), (2, 4), (2, 9), (3, 9)]
    )
    assert row_multiset(join_as_of(df, changes, "key", "day", "v")) == Counter(
        [(1, 4, 10), (1, 5, 11), (1, 5, 11), (2, 4, None), (2, 9, 20), (3, 9, None)]
    )


def test_validity_periods_for_key_spanning_many_partitions(spark, chance):
    values = [0] * 120 + chance.choices([0, 1], k=100) + [1] * 90 + [2] * 60
    starts = [
        next(run) for _, run in groupby(enumerate(values), key=lambda state: state[1])
    ]
    ends = [time for time, _ in starts[1:]] + [None]
    states = make_df(
        spark, "key int, time int, v int", [(1, *state) for state in enumerate(values)]
    )
    assert row_multiset(build_validity_periods(states, "key", "time", ["v"])) == {
        (1, value, version, start, end, end is None): 1
        for version, ((start, value), end) in enumerate(zip(starts, ends), 1)
    }
