"""Connected components of a graph of any size and diameter."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from quaystar.operators.joins import KEY_ROWS, Lookup, join_dimension, key_row_count
from quaystar.runtime import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return `node`, `component` and `component_size` for each endpoint of the edges `a`-`b`.

    A component is identified by its smallest node.

    The graph is contracted iteratively (Bögeholz, Brand and Todor, 2020): each node merges into
    the node with the lowest hash among itself and its neighbours. An iteration removes a constant
    fraction of the nodes, so even a path graph takes O(log n) iterations, each over less data.
    """
    leader_mappings: list[DataFrame] = []
    edges = materialize(input_edges.select("a", "b"))
    while not leader_mappings or not edges.isEmpty():
        leader_mappings.append(
            materialize(_select_leaders(edges, seed=len(leader_mappings)))
        )
        edges = materialize(_contract_edges(edges, leader_mappings[-1]))

    members = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        members = _replace_with_leaders(mapping, "leader", members)
    members = materialize(members)
    components = members.groupBy("leader").agg(
        F.min("node").alias("component"), key_row_count()
    )
    labelled_df = Lookup(
        components.withColumn("component_size", col(KEY_ROWS)), ["leader"]
    ).attach(members)
    return labelled_df.drop("leader")


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        return struct(
            xxhash64(endpoint, lit(seed)).alias("hash"), col(endpoint).alias("node")
        )

    min_endpoint = least(sort_key("a"), sort_key("b")).alias("first_end")
    endpoints = edges.select(explode(array("a", "b")).alias("node"), min_endpoint)
    return endpoints.groupBy("node").agg(F.min("first_end")["node"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    contracted_df = _replace_with_leaders(
        _replace_with_leaders(edges, "a", leaders), "b", leaders
    ).filter(col("a") != col("b"))
    return contracted_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their leaders, where they have one."""
    mapping = leaders.select(col("node").alias(column), col("leader").alias("moved_to"))
    joined_df = join_dimension(df, mapping, [column])
    return joined_df.withColumn(column, coalesce("moved_to", column)).drop("moved_to")
