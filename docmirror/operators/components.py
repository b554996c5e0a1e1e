"""Connected components by iterative graph contraction.

In each iteration every node picks the lowest-ranked of itself and its neighbours as its leader,
and nodes with the same leader are merged. The first iteration ranks by id, which collapses a
star around its smallest node. Later ones rank by hash and shrink the graph by a constant factor
on average, so a chain of any length takes a logarithmic number of iterations, and no component
is collected into a single task.
See Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale via Local Contractions".
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from docmirror.operators.skew import skew_join
from docmirror.operators.staging import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` connected to another by the edges ``(a, b)`` to its ``component``.

    A component is identified by the id of one of its nodes.
    """
    edges = _deduplicate_edges(edges)
    leader_maps = []
    while not edges.isEmpty():
        # Reusing a seed for two iterations lets a star collapse whichever node is its leader.
        leader_map = stage(_choose_leaders(edges, seed=(len(leader_maps) + 1) // 2))
        leader_maps.append(leader_map)
        with_a_leader = skew_join(
            edges, leader_map.toDF("a", "a_leader"), "a", spread="b"
        )
        with_leaders = skew_join(
            with_a_leader,
            leader_map.toDF("b", "b_leader"),
            "b",
            spread="a",
            drawn_from=edges,
        )
        edges = _deduplicate_edges(
            with_leaders.selectExpr("a_leader AS a", "b_leader AS b")
        )

    components = edges.toDF("node", "component").limit(0)
    for leader_map in reversed(leader_maps):
        leader_components = components.toDF("leader", "component")
        components = skew_join(
            leader_map, leader_components, "leader", "left", spread="node"
        ).selectExpr("node", "coalesce(component, leader) AS component")
    return components


def link_by_shared_value(df: DataFrame, node_col: str, value_col: str) -> DataFrame:
    """Return the components of nodes linked by a shared value, directly or transitively.

    Each node is linked only to the smallest node with the same value, avoiding all-pairs edges.
    Nodes that share no value are omitted.
    """
    node_ranges = df.groupBy(value_col).agg(
        F.min(node_col).alias("a"), F.max(node_col).alias("last")
    )
    hubs = node_ranges.filter("a < last")
    edges = skew_join(df, hubs, value_col, spread=node_col).select(
        "a", col(node_col).alias("b")
    )
    return connected_components(edges).withColumnRenamed("node", node_col)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return stage(normalized.distinct())


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def rank_node(node_col: str):
        rank = xxhash64(lit(seed), node_col) if seed else col(node_col)
        return struct(rank.alias("rank"), col(node_col).alias("leader"))

    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        least(rank_node("a"), rank_node("b")).alias("offer"),
    )
    return candidates.groupBy("node").agg(
        min_by("offer.leader", "offer.rank").alias("leader")
    )
