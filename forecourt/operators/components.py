"""Group members that are transitively linked by shared values.

Components are found by randomised contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", ICDE 2020). Every pass merges each node into one of its neighbours, so the
graph shrinks geometrically and a chain of any length takes a logarithmic number of passes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from forecourt.operators.skew import join_skewed
from forecourt.session import materialise, materialise_as_table


def find_linked_groups(
    member_values: DataFrame, max_members_per_value: int | None = None
) -> DataFrame:
    """Return each linked `member` with its `group_id` (the group's smallest member) and `group_size`.

    `member_values` holds (`member`, `value`) pairs. Members that share a value are linked, unless
    more than `max_members_per_value` share it. Members without any link are omitted.
    """
    member_values = member_values.select("member", "value").distinct()
    shared_values = (
        member_values.groupBy("value")
        .agg(F.min("member").alias("hub"), count("*").alias("n_holders"))
        .filter("n_holders > 1")
    )
    if max_members_per_value is not None:
        shared_values = shared_values.filter(col("n_holders") <= max_members_per_value)
    # A star graph per value yields the same components as linking every pair of its members.
    edges = join_skewed(member_values, shared_values, ["value"]).selectExpr(
        "hub AS a", "member AS b"
    )
    components = materialise(connected_components(edges))
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return join_skewed(components, groups, ["component"]).selectExpr(
        "node AS member", "group_id", "group_size"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with a representative node of its `component`.

    `edges` has columns `a` and `b`. Nodes with no edge to another node are omitted.
    """
    mappings = []
    edges = _materialise_edges(edges)
    while not edges.isEmpty():
        mapping = materialise(_find_merge_targets(edges, seed=len(mappings)))
        mappings.append(mapping)
        edges = _materialise_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
        )
    if not mappings:
        return edges.toDF("node", "component")
    resolved = mappings.pop()
    while mappings:
        resolved = _relabel_nodes(mappings.pop(), "target", resolved)
    return resolved.toDF("node", "component")


def _materialise_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialise_as_table(canonical_edges.distinct())


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Return the `target` that each node is merged into.

    The target is the node's min-hash neighbour, or that neighbour's min-hash neighbour if its hash
    is lower. Looking two hops ahead contracts a star of any size in a single pass.
    """
    a, b = (
        f"struct(xxhash64({seed}, {endpoint}) AS lot, {endpoint} AS node)"
        for endpoint in "ab"
    )
    min_neighbours = (
        edges.selectExpr(f"stack(2, a, {b}, b, {a}) AS (node, neighbour)")
        .groupBy("node")
        .agg(F.min("neighbour").alias("near"))
    )
    two_hop_neighbours = join_skewed(
        min_neighbours.withColumn("via", col("near.node")),
        min_neighbours.toDF("via", "far"),
        ["via"],
    )
    return two_hop_neighbours.selectExpr("node", "least(near, far).node AS target")


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in `column` with its target in `mapping`, if it has one."""
    joined = join_skewed(df, mapping.toDF(column, "_moved_to"), [column], "left")
    return joined.withColumn(column, coalesce("_moved_to", column)).select(*df.columns)
