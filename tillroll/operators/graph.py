"""Graph operators built from joins and aggregates: connected components and hierarchies.

Both iterate one Spark job per round and write each round's state to the
shared work folder, which bounds the plan's lineage and lets a lost executor
restart from the last round instead of from the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.skew import hot_keys, salted_join
from tillroll.session import materialize, release

MAX_ROUNDS = 1000


def key_components(memberships: DataFrame, nodes: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Connected components of nodes linked by shared keys, labelled by their smallest node.

    `memberships` has columns (node, key): a node may hold several keys, and
    two nodes are linked when they hold an equal key; links are followed
    through any number of steps. `nodes` lists every node (column `node`),
    including those without keys.

    Each round takes, per key, the smallest label among its holders (an
    aggregate, so a key held by a third of all nodes is folded map-side), and
    gives every node the smallest label over its keys. No pair of nodes is
    ever produced. Rounds repeat until no label changes; their number is
    bounded by the longest chain of keys between two nodes.
    """
    members = materialize(memberships.select("node", "key").filter(F.col("key").isNotNull())
                          .distinct(), "components-members")
    labels = materialize(nodes.select("node").distinct().withColumn("label", F.col("node")),
                         "components-labels")
    # A key held by many nodes (a placeholder email, say) is spread over several tasks.
    hot = hot_keys(members, "key")
    for _ in range(max_rounds):
        per_key = (members.join(labels, "node")
                   .groupBy("key").agg(F.min("label").alias("key_label")))
        offered = (salted_join(members, per_key, "key", spread_by="node", hot=hot)
                   .groupBy("node").agg(F.min("key_label").alias("offered")))
        updated = (labels.join(offered, "node", "left")
                   .select("node", F.least("label", F.coalesce("offered", "label")).alias("label"),
                           (F.col("offered") < F.col("label")).alias("_moved")))
        updated = materialize(updated, "components-labels")
        release(labels)
        if updated.filter(F.col("_moved")).isEmpty():
            release(members)
            return updated.select("node", F.col("label").alias("component"))
        labels = updated
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")


def link_components(links: DataFrame) -> DataFrame:
    """Connected components (node, component) of the nodes in `links` (a, b), by their smallest node.

    Each round offers every node, and the node that it is labelled with, the smallest label
    among its neighbours, then follows labels to their own labels. Distances to the smallest
    node halve, so a chain of n nodes takes about log n rounds. Links with a null are left out.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a is not null and b is not null").distinct()
    edges = materialize(both, "link-edges")
    labels = materialize(edges.groupBy(F.col("a").alias("node"))
                         .agg(F.least(F.col("a"), F.min("b")).alias("label")), "link-labels")
    while True:
        seen = edges.join(labels.select(F.col("node").alias("b"), F.col("label").alias("offer")), "b") \
            .groupBy("a").agg(F.min("offer").alias("offer")).withColumnRenamed("a", "node").join(labels, "node")
        offers = seen.select(F.explode(F.array("node", "label")).alias("node"), "offer").groupBy("node").agg(F.min("offer").alias("offer"))
        lower = labels.join(offers, "node").select("node", F.least("label", "offer").alias("label"), F.col("label").alias("before"))
        lower = materialize(lower, "link-offers")
        release(labels)
        jumped = lower.join(lower.select(F.col("node").alias("label"), F.col("label").alias("further")), "label") \
            .select("node", F.least("label", "further").alias("label"), "before")
        labels = materialize(jumped, "link-labels")
        release(lower)
        if labels.where(F.col("label") < F.col("before")).isEmpty():
            release(edges)
            return labels.select("node", F.col("label").alias("component"))


def ancestors(nodes: DataFrame, node: str, parent: str, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Every (node, ancestor, distance) of a parent-linked hierarchy, plus its cycle members.

    A parent that names no node ends the chain (the node is a root). The
    result has columns node, ancestor, distance (1 for the direct parent) and
    on_cycle (the node is its own ancestor). Walking stops at roots and at
    nodes already known to be on a cycle, so the number of rounds is bounded
    by the deepest chain plus the longest cycle.
    """
    ids = nodes.select(F.col(node).alias("_id")).distinct()
    links = (nodes.select(F.col(node).alias("_child"), F.col(parent).alias("_parent"))
             .join(ids.withColumnRenamed("_id", "_parent"), "_parent", "left_semi"))
    links = materialize(links, "hierarchy-links")
    frontier = links.select(F.col("_child").alias("node"), F.col("_parent").alias("ancestor"),
                            F.lit(1).alias("distance"))
    frontier = materialize(frontier, "hierarchy-paths")
    found = [frontier]
    cycle_nodes = frontier.filter(F.col("node") == F.col("ancestor")).select("node")
    for _ in range(max_rounds):
        nxt = (frontier.filter(F.col("node") != F.col("ancestor"))
               .join(links, F.col("ancestor") == F.col("_child"))
               .select("node", F.col("_parent").alias("ancestor"),
                       (F.col("distance") + 1).alias("distance")))
        # Paths that reached a known cycle would go round it for ever.
        nxt = nxt.join(cycle_nodes.withColumnRenamed("node", "ancestor"), "ancestor", "left_anti") \
            .select("node", "ancestor", "distance")
        nxt = materialize(nxt, "hierarchy-paths")
        if nxt.isEmpty():
            break
        found.append(nxt)
        cycle_nodes = materialize(
            cycle_nodes.unionByName(nxt.filter(F.col("node") == F.col("ancestor")).select("node"))
            .distinct(), "hierarchy-cycles")
        frontier = nxt
    else:
        raise RuntimeError(f"hierarchy walk did not end within {max_rounds} rounds")
    paths = found[0]
    for more in found[1:]:
        paths = paths.unionByName(more)
    flagged = cycle_nodes.withColumn("on_cycle", F.lit(True))
    return (paths.join(flagged, "node", "left")
            .withColumn("on_cycle", F.coalesce("on_cycle", F.lit(False))))
