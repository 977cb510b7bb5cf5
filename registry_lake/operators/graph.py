"""Graph operators over edge DataFrames, iterated on Spark.

Each round is a few joins and aggregations over edges, so a hub node (a
holding company that owns companies everywhere) is pre-aggregated on the map
side. Rounds are stored in the shared checkpoint folder, so a lost executor
recomputes one round, not the loop; superseded rounds are removed.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_lake.session import Scratch

MAX_ROUNDS = 200
log = logging.getLogger(__name__)


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """``(node, component)`` where ``component`` is the smallest node of the
    connected component. ``edges`` has ``src``, ``dst`` of any orderable type,
    in either direction; ``nodes`` (column ``node``) adds isolated nodes.

    Each round every node moves to the neighbour that comes first in a random
    order drawn for the round, follows that neighbour's own move, and the edges
    are rewritten between the nodes that remain. The remaining nodes at least
    halve per round on average whatever the shape of the graph, so a chain
    needs logarithmically many rounds; hubs are reduced on the map side."""
    spark = edges.sparkSession
    scratch = Scratch(spark, "components")
    links = edges.where(F.col("src") != F.col("dst"))
    adjacent = scratch.store(
        links.select(F.col("src").alias("a"), F.col("dst").alias("b"))
        .unionByName(links.select(F.col("dst").alias("a"), F.col("src").alias("b"))).distinct())
    members = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node")))
    if nodes is not None:
        members = members.unionByName(nodes.select("node"))
    labels = scratch.store(members.where(F.col("node").isNotNull()).distinct().withColumn("label", F.col("node")))
    rounds = 0
    while not adjacent.isEmpty():
        rounds += 1
        if rounds > MAX_ROUNDS:
            raise RuntimeError(f"components did not settle within {MAX_ROUNDS} rounds")
        order = lambda c: F.struct(F.xxhash64(F.lit(rounds), c), c.alias("v"))
        step = adjacent.groupBy("a").agg(F.min(order(F.col("b"))).alias("near")) \
            .select("a", F.least(order(F.col("a")), F.col("near"))["v"].alias("m"))
        step = scratch.store(step)
        onward = step.select(F.col("a").alias("m"), F.col("m").alias("mm"))
        moves = scratch.store(step.join(onward, "m").select("a", F.col("mm").alias("to")))
        moved = labels.join(moves.withColumnRenamed("a", "label"), "label", "left") \
            .select("node", F.coalesce("to", "label").alias("label"))
        kept = (
            adjacent.join(moves, "a").select(F.col("to").alias("x"), F.col("b").alias("a"))
            .join(moves, "a").select(F.col("x").alias("a"), F.col("to").alias("b"))
            .where(F.col("a") != F.col("b")).distinct()
        )
        moved, kept = scratch.store(moved), scratch.store(kept)
        scratch.drop(labels, adjacent, step, moves)
        labels, adjacent = moved, kept
    log.info("connected components settled after %d rounds", rounds)
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")


def reachable_roots(edges: DataFrame) -> DataFrame:
    """For ``edges`` (``src`` owned -> ``dst`` owner), every (node, root,
    depth) where ``root`` has no owner other than itself and is reached from
    ``node`` by following edges one or more times; ``depth`` is the fewest
    edges. Breadth-first search over all start nodes at once; visited pairs
    are kept so cycles terminate."""
    spark = edges.sparkSession
    scratch = Scratch(spark, "reachable")
    e = scratch.store(edges.select("src", "dst").distinct())
    has_owner = e.where(F.col("src") != F.col("dst")).select(F.col("src").alias("node")).distinct()
    frontier = scratch.store(
        e.select(F.col("src").alias("start"), F.col("dst").alias("node")).withColumn("depth", F.lit(1)))
    parts = [frontier]
    while not frontier.isEmpty():
        step = frontier.join(e.withColumnRenamed("src", "node"), "node").select(
            "start", F.col("dst").alias("node"), (F.col("depth") + 1).alias("depth")).distinct()
        visited = reduce(DataFrame.unionByName, parts).select("start", "node")
        frontier = scratch.store(step.join(visited, ["start", "node"], "left_anti"))
        parts.append(frontier)
    log.info("reachability finished at depth %d", len(parts) - 1)
    roots = reduce(DataFrame.unionByName, parts).join(has_owner, "node", "left_anti")
    return (
        roots.where(F.col("start") != F.col("node"))
        .groupBy("start", "node").agg(F.min("depth").alias("depth"))
        .select(F.col("start").alias("node"), F.col("node").alias("root"), F.col("depth").cast("int"))
    )
