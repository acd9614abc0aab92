"""Connected components of a graph given as links, by repeated random contraction.

In each pass every node moves to the neighbour (or itself) with the least value
of a hash that changes from pass to pass, and links are rewritten to the nodes
moved to. This removes a constant share of the nodes on average, whatever the
graph's shape, so that the passes grow with the logarithm of its size. Only
minima are taken per node, which are combined before the shuffle, so a node with
very many links is no burden.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` for every node of the links ``a``-``b``; nodes share a root if linked.

    Links may repeat, point either way or join a node to itself. Links with a
    null end are ignored. Roots are nodes of their component.
    """
    edges = links.filter("a is not null and b is not null").select("a", "b").distinct()
    edges = stored(edges, "links")
    moves: list[DataFrame] = []
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    while not edges.filter("a != b").isEmpty():
        order = lambda name, salt=len(moves): F.struct(F.xxhash64(F.lit(salt), name).alias("h"), F.col(name).alias("n"))
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = both.groupBy("a").agg(F.min(order("b")).alias("near")).select(
            F.col("a").alias("old"), F.least(F.col("near"), order("a"))["n"].alias("new")
        )
        step = stored(step, "moves")
        moves.append(step)
        edges = edges.join(step.select(F.col("old").alias("a"), F.col("new").alias("x")), "a")
        edges = edges.join(step.select(F.col("old").alias("b"), F.col("new").alias("y")), "b")
        edges = stored(edges.filter("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    follow = lambda found, step: found.join(step.withColumnRenamed("old", "root"), "root", "left").select(
        "node", F.coalesce("new", "root").alias("root")
    )
    return reduce(follow, moves, nodes.withColumn("root", F.col("node")))
