"""Connected components of a large graph by alternating star contractions.

Every step re-links neighbours to the smallest node around them, so chains halve in
length and the edge list ends as stars: each node linked to its component's smallest.
Minimums are partial aggregates and the join back can be split, so a node with very many
neighbours needs no task of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.operators.shared_tables import SharedTables


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node with an edge; the component is its smallest node.

    Direction, repeats, loops and edges with a null end do not matter; a node with no
    edge to another node is absent.
    """
    tables = SharedTables(edges.sparkSession)
    ends = F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    links = tables.store("0", edges.where(ends).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    step = 0
    while not _are_stars(links):
        step += 1
        links = tables.store(str(step), _small_star(_large_star(links)))
        tables.drop(str(step - 1))
    stars = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(links.select("v", "v").distinct())


def _are_stars(links: DataFrame) -> bool:
    """Whether every node is linked to one smaller node, and that one to none."""
    up, down = F.lit(1).alias("up"), F.lit(0).alias("down")
    ends = links.select(F.col("u").alias("node"), up, down).union(links.select("v", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where("up > 1 or up = 1 and down = 1").isEmpty()


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = links.union(links.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("w"), F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, F.col("u") == F.col("w")).select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("w"), "m")
    moved = links.join(least, F.col("u") == F.col("w")).where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select(F.col("w").alias("u"), F.col("m").alias("v"))).distinct()
