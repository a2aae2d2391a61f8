"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripframe.sources.storage import materialize


def connected(links: DataFrame) -> DataFrame:
    """The smallest reachable id for every end of ``links`` (columns a, b).

    Returns ``id`` and ``component``. Links are re-hung round by round: first
    every larger neighbour of an id moves to the id's smallest neighbour, then
    every smaller one does, until only stars around the smallest ids remain. The
    rounds grow with the logarithm of the longest path; each is written before
    the next, and no round gathers an id's neighbours in one place.
    """

    def rehang(edges: DataFrame, larger: bool) -> DataFrame:
        """Edges have u > v; a star's centre is u or, for larger ones, either end."""
        if larger:
            both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
            least = both.groupBy("u").agg(F.min("v").alias("m"))
            least = least.select("u", F.least("u", "m").alias("m"))
            moved = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), "m")
        else:
            least = edges.groupBy("u").agg(F.min("v").alias("m"))
            moved = edges.join(least, "u").select(F.col("v").alias("u"), "m").union(least)
        return moved.where("u != m").select("u", F.col("m").alias("v")).distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(
            edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        )

    edges = materialize(
        links.where("a != b")
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct()
    )
    before, now = None, state(edges)
    while now != before:
        edges = materialize(rehang(rehang(edges, larger=True), larger=False))
        before, now = now, state(edges)
    centres = edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(centres)
