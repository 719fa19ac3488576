"""Connected components of a graph that is larger than any one task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame) -> DataFrame:
    """The smallest vertex that each vertex of ``edges`` (a, b) is connected with: vertex, root.

    Edges are moved to ever smaller neighbours until every component is a star around its
    smallest vertex, which takes a number of rounds that grows with the logarithm of the
    graph. A vertex with very many neighbours is summed before it is joined, so joins can
    split it. Every round is written to the checkpoint folder.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.distinct().checkpoint()
    before = None
    while True:
        # Every vertex's larger neighbours move to its smallest neighbour.
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Then its smaller neighbours do, and so does the vertex itself.
        least = moved.groupBy("a").agg(F.min("b").alias("m"))
        links = (moved.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least).distinct().checkpoint())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("vertex"), F.col("b").alias("root")).union(
        links.select("b", "b").distinct())
