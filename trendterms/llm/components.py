"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendterms.llm.frames import kept


def _point_to_smallest(links: DataFrame) -> DataFrame:
    """Replace a node's links to larger nodes by links from these to its smallest neighbour."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least")).select(
        F.col("node").alias("of"), F.least("node", "least").alias("least"))
    return (both.where("other > node").join(least, F.col("node") == F.col("of"))
            .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())


def _join_smaller(links: DataFrame) -> DataFrame:
    """Link a node's smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least")).select(F.col("high").alias("of"), "least")
    joined = links.join(least, F.col("high") == F.col("of"))
    return (joined.select("high", F.col("least").alias("low"))
            .union(joined.where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low")))
            .distinct())


def component_of(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node is connected with.

    ``links`` has two columns of one comparable type.  The result has one row
    ``node, component`` for each node with a link to another one.  Links are
    rewired in rounds until every node points at the smallest of its component;
    a node with very many links costs one aggregated row and a splittable join.
    """
    a, b = links.columns
    links = kept(links.where(F.col(a) != F.col(b))
                 .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    while True:
        ends = links.select(F.col("low").alias("high")).distinct()
        chained = links.join(ends, "high", "left_semi").limit(1).count()
        forked = chained or links.groupBy("high").count().where("count > 1").limit(1).count()
        if not chained and not forked:
            break
        links = kept(_join_smaller(_point_to_smallest(links)))
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        links.select("low", "low").distinct())
