"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.llm.staging import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a`` and ``b``, long).

    ``component`` is the smallest node that can be reached.  Each round links
    the larger neighbours of a node, then the smaller ones, to the smallest of
    them, until every component is a star around its smallest node; the number
    of rounds grows with the logarithm of the longest path.  Rounds are written
    to the checkpoint folder, and only one yes-or-no answer reaches the driver.
    A link of a node to itself gives that node a component; nulls are left out.
    """
    links = links.select("a", "b").where("a is not null and b is not null")
    alone = links.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    stars = written(
        links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct(), "links"
    )
    while not _are_stars(stars):
        stars = written(_small_star(_large_star(stars)), "links")
    found = stars.select("node", F.col("low").alias("component"))
    roots = stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    found = found.unionByName(roots).unionByName(alone)
    return found.groupBy("node").agg(F.min("component").alias("component"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    lowest = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("lowest"))
    larger = both.where("low > node").join(lowest, "node")
    return larger.select(F.col("low").alias("node"), F.col("lowest").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("node").agg(F.min("low").alias("lowest"))
    between = links.join(lowest, "node").where("low > lowest").select(F.col("low").alias("node"), F.col("lowest").alias("low"))
    return between.unionByName(lowest.withColumnRenamed("lowest", "low")).distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether every node has one lower neighbour, which has none itself."""
    ends = links.select("node", F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("low").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    roles = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return roles.where("up > 1 or (up = 1 and down = 1)").isEmpty()
