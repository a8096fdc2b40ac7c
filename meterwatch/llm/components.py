"""Connected components of a graph whose edges lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwatch.session import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id that can be reached, for every id in ``edges`` (``a``, ``b``).

    Each round hangs all neighbours of a node below its smallest one, first the larger neighbours, then
    the smaller ones, until every component is a star. The number of edges never grows, and rounds grow
    with the logarithm of the longest path. Each round is written to the shared folder.
    """
    links = stage(_ordered(edges), "components")  # read several times in a round
    while not _are_stars(links):
        both = links.union(links.select("b", "a")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        raised = both.where("other > node").join(lowest, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))
        lowest = raised.groupBy("a").agg(F.min("b").alias("least"))
        links = stage(_ordered(raised.join(lowest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(lowest)), "components")
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(links.select("b", "b").distinct())


def _are_stars(links: DataFrame) -> bool:
    """Whether each id hangs below one other that hangs below none."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 or up = 1 and down = 1").isEmpty()


def _ordered(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger id to the smaller."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
