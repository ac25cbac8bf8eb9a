"""Connected components of a link table that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from carestat.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """Labels each node of ``links`` (``a``, ``b``, both long) with the smallest node it reaches.

    Returns ``node``, ``component``. Two steps alternate until nothing changes: every node hands
    its larger neighbours to its smallest neighbour, then its smaller ones. Both keep the
    connectivity and the number of links, and the links end as stars around the smallest nodes,
    in about log(n) repetitions. Each step is a grouped minimum and a join, so a node with very
    many neighbours is combined before the shuffle and split in the join.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, now = _counted(links)
    before = None
    while now != before and now["n"]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        moved = _moved(both.where("b > a"), least).distinct()
        least = moved.groupBy("a").agg(F.min("b").alias("least"))
        own = least.select("a", F.col("least").alias("b"))
        before, (links, now) = now, _counted(_moved(moved, least).unionByName(own).where("a <> b").distinct())
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _moved(neighbours: DataFrame, least: DataFrame) -> DataFrame:
    """Links each neighbour ``b`` of ``a`` to the smallest node known for ``a``."""
    return neighbours.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _counted(links: DataFrame) -> tuple[DataFrame, dict]:
    """The stored links, and two sums over them that tell a changed table from an unchanged one."""
    seen = Observation()
    code = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("code")
    return stored(links.observe(seen, F.count("*").alias("n"), code), "links"), seen.get
