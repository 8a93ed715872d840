"""Connected components of a link table, as distributed joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every end of ``links`` (columns ``a``, ``b``); a
    component is named by its smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours,
    then its smaller ones, are linked to its smallest neighbour.  The links turn
    into stars in a number of steps that grows with the logarithm of the longest
    path, never hold more rows than ``links`` has nodes and links, and no node's
    neighbours are gathered in one place.  Null or self links are ignored.
    """
    shared_dir(links.sparkSession)
    a, b = F.greatest("a", "b"), F.least("a", "b")
    now = (links.where("a is not null and b is not null and a <> b")
           .select(a.alias("a"), b.alias("b")).distinct().checkpoint())
    seen = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()
        if state == seen or not state[0]:
            break
        seen = state
        both = now.union(now.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        now = (both.join(smallest, "a").where("b > a")
               .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        smallest = now.groupBy("a").agg(F.min("b").alias("m"))
        now = (now.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
               .union(smallest).distinct().checkpoint())
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct())
